"""Generate small edge-case tables. All values, including the malformed JSON, are synthetic."""

import json
import math
import random
from datetime import datetime, timedelta, timezone

from tests.support import IN, OUT, make_uuid

USERS = [7, 7, 7, 7, 7, 0, 1, 2, 3, 4, 5, 10, -5, 2**31 - 1, -(2**31)]
SOURCES = ["web", "web", "web", "Web", "web ", "", "café", "café", "～", "\U0001f600"]
TYPES = [IN] * 7 + [OUT] * 4 + ["UserRenamed", f"{IN} ", IN.lower(), "", "a/b=c"]
NAMES = ["Ann", 'say "hi" \\ \n }', " ", "星" * 3000, None]

EDGE_CASE_USERS = [
    *('"7"', '" +007 "', '"-5"', '"0000000000000003"', "-0", "null"),
    *(
        "7.0",
        "1.5",
        "1e1",
        "true",
        "[7]",
        '{"user_id": 7}',
        "2147483648",
        '"-2147483649"',
    ),
    *('""', '" "', '"7\\n"', '"\\t7"', '"u-7"', '"٧"', '"+-7"', '"7 7"'),
]
EDGE_CASE_PAYLOADS = [
    *("{}", "[]", "null", "7", '"text"', '[{"user_id": 1, "source": "web"}]'),
    '{"user_id": 1, "user_id": 2, "source": "a", "source": "web"}',
    '{"user_id": 1, "source": "web", "user_id": null}',
    '{"User_Id": 1, "Source": "web"}',
    '{"via": {"user_id": 3, "source": "web", "source": 1}}',
    '{"user\\u005fid": 4, "source": 404, "": [], "a.b": false}',
    '{"user_id": 4, "source": true, "_malformed": "x"}',
    ' {"user_id": 5, "source": "web"}\n',
    *(
        "",
        " ",
        "user_id=7",
        "{'user_id': 7}",
        '{"user_id": 7,}',
        '{"user_id": NaN}',
        "[1,]",
    ),
    '{"user_id": 1, "source": "web"',
    '{"user_id": 1, "source": "web"} x',
    '{"user_id": 1, "source": "web"}{"user_id": 2}',
    '{"user_id": 01, "source": "web"}',
    '{"source": "a\\x, "user_id": 1}',
]
EDGE_CASE_TIMESTAMPS = [
    datetime(1969, 12, 31, 23, 59, 59, 999_999),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 3, 29, 23),
    datetime(2025, 3, 30, 2, 30),
    datetime(2025, 3, 30, 21, 59, 59, 999_999),
    datetime(2025, 3, 30, 22),
    datetime(2025, 3, 31),
    datetime(2025, 4, 1),
    datetime(2025, 4, 1, 0, 0, 0, 1),
    datetime(2025, 4, 1, 0, 0, 59, 999_999),
    datetime(2025, 4, 6, 23, 59, 59, 999_999),
    datetime(2025, 4, 7),
    datetime(2025, 4, 13),
    datetime(2025, 4, 13, 23, 59, 59, 999_999),
    datetime(2025, 10, 26, 22, 30),
]


class _RowFactory:
    def __init__(self, seed):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def maybe(self, value, replace_rate=0.1, otherwise=None):
        return otherwise if self.random.random() < replace_rate else value

    def ids(self, count):
        """Generate increasing IDs from a negative offset, with both small and very large gaps."""
        ids, last_id = [], -20
        for _ in range(count):
            last_id += self.pick(
                [1] * 12 + [2, 3, 5] + [10**12] * (self.random.random() < 0.3)
            )
            ids.append(last_id)
        return ids

    def shuffled(self, rows, copies=0):
        rows = rows + self.random.choices(rows, k=copies)
        self.random.shuffle(rows)
        return rows

    def view(self):
        seconds = self.pick(
            [0.0, -1.0, 30.0, 0.25, None, math.nan, math.inf, -math.inf]
        )
        timestamp = self.pick(EDGE_CASE_TIMESTAMPS).replace(tzinfo=timezone.utc)
        return (
            self.maybe(timestamp, 0.02),
            self.maybe(self.pick(USERS + [2**40]), 0.02),
            seconds,
        )

    def payload(self):
        user = self.maybe(self.pick(USERS), 0.2, otherwise=self.pick(EDGE_CASE_USERS))
        other_fields = json.dumps(
            {"name": self.pick(NAMES), "source": self.maybe(self.pick(SOURCES))}
        )
        return self.maybe(
            f'{{"user_id": {user}, {other_fields[1:]}',
            0.2,
            self.pick(EDGE_CASE_PAYLOADS),
        )

    def event(self, log_id, ids):
        cause_id = self.pick(
            [log_id, log_id - 1, log_id - 1, log_id - 1, self.pick(ids), 10**15]
        )
        cause_json = json.dumps({"causation_id": make_uuid(cause_id)})
        metadata = self.pick(
            [cause_json] * 6 + [None, "{}", cause_json.upper(), cause_json[:-1]]
        )
        timestamps = self.pick(EDGE_CASE_TIMESTAMPS), self.maybe(
            self.pick(EDGE_CASE_TIMESTAMPS), 0.7
        )
        return (
            log_id,
            make_uuid(log_id),
            self.pick(TYPES),
            metadata,
            self.payload(),
            *timestamps,
        )

    def write(self, index, log_id, may_stay_open):
        allocated_at = datetime(2025, 3, 9, 1) + timedelta(seconds=30 * index)
        ended_at = allocated_at + timedelta(
            seconds=self.pick([0, 1, 1, 1, 30, 30, 90, 600, -45])
        )
        ended_at = self.maybe(ended_at, 0.2 * may_stay_open)
        outcome = self.pick(["committed"] * 3 + ["rolled_back", "open", "Open"])
        return (
            log_id,
            index // 2,
            self.maybe(self.pick("abc")),
            allocated_at,
            ended_at,
            outcome,
        )

    def envelope(self, txn_id, step, ids):
        new_id = make_uuid(10**16 + txn_id * 10 + step)
        edge_case_ids = [
            new_id.upper(),
            f" {new_id}",
            f"{new_id}\n",
            new_id[1:],
            "",
            "Ä",
            None,
        ]
        duplicate_ids = [
            make_uuid(self.pick(ids)),
            make_uuid(10**17),
            make_uuid(10**17).upper(),
        ]
        return (
            txn_id,
            step,
            self.maybe(new_id, 0.3, self.pick(edge_case_ids + duplicate_ids * 2)),
            self.maybe(self.pick(TYPES), 0.03),
            self.pick([None] * 8 + ["{}", "null", "{"]),
            self.maybe(self.payload(), 0.03),
            self.maybe(self.pick(EDGE_CASE_TIMESTAMPS), 0.03),
            None,
            self.maybe(self.pick(SOURCES + ["new"])),
            self.maybe(self.random.randrange(12), 0.3),
        )

    def action(self, txn_id, step):
        action_type = self.pick(
            ["register"] * 6 + ["unregister"] * 4 + ["Register", "register ", None]
        )
        user = self.maybe(self.pick(USERS + [2**31, 2**40, 900, 901]))
        source = self.maybe(self.pick(SOURCES))
        return (
            txn_id,
            step,
            action_type,
            user,
            self.pick(NAMES),
            source,
            self.pick(EDGE_CASE_TIMESTAMPS),
        )


def make_edge_case_tables(seed, size=240):
    factory = _RowFactory(seed)
    allocated_ids = factory.ids(size)
    ids = [
        log_id for log_id in allocated_ids if factory.maybe(True, 0.15)
    ] or allocated_ids
    steps = [
        (txn, step)
        for txn in range(-3, size // 4)
        for step in range(factory.pick([1, 1, 2, 3]))
    ]
    ticks = [
        datetime(2025, 3, 9, 0, 57) + timedelta(minutes=n)
        for n in range(size // 2 + 20)
    ]
    days = sorted(
        {
            datetime(ts.year, ts.month, ts.day, tzinfo=timezone.utc)
            for ts in EDGE_CASE_TIMESTAMPS
        }
    )
    minutes = sorted(
        {ts.replace(second=0, microsecond=0) for ts in EDGE_CASE_TIMESTAMPS}
    )
    links = [
        (
            link_id,
            factory.pick(SOURCES),
            factory.maybe(factory.random.randrange(-2, 40), 0.3),
        )
        + (
            make_uuid(factory.pick(allocated_ids + [10**17] * 9)),
            factory.pick(EDGE_CASE_TIMESTAMPS),
        )
        for link_id in factory.ids(size // 2)
    ]
    writes = [
        factory.write(index, log_id, may_stay_open=index > 0.9 * size)
        for index, log_id in enumerate(allocated_ids)
        if factory.maybe(True)
    ]
    return {
        "view_events": factory.shuffled(
            [(log_id, *factory.view()) for log_id in factory.ids(size)]
        ),
        "domain_events": factory.shuffled(
            [factory.event(log_id, ids) for log_id in ids]
        ),
        "stream_links": factory.shuffled(links),
        "log_writes": factory.shuffled(writes),
        "incoming_views": factory.shuffled(
            [
                (factory.pick([-1, 3, 3, 3, 90]), *factory.view())
                for _ in range(size // 4 + 1)
            ],
            copies=20,
        ),
        "incoming_events": factory.shuffled(
            [factory.envelope(*step, ids) for step in steps], copies=20
        ),
        "user_actions": factory.shuffled(
            [factory.action(*step) for step in steps], copies=20
        ),
        "opening_view_counts": [
            (day, user, factory.pick([None, 0, 1, 9]))
            for day in days[::2]
            for user in (7, 1, 99)
        ],
        "opening_users": [
            (7, "registered"),
            (1, "unregistered"),
            (-5, "Banned"),
            (2**40, ""),
        ],
        "opening_registrations": [
            (minute, source, factory.pick([0, 3]))
            for minute in minutes[::2]
            for source in ("web", "")
        ],
        "refresh_ticks": list(
            enumerate(factory.shuffled(list(filter(factory.maybe, ticks)), copies=9))
        ),
        "partner_signups": [
            (
                signup_id,
                factory.maybe(factory.pick(SOURCES)),
                factory.maybe(factory.pick(EDGE_CASE_TIMESTAMPS)),
            )
            for signup_id in factory.ids(size // 4)
        ],
    }
