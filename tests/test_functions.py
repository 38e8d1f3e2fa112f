import json
import random
from datetime import datetime, time, timedelta, timezone
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql.functions import current_timestamp, expr, lit

from rangefold.functions import buckets, payload
from tests.odd_rows import EDGE_CASE_TIMESTAMPS, EDGE_CASE_PAYLOADS
from tests.support import frame, get_physical_plan, collect_sorted, make_uuid

INVALID = object()
JSON_TYPES = {
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    type(None): "null",
    list: "array",
    dict: "object",
}


def strict_loads(text, **hooks):
    try:
        return json.loads(text, parse_constant=int, **hooks)
    except ValueError:
        return INVALID


@pytest.fixture(scope="module")
def texts():
    """Return synthetic JSON payloads along with random single-character mutations of them."""
    rng = random.Random(3)
    valid_texts = [
        '{"user_id": 7, "source": "a\\"}b\\u00e9", "x": [1, {"source": -2.5e3}, null]}'
    ] * 20
    mutated_texts = []
    for text in rng.choices(valid_texts + EDGE_CASE_PAYLOADS, k=6000):
        offset = rng.randrange(len(text) + 1)
        inserted = rng.choice(["", *"{}[]\",:'\\ \t\n0-.ex"])
        mutated_texts.append(
            text[:offset] + inserted + text[offset + rng.randrange(2) :]
        )
    return sorted({*valid_texts, *EDGE_CASE_PAYLOADS, *mutated_texts})


@pytest.fixture
def text_rows(spark, texts):
    return frame(spark, "text string", [(text,) for text in texts])


def test_is_json_matches_strict_parser(text_rows, texts):
    actual = dict(collect_sorted(text_rows.select("text", payload.is_json("text"))))
    assert actual == {text: strict_loads(text) is not INVALID for text in texts}


def test_extracted_fields_match_strict_parser(spark, text_rows):
    raw_number_hooks = dict.fromkeys(
        ["parse_int", "parse_float"], lambda token: ("number", token)
    )
    payload.register_sql_functions(spark)
    fields_df = payload.with_json_fields(text_rows, "text", origin="source")
    fields_df = payload.with_json_string_field(fields_df, "text", "source", "string")
    for text, actual, string_value, sql_value in collect_sorted(
        fields_df, "*", expr("json_field(text, 'source')")
    ):
        parsed = strict_loads(text, **raw_number_hooks)
        expected = parsed.get("source") if isinstance(parsed, dict) else None
        if expected is None or isinstance(expected, str):
            assert actual == sql_value == string_value == expected, text
        else:
            assert (
                json.loads(actual, **raw_number_hooks),
                sql_value,
                string_value,
            ) == (expected, actual, None), text


def test_extracted_numbers_preserve_formatting(spark):
    tokens = [
        "0.0001",
        "12345678.5",
        "1e400",
        "1.50",
        "1.5",
        "-0",
        "1E+2",
        '[2.50,{"a":"1.0"}]',
    ]
    rows = [(token, f'{{"n": 1.0, "x": {token}}}') for token in tokens]
    result_df = payload.with_json_fields(
        frame(spark, "token string, text string", rows), "text", x="x"
    )
    assert collect_sorted(result_df, "token", "x") == [
        (token, token) for token in sorted(tokens)
    ]


def test_set_json_field_preserves_other_fields(text_rows):
    with_source = payload.set_json_field("text", "source", lit("$1"))
    for text, updated_text in collect_sorted(text_rows, "text", with_source):
        original_fields = (
            parsed if isinstance(parsed := strict_loads(text), dict) else {}
        )
        assert json.loads(updated_text) == original_fields | {"source": "$1"}


def test_field_types_match_strict_parser(text_rows, texts):
    expected = [
        (text, key, JSON_TYPES[type(value)])
        for text in texts
        if isinstance(parsed := strict_loads(text), dict)
        for key, value in parsed.items()
    ]
    assert collect_sorted(payload.explode_field_types(text_rows, "text")) == sorted(
        expected
    )


def test_filtering_on_fields_does_not_reparse_json(text_rows):
    fields_df = payload.with_json_fields(
        text_rows, "text", user="user_id", origin="source"
    )
    filtered_df = fields_df.filter("user IS NOT NULL AND origin = 'web'")
    assert get_physical_plan(filtered_df).count("from_json(StructField") == 1


def test_payload_serialization_round_trips(spark):
    names = [('"\\\n\t é\U0001f600 }',), ("",), (None,)]
    serialized_df = frame(spark, "name string", names).withColumn(
        "data", payload.to_payload("name")
    )
    for name, data, parsed_name in collect_sorted(
        payload.with_json_fields(serialized_df, "data", read="name")
    ):
        assert json.loads(data) == {"name": name}
        assert parsed_name == name


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_int32_accepts_only_plain_32_bit_integers(spark, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    valid_cases = {
        "7": 7,
        " +007 ": 7,
        "-0": 0,
        "2147483647": 2**31 - 1,
        "-2147483648": -(2**31),
    }
    invalid_texts = [
        "2147483648",
        "1.5",
        "7.0",
        "7.",
        "1e3",
        "",
        " ",
        "7\n",
        "\t7",
        "+",
        "٧",
        None,
    ]
    expected = valid_cases | dict.fromkeys(invalid_texts)
    df = frame(spark, "text string", [(text,) for text in expected])
    assert (
        dict(collect_sorted(df.select("text", payload.parse_int32("text")))) == expected
    )


def test_is_uuid_requires_full_match(spark):
    valid_uuid = make_uuid(1)
    df = frame(
        spark,
        "text string",
        [(valid_uuid,), (f"{valid_uuid}\n",), (f" {valid_uuid}",), (valid_uuid[:-1],)],
    )
    assert collect_sorted(df.filter(payload.is_uuid("text"))) == [(valid_uuid,)]


TRUNCATION_FIELDS = {
    "minute": {"second": 0, "microsecond": 0},
    "hour": {"minute": 0, "second": 0, "microsecond": 0},
    "day": {"hour": 0, "minute": 0, "second": 0, "microsecond": 0},
}


@pytest.fixture
def moments(spark):
    rows = [(ts, ts.replace(tzinfo=timezone.utc)) for ts in EDGE_CASE_TIMESTAMPS]
    return frame(spark, "wall timestamp_ntz, instant timestamp", rows)


@pytest.mark.parametrize("grain", TRUNCATION_FIELDS)
def test_buckets_ignore_session_time_zone(moments, grain):
    bucket_cols = buckets.ntz_bucket("wall", grain), buckets.utc_bucket(
        "instant", grain
    )
    for ntz_ts, instant, ntz_start, utc_start in collect_sorted(
        moments.select("*", *bucket_cols)
    ):
        assert ntz_start == ntz_ts.replace(**TRUNCATION_FIELDS[grain])
        assert utc_start == instant.replace(**TRUNCATION_FIELDS[grain])


def test_conversions_ignore_session_time_zone(moments):
    converted_df = moments.withColumn(
        "origin", buckets.timestamp_ntz_literal(datetime(2025, 3, 9, 2, 15))
    ).select(
        "wall",
        buckets.to_utc_ntz("instant"),
        buckets.week_start(buckets.utc_date("instant")),
        buckets.seconds_between("origin", "wall"),
    )
    for ntz_ts, utc_ntz_ts, week_start, seconds in collect_sorted(converted_df):
        assert utc_ntz_ts == ntz_ts
        assert week_start == ntz_ts.date() - timedelta(days=ntz_ts.weekday())
        assert float(seconds) == (ntz_ts - datetime(2025, 3, 9, 2, 15)).total_seconds()


@pytest.mark.parametrize(
    "zone", ["Europe/Berlin", "Asia/Kathmandu", "Asia/Beirut", "UTC"]
)
def test_local_days_handle_dst_transitions(moments, zone):
    days_df = moments.select(
        "instant", buckets.local_date("instant", zone).alias("day")
    )
    day_starts_df = days_df.withColumn("start", buckets.local_midnight("day", zone))
    for instant, day, start in collect_sorted(day_starts_df):
        assert day == instant.astimezone(ZoneInfo(zone)).date()
        assert (
            start.timestamp()
            == datetime.combine(day, time(), ZoneInfo(zone)).timestamp()
        )


def test_timestamp_ntz_literal_rejects_aware_datetime():
    with pytest.raises(ValueError, match="would lose"):
        buckets.timestamp_ntz_literal(datetime(2025, 1, 1, tzinfo=timezone.utc))


def test_instant_requires_time_zone_and_defaults_to_now(spark):
    with pytest.raises(ValueError, match="no time zone"):
        buckets.instant(datetime(2025, 1, 1))
    assert spark.range(1).select(buckets.instant() == current_timestamp()).first()[0]
