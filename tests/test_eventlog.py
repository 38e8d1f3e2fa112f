import json

from rangefold import SCHEMAS, StoredLog
from rangefold.eventlog.ingest import RECEIPTS
from rangefold.eventlog.links import link_events
from rangefold.sources.log import RangeStats
from tests.support import IN, NOON, frame, collect_sorted, make_uuid


def envelope(txn_id, step, event_number, data="{}", stream=None):
    return (
        txn_id,
        step,
        make_uuid(event_number).upper(),
        IN,
        None,
        data,
        NOON,
        None,
        stream,
        99,
    )


def make_envelopes(spark, *rows):
    return frame(spark, SCHEMAS["incoming_events"], rows)


def receipts(log):
    return collect_sorted(
        log.store.latest().read(RECEIPTS), "txn_id", "step", "outcome", "id"
    )


def test_link_events_continues_stream_positions_and_skips_duplicates(spark, tmp_path):
    links = StoredLog(spark, tmp_path, SCHEMAS["stream_links"]).recreate()
    first_batch = [envelope(2, 1, 2, stream="a"), envelope(1, 1, 1, stream="a")]
    link_events(links, make_envelopes(spark, *first_batch))
    second_batch = make_envelopes(
        spark,
        *first_batch,
        envelope(3, 1, 1, stream="b"),
        envelope(4, 1, 3, stream="a")
    )
    assert link_events(links, second_batch) == RangeStats(2, 3, 4)
    assert link_events(links, second_batch) == RangeStats()
    assert collect_sorted(links.read().drop("created_at")) == [
        (1, "a", 0, make_uuid(1)),
        (2, "a", 1, make_uuid(2)),
        (3, "b", 0, make_uuid(1)),
        (4, "a", 2, make_uuid(3)),
    ]
