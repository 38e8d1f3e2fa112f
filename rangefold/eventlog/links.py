"""Link events to named streams and track their positions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, isnull, lit, struct

from rangefold.eventlog.events import PUBLISH_ORDER
from rangefold.eventlog.ingest import normalise_event_ids
from rangefold.functions.payload import is_uuid
from rangefold.operators.joins import salted_join
from rangefold.operators.ordered import with_running_aggregates, total
from rangefold.operators.prefilter import prefilter
from rangefold.scratch import materialize, settled, working_scope
from rangefold.sources.log import RangeStats, link_log
from rangefold.sources.stored_log import StoredLog, create_working_copy
from rangefold.sources.tables import read_table, union_all

_LINK_KEY = ["stream", "event_id"]


def link_events(links: StoredLog, envelopes: DataFrame) -> RangeStats:
    """Link events to their streams in publish order, continuing from each stream's last position.

    Links are deduplicated by (stream, event_id), so relinking the same envelopes is a no-op.
    """
    snapshot = links.store.latest()
    candidates = normalise_event_ids(envelopes).dropna(subset=["stream", "created_at"])
    linkable = candidates.filter(is_uuid("event_id"))
    requests = linkable.select(
        *_LINK_KEY, struct(*PUBLISH_ORDER, "created_at").alias("request")
    )
    existing = prefilter(
        snapshot.read(links.table), requests.select(*_LINK_KEY), envelopes.count()
    )
    pairs = (
        union_all([requests, existing.select(*_LINK_KEY, "id")])
        .groupBy(*_LINK_KEY)
        .agg(F.min("request").alias("first"), F.min("id").alias("stored_id"))
    )
    with working_scope():
        new_links = materialize(
            pairs.filter("stored_id IS NULL").select(*_LINK_KEY, "first.*")
        )
        if not (new_count := new_links.count()):
            return RangeStats()
        stream_links = prefilter(
            snapshot.read(links.table), new_links.select("stream"), new_count
        )
        batch = links.assign_ids(
            snapshot, _with_positions(new_links, stream_links), PUBLISH_ORDER
        )
        links.commit(batch)
    return batch.extent


def _with_positions(new_links: DataFrame, existing_links: DataFrame) -> DataFrame:
    # Seed each stream's running count with its current length, as a row sorted before new links.
    lengths = existing_links.groupBy("stream").agg(expr("max(position) + 1L AS places"))
    offsets = lengths.join(new_links.select("stream").distinct(), "stream", "left_semi")
    combined = union_all([new_links.withColumn("places", lit(1)), offsets])
    numbered = with_running_aggregates(
        combined, PUBLISH_ORDER, by=["stream"], length=total("places")
    )
    return numbered.filter("event_id IS NOT NULL").withColumn(
        "position", expr("int(length - 1)")
    )


def append_stream_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link incoming envelopes in a copy of the links table and return the new links.

    The batch is submitted twice to simulate a producer retry; the second call is a no-op.
    """
    links = create_working_copy(link_log(spark, data_dir))
    last_stored_id = links.last_id()
    envelopes = read_table(spark, data_dir, "incoming_events")
    link_events(links, envelopes)
    link_events(links, envelopes)
    return links.read(after=last_stored_id)


@settled
def _sequence_links(links: DataFrame, events: DataFrame) -> DataFrame:
    """Join links to stored events, replacing the UUID with `log_id` and adding `seq_no`."""
    log_ids = events.groupBy("event_id").agg(F.min("id").alias("log_id"))
    joined = salted_join(links, log_ids, ["event_id"], spread_by=["id"])
    projected = joined.select("id", "stream", "position", "log_id")
    return with_running_aggregates(projected, ["id"], by=["stream"], seq_no=total("1"))


def read_streams_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stream's stored events, numbered in link order.

    Duplicate UUIDs resolve to the lowest id. Payloads are joined last so they are shuffled once.
    """
    events = read_table(spark, data_dir, "domain_events")
    links = _sequence_links(read_table(spark, data_dir, "stream_links"), events)
    payloads = events.selectExpr("id AS log_id", "event_type", "data")
    return salted_join(links, payloads, ["log_id"], spread_by=["id"]).select(
        "stream", "seq_no", "position", "log_id", "event_type", "data"
    )


def stream_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each stream's last position, position gaps and orphaned links."""
    events = read_table(spark, data_dir, "domain_events").selectExpr(
        "event_id", "true AS found"
    )
    links = read_table(spark, data_dir, "stream_links")
    span = "bigint(max(position)) - min(position) + 1"
    audit = (
        salted_join(
            links, events.distinct(), ["event_id"], spread_by=["id"], how="left"
        )
        .groupBy("stream")
        .agg(
            count("*").alias("links"),
            count_if(isnull("position")).alias("unplaced"),
            F.max("position").alias("last_position"),
            expr(f"zeroifnull({span}) - count(DISTINCT position) AS holes"),
            count_if(isnull("found")).alias("orphans"),
        )
    )
    return audit.withColumn("is_sound", expr("holes = 0 AND orphans = 0"))
