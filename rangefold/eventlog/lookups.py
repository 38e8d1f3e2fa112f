"""Look up stored rows by id range, by UUID, or by type and time."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, struct

from rangefold.eventlog.events import REGISTERED, UNREGISTERED
from rangefold.eventlog.ingest import normalise_event_ids
from rangefold.operators.prefilter import prefilter
from rangefold.scratch import new_scratch_path
from rangefold.sources.layout import TypeTimeLayout, cluster_by_id
from rangefold.sources.log import view_log
from rangefold.sources.tables import read_table, union_all


def clustered_range_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the view log by id, then scan only the second quarter of its id range."""
    log = cluster_by_id(
        view_log(spark, data_dir), new_scratch_path(spark, "views-by-id")
    )
    stats = log.extent()
    if not stats.rows:
        return log.read()
    id_span = stats.last_id - stats.first_id
    return log.between(stats.first_id + id_span // 4, stats.first_id + id_span // 2)


def events_by_type_and_time(
    spark: SparkSession,
    data_dir: str,
    event_types: Sequence[str] = (REGISTERED, UNREGISTERED),
    start: datetime = datetime(2025, 3, 31),
    end: datetime = datetime(2025, 4, 7),
) -> DataFrame:
    """Store the event log by type and time, then query `event_types` from `start` to `end`."""
    layout = TypeTimeLayout(spark, new_scratch_path(spark, "events-by-type"))
    layout.write(read_table(spark, data_dir, "domain_events"))
    return layout.lookup(event_types, start, end)


def look_up_events(
    requests: DataFrame, events: DataFrame, links: DataFrame
) -> DataFrame:
    """Return the stored event, if any, and stream count for each distinct requested `event_id`.

    Both large tables are prefiltered by the requested keys before any shuffle.
    """
    keys = normalise_event_ids(requests.select("event_id")).dropna()
    key_count = requests.count()
    event = struct("id", "event_type", "created_at").alias("event")
    tagged_dfs = [
        keys.withColumn("wanted", lit(True)),
        prefilter(events, keys, key_count).select("event_id", event),
        prefilter(links, keys, key_count).selectExpr("event_id", "true AS link"),
    ]
    return (
        union_all(tagged_dfs)
        .groupBy("event_id")
        .agg(
            F.max("wanted").alias("wanted"),
            F.min("event").alias("event"),
            count("link").alias("streams"),
        )
        .filter("wanted")
        .selectExpr("event_id", "event IS NOT NULL AS is_stored", "event.*", "streams")
    )


def event_lookup_by_uuid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the UUIDs of all incoming envelopes in the event log and its streams."""
    table_names = ("incoming_events", "domain_events", "stream_links")
    return look_up_events(*(read_table(spark, data_dir, name) for name in table_names))
