"""Append-only store of events and links, bucketed for lookups by UUID, stream and business time."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, timestamp_add

from rangefold.functions.buckets import timestamp_ntz_literal
from rangefold.operators.prefilter import prefilter
from rangefold.plans.history import prepend_literal_columns
from rangefold.plans.ranges import equal_width_range_ends
from rangefold.scratch import new_scratch_path, materialize
from rangefold.sources.log import Log, event_log, link_log
from rangefold.sources.store import Store, Table
from rangefold.sources.tables import SCHEMAS, create_literal_df, union_all


class EventStore:
    """Event and link tables, each partitioned by key into `folders` buckets and sorted by key.

    Lookups prune partitions by key, then use Parquet statistics to skip most row groups.
    Events with a business time (usually few) are also stored in a table keyed by `valid_at`.
    """

    def __init__(self, spark: SparkSession, path: str, folders: int = 32):
        self.store = Store(spark, path)
        self.folders = num_buckets = self.store.latest().progress.get(
            "folders", folders
        )
        event_schema = SCHEMAS["domain_events"]
        link_schema = SCHEMAS["stream_links"]

        def build_table(schema: str, key: str, bucket_expr: str) -> Table:
            return Table(
                f"by_{key}",
                schema,
                (key,),
                folder=f"pmod({bucket_expr}, {num_buckets})",
            )

        self._by_uuid = build_table(event_schema, "event_id", "xxhash64(event_id)")
        self._by_stream = build_table(link_schema, "stream", "xxhash64(stream)")
        self._by_valid_at = build_table(
            event_schema, "valid_at", "unix_date(date(valid_at))"
        )

    def extend(
        self,
        events: Log,
        links: Log,
        events_up_to: int | None = None,
        links_up_to: int | None = None,
    ) -> None:
        """Atomically append rows past the stored cursors. Rows already loaded are skipped."""
        snapshot = self.store.latest()
        appends = {}
        cursors = {}

        def read_new_rows(
            cursor_name: str, log: Log, up_to: int | None
        ) -> DataFrame | None:
            cursor = snapshot.progress.get(cursor_name)
            if (last_id := log.extent(cursor, up_to).last_id) is None:
                return None
            cursors[cursor_name] = last_id
            return log.read(cursor, last_id)

        if (df := read_new_rows("event_cursor", events, events_up_to)) is not None:
            appends |= {
                self._by_uuid: df,
                self._by_valid_at: df.filter("valid_at IS NOT NULL"),
            }
        if (df := read_new_rows("link_cursor", links, links_up_to)) is not None:
            appends[self._by_stream] = df
        if appends:
            new_snapshot = snapshot.adding(self.store.write_all(appends)).tidied(
                *appends
            )
            new_snapshot.commit(folders=self.folders, **cursors)

    def with_uuids(self, uuids: Sequence[str]) -> DataFrame:
        """Return events whose `event_id` exactly matches one of `uuids`."""
        return self._matching(self._by_uuid, uuids)

    def links_of(self, stream: str) -> DataFrame:
        return self._matching(self._by_stream, [stream])

    def in_stream(self, stream: str) -> DataFrame:
        """Return the events linked to `stream`, ignoring duplicate links."""
        event_ids = materialize(self.links_of(stream).select("event_id"))
        candidates = self.store.latest().near(self._by_uuid, event_ids)
        return prefilter(candidates, event_ids, event_ids.count()).join(
            event_ids, "event_id", "left_semi"
        )

    def valid_between(self, start: datetime, end: datetime) -> DataFrame:
        """Return events with `start <= valid_at < end`."""
        day_count = min((end.date() - start.date()).days + 1, self.folders)
        day = timestamp_add("DAY", col("id"), timestamp_ntz_literal(start)).alias(
            "valid_at"
        )
        days = self.store.spark.range(0, day_count, numPartitions=1).select(day)
        end_inclusive = timestamp_ntz_literal(end - timedelta(microseconds=1))
        candidates = self.store.latest().near(self._by_valid_at, days)
        return candidates.filter(
            col("valid_at").between(timestamp_ntz_literal(start), end_inclusive)
        )

    def _matching(self, table: Table, values: Sequence[str]) -> DataFrame:
        (key,) = table.key
        keys = create_literal_df(
            self.store.spark, [(value,) for value in values], f"{key} string"
        )
        return self.store.latest().near(table, keys).filter(col(key).isin(*values))


def event_store_layouts(
    spark: SparkSession,
    data_dir: str,
    uuids: Sequence[str] | None = None,
    stream: str = "signups-fennlow",
    valid_from: datetime = datetime(2025, 3, 31),
    valid_until: datetime = datetime(2025, 4, 7),
) -> DataFrame:
    """Load an event store in two batches, then look up events by UUID, stream and business time.

    `uuids` defaults to the event UUIDs of the five latest links.
    """
    events = event_log(spark, data_dir)
    links = link_log(spark, data_dir)
    store = EventStore(spark, new_scratch_path(spark, "event-store"))
    for range_ends in zip(
        equal_width_range_ends(events, 2), equal_width_range_ends(links, 2)
    ):
        store.extend(events, links, *range_ends)
    if uuids is None:
        uuids = [link.event_id for link in links.read().orderBy(desc("id")).take(5)]
    results = {
        "uuid": store.with_uuids(uuids),
        "stream": store.in_stream(stream),
        "valid_at": store.valid_between(valid_from, valid_until),
    }
    return union_all(
        prepend_literal_columns(df, lookup_by=name) for name, df in results.items()
    )
