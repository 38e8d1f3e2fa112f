"""File layouts that speed up lookups through partition pruning and data skipping."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from rangefold.functions.buckets import timestamp_ntz_literal, week_start
from rangefold.operators.joins import shuffle_partitions
from rangefold.sources.log import Log, ParquetLog
from rangefold.sources.tables import SCHEMAS

NUM_TYPE_BUCKETS = 64


def _cluster_by_range(df: DataFrame, *columns: str) -> DataFrame:
    num_partitions = shuffle_partitions(df.sparkSession)
    return df.repartitionByRange(num_partitions, *columns).sortWithinPartitions(
        *columns
    )


def cluster_by_id(log: Log, path: str) -> ParquetLog:
    """Rewrite a log into files with disjoint id ranges, so Parquet statistics allow data skipping."""
    _cluster_by_range(log.read(), log.id_column).write.parquet(path)
    return ParquetLog(log.spark, path, log.schema, log.id_column)


class TypeTimeLayout:
    """Events partitioned by type hash and week, and sorted by type and time within each partition.

    The raw event type is unsuitable as a partition column: Spark reads an empty partition value
    back as null, and the type's cardinality is unbounded.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)

    def write(self, events: DataFrame) -> None:
        partition_cols = {
            "type_hash": _type_bucket(col("event_type")),
            "week": week_start("created_at"),
        }
        # Include the id to avoid skew when many events share the same type and timestamp.
        clustered = _cluster_by_range(
            events.withColumns(partition_cols),
            *partition_cols,
            "event_type",
            "created_at",
            "id",
        )
        clustered.write.partitionBy(*partition_cols).parquet(self.path)

    def read(self) -> DataFrame:
        return self._with_folders().drop("type_hash", "week")

    def lookup(
        self, event_types: Sequence[str], start: datetime, end: datetime
    ) -> DataFrame:
        """Return events of the given types with `start <= created_at < end`."""
        min_ts = timestamp_ntz_literal(start)
        max_ts = timestamp_ntz_literal(end - timedelta(microseconds=1))
        return (
            self._with_folders()
            .filter(
                col("type_hash").isin([_type_bucket(lit(name)) for name in event_types])
            )
            .filter(col("week").between(week_start(min_ts), week_start(max_ts)))
            .filter(col("event_type").isin(*event_types))
            .filter(col("created_at").between(min_ts, max_ts))
            .drop("type_hash", "week")
        )

    def _with_folders(self) -> DataFrame:
        schema = f"{SCHEMAS['domain_events']}, type_hash bigint, week date"
        return self.spark.read.schema(schema).parquet(self.path)


def _type_bucket(event_type: Column) -> Column:
    return pmod(xxhash64(event_type), lit(NUM_TYPE_BUCKETS))
