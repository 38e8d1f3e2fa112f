"""Explicit schemas for the input tables, and readers that avoid schema inference."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, lit, struct
from pyspark.sql.types import StructType

_VIEW_SCHEMA = "event_time timestamp, user_id bigint, response_time double"
_ENVELOPE_SCHEMA = (
    "event_id string, event_type string, metadata string, data string, "
    "created_at timestamp_ntz, valid_at timestamp_ntz"
)

SCHEMAS = {
    "view_events": f"event_id bigint, {_VIEW_SCHEMA}",
    "domain_events": f"id bigint, {_ENVELOPE_SCHEMA}",
    "stream_links": (
        "id bigint, stream string, position int, event_id string, created_at timestamp_ntz"
    ),
    "log_writes": (
        "id bigint, txn_id bigint, writer string, taken_at timestamp_ntz, "
        "ended_at timestamp_ntz, outcome string"
    ),
    "incoming_views": f"batch_id bigint, {_VIEW_SCHEMA}",
    "incoming_events": f"txn_id bigint, step int, {_ENVELOPE_SCHEMA}, stream string, position int",
    "user_actions": (
        "txn_id bigint, step int, kind string, user_id bigint, name string, source string, "
        "acted_at timestamp_ntz"
    ),
    "opening_view_counts": "day timestamp, user_id bigint, count bigint",
    "opening_users": "id bigint, status string",
    "opening_registrations": "minute timestamp_ntz, source string, total bigint",
    "refresh_ticks": "tick_id bigint, fired_at timestamp_ntz",
    "partner_signups": "signup_id bigint, source string, created_at timestamp_ntz",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, a file or a directory, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a typed DataFrame that the optimizer knows is empty, so it can eliminate joins."""
    return spark.sql(f"SELECT inline(CAST(array() AS array<struct<{schema}>>)) LIMIT 0")


def create_literal_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from literals, avoiding Python workers on the executors."""
    structs = array(*(struct(*map(lit, row)).cast(f"struct<{schema}>") for row in rows))
    return spark.tvf.inline(structs.cast(f"array<struct<{schema}>>"))


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select, reorder and cast columns to match `schema`, filling missing columns with null."""
    return df.to(StructType.fromDDL(schema))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
