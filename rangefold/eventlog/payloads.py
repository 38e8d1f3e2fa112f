"""Queries over the event log's JSON payloads and metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from rangefold.eventlog.events import with_user
from rangefold.functions.payload import explode_field_types, with_json_string_field
from rangefold.operators.ancestry import find_roots
from rangefold.operators.joins import salted_join
from rangefold.scratch import materialize, settled
from rangefold.sources.tables import read_table, union_all


def payload_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each event's name, source and user id, marking the id valid, missing or invalid."""
    return with_user(
        read_table(spark, data_dir, "domain_events"), "name", "source"
    ).selectExpr(
        "id",
        "event_type",
        "name",
        "source",
        "int(user_id)",
        """CASE WHEN bad_user THEN 'invalid' WHEN user_id IS NULL THEN 'missing'
                 ELSE 'valid' END AS user_state""",
    )


def payload_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile payload fields and their JSON types per event type to detect schema drift."""
    fields = explode_field_types(read_table(spark, data_dir, "domain_events"), "data")
    return fields.groupBy("event_type", "field_name", "json_type").agg(
        count("*").alias("events"),
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
    )


@settled
def causation_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each event's `causation_id` chain to its root event.

    A chain ends at a `causation_id` that is not a string or is missing from the log. Duplicate
    UUIDs resolve to the lowest id. Chains with a cycle have a null root and depth.
    """
    events = read_table(spark, data_dir, "domain_events")
    with_cause = with_json_string_field(events, "metadata", "causation_id", "cause")
    causes = materialize(with_cause.select("id", "cause"))
    parents = events.groupBy(col("event_id").alias("cause")).agg(
        F.min("id").alias("parent")
    )
    edges = salted_join(
        causes.dropna(), parents, ["cause"], spread_by=["id"], how="left"
    )
    return find_roots(union_all([edges, causes.filter("cause IS NULL")]))
