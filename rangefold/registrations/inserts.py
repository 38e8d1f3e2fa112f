"""Plain inserts into the registrations table, applying its column default and constraints."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, when

from rangefold.operators.constraints import (
    any_null,
    find_primary_key_violations,
    with_defaults,
)
from rangefold.registrations.models import REGISTRATIONS
from rangefold.scratch import materialize
from rangefold.sources.store import Store
from rangefold.sources.tables import conform_to_schema, union_all


def insert_totals(store: Store, loads: Sequence[DataFrame]) -> DataFrame:
    """Insert DataFrames with `minute`, `source` and an optional `total` in a single commit.

    Returns the existing and incoming rows with an `outcome`: 'stored' (already in the table),
    'inserted' (as given), 'defaulted' (no `total` column, so set to 0) or 'refused' (explicit
    null). A duplicate key fails the whole insert.
    """
    incoming_df = materialize(union_all(map(_with_outcome, loads)))
    valid_df = incoming_df.filter("outcome != 'refused'").drop("outcome")
    snapshot = store.latest()
    existing_df = snapshot.read(REGISTRATIONS)
    if violation := find_primary_key_violations(
        existing_df.unionByName(valid_df), REGISTRATIONS.key
    ).first():
        raise ValueError(
            f"minute {violation.minute} of source {violation.source!r} would be stored twice"
        )
    snapshot.adding(store.write_all({REGISTRATIONS: valid_df})).commit()
    return existing_df.withColumn("outcome", lit("stored")).unionByName(incoming_df)


def _with_outcome(load: DataFrame) -> DataFrame:
    df = conform_to_schema(with_defaults(load, total=lit(0)), REGISTRATIONS.schema)
    valid_outcome = "inserted" if "total" in load.columns else "defaulted"
    return df.withColumn(
        "outcome", when(any_null(df.columns), "refused").otherwise(valid_outcome)
    )
