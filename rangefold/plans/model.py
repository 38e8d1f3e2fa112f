"""The model interface for incremental processing, and general-purpose implementations."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from rangefold.functions.payload import register_sql_functions
from rangefold.operators.constraints import enforce_not_null
from rangefold.operators.fold import Reducer, fold
from rangefold.operators.merge import added, additive_upsert, latest_by
from rangefold.operators.prefilter import prefilter
from rangefold.scratch import cache_in_scope
from rangefold.sources.log import RangeStats
from rangefold.sources.store import Snapshot, Table, id_range_partition_expr

ROWS_WORTH_A_TASK = 15_000


def repartition_if_needed(
    rows: DataFrame, id_column: str, extent: RangeStats
) -> DataFrame:
    """Repartition `rows` by id if there are too few input splits to utilise the cluster."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(extent.rows // ROWS_WORTH_A_TASK, parallelism)
    return (
        rows.repartition(num_partitions, id_column)
        if num_partitions >= 2 * max(extent.splits, 1)
        else rows
    )


@dataclass(frozen=True)
class Increment:
    """The new rows of one run or micro-batch, and the job's snapshot from before that run.

    Jobs that read the same rows may also share a `digest`: a parsed and cached copy of those rows,
    pruned to the values that their models read.
    """

    rows: DataFrame
    id_column: str
    stored: Snapshot
    known_extent: RangeStats | None = None
    digest: DataFrame | None = None

    @cached_property
    def extent(self) -> RangeStats:
        return self.known_extent or RangeStats.of(self.rows, self.id_column)

    def parsed(self, parse: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Apply an expensive row-wise transform, such as JSON parsing, once for all run outputs.

        A short range has too few file splits to utilise the cluster, so it is repartitioned first.
        """
        if self.digest is not None:
            return parse(self.digest)
        return cache_in_scope(
            parse(repartition_if_needed(self.rows, self.id_column, self.extent))
        )

    def prior(self, table: Table, keys: DataFrame) -> DataFrame:
        """Return an unmerged superset of the stored rows that match the new rows' `keys`."""
        return prefilter(self.stored.near(table, keys), keys, self.extent.rows)


@dataclass(frozen=True)
class Changes:
    """Rows to add to tables, tables to overwrite, and rejected log rows with their `reason`."""

    added: Mapping[Table, DataFrame] = field(default_factory=dict)
    replaced: Mapping[Table, DataFrame] = field(default_factory=dict)
    rejected: DataFrame | None = None


class Model(ABC):
    """A read model: a `table` and its incremental update logic, for batch or streaming jobs.

    A job persists the model's `repr` and refuses to resume if it changes, so a model should be a
    dataclass of the parameters that affect its result.
    """

    table: Table
    # Whether `changes` reads stored state. If not, several ranges can be computed concurrently.
    reads_stored = True
    # Whether micro-batches must arrive in ascending id order.
    needs_id_order = False

    @abstractmethod
    def changes(self, increment: Increment) -> Changes:
        """Compute the changes that the new rows make to the stored tables."""

    def read(self, snapshot: Snapshot) -> DataFrame:
        """Return the consumer-facing view of the model."""
        return snapshot.read(self.table)


def counter_table(
    name: str, key: Mapping[str, str], counters: Mapping[str, str]
) -> Table:
    """Define a table with additive upserts; `key` and `counters` map column names to SQL types."""
    schema = ", ".join(
        f"{column} {sql_type}" for column, sql_type in {**key, **counters}.items()
    )
    return Table(name, schema, tuple(key), dict.fromkeys(counters, added))


@dataclass(frozen=True)
class SqlBody(Model):
    """A user-defined SELECT over `{log}`, upserted into `table` with columns matched by position.

    `:lo` and `:hi` are bound to the range's inclusive id bounds. `{log}` is already filtered to
    that range, so a query that omits the bounds does not double-count. Escape literal braces by
    doubling them. `json_field(text, key)` and `parse_int32(text)` parse payloads the same way as
    the built-in models. A null in the table's key fails the run without advancing the cursor.
    """

    table: Table
    text: str
    reads_stored = False

    def changes(self, increment: Increment) -> Changes:
        if not increment.extent.rows:
            return Changes()
        bounds = {"lo": increment.extent.first_id, "hi": increment.extent.last_id}
        register_sql_functions(spark := increment.rows.sparkSession)
        result_df = spark.sql(self.text, args=bounds, log=increment.rows)
        schema = StructType.fromDDL(self.table.schema)
        upserts_df = self.table.merged(result_df.toDF(*schema.names).to(schema))
        return Changes(added={self.table: enforce_not_null(upserts_df, self.table.key)})


@dataclass(frozen=True)
class Rewriting(Model):
    """A merge-on-write wrapper around an additive model, for read-heavy tables.

    Each run overwrites the whole table, and `effect` records how the latest run changed each key.
    """

    additive: Model

    @property
    def table(self) -> Table:
        base_table = self.additive.table
        return Table(
            base_table.name, f"{base_table.schema}, effect string", base_table.key
        )

    def changes(self, increment: Increment) -> Changes:
        delta = self.additive.changes(increment)
        other_additions = dict(delta.added)
        counts_df = other_additions.pop(self.additive.table)
        merged_df = additive_upsert(
            increment.stored.read(self.table), counts_df, self.table.key
        )
        return Changes(
            other_additions, {**delta.replaced, self.table: merged_df}, delta.rejected
        )


@dataclass(frozen=True)
class Projection(Model):
    """Maintains one state per key by folding that key's events with a user-defined reducer.

    `keyed` takes log rows and returns them with the `key` column; rows with a null key are dropped.
    """

    reducer: Reducer
    keyed: Callable[[DataFrame], DataFrame] = field(repr=False)
    key: str
    key_type: str = "bigint"
    chunk_size: int | None = field(default=None, repr=False)
    needs_id_order = True

    @property
    def table(self) -> Table:
        state_type = f"struct<{self.reducer.state_schema}>"
        schema = f"{self.key} {self.key_type}, state {state_type}, as_of_id bigint"
        merge_rules = {"state": latest_by("as_of_id"), "as_of_id": F.max}
        partition_expr = (
            id_range_partition_expr(self.key)
            if self.key_type in ("int", "bigint")
            else None
        )
        return Table("states", schema, (self.key,), merge_rules, partition_expr)

    def changes(self, increment: Increment) -> Changes:
        events_df = increment.parsed(
            lambda rows: self.keyed(rows).dropna(subset=[self.key])
        )
        states_df = fold(
            events_df,
            self.key,
            increment.id_column,
            self.reducer,
            prior=self.table.merged(
                increment.prior(self.table, events_df.select(self.key))
            ),
            extent=increment.extent,
            chunk_size=self.chunk_size,
        )
        as_of_id = lit(increment.extent.last_id).cast("bigint")
        return Changes(added={self.table: states_df.withColumn("as_of_id", as_of_id)})

    def read(self, snapshot: Snapshot) -> DataFrame:
        return snapshot.read(self.table).select(self.key, "state.*")
