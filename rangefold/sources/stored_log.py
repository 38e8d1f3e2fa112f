"""A writable, library-managed log that assigns sequence ids on append."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from rangefold.operators.ordered import add_row_numbers
from rangefold.scratch import new_scratch_path, working_scope
from rangefold.sources.files import Folder
from rangefold.sources.log import RangeStats, Log, ParquetLog
from rangefold.sources.store import Part, Snapshot, Store, Table
from rangefold.sources.tables import conform_to_schema


@dataclass(frozen=True)
class StagedBatch:
    """Uncommitted rows whose ids continue from the last id in the `base` snapshot."""

    base: Snapshot
    rows: DataFrame
    extent: RangeStats


class StoredLog(Log):
    """A log whose appends commit atomically and in id order, so its maximum id is a safe cursor.

    A range read scans only the parts that overlap the range, regardless of the log's size.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, id_column: str = "id"
    ):
        super().__init__(spark, schema, id_column)
        self.path = str(path)
        self.store = Store(spark, path)
        self.table = Table("log", schema, key=(id_column,))

    def recreate(self, copy_of: ParquetLog | None = None) -> StoredLog:
        """Reset the log to empty, or to a shallow clone that never modifies `copy_of`'s files."""
        parts = []
        if copy_of and (stats := copy_of.extent()).rows:
            path = Folder(self.spark, copy_of.path).qualified()
            parts.append(_with_id_range(Part(path, borrowed=True), stats))
        snapshot = self.store.latest().emptied().adding({self.table.name: parts})
        snapshot.commit(schema=self.schema, generation=snapshot.version)
        return self

    def read(self, after: int | None = None, up_to: int | None = None) -> DataFrame:
        overlapping_parts = [
            part
            for part in self.store.latest().parts_of(self.table)
            if (after is None or part.last_id > after)
            and (up_to is None or part.first_id <= up_to)
        ]
        return self._within(
            self.store.scan(self.table, overlapping_parts), after, up_to
        )

    def last_id(self, after: int | None = None) -> int | None:
        max_id = self._last_id_in(self.store.latest())
        return max_id if after is None or max_id is None or max_id > after else None

    def backlog(self, after: int | None) -> tuple[int | None, None]:
        return self.last_id(after), None

    def _last_id_in(self, snapshot: Snapshot) -> int | None:
        parts = snapshot.parts_of(self.table)
        return parts[-1].last_id if parts else None

    def append(
        self,
        df: DataFrame,
        order: Sequence[str | Column] = (),
        **generated_columns: Column,
    ) -> DataFrame:
        """Append `df` with consecutive new ids assigned in `order`, and return the appended rows.

        Pass random columns in `generated_columns`, which are evaluated once row order is fixed.
        Spark derives their values from a row's position in its partition, which can change when a
        task is retried after a shuffle.
        """
        base = self.store.latest()
        with working_scope():
            batch = self.assign_ids(base, df, order)
            self.commit(replace(batch, rows=batch.rows.withColumns(generated_columns)))
        return self.read(self._last_id_in(base), self.last_id())

    def assign_ids(
        self, base: Snapshot, df: DataFrame, order: Sequence[str | Column]
    ) -> StagedBatch:
        """Assign ids without committing, for callers that validated `df` against `base`."""
        max_id = self._last_id_in(base) or 0
        numbered_df, count = add_row_numbers(
            df, order, self.id_column, start=max_id + 1
        )
        return StagedBatch(
            base,
            numbered_df,
            RangeStats(count, max_id + 1, max_id + count) if count else RangeStats(),
        )

    def commit(
        self,
        batch: StagedBatch,
        beside: Mapping[Table, DataFrame] | None = None,
        **progress: Any,
    ) -> None:
        """Append the batch and any rows for the auxiliary tables in `beside` in a single commit."""
        tables = dict(beside or {})
        if batch.extent.rows:
            tables[self.table] = conform_to_schema(batch.rows, self.schema)
        parts = dict(self.store.write_all(tables))
        if batch.extent.rows:
            parts[self.table.name] = [
                _with_id_range(*parts[self.table.name], batch.extent)
            ]
        batch.base.adding(parts).tidied(*tables).commit(**progress)

    def copy_from(self, source: Log, up_to: int | None = None) -> RangeStats:
        """Incrementally copy new rows from `source`, preserving their ids.

        This log's last id is the cursor, and the source is read only once.
        """
        base = self.store.latest()
        part = self.store.write(self.table, source.read(self._last_id_in(base), up_to))
        stats = RangeStats.of(self.store.scan(self.table, [part]), self.id_column)
        if stats.rows:
            base.adding({self.table.name: [_with_id_range(part, stats)]}).tidied(
                self.table
            ).commit()
        return stats


def _with_id_range(part: Part, stats: RangeStats) -> Part:
    return replace(part, first_id=stats.first_id, last_id=stats.last_id)


def create_working_copy(source: ParquetLog, schema: str | None = None) -> StoredLog:
    """Create an appendable shallow clone in the scratch area, optionally with a wider schema."""
    spark = source.spark
    clone = StoredLog(
        spark, new_scratch_path(spark, "log"), schema or source.schema, source.id_column
    )
    return clone.recreate(copy_of=source)
