"""Parquet tables that are committed atomically with a job's progress.

Plain Parquet has no transactions, so every write goes to a new directory, called a *part*. A
versioned JSON manifest, called a *commit*, lists the active parts and the corresponding progress.
Readers only see committed parts. Nothing is overwritten or deleted, so a reader keeps a consistent
snapshot for as long as it needs.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import collect_set, expr, zeroifnull

from rangefold.parallel import run_concurrently
from rangefold.sources.files import NO_SUCCESS_MARKER_OPTIONS, Folder
from rangefold.sources.tables import conform_to_schema, create_empty_df, union_all

PARTS_PER_COMPACTION = 32
_PARTITION_COLUMN = "key_folder"

MergeRule = Callable[[str], Column]


class ConcurrentCommit(RuntimeError):
    """Another writer committed first. None of the failed write is visible; retry it."""


@dataclass(frozen=True)
class Table:
    """Definition of a stored table, sorted by `key`.

    `merge` enables merge-on-read: a key may occur once per part, and each non-key column maps to
    the aggregate that combines its values. An upsert's cost then depends only on the incoming rows.

    `folder` is a SQL expression that maps a key to one of a fixed number of integer partition ids.
    Every part is then partitioned by it, which allows partition pruning on key lookups.
    """

    name: str
    schema: str
    key: tuple[str, ...]
    merge: Mapping[str, MergeRule] = field(
        default_factory=dict, repr=False, compare=False
    )
    folder: str | None = field(default=None, repr=False)

    @property
    def folder_number(self) -> Column:
        return zeroifnull(expr(self.folder))

    def merged(self, df: DataFrame) -> DataFrame:
        if not self.merge:
            return df
        agg_exprs = [
            agg_func(name).alias(name) for name, agg_func in self.merge.items()
        ]
        return df.groupBy(*self.key).agg(*agg_exprs)


def id_range_partition_expr(column: str) -> str:
    """Build a `folder` expression assigning blocks of 65,536 ids round-robin to 256 partitions."""
    return f"pmod(`{column}` >> 16, 256)"


@dataclass(frozen=True)
class Part:
    """A Parquet directory combining `writes` original writes. Log parts also record their id range.

    The path is relative to the store unless the part is `borrowed`. In that case it points to an
    external log, which may keep growing but is only read up to `last_id`.
    """

    path: str
    writes: int = 1
    first_id: int | None = None
    last_id: int | None = None
    borrowed: bool = False
    folders: Sequence[int] | None = None


Parts = Mapping[str, Sequence[Part]]


@dataclass(frozen=True)
class Snapshot:
    """The tables and progress as of one commit. Version 0 is a store with no commits."""

    store: Store
    version: int = 0
    parts: Parts = field(default_factory=dict)
    progress: Mapping[str, Any] = field(default_factory=dict)

    def parts_of(self, table: Table) -> Sequence[Part]:
        return self.parts.get(table.name, ())

    def unmerged(self, table: Table) -> DataFrame:
        return self.store.scan(table, self.parts_of(table))

    def near(self, table: Table, keys_df: DataFrame) -> DataFrame:
        """Return an unmerged superset of the rows matching `keys_df`, using partition pruning."""
        parts = self.parts_of(table)
        if (
            len({partition_id for part in parts for partition_id in part.folders or ()})
            < 2
        ):
            return self.store.scan(table, parts)
        key_partitions = set(
            keys_df.select(collect_set(table.folder_number)).collect()[0][0]
        )
        unpartitioned_parts = [part for part in parts if part.folders is None]
        matching_parts = [
            Part(f"{part.path}/{_PARTITION_COLUMN}={partition_id}")
            for part in parts
            for partition_id in key_partitions.intersection(part.folders or ())
        ]
        return self.store.scan(table, unpartitioned_parts + matching_parts)

    def read(self, table: Table) -> DataFrame:
        df = self.unmerged(table)
        return table.merged(df) if len(self.parts_of(table)) > 1 else df

    def adding(self, parts: Parts) -> Snapshot:
        combined_parts = {
            name: [*self.parts.get(name, ()), *new_parts]
            for name, new_parts in parts.items()
        }
        return self.replacing(combined_parts)

    def replacing(self, parts: Parts) -> Snapshot:
        return replace(self, parts={**self.parts, **parts})

    def emptied(self) -> Snapshot:
        return Snapshot(self.store, self.version)

    def commit(self, **progress: Any) -> Snapshot:
        """Commit this snapshot as the next version, raising `ConcurrentCommit` on a conflict."""
        next_snapshot = replace(
            self, version=self.version + 1, progress={**self.progress, **progress}
        )
        self.store.publish(next_snapshot)
        return next_snapshot

    def compacted(self, table: Table, start_index: int = 0) -> Snapshot:
        """Return a snapshot with parts from `start_index` on compacted to one, clustered by key."""
        parts = self.parts_of(table)
        parts_to_compact = parts[start_index:]
        if len(parts_to_compact) < 2:
            return self
        merged_df = table.merged(
            self.store.scan(table, parts_to_compact).repartitionByRange(*table.key)
        )
        part = replace(
            self.store.write(table, merged_df),
            writes=sum(part.writes for part in parts_to_compact),
            first_id=parts_to_compact[0].first_id,
            last_id=parts_to_compact[-1].last_id,
        )
        return self.replacing({table.name: [*parts[:start_index], part]})

    def tidied(self, *tables: Table) -> Snapshot:
        """Return a snapshot with tiered compaction applied to `tables`.

        The newest parts are compacted once enough of them have the same write count. One write per
        minute for a year leaves at most about a hundred parts and rewrites a row three times. The
        oldest part, usually a backfill far larger than the rest, is excluded.
        """
        snapshot = self
        for table in tables:
            while (
                start_index := len(snapshot.parts_of(table)) - PARTS_PER_COMPACTION
            ) > 0:
                if (
                    len(
                        {part.writes for part in snapshot.parts_of(table)[start_index:]}
                    )
                    > 1
                ):
                    break
                snapshot = snapshot.compacted(table, start_index)
        return snapshot


class Store:
    """A directory of parts and commits, with one writer at a time and any number of readers."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._newest = Snapshot(self)

    def latest(self) -> Snapshot:
        version = self._latest_version()
        if version != self._newest.version:
            commit = self.folder.read_record(_commit_name(version))
            parts = {
                name: [Part(**part) for part in table_parts]
                for name, table_parts in commit["parts"].items()
            }
            self._newest = Snapshot(self, version, parts, commit["progress"])
        return self._newest

    def _latest_version(self) -> int:
        """Find the latest version by exponential search.

        Versions are contiguous, so there is no need to list every commit.
        """
        version, stride = self._newest.version, 1
        while stride:
            if self.folder.has_record(_commit_name(version + stride)):
                version, stride = version + stride, stride * 2
            else:
                stride //= 2
        return version

    def publish(self, snapshot: Snapshot) -> None:
        parts = {
            name: list(map(asdict, table_parts))
            for name, table_parts in snapshot.parts.items()
        }
        commit = {"progress": snapshot.progress, "parts": parts}
        try:
            self.folder.publish_record(_commit_name(snapshot.version), commit)
        except FileExistsError as exc:
            raise ConcurrentCommit(f"{exc} was committed by another writer") from exc
        self._newest = snapshot

    def scan(self, table: Table, parts: Sequence[Part]) -> DataFrame:
        """Read the given parts without merging rows by key."""
        read_parquet = partial(
            self.spark.read.schema(table.schema).parquet, recursiveFileLookup=True
        )
        scans = [
            read_parquet(part.path).filter(f"`{table.key[0]}` <= {part.last_id}")
            for part in parts
            if part.borrowed
        ]
        if managed_paths := [
            f"{self.folder.path}/{part.path}" for part in parts if not part.borrowed
        ]:
            scans.append(read_parquet(*managed_paths))
        return union_all(scans) if scans else create_empty_df(self.spark, table.schema)

    def write(self, table: Table, df: DataFrame) -> Part:
        """Write a new part, which is not visible to readers until it is committed."""
        part = Part(f"{table.name}/part-{uuid4().hex}")
        path = f"{self.folder.path}/{part.path}"
        if not table.folder:
            df.sortWithinPartitions(*table.key).write.options(
                **NO_SUCCESS_MARKER_OPTIONS
            ).parquet(path)
            return part
        # Rebalance to avoid small files: otherwise every task would write to every partition.
        rebalanced_df = df.withColumn(_PARTITION_COLUMN, table.folder_number).hint(
            "rebalance", _PARTITION_COLUMN
        )
        writer = rebalanced_df.sortWithinPartitions(
            _PARTITION_COLUMN, *table.key
        ).write.options(**NO_SUCCESS_MARKER_OPTIONS)
        writer.partitionBy(_PARTITION_COLUMN).parquet(path)
        partition_dirs = self.folder.subfolders(f"{part.path}/{_PARTITION_COLUMN}=*")
        return replace(
            part,
            folders=sorted(int(name.rpartition("=")[2]) for name in partition_dirs),
        )

    def write_all(self, tables: Mapping[Table, DataFrame]) -> Parts:
        writes = [partial(self.write, table, df) for table, df in tables.items()]
        return {
            table.name: [part]
            for table, part in zip(tables, run_concurrently(self.spark, writes))
        }

    def load(self, table: Table, df: DataFrame) -> Store:
        """Overwrite a table in a single commit. `df` must have one row per key."""
        self.latest().replacing(
            self.write_all({table: conform_to_schema(df, table.schema)})
        ).commit()
        return self

    def unused_parts(self) -> list[str]:
        """Return the paths of uncommitted, compacted and dropped parts.

        They are safe to delete only while no job run or reader of an older snapshot is active.
        """
        referenced_paths = {
            part.path for parts in self.latest().parts.values() for part in parts
        }
        all_paths = self.folder.subfolders("*/part-*")
        return [
            f"{self.folder.path}/{path}"
            for path in all_paths
            if path not in referenced_paths
        ]


def _commit_name(version: int) -> str:
    return f"commits/{version:012d}"
