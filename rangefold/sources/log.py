"""Append-only logs, read by sequence id range."""

from __future__ import annotations

import re
from abc import ABC, abstractmethod
from collections.abc import Collection
from dataclasses import dataclass, field
from urllib.parse import unquote, urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, spark_partition_id

from rangefold.sources.files import Folder
from rangefold.sources.tables import SCHEMAS, create_empty_df, table_path


@dataclass(frozen=True)
class RangeStats:
    """Row count and minimum and maximum id for a range of a log.

    `splits` is the approximate number of input partitions that contain those rows.
    """

    rows: int = 0
    first_id: int | None = None
    last_id: int | None = None
    splits: int = field(default=1, compare=False)

    @classmethod
    def of(cls, df: DataFrame, id_column: str) -> RangeStats:
        return cls(*_aggregate_range_stats(df, id_column).collect()[0])

    @classmethod
    def joining(cls, range_stats: Collection[RangeStats]) -> RangeStats:
        return cls(
            sum(stats.rows for stats in range_stats),
            min((stats.first_id for stats in range_stats), default=None),
            max((stats.last_id for stats in range_stats), default=None),
            sum(stats.splits for stats in range_stats),
        )

    def overlaps(self, after: int | None, up_to: int | None) -> bool:
        return (
            self.rows > 0
            and _is_above(self.last_id, after)
            and _is_up_to(self.first_id, up_to)
        )

    def lies_within(self, after: int | None, up_to: int | None) -> bool:
        return (
            self.rows > 0
            and _is_above(self.first_id, after)
            and _is_up_to(self.last_id, up_to)
        )


def _is_above(log_id: int, after: int | None) -> bool:
    return after is None or log_id > after


def _is_up_to(log_id: int, up_to: int | None) -> bool:
    return up_to is None or log_id <= up_to


def _aggregate_range_stats(
    df: DataFrame, id_column: str, **group_by: Column
) -> DataFrame:
    """Compute the `RangeStats` fields in a single pass over the ids."""
    ids_df = df.withColumns(
        {**group_by, "_id": col(id_column), "_split": spark_partition_id()}
    )
    agg_exprs = (
        "count(*)",
        "min(_id)",
        "max(_id)",
        "approx_count_distinct(_split, 0.1)",
    )
    return ids_df.groupBy(*group_by).agg(*map(expr, agg_exprs))


class Log(ABC):
    """A log of immutable rows with unique, monotonically increasing integer ids (gaps allowed)."""

    def __init__(self, spark: SparkSession, schema: str, id_column: str):
        self.spark = spark
        self.schema = schema
        self.id_column = id_column
        self.file_extents: dict[str, RangeStats] = {}

    @abstractmethod
    def read(self, after: int | None = None, up_to: int | None = None) -> DataFrame:
        """Return the rows with `after < id <= up_to`; None leaves that side unbounded.

        Recomputing the result gives the same rows, even while the log is being appended to.
        """

    def between(self, first_id: int, last_id: int) -> DataFrame:
        """Return the rows with ids from `first_id` to `last_id`, inclusive."""
        return self.read(first_id - 1, last_id)

    def extent(self, after: int | None = None, up_to: int | None = None) -> RangeStats:
        return RangeStats.of(self.read(after, up_to), self.id_column)

    def last_id(self, after: int | None = None) -> int | None:
        """Return the maximum id, or None if no id is greater than `after`."""
        return self.extent(after).last_id

    def backlog(self, after: int | None) -> tuple[int | None, RangeStats | None]:
        """Return `last_id(after)`, plus the range's stats if the lookup also computed them."""
        stats = self.extent(after)
        return stats.last_id, stats

    def _within(self, df: DataFrame, after: int | None, up_to: int | None) -> DataFrame:
        if after is not None:
            df = df.filter(f"`{self.id_column}` > {after:d}")
        if up_to is not None:
            df = df.filter(f"`{self.id_column}` <= {up_to:d}")
        return df


class ParquetLog(Log):
    """A Parquet file, or a directory to which an external writer adds complete files in id order.

    Stats for each file in a directory are cached when it is first listed, and then used to skip
    files outside the requested range. As with a file streaming source, a file name must therefore
    never be reused for different data.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, id_column: str = "id"
    ):
        super().__init__(spark, schema, id_column)
        self.path = str(path)
        self._folder = Folder(spark, self.path)
        self._listed: dict[str, RangeStats] = {}

    def read(self, after: int | None = None, up_to: int | None = None) -> DataFrame:
        if (after, up_to) == (None, None) or not self._folder.is_folder():
            return self._within(self._scan(self.path), after, up_to)
        return self._within(
            self._scan_files(self._overlapping(after, up_to)), after, up_to
        )

    def extent(self, after: int | None = None, up_to: int | None = None) -> RangeStats:
        if not self._folder.is_folder():
            return super().extent(after, up_to)
        files = self._overlapping(after, up_to)
        range_stats = [
            stats for stats in files.values() if stats.lies_within(after, up_to)
        ]
        if boundary_files := [
            file for file, stats in files.items() if not stats.lies_within(after, up_to)
        ]:
            boundary_df = self._within(self._scan_files(boundary_files), after, up_to)
            range_stats.append(RangeStats.of(boundary_df, self.id_column))
        return RangeStats.joining([stats for stats in range_stats if stats.rows])

    def stream(self) -> DataFrame:
        return stream_files(self.spark, self.path, self.schema)

    def _overlapping(
        self, after: int | None, up_to: int | None
    ) -> dict[str, RangeStats]:
        """Return stats per overlapping file, reusing the cached listing if it covers the range."""
        listing = self._listed
        if up_to is None or not any(
            stats.overlaps(up_to - 1, None) for stats in listing.values()
        ):
            listing = self._listed = self._list()
        return {
            file: stats
            for file, stats in listing.items()
            if stats.overlaps(after, up_to)
        }

    def _list(self) -> dict[str, RangeStats]:
        """Return stats for every file in the directory, scanning only the new files."""
        files = self._folder.parquet_files()
        stats_cache = self.file_extents
        if new_files := [file for file in files if file not in stats_cache]:
            path_col = col("_metadata.file_path")
            stats_df = _aggregate_range_stats(
                self._scan_files(new_files), self.id_column, _file=path_col
            )
            stats_by_path = {
                _url_to_path(file): RangeStats(*values)
                for file, *values in stats_df.collect()
            }
            new_stats = {
                file: stats_by_path.pop(_url_to_path(file), RangeStats())
                for file in new_files
            }
            if stats_by_path:
                raise RuntimeError(
                    f"{min(stats_by_path)} was read, but is not listed in {self.path}"
                )
            stats_cache.update(new_stats)
        return {file: stats_cache[file] for file in files}

    def _scan(self, *paths: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _scan_files(self, files: Collection[str]) -> DataFrame:
        """Read files by decoded, escaped path, since Spark lists URLs but reads glob patterns."""
        patterns = [
            re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(file)) for file in files
        ]
        return (
            self._scan(*patterns)
            if patterns
            else create_empty_df(self.spark, self.schema)
        )


def _url_to_path(url: str) -> str:
    return unquote(urlparse(url).path)


def stream_files(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Stream the Parquet files under `path`, even if moved there with an old modification time."""
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    return reader.parquet(path, recursiveFileLookup=True)


def view_log(spark: SparkSession, data_dir: str) -> ParquetLog:
    path = table_path(data_dir, "view_events")
    return ParquetLog(spark, path, SCHEMAS["view_events"], "event_id")


def event_log(spark: SparkSession, data_dir: str) -> ParquetLog:
    return ParquetLog(
        spark, table_path(data_dir, "domain_events"), SCHEMAS["domain_events"]
    )


def link_log(spark: SparkSession, data_dir: str) -> ParquetLog:
    return ParquetLog(
        spark, table_path(data_dir, "stream_links"), SCHEMAS["stream_links"]
    )
