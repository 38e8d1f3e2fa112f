"""Persist a log's per-file statistics so that later processes do not need to rescan the files."""

from __future__ import annotations

from contextlib import suppress
from dataclasses import asdict

import pyarrow as pa

from rangefold.sources.log import RangeStats, Log
from rangefold.sources.store import ConcurrentCommit, Store, Table

_FILE_STATS = Table(
    "files",
    "file string, rows bigint, first_id bigint, last_id bigint, splits bigint",
    ("file",),
)


class FileStatsIndex:
    """A sidecar index with one row per log file. If lost, one scan rebuilds it with no data loss."""

    def __init__(self, log: Log, path: str):
        self._log = log
        self._store = Store(log.spark, path)
        snapshot = self._store.latest()
        rows = snapshot.read(_FILE_STATS).collect() if snapshot.version else []
        log.file_extents.update({file: RangeStats(*stats) for file, *stats in rows})
        self._saved = {row.file for row in rows}

    def save(self) -> None:
        """Append statistics for files the log has discovered since the last save."""
        stats_by_file = dict(self._log.file_extents)
        if not (new_files := stats_by_file.keys() - self._saved):
            return
        arrow_table = pa.Table.from_pylist(
            [{"file": file, **asdict(stats_by_file[file])} for file in new_files]
        )
        stats_df = self._log.spark.createDataFrame(
            arrow_table, _FILE_STATS.schema
        ).coalesce(1)
        staged = self._store.write_all({_FILE_STATS: stats_df})
        with suppress(ConcurrentCommit):
            self._store.latest().adding(staged).tidied(_FILE_STATS).commit()
            self._saved |= new_files
