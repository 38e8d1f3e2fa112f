"""Replay stored rows as a file stream, to backfill or test a streaming job."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from rangefold.plans.ranges import (
    DEFAULT_RUN_COUNT,
    equal_width_range_ends,
    range_number,
)
from rangefold.scratch import new_scratch_path
from rangefold.sources.files import Folder
from rangefold.sources.log import Log, stream_files
from rangefold.streaming import runner


class StreamReplay:
    """Stages rows in batches, numbered 1 to `batches`, outside the source directory of `stream`.

    Each batch is a directory of files, written and read in parallel and delivered by one rename.
    """

    def __init__(self, rows: DataFrame, schema: str, batch_no: Column, batches: int):
        spark = rows.sparkSession
        self._batches = batches
        self._folder = Folder(spark, new_scratch_path(spark, "replay"))
        writer = rows.withColumn("batch_no", batch_no).write.partitionBy("batch_no")
        writer.parquet(f"{self._folder.path}/waiting")
        self._folder.make("arrived")
        self.stream = stream_files(spark, f"{self._folder.path}/arrived", schema)

    @classmethod
    def in_id_order(cls, log: Log, batches: int = DEFAULT_RUN_COUNT) -> StreamReplay:
        batch_no = range_number(log.id_column, equal_width_range_ends(log, batches))
        return cls(log.read(), log.schema, batch_no, batches)

    def deliver(self, batch_no: int) -> bool:
        """Move a staged batch into the source directory and return whether it has any rows."""
        staged_path = f"waiting/batch_no={batch_no}"
        if has_rows := self._folder.exists(staged_path):
            self._folder.move(staged_path, f"arrived/{batch_no}")
        return has_rows

    def feed(
        self,
        sinks: Sequence[runner.Sink],
        stream: DataFrame | None = None,
        interval: str = runner.REFRESH_INTERVAL,
    ) -> None:
        """Replay each batch to `sinks` through `self.stream`, or a `stream` derived from it.

        The query is triggered every `interval`, but stops after each batch and restarts from its
        checkpoint for the next. This avoids waiting for the trigger and preserves batch boundaries,
        even on file systems without atomic directory renames.
        """
        for batch_no in range(1, self._batches + 1):
            if self.deliver(batch_no):
                runner.run_one_batch(
                    self.stream if stream is None else stream, sinks, interval
                )
