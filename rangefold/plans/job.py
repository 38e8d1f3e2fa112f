"""Incremental jobs that update a model by processing each new id range of a log exactly once."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import accumulate, islice

from pyspark.sql import DataFrame

from rangefold.parallel import run_concurrently
from rangefold.plans.definitions import serialise_log, serialise_model
from rangefold.plans.model import Increment, Model
from rangefold.plans.ranges import row_count_range_ends
from rangefold.scratch import new_scratch_path, materialize, working_scope
from rangefold.sources.file_notes import FileStatsIndex
from rangefold.sources.log import RangeStats, Log
from rangefold.sources.store import Parts, Snapshot, Store, Table
from rangefold.sources.tables import conform_to_schema, create_empty_df
from rangefold.streaming.position import StreamPosition

MAX_CONCURRENT_RANGES = 4


class JobError(RuntimeError):
    """The job cannot continue without violating its exactly-once guarantee."""


class RangeFailed(JobError):
    """A strict job encountered invalid rows. Nothing was written, and the cursor is unchanged."""

    def __init__(self, bad_row_stats: RangeStats):
        super().__init__(
            f"the range has {bad_row_stats.rows} bad rows, the first with id {bad_row_stats.first_id}"
        )
        self.bad = bad_row_stats


@dataclass(frozen=True)
class StagedOutput:
    """Output that is written but not yet committed on top of `base`. It is safe to discard."""

    base: Snapshot
    extent: RangeStats = RangeStats()
    written: Parts = field(default_factory=dict)
    grown: Sequence[Table] = ()
    replaced: Sequence[Table] = ()


@dataclass(frozen=True)
class Run:
    """A completed run: its input range statistics, written parts and resulting snapshot."""

    extent: RangeStats
    written: Parts
    stored: Snapshot

    @property
    def cursor(self) -> int | None:
        return self.stored.progress["cursor"]

    def added_to(self, table: Table) -> DataFrame:
        return self.stored.store.scan(table, self.written.get(table.name, ()))


class Job:
    """Stores a model, its quarantine and its cursor in one directory and commits them atomically.

    Progress is not kept on the instance, so a new one for the same directory resumes from the last
    commit. A `strict` job fails a range with invalid rows instead of quarantining them.
    """

    def __init__(self, path: str, log: Log, model: Model, strict: bool = False):
        self.path = str(path)
        self.log = log
        self.model = model
        self.strict = strict
        self.store = Store(log.spark, path)
        self._quarantine = Table(
            "quarantine", f"{log.schema}, reason string", (log.id_column,)
        )
        self._released = Table("released", log.schema, (log.id_column,))
        self._notes: dict[int, FileStatsIndex] = {}

    def create(self, opening: DataFrame | None = None) -> Job:
        """Create the job if it does not exist, seeding it with any `opening` rows (one per key)."""
        snapshot = self.store.latest()
        if not snapshot.progress:
            table = self.model.table
            seed_data = (
                {}
                if opening is None
                else {table: conform_to_schema(opening, table.schema)}
            )
            snapshot.adding(self.store.write_all(seed_data)).commit(
                definition=repr(self.model),
                log=serialise_log(self.log),
                model=serialise_model(self.model),
                strict=self.strict,
                schema=table.schema,
                generation=snapshot.version,
                cursor=None,
                rows_taken=0,
            )
        return self

    def stored(self) -> Snapshot:
        """Return the latest snapshot, validating that it matches this job's model definition."""
        snapshot = self.store.latest()
        if not snapshot.progress:
            raise JobError(f"no job exists in {self.path}; create it first")
        if snapshot.progress["definition"] != repr(self.model):
            raise JobError(
                f"{self.path} was built as {snapshot.progress['definition']}; "
                f"drop it before running it as {self.model!r}"
            )
        return snapshot

    @property
    def cursor(self) -> int | None:
        """The highest id processed so far."""
        return self.stored().progress["cursor"]

    @property
    def checkpoint(self) -> str:
        """The streaming checkpoint location for this job. Dropping the job also resets it."""
        return f"{self.path}/stream-{self.stored().progress['generation']}"

    def read(self) -> DataFrame:
        """Read the model as of the latest commit. Later commits do not affect the result."""
        return self.model.read(self.stored())

    def quarantined(self) -> DataFrame:
        """Return the quarantined log rows, unmodified, each with its rejection `reason`."""
        return self.stored().read(self._quarantine)

    def released(self) -> DataFrame:
        """Return the rows released from quarantine, with their repaired values."""
        return self.stored().read(self._released)

    def replay_quarantine(self, repair: Callable[[DataFrame], DataFrame]) -> RangeStats:
        """Process quarantined rows that are valid after `repair` as one range; return its stats.

        `repair` takes and returns log rows. Rows that it drops, or that fail validation again,
        remain in quarantine unchanged. The model and quarantine are updated atomically, so no row
        is processed twice. The log is not read, and the cursor does not advance.
        """
        if self.model.needs_id_order:
            raise JobError(
                f"{self.model!r} needs id order; mend the log and rebuild instead"
            )
        snapshot, key = self.stored(), self.log.id_column
        quarantined_df = snapshot.read(self._quarantine)
        with working_scope():
            repaired_df = materialize(
                conform_to_schema(
                    repair(quarantined_df.drop("reason")), self.log.schema
                )
            )
            if (
                not repaired_df.select(key)
                .exceptAll(quarantined_df.select(key))
                .isEmpty()
            ):
                raise JobError("a repair may neither repeat rows nor change their ids")
            changes = self.model.changes(Increment(repaired_df, key, snapshot))
            if changes.rejected is not None:
                repaired_df = materialize(
                    repaired_df.join(changes.rejected.select(key), key, "left_anti")
                )
            if not (range_stats := RangeStats.of(repaired_df, key)).rows:
                return range_stats
            appends = {**changes.added, self._released: repaired_df}
            remaining_df = quarantined_df.join(repaired_df, key, "left_anti")
            overwrites = {**changes.replaced, self._quarantine: remaining_df}
            written = self.store.write_all({**appends, **overwrites})
        self._publish(
            StagedOutput(
                snapshot, RangeStats(), written, list(appends), list(overwrites)
            )
        )
        return range_stats

    def pending_rejects(self) -> DataFrame:
        """Return the rows above the cursor that the job will reject."""
        pending = Increment(
            self.log.read(self.cursor), self.log.id_column, self.stored()
        )
        rejected_df = self.model.changes(pending).rejected
        if rejected_df is None:
            return create_empty_df(self.log.spark, self._quarantine.schema)
        return rejected_df

    def backfill(self, up_to: int | None = None) -> Run:
        """Create the job and process the rows already in the log."""
        return self.create().run(up_to)

    def run(self, up_to: int | None = None) -> Run:
        """Process the ids above the cursor, through `up_to` or the end of the log.

        Ids at or below the cursor are never reread, so runs are idempotent.
        """
        return self.commit(self.stage(up_to))

    def stage(self, up_to: int | None = None) -> StagedOutput:
        """Compute and write a run's output without making it visible to readers."""
        snapshot = self.stored()
        cursor = snapshot.progress["cursor"]
        with self._file_notes(snapshot):
            up_to, range_stats = (
                self.log.backlog(cursor) if up_to is None else (up_to, None)
            )
            return self._stage_range(snapshot, cursor, up_to, range_stats)

    def commit(self, staged: StagedOutput) -> Run:
        """Atomically publish the staged output and advance the cursor."""
        return (
            self._publish(staged)
            if staged.extent.rows
            else Run(RangeStats(), {}, staged.base)
        )

    def run_ranges(self, range_ends: Iterable[int]) -> list[Run]:
        """Run up to each of the ascending `range_ends`, committing each range in order.

        A single range rarely saturates a cluster, so several are staged concurrently. If each range
        depends on the previous commit, only their statistics are computed concurrently.
        """
        runs, pending_ends = [], iter(range_ends)
        with self._file_notes(self.stored()):
            while batch_ends := list(islice(pending_ends, MAX_CONCURRENT_RANGES)):
                runs += self._run_together(batch_ends)
        return runs

    def _run_together(self, range_ends: Sequence[int]) -> Iterator[Run]:
        snapshot = self.stored()
        is_sequential = self.model.reads_stored or self.strict
        prepare = (
            self.log.extent if is_sequential else partial(self._stage_range, snapshot)
        )
        ranges = list(
            zip(
                accumulate([snapshot.progress["cursor"], *range_ends], _max_id),
                range_ends,
            )
        )
        results = run_concurrently(
            self.log.spark, [partial(prepare, *bounds) for bounds in ranges]
        )
        for bounds, result in zip(ranges, results):
            staged = (
                self._stage_range(snapshot, *bounds, result)
                if is_sequential
                else result
            )
            yield (run := self.commit(replace(staged, base=snapshot)))
            snapshot = run.stored

    def catch_up(self, max_rows: int, up_to: int | None = None) -> list[Run]:
        """Process the backlog in runs of at most `max_rows` rows, then stop."""
        return self.run_ranges(
            row_count_range_ends(self.log, max_rows, self.cursor, up_to)
        )

    def take_batch(
        self,
        batch_df: DataFrame,
        position: StreamPosition,
        range_stats: RangeStats | None = None,
        digest_df: DataFrame | None = None,
    ) -> None:
        """Apply a micro-batch, skipping it if it was committed before the stream restarted.

        Pass a precomputed `range_stats` or `digest_df` (see `Increment`) to avoid extra scans.
        """
        snapshot = self.stored()
        cursor = snapshot.progress["cursor"]
        if cursor is not None and not StreamPosition.feeds(snapshot.progress):
            raise JobError(
                f"{self.path} has taken id ranges, which a stream would deliver again"
            )
        if position.is_applied(snapshot.progress):
            return
        staged = self._write(
            Increment(batch_df, self.log.id_column, snapshot, range_stats, digest_df)
        )
        first_id = staged.extent.first_id
        if (
            self.model.needs_id_order
            and None not in (cursor, first_id)
            and first_id <= cursor
        ):
            raise JobError(
                f"{self.model!r} needs id order, but {first_id} came after {cursor}"
            )
        self._publish(staged, **position.as_progress())

    def compact(self) -> None:
        """Compact the model to one row per key. Its logical contents and cursor are unchanged."""
        snapshot = self.stored()
        compacted = snapshot.compacted(self.model.table)
        if compacted is not snapshot:
            compacted.commit()

    @contextmanager
    def _file_notes(self, snapshot: Snapshot) -> Iterator[None]:
        """Load the log's file statistics from earlier runs, and save any updates on success."""
        generation = snapshot.progress["generation"]
        if generation not in self._notes:
            self._notes[generation] = FileStatsIndex(
                self.log, f"{self.path}/log-files-{generation}"
            )
        yield
        self._notes[generation].save()

    def _stage_range(
        self,
        snapshot: Snapshot,
        after: int | None,
        up_to: int | None,
        range_stats: RangeStats | None = None,
    ) -> StagedOutput:
        if StreamPosition.feeds(snapshot.progress):
            raise JobError(
                f"{self.path} is fed by a stream; drop it to run it by id ranges"
            )
        if range_stats is not None:
            # The cursor advances to this id, so newer rows must be deferred to the next run.
            up_to = range_stats.last_id
        if _max_id(after, up_to) == after:
            return StagedOutput(snapshot)
        range_df = self.log.read(after, up_to)
        return self._write(
            Increment(range_df, self.log.id_column, snapshot, range_stats)
        )

    def _write(self, increment: Increment) -> StagedOutput:
        with working_scope():
            changes = self.model.changes(increment)
            appends = dict(changes.added)
            if changes.rejected is not None:
                if not self.strict:
                    # Rebalance to avoid writing one small file per task that has rejected rows.
                    rejected_df = conform_to_schema(
                        changes.rejected, self._quarantine.schema
                    ).hint("rebalance")
                    appends[self._quarantine] = rejected_df
                elif (
                    bad_row_stats := RangeStats.of(
                        changes.rejected, increment.id_column
                    )
                ).rows:
                    raise RangeFailed(bad_row_stats)
            write = partial(self.store.write_all, {**appends, **changes.replaced})
            written, range_stats = run_concurrently(
                self.log.spark, [write, lambda: increment.extent]
            )
        return StagedOutput(
            increment.stored,
            range_stats,
            written,
            list(appends),
            list(changes.replaced),
        )

    def _publish(self, staged: StagedOutput, **progress: object) -> Run:
        base_progress = staged.base.progress
        truncated_snapshot = staged.base.replacing(
            {table.name: [] for table in staged.replaced}
        )
        pending_snapshot = truncated_snapshot.adding(staged.written).tidied(
            *staged.grown
        )
        snapshot = pending_snapshot.commit(
            cursor=_max_id(base_progress["cursor"], staged.extent.last_id),
            rows_taken=base_progress["rows_taken"] + staged.extent.rows,
            **progress,
        )
        return Run(staged.extent, staged.written, snapshot)


def _max_id(*ids: int | None) -> int | None:
    return max((row_id for row_id in ids if row_id is not None), default=None)


def make_temp_job(log: Log, model: Model, strict: bool = False) -> Job:
    """Return a job at a new path in the shared scratch directory, without calling `create`."""
    return Job(new_scratch_path(log.spark, model.table.name), log, model, strict)
