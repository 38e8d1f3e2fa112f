"""The command line: look after the built-in jobs, and run any ready-made query."""

from __future__ import annotations

import inspect
import json
import sys
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from rangefold.plans.catalog import Catalog
from rangefold.plans.job import Job, JobError
from rangefold.plans.model import SqlBody, counter_table
from rangefold.plans.standard import STANDARD_JOBS
from rangefold.queries import discover_queries
from rangefold.session import build_session
from rangefold.scratch import NoSharedFolder
from rangefold.sources.log import ParquetLog, event_log, link_log, view_log
from rangefold.sources.store import ConcurrentCommit
from rangefold.streaming import runner

_LOG_FACTORIES = {
    "view_events": view_log,
    "domain_events": event_log,
    "stream_links": link_log,
}


def _resolve_job(spark: SparkSession, args: Namespace) -> Job:
    """A built-in job on the given data, or else the job that is stored under the name."""
    catalog = Catalog(spark, args.store)
    if args.data is None:
        stored = catalog[args.job]
        return Job(stored.path, stored.log, stored.model, stored.strict or args.strict)
    if args.job not in STANDARD_JOBS:
        raise JobError(
            f"--data is only for the built-in jobs: {', '.join(STANDARD_JOBS)}"
        )
    open_log, model = STANDARD_JOBS[args.job]
    return Job(catalog.path(args.job), open_log(spark, args.data), model, args.strict)


@contextmanager
def _report_progress(job: Job) -> Iterator[None]:
    before = job.stored().progress["rows_taken"]
    yield
    taken = job.stored().progress["rows_taken"] - before
    print(json.dumps({"rows_taken": taken, "cursor": job.cursor}))


def _write_or_show(rows: DataFrame, args: Namespace) -> None:
    if args.out:
        rows.write.parquet(args.out)
    else:
        rows.show(args.rows, truncate=60)


def create(spark: SparkSession, args: Namespace) -> None:
    """Store a job that adds the result of a SQL text to a table of counters, and backfill it."""
    table = counter_table("totals", dict(args.key), dict(args.counter))
    log = _LOG_FACTORIES[args.log](spark, args.data)
    job = Catalog(spark, args.store).define(args.job, log, SqlBody(table, args.sql))
    with _report_progress(job):
        job.run()


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Take the log's new rows, creating the job first if need be."""
    job = _resolve_job(spark, args).create()
    with _report_progress(job):
        if args.max_rows:
            job.catch_up(args.max_rows, args.up_to)
        else:
            job.run(args.up_to)


def stream(spark: SparkSession, args: Namespace) -> None:
    """Keep the job current from the files that arrive in its log's folder."""
    job = _resolve_job(spark, args).create()
    if not isinstance(job.log, ParquetLog):
        raise JobError(f"{args.job} reads no folder of arriving files; use refresh")
    interval = None if args.once else args.interval
    with _report_progress(job):
        runner.start(job.log.stream(), [job], interval).awaitTermination()


def show(spark: SparkSession, args: Namespace) -> None:
    """Print or export the model, or the rows that it refused."""
    job = _resolve_job(spark, args)
    _write_or_show(job.quarantined() if args.quarantine else job.read(), args)


def status(spark: SparkSession, args: Namespace) -> None:
    """Print the job's definition and progress."""
    print(json.dumps(_resolve_job(spark, args).stored().progress))


def compact(spark: SparkSession, args: Namespace) -> None:
    """Rewrite the model so that it holds each key once."""
    _resolve_job(spark, args).compact()


def drop(spark: SparkSession, args: Namespace) -> None:
    """Forget the model and its cursor, so that the next refresh rebuilds it."""
    print(json.dumps({"dropped": Catalog(spark, args.store).drop(args.job)}))


def unused(spark: SparkSession, args: Namespace) -> None:
    """List the folders that the job no longer reads."""
    for path in _resolve_job(spark, args).store.unused_parts():
        print(path)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query over a data folder."""
    _write_or_show(discover_queries()[args.name](spark, args.data), args)


def _positive(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise ArgumentTypeError(f"{text!r} is no whole number above 0")
    return int(text)


def _typed_column(text: str) -> tuple[str, str]:
    name, _, kind = text.partition(":")
    if not (name and kind):
        raise ArgumentTypeError(f"{text!r} is not NAME:TYPE")
    return name, kind


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="rangefold", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default, spark-submit decides"
    )
    parser.add_argument(
        "--scratch", help="shared folder for working tables (spark.checkpoint.dir)"
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    commands.add_parser("queries", help="List the ready-made queries.").set_defaults(
        action=None
    )

    def command(
        action: Callable, on_job: bool = True, reads_data: bool = False
    ) -> ArgumentParser:
        sub = commands.add_parser(
            action.__name__, help=action.__doc__, description=action.__doc__
        )
        sub.set_defaults(action=action, data=None, strict=False)
        if on_job:
            sub.add_argument(
                "job", help=f"a stored job, or one of {', '.join(STANDARD_JOBS)}"
            )
            sub.add_argument(
                "--store", required=True, help="folder that holds the jobs"
            )
        if reads_data:
            needed = action in (create, query)
            sub.add_argument(
                "--data", required=needed, help="folder that holds the input tables"
            )
        if action in (refresh, stream):
            sub.add_argument("--strict", action="store_true", help="fail on a bad row")
        return sub

    def add_output(sub: ArgumentParser) -> ArgumentParser:
        sub.add_argument("--out", help="write all rows to this new Parquet folder")
        sub.add_argument(
            "--rows", type=int, default=20, help="rows to print without --out"
        )
        return sub

    sub = command(create, reads_data=True)
    sub.add_argument("--log", choices=_LOG_FACTORIES, required=True)
    sub.add_argument(
        "--sql", required=True, help="SELECT of keys, then counters, FROM {log}"
    )
    for option in ("--key", "--counter"):
        sub.add_argument(
            option, type=_typed_column, nargs="+", required=True, metavar="NAME:TYPE"
        )

    sub = command(refresh, reads_data=True)
    sub.add_argument("--up-to", type=int, help="highest id to take")
    sub.add_argument(
        "--max-rows", type=_positive, help="commit in steps of this many rows"
    )

    sub = command(stream, reads_data=True)
    sub.add_argument("--interval", default=runner.REFRESH_INTERVAL)
    sub.add_argument("--once", action="store_true", help="stop when caught up")

    add_output(command(show)).add_argument("--quarantine", action="store_true")
    for action in (status, compact, drop, unused):
        command(action)

    sub = add_output(command(query, on_job=False, reads_data=True))
    sub.add_argument("name", choices=discover_queries(), metavar="name")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    if args.action is None:
        for name, function in discover_queries().items():
            print(f"{name}: {inspect.getdoc(function).splitlines()[0]}")
        return 0
    settings = {"spark.checkpoint.dir": args.scratch} if args.scratch else {}
    try:
        args.action(
            SparkSession.getActiveSession() or build_session(args.master, settings),
            args,
        )
    except (JobError, ConcurrentCommit, NoSharedFolder, AnalysisException) as problem:
        print(problem, file=sys.stderr)
        return 1
    return 0
