"""Catalog of named jobs. Each has its own directory and cursor, and several may share a log."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

from rangefold.plans.definitions import deserialise_model, deserialise_log
from rangefold.plans.job import Job, JobError, Run
from rangefold.plans.model import Model
from rangefold.sources.log import Log
from rangefold.sources.store import Store


class Catalog:
    """A registry of the jobs stored under one root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._jobs: dict[str, Job] = {}

    def __getitem__(self, name: str) -> Job:
        """Return the job registered on this instance, or load it from its stored definition."""
        return self._jobs.get(name) or self._load(name)

    def _load(self, name: str) -> Job:
        progress = Store(self.spark, self.path(name)).latest().progress
        if not progress:
            raise JobError(f"no job exists in {self.path(name)}; create it first")
        log = progress.get("log")
        model = progress.get("model")
        if not (log and model and (model := deserialise_model(model))):
            raise JobError(
                f"{name} needs Python code or a database login; define it again"
            )
        return Job(
            self.path(name), deserialise_log(self.spark, log), model, progress["strict"]
        )

    def path(self, name: str) -> str:
        if not re.fullmatch(r"[A-Za-z0-9][\w-]*", name, re.ASCII):
            raise ValueError(
                f"{name!r} is no job name; use letters, digits, '-' and '_'"
            )
        return f"{self.root}/{name}"

    def define(self, name: str, log: Log, model: Model, strict: bool = False) -> Job:
        """Create and register the job, reusing any state already stored under this name."""
        self._jobs[name] = Job(self.path(name), log, model, strict).create()
        return self._jobs[name]

    def run(self, name: str, up_to: int | None = None) -> Run:
        return self[name].run(up_to)

    def drop(self, name: str) -> bool:
        """Drop a job's tables and progress in one commit, and return whether the job existed.

        No files are deleted, so in-flight queries on the old model can still finish.
        """
        self._jobs.pop(name, None)
        snapshot = Store(self.spark, self.path(name)).latest()
        if snapshot.progress:
            snapshot.emptied().commit()
        return bool(snapshot.progress)

    def rebuild(self, name: str, log: Log, model: Model, strict: bool = False) -> Job:
        """Drop the job if it exists, recreate it and replay the entire log."""
        self.drop(name)
        self.define(name, log, model, strict).run()
        return self[name]
