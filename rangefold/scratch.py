"""Scratch tables in the cluster's shared checkpoint directory."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import ParamSpec
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from rangefold.sources.files import NO_SUCCESS_MARKER_OPTIONS, Folder

LOCAL_CHECKPOINT_DIR_ENV_VAR = "RANGEFOLD_LOCAL_CHECKPOINT_DIR"

Arguments = ParamSpec("Arguments")

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("clean_up", default=None)


class NoSharedFolder(RuntimeError):
    """Raised when the session has no checkpoint directory configured for scratch tables."""


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`.

    A session that runs in one process may name it in `RANGEFOLD_LOCAL_CHECKPOINT_DIR` instead.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root and sc.master.partition("[")[0] == "local":
        root = os.environ.get(LOCAL_CHECKPOINT_DIR_ENV_VAR)
    if not root:
        raise NoSharedFolder(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_scratch_root(spark)}/rangefold/{prefix}-{uuid4().hex}"


class _ScratchDir(Folder):
    """A directory with a generated unique path, and therefore the only kind that is safe to delete."""

    def __init__(self, spark: SparkSession):
        super().__init__(spark, new_scratch_path(spark, "pinned"))

    def remove(self) -> None:
        self._files.delete(self._root, True)


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a shared Parquet table and read it back.

    This truncates lineage, freezes nondeterministic values and survives executor loss. It also
    gives the planner accurate size statistics for deciding whether to broadcast the result.
    """
    return _materialize_in_scope(_cleanup_stack.get(), df)


def _materialize_in_scope(stack: ExitStack | None, df: DataFrame) -> DataFrame:
    scratch_dir = _ScratchDir(df.sparkSession)
    if stack:
        stack.callback(scratch_dir.remove)
    df.write.options(**NO_SUCCESS_MARKER_OPTIONS).parquet(scratch_dir.path)
    return df.sparkSession.read.schema(df.schema).parquet(scratch_dir.path)


def settled(function: Callable[Arguments, DataFrame]) -> Callable[Arguments, DataFrame]:
    """Decorate a function to materialize its result and clean up its intermediate tables and caches."""

    @wraps(function)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> DataFrame:
        outer_stack = _cleanup_stack.get()
        with working_scope():
            return _materialize_in_scope(outer_stack, function(*args, **kwargs))

    return wrapper


def cache_in_scope(df: DataFrame) -> DataFrame:
    """Cache a DataFrame shared by several outputs until the enclosing `working_scope` exits.

    Lineage is preserved, so partitions lost with an executor are recomputed.
    """
    if stack := _cleanup_stack.get():
        stack.callback(df.persist().unpersist)
    return df


@contextmanager
def working_scope() -> Iterator[None]:
    """Release data materialized or cached in the block, so long-running jobs do not leak storage."""
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield
