"""Incrementally update read models, processing each id range of an append-only log exactly once."""

from rangefold.operators.fold import Phases, PythonReducer, Reducer
from rangefold.plans.catalog import Catalog
from rangefold.plans.job import Job, JobError, RangeFailed
from rangefold.plans.model import (
    Changes,
    Increment,
    Model,
    Projection,
    Rewriting,
    SqlBody,
    counter_table,
)
from rangefold.registrations.models import (
    ExactRegistrations,
    Registrations,
    SketchedRegistrations,
)
from rangefold.session import build_session
from rangefold.sources.log import ParquetLog, event_log, view_log
from rangefold.sources.store import ConcurrentCommit, Table
from rangefold.sources.stored_log import StoredLog
from rangefold.sources.tables import SCHEMAS
from rangefold.users.changes import StatusChanges
from rangefold.users.status import UserStatus, UserStatusAnyOrder
from rangefold.views.counts import ViewCounts

__all__ = [
    "SCHEMAS",
    "Catalog",
    "Changes",
    "ConcurrentCommit",
    "ExactRegistrations",
    "Increment",
    "Job",
    "JobError",
    "Model",
    "ParquetLog",
    "Phases",
    "Projection",
    "PythonReducer",
    "RangeFailed",
    "Reducer",
    "Registrations",
    "Rewriting",
    "SketchedRegistrations",
    "SqlBody",
    "StatusChanges",
    "StoredLog",
    "Table",
    "UserStatus",
    "UserStatusAnyOrder",
    "ViewCounts",
    "build_session",
    "counter_table",
    "event_log",
    "view_log",
]
