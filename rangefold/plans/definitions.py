"""Serialise log and model definitions so that a job can later be loaded by name alone."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import fields, is_dataclass
from typing import Any

from pyspark.sql import SparkSession

from rangefold.operators.merge import added
from rangefold.plans.model import Model, SqlBody
from rangefold.sources.files import Folder
from rangefold.sources.log import Log, ParquetLog
from rangefold.sources.store import Table
from rangefold.sources.stored_log import StoredLog

Definition = Mapping[str, Any]

_LOG_CLASSES = {"ParquetLog": ParquetLog, "StoredLog": StoredLog}


def serialise_log(log: Log) -> Definition | None:
    """Serialise a log, or return None for a database log to avoid persisting its credentials."""
    for name, log_class in _LOG_CLASSES.items():
        if isinstance(log, log_class):
            path = Folder(log.spark, log.path).qualified()
            return {
                "kind": name,
                "path": path,
                "schema": log.schema,
                "id_column": log.id_column,
            }
    return None


def deserialise_log(spark: SparkSession, definition: Definition) -> Log:
    kwargs = dict(definition)
    return _LOG_CLASSES[kwargs.pop("kind")](spark, **kwargs)


def serialise_model(model: Model) -> Definition | None:
    """Serialise a model to plain data.

    Returns None if the model contains Python code, such as a reducer or a custom merge rule.
    """
    if isinstance(model, SqlBody):
        table = model.table
        if any(rule is not added for rule in table.merge.values()):
            return None
        table_spec = {
            "name": table.name,
            "schema": table.schema,
            "key": list(table.key),
        }
        return {
            "kind": "SqlBody",
            "text": model.text,
            **table_spec,
            "counters": list(table.merge),
        }
    if is_dataclass(model):
        settings = {field.name: getattr(model, field.name) for field in fields(model)}
        if all(
            isinstance(value, str | int | float | None) for value in settings.values()
        ):
            return {"kind": _qualified_name(type(model)), "settings": settings}
    return None


def deserialise_model(definition: Definition) -> Model | None:
    """Deserialise a model, or return None if its class is not already loaded.

    For safety, a stored definition never triggers an import.
    """
    if definition["kind"] == "SqlBody":
        merge_rules = dict.fromkeys(definition["counters"], added)
        table = Table(
            definition["name"],
            definition["schema"],
            tuple(definition["key"]),
            merge_rules,
        )
        return SqlBody(table, definition["text"])
    for model_class in _iter_subclasses(Model):
        if _qualified_name(model_class) == definition["kind"]:
            return model_class(**definition["settings"])
    return None


def _qualified_name(cls: type) -> str:
    return f"{cls.__module__}.{cls.__qualname__}"


def _iter_subclasses(cls: type) -> Iterator[type]:
    for subclass in cls.__subclasses__():
        yield subclass
        yield from _iter_subclasses(subclass)
