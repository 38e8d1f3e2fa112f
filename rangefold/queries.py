"""Discovery of built-in queries: functions that map a session and data directory to a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

_QUERY_MODULES = {
    "views": ("refresh", "loading", "reports", "estimates"),
    "registrations": ("refresh", "upkeep", "reports", "forecast", "anomalies"),
    "users": ("refresh", "writes", "reports", "churn"),
    "plans": ("standard",),
    "safety": ("reports",),
    "quality": ("checks",),
    "streaming": ("feeds",),
}


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the query modules' public functions that take `(spark, data_dir, ...)`, by name."""
    modules = [
        import_module(f"rangefold.{package}.{module_name}")
        for package, module_names in _QUERY_MODULES.items()
        for module_name in module_names
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
