"""Registry of built-in queries. Each query takes a SparkSession and a directory of input tables."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    "plans.queries",
    "quality.queries",
    "maintenance.queries",
    "analytics.queries",
    "models.queries",
    "streaming.queries",
    "steps.storage",
    "steps.rows",
    "steps.columns",
)


def queries() -> dict[str, Query]:
    """Return all functions in the query modules with the signature ``(spark, data_dir)``, keyed by name."""
    registry = {}
    for module in _MODULES:
        for name, member in vars(importlib.import_module(f"marquee.{module}")).items():
            if inspect.isfunction(member) and list(
                inspect.signature(member).parameters
            ) == ["spark", "data_dir"]:
                registry[name] = member
    return registry
