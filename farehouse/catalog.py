"""Registry of named queries: every public ``(spark, data_dir)`` function in ``QUERY_MODULES``."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    "plans.queries",
    "plans.steps",
    "audits.queries",
    "reports.queries",
    "streaming.queries",
    "network.queries",
    "estimates.queries",
    "learning.queries",
)


def named_queries() -> dict[str, Query]:
    """Return all queries keyed by name. Each query's docstring describes its purpose."""
    modules = [import_module(f"farehouse.{name}") for name in QUERY_MODULES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
