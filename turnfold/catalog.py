"""Registry of all queries that run on a data directory."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    "sessions.queries",
    "plans.queries",
    "ingest.queries",
    "audits.queries",
    "analytics.queries",
    "models.queries",
    "streaming.queries",
    "steps.reshaping",
    "steps.per_turn",
    "steps.per_session",
    "steps.storage",
)


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    modules = [import_module(f"turnfold.{name}") for name in QUERY_MODULES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
