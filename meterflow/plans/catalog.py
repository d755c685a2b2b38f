"""Discovery of the named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from meterflow.plans import (
    demand,
    fleet,
    ingestion,
    lake,
    learning,
    loggers,
    monitoring,
    quality,
    serving,
    sites,
)

_QUERY_MODULES = (
    ingestion,
    lake,
    serving,
    loggers,
    sites,
    monitoring,
    fleet,
    demand,
    quality,
    learning,
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the query modules that are annotated to return a DataFrame, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and function.__annotations__.get("return") is DataFrame
        and not name.startswith("_")
    }
