"""Registry of named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from careratio.queries import (
    commentary,
    dashboard,
    estimates,
    history,
    loading,
    profiling,
    quality,
    reports,
    streams,
    views,
)

_MODULES = (
    loading,
    quality,
    profiling,
    views,
    reports,
    dashboard,
    commentary,
    history,
    streams,
    estimates,
)


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
