"""Query discovery and lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tenderlake.queries import (
    analytics,
    audits,
    bronze,
    collection,
    gold,
    operations,
    predictions,
    sectors,
    silver,
    streams,
)

_MODULES = (
    *(collection, bronze, silver, gold, operations),
    *(streams, audits, analytics, sectors, predictions),
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
