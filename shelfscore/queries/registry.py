"""Query registry used by the CLI to look up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfscore.queries import (
    collection,
    curation,
    dashboard,
    distributions,
    exploration,
    exports,
    inference,
    quality,
    updates,
)

QUERY_MODULES = (
    collection,
    curation,
    quality,
    exports,
    dashboard,
    exploration,
    distributions,
    inference,
    updates,
)

Query = Callable[[SparkSession, str], DataFrame]


def get_all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
