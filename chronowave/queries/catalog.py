"""Registry of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from chronowave.queries import (
    channels,
    evaluation,
    preparation,
    recordings,
    scoring,
    streams,
    studies,
    training,
)

_MODULES = (
    recordings,
    preparation,
    channels,
    training,
    studies,
    scoring,
    evaluation,
    streams,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def get_sql_statement(name: str) -> str | None:
    """Return the DuckDB SQL equivalent of the named query, or ``None`` if it has none."""
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)
