"""Registry of the built-in queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from farelake.queries import (
    cards,
    estimates,
    fares,
    fleet,
    models,
    quality,
    ridership,
    steps,
    trips,
    warehouse,
)

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    warehouse,
    steps,
    quality,
    ridership,
    fares,
    fleet,
    cards,
    trips,
    estimates,
    models,
)

QUERIES: dict[str, Query] = {
    name: member
    for module in TOPICS
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and inspect.getmodule(member) is module
    and name[0] != "_"
}


def sql_of(query: Query) -> str | None:
    """Return the query's equivalent DuckDB SQL, or None if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)


def get_query_summary(query: Query) -> str:
    """Return the first line of the query's docstring."""
    return inspect.getdoc(query).splitlines()[0]
