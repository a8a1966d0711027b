"""Catalog of predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from trackterm.plans import (
    association,
    corpus,
    deliveries,
    headings,
    learning,
    logs,
    shared_days,
    stations,
    streams,
    tracks,
    traffic,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    association,
    corpus,
    deliveries,
    headings,
    learning,
    logs,
    shared_days,
    stations,
    streams,
    tracks,
    traffic,
)


def available_queries() -> dict[str, Query]:
    """Return all public ``(spark, data_dir)`` functions defined in the query modules, sorted by name."""
    queries = {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
    return dict(sorted(queries.items()))
