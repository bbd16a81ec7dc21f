"""Predefined queries over a directory of tables.

Each query takes a SparkSession and the directory containing `students.parquet` and the other tables, and
returns a flat DataFrame. Queries that run a full job write its output to a new directory under
`spark.checkpoint.dir`; call the job directly to choose the output path.

Where a query can be expressed in SQL, the sibling `<topic>_sql` module provides an independent DuckDB
reference implementation that the tests compare against.
"""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    "features",
    "distribution",
    "trend",
    "baskets",
    "exchange",
    "synthesis",
    "profiles",
    "orientation",
    "schools",
    "feeds",
    "reports",
)


def get_query_catalog(topics: Sequence[str] = TOPICS) -> dict[str, Query]:
    """Return the queries (public functions) defined in the given topic modules, keyed by name."""
    modules = (importlib.import_module(f"{__name__}.{topic}") for topic in topics)
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
