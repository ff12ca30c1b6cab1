"""Discovery and lookup of the predefined queries by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from inkmill import plans

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return this package's public functions that take ``(spark, folder)``, keyed by name."""
    queries = {}
    for module_info in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        for name, member in vars(importlib.import_module(module_info.name)).items():
            if name.startswith("_") or not inspect.isfunction(member):
                continue
            has_query_signature = list(inspect.signature(member).parameters) == [
                "spark",
                "folder",
            ]
            if member.__module__ == module_info.name and has_query_signature:
                queries[name] = member
    return dict(sorted(queries.items()))


def get_sql_definition(query: Query) -> str | None:
    """Return a query's DuckDB reference SQL, or ``None`` if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
