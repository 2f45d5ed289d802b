"""Predefined queries over a directory containing one ``<table>.parquet`` per source table.

Every query takes ``(spark, tables_dir)`` and returns a DataFrame. Queries that run a job write its
output to a new scratch directory; call the job directly to choose the directory and settings. Each
query module has a matching ``*_sql`` module with the equivalent DuckDB SQL.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable


def available_queries() -> dict[str, Callable]:
    """Return the public functions of all query modules, keyed by name."""
    names = [
        module.name
        for module in pkgutil.iter_modules(__path__, f"{__name__}.")
        if "sql" not in module.name
    ]
    return {
        name: query
        for module in map(importlib.import_module, names)
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
