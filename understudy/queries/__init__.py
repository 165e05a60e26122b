"""Predefined jobs for the marketplace tables. Each takes a SparkSession and a data directory.

Historical data is in the ``shop_*`` tables, and previously generated data is in ``order_batches``
and ``item_batches``. Jobs write any output to a new folder in the shared scratch space. Companion
``*_sql`` modules define equivalent DuckDB queries, which the tests use as a reference.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession


def get_queries_by_name() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Discover all query functions in this package for use by the CLI."""
    module_names = (module.name for module in pkgutil.iter_modules(__path__))
    modules = (
        import_module(f".{name}", __name__)
        for name in module_names
        if _is_query_module(name)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _is_query_module(module_name: str) -> bool:
    return module_name != "tables" and not module_name.endswith("_sql")
