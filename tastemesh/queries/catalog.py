"""Discover queries and index them by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tastemesh import queries

Query = Callable[[SparkSession, str], DataFrame]

_SUPPORTING_MODULES = {"catalog", "definitions", "inputs"}


def all_queries() -> dict[str, Query]:
    """Return every public ``(spark, data_dir)`` function in the query modules, keyed by name."""
    queries_by_name = {}
    for module_info in pkgutil.iter_modules(queries.__path__):
        if module_info.name not in _SUPPORTING_MODULES:
            module = importlib.import_module(f"{queries.__name__}.{module_info.name}")
            queries_by_name.update(inspect.getmembers(module, _is_query))
    return dict(sorted(queries_by_name.items()))


def _is_query(member: object) -> bool:
    return (
        inspect.isfunction(member)
        and not member.__name__.startswith("_")
        and list(inspect.signature(member).parameters) == ["spark", "data_dir"]
    )
