"""Discover the built-in queries by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "larder.plans.cleaning",
    "larder.plans.analysis",
    "larder.plans.quality",
    "larder.plans.repair",
    "larder.plans.intake",
    "larder.plans.changes",
    "larder.plans.models",
    "larder.streaming",
)


def all_queries() -> dict[str, Query]:
    """Return all public ``(spark, data_dir)`` functions in the job packages, keyed by name."""
    queries = {}
    for package in map(importlib.import_module, _PACKAGES):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            functions = inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            )
            queries |= {
                name: query
                for name, query in functions
                if _is_query(query, module_info.name)
            }
    return queries


def _is_query(function: Callable, module_name: str) -> bool:
    return (
        function.__module__ == module_name
        and not function.__name__.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    )
