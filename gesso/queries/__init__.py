"""Predefined queries. Each takes a Spark session and a folder of input tables and returns a DataFrame."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    "loading",
    "dimensions",
    "warehouse",
    "inserts",
    "repairs",
    "streams",
    "marts",
    "audits",
    "profiles",
    "trends",
    "geography",
    "affinities",
    "matching",
    "networks",
    "learning",
)


def all_queries() -> dict[str, Query]:
    """Return all queries by name: public functions in `QUERY_MODULES` that take `spark` and `folder` first."""
    modules = [
        importlib.import_module(f"{__name__}.{module_name}")
        for module_name in QUERY_MODULES
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "folder"]
    }
