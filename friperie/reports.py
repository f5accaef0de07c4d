"""All ready-made queries by name: the public functions of every package's `queries` module."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "landing",
    "catalog",
    "search",
    "shops",
    "conditions",
    "logs",
    "plans",
    "analytics",
    "markets",
    "models",
    "streaming",
)


def available_queries() -> dict[str, Query]:
    """Every query that takes a session and a data folder."""
    modules = [
        importlib.import_module(f"friperie.{package}.queries") for package in _PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
