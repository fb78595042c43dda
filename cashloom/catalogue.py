"""Query registry. Each query takes a SparkSession and a data directory, and returns a DataFrame."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

AREAS = (
    "intake",
    "ledger",
    "plans",
    "posting",
    "reconcile",
    "compare",
    "history",
    "discovery",
    "reports",
    "learning",
    "streaming",
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of each area's ``queries`` module, keyed by name."""
    modules = [import_module(f"cashloom.{area}.queries") for area in AREAS]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
