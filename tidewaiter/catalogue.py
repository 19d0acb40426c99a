"""Registry of all predefined queries, keyed by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

PACKAGES = [
    "plans",
    "manifests",
    "tariff",
    "audit",
    "clearance",
    "screening",
    "reporting",
    "models",
    "streaming",
]


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in each package's `queries` module, keyed by name."""
    modules = [import_module(f"tidewaiter.{package}.queries") for package in PACKAGES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
