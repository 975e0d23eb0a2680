"""Registry of built-in jobs: the public functions of each package's `queries` module."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "plans",
    "sources",
    "quality",
    "reports",
    "history",
    "sentiment",
    "network",
    "learning",
    "streaming",
)


def jobs() -> dict[str, Job]:
    """Return all jobs by name. Each takes a session and a data directory and returns a DataFrame."""
    modules = [import_module(f"starloom.{package}.queries") for package in PACKAGES]
    return {
        name: member
        for module in modules
        for name, member in inspect.getmembers(module, inspect.isfunction)
        if member.__module__ == module.__name__ and not name.startswith("_")
    }
