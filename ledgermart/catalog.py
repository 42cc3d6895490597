"""Discovers queries and indexes them by name.

A query is a public function in a package's `queries` module. It takes a SparkSession and the
directory containing the input tables, and returns a DataFrame.
"""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]

PACKAGES = (
    "plans",
    "sources",
    "cleaning",
    "marts",
    "quality",
    "analytics",
    "incremental",
    "streaming",
    "models",
)


def all_queries() -> dict[str, Query]:
    """Return all queries keyed by name, in package order."""
    modules = (
        importlib.import_module(f"ledgermart.{package}.queries") for package in PACKAGES
    )
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
