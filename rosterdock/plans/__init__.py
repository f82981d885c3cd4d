"""Prebuilt pipelines ("plans") that run the library on a directory of Parquet tables.

Each plan is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Plans that write tables use a new
directory under ``spark.checkpoint.dir`` and return the data read back from it. Each module has a companion
``*_sql`` module with equivalent DuckDB queries, which the tests use as a reference.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Plan = Callable[[SparkSession, str], DataFrame]


def catalog() -> dict[str, Plan]:
    """Return all plans by name: this package's public functions, excluding the ``inputs`` and ``*_sql`` modules."""
    module_names = [
        module.name for module in pkgutil.iter_modules(__path__, f"{__name__}.")
    ]
    modules = [
        importlib.import_module(name)
        for name in module_names
        if not name.endswith((".inputs", "_sql"))
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
