"""Named queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

A query that wraps a job runs it with a new output directory under ``spark.checkpoint.dir`` and
returns the output. Where an exact result can be specified, a ``*_SQL`` constant next to the query
provides an independent DuckDB reference implementation, and the tests compare the two results.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions in this package, keyed by name."""
    modules = (
        importlib.import_module(info.name)
        for info in pkgutil.iter_modules(__path__, f"{__name__}.")
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }
