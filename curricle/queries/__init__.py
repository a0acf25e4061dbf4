"""Predefined queries that expose each job and report as a function of a Spark session and a landing folder.

Queries that write data use a new warehouse under `spark.checkpoint.dir` and return the data read back from it.
Inputs that a query does not write itself are computed from the landing folder on the fly.

Most queries have a `.sql` file of the same name alongside them. It contains an independent reference
implementation in DuckDB SQL, and the tests compare the two results.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all queries (the public functions of this package's subpackages), keyed by name."""
    package_names = (
        module.name
        for module in pkgutil.iter_modules(__path__, f"{__name__}.")
        if module.ispkg
    )
    return {
        name: function
        for package in map(importlib.import_module, package_names)
        for name, function in inspect.getmembers(package, inspect.isfunction)
        if function.__module__ == package.__name__ and not name.startswith("_")
    }
