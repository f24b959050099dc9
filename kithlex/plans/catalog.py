"""Registry of built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from kithlex.plans import (
    adjacency,
    maintenance,
    models,
    network,
    recommendations,
    runs,
    streams,
    words,
)

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (
    adjacency,
    recommendations,
    network,
    words,
    runs,
    maintenance,
    streams,
    models,
)

QUERIES: dict[str, Query] = {
    name: function
    for module in MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
