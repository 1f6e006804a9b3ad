"""Registry of named queries. Each takes a SparkSession and a directory of Parquet source tables."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models import queries as models
from tillhouse.plans import queries as plans
from tillhouse.plans import steps
from tillhouse.reports import queries as reports
from tillhouse.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries(*modules: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in `modules` that take `spark`, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and "spark" in inspect.signature(function).parameters
    }


QUERIES = discover_queries(plans, steps, reports, streaming, models)
