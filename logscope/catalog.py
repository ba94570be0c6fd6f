"""Registry of built-in queries by name. Each takes a SparkSession and the tables directory."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from logscope.analyses import queries as analyses
from logscope.models import queries as models
from logscope.operators import queries as operators
from logscope.plans import queries as plans
from logscope.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (operators, plans, analyses, streaming, models)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
