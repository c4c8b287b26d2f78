"""Registry of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from blotter.queries import (
    deliveries,
    estimates,
    jobs,
    learning,
    maps,
    profiling,
    quality,
    reports,
    streams,
    timelines,
)

Query = Callable[[SparkSession, str], DataFrame]

TOPIC_MODULES = (
    jobs,
    deliveries,
    reports,
    profiling,
    quality,
    timelines,
    maps,
    estimates,
    learning,
    streams,
)


def all_queries() -> dict[str, Query]:
    """Return every public function defined in the topic modules, keyed by name."""
    return {
        name: function
        for module in TOPIC_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
