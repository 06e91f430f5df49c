"""Registry of the built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from restframe.queries import (
    calls,
    catalog,
    channels,
    collections,
    media,
    streams,
    traffic,
    writes,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    return {
        name: function
        for module in (
            catalog,
            calls,
            collections,
            writes,
            media,
            channels,
            streams,
            traffic,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
