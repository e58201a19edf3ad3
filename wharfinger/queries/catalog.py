"""Query discovery and lookup by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wharfinger.queries import (
    ad_steps,
    ads,
    file_steps,
    files,
    model_steps,
    predictions,
    readership,
    receivables,
    streams,
)

_MODULES = (
    ads,
    files,
    readership,
    receivables,
    streams,
    predictions,
    ad_steps,
    file_steps,
    model_steps,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public ``(spark, data_dir)`` functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
        if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
