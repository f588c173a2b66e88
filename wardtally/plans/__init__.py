"""Predefined queries over a dataset directory, each mapping ``(spark, data_dir)`` to a DataFrame.

Each query binds an operator or job to the dataset's tables. Queries that persist data write to a
new directory under ``spark.checkpoint.dir``.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wardtally.plans import (
    archive,
    audits,
    counters,
    intake,
    models,
    patients,
    reports,
    steps,
    streams,
    trends,
    waits,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    intake,
    reports,
    counters,
    archive,
    audits,
    trends,
    waits,
    patients,
    streams,
    models,
    steps,
)


def catalog() -> dict[str, Query]:
    """Return all public queries, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
