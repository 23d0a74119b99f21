"""Registry of the predefined queries, used by the CLI to look them up by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fillrate.plans import (
    diagnostics,
    evaluation,
    features,
    ingest,
    monitoring,
    scoring,
    streams,
    training,
    validation,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    ingest,
    validation,
    features,
    training,
    scoring,
    evaluation,
    diagnostics,
    monitoring,
    streams,
)


def discover_queries() -> dict[str, Query]:
    """Return the query module functions with the signature ``(spark, data_dir)``, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
