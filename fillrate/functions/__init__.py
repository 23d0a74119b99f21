"""Column expressions that use only Spark built-ins, so they run entirely in the JVM."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``; return a ``Column`` unchanged."""
    return col(value) if isinstance(value, str) else value


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR; return false if there are none."""
    return reduce(or_, conditions, lit(False))


def first_matching_condition(conditions: Mapping[str, str]) -> Column:
    """Return the name of the first SQL condition that is true, or null if none is."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{name}'" for name, condition in conditions.items()
    )
    return expr(f"CASE {when_clauses} END")
