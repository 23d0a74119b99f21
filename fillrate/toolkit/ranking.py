"""Ranking helpers that avoid shuffling a whole table or group into a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, monotonically_increasing_id, row_number

from fillrate.functions import ColumnOrName
from fillrate.toolkit.scratch import checkpoint

# monotonically_increasing_id puts the row index in the low bits and the partition ID above them.
_ROW_BITS = 33


class NumberedRows(NamedTuple):
    """A DataFrame with row numbers, and its total row count."""

    rows: DataFrame
    total: int


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    order_by: Sequence[ColumnOrName],
    limit: int,
    rank_col: str = "rank_no",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1.

    Spark pushes a small limit on ``row_number`` below the shuffle, so each input partition
    contributes at most ``limit`` rows to a skewed group.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, rank).where(f"{rank_col} <= {limit}")


def first_per_key(
    df: DataFrame, keys: Sequence[ColumnOrName], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row per key, treating null as a key. Duplicates are pruned map-side."""
    rank_col = unique_column_name(df, "rank")
    return top_n_per_group(df, keys, order_by, 1, rank_col).drop(rank_col)


def with_position(
    df: DataFrame, order_by: Sequence[ColumnOrName], position_col: str
) -> NumberedRows:
    """Sort the rows and number them consecutively from 1. ``order_by`` must have no ties.

    The sort is range-partitioned and checkpointed, so positions are stable after executor loss.
    Only the per-partition row counts are collected, to compute each partition's offset.
    """
    sorted_df = checkpoint(
        df.orderBy(*order_by).withColumn(position_col, monotonically_increasing_id())
    )
    partition_id_sql = f"CAST(shiftright({position_col}, {_ROW_BITS}) AS INT)"
    partition_sizes = dict(sorted_df.groupBy(expr(partition_id_sql)).count().collect())
    counts = [
        partition_sizes.get(partition_id, 0)
        for partition_id in range(max(partition_sizes, default=0))
    ]
    offsets_sql = ", ".join(f"{offset}L" for offset in accumulate(counts, initial=1))
    position = expr(
        f"array({offsets_sql})[{partition_id_sql}] + {position_col} % {1 << _ROW_BITS}"
    )
    return NumberedRows(
        sorted_df.withColumn(position_col, position), sum(partition_sizes.values())
    )
