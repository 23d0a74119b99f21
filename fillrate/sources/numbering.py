"""Assign load-order row numbers to source rows that have none."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, monotonically_increasing_id

from fillrate.toolkit.joins import broadcast_if_small, lookup_join, union_by_name
from fillrate.toolkit.scratch import materialize

# Row numbers are prefixed with the batch's year and month, so they stay unique and ordered when
# monthly batches are loaded incrementally.
_ROWS_PER_DELIVERY = 10**13


def union_with_row_numbers(*dfs: DataFrame) -> DataFrame:
    """Union file scans and add ``row_no``, ordered by ``batch_month``, file path and position.

    The rows are parsed once and never sorted. Each task numbers the rows of the file splits it
    reads, and only one aggregate row per split is sorted to compute that split's offset.
    """
    position_cols = {
        "_file": col("_metadata.file_path"),
        "_block": col("_metadata.file_block_start"),
        "_record": monotonically_increasing_id(),
    }
    indexed_df = materialize(union_by_name(df.withColumns(position_cols) for df in dfs))
    split_keys = ("batch_month", "_file", "_block")
    window_spec = "PARTITION BY batch_month ORDER BY _file, _block"
    running_count = f"sum(max(_record) - min(_record) + 1) OVER ({window_spec})"
    month_offset = (
        f"(year(batch_month) * 100 + month(batch_month)) * {_ROWS_PER_DELIVERY}"
    )
    offsets_df = indexed_df.groupBy(*split_keys).agg(
        expr(f"{month_offset} + {running_count} - max(_record) AS _shift")
    )
    joined_df = lookup_join(indexed_df, broadcast_if_small(offsets_df), *split_keys)
    return joined_df.withColumn("row_no", expr("_record + _shift")).drop(
        *position_cols, "_shift"
    )
