"""Join helpers that tolerate skewed join keys."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    col,
    expr,
    last,
    lit,
    struct,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from fillrate.toolkit.ranking import unique_column_name
from fillrate.toolkit.scratch import materialize_with_metrics

# Maximum size of a broadcast table, in uncompressed bytes.
BROADCAST_THRESHOLD_BYTES = 128 << 20


def broadcast_if_small(
    df: DataFrame, limit: int = BROADCAST_THRESHOLD_BYTES
) -> DataFrame:
    """Materialize a lookup table and add a broadcast hint if it is at most ``limit`` bytes.

    Intended for ``lookup_join`` tables that grow with the catalogue. Broadcasting avoids shuffling
    the large side and makes key skew harmless. Larger tables are returned without the hint and
    ``lookup_join`` shuffles. Select the needed columns first, since all of them are written. Either
    way, the result no longer depends on the table's source files.
    """
    row_size_sql = _record_size_sql(df.schema)
    materialized_df, (size_bytes,) = materialize_with_metrics(
        df, expr(f"nvl(sum({row_size_sql}), 0)")
    )
    return broadcast(materialized_df) if size_bytes <= limit else materialized_df


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    *keys: str,
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Join ``rows`` to a lookup table on ``keys``.

    If the table is too large to broadcast, adaptive query execution (AQE) splits skewed partitions.
    It only does so when both sides of the join come directly from a shuffle, which is not the case
    for a table just aggregated by the join key. Null-safe equality requires a different partitioning
    from that aggregation, so each side gets its own shuffle and skew handling applies.

    Consecutive lookups on the same key would reuse one partitioning and disable skew handling again;
    join the two lookup tables first and do a single lookup.
    """
    if not match_nulls:
        lookup_df = lookup_df.where(" AND ".join(f"{key} IS NOT NULL" for key in keys))
    aliases = {key: unique_column_name(rows, f"looked_up_{key}") for key in keys}
    join_condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return rows.join(lookup_df.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def with_keys_of(rows: DataFrame, others: DataFrame, key: str) -> DataFrame:
    """Null-safe semi-join ``rows`` to ``others``, broadcasting small key sets to avoid a shuffle."""
    keys_df = broadcast_if_small(others.select(key).distinct())
    return lookup_join(rows, keys_df, key, how="left_semi", match_nulls=True)


def as_of_join(
    left_df: DataFrame, history_df: DataFrame, key: str, date_col: str, known_from: str
) -> DataFrame:
    """Join each row to the latest ``history_df`` row for its key strictly before ``date_col``.

    Both sides must have at most one row per key and date. Each window partition is then bounded by
    the number of dates, regardless of how many order lines the key has.
    """
    return as_of_join_many(left_df, {known_from: history_df}, key, date_col)


def as_of_join_many(
    left_df: DataFrame, histories: Mapping[str, DataFrame], key: str, date_col: str
) -> DataFrame:
    """Apply ``as_of_join`` to several histories, keyed by date column name, in a single shuffle."""

    def pack_history(name: str, known_from: str, history_df: DataFrame) -> DataFrame:
        payload = struct(
            *(column for column in history_df.columns if column != key)
        ).alias(name)
        return history_df.select(
            key, col(known_from).alias(date_col), payload, expr("true AS _is_entry")
        )

    struct_names = [f"_entry_{i}" for i in range(len(histories))]
    timeline_df = union_by_name(
        [left_df, *map(pack_history, struct_names, histories, histories.values())]
    )
    # Left rows sort before history rows with the same date, which excludes same-day matches.
    window = Window.partitionBy(key).orderBy(date_col, asc_nulls_first("_is_entry"))
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        timeline_df.withColumns(
            {
                name: last(name, ignorenulls=True).over(running_window)
                for name in struct_names
            }
        )
        .where("_is_entry IS NULL")
        .select(*left_df.columns, *(f"{name}.*" for name in struct_names))
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def add_missing_columns(rows: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Add a null column for each column found only in ``reference_df``, using just its schema."""
    missing_fields = (
        field for field in reference_df.schema if field.name not in rows.columns
    )
    return rows.withColumns(
        {field.name: lit(None).cast(field.dataType) for field in missing_fields}
    )


def _record_size_sql(schema: StructType, prefix: str = "") -> str:
    """Build SQL for the uncompressed size of a row, or of the nested struct at ``prefix``."""
    field_refs = (f"{prefix}`{name.replace('`', '``')}`" for name in schema.names)
    return " + ".join(
        ["8L", *map(_value_size_sql, field_refs, (field.dataType for field in schema))]
    )


def _value_size_sql(value: str, kind: DataType) -> str:
    """Build SQL for the size of a value: an 8-byte slot plus any variable-length data."""
    match kind:
        case StringType() | BinaryType():
            return f"8L + coalesce(octet_length({value}), 0)"
        case ArrayType():
            item_size_sql = _value_size_sql("item", kind.elementType)
            return f"8L + coalesce(aggregate({value}, 8L, (total, item) -> total + {item_size_sql}), 0)"
        case MapType():
            entry_type = (
                StructType().add("key", kind.keyType).add("value", kind.valueType)
            )
            return _value_size_sql(f"map_entries({value})", ArrayType(entry_type))
        case StructType():
            return _record_size_sql(kind, f"{value}.")
        case _:
            return "8L"
