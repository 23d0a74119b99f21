"""Row-level validation rules that label each invalid row with its first violation.

Each rule set maps violation names to SQL conditions over typed columns, in evaluation order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit, struct, when

from fillrate.functions import first_matching_condition
from fillrate.functions.text import blank_sql
from fillrate.sources.schemas import INVENTORY, PURCHASES, SALES, SourceSchema
from fillrate.toolkit.joins import broadcast_if_small, lookup_join

ERROR, WARNING = "error", "warning"
DUPLICATE_KEY = "duplicate_key"
LOCATION_STOCK = "location_stock"

# Cross-column conditions, shared with the batch-level checks.
OVER_INVOICED = "quantity_invoiced > quantity_ordered"
OVER_RECEIVED = "qty_received > qty_ordered"
DELIVERED_BEFORE_ORDERED = "delivery_date < order_date"
DEPOT_STOCK_EXCEEDS_ON_HAND = "lagos + ibadan > qty_on_hand"
TOTAL_MISMATCH = (
    "abs(rint(total * 100) / 100 - rint(qty_received * unit_price * 100) / 100) > 0.01D"
)


def sales_rules(is_duplicate_sql: str, schema: SourceSchema = SALES) -> dict[str, str]:
    """Return the sales rules. Rules on ``quantity_invoiced`` are skipped if the schema lacks it."""
    return {
        DUPLICATE_KEY: is_duplicate_sql,
        **{f"non_numeric_{column}": f"{column} IS NULL" for column in schema.numbers},
        "non_positive_quantity": "quantity_ordered <= 0",
        "negative_value": _any_column_sql(schema.numbers, "< 0"),
        "over_invoiced": (
            OVER_INVOICED if "quantity_invoiced" in schema.numbers else "false"
        ),
        "empty_value": _any_name_blank_sql(schema),
    }


def purchase_rules(is_duplicate_sql: str) -> dict[str, str]:
    """Return the purchase order rules."""
    return {
        "empty_value": _any_name_blank_sql(PURCHASES),
        DUPLICATE_KEY: is_duplicate_sql,
        "non_numeric": _any_column_sql(PURCHASES.numbers, "IS NULL"),
        "negative_value": _any_column_sql(PURCHASES.numbers, "< 0"),
        "non_positive_quantity": "qty_ordered <= 0",
        "invalid_date": _any_column_sql(PURCHASES.dates, "IS NULL"),
        "delivery_before_order": DELIVERED_BEFORE_ORDERED,
        "over_received": OVER_RECEIVED,
        "wrong_total": TOTAL_MISMATCH,
    }


def inventory_rules() -> dict[str, str]:
    """Return the inventory rules. The last rule is a warning rather than an error."""
    return {
        "empty_value": _any_name_blank_sql(INVENTORY),
        "non_numeric": _any_column_sql(INVENTORY.numbers, "IS NULL"),
        "negative_value": _any_column_sql(INVENTORY.numbers, "< 0"),
        "invalid_date": _any_column_sql(INVENTORY.dates, "IS NULL"),
        LOCATION_STOCK: DEPOT_STOCK_EXCEEDS_ON_HAND,
    }


def first_violation(schema: SourceSchema, is_duplicate_sql: str = "false") -> Column:
    """Return the name of the first rule that a typed row violates, or null if the row is valid.

    If ``is_duplicate_sql`` is omitted, only the row's own values are validated.
    """
    if schema.name == SALES.name:
        return first_matching_condition(sales_rules(is_duplicate_sql, schema))
    if schema.name == PURCHASES.name:
        return first_matching_condition(purchase_rules(is_duplicate_sql))
    return first_matching_condition(inventory_rules())


def violation_severity(violation: Column) -> Column:
    """Map a violation to ``warning`` or ``error``, or to null if there is no violation."""
    return when(violation == LOCATION_STOCK, WARNING).when(violation.isNotNull(), ERROR)


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return each duplicated key with its ``first_row_no``. Null is treated as a key value."""
    return (
        df.groupBy(key)
        .agg(F.min("row_no").alias("first_row_no"), count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )


def with_violation(
    df: DataFrame, schema: SourceSchema, duplicate_keys: DataFrame | None = None
) -> DataFrame:
    """Add a ``violation`` column to the raw rows. It is null for valid rows.

    For each key, rows after the lowest ``row_no`` are duplicates. Pass ``duplicate_keys`` when
    ``df`` is only a subset of the table; by default it is computed from ``df`` with
    ``find_duplicate_keys`` and broadcast if small, which avoids shuffling ``df`` for the join.
    """
    validated_df = schema.typed(df.withColumn("_delivered", struct("*")))
    is_duplicate_sql = "false"
    if schema.key is not None:
        if duplicate_keys is None:
            duplicate_keys = broadcast_if_small(find_duplicate_keys(df, schema.key))
        validated_df = lookup_join(
            validated_df, duplicate_keys, schema.key, match_nulls=True
        )
        is_duplicate_sql = "row_no > first_row_no"
    validated_df = validated_df.select(
        "_delivered.*", first_violation(schema, is_duplicate_sql).alias("violation")
    )
    # The explode blocks predicate pushdown. Otherwise Spark pushes filters on the violation below
    # the parsing and inlines the parsing into every rule; that plan can take minutes to optimize.
    return validated_df.withColumn("violation", explode(array("violation")))


def find_violating_rows(df: DataFrame, schema: SourceSchema) -> DataFrame:
    """Return the raw rows that violate a rule, with their ``violation``."""
    return with_violation(df, schema).where("violation IS NOT NULL")


def find_duplicate_order_numbers(df: DataFrame, schema: SourceSchema) -> DataFrame:
    """Return duplicated order numbers. One variant means exact duplicates; more mean conflicts."""
    data_cols = [
        column for column in df.columns if column not in ("row_no", "batch_month")
    ]
    variants_df = df.groupBy(data_cols).agg(
        F.min("row_no").alias("_first"),
        F.max("row_no").alias("_last"),
        count("*").alias("_rows"),
    )
    return (
        variants_df.groupBy(
            lit(schema.name).alias("table_name"), col(schema.key).alias("order_number")
        )
        .agg(
            F.min("_first").alias("first_row_no"),
            F.max("_last").alias("last_row_no"),
            (F.sum("_rows") - 1).alias("n_duplicates"),
            count("*").alias("n_variants"),
        )
        .where("n_duplicates > 0")
    )


def _any_column_sql(columns: tuple[str, ...], predicate: str) -> str:
    return " OR ".join(f"{column} {predicate}" for column in columns)


def _any_name_blank_sql(schema: SourceSchema) -> str:
    return " OR ".join(map(blank_sql, schema.names))
