"""Transform raw sales rows into order lines for training and scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, try_divide

from fillrate.columns import TARGET
from fillrate.errors import InvalidDataError
from fillrate.functions.parsing import DateFormat, to_date
from fillrate.functions.text import is_blank
from fillrate.operators.violations import first_violation, find_duplicate_keys
from fillrate.sources.schemas import ORDER_DATE, SALES, UNINVOICED_SALES, SourceSchema
from fillrate.toolkit.joins import lookup_join
from fillrate.toolkit.ranking import first_per_key


def prepare_sales_lines(sales: DataFrame, with_target: bool = True) -> DataFrame:
    """Parse the numeric sales columns and add ``order_value`` and the unclipped target.

    If ``with_target`` is false, the invoiced quantity is not required and is dropped if present.
    """
    if not with_target:
        return with_order_value(UNINVOICED_SALES.typed(sales.drop("quantity_invoiced")))
    fill_rate = try_divide("quantity_invoiced", "quantity_ordered")
    return with_order_value(SALES.typed(sales)).withColumn(TARGET, fill_rate)


def with_order_value(lines: DataFrame) -> DataFrame:
    """Add ``order_value`` (quantity times unit price), shared by training and scoring."""
    return lines.withColumn("order_value", expr("quantity_ordered * unit_price"))


def valid_lines(sales: DataFrame) -> DataFrame:
    """Return the rows that pass validation: unique by ``so_number``, with a target in [0, 1]."""
    return (
        get_first_row_per_key(prepare_sales_lines(sales), SALES)
        .where("is_valid")
        .drop("is_valid")
    )


def scorable_lines(sales: DataFrame) -> DataFrame:
    """Return the rows that pass validation, ignoring the invoiced quantity and its rules."""
    lines = get_first_row_per_key(
        prepare_sales_lines(sales, with_target=False), UNINVOICED_SALES
    )
    return lines.where("is_valid").drop("is_valid")


def get_open_lines(sales: DataFrame) -> DataFrame:
    """Return the scorable lines whose invoiced quantity is blank, not merely unparseable.

    For the other rows, only the key and row number are shuffled, to detect whether an open row is
    a duplicate.
    """
    if "Quantity_Invoiced" in SALES.missing_headers(sales):
        return scorable_lines(sales)
    lines = scorable_lines(sales.where(is_blank("quantity_invoiced")))
    with_first_row_no = lookup_join(
        lines, find_duplicate_keys(sales, SALES.key), SALES.key
    )
    return with_first_row_no.where(
        "first_row_no IS NULL OR row_no = first_row_no"
    ).drop("first_row_no")


def get_first_row_per_key(typed_rows: DataFrame, schema: SourceSchema) -> DataFrame:
    """Deduplicate by key, keeping the lowest ``row_no``, and add an ``is_valid`` flag.

    An invalid first row still takes precedence over later duplicates, so invalid rows cannot be
    filtered out beforehand. The flag is computed before the shuffle so that only the columns the
    caller uses are shuffled.
    """
    validated = typed_rows.withColumn("is_valid", first_violation(schema).isNull())
    return first_per_key(validated, [schema.key], ["row_no"])


def dated(df: DataFrame) -> DataFrame:
    """Parse the order date of sales rows or lines, dropping rows where it is null or invalid."""
    if ORDER_DATE not in df.columns:
        raise InvalidDataError(
            f"Work by order date needs the sales column {ORDER_DATE}."
        )
    parsed_date = to_date(ORDER_DATE, DateFormat.YEAR_MONTH_DAY)
    return df.withColumn(ORDER_DATE, parsed_date).where(f"{ORDER_DATE} IS NOT NULL")


def outcomes(lines: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the actual fill rate and uninvoiced value of each valid line."""
    shortfall_value = expr("(quantity_ordered - quantity_invoiced) * unit_price")
    return lines.select(
        "so_number",
        TARGET,
        shortfall_value.alias("actual_shortfall_value"),
        *extra_cols,
    )
