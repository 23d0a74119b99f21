"""Schemas for the three source tables and the scoring and review logs.

Sources are loaded and validated as strings. Internal column names are the lowercased CSV headers.
The loader adds ``row_no``, the row's position in load order, and ``batch_month``, the monthly
batch the row arrived in.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame

from fillrate.errors import InvalidDataError
from fillrate.functions.parsing import DateFormat, to_date, to_number


@dataclass(frozen=True)
class SourceSchema:
    """Required columns and constraints for a source table.

    ``title`` is the display name used in messages, ``names`` lists the columns that must not be
    blank, ``key`` is the expected unique key, and the ``order_quantity`` column must be positive.
    """

    name: str
    title: str
    headers: tuple[str, ...]
    names: tuple[str, ...]
    numbers: tuple[str, ...]
    dates: tuple[str, ...] = ()
    date_layout: DateFormat = DateFormat.YEAR_MONTH_DAY
    key: str | None = None
    order_quantity: str | None = None

    @property
    def columns(self) -> list[str]:
        """The internal (lowercase) names of the required columns."""
        return [header.lower() for header in self.headers]

    def missing_headers(self, df: DataFrame) -> list[str]:
        """Return the sorted required headers missing from ``df``, without running a Spark job."""
        actual_columns = {column.lower() for column in df.columns}
        return sorted(
            header for header in self.headers if header.lower() not in actual_columns
        )

    def missing_message(self, headers: str) -> str:
        """Format the error message for missing headers."""
        return f"{self.title} is missing required columns: {headers}."

    def require_columns(self, df: DataFrame) -> None:
        """Raise ``InvalidDataError`` listing the missing required columns, if there are any."""
        missing = self.missing_headers(df)
        if missing:
            raise InvalidDataError(self.missing_message(", ".join(missing)))

    def typed(self, df: DataFrame) -> DataFrame:
        """Parse the numeric and date columns, skipping those that are already of date type."""
        self.require_columns(df)
        dtypes = {column.lower(): dtype for column, dtype in df.dtypes}
        unparsed_date_cols = [
            column for column in self.dates if dtypes[column] != "date"
        ]
        return df.withColumns(
            {column: to_number(column) for column in self.numbers}
            | {
                column: to_date(column, self.date_layout)
                for column in unparsed_date_cols
            }
        )


class MissingColumns(NamedTuple):
    """Sorted required headers missing from at least one of a source's files in a monthly batch."""

    schema: SourceSchema
    batch_month: date
    headers: tuple[str, ...]

    @property
    def message(self) -> str:
        """The error message listing the missing columns."""
        return self.schema.missing_message(", ".join(self.headers))


INVENTORY = SourceSchema(
    name="product_inventory",
    title="Product_Inventory",
    headers=(
        "Product_Name",
        "Product_Category",
        "Sales_Price",
        "Cost",
        "Qty_On_Hand",
        "Lagos",
        "Ibadan",
        "Vendors",
        "Class",
        "Responsible",
        "Date_Added",
    ),
    names=("product_name", "vendors"),
    numbers=("sales_price", "cost", "qty_on_hand", "lagos", "ibadan"),
    dates=("date_added",),
)

PURCHASES = SourceSchema(
    name="purchase_orders",
    title="Purchase_Orders",
    headers=(
        "PO_Number",
        "Order_Date",
        "Delivery_Date",
        "Vendor",
        "Product_Name",
        "Qty_Ordered",
        "Qty_Received",
        "Unit_Price",
        "Total",
    ),
    names=("po_number", "vendor", "product_name"),
    numbers=("qty_ordered", "qty_received", "unit_price", "total"),
    dates=("order_date", "delivery_date"),
    date_layout=DateFormat.DAY_MONTH_YEAR,
    key="po_number",
    order_quantity="qty_ordered",
)

SALES = SourceSchema(
    name="sales_invoiced",
    title="Sales_Invoiced",
    headers=(
        "SO_Number",
        "Pharmacy_Name",
        "Product",
        "Quantity_Ordered",
        "Quantity_Invoiced",
        "Unit_Price",
    ),
    names=("so_number", "pharmacy_name", "product"),
    numbers=("quantity_ordered", "quantity_invoiced", "unit_price"),
    key="so_number",
    order_quantity="quantity_ordered",
)

# Sales schema for scoring. The invoice may not exist yet, so Quantity_Invoiced is not required.
UNINVOICED_SALES = replace(
    SALES,
    headers=("SO_Number", "Pharmacy_Name", "Product", "Quantity_Ordered", "Unit_Price"),
    numbers=("quantity_ordered", "unit_price"),
)

SOURCE_SCHEMAS = (INVENTORY, PURCHASES, SALES)

# Optional sales column holding the order date, in year-month-day format.
ORDER_DATE = "sales_order_date"


def _build_raw_ddl(schema: SourceSchema) -> str:
    row_no_field = ["row_no BIGINT"] if schema.key else []
    string_fields = [f"{column} STRING" for column in schema.columns]
    return ", ".join([*row_no_field, *string_fields, "batch_month DATE"])


# DDL for each input table's required columns. Streaming reads use it, as they cannot infer schemas.
TABLE_SCHEMAS = {
    **{schema.name: _build_raw_ddl(schema) for schema in SOURCE_SCHEMAS},
    "csv_uploads": (
        "file_id BIGINT, source_name STRING, file_name STRING, uploaded_at TIMESTAMP_NTZ, "
        "content STRING"
    ),
    "model_registry": (
        "model_version BIGINT, model_type STRING, trained_at TIMESTAMP_NTZ, "
        "deployment_stage STRING, baseline_mae DOUBLE, holdout_mae DOUBLE, approved_by STRING"
    ),
    "score_requests": "request_id BIGINT, received_at TIMESTAMP_NTZ, body STRING",
    "prediction_log": (
        "prediction_id BIGINT, so_number STRING, product STRING, pharmacy_name STRING, "
        "quantity_ordered DOUBLE, unit_price DOUBLE, raw_score DOUBLE, model_version BIGINT, "
        "prediction_timestamp TIMESTAMP_NTZ"
    ),
    "review_decisions": (
        "decision_id BIGINT, so_number STRING, human_decision STRING, adjusted_quantity STRING, "
        "reviewer STRING, review_notes STRING, review_timestamp TIMESTAMP_NTZ, "
        "final_outcome STRING, vendor_follow_up BOOLEAN, data_issue BOOLEAN"
    ),
}
