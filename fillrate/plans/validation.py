"""Data quality checks on the source tables at batch, key and row level."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fillrate.jobs.screening import validate
from fillrate.operators import coverage, validation, violations
from fillrate.settings import LENIENT_SETTINGS
from fillrate.sources.schemas import INVENTORY, PURCHASES, SALES, SourceSchema
from fillrate.sources.tables import DataFolder
from fillrate.toolkit.scratch import create_scratch_dir


def validate_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all validation findings and return the pass/fail status of each monthly batch."""
    return validate(
        DataFolder(spark, data_dir).sources, create_scratch_dir(spark), LENIENT_SETTINGS
    ).verdicts


def validation_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the findings behind the ``validate_all`` results, with human-readable messages."""
    return validation.findings(
        validation.check_sources(DataFolder(spark, data_dir).sources)
    )


def validate_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count inventory rule violations per monthly batch."""
    return _table_findings(DataFolder(spark, data_dir).inventory, INVENTORY)


def validate_purchase_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchase order rule violations per monthly batch."""
    return _table_findings(DataFolder(spark, data_dir).purchases, PURCHASES)


def validate_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales rule violations per monthly batch."""
    return _table_findings(DataFolder(spark, data_dir).sales, SALES)


def validate_cross_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count products and vendors missing from a referenced table per batch, with sample keys."""
    return coverage.coverage_findings(
        coverage.delivered_keys(DataFolder(spark, data_dir).sources)
    )


def uncovered_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unmatched products and vendors with affected row counts, for fixing master data."""
    return coverage.uncovered_keys(DataFolder(spark, data_dir).sources)


def sales_row_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invalid sales row with the first rule it violates."""
    violations_df = violations.find_violating_rows(
        DataFolder(spark, data_dir).sales, SALES
    )
    return violations_df.select("row_no", "so_number", "batch_month", "violation")


def purchase_row_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invalid purchase order with the first rule it violates."""
    violations_df = violations.find_violating_rows(
        DataFolder(spark, data_dir).purchases, PURCHASES
    )
    return violations_df.select("row_no", "po_number", "batch_month", "violation")


def inventory_row_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each inventory row that fails a check, with its first violation and the severity."""
    violations_df = violations.find_violating_rows(
        DataFolder(spark, data_dir).inventory, INVENTORY
    )
    severity = violations.violation_severity(col("violation")).alias("severity")
    return violations_df.select(
        "product_name", "vendors", "date_added", "batch_month", "violation", severity
    )


def duplicate_order_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate sales and purchase order numbers, distinguishing exact copies from conflicts."""
    data = DataFolder(spark, data_dir)
    return violations.find_duplicate_order_numbers(data.sales, SALES).unionByName(
        violations.find_duplicate_order_numbers(data.purchases, PURCHASES)
    )


def _table_findings(df: DataFrame, schema: SourceSchema) -> DataFrame:
    return validation.findings(validation.check_table(df, schema)).drop(
        "table_name", "message"
    )
