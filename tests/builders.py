"""Builders for small synthetic test tables. Rows are specified as overrides of a valid default."""

from __future__ import annotations

import csv
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession

from fillrate.settings import LENIENT_SETTINGS, TrainingSettings
from fillrate.sources.schemas import TABLE_SCHEMAS
from fillrate.sources.tables import Sources
from fillrate.toolkit.scratch import create_small_dataframe

JAN, FEB, MAR = (date(2025, month, 1) for month in (1, 2, 3))

# For tests of a job's inputs and outputs, where model quality does not matter.
FEW_TREES_SETTINGS = replace(LENIENT_SETTINGS, training=TrainingSettings(trees=4))

DEFAULT_SALE = {
    "pharmacy_name": "Corner Chemist",
    "product": "Balm",
    "quantity_ordered": "20",
    "quantity_invoiced": "15",
    "unit_price": "30",
    "sales_order_date": "2025-01-20",
    "batch_month": JAN,
}
DEFAULT_PURCHASE = {
    "order_date": "02/01/2025",
    "delivery_date": "08/01/2025",
    "vendor": "North Supply",
    "product_name": "Balm",
    "qty_ordered": "50",
    "qty_received": "40",
    "unit_price": "10",
    "total": "400",
    "batch_month": JAN,
}
DEFAULT_STOCK = {
    "product_name": "Balm",
    "product_category": "Skin",
    "sales_price": "30",
    "cost": "18",
    "qty_on_hand": "12",
    "lagos": "7",
    "ibadan": "5",
    "vendors": "North Supply",
    "class": "Steady",
    "responsible": "Front desk",
    "date_added": "2025-01-03",
    "batch_month": JAN,
}
DEFAULT_PREDICTION = {
    "so_number": "S1",
    "product": "Balm",
    "pharmacy_name": "Corner Chemist",
    "quantity_ordered": 20.0,
    "unit_price": 30.0,
    "raw_score": 0.8,
    "model_version": 1,
    "prediction_timestamp": datetime(2025, 1, 21, 9),
}
DEFAULT_REVIEW_FORM = {
    "so_number": "S1",
    "human_decision": "approved",
    "review_timestamp": datetime(2025, 1, 22, 9),
}
DEFAULT_MODEL = {
    "model_type": "gradient_boosting",
    "trained_at": datetime(2024, 12, 5),
    "deployment_stage": "production",
    "baseline_mae": 0.25,
    "holdout_mae": 0.2,
    "approved_by": "approver-1",
}


class TableBuilder:
    """Build test DataFrames in one session. Rows are numbered from 1 in the order given."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark

    def table(self, ddl: str, *rows: tuple) -> DataFrame:
        column_names = [field.split()[0] for field in ddl.split(", ")]
        return create_small_dataframe(
            self.spark, [dict(zip(column_names, row)) for row in rows], ddl
        )

    def values(self, expression: Column, data_type: str, inputs: list) -> list:
        """Evaluate an expression over column ``x`` and return the result for each input."""
        df = self.table(f"x {data_type}", *((value,) for value in inputs))
        return [value for (value,) in df.select(expression).collect()]

    def sales(self, *overrides: dict) -> DataFrame:
        rows = [
            DEFAULT_SALE | {"row_no": n, "so_number": f"S{n}"} | row
            for n, row in enumerate(overrides, 1)
        ]
        ddl = TABLE_SCHEMAS["sales_invoiced"] + ", sales_order_date STRING"
        return create_small_dataframe(self.spark, rows, ddl)

    def purchases(self, *overrides: dict) -> DataFrame:
        rows = [
            DEFAULT_PURCHASE | {"row_no": n, "po_number": f"P{n}"} | row
            for n, row in enumerate(overrides, 1)
        ]
        return create_small_dataframe(
            self.spark, rows, TABLE_SCHEMAS["purchase_orders"]
        )

    def inventory(self, *overrides: dict) -> DataFrame:
        rows = [DEFAULT_STOCK | row for row in overrides]
        return create_small_dataframe(
            self.spark, rows, TABLE_SCHEMAS["product_inventory"]
        )

    def sources(self, inventory=({},), purchases=({},), sales=({},)) -> Sources:
        return Sources(
            self.inventory(*inventory), self.purchases(*purchases), self.sales(*sales)
        )

    def log(self, *overrides: dict) -> DataFrame:
        rows = [
            DEFAULT_PREDICTION | {"prediction_id": n} | row
            for n, row in enumerate(overrides, 1)
        ]
        return create_small_dataframe(self.spark, rows, TABLE_SCHEMAS["prediction_log"])

    def forms(self, *overrides: dict) -> DataFrame:
        rows = [
            DEFAULT_REVIEW_FORM | {"decision_id": n} | row
            for n, row in enumerate(overrides, 1)
        ]
        return create_small_dataframe(
            self.spark, rows, TABLE_SCHEMAS["review_decisions"]
        )

    def registry(self, *overrides: dict) -> DataFrame:
        rows = [
            DEFAULT_MODEL | {"model_version": n} | row
            for n, row in enumerate(overrides, 1)
        ]
        return create_small_dataframe(self.spark, rows, TABLE_SCHEMAS["model_registry"])


def index_by(key: str, df: DataFrame) -> dict:
    """Collect the rows into a dict keyed by a column, asserting that the key is unique."""
    rows = df.collect()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def column(name: str, df: DataFrame) -> list:
    """Collect the values of one column in row order."""
    return [row[name] for row in df.collect()]


def read_exported_records(folder: str) -> list[dict[str, str]]:
    """Read the part files of a CSV export in order, as a non-Spark consumer would."""
    records = []
    for part_file in sorted(Path(folder).glob("*.csv")):
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            records += csv.DictReader(csv_file)
    return records


def patch_to_fail_once(
    monkeypatch, target_class: type, method_name: str, when=lambda *_: True
) -> None:
    """Patch a method to raise on the first matching call, simulating an interrupted job."""
    original = getattr(target_class, method_name)

    def fail_once(*args):
        if not when(*args):
            return original(*args)
        monkeypatch.setattr(target_class, method_name, original)
        raise InterruptedError("stopped by the test")

    monkeypatch.setattr(target_class, method_name, fail_once)
