"""Queries that transform raw source data into model-ready features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fillrate.columns import TARGET
from fillrate.functions.rates import clip_rate, risk_band
from fillrate.jobs.feature_tables import InventoryFeatures
from fillrate.jobs.feature_versions import FeatureVersionStore
from fillrate.jobs.training import feature_dataset
from fillrate.jobs.workspace import Workspace
from fillrate.operators import datasets, features, lines, point_in_time
from fillrate.sources.tables import DataFolder


def sales_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every sales row with parsed numerics, order value, fulfillment rate and risk band."""
    return lines.prepare_sales_lines(DataFolder(spark, data_dir).sales).select(
        "row_no",
        "so_number",
        *datasets.LINE_INPUTS,
        TARGET,
        clip_rate(TARGET).alias("clipped_rate"),
        risk_band(TARGET).alias("risk_band"),
    )


def inventory_row_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the margin, depot stock and zero-stock flag for each stock record."""
    return features.inventory_row_features(
        DataFolder(spark, data_dir).inventory
    ).select(
        "product_name",
        "date_added",
        "margin",
        "margin_pct",
        "total_location_stock",
        "zero_stock_flag",
    )


def po_row_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each purchase order's dates, receipt rate, lead time and short-receipt flag."""
    return features.purchase_row_features(DataFolder(spark, data_dir).purchases).select(
        "row_no",
        "po_number",
        "product_name",
        "order_date",
        "delivery_date",
        "po_receipt_rate",
        "po_lead_time_days",
        "po_short_receipt_flag",
    )


def inventory_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate stock records into one feature row per product."""
    return features.INVENTORY_FEATURES.summarise(DataFolder(spark, data_dir).inventory)


def incremental_inventory_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the inventory feature table incrementally, one batch at a time, and return it."""
    inventory = DataFolder(spark, data_dir).inventory
    feature_table = InventoryFeatures(Workspace.temporary(spark))
    feature_table.apply(inventory)
    return feature_table.read()


def feature_version_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each logged prediction to the stored feature version in effect at prediction time."""
    data = DataFolder(spark, data_dir)
    version_store = FeatureVersionStore(Workspace.temporary(spark))
    version_store.update(data.inventory, data.purchases)
    return version_store.trace(data.prediction_log)


def purchase_order_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the purchase history into one feature row per product."""
    return features.PURCHASE_FEATURES.summarise(DataFolder(spark, data_dir).purchases)


def vendor_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate receipt performance per vendor."""
    return features.vendor_features(DataFolder(spark, data_dir).purchases)


def training_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid order lines with the target and per-product stock and purchase features."""
    return feature_dataset(DataFolder(spark, data_dir).sources)


def inference_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model inputs for every scorable order line, including open lines."""
    data = DataFolder(spark, data_dir)
    history = features.product_history(data.inventory, data.purchases)
    return datasets.build_inference_dataset(lines.scorable_lines(data.sales), history)


def dated_purchase_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each dated order line to its point-in-time purchase features as of the order date."""
    data = DataFolder(spark, data_dir)
    return point_in_time.point_in_time_purchase_features(data.sales, data.purchases)


def dated_vendor_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each dated order line to the point-in-time features of its product's primary vendor."""
    data = DataFolder(spark, data_dir)
    return point_in_time.point_in_time_vendor_features(data.sales, data.purchases)


def stock_at_order_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each dated order line to the latest stock level recorded before its order date."""
    data = DataFolder(spark, data_dir)
    return point_in_time.stock_at_order_time(data.sales, data.inventory)


def future_leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure, per month, how much future data leaks into the full-history purchase features."""
    data = DataFolder(spark, data_dir)
    return point_in_time.measure_future_leakage(data.sales, data.purchases)
