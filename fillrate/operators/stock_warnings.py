"""Route predictions to review when their underlying stock records have validation warnings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from fillrate.operators.predictions import report_month
from fillrate.operators.review import route
from fillrate.operators.violations import DEPOT_STOCK_EXCEEDS_ON_HAND
from fillrate.settings import DEFAULT_SETTINGS, Settings
from fillrate.sources.schemas import INVENTORY
from fillrate.toolkit.joins import as_of_join, broadcast_if_small, lookup_join

VALIDATION_WARNING_REASON = "data validation produced a warning"


def get_active_warnings(prediction_log: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return ``stock_month`` and ``n_warnings`` for each logged ``product`` and ``report_month``.

    ``stock_month`` is the latest earlier batch that contains the product, so newer records
    supersede older warnings. A record counts as a warning if depot stock exceeds stock on hand.
    """
    warning_counts = (
        INVENTORY.typed(inventory)
        .groupBy(
            col("product_name").alias("product"),
            col("batch_month").alias("stock_month"),
        )
        .agg(expr(f"count_if({DEPOT_STOCK_EXCEEDS_ON_HAND}) AS n_warnings"))
    )
    product_months = (
        prediction_log.where("product IS NOT NULL")
        .select("product", report_month())
        .distinct()
    )
    return as_of_join(
        product_months,
        warning_counts,
        "product",
        "report_month",
        known_from="stock_month",
    )


def route_with_warnings(
    predictions: DataFrame, warnings: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Apply the review rules with active warnings as an extra trigger, even for unscored lines."""
    with_month_df = predictions.withColumn("report_month", report_month())
    joined_df = lookup_join(
        with_month_df, broadcast_if_small(warnings), "product", "report_month"
    )
    return route(
        joined_df.drop("report_month").fillna({"n_warnings": 0}),
        settings.human_review,
        settings.risk_bands,
        extra_triggers={VALIDATION_WARNING_REASON: col("n_warnings") > 0},
    )
