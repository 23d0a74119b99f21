"""Evaluate logged model predictions against actual invoiced outcomes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    expr,
    inline_outer,
    isnotnull,
    when,
)

from fillrate.columns import PREDICTION, SHORTFALL, TARGET
from fillrate.functions import metrics
from fillrate.functions.metrics import GATE_COLUMN
from fillrate.functions.rates import is_critical_or_high, risk_band
from fillrate.functions.text import is_blank
from fillrate.operators.lines import outcomes
from fillrate.operators.predictions import (
    get_latest_predictions,
    filter_scored_by_stage,
)
from fillrate.operators.review import route
from fillrate.settings import RiskBands
from fillrate.toolkit.joins import broadcast_if_small, lookup_join

# Errors that differ by no more than this tolerance count as a tie.
_TIE_TOLERANCE = 1e-9


def metrics_by_version(pairs: DataFrame, bands: RiskBands = RiskBands()) -> DataFrame:
    """Compute the five evaluation metrics per model version from prediction-outcome pairs."""
    return pairs.groupBy("model_version").agg(
        count("*").alias("n_pairs"), *metrics.metric_aggregates(bands=bands)
    )


def band_confusion_matrix(
    pairs: DataFrame, bands: RiskBands = RiskBands()
) -> DataFrame:
    """Compute the confusion matrix of actual and predicted risk bands per model version."""
    band_counts = pairs.groupBy(
        "model_version",
        risk_band(TARGET, bands).alias("actual_band"),
        risk_band(PREDICTION, bands).alias("predicted_band"),
    ).agg(count("*").alias("n_pairs"))
    actual_band_total = F.sum("n_pairs").over(
        Window.partitionBy("model_version", "actual_band")
    )
    return band_counts.withColumn("share_of_actual", col("n_pairs") / actual_band_total)


def promotion_gate(registry: DataFrame, pairs: DataFrame) -> DataFrame:
    """Check each registered model's holdout and live MAE against the promotion gate.

    This only reports eligibility and does not change any deployment stage.
    """
    live_metrics = pairs.groupBy("model_version").agg(
        count("*").alias("n_pairs"), metrics.mae().alias("live_mae")
    )
    passed = metrics.passes_gate("holdout_mae", "baseline_mae")
    approved = ~is_blank("approved_by")
    return registry.join(live_metrics, "model_version", "left").select(
        "model_version",
        passed.alias(GATE_COLUMN),
        expr("nvl(n_pairs, 0) AS n_pairs"),
        "live_mae",
        metrics.passes_gate("live_mae", "baseline_mae").alias("holds_on_outcomes"),
        approved.alias("approved"),
        (passed & approved).alias("production_eligible"),
    )


def shadow_comparison(
    log: DataFrame,
    registry: DataFrame,
    lines: DataFrame,
    bands: RiskBands = RiskBands(),
) -> DataFrame:
    """Compare each staging model with each production model on the valid lines both scored.

    Only the latest score per line and model version is used, so each line enters the join with at
    most one row per registered model, no matter how often it was scored.
    """

    def get_latest_scores(stage: str) -> DataFrame:
        latest = get_latest_predictions(
            filter_scored_by_stage(log, registry, stage), "model_version"
        )
        return latest.selectExpr(
            "so_number",
            f"model_version AS {stage}_version",
            f"{PREDICTION} AS {stage}_rate",
        )

    paired_scores = get_latest_scores("staging").join(
        get_latest_scores("production"), "so_number"
    )
    staging_error = metrics.absolute_error(TARGET, "staging_rate")
    production_error = metrics.absolute_error(TARGET, "production_rate")
    same_band = risk_band("staging_rate", bands) == risk_band("production_rate", bands)
    return (
        paired_scores.join(outcomes(lines), "so_number")
        .groupBy("staging_version", "production_version")
        .agg(
            count("*").alias("n_lines"),
            avg(staging_error).alias("staging_mae"),
            avg(production_error).alias("production_mae"),
            avg(same_band.cast("double")).alias("band_agreement"),
            count_if(production_error - staging_error > _TIE_TOLERANCE).alias(
                "n_staging_closer"
            ),
        )
    )


def monthly_error_slices(
    pairs: DataFrame, stock_history: DataFrame, bands: RiskBands = RiskBands()
) -> DataFrame:
    """Compute monthly MAE and recall, sliced by product category, vendor and pharmacy."""
    product_labels = stock_history.select(
        "product", "inv_product_category", "inv_vendor"
    )
    unpivoted = lookup_join(
        pairs, broadcast_if_small(product_labels), "product"
    ).unpivot(
        ["report_month", TARGET, PREDICTION],
        ["inv_product_category", "inv_vendor", "pharmacy_name"],
        "dimension",
        "slice_value",
    )
    return (
        unpivoted.where("slice_value IS NOT NULL")
        .groupBy("report_month", "dimension", "slice_value")
        .agg(
            count("*").alias("n_pairs"),
            metrics.mae().alias("mae"),
            metrics.critical_high_recall(bands=bands).alias("critical_high_recall"),
        )
    )


def threshold_sweep(
    log: DataFrame,
    lines: DataFrame,
    rate_limits_pct: Sequence[int] = (25, 40, 50),
    shortfall_limits: Sequence[int | None] = (100_000, 500_000, None),
    bands: RiskBands = RiskBands(),
) -> DataFrame:
    """Compute the review queue size and shortfall captured for each threshold combination.

    All combinations are aggregated in a single pass. ``None`` disables the shortfall rule.
    """

    def build_metrics_sql(rate_pct: int, shortfall: int | None) -> str:
        flagged = f"{PREDICTION} < {rate_pct / 100!r}D"
        if shortfall is not None:
            flagged = f"({flagged} OR {SHORTFALL} >= {shortfall})"
        return f"""struct(
            {rate_pct} AS rate_limit_pct,
            '{"off" if shortfall is None else shortfall}' AS shortfall_limit,
            count_if({flagged}) AS n_flagged,
            try_divide(count_if({flagged}), count(*)) AS review_rate,
            try_divide(count_if({flagged} AND short), count_if({flagged} AND short IS NOT NULL))
                AS review_precision,
            try_divide(count_if({flagged} AND short), count_if(short)) AS short_recall,
            try_divide(sum(if({flagged}, lost, 0)), sum(lost)) AS value_captured
        )"""

    latest = route(get_latest_predictions(log)).join(
        outcomes(lines), "so_number", "left"
    )
    labeled = latest.select(
        PREDICTION,
        SHORTFALL,
        when(isnotnull(TARGET), is_critical_or_high(TARGET, bands)).alias("short"),
        expr("nvl(actual_shortfall_value, 0) AS lost"),
    )
    grid = (
        expr(build_metrics_sql(rate, limit))
        for rate in rate_limits_pct
        for limit in shortfall_limits
    )
    return labeled.agg(array(*grid).alias("grid")).select(inline_outer("grid"))
