"""Backtests of retraining policies for the product-mean model over historical monthly batches."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count_if, expr, isnull, nvl

from fillrate.columns import PREDICTION, TARGET
from fillrate.functions import metrics
from fillrate.models.baseline import MEAN_DECIMALS
from fillrate.settings import MonitoringSettings, RiskBands
from fillrate.toolkit.joins import lookup_join
from fillrate.toolkit.scratch import materialize, create_small_dataframe

# Number of consecutive monthly models evaluated in one pass over the data.
MODELS_PER_PASS = 24

# The MAE must exceed its threshold by more than this to trigger retraining.
_TOLERANCE = 1e-9

_TRIGGERED_DDL = (
    "batch_month DATE, trained_through DATE, training_mae DOUBLE, n_lines BIGINT, mae DOUBLE, "
    "retrain BOOLEAN"
)


def monthly_retrain_backtest(
    lines: DataFrame, bands: RiskBands = RiskBands()
) -> DataFrame:
    """Run an expanding-window backtest, predicting each month after the first from earlier means.

    All monthly models are computed as running sums over one table of monthly totals. In that table
    a null product marks the total across all products; valid lines never have a null product.
    """
    lines = materialize(lines.select("batch_month", "product", TARGET))
    monthly_totals = (
        lines.withColumn("product", expr("explode(array(product, NULL))"))
        .groupBy("product", "batch_month")
        .agg(F.sum(TARGET).alias("total"), F.count("*").alias("lines"))
    )
    prior_months = (
        Window.partitionBy("product")
        .orderBy("batch_month")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_count = F.sum("lines").over(prior_months)
    prior_mean = F.round(F.sum("total").over(prior_months) / prior_count, MEAN_DECIMALS)
    product_means = monthly_totals.select(
        "product", "batch_month", prior_mean.alias("product_mean")
    )
    global_means = (
        monthly_totals.where("product IS NULL")
        .select(
            "batch_month",
            prior_count.alias("train_rows"),
            prior_mean.alias("global_mean"),
        )
        .where("train_rows > 0")
    )
    # Safe to broadcast: the global means have one row per month regardless of input size.
    test_lines = lines.join(broadcast(global_means), "batch_month")
    prediction = nvl("product_mean", "global_mean")
    scored = lookup_join(
        test_lines, product_means, "product", "batch_month"
    ).withColumn(PREDICTION, prediction)
    return (
        scored.groupBy("batch_month", "train_rows")
        .agg(
            F.count("*").alias("test_rows"),
            count_if(isnull("product_mean")).alias("unseen_rows"),
            metrics.mae(TARGET, "global_mean").alias("baseline_mae"),
            metrics.mae().alias("candidate_mae"),
            metrics.critical_high_recall(bands=bands).alias("critical_high_recall"),
        )
        .withColumn(
            metrics.GATE_COLUMN, metrics.passes_gate("candidate_mae", "baseline_mae")
        )
    )


def triggered_retrain_backtest(
    lines: DataFrame,
    monitoring: MonitoringSettings = MonitoringSettings(),
    models_per_pass: int = MODELS_PER_PASS,
) -> DataFrame:
    """Backtest retraining only when the ratio of monthly to training MAE exceeds the threshold.

    Each decision depends on earlier ones, but the candidate models are known in advance: one per
    month. Each pass evaluates a batch of candidates on every month, and decisions are made from the
    resulting small table of error sums. This avoids rescanning the lines for every retrain.
    """
    rate_counts = materialize(
        lines.groupBy("batch_month", "product", TARGET).agg(F.count("*").alias("n"))
    )
    monthly_stats = (
        rate_counts.groupBy("batch_month")
        .agg(F.sum("n"), expr(f"sum(n * {TARGET})"))
        .collect()
    )
    months = sorted(month for month, _, _ in monthly_stats)
    line_counts = {month: count for month, count, _ in monthly_stats}
    target_sums = {month: total for month, _, total in monthly_stats}

    def cumulative_mean(monthly_sums: dict[date, float], cutoff: date) -> float:
        train_months = [month for month in months if month <= cutoff]
        return sum(monthly_sums[month] for month in train_months) / sum(
            line_counts[month] for month in train_months
        )

    error_sums = {}
    decisions = []
    active_model_index = 0
    for month_index, month in enumerate(months[1:], start=1):
        trained_through = months[active_model_index]
        if trained_through not in error_sums:
            cutoffs = months[active_model_index:-1][:models_per_pass]
            error_sums = _sum_absolute_errors(
                rate_counts,
                {cutoff: cumulative_mean(target_sums, cutoff) for cutoff in cutoffs},
            )
        training_mae = cumulative_mean(error_sums[trained_through], trained_through)
        mae = error_sums[trained_through][month] / line_counts[month]
        should_retrain = mae > monitoring.mae_ratio_gt * training_mae + _TOLERANCE
        decisions.append(
            {
                "batch_month": month,
                "trained_through": trained_through,
                "training_mae": training_mae,
                "n_lines": line_counts[month],
                "mae": mae,
                "retrain": should_retrain,
            }
        )
        if should_retrain:
            active_model_index = month_index
    return create_small_dataframe(lines.sparkSession, decisions, _TRIGGERED_DDL)


def _sum_absolute_errors(
    rate_counts: DataFrame, global_means: dict[date, float]
) -> dict[date, dict[date, float]]:
    """Return sums of absolute errors, keyed by training cutoff month and then evaluation month."""
    mean_exprs, error_exprs = [], []
    for i, (cutoff, global_mean) in enumerate(global_means.items()):
        train_filter = f"FILTER (WHERE batch_month <= DATE '{cutoff}')"
        mean_exprs.append(
            f"round(sum(n * {TARGET}) {train_filter} / sum(n) {train_filter}, {MEAN_DECIMALS}) AS mean_{i}"
        )
        prediction_sql = f"nvl(mean_{i}, {round(global_mean, MEAN_DECIMALS)!r}D)"
        error_exprs.append(f"sum(n * abs({TARGET} - {prediction_sql}))")
    product_means = rate_counts.groupBy("product").agg(*map(expr, mean_exprs))
    monthly_errors = (
        lookup_join(rate_counts, product_means, "product")
        .groupBy("batch_month")
        .agg(*map(expr, error_exprs))
        .collect()
    )
    return {
        cutoff: {row[0]: row[1 + i] for row in monthly_errors}
        for i, cutoff in enumerate(global_means)
    }
