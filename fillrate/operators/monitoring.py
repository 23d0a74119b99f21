"""Monthly data quality, prediction and outcome metrics, and the alert flags derived from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    expr,
    lit,
    nvl,
    try_divide,
    when,
)

from fillrate.columns import PREDICTION, SHORTFALL
from fillrate.functions import any_of, metrics
from fillrate.functions.parsing import month_start, nan_to_null
from fillrate.functions.rates import is_critical_or_high
from fillrate.operators.feedback import DECISIONS, latest_forms
from fillrate.operators.predictions import report_month
from fillrate.operators.review import band_count_aggregates, review_load_aggregates
from fillrate.settings import DEFAULT_SETTINGS, MonitoringSettings, RiskBands, Settings
from fillrate.sources.schemas import INVENTORY, PURCHASES, SALES, SourceSchema
from fillrate.sources.tables import Sources
from fillrate.toolkit.joins import union_by_name

# Unit quantity columns per source, excluding prices and totals.
QUANTITY_COLUMNS = {
    INVENTORY.name: ("qty_on_hand", "lagos", "ibadan"),
    PURCHASES.name: ("qty_ordered", "qty_received"),
    SALES.name: ("quantity_ordered", "quantity_invoiced"),
}


def exceeds(column: str, threshold: float) -> Column:
    """Check whether a column exceeds a threshold, ignoring floating-point noise; false for null."""
    return nvl(F.round(column, 9) > threshold, lit(False))


def any_exceeds(columns: list[str], threshold: float) -> Column:
    """Check whether any of the columns exceeds a threshold."""
    return any_of(exceeds(column, threshold) for column in columns)


def data_quality_rates(sources: Sources) -> DataFrame:
    """Compute the invalid date rate, negative quantity count and join failure rates per batch.

    Product and vendor names are matched exactly against inventory, as in the feature joins.
    """
    counts = [
        _count_invalid_cells(sources.inventory, INVENTORY),
        _count_invalid_and_unmatched(
            sources.sales, SALES, "product", sources.inventory.select("product_name")
        ),
        _count_invalid_and_unmatched(
            sources.purchases, PURCHASES, "vendor", sources.inventory.select("vendors")
        ),
    ]
    return (
        union_by_name(counts)
        .groupBy("batch_month")
        .agg(
            expr("try_divide(sum(bad_dates), sum(dates)) AS bad_date_rate"),
            expr("sum(negatives) AS negative_quantity_count"),
            expr(
                "try_divide(sum(product_misses), sum(product_rows)) AS product_join_failure_rate"
            ),
            expr(
                "try_divide(sum(vendor_misses), sum(vendor_rows)) AS vendor_join_failure_rate"
            ),
        )
    )


def prediction_monitor(routed: DataFrame) -> DataFrame:
    """Compute the mean prediction, risk band distribution and review rate per month."""
    return routed.groupBy(report_month()).agg(
        count("*").alias("n_predictions"),
        avg(PREDICTION).alias("mean_predicted_rate"),
        *band_count_aggregates(),
        *review_load_aggregates(),
    )


def daily_review_load(routed: DataFrame, bands: RiskBands = RiskBands()) -> DataFrame:
    """Aggregate predictions and review workload per day and model version. Supports streaming."""
    report_day = col("prediction_timestamp").cast("date").alias("report_day")
    return routed.groupBy(report_day, "model_version").agg(
        count("*").alias("n_predictions"),
        count_if(is_critical_or_high(PREDICTION, bands)).alias("n_critical_high"),
        count_if("review_required").alias("n_review"),
        avg(PREDICTION).alias("mean_predicted_rate"),
        expr(
            f"nvl(sum(if(review_required, {SHORTFALL}, 0)), 0) AS review_shortfall_value"
        ),
    )


def retrain_trigger(
    pairs: DataFrame, registry: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Flag production models whose monthly-to-holdout MAE ratio exceeds the retrain threshold."""
    monthly_metrics = pairs.groupBy("report_month", "model_version").agg(
        *_outcome_aggregates(settings)
    )
    return _compare_to_holdout_mae(monthly_metrics, registry, settings, "inner")


def monthly_outcomes(
    pairs: DataFrame, registry: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute monthly MAE and recall across all models, and whether any needs retraining."""
    month = col("report_month")
    version = col("model_version")
    monthly_metrics = pairs.groupingSets(
        [[month], [month, version]], month, version
    ).agg(*_outcome_aggregates(settings))
    return (
        _compare_to_holdout_mae(monthly_metrics, registry, settings, "left")
        .groupBy("report_month")
        .agg(
            *(
                F.max(when(version.isNull(), col(name))).alias(name)
                for name in ("mae", "critical_high_recall")
            ),
            bool_or("retrain").alias("retrain"),
        )
    )


def feedback_signals(
    feedback_rates: DataFrame,
    forms: DataFrame,
    registry: DataFrame,
    thresholds: MonitoringSettings = MonitoringSettings(),
) -> DataFrame:
    """Compute the two monthly retraining signals based on review feedback rather than model error.

    ``precision_dropped`` compares the month's review precision with the pooled precision of all
    earlier months. ``enough_decisions`` counts the non-superseded decisions made since the start of
    the month in which a model was last trained. The windows operate on only one row per month.
    """
    decisions = latest_forms(forms).where(col("human_decision").isin(*DECISIONS))
    events = union_by_name(
        [
            feedback_rates.select("report_month", "n_with_outcome", "review_precision"),
            decisions.select(
                month_start("review_timestamp").alias("report_month"), "decision_id"
            ),
            registry.select(
                month_start("trained_at").alias("report_month"), "model_version"
            ),
        ]
    )
    monthly = (
        events.where("report_month IS NOT NULL")
        .groupBy("report_month")
        .agg(
            F.max("review_precision").alias("review_precision"),
            F.max("n_with_outcome").alias("outcomes"),
            count("decision_id").alias("n_decisions"),
            count("model_version").alias("models"),
        )
    )
    month_window = Window.orderBy("report_month")
    prior_window = month_window.rowsBetween(Window.unboundedPreceding, -1)
    since_training_window = month_window.partitionBy("generation")
    prior_true_positives = F.sum(expr("review_precision * outcomes")).over(prior_window)
    with_history = monthly.withColumns(
        {
            "earlier_precision": try_divide(
                prior_true_positives, F.sum("outcomes").over(prior_window)
            ),
            "generation": F.sum("models").over(month_window),
        }
    ).withColumns(
        {
            "drop": expr("1 - try_divide(review_precision, earlier_precision)"),
            "decisions_since_training": F.sum("n_decisions").over(
                since_training_window
            ),
        }
    )
    precision_dropped = exceeds("drop", thresholds.review_precision_drop_pct / 100)
    has_enough_decisions = (
        col("decisions_since_training") >= thresholds.new_decisions_gte
    )
    return with_history.select(
        "report_month",
        "review_precision",
        "earlier_precision",
        precision_dropped.alias("precision_dropped"),
        "n_decisions",
        "decisions_since_training",
        has_enough_decisions.alias("enough_decisions"),
        (precision_dropped | has_enough_decisions).alias("retrain"),
    )


def _outcome_aggregates(settings: Settings) -> list[Column]:
    return [
        count("*").alias("n_pairs"),
        metrics.mae().alias("mae"),
        metrics.critical_high_recall(bands=settings.risk_bands).alias(
            "critical_high_recall"
        ),
    ]


def _compare_to_holdout_mae(
    monthly_metrics: DataFrame, registry: DataFrame, settings: Settings, how: str
) -> DataFrame:
    production_models = registry.where("deployment_stage = 'production'").select(
        "model_version", nan_to_null("holdout_mae").alias("holdout_mae")
    )
    return (
        monthly_metrics.join(production_models, "model_version", how)
        .select(*monthly_metrics.columns, "holdout_mae")
        .withColumn(
            "mae_ratio", expr("if(holdout_mae > 0, try_divide(mae, holdout_mae), NULL)")
        )
        .withColumn("retrain", exceeds("mae_ratio", settings.monitoring.mae_ratio_gt))
    )


def _count_invalid_cells(
    df: DataFrame, schema: SourceSchema, *group_cols: str
) -> DataFrame:
    negatives_sql = " + ".join(
        f"count_if({column} < 0)" for column in QUANTITY_COLUMNS[schema.name]
    )
    bad_dates_sql = (
        " + ".join(f"count_if({column} IS NULL)" for column in schema.dates) or "0L"
    )
    return (
        schema.typed(df)
        .groupBy("batch_month", *group_cols)
        .agg(
            expr("count(*) AS n_rows"),
            expr(f"{negatives_sql} AS negatives"),
            expr(f"count(*) * {len(schema.dates)} AS dates"),
            expr(f"{bad_dates_sql} AS bad_dates"),
        )
    )


def _count_invalid_and_unmatched(
    df: DataFrame, schema: SourceSchema, key: str, lookup: DataFrame
) -> DataFrame:
    """Count invalid cells and rows whose join key has no match in ``lookup``.

    Aggregating before the join avoids skew by reducing a hot key to one row per month.
    """
    lookup_keys = lookup.toDF(key).distinct().withColumn("is_known", lit(True))
    return (
        _count_invalid_cells(df, schema, key)
        .join(lookup_keys, key, "left")
        .withColumns(
            {
                f"{key}_rows": col("n_rows"),
                f"{key}_misses": expr("if(is_known, 0, n_rows)"),
            }
        )
    )
