"""Jobs that write the monthly monitoring report and the audit table."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from fillrate.columns import ORDER_LINE_COLUMNS, TARGET
from fillrate.jobs.workspace import Workspace
from fillrate.operators import drift, feedback, monitoring
from fillrate.operators.features import stock_history
from fillrate.operators.lines import valid_lines
from fillrate.operators.predictions import deduplicate_predictions, with_outcomes
from fillrate.operators.review import route
from fillrate.settings import DEFAULT_SETTINGS, Settings
from fillrate.sources.stored import MonthlyTable, write_table
from fillrate.sources.tables import Sources
from fillrate.toolkit import files
from fillrate.toolkit.joins import union_by_name
from fillrate.toolkit.scratch import materialize
from fillrate.toolkit.session import run_concurrently

logger = logging.getLogger(__name__)

PSI_METRICS = ["category_psi", "quantity_psi", "price_psi", "vendor_receipt_psi"]
REPORT_METRICS = [
    "bad_date_rate",
    "negative_quantity_count",
    "product_join_failure_rate",
    "vendor_join_failure_rate",
    "n_predictions",
    "mean_predicted_rate",
    "review_rate",
    "mae",
    "critical_high_recall",
    "product_mix_distance",
    *PSI_METRICS,
]


def monitor(
    sources: Sources,
    prediction_log: DataFrame,
    registry: DataFrame,
    workspace: Workspace,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write and return monthly JSON reports on data quality, predictions, outcomes and drift.

    ``retrain`` flags months in which a production model's error or the product mix drift exceeded
    its threshold; ``investigate`` flags months in which any PSI metric did. A rerun overwrites
    each month's report, picking up late-arriving outcomes. Missing required columns are reported
    in a separate file and fail the run.
    """
    spark = workspace.spark
    thresholds = settings.monitoring
    schema_report = {"missing_columns": sources.missing_columns()}
    files.write_json(
        spark, workspace.path("reports", "source_columns.json"), schema_report
    )
    sources.require_columns()
    source_sections, line_sections = run_concurrently(
        spark,
        lambda: _build_source_sections(sources, settings),
        lambda: _build_line_sections(sources, prediction_log, registry, settings),
    )
    metrics_df = (
        union_by_name([*source_sections, *line_sections])
        .coalesce(1)
        .groupBy("report_month")
        .agg(
            *(expr(f"max({name}) AS {name}") for name in REPORT_METRICS),
            expr("nvl(bool_or(retrain), false) AS retrain"),
        )
    )
    has_mix_drift = monitoring.exceeds(
        "product_mix_distance", thresholds.product_mix_distance_gt
    )
    report = metrics_df.fillna({"n_predictions": 0}).withColumns(
        {
            "retrain": col("retrain") | has_mix_drift,
            "investigate": monitoring.any_exceeds(PSI_METRICS, thresholds.psi_gt),
        }
    )
    report_table = MonthlyTable(
        spark,
        workspace.path("reports", "monitoring"),
        "report_month",
        "json",
        ignoreNullFields=False,
    )
    report_table.replace(report)
    logger.info("Wrote the monthly reports to %s.", report_table.path)
    return report_table.read().select(report.columns)


def write_audit_trail(
    prediction_log: DataFrame,
    registry: DataFrame,
    review_forms: DataFrame,
    sales: DataFrame,
    workspace: Workspace,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Overwrite the audit table: one row per prediction, with its current decision and outcome."""
    routed_df = route(
        deduplicate_predictions(prediction_log),
        settings.human_review,
        settings.risk_bands,
    )
    audit_df = feedback.audit_trail(
        routed_df, registry, review_forms, valid_lines(sales)
    )
    return write_table(audit_df, workspace.path("reports", "prediction_audit"))


def _build_source_sections(sources: Sources, settings: Settings) -> list[DataFrame]:
    """Build the report sections that do not depend on the valid order lines."""

    def build_receipt_drift() -> DataFrame:
        drift_df = drift.vendor_receipt_drift(
            sources.purchases, settings.monitoring.base_deliveries
        )
        return drift_df.selectExpr("batch_month", "psi AS vendor_receipt_psi")

    build_data_quality = partial(monitoring.data_quality_rates, sources)
    return _materialize_sections(sources.spark, build_receipt_drift, build_data_quality)


def _build_line_sections(
    sources: Sources, prediction_log: DataFrame, registry: DataFrame, settings: Settings
) -> list[DataFrame]:
    """Build the report sections that share the valid order lines and deduplicated predictions."""
    base_deliveries = settings.monitoring.base_deliveries
    lines, predictions, categories = run_concurrently(
        sources.spark,
        lambda: materialize(
            valid_lines(sources.sales).select(
                *ORDER_LINE_COLUMNS, TARGET, "batch_month"
            )
        ),
        lambda: materialize(
            deduplicate_predictions(prediction_log).drop("product", "pharmacy_name")
        ),
        lambda: materialize(
            stock_history(sources.inventory).select("product", "inv_product_category")
        ),
    )

    def build_prediction_stats() -> DataFrame:
        routed_df = route(predictions, settings.human_review, settings.risk_bands)
        return monitoring.prediction_monitor(routed_df)

    def build_mix_drift() -> DataFrame:
        return drift.mix_drift(lines, categories, base_deliveries).selectExpr(
            "batch_month",
            "if(dimension = 'product', total_variation, NULL) AS product_mix_distance",
            "if(dimension = 'category', psi, NULL) AS category_psi",
        )

    def build_numeric_drift() -> DataFrame:
        return drift.numeric_drift(lines, base_deliveries).selectExpr(
            "batch_month",
            "if(feature = 'quantity_ordered', psi, NULL) AS quantity_psi",
            "if(feature = 'unit_price', psi, NULL) AS price_psi",
        )

    def build_error_metrics() -> DataFrame:
        return monitoring.monthly_outcomes(
            with_outcomes(predictions, lines), registry, settings
        )

    return _materialize_sections(
        sources.spark,
        build_numeric_drift,
        build_mix_drift,
        build_error_metrics,
        build_prediction_stats,
    )


def _materialize_sections(
    spark: SparkSession, *builders: Callable[[], DataFrame]
) -> list[DataFrame]:
    """Compute and collect the sections concurrently; each has a few rows per ``report_month``."""

    def collect_section(builder: Callable[[], DataFrame]) -> DataFrame:
        df = builder().withColumnRenamed("batch_month", "report_month")
        return spark.createDataFrame(df.toArrow(), df.schema)

    return run_concurrently(
        spark, *(partial(collect_section, builder) for builder in builders)
    )
