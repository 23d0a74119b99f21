"""Queries that evaluate logged predictions and human reviews against invoiced outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fillrate.columns import PREDICTION
from fillrate.jobs.monitoring import write_audit_trail
from fillrate.jobs.release import release_gate
from fillrate.jobs.workspace import Workspace
from fillrate.operators import evaluation, feedback
from fillrate.operators.features import stock_history
from fillrate.operators.lines import valid_lines
from fillrate.operators.predictions import get_latest_predictions, outcome_pairs
from fillrate.operators.review import route
from fillrate.sources.tables import DataFolder


def evaluate_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute regression and operational metrics for each model version."""
    return evaluation.metrics_by_version(
        load_prediction_outcomes(DataFolder(spark, data_dir))
    )


def risk_band_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of actual and predicted risk bands for each model version."""
    return evaluation.band_confusion_matrix(
        load_prediction_outcomes(DataFolder(spark, data_dir))
    )


def promotion_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each registered model for a 10% MAE improvement over baseline and manual approval."""
    data = DataFolder(spark, data_dir)
    return evaluation.promotion_gate(data.registry, load_prediction_outcomes(data))


def release_gate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's eligible stage from MAE, recall, review load, validation and approval."""
    data = DataFolder(spark, data_dir)
    workspace = Workspace.temporary(spark)
    return release_gate(data.sources, data.prediction_log, data.registry, workspace)


def shadow_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each staging model with each production model on the lines that both scored."""
    data = DataFolder(spark, data_dir)
    return evaluation.shadow_comparison(
        data.prediction_log, data.registry, valid_lines(data.sales)
    )


def monthly_error_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly error of logged predictions by category, vendor and pharmacy."""
    data = DataFolder(spark, data_dir)
    scored_df = load_prediction_outcomes(data).where(f"{PREDICTION} IS NOT NULL")
    return evaluation.monthly_error_slices(scored_df, stock_history(data.inventory))


def review_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare nine review threshold pairs by queue size and captured shortfall."""
    data = DataFolder(spark, data_dir)
    return evaluation.threshold_sweep(data.prediction_log, valid_lines(data.sales))


def review_feedback_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly review queue volume, approval rate, override rate and precision."""
    data = DataFolder(spark, data_dir)
    routed_df = route(get_latest_predictions(data.prediction_log))
    return feedback.feedback_rates(
        routed_df, data.review_forms, valid_lines(data.sales)
    )


def review_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize reviewed lines by decision and final outcome."""
    data = DataFolder(spark, data_dir)
    return feedback.review_outcomes(data.review_forms, valid_lines(data.sales))


def prediction_audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the audit table of predictions with their model, review and outcome."""
    data = DataFolder(spark, data_dir)
    return write_audit_trail(
        data.prediction_log,
        data.registry,
        data.review_forms,
        data.sales,
        Workspace.temporary(spark),
    )


def load_prediction_outcomes(data: DataFolder) -> DataFrame:
    """Join each logged prediction to its valid order line."""
    return outcome_pairs(data.prediction_log, valid_lines(data.sales))
