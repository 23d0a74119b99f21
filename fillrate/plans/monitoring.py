"""Monthly monitoring of data quality, predictions, drift and retraining triggers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fillrate.jobs.monitoring import monitor
from fillrate.jobs.workspace import Workspace
from fillrate.operators import drift, monitoring
from fillrate.operators.features import stock_history
from fillrate.operators.lines import valid_lines
from fillrate.operators.predictions import deduplicate_predictions
from fillrate.operators.review import route
from fillrate.plans.evaluation import load_prediction_outcomes, review_feedback_rates
from fillrate.sources.tables import DataFolder
from fillrate.toolkit.scratch import materialize


def monthly_monitoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the monthly monitoring reports, including the retrain and investigate flags."""
    data = DataFolder(spark, data_dir)
    return monitor(
        data.sources, data.prediction_log, data.registry, Workspace.temporary(spark)
    )


def data_quality_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure invalid dates, negative quantities and product/vendor join failures per batch."""
    return monitoring.data_quality_rates(DataFolder(spark, data_dir).sources)


def prediction_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean prediction, risk band distribution and review rate per month."""
    prediction_log_df = DataFolder(spark, data_dir).prediction_log
    return monitoring.prediction_monitor(
        route(deduplicate_predictions(prediction_log_df))
    )


def mix_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure product and category drift per batch against the first six batches."""
    data = DataFolder(spark, data_dir)
    return drift.mix_drift(valid_lines(data.sales), stock_history(data.inventory))


def numeric_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure quantity and price drift per batch against the first six batches."""
    lines_df = valid_lines(DataFolder(spark, data_dir).sales)
    return drift.numeric_drift(
        materialize(lines_df.select("batch_month", *drift.NUMERIC_FEATURES))
    )


def vendor_receipt_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure vendor receipt rate drift per batch against the first six batches."""
    return drift.vendor_receipt_drift(DataFolder(spark, data_dir).purchases)


def retrain_trigger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag months in which a production model's MAE exceeds its holdout MAE by more than 15%."""
    data = DataFolder(spark, data_dir)
    return monitoring.retrain_trigger(load_prediction_outcomes(data), data.registry)


def feedback_retrain_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag months in which review precision dropped or enough new decisions had accumulated."""
    data = DataFolder(spark, data_dir)
    feedback_rates_df = review_feedback_rates(spark, data_dir)
    return monitoring.feedback_signals(
        feedback_rates_df, data.review_forms, data.registry
    )
