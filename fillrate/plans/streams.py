"""Streaming queries that process all available input and return the job's output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fillrate.jobs.staging import deploy_to_staging
from fillrate.jobs.workspace import Workspace
from fillrate.plans.training import (
    workspace_with_candidate,
    workspace_with_product_means,
)
from fillrate.sources.tables import DataFolder
from fillrate.streaming import outcomes, serving, upkeep


def stream_score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all valid requests with a staged candidate model."""
    data = DataFolder(spark, data_dir)
    workspace = workspace_with_candidate(data)
    deploy_to_staging(workspace)
    requests_stream = data.stream("score_requests")
    responses_df = serving.serve_staged_model(
        requests_stream, data.inventory, data.purchases, workspace
    )
    return responses_df.drop("received_at")


def stream_product_mean_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all valid requests with the product-mean model."""
    data = DataFolder(spark, data_dir)
    workspace = workspace_with_product_means(data)
    requests_stream = data.stream("score_requests")
    return serving.serve_product_means(
        requests_stream, data.inventory, data.purchases, workspace
    )


def stream_purchase_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each product's purchase features as purchase orders arrive."""
    purchases_stream = DataFolder(spark, data_dir).stream("purchase_orders")
    return upkeep.maintain_purchase_features(
        purchases_stream, Workspace.temporary(spark)
    )


def stream_daily_review_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate logged predictions and review cases by day and model version."""
    predictions_stream = DataFolder(spark, data_dir).stream("prediction_log")
    return upkeep.maintain_review_load(predictions_stream, Workspace.temporary(spark))


def review_feedback_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming review forms, keeping the latest for each order line."""
    forms_stream = DataFolder(spark, data_dir).stream("review_decisions")
    return upkeep.maintain_review_forms(forms_stream, Workspace.temporary(spark))


def stream_outcome_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join logged predictions to their invoices, regardless of arrival order."""
    data = DataFolder(spark, data_dir)
    predictions_stream = data.stream("prediction_log")
    sales_stream = data.stream("sales_invoiced")
    return outcomes.match_outcomes(
        predictions_stream, sales_stream, Workspace.temporary(spark)
    )
