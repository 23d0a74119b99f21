"""Incrementally maintained tables: purchase features, review feedback and daily review load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from fillrate.jobs.workspace import Workspace
from fillrate.operators.features import PRODUCT, PURCHASE_FEATURES
from fillrate.operators.feedback import FORM_COLUMNS, clean_forms, latest_form
from fillrate.operators.monitoring import daily_review_load
from fillrate.operators.predictions import with_predicted_rate
from fillrate.operators.review import route, severe_short_receipt
from fillrate.settings import DEFAULT_SETTINGS, Settings
from fillrate.sources.stored import BatchTable, UpsertTable, keep_latest_by, write_table
from fillrate.streaming.runner import deduplicate_stream, run_stream


def maintain_purchase_features(
    purchases: DataFrame,
    workspace: Workspace,
    settings: Settings = DEFAULT_SETTINGS,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update and return the purchase features of each product."""
    output_dir = workspace.path("features", "purchases")
    features_table = UpsertTable(
        workspace.spark, f"{output_dir}/current", keep_latest_by(PRODUCT)
    )
    run_stream(
        PURCHASE_FEATURES.running(purchases),
        output_dir,
        features_table.upsert,
        "update",
        every,
    )
    is_severe = severe_short_receipt(settings.human_review).alias(
        "severe_short_receipt"
    )
    return features_table.read().select(
        PRODUCT, *PURCHASE_FEATURES.columns, is_severe, "last_row_no"
    )


def maintain_review_forms(
    forms: DataFrame, workspace: Workspace, every: str | None = None
) -> DataFrame:
    """Incrementally update and return the latest form and the form count of each order line.

    Forms with a null ``so_number`` are written to the ``unassigned`` table.
    """
    output_dir = workspace.path("streams", "review_feedback")
    feedback_table = UpsertTable(
        workspace.spark, f"{output_dir}/by_line", keep_latest_by("so_number")
    )
    unassigned_table = BatchTable(workspace.spark, f"{output_dir}/unassigned")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The batch feeds two tables, so materialize it to run the stateful plan only once.
        batch_df = write_table(batch_df, f"{output_dir}/last_batch")
        feedback_table.upsert(
            batch_df.where("so_number IS NOT NULL").drop("_alone"), batch_id
        )
        unassigned_table.write(
            batch_df.where("so_number IS NULL").select(*FORM_COLUMNS), batch_id
        )

    # Group forms without an order line by decision_id so that they do not overwrite each other.
    unassigned_key = expr("if(so_number IS NULL, decision_id, NULL)")
    deduplicated_df = deduplicate_stream(clean_forms(forms), "decision_id").withColumn(
        "_alone", unassigned_key
    )
    latest_df = deduplicated_df.groupBy("so_number", "_alone").agg(
        *latest_form(), count("*").alias("n_forms")
    )
    run_stream(latest_df, output_dir, write_batch, "update", every)
    return feedback_table.read()


def maintain_review_load(
    prediction_log: DataFrame,
    workspace: Workspace,
    settings: Settings = DEFAULT_SETTINGS,
    every: str | None = None,
) -> DataFrame:
    """Maintain daily prediction and review case counts; late rows update the day they belong to."""
    output_dir = workspace.path("streams", "daily_review_load")
    daily_table = UpsertTable(
        workspace.spark,
        f"{output_dir}/by_day",
        keep_latest_by("report_day", "model_version"),
    )
    scores_df = with_predicted_rate(prediction_log).drop(
        "so_number", "product", "pharmacy_name"
    )
    routed_df = route(
        deduplicate_stream(scores_df, "prediction_id"),
        settings.human_review,
        settings.risk_bands,
    )
    run_stream(
        daily_review_load(routed_df, settings.risk_bands),
        output_dir,
        daily_table.upsert,
        "update",
        every,
    )
    return daily_table.read()
