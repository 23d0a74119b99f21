"""Streaming inference for scoring requests."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from fillrate.columns import ORDER_LINE_COLUMNS, ROUTED_PREDICTION_COLUMNS
from fillrate.jobs.scoring import routing_scorer
from fillrate.jobs.staging import load_staged
from fillrate.jobs.workspace import Workspace
from fillrate.models import Model
from fillrate.models.product_mean import ProductMeanModel
from fillrate.operators.features import product_history
from fillrate.operators.requests import parse_requests
from fillrate.operators.review import select_history_rates
from fillrate.settings import DEFAULT_SETTINGS, Settings
from fillrate.sources.stored import BatchTable
from fillrate.streaming.runner import deduplicate_stream, run_stream

# Manifest fields copied into every response from the staged model.
DEPLOYMENT_FIELDS = ("deployment_stage", "production_promotion_allowed")


def serve_staged_model(
    requests: DataFrame,
    inventory: DataFrame,
    purchases: DataFrame,
    workspace: Workspace,
    every: str | None = None,
) -> DataFrame:
    """Score requests with the staged model and the settings that were staged with it."""
    model, settings, manifest = load_staged(workspace)
    history = product_history(inventory, purchases)
    metadata = {field: manifest[field] for field in DEPLOYMENT_FIELDS}
    output_dir = workspace.path("streams", "staged_scoring")
    return score_requests(
        requests, model, history, output_dir, settings, metadata, every
    )


def serve_product_means(
    requests: DataFrame,
    inventory: DataFrame,
    purchases: DataFrame,
    workspace: Workspace,
    settings: Settings = DEFAULT_SETTINGS,
    every: str | None = None,
) -> DataFrame:
    """Score requests with the saved product-mean model and the full set of review rules."""
    model = ProductMeanModel.load(workspace.spark, workspace.product_mean_model)
    history = select_history_rates(product_history(inventory, purchases))
    output_dir = workspace.path("streams", "product_mean_scoring")
    return score_requests(requests, model, history, output_dir, settings, every=every)


def score_requests(
    requests: DataFrame,
    model: Model,
    history: DataFrame,
    output_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    metadata: Mapping[str, Any] | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append one response per accepted request to ``responses``, and return that table.

    Every request is first written to the ``requests`` table; rejected ones include the reason and
    the raw body. The product table is snapshotted before the stream starts, so the model and history
    stay fixed even if a new model is saved meanwhile, and responses match batch scoring.
    """
    spark = requests.sparkSession
    requests_table = BatchTable(spark, f"{output_dir}/requests")
    responses_table = BatchTable(spark, f"{output_dir}/responses")
    score = routing_scorer(model, history, settings, wanted=())
    request_cols = ("request_id", "received_at")
    metadata_cols = [lit(value).alias(name) for name, value in (metadata or {}).items()]

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        accepted_df = (
            requests_table.write(batch_df, batch_id)
            .where("accepted")
            .select(*request_cols, *ORDER_LINE_COLUMNS)
        )
        responses_table.write(
            score(accepted_df).select(
                *request_cols, *ROUTED_PREDICTION_COLUMNS, *metadata_cols
            ),
            batch_id,
        )

    parsed_df = parse_requests(requests.withColumn("rejected_body", col("body")))
    parsed_df = parsed_df.withColumn(
        "rejected_body", expr("if(accepted, NULL, rejected_body)")
    )
    run_stream(
        deduplicate_stream(parsed_df, "request_id"),
        output_dir,
        score_batch,
        every=every,
    )
    return responses_table.read()
