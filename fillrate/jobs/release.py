"""Release gate that reports each registered model's eligible stage without changing its stage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, array_max, col, concat_ws, lit, when

from fillrate.functions import metrics
from fillrate.functions.metrics import GATE_COLUMN
from fillrate.functions.parsing import month_start
from fillrate.functions.text import is_blank
from fillrate.jobs.workspace import Workspace
from fillrate.operators import review, validation
from fillrate.operators.lines import valid_lines
from fillrate.operators.predictions import deduplicate_predictions, outcome_pairs
from fillrate.settings import DEFAULT_SETTINGS, ReleaseCriteria, Settings
from fillrate.sources.stored import write_table
from fillrate.sources.tables import Sources


def release_gate(
    sources: Sources,
    prediction_log: DataFrame,
    registry: DataFrame,
    workspace: Workspace,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write and return the gate report: each version's metrics, failed gates and eligible stage.

    A model is evaluated on its holdout MAE, the recall and review rate of its logged predictions,
    the validation result of the last delivery before its training month, and its approval status.
    """
    routed_df = review.route(
        deduplicate_predictions(prediction_log),
        settings.human_review,
        settings.risk_bands,
    )
    review_load_df = routed_df.groupBy("model_version").agg(
        *review.review_load_aggregates()
    )
    recall_df = (
        outcome_pairs(prediction_log, valid_lines(sources.sales))
        .groupBy("model_version")
        .agg(
            metrics.critical_high_recall(bands=settings.risk_bands).alias(
                "critical_high_recall"
            )
        )
    )
    check_results = validation.check_sources(sources, settings.allow_over_receipt)
    passed_by_month = dict(
        validation.verdicts(check_results).select("batch_month", "passed").collect()
    )
    delivery_months = lit(list(passed_by_month)).cast("array<date>")
    valid_months = lit(list(filter(passed_by_month.get, passed_by_month))).cast(
        "array<date>"
    )
    data_month = array_max(
        F.filter(delivery_months, lambda month: month < month_start("trained_at"))
    )

    models_df = registry.join(recall_df, "model_version", "left").join(
        review_load_df, "model_version", "left"
    )
    metrics_df = models_df.select(
        "model_version",
        metrics.passes_gate("holdout_mae", "baseline_mae").alias(GATE_COLUMN),
        "critical_high_recall",
        "review_rate",
        data_month.alias("data_month"),
        array_contains(valid_months, data_month).alias("data_passed"),
        (~is_blank("approved_by")).alias("approved"),
    )
    report = with_eligible_stage(metrics_df, settings.release)
    return write_table(report, workspace.path("reports", "release_gate"))


def with_eligible_stage(
    metrics_df: DataFrame, criteria: ReleaseCriteria = ReleaseCriteria()
) -> DataFrame:
    """Add ``failed_gates`` and ``eligible_stage``. A null metric fails its gate."""
    gates = {
        "mae": col(GATE_COLUMN),
        "recall": col("critical_high_recall") >= criteria.critical_high_recall_gte,
        "queue": col("review_rate") <= criteria.review_rate_lte,
        "validation": col("data_passed"),
        "approval": col("approved"),
    }
    failed_gate_names = (
        when(~passed.eqNullSafe(True), name) for name, passed in gates.items()
    )
    failed_gates = concat_ws(", ", *failed_gate_names)
    stage = when(failed_gates == "", "production").when(
        failed_gates == "approval", "staging"
    )
    return metrics_df.withColumns(
        {"failed_gates": failed_gates, "eligible_stage": stage.otherwise("development")}
    )
