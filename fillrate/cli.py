"""Command-line interface: ``python -m fillrate <job> --data FOLDER --workspace FOLDER``."""

from __future__ import annotations

import argparse
import json
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace
from datetime import date, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from fillrate.errors import FillrateError
from fillrate.jobs import (
    diagnosis,
    explanations,
    human_loop,
    ingest,
    monitoring,
    release,
    retraining,
    scoring,
    screening,
    staging,
    training,
)
from fillrate.jobs.feature_tables import InventoryFeatures
from fillrate.jobs.feature_versions import FeatureVersionStore
from fillrate.jobs.sales_history import SalesHistory
from fillrate.jobs.score_cycle import ScoreCycle
from fillrate.jobs.workspace import Workspace
from fillrate.models.product_mean import ProductMeanModel
from fillrate.plans.catalogue import discover_queries
from fillrate.plans.scoring import current_predictions
from fillrate.settings import Settings
from fillrate.sources.csv_files import read_predictions
from fillrate.sources.schemas import SOURCE_SCHEMAS
from fillrate.sources.stored import write_table
from fillrate.sources.tables import DataFolder
from fillrate.streaming import outcomes, serving, upkeep
from fillrate.toolkit import files
from fillrate.toolkit.session import build_session

PREVIEW_ROWS = 30


@dataclass(frozen=True)
class Run:
    """Job context built from the command-line arguments."""

    data: DataFolder
    workspace: Workspace
    settings: Settings
    options: argparse.Namespace

    @property
    def months(self) -> list[date] | None:
        """The requested delivery month as a list, or ``None`` for all pending deliveries."""
        return None if self.options.month is None else [self.options.month]


def validate(run: Run) -> dict[str, Any]:
    """Validate every delivery and write the results."""
    output_dir = run.workspace.path("validation", "sources")
    return asdict(
        screening.validate(run.data.sources, output_dir, run.settings).summary
    )


def validate_csv(run: Run) -> dict[str, Any]:
    """Validate CSV deliveries, resolving each file's columns from its own header."""
    paths = {
        schema.name: getattr(run.options, schema.name) for schema in SOURCE_SCHEMAS
    }
    output_dir = run.workspace.path("validation", "csv_deliveries")
    result = screening.validate_csv_deliveries(
        run.workspace.spark, paths, output_dir, run.settings, run.options.month
    )
    return asdict(result.summary)


def train(run: Run) -> dict[str, Any]:
    """Validate the sources, then train, evaluate and save the boosted model."""
    return training.train(run.data.sources, run.workspace, run.settings)


def score(run: Run) -> dict[str, int]:
    """Validate the sources and export the saved model's routed predictions."""
    return _scoring_counts(
        scoring.score(
            run.data.sources, run.workspace, run.settings, run.options.include_open
        )
    )


def review_queue(run: Run) -> dict[str, int]:
    """Export the predictions that need review, costliest first."""
    return {"rows_to_review": scoring.build_review_queue(run.workspace).total}


def diagnose(run: Run) -> dict[str, Any]:
    """Run diagnostics on the saved model and its exported (or else logged) predictions."""
    spark, predictions = run.workspace.spark, None
    if files.exists(spark, run.workspace.predictions):
        predictions = read_predictions(spark, run.workspace.predictions)
    elif run.data.find("prediction_log"):
        predictions = current_predictions(run.data, run.settings)
    return diagnosis.diagnose(run.data.sources, run.workspace, predictions)["metrics"]


def stage(run: Run) -> dict[str, Any]:
    """Deploy the saved model to staging and report whether it is eligible for promotion."""
    candidate = Workspace(
        run.workspace.spark, run.options.candidate or run.workspace.root
    )
    return staging.deploy_to_staging(run.workspace, candidate)


def explain(run: Run) -> DataFrame:
    """Write each feature's contribution to the saved model's score for every order line."""
    return explanations.explain(run.data.sources, run.workspace)


def release_gate(run: Run) -> DataFrame:
    """Report which stage each registered model is eligible for."""
    data = run.data
    report = release.release_gate(
        data.sources, data.prediction_log, data.registry, run.workspace, run.settings
    )
    return report.orderBy("model_version")


def train_product_means(run: Run) -> dict[str, Any]:
    """Train and save the product-mean model using only sales data."""
    return training.train_product_means(
        _load_raw_sales(run), run.workspace, run.settings
    )


def score_product_means(run: Run) -> dict[str, int]:
    """Score every sales row with the saved product-mean model and export the results."""
    return _scoring_counts(
        scoring.score_with_product_means(
            _load_raw_sales(run), run.workspace, run.settings.risk_bands
        )
    )


def score_open_orders(run: Run) -> DataFrame:
    """Score uninvoiced order lines with the saved product-mean model and write the results."""
    model = ProductMeanModel.load(run.workspace.spark, run.workspace.product_mean_model)
    return scoring.score_open_orders(
        run.data.sources, model, run.workspace, run.settings
    )


def review_unsure(run: Run) -> DataFrame:
    """Score all order lines and also route low-confidence predictions to review."""
    return human_loop.route_unsure_lines(run.data.sources, run.workspace, run.settings)


def monthly_cycle(run: Run) -> DataFrame:
    """Validate, score and queue all pending deliveries, or reprocess the one given by --month."""
    cycle = ScoreCycle(run.workspace)
    cycle.run(run.data.sources, run.settings, run.months)
    return cycle.summary().orderBy("batch_month")


def load_sales(run: Run) -> DataFrame:
    """Merge new sales deliveries into the validated history."""
    history = SalesHistory(run.workspace)
    history.load(run.data.sales, run.months)
    return history.summary().orderBy("batch_month")


def update_inventory_features(run: Run) -> dict[str, list[date]]:
    """Apply new inventory deliveries to the stored features."""
    return {
        "applied": InventoryFeatures(run.workspace).apply(
            run.data.inventory, run.months
        )
    }


def version_features(run: Run) -> DataFrame:
    """Write a feature version per new delivery and link logged predictions to their versions."""
    store = FeatureVersionStore(run.workspace)
    store.update(run.data.inventory, run.data.purchases)
    return store.trace(run.data.prediction_log)


def ingest_uploads(run: Run) -> DataFrame:
    """Load valid CSV uploads into typed tables and quarantine the rest."""
    store = ingest.UploadStore(run.workspace)
    store.ingest(run.data.uploads)
    return (
        store.summary()
        .groupBy("source_name", "status")
        .count()
        .orderBy("source_name", "status")
    )


def monitor(run: Run) -> DataFrame:
    """Write monthly reports on data quality, predictions, outcomes and drift."""
    data = run.data
    report = monitoring.monitor(
        data.sources, data.prediction_log, data.registry, run.workspace, run.settings
    )
    return report.orderBy("report_month")


def audit(run: Run) -> DataFrame:
    """Write the audit table of all logged predictions."""
    data = run.data
    return monitoring.write_audit_trail(
        data.prediction_log,
        data.registry,
        data.review_forms,
        data.sales,
        run.workspace,
        run.settings,
    )


def compare_models(run: Run) -> list[dict[str, Any]]:
    """Train the baselines and candidates on the same split and record their metrics."""
    return retraining.compare_models(run.data.sources, run.workspace, run.settings)


def retrain(run: Run) -> dict[str, Any]:
    """Train a challenger on earlier deliveries, compare it with production and register it."""
    data = run.data
    return retraining.retrain(
        data.sources, data.prediction_log, data.registry, run.workspace, run.settings
    )


def retrain_with_feedback(run: Run) -> list[dict[str, Any]]:
    """Train with and without the review feedback and keep the better model."""
    return human_loop.retrain_with_feedback(
        run.data.sources, run.data.review_forms, run.workspace, run.settings
    )


def serve(run: Run) -> DataFrame:
    """Stream: serve scoring requests with the staged model."""
    requests = run.data.stream("score_requests")
    return serving.serve_staged_model(
        requests,
        run.data.inventory,
        run.data.purchases,
        run.workspace,
        run.options.every,
    )


def serve_product_means(run: Run) -> DataFrame:
    """Stream: serve scoring requests with the saved product-mean model."""
    requests = run.data.stream("score_requests")
    return serving.serve_product_means(
        requests,
        run.data.inventory,
        run.data.purchases,
        run.workspace,
        run.settings,
        run.options.every,
    )


def follow_purchases(run: Run) -> DataFrame:
    """Stream: incrementally update the purchase features."""
    purchases = run.data.stream("purchase_orders")
    return upkeep.maintain_purchase_features(
        purchases, run.workspace, run.settings, run.options.every
    )


def follow_review_forms(run: Run) -> DataFrame:
    """Stream: maintain the latest review decision for each order line."""
    review_forms = run.data.stream("review_decisions")
    return upkeep.maintain_review_forms(review_forms, run.workspace, run.options.every)


def follow_review_load(run: Run) -> DataFrame:
    """Stream: maintain daily counts of predictions and review cases."""
    prediction_log = run.data.stream("prediction_log")
    return upkeep.maintain_review_load(
        prediction_log, run.workspace, run.settings, run.options.every
    )


def match_outcomes(run: Run) -> DataFrame:
    """Stream: join predictions to their invoices, regardless of arrival order."""
    prediction_log = run.data.stream("prediction_log")
    sales = run.data.stream("sales_invoiced")
    return outcomes.match_outcomes(
        prediction_log, sales, run.workspace, run.options.every
    )


def query(run: Run) -> DataFrame:
    """Run the predefined query given by --name and write its result to the workspace."""
    result = discover_queries()[run.options.name](run.data.spark, run.data.path)
    return write_table(result, run.workspace.path("queries", run.options.name))


BATCH_JOBS = (
    validate,
    validate_csv,
    train,
    score,
    review_queue,
    diagnose,
    explain,
    stage,
    release_gate,
    train_product_means,
    score_product_means,
    score_open_orders,
    review_unsure,
    monthly_cycle,
    load_sales,
    update_inventory_features,
    version_features,
    ingest_uploads,
    monitor,
    audit,
    compare_models,
    retrain,
    retrain_with_feedback,
    query,
)
STREAM_JOBS = (
    serve,
    serve_product_means,
    follow_purchases,
    follow_review_forms,
    follow_review_load,
    match_outcomes,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one job and print its summary. Return 1 if the job raises a ``FillrateError``."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("fillrate").setLevel(logging.INFO)
    spark = spark or build_session(f"fillrate {options.job.__name__}")
    try:
        result = options.job(_create_run(spark, options))
    except FillrateError as error:
        print(error, file=sys.stderr)
        return 1
    if isinstance(result, DataFrame):
        result.show(PREVIEW_ROWS)
    else:
        print(json.dumps(result, indent=2, default=str))
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="fillrate", description="Find order lines that will ship short."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in (*BATCH_JOBS, *STREAM_JOBS):
        _add_options(
            subparsers.add_parser(job.__name__.replace("_", "-"), help=job.__doc__), job
        )
    return parser


def _add_options(parser: argparse.ArgumentParser, job: Callable[[Run], Any]) -> None:
    parser.set_defaults(job=job)
    parser.add_argument("--data", default=".", help="folder of the input tables")
    parser.add_argument(
        "--workspace", required=True, help="folder for models and outputs"
    )
    parser.add_argument("--settings", help="YAML or JSON settings file")
    parser.add_argument(
        "--lenient", action="store_true", help="set bad rows aside and go on"
    )
    parser.add_argument(
        "--month",
        type=_month,
        help="YYYY-MM: the delivery to handle, and that of undated rows",
    )
    if job is score:
        parser.add_argument(
            "--include-open", action="store_true", help="score uninvoiced lines too"
        )
    if job is validate_csv:
        for schema in SOURCE_SCHEMAS:
            option = f"--{schema.name.replace('_', '-')}"
            parser.add_argument(
                option, required=True, help="a CSV file or a folder of them"
            )
    if job is stage:
        parser.add_argument(
            "--candidate", help="folder of a retrained model to stage instead"
        )
    if job is query:
        parser.add_argument("--name", required=True, choices=sorted(discover_queries()))
    if job in STREAM_JOBS:
        parser.add_argument(
            "--every", help="keep running at this interval, such as '1 minute'"
        )


def _month(text: str) -> date:
    return datetime.strptime(text, "%Y-%m").date()


def _create_run(spark: SparkSession, options: argparse.Namespace) -> Run:
    settings = Settings()
    if options.settings:
        files.require_exists(spark, options.settings, "settings file")
        settings = Settings.from_text(files.read_text(spark, options.settings))
    if options.lenient:
        settings = replace(settings, strict=False)
    data = DataFolder(spark, options.data, settings.data)
    if options.month:
        data = replace(data, delivery=options.month)
    return Run(data, Workspace(spark, options.workspace), settings, options)


def _load_raw_sales(run: Run) -> DataFrame:
    return replace(run.data, keep_missing_tokens=True).sales


def _scoring_counts(result: scoring.Scored) -> dict[str, int]:
    return {"rows_scored": result.rows_scored, "rows_to_review": result.rows_to_review}
