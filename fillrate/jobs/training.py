"""Train a model, evaluate it against the mean baseline, and save it with its report."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from dataclasses import asdict
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from fillrate.columns import PREDICTION, TARGET
from fillrate.errors import InvalidDataError
from fillrate.functions.metrics import GATE_COLUMN, METRIC_NAMES
from fillrate.jobs.screening import behind_gate
from fillrate.jobs.workspace import Workspace
from fillrate.models.baseline import evaluate_models
from fillrate.models.inspection import input_importances
from fillrate.models.product_mean import ProductMeanModel
from fillrate.models.trees import Trainer, TreeModel, boosted_trees, trainer
from fillrate.operators.datasets import LINE_INPUTS, build_training_dataset
from fillrate.operators.features import product_history
from fillrate.operators.lines import valid_lines
from fillrate.operators.splits import holdout_split, ordered_split
from fillrate.operators.violations import find_violating_rows
from fillrate.settings import DEFAULT_SETTINGS, RiskBands, Settings, TrainingSettings
from fillrate.sources.schemas import SALES
from fillrate.sources.stored import write_table
from fillrate.sources.tables import Sources
from fillrate.toolkit import files
from fillrate.toolkit.joins import broadcast_if_small, lookup_join
from fillrate.toolkit.scratch import materialize
from fillrate.toolkit.session import run_concurrently

logger = logging.getLogger(__name__)

Report = dict[str, Any]

# R2 is excluded because the product-mean model is not intended to explain variance.
PRODUCT_MEAN_METRICS = tuple(name for name in METRIC_NAMES if name != "r2")


def feature_dataset(sources: Sources) -> DataFrame:
    """Return the valid sales lines with their targets and product history features."""
    history = product_history(sources.inventory, sources.purchases)
    return build_training_dataset(valid_lines(sources.sales), history)


def prepare_holdout_lines(
    sources: Sources, training: TrainingSettings = TrainingSettings()
) -> tuple[DataFrame, DataFrame]:
    """Return the valid lines with a seeded ``is_test`` holdout flag, and the product history.

    Both are materialized concurrently. Joining them on ``product`` gives the result of
    ``build_holdout_dataset``.
    """
    lines = valid_lines(sources.sales).select("so_number", *LINE_INPUTS, TARGET)
    split_lines, history = run_concurrently(
        sources.spark,
        lambda: holdout_split(lines, training, store=True),
        lambda: broadcast_if_small(
            product_history(sources.inventory, sources.purchases)
        ),
    )
    return split_lines, history


def build_holdout_dataset(
    sources: Sources, training: TrainingSettings = TrainingSettings()
) -> DataFrame:
    """Return the materialized feature dataset with a seeded ``is_test`` holdout flag."""
    return materialize(
        lookup_join(*prepare_holdout_lines(sources, training), "product")
    )


def split_lines_in_file_order(
    sales: DataFrame, *columns: str, test_share: float = TrainingSettings.test_share
) -> DataFrame:
    """Materialize the valid lines and split them into train and test sets in file order.

    Selects the columns required by the product-mean model, plus any extra ``columns``.
    """
    lines = valid_lines(sales).select(
        *dict.fromkeys(["row_no", "product", TARGET, *columns])
    )
    return ordered_split(materialize(lines), test_share)


def train(
    sources: Sources, workspace: Workspace, settings: Settings = DEFAULT_SETTINGS
) -> Report:
    """Validate the sources, then fit, evaluate and save the boosted-tree candidate."""
    validation_dir = workspace.path("validation", "training")
    report = behind_gate(
        sources,
        validation_dir,
        settings,
        lambda: fit_candidate(sources, workspace, settings),
    )
    source_counts = files.read_json(
        workspace.spark, f"{validation_dir}/validation.json"
    )["row_counts"]
    report["row_counts"] = source_counts | report["row_counts"]
    files.write_json(workspace.spark, workspace.training_report, report)
    return report


def fit_candidate(
    sources: Sources, workspace: Workspace, settings: Settings = DEFAULT_SETTINGS
) -> Report:
    """Run the post-validation steps of ``train``, fitting on valid lines only."""
    lines, history = prepare_holdout_lines(sources, settings.training)
    model, model_trainer, test_df = fit_and_save_dataset(
        lines, history, workspace, settings.training
    )
    return save_candidate(workspace, model, model_trainer, test_df, settings)


def fit_and_save_dataset(
    lines: DataFrame,
    history: DataFrame,
    workspace: Workspace,
    training: TrainingSettings,
) -> tuple[TreeModel, Trainer, DataFrame]:
    """Fit the candidate and write its dataset; return the model, trainer and saved test split.

    Fitting does not need the lines joined to the product history, so the joined dataset is
    written concurrently.
    """

    def fit_model() -> tuple[TreeModel, Trainer]:
        with trainer(lines.where("NOT is_test"), training, history) as model_trainer:
            return model_trainer.fit(boosted_trees(training)), model_trainer

    def write_dataset() -> DataFrame:
        return write_table(
            build_training_dataset(lines, history, "is_test"), workspace.dataset
        )

    (model, model_trainer), dataset = run_concurrently(
        workspace.spark, fit_model, write_dataset
    )
    return model, model_trainer, dataset.where("is_test")


def save_candidate(
    workspace: Workspace,
    model: TreeModel,
    model_trainer: Trainer,
    test_df: DataFrame,
    settings: Settings,
) -> Report:
    """Evaluate a model and save it with its settings and report, alongside its dataset.

    The scoring, staging, diagnosis and explanation jobs read these four artifacts. The evaluated
    model is saved as is, whether or not it passes the promotion gate.
    """
    spark = workspace.spark
    bands = settings.risk_bands
    report, _ = run_concurrently(
        spark,
        lambda: _compare_to_baseline(
            model.transform(test_df),
            model_trainer.train_rows,
            model_trainer.mean,
            bands,
        ),
        lambda: model.save(workspace.model),
    )
    report |= {
        "model_version": model.version,
        "input_importances": input_importances(model),
        "categories": model_trainer.preprocessing.coverage,
    }
    files.write_json(spark, workspace.model_settings, asdict(settings))
    files.write_json(spark, workspace.training_report, report)
    logger.info(
        "Saved model %s; gate passed: %s.",
        model.version,
        report["promotion_check"][GATE_COLUMN],
    )
    return report


def load_candidate_settings(workspace: Workspace) -> Settings:
    """Load the settings used to train the saved candidate."""
    for path in (workspace.model, workspace.model_settings):
        files.require_exists(
            workspace.spark, path, "trained model", "Run the training job first."
        )
    return Settings.from_mapping(
        files.read_json(workspace.spark, workspace.model_settings)
    )


def load_candidate(workspace: Workspace) -> tuple[TreeModel, DataFrame]:
    """Load the saved candidate and the train/test dataset snapshot written at training time."""
    model = TreeModel.load(workspace.spark, workspace.model)
    files.require_exists(
        workspace.spark, workspace.dataset, "dataset", "Run the training job again."
    )
    return model, workspace.spark.read.parquet(workspace.dataset)


def train_product_means(
    sales: DataFrame, workspace: Workspace, settings: Settings = DEFAULT_SETTINGS
) -> Report:
    """Fit the product-mean model on the earlier sales lines and evaluate it on the rest.

    Only sales data is required. In strict mode, raise on the first invalid row in load order.
    """
    SALES.require_columns(sales)
    sales_count = sales.count()
    if not sales_count:
        raise InvalidDataError(f"{SALES.title} has no rows.")

    def quarantine_invalid_rows() -> tuple[int, Any]:
        path = workspace.path("validation", "product_mean_training", "quarantine")
        rejected = write_table(find_violating_rows(sales, SALES), path)
        return rejected.selectExpr(
            "count(*)", "min(struct(row_no, so_number, violation))"
        ).first()

    split_lines, (rejected_count, first_invalid) = run_concurrently(
        workspace.spark,
        lambda: split_lines_in_file_order(
            sales, test_share=settings.training.test_share
        ),
        quarantine_invalid_rows,
    )
    if settings.strict and rejected_count:
        raise InvalidDataError(
            f"Sales row {first_invalid.row_no} ({first_invalid.so_number!r}) is invalid: {first_invalid.violation}."
        )

    model = ProductMeanModel.fit(split_lines.where("NOT is_test"))
    scored = model.score(split_lines.where("is_test"))
    report, _ = run_concurrently(
        workspace.spark,
        lambda: _compare_to_baseline(
            scored,
            model.train_rows,
            model.global_mean,
            settings.risk_bands,
            PRODUCT_MEAN_METRICS,
        ),
        lambda: model.save(workspace.product_mean_model),
    )
    source_counts = {SALES.name: sales_count, "rejected": rejected_count}
    report["row_counts"] = source_counts | report["row_counts"]
    files.write_json(workspace.spark, workspace.product_mean_report, report)
    return report


def _compare_to_baseline(
    scored_test: DataFrame,
    train_rows: int,
    training_mean: float,
    bands: RiskBands,
    metric_names: Iterable[str] = METRIC_NAMES,
) -> Report:
    predictions = {"baseline": lit(training_mean), "candidate": col(PREDICTION)}
    metrics = {
        row.model_name: row
        for row in evaluate_models(
            scored_test, predictions, training_mean, bands
        ).collect()
    }
    return {
        "row_counts": {"train": train_rows, "test": metrics["candidate"].test_rows},
        **{
            model: {name: metrics[model][name] for name in metric_names}
            for model in predictions
        },
        "promotion_check": {GATE_COLUMN: metrics["candidate"][GATE_COLUMN]},
    }
