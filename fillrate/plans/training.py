"""Train/test splits, preprocessing, model training and staging jobs."""

from __future__ import annotations

from typing import Any

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession

from fillrate.columns import PREDICTION, TARGET
from fillrate.functions.metrics import GATE_COLUMN, METRIC_NAMES
from fillrate.jobs import human_loop, retraining, staging, training
from fillrate.jobs.workspace import Workspace
from fillrate.models import backtests, baseline, encoding, inspection, trees
from fillrate.models.product_mean import ProductMeanModel
from fillrate.operators import splits
from fillrate.operators.datasets import feature_columns
from fillrate.operators.lines import valid_lines
from fillrate.operators.point_in_time import build_point_in_time_dataset
from fillrate.operators.validation import ROW_COUNTS
from fillrate.settings import LENIENT_SETTINGS
from fillrate.sources.schemas import ORDER_DATE
from fillrate.sources.tables import DataFolder
from fillrate.toolkit.scratch import (
    materialize,
    create_scratch_dir,
    create_small_dataframe,
)

_METRICS_DDL = ", ".join(f"{name} DOUBLE" for name in METRIC_NAMES)


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a reproducible, seeded 20% of the valid lines to the test set."""
    lines_df = valid_lines(DataFolder(spark, data_dir).sales).select(
        "so_number", TARGET
    )
    return splits.holdout_split(materialize(lines_df))


def ordered_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the valid lines in file order and assign the last 20% to the test set."""
    lines_df = valid_lines(DataFolder(spark, data_dir).sales)
    return splits.ordered_split_with_position(lines_df.select("row_no", "so_number"))


def impute_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing features for all lines using training medians and a constant category."""
    split_df = training.build_holdout_dataset(DataFolder(spark, data_dir).sources)
    imputed_df = encoding.impute(
        split_df, encoding.compute_training_medians(split_df.where("NOT is_test"))
    )
    return imputed_df.select("so_number", "is_test", *feature_columns(split_df))


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the one-hot vocabulary, with an index for each category in the training set."""
    split_df = training.build_holdout_dataset(DataFolder(spark, data_dir).sources)
    return encoding.build_category_vocabulary(split_df.where("NOT is_test")).rows


def preprocess_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload the feature encoding (medians and vocabulary), then encode all lines."""
    split_df = training.build_holdout_dataset(DataFolder(spark, data_dir).sources)
    encoding_dir = create_scratch_dir(spark)
    encoding.FeatureEncoding.fit(split_df.where("NOT is_test")).save(encoding_dir)
    return encoding.FeatureEncoding.load(spark, encoding_dir).encode(
        split_df, "so_number", "is_test"
    )


def mean_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a baseline that predicts the training mean for every holdout line."""
    return baseline.evaluate_mean_baseline(holdout_split(spark, data_dir))


def product_mean_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-product and global mean fulfillment rates after a save/load round trip."""
    workspace = workspace_with_product_means(DataFolder(spark, data_dir))
    model = ProductMeanModel.load(spark, workspace.product_mean_model)
    return model.means.selectExpr("*", f"{model.global_mean!r}D AS global_mean")


def boosted_candidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload the boosted candidate, then score the holdout set."""
    split_df = training.build_holdout_dataset(DataFolder(spark, data_dir).sources)
    model_path = Workspace.temporary(spark).model
    trees.fit_tree_model(split_df.where("NOT is_test"), trees.boosted_trees()).save(
        model_path
    )
    scored_df = trees.TreeModel.load(spark, model_path).transform(
        split_df.where("is_test")
    )
    return scored_df.select("so_number", TARGET, PREDICTION)


def decision_tree_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the holdout set with a single regression tree."""
    return _predict_holdout(DataFolder(spark, data_dir), trees.decision_tree())


def random_forest_candidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the holdout set with a random forest."""
    return _predict_holdout(DataFolder(spark, data_dir), trees.random_forest())


def histogram_boosting_candidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the holdout set with boosted trees trained on finely binned features."""
    return _predict_holdout(DataFolder(spark, data_dir), trees.histogram_boosting())


def time_split_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on earlier orders and score the latest 20%, using point-in-time features."""
    split_df = splits.time_split(
        materialize(build_point_in_time_dataset(DataFolder(spark, data_dir).sources))
    )
    return _predict_test_lines(split_df, trees.boosted_trees(), ORDER_DATE)


def boosting_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the candidate's training and test error after each boosting iteration."""
    split_df = training.build_holdout_dataset(DataFolder(spark, data_dir).sources)
    model = trees.fit_tree_model(split_df.where("NOT is_test"), trees.boosted_trees())
    return inspection.boosting_curve(model, split_df)


def train_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the inputs, train and save the boosted candidate, and return a one-row report."""
    report = training.train(
        DataFolder(spark, data_dir).sources,
        Workspace.temporary(spark),
        LENIENT_SETTINGS,
    )
    return _report_to_dataframe(spark, report)


def product_mean_train_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the product-mean model, and return a one-row report."""
    sales_df = DataFolder(spark, data_dir).sales
    return _report_to_dataframe(
        spark,
        training.train_product_means(
            sales_df, Workspace.temporary(spark), LENIENT_SETTINGS
        ),
    )


def staging_deploy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deploy a trained candidate to staging and return the promotion decision as one row."""
    manifest = staging.deploy_to_staging(
        workspace_with_candidate(DataFolder(spark, data_dir))
    )
    mae_metrics = {
        f"{name}_mae": manifest[f"{name}_metrics"].get("mae")
        for name in ("baseline", "candidate")
    }
    return create_small_dataframe(
        spark,
        [manifest | mae_metrics],
        "deployment_stage STRING, production_promotion_allowed BOOLEAN, "
        "production_block_reason STRING, baseline_mae DOUBLE, candidate_mae DOUBLE",
    )


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the baselines and candidates on the same split and flag the best model."""
    sources = DataFolder(spark, data_dir).sources
    return create_small_dataframe(
        spark,
        retraining.compare_models(sources, Workspace.temporary(spark)),
        f"model_name STRING, train_rows BIGINT, test_rows BIGINT, {_METRICS_DDL}, "
        f"{GATE_COLUMN} BOOLEAN, is_best BOOLEAN",
    )


def retrain_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain on earlier batches, compare with production on the latest, and return one row."""
    data = DataFolder(spark, data_dir)
    workspace = Workspace.temporary(spark)
    return create_small_dataframe(
        spark,
        [
            retraining.retrain(
                data.sources,
                data.prediction_log,
                data.registry,
                workspace,
                LENIENT_SETTINGS,
            )
        ],
        "model_version BIGINT, cutoff_month DATE, train_rows BIGINT, test_rows BIGINT, "
        "baseline_mae DOUBLE, production_mae DOUBLE, candidate_mae DOUBLE, next_stage STRING",
    )


def feedback_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the candidate with and without review feedback and flag the selected model."""
    data = DataFolder(spark, data_dir)
    return create_small_dataframe(
        spark,
        human_loop.retrain_with_feedback(
            data.sources, data.review_forms, Workspace.temporary(spark)
        ),
        "model_name STRING, train_rows BIGINT, excluded_rows BIGINT, reweighted_rows BIGINT, "
        f"added_rows BIGINT, test_rows BIGINT, {_METRICS_DDL}, {GATE_COLUMN} BOOLEAN, "
        "reviewed_test_rows BIGINT, reviewed_mae DOUBLE, validation_mae DOUBLE, "
        "is_selected BOOLEAN",
    )


def monthly_retrain_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the product-mean model on each batch, training on all earlier batches."""
    return backtests.monthly_retrain_backtest(
        valid_lines(DataFolder(spark, data_dir).sales)
    )


def triggered_retrain_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the product-mean model, retraining only when its error worsens."""
    return backtests.triggered_retrain_backtest(
        valid_lines(DataFolder(spark, data_dir).sales)
    )


def workspace_with_candidate(data: DataFolder) -> Workspace:
    """Create a temporary workspace containing a newly trained boosted candidate."""
    workspace = Workspace.temporary(data.spark)
    training.fit_candidate(data.sources, workspace, LENIENT_SETTINGS)
    return workspace


def workspace_with_product_means(data: DataFolder) -> Workspace:
    """Create a temporary workspace containing a newly trained product-mean model."""
    workspace = Workspace.temporary(data.spark)
    train_df = training.split_lines_in_file_order(data.sales).where("NOT is_test")
    ProductMeanModel.fit(train_df).save(workspace.product_mean_model)
    return workspace


def _predict_holdout(data: DataFolder, regressor: Estimator) -> DataFrame:
    lines_df, history = training.prepare_holdout_lines(data.sources)
    model = trees.fit_tree_model(
        lines_df.where("NOT is_test"), regressor, history=history
    )
    scored_df = model.scorer(history, wanted=())(lines_df.where("is_test"))
    return scored_df.select("so_number", TARGET, PREDICTION)


def _predict_test_lines(
    split: DataFrame, regressor: Estimator, *extra_columns: str
) -> DataFrame:
    model = trees.fit_tree_model(split.where("NOT is_test"), regressor)
    return model.transform(split.where("is_test")).select(
        "so_number", *extra_columns, TARGET, PREDICTION
    )


def _report_to_dataframe(spark: SparkSession, report: dict[str, Any]) -> DataFrame:
    row_counts = {
        ROW_COUNTS.get(name, f"{name}_rows"): n
        for name, n in report["row_counts"].items()
    }
    metrics = {
        f"{model}_{name}": value
        for model in ("baseline", "candidate")
        for name, value in report[model].items()
    }
    schema_fields = [f"{name} BIGINT" for name in row_counts] + [
        f"{name} DOUBLE" for name in metrics
    ]
    row = row_counts | metrics | report["promotion_check"]
    return create_small_dataframe(
        spark, [row], ", ".join([*schema_fields, f"{GATE_COLUMN} BOOLEAN"])
    )
