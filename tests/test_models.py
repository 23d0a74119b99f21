"""Tests for tree models: holdout accuracy, reproducibility and edge-case inputs."""

from concurrent.futures import ProcessPoolExecutor
from dataclasses import replace
from multiprocessing import get_context
from statistics import fmean

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession
from pyspark.sql.functions import col, expr

from fillrate.columns import PREDICTION, TARGET
from fillrate.errors import InvalidDataError
from fillrate.jobs.training import build_holdout_dataset
from fillrate.models import trees
from fillrate.models.preprocessing import fit_preprocessing
from fillrate.operators.lines import dated, valid_lines
from fillrate.plans import training as queries
from fillrate.settings import TrainingSettings
from tests.awkward_tables import EDGE_CASE_NAMES
from tests.builders import FEW_TREES_SETTINGS, index_by, column


def mean_absolute_error(rows):
    return fmean(abs(row[TARGET] - row[PREDICTION]) for row in rows)


@pytest.fixture(scope="module")
def split(sample):
    return build_holdout_dataset(sample.sources)


@pytest.fixture(scope="module")
def baseline(spark, sample_dir):
    return queries.mean_baseline(spark, sample_dir).first()


@pytest.mark.parametrize(
    "query",
    [
        queries.boosted_candidate,
        queries.decision_tree_baseline,
        queries.random_forest_candidate,
        queries.histogram_boosting_candidate,
    ],
)
def test_model_beats_mean_baseline_mae_by_ten_percent(
    spark, sample_dir, baseline, query
):
    rows = index_by("so_number", query(spark, sample_dir)).values()
    assert len(rows) == baseline.test_rows
    assert all(0 <= row[PREDICTION] <= 1 for row in rows)
    assert mean_absolute_error(rows) <= 0.9 * baseline.mae


def test_time_split_model_predicts_latest_orders(spark, sample):
    rows = queries.time_split_training(spark, sample.path).collect()
    cutoff = min(row.sales_order_date for row in rows)
    lines = dated(valid_lines(sample.sales)).collect()
    train_targets = [line[TARGET] for line in lines if line.sales_order_date < cutoff]
    assert len(rows) == len(lines) - len(train_targets) >= len(lines) / 5
    assert sum(row.sales_order_date > cutoff for row in rows) < len(lines) / 5
    assert mean_absolute_error(rows) <= 0.9 * fmean(
        abs(row[TARGET] - fmean(train_targets)) for row in rows
    )


def test_fit_is_independent_of_row_order_and_test_targets(split):
    def fit_and_predict(dataset_df):
        model = trees.fit_tree_model(
            dataset_df.where("NOT is_test"), trees.random_forest()
        )
        return dict(
            model.transform(dataset_df.where("is_test"))
            .select("so_number", PREDICTION)
            .collect()
        )

    modified_df = split.withColumn(
        TARGET, expr(f"if(is_test, 0, {TARGET})")
    ).repartition(5, "product")
    assert fit_and_predict(modified_df) == fit_and_predict(split)


@pytest.mark.parametrize(
    "training",
    [
        TrainingSettings(min_leaf_lines=2),
        TrainingSettings(min_leaf_lines=1, max_indicators=2),
    ],
)
def test_preprocessing_imputes_medians_and_one_hot_encodes_frequent_categories(
    build, training
):
    schema = "size INT, never DOUBLE, colour STRING"
    train_df = build.table(
        schema,
        (1, None, "red"),
        (2, None, "red"),
        (3, None, None),
        (10, None, None),
        (None, None, "rare"),
    )
    pipeline_model, coverage = fit_preprocessing(train_df, training)
    test_df = build.table(
        schema, (None, 1.0, "red"), (7, 1.0, None), (7, 1.0, "rare"), (7, 1.0, "new")
    )
    encoded_df = pipeline_model.transform(test_df)
    assert [list(vector.toArray()) for vector in column("features", encoded_df)] == [
        [2.5, 0, 1],
        [7, 1, 0],
        [7, 0, 0],
        [7, 0, 0],
    ]
    assert column("size", encoded_df)[0] is None
    assert coverage == {
        "colour": {"indicators": 2, "unseen_categories": 1, "unseen_lines": 1}
    }


def test_tree_can_split_on_rare_vendor(spark):
    lines_df = spark.range(40_000).selectExpr(
        "string(id) AS so_number",
        "if(id < 40, 'failing', string(id % 200)) AS inv_vendor",
        f"double(id >= 40) AS {TARGET}",
    )
    scored_df = trees.fit_tree_model(lines_df, trees.decision_tree()).transform(
        lines_df
    )
    assert scored_df.where(col(PREDICTION) != col(TARGET)).isEmpty()


def test_fit_is_independent_of_core_count(spark, tmp_path):
    path = str(tmp_path / "lines")
    random_exprs = [
        f"rand({seed}) AS {name}" for seed, name in enumerate(["a", "b", TARGET])
    ]
    spark.range(70_000).selectExpr(
        "string(id) AS so_number", *random_exprs
    ).write.parquet(path)
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        two_core_future = pool.submit(fitted_rates, "local[2]", path)
        assert fitted_rates(spark.sparkContext.master, path) == pytest.approx(
            two_core_future.result()
        )


def fitted_rates(master, path):
    spark = (
        SparkSession.builder.master(master)
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    lines_df = spark.read.parquet(path)
    scored_df = trees.fit_tree_model(lines_df, trees.decision_tree()).transform(
        lines_df
    )
    return column(PREDICTION, scored_df.orderBy("so_number").limit(2000))


def test_edge_case_category_names_round_trip_through_saved_pipeline(build, tmp_path):
    names_df = build.table("name STRING", *zip(["", *EDGE_CASE_NAMES]))
    fit_preprocessing(names_df, TrainingSettings(min_leaf_lines=1)).fitted.save(
        str(tmp_path / "stages")
    )
    vectors = column(
        "features",
        PipelineModel.load(str(tmp_path / "stages")).transform(
            names_df.orderBy("name")
        ),
    )
    assert np.array_equal(
        [vector.toArray() for vector in vectors], np.eye(len(vectors))
    )


def test_saved_model_gives_same_predictions_in_plain_mllib(spark, split, training_run):
    path = training_run[0].model
    scored_df = PipelineModel.load(path).transform(
        trees.TreeModel.load(spark, path).transform(split)
    )
    rows = scored_df.select("prediction", PREDICTION).collect()
    assert all(
        min(max(mllib_rate, 0), 1) == model_rate for mllib_rate, model_rate in rows
    )


def test_trains_and_scores_on_edge_case_tables(awkward):
    dataset_df = build_holdout_dataset(awkward.sources)
    model = trees.fit_tree_model(
        dataset_df.where("NOT is_test"),
        trees.boosted_trees(FEW_TREES_SETTINGS.training),
    )
    assert all(
        0 <= rate <= 1 for rate in column(PREDICTION, model.transform(dataset_df))
    )


def test_empty_training_set_raises(split):
    with pytest.raises(InvalidDataError, match="no training line"):
        trees.fit_tree_model(split.limit(0), trees.decision_tree())


def test_boosting_curve_ends_at_reported_candidate_mae(spark, sample_dir, training_run):
    _, report = training_run
    curve = index_by("n_trees", queries.boosting_curve(spark, sample_dir))
    assert sorted(curve) == list(range(1, 81))
    assert {row[1:3] for row in curve.values()} == {
        (report["row_counts"]["train"], report["row_counts"]["test"])
    }
    assert curve[80].train_mae < curve[1].train_mae
    assert curve[80].test_mae == pytest.approx(report["candidate"]["mae"])
