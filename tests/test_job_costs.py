"""Test that jobs write order lines without product history and look up only the required columns."""

from datetime import date

import pytest
from pyspark.sql import DataFrameWriter

from fillrate.jobs import staging, training
from fillrate.models import trees
from fillrate.operators.review import HISTORY_RATE_COLUMNS
from fillrate.plans import training as queries
from fillrate.streaming import serving
from tests.builders import FEW_TREES_SETTINGS, index_by


@pytest.fixture(scope="module")
def sources(build):
    sales = [
        {
            "quantity_ordered": str(20 + 40 * (i % 2)),
            "batch_month": date(2025, 1 + i % 9, 1),
        }
        for i in range(200)
    ]
    return build.sources(sales=sales)


@pytest.fixture
def stored(monkeypatch):
    """Record the column names of each Parquet write, keyed by output path."""
    columns_by_path = {}
    original_write = DataFrameWriter.parquet

    def record_write(writer, path, *args, **kwargs):
        columns_by_path[path] = set(writer._df.columns)
        original_write(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return columns_by_path


def find_history_feature_paths(columns_by_path):
    return [
        path
        for path, columns in columns_by_path.items()
        if {"so_number", "inv_cost_avg"} <= columns
    ]


def test_serving_materializes_only_required_history_columns(
    sources, awkward, workspace, stored
):
    training.fit_candidate(sources, workspace, FEW_TREES_SETTINGS)
    staging.deploy_to_staging(workspace)
    stored.clear()
    requests = awkward.stream("score_requests")
    responses = serving.serve_staged_model(
        requests, sources.inventory, sources.purchases, workspace
    )
    assert not responses.isEmpty()
    history_column_sets = [
        columns for columns in stored.values() if HISTORY_RATE_COLUMNS[0] in columns
    ]
    assert history_column_sets == [{"product", *HISTORY_RATE_COLUMNS}]


@pytest.mark.parametrize(
    "query",
    [
        queries.histogram_boosting_candidate,
        queries.random_forest_candidate,
        queries.decision_tree_baseline,
    ],
)
def test_holdout_scoring_does_not_materialize_feature_dataset(
    spark, awkward_dir, stored, query
):
    assert not query(spark, awkward_dir).isEmpty()
    assert stored and not find_history_feature_paths(stored)
