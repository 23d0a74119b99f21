"""Test that histogram-based trees match MLlib's without creating a dense copy of every row."""

import pickle

import pytest

from fillrate.columns import TARGET
from fillrate.models import trees
from fillrate.models.binning import binned_blocks, fit_bins
from fillrate.models.preprocessing import get_feature_slots
from fillrate.operators.datasets import WEIGHT
from fillrate.settings import TrainingSettings
from tests.builders import column

LINE_COUNT = 32_000


@pytest.fixture(scope="module", params=["plain", "weighted"])
def prepared(request, spark):
    weight_exprs = (
        [f"pow(2, id % 3 - 1) AS {WEIGHT}"] if request.param == "weighted" else []
    )
    lines = spark.range(LINE_COUNT, numPartitions=2).selectExpr(
        "string(id) AS so_number",
        "if(id % 17 = 0, NULL, randn(1)) AS price",
        "int(rand(2) * 5) AS size",
        "1 AS constant",
        "if(id % 41 = 0, NULL, string(id % 60)) AS vendor",
        f"(rand(3) + int(id % 60 != 7) + size / 20 + nvl(tanh(price), 0) / 9) / 3 AS {TARGET}",
        *weight_exprs,
    )
    with trees.trainer(lines) as trainer:
        yield trainer


def assert_trees_match_mllib(trainer, regressor, monkeypatch):
    weight_params = (
        {regressor.weightCol: WEIGHT} if WEIGHT in trainer.vectors.columns else {}
    )
    expected_model = regressor.fit(trainer.vectors, weight_params)
    monkeypatch.setattr(
        regressor, "fit", lambda *_: pytest.fail("The lines were made dense.")
    )
    actual_model = trainer.fit(regressor).fitted.stages[-1]
    assert column(
        "prediction", actual_model.transform(trainer.vectors)
    ) == pytest.approx(
        column("prediction", expected_model.transform(trainer.vectors)), abs=1e-12
    )
    assert actual_model.featureImportances.toArray() == pytest.approx(
        expected_model.featureImportances.toArray(), abs=1e-9
    )


def test_absolute_loss_boosting_matches_mllib(prepared, monkeypatch):
    assert_trees_match_mllib(
        prepared, trees.boosted_trees(TrainingSettings(trees=12)), monkeypatch
    )


def test_squared_loss_boosting_matches_mllib(prepared, monkeypatch):
    assert_trees_match_mllib(
        prepared, trees.histogram_boosting().setMaxIter(3), monkeypatch
    )


def test_decision_tree_matches_mllib(prepared, monkeypatch):
    assert_trees_match_mllib(prepared, trees.decision_tree(), monkeypatch)


def test_binned_rows_use_one_byte_per_feature_plus_target_and_weight(prepared):
    feature_bins = fit_bins(
        prepared.lines,
        get_feature_slots(prepared.preprocessing.fitted),
        LINE_COUNT,
        32,
        42,
    )
    blocks = binned_blocks(prepared.lines, feature_bins).collect()
    assert sum(len(block["targets"]) for block in blocks) == LINE_COUNT
    assert len(pickle.dumps(blocks)) < LINE_COUNT * (len(feature_bins) + 17)
