"""Test that training shuffles narrow rows and limits histogram work, and scoring prunes unused features."""

import re

import numpy as np
import pytest

from fillrate.columns import PREDICTION, TARGET
from fillrate.models import trees
from fillrate.models.binning import Bins, TrainingBlock
from fillrate.models.growing import LINES, GradientBooster
from tests.builders import column
from tests.comparison import capture_executed_plans


@pytest.fixture(scope="module")
def lines(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("costs") / "lines")
    spark.range(12_000).selectExpr(
        "string(id) AS so_number",
        "1D AS constant",
        "double(id % 7) AS size",
        "string(id % 20) AS vendor",
        f"(int(size > 2) + int(vendor = '13')) / 2 AS {TARGET}",
    ).write.parquet(path)
    return spark.read.parquet(path)


def test_preprocessed_features_are_not_sorted_or_cached(spark, lines):
    with trees.trainer(lines) as trainer:
        plans = capture_executed_plans(
            spark, lambda: trainer.fit(trees.decision_tree())
        )
    sorted_columns = re.findall(r"\) Sort.*\nInput.*: (.*)", plans)
    assert sorted_columns and not any(
        "__prepared" in columns for columns in sorted_columns
    )
    assert "InMemoryRelation" not in plans


def test_scoring_prunes_unused_features_and_pushes_down_filters(spark, lines):
    model = trees.fit_tree_model(lines, trees.decision_tree())
    scored_df = model.transform(lines)
    assert column(PREDICTION, scored_df) == column(
        "prediction", model.fitted.transform(lines)
    )
    plans = capture_executed_plans(
        spark, scored_df.where("so_number = '13'").select(PREDICTION).collect
    )
    assert "constant" not in plans and "EqualTo(so_number,13)" in plans


def test_absolute_loss_builds_histograms_only_for_smaller_child(spark):
    row_counter = spark.sparkContext.accumulator(0)

    class RowCountingBooster(GradientBooster):
        def _histograms(self, root, node_indices, recent_trees, loss, block):
            if loss and root.children:
                row_counter.add(int(sum(node.sums[LINES] for node in node_indices)))
            return GradientBooster._histograms(
                self, root, node_indices, recent_trees, loss, block
            )

    rng = np.random.default_rng(0)
    bins = list(rng.integers(0, 8, (3, 2000), np.uint8))
    block = TrainingBlock(bins=bins, targets=rng.random(2000), weights=None, scores=0.0)
    feature_bins = [Bins(name, i, 8, np.arange(7.0)) for i, name in enumerate("abc")]
    blocks = spark.sparkContext.parallelize([block], 1)
    _, (second_tree, _) = RowCountingBooster(feature_bins, 2, 30).fit(
        blocks, 2, "absolute", 0.1
    )
    assert row_counter.value == min(child.sums[LINES] for child in second_tree.children)
