"""Test that regressors fitted on the same data reuse its binned features."""

from functools import partial
from unittest.mock import Mock

from fillrate.columns import TARGET
from fillrate.models import trees
from fillrate.toolkit.session import run_concurrently
from tests.builders import FEW_TREES_SETTINGS


def test_fits_with_same_max_bins_reuse_binned_features(spark, monkeypatch):
    lines_df = spark.range(300).selectExpr(
        "string(id) AS so_number", "id", f"id / 300 AS {TARGET}"
    )
    monkeypatch.setattr(trees, "binned_blocks", Mock(wraps=trees.binned_blocks))
    with trees.trainer(lines_df) as trainer:
        regressors = trees.decision_tree(), trees.boosted_trees(
            FEW_TREES_SETTINGS.training
        )
        run_concurrently(
            spark, *(partial(trainer.fit, regressor) for regressor in regressors)
        )
        assert trees.binned_blocks.call_count == 1
        trainer.fit(trees.decision_tree().setMaxBins(8))
        assert trees.binned_blocks.call_count == 2
