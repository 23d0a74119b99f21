"""Test that boosting optimisations reduce data passes and histogram work without changing the trees."""

import numpy as np
import pytest

from fillrate.models import growing
from fillrate.models.binning import Bins, TrainingBlock


@pytest.mark.parametrize("weighted", [False, True])
def test_repeated_root_split_skips_second_pass(spark, monkeypatch, weighted):
    rng = np.random.default_rng(0)
    bins = list(rng.integers(0, 4, (3, 2000), np.uint8))
    targets = rng.random(2000) ** (1 + (bins[0] > 1) + bins[1] / 3 + 2 * (bins[2] == 1))
    weights = 2.0 ** rng.integers(-1, 2, 2000) if weighted else None
    block = TrainingBlock(bins=bins, targets=targets, weights=weights, scores=0.0)
    bin_edges = np.arange(3.0)
    feature_bins = [
        Bins("a", 0, 4, bin_edges),
        Bins("b", 1, 4, bin_edges),
        Bins("c", 2, 4, None),
    ]

    def fit():
        pass_counter = spark.sparkContext.accumulator(0)

        class PassCountingBooster(growing.GradientBooster):
            def _histograms(self, *args):
                pass_counter.add(1)
                return growing.GradientBooster._histograms(self, *args)

        blocks = spark.sparkContext.parallelize([block], 1)
        fitted_trees = PassCountingBooster(feature_bins, 2, 30).fit(
            blocks, 10, "absolute", 0.9
        )
        nodes = [node for root, _ in fitted_trees for node in root.nodes()]
        return pass_counter.value, [
            (node.input, node.bin, node.left_if_set, *node.sums) for node in nodes
        ]

    num_passes, nodes = fit()
    assert num_passes < 20
    monkeypatch.setattr(growing, "_FORESEEN_SPLITS", 0)
    assert fit() == (20, nodes)


def test_single_pass_residual_histograms_match_generic_histograms_exactly():
    rng = np.random.default_rng(0)
    columns = [
        (rng.integers(0, num_bins, 900, np.uint8), num_bins) for num_bins in (3, 128)
    ]
    cell_ids, residuals, weights = rng.integers(0, 4, 900), *rng.random((2, 900))
    row_stats = [weights, weights * residuals, weights * residuals * residuals, None]
    assert np.array_equal(
        growing._residual_histograms(columns, cell_ids, 4, residuals, weights),
        growing._accumulate_histograms(columns, cell_ids, 4, row_stats, 0),
    )
