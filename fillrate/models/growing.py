"""Histogram-based regression tree training, with histograms aggregated by Spark over all rows.

The resulting trees match those of MLlib's regressors. MLlib stores one integer per one-hot
indicator, over a kilobyte per row, and scans all of them in every pass. Since a row sets at most
one indicator per feature, a single histogram over a feature's categories is enough to evaluate all
of its indicators, using only a byte or two per row.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from math import prod

import numpy as np
from pyspark import RDD, StorageLevel

from fillrate.models.binning import EPSILON, Bins, TrainingBlock

# Indices into the sufficient statistics of a set of rows: sum of weights, weighted sum of
# residuals, weighted sum of squared residuals, and row count.
WEIGHTS, RESIDUALS, SQUARES, LINES = range(4)

_NODES_PER_PASS = 64
_TREES_PER_RESCORING = 10

# Maximum size of a joint histogram over several features, chosen to fit in the CPU cache.
_JOINT_CELLS = 16_384

# The root pass also precomputes child histograms for this many of the most recent root splits.
_FORESEEN_SPLITS = 3

# Sums are aggregated as two fixed-point integers, so results do not depend on summation order.
_COARSE, _FINE = 2.0**20, 2.0**44


@dataclass(eq=False)
class Node:
    """A tree node with its sufficient statistics (``sums``) and, unless it is a leaf, its split.

    In a numeric split, a row goes left if its bin for feature ``input`` is at most ``bin``. In a
    categorical split, it goes left if its membership in that bin equals ``left_if_set``.
    """

    sums: np.ndarray | None = None
    children: tuple[Node, ...] = ()
    gain: float = -1.0
    input: int = -1
    bin: int = -1
    left_if_set: bool | None = None

    @property
    def mean(self) -> float:
        """The node's prediction: the weighted mean of its residuals."""
        return float(_mean_residual(self.sums))

    def nodes(self) -> list[Node]:
        """Return the nodes of this subtree in pre-order."""
        return [self, *(node for child in self.children for node in child.nodes())]

    def place(self, block: TrainingBlock, numbers: dict[Node, int]) -> np.ndarray:
        """Return each row's leaf ID. Leaves missing from ``numbers`` map to ``len(numbers)``."""
        if not self.children:
            return np.min_scalar_type(-len(numbers) - 1).type(
                numbers.get(self, len(numbers))
            )
        left, right = (child.place(block, numbers) for child in self.children)
        bins = block["bins"][self.input]
        if self.left_if_set is None:
            return right + (left - right) * (bins <= self.bin)
        return right + (left - right) * ((bins == self.bin) == self.left_if_set)


# (tree root, weight in the prediction) pairs.
Ensemble = list[tuple[Node, float]]


@dataclass(frozen=True)
class GradientBooster:
    """Gradient boosting trainer. The first tree is fit directly to the targets and has weight 1."""

    inputs: Sequence[Bins]
    max_depth: int
    min_leaf_lines: int
    min_gain: float = 0.0

    def fit(
        self,
        blocks: RDD[TrainingBlock],
        trees: int = 1,
        loss: str | None = None,
        step: float = 1.0,
    ) -> Ensemble:
        """Train the ensemble with one pass per tree level, caching the blocks while it runs."""
        cached_rdds = [blocks.persist(StorageLevel.MEMORY_AND_DISK)]
        try:
            ensemble, num_scored = [(self._tree(blocks, [], None), 1.0)], 0
            while len(ensemble) < trees:
                if len(ensemble) - num_scored == _TREES_PER_RESCORING:
                    rescored = cached_rdds[-1].map(
                        partial(_with_updated_scores, ensemble[num_scored:])
                    )
                    cached_rdds.append(rescored.persist(StorageLevel.MEMORY_AND_DISK))
                    num_scored = len(ensemble)
                likely_splits = (
                    _recent_distinct_splits(ensemble[1:]) if loss == "absolute" else []
                )
                ensemble.append(
                    (
                        self._tree(
                            cached_rdds[-1], ensemble[num_scored:], loss, likely_splits
                        ),
                        step,
                    )
                )
                if len(cached_rdds) > 1:
                    cached_rdds.pop(0).unpersist()
            return ensemble
        finally:
            for rdd in cached_rdds:
                rdd.unpersist()

    def _tree(
        self,
        blocks: RDD[TrainingBlock],
        unscored_trees: Ensemble,
        loss: str | None,
        likely_splits: Sequence[Node] = (),
    ) -> Node:
        """Grow one tree. If the root split is in ``likely_splits``, the second level needs no pass."""

        def aggregate_histograms(tree: Node, leaves: Sequence[Node]) -> np.ndarray:
            node_ids = {node: i for i, node in enumerate(leaves)}
            partials = blocks.map(
                partial(self._histograms, tree, node_ids, unscored_trees, loss)
            )
            is_small = (
                partials.getNumPartitions() * len(node_ids) <= 4 * _NODES_PER_PASS
            )
            return partials.reduce(np.add) if is_small else partials.treeReduce(np.add)

        root = Node()
        oblivious_tree = _build_oblivious_tree(likely_splits)
        leaf_histograms = aggregate_histograms(
            oblivious_tree,
            [node for node in oblivious_tree.nodes() if not node.children],
        )
        node_histograms = {root: leaf_histograms.sum(axis=-1)}
        queue = [(root, 0)]
        # Nodes that can use histogram subtraction, mapped to (parent histograms, sibling).
        subtractable: dict[Node, tuple[np.ndarray, Node]] = {}
        while queue:
            batch, queue = dict(queue[:_NODES_PER_PASS]), queue[_NODES_PER_PASS:]
            derived = {
                node: pair
                for node, pair in subtractable.items()
                if node in batch and pair[1] in batch
            }
            if missing := [
                node
                for node in batch
                if node not in derived and node not in node_histograms
            ]:
                node_histograms |= zip(
                    missing, np.moveaxis(aggregate_histograms(root, missing), -1, 0)
                )
            node_histograms |= {
                node: parent_hist - node_histograms[sibling]
                for node, (parent_hist, sibling) in derived.items()
            }
            for node, depth in batch.items():
                coarse, fine = histograms = node_histograms.pop(node)
                self._divide(node, (coarse + fine / _FINE) / _COARSE)
                if node is root:
                    node_histograms |= _precomputed_child_histograms(
                        root, likely_splits, leaf_histograms
                    )
                subtractable.pop(node, None)
                if node.children and depth + 1 < self.max_depth:
                    impure = (
                        child
                        for child in node.children
                        if abs(variance(child.sums)) >= EPSILON
                    )
                    queue += [(child, depth + 1) for child in impure]
                    # Subtraction is exact only for counts; rounding error could flip tied splits.
                    if loss == "absolute":
                        smaller, larger = sorted(
                            node.children, key=lambda child: child.sums[LINES]
                        )
                        subtractable[larger] = histograms, smaller
        return root if self.max_depth else Node(root.sums)

    def _histograms(
        self,
        root: Node,
        numbers: dict[Node, int],
        unscored_trees: Ensemble,
        loss: str | None,
        block: TrainingBlock,
    ) -> np.ndarray:
        """Compute a block's coarse and fine histograms, indexed by statistic, feature bin and node."""
        node_ids = root.place(block, numbers).astype(np.int32)
        num_nodes = len(numbers)
        if node_ids.max() == num_nodes:
            (active_rows,) = np.nonzero(node_ids < num_nodes)
            block, node_ids = _select_block_rows(block, active_rows), node_ids.take(
                active_rows
            )
        errors = (
            block["targets"] - _with_updated_scores(unscored_trees, block)["scores"]
        )
        weights = block["weights"]
        columns = [
            (bins, num_bins)
            for bins, (_, _, num_bins, _) in zip(block["bins"], self.inputs)
        ]

        if loss == "absolute":
            # Pseudo-residuals are 1 or -1, so all statistics follow from the counts per sign.
            weight_arrays = [None] if weights is None else [weights, None]
            by_sign = _accumulate_histograms(
                columns,
                2 * node_ids + (errors < 0),
                2 * num_nodes,
                weight_arrays,
                _JOINT_CELLS,
            )
            totals = by_sign[..., ::2] + by_sign[..., 1::2]
            sums = (
                totals[0],
                by_sign[0, :, ::2] - by_sign[0, :, 1::2],
                totals[0],
                totals[-1],
            )
        else:
            residuals = 2 * errors if loss == "squared" else errors
            sums = _residual_histograms(
                columns, node_ids, num_nodes, residuals, weights
            )
        scaled = np.array(sums) * _COARSE
        coarse = np.rint(scaled)
        return np.array([coarse, np.rint((scaled - coarse) * _FINE)], np.int64)

    def _divide(self, node: Node, histograms: np.ndarray) -> None:
        """Apply the split with the largest variance reduction, if any. Ties go to the first."""
        end_offsets = np.cumsum([bins.size for bins in self.inputs])
        for feature_idx, sums in enumerate(
            np.split(histograms, end_offsets[:-1], axis=1)
        ):
            is_numeric = self.inputs[feature_idx].edges is not None
            cumulative = sums.cumsum(axis=1)
            if node.sums is None:
                node.sums = cumulative[:, -1]
            left = (cumulative if is_numeric else sums)[:, :-1]
            right = cumulative[:, -1:] - left
            (valid_bins,) = np.nonzero(
                np.minimum(left[LINES], right[LINES]) >= self.min_leaf_lines
            )
            if not len(valid_bins):
                continue
            left = left[:, valid_bins]
            right = right[:, valid_bins]
            in_order = is_numeric | (_mean_residual(left) < _mean_residual(right))
            left, right = np.where(in_order, left, right), np.where(
                in_order, right, left
            )
            total_weight = left[WEIGHTS] + right[WEIGHTS]
            gains = (
                variance(node.sums)
                - left[WEIGHTS] / total_weight * variance(left)
                - right[WEIGHTS] / total_weight * variance(right)
            )
            best = gains.argmax()
            if gains[best] > max(node.gain, 0) and gains[best] >= self.min_gain:
                node.gain, node.input, node.bin = (
                    float(gains[best]),
                    feature_idx,
                    int(valid_bins[best]),
                )
                node.left_if_set = None if is_numeric else bool(in_order[best])
                node.children = Node(left[:, best]), Node(right[:, best])


def variance(sums: np.ndarray) -> np.ndarray:
    """Compute the weighted variance of the residuals from their sufficient statistics."""
    return (
        sums[SQUARES] - sums[RESIDUALS] * sums[RESIDUALS] / _safe_weight_sum(sums)
    ) / _safe_weight_sum(sums)


def _mean_residual(sums: np.ndarray) -> np.ndarray:
    return sums[RESIDUALS] / _safe_weight_sum(sums)


def _safe_weight_sum(sums: np.ndarray) -> np.ndarray:
    return np.where(sums[WEIGHTS] == 0, 1.0, sums[WEIGHTS])


def _recent_distinct_splits(ensemble: Ensemble) -> list[Node]:
    """Return the roots of the most recent trees, deduplicated by split feature and bin."""
    roots = {
        (root.input, root.bin): root for root, _ in reversed(ensemble) if root.children
    }
    return list(roots.values())[:_FORESEEN_SPLITS]


def _build_oblivious_tree(splits: Sequence[Node]) -> Node:
    """Build a tree with one level per split, giving one leaf per combination of split outcomes."""
    if not splits:
        return Node()
    return replace(
        splits[0],
        children=(_build_oblivious_tree(splits[1:]), _build_oblivious_tree(splits[1:])),
    )


def _precomputed_child_histograms(
    root: Node, splits: Sequence[Node], leaf_histograms: np.ndarray
) -> dict[Node, np.ndarray]:
    """Derive the root's child histograms from the oblivious tree, if it includes the root's split."""
    for level, split in enumerate(splits):
        if (split.input, split.bin) == (root.input, root.bin):
            by_side = leaf_histograms.reshape(
                *leaf_histograms.shape[:-1], 2**level, 2, -1
            ).sum(axis=(-3, -1))
            sides = (0, 1) if split.left_if_set == root.left_if_set else (1, 0)
            return {
                child: by_side[..., side] for child, side in zip(root.children, sides)
            }
    return {}


def _residual_histograms(
    columns: Sequence[tuple[np.ndarray, int]],
    node_ids: np.ndarray,
    num_nodes: int,
    residuals: np.ndarray,
    weights: np.ndarray | None,
) -> np.ndarray:
    """Compute the four statistics per feature bin and node. Columns are (bins, bin count) pairs.

    Each residual and its square are packed into one complex number, so a single pass sums both.
    """
    weighted = residuals if weights is None else weights * residuals
    packed = weighted + 1j * (weighted * residuals)
    max_bins = max(num_bins for _, num_bins in columns)
    offsets = node_ids.astype(np.intp) * max_bins
    histograms = []
    for bins, num_bins in columns:
        indices = offsets + bins
        packed_sums = np.zeros(num_nodes * max_bins, complex)
        np.add.at(packed_sums, indices, packed)
        counts = np.bincount(indices, None, len(packed_sums))
        weight_sums = (
            counts
            if weights is None
            else np.bincount(indices, weights, len(packed_sums))
        )
        stats = np.reshape(
            [weight_sums, packed_sums.real, packed_sums.imag, counts],
            (-1, num_nodes, max_bins),
        )
        histograms.append(stats[..., :num_bins])
    return np.concatenate(histograms, axis=2).swapaxes(1, 2)


def _accumulate_histograms(
    columns: Sequence[tuple[np.ndarray, int]],
    group_ids: np.ndarray,
    num_groups: int,
    weight_arrays: Sequence[np.ndarray | None],
    max_joint_cells: int,
) -> np.ndarray:
    """Sum each weight array per feature bin and group. Columns are (bins, bin count) pairs.

    Adjacent columns share a joint histogram of at most ``max_joint_cells`` cells, whose marginals
    are the per-column histograms.
    """
    histograms, remaining = [], list(columns)
    while remaining:
        shape, indices = [num_groups], group_ids.astype(np.int32, copy=False)
        while remaining and (
            len(shape) == 1 or prod(shape) * remaining[0][1] <= max_joint_cells
        ):
            bins, num_bins = remaining.pop(0)
            shape, indices = [*shape, num_bins], indices * np.int32(num_bins) + bins
        indices = indices.astype(np.intp)
        joint = np.reshape(
            [np.bincount(indices, w, prod(shape)) for w in weight_arrays], (-1, *shape)
        )
        axes = range(2, joint.ndim)
        histograms += [
            joint.sum(tuple(other for other in axes if other != axis)) for axis in axes
        ]
    return np.concatenate(histograms, axis=2).swapaxes(1, 2)


def _select_block_rows(block: TrainingBlock, indices: np.ndarray) -> TrainingBlock:
    """Return a block containing only the rows at ``indices``."""
    row_arrays = {
        name: value for name, value in block.items() if isinstance(value, np.ndarray)
    }
    selected = {name: values.take(indices) for name, values in row_arrays.items()}
    return block | selected | {"bins": [bins.take(indices) for bins in block["bins"]]}


def _with_updated_scores(ensemble: Ensemble, block: TrainingBlock) -> TrainingBlock:
    """Return the block with the weighted predictions of ``ensemble`` added to its scores."""
    scores = block["scores"]
    for root, weight in ensemble:
        node_ids = {node: node_id for node_id, node in enumerate(root.nodes())}
        node_scores = np.array([node.mean * weight for node in node_ids])
        scores = scores + node_scores.take(root.place(block, node_ids))
    return block | {"scores": scores}
