"""Exact top-k inner-product search on an impact-ordered, score-at-a-time index.

Vectors are indexed in blocks of bounded size. Each component is quantised to one of a few signed
impacts, and a segment is the posting list of rows with a given impact in a given dimension.
Segments are stored by descending magnitude and added to per-row score accumulators in that order,
for many queries at once.

A row's residual (its unprocessed components plus quantisation error) has a known norm, so
Cauchy-Schwarz bounds its effect on the score. The scan terminates early only once that bound rules
all but a few rows out of the top k. The remaining candidates are rescored exactly, and the
per-block results are merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    floor,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from fillrate.llm.batches import run_start_mask
from fillrate.llm.frames import deduplicate_by_id
from fillrate.toolkit.ranking import top_n_per_group
from fillrate.toolkit.scratch import materialize

# Batch sizes: queries per scan of the segments, and query-vector pairs per rescoring step.
_QUERIES_PER_PASS = 256
_PAIRS_PER_STEP = 1 << 14

# Safety margin on each score bound, well above double-precision rounding error.
_ROUNDING_MARGIN = 1e-9


@dataclass(frozen=True)
class SearchConfig:
    """Performance settings that do not affect search results.

    Each task holds about ``block_rows`` vectors and ``batch_queries`` queries. Impacts are quantised
    to ``levels`` magnitudes. The scan stops once at most ``rescore_share`` of a block can still be
    in the top k.
    """

    block_rows: int = 4096
    batch_queries: int = 8192
    levels: int = 16
    rescore_share: float = 0.02


class IndexBlock(NamedTuple):
    """The index for one block. Segment ``s`` is ``postings[offsets[s]:offsets[s + 1]]``."""

    ids: np.ndarray
    components: np.ndarray
    dimensions: np.ndarray
    impacts: np.ndarray
    offsets: np.ndarray
    postings: np.ndarray


class ImpactIndex(NamedTuple):
    """A materialised table with one ``IndexBlock`` per row, keyed by ``block`` < ``block_count``."""

    blocks: DataFrame
    block_count: int


def quantize_vector(vector: Column, scale: float) -> Column:
    """Map each component x to floor(scale * x), or to null if that is not a 64-bit integer."""

    def quantize(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return when(F.abs(scaled) < 2.0**63, floor(scaled))

    return transform(vector, quantize)


def build_index(
    vectors: DataFrame, config: SearchConfig = SearchConfig()
) -> ImpactIndex:
    """Build an index from ``vec_id`` and the integer ``vector`` column, ignoring other columns.

    A row is skipped if its ID, vector or any component is null, or if its squared norm is at least
    2 ** 62, where scores could overflow. Rows are deduplicated by ID. Shorter vectors, including
    empty ones, are treated as zero-padded.
    """

    def index_group(table: pa.Table) -> pa.Table:
        table = table.sort_by("vec_id")
        block = build_index_block(
            table["vec_id"].to_numpy(),
            _to_padded_matrix(table["vector"]),
            config.levels,
        )
        arrays = {name: [values] for name, values in block._asdict().items()}
        return pa.table({"block": table["block"][:1]} | arrays)

    partitioned, block_count = _hash_partition_vectors(
        vectors, config.block_rows, "block"
    )
    schema = ", ".join(
        ["block long", *(f"{name} array<long>" for name in IndexBlock._fields)]
    )
    blocks = materialize(partitioned.groupBy("block").applyInArrow(index_group, schema))
    return ImpactIndex(blocks, block_count)


def search(
    index: ImpactIndex,
    queries: DataFrame,
    k: int,
    skip_own_id: bool = False,
    config: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Return up to ``k`` top matches per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    ``queries`` has the same schema and validation rules as the indexed vectors. Ties go to the
    smaller ``vec_id``. Each pair of query batch and index block is cogrouped separately, so neither
    side is broadcast or collected.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")

    def search_block(block_table: pa.Table, batch: pa.Table) -> pa.Table:
        results = [np.empty((3, 0), np.int64)]
        if len(block_table) and len(batch):
            block = IndexBlock(
                *(block_table[name][0].values.to_numpy() for name in IndexBlock._fields)
            )
            ids = batch["vec_id"].to_numpy()
            matrix = _to_padded_matrix(
                batch["vector"], len(block.components) // len(block.ids)
            )
            for start in range(0, len(ids), _QUERIES_PER_PASS):
                chunk = slice(start, start + _QUERIES_PER_PASS)
                results.append(
                    _top_k(block, ids[chunk], matrix[chunk], k, skip_own_id, config)
                )
        return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])

    batches, batch_count = _hash_partition_vectors(
        queries, config.batch_queries, "batch"
    )
    blocks = index.blocks.withColumn("batch", _explode_range(batch_count))
    batches = batches.withColumn("block", _explode_range(index.block_count))
    cogrouped = blocks.groupBy("block", "batch").cogroup(
        batches.groupBy("block", "batch")
    )
    block_top_k = cogrouped.applyInArrow(
        search_block, "query_id long, vec_id long, score long"
    )
    ranked = top_n_per_group(
        block_top_k, ["query_id"], [desc("score"), "vec_id"], k, "rank"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def build_index_block(ids: np.ndarray, vectors: np.ndarray, levels: int) -> IndexBlock:
    """Quantise the vectors and group non-zero impacts into segments by descending magnitude."""
    step = max(-(-int(np.abs(vectors).max()) // levels), 1)
    quantized = (vectors + step // 2) // step * step
    rows, dimensions = np.nonzero(quantized)
    impacts = quantized[rows, dimensions]
    order = np.lexsort((dimensions, impacts, -np.abs(impacts)))
    rows = rows[order]
    dimensions = dimensions[order]
    impacts = impacts[order]
    starts = np.flatnonzero(run_start_mask(impacts) | run_start_mask(dimensions))
    offsets = np.append(starts, len(rows))
    return IndexBlock(
        ids, vectors.ravel(), dimensions[starts], impacts[starts], offsets, rows
    )


def find_top_k_candidates(
    block: IndexBlock, queries: np.ndarray, k: int, rescore_share: float
) -> tuple[np.ndarray, int]:
    """Return a (rows, queries) mask of top-k candidates and the number of postings read.

    The exact scores of any k rows give a lower bound on the k-th best score. A row is pruned once
    its accumulated score plus the maximum contribution of its residual is strictly below that
    threshold, so ties are retained.
    """
    vectors = block.components.reshape(len(block.ids), -1)
    is_candidate = np.ones((len(vectors), len(queries)), bool)
    postings_read = 0
    if len(vectors) <= k:
        return is_candidate, postings_read
    query_norms = np.linalg.norm(queries, axis=1)
    margins = _ROUNDING_MARGIN * np.linalg.norm(vectors, axis=1)
    for postings_read, scores, residual_norms in _accumulate_segments(
        block, vectors, queries
    ):
        top_rows = np.argpartition(scores, -k, axis=0)[-k:]
        thresholds = np.einsum("kqd,qd->kq", vectors[top_rows], queries).min(axis=0)
        is_candidate &= (
            scores + np.outer(residual_norms + margins, query_norms) >= thresholds
        )
        if np.count_nonzero(is_candidate) <= len(queries) * (
            k + rescore_share * len(vectors)
        ):
            break
    return is_candidate, postings_read


def _accumulate_segments(
    block: IndexBlock, vectors: np.ndarray, queries: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Accumulate segments in order, yielding the postings read, partial scores and residual norms.

    A pruning check costs about as much as reading a few postings per row, so this yields only at
    the end of an impact level once that many have been read since the last yield, and after the
    final segment.
    """
    weights = np.ascontiguousarray(queries.T, np.float64)
    scores = np.zeros((len(vectors), len(queries)))
    residuals = vectors.astype(np.float64)
    is_level_end = np.append(run_start_mask(np.abs(block.impacts))[1:], True)
    last_yield = 0
    for segment, (start, end) in enumerate(pairwise(block.offsets.tolist())):
        rows = block.postings[start:end]
        dimension = block.dimensions[segment]
        impact = block.impacts[segment]
        scores[rows] += impact * weights[dimension]
        residuals[rows, dimension] -= impact
        if (
            end == len(block.postings)
            or is_level_end[segment]
            and end - last_yield > 8 * len(vectors)
        ):
            last_yield = end
            yield end, scores, np.linalg.norm(residuals, axis=1)


def _top_k(
    block: IndexBlock,
    query_ids: np.ndarray,
    queries: np.ndarray,
    k: int,
    skip_own_id: bool,
    config: SearchConfig,
) -> np.ndarray:
    """Return each query's top k as a (3, n) array of query IDs, vector IDs and exact scores."""
    vectors = block.components.reshape(len(block.ids), -1)
    is_candidate, _ = find_top_k_candidates(
        block, queries, k + skip_own_id, config.rescore_share
    )
    if skip_own_id:
        is_candidate &= block.ids[:, None] != query_ids
    row_idx, query_idx = np.nonzero(is_candidate)
    scores = np.empty(len(row_idx), np.int64)
    for start in range(0, len(row_idx), _PAIRS_PER_STEP):
        chunk = slice(start, start + _PAIRS_PER_STEP)
        scores[chunk] = np.einsum(
            "pd,pd->p", vectors[row_idx[chunk]], queries[query_idx[chunk]]
        )
    order = np.lexsort((block.ids[row_idx], -scores, query_idx))
    ranks = np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order])
    top_idx = order[ranks < k]
    return np.stack(
        [query_ids[query_idx[top_idx]], block.ids[row_idx[top_idx]], scores[top_idx]]
    )


def _hash_partition_vectors(
    vectors: DataFrame, rows_per_group: int, group_col: str
) -> tuple[DataFrame, int]:
    """Hash valid rows by ID into groups of about ``rows_per_group``; also return the group count."""
    typed = vectors.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    )
    squared_norm = expr("aggregate(vector, 0D, (total, x) -> total + double(x) * x)")
    deduplicated = deduplicate_by_id(typed, "vec_id", "vector")
    num_groups = max(-(-deduplicated.count() // rows_per_group), 1)
    valid = deduplicated.where(squared_norm < 2.0**62)
    return (
        valid.withColumn(group_col, pmod(xxhash64("vec_id"), lit(num_groups))),
        num_groups,
    )


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0).cast("long"), lit(count - 1)))


def _to_padded_matrix(vectors: pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """Stack vectors as the rows of a zero-padded matrix, truncated to ``width`` if given."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), max(lengths.max(), width or 1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix[:, :width]
