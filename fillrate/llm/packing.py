"""Best-fit bin packing of pieces into sequences, with lower bounds to verify optimality.

Pieces are partitioned into pools of bounded size, and each pool is packed by best-fit decreasing.
Dual feasible functions (Fekete and Schepers, 2001) give a lower bound on a pool's bin count. A pool
that meets its bound is optimal and needs no more work. In the remaining pools, pieces from the
emptiest bins are merged into fewer, new pools and repacked in another exchange round. A new packing
replaces the old one only if it needs fewer bins. Packing uses only keys and lengths; the payload is
joined back once at the end.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from fillrate.llm.batches import lengths_to_offsets
from fillrate.toolkit.joins import union_by_name
from fillrate.toolkit.ranking import unique_column_name, with_position
from fillrate.toolkit.scratch import materialize

_STAIRCASES = 20


@dataclass(frozen=True)
class PoolingConfig:
    """Pool limits: at most ``max_pieces`` per pool, and ``partners`` pools merged per exchange."""

    max_pieces: int = 20_000
    partners: int = 16

    def __post_init__(self) -> None:
        if not 2 <= self.partners <= self.max_pieces:
            raise ValueError("partners must lie between 2 and max_pieces.")


class PackingResult(NamedTuple):
    """The packed ``pieces``, and optimality ``certificates`` for each pool in each round.

    A certificate row holds the ``exchange`` round (0 for the initial packing), the ``pool``, its
    number of ``bins`` and the ``lower_bound`` on that number.
    """

    pieces: DataFrame
    certificates: DataFrame


def pack(
    pieces_df: DataFrame,
    capacity: int,
    config: PoolingConfig = PoolingConfig(),
    order: Sequence[str] = (),
) -> PackingResult:
    """Assign each row a ``sequence_id`` and an ``offset`` within that sequence, contiguous from 0.

    Rows need a ``length`` from 1 to ``capacity``, as produced by ``tokenize_into_pieces``; other
    rows cannot be packed and get nulls. Duplicate rows are packed individually, and ties in length
    follow read order. Existing ``sequence_id`` and ``offset`` columns are replaced; all other
    columns are preserved.

    By default, pieces are distributed round-robin by length, so all pools get the same length
    distribution. If ``order`` names columns, such as a curriculum position, each pool is instead a
    contiguous range of that ordering, and sequence ids increase with it.
    """
    key_col = unique_column_name(pieces_df, "piece_key")
    input_df = pieces_df.drop("sequence_id", "offset")
    keyed_df = materialize(input_df.withColumn(key_col, monotonically_increasing_id()))
    valid_df = keyed_df.where(col("length").between(1, capacity)).select(
        col(key_col).alias("key"),
        col("length").cast("long"),
        struct(*order or ["length"]).alias("rank"),
    )

    # Each piece starts in its own sequence. New sequences reuse the ids of those they replace.
    initial_df, num_pieces = with_position(valid_df, ["rank", "key"], "sequence_id")
    num_pools = max(-(-num_pieces // config.max_pieces), 1)
    partition_expr = (
        f"DIV {max(-(-num_pieces // num_pools), 1)}" if order else f"% {num_pools}"
    )
    pooled_df = initial_df.withColumn(
        "pool", expr(f"(sequence_id - 1) {partition_expr}")
    )
    round_dfs = []
    for exchange_round in count():
        packed_df = materialize(
            _pack_pools(pooled_df, capacity, config, last=num_pools == 1)
        )
        round_dfs.append(packed_df.withColumn("exchange", lit(exchange_round)))
        repack_df = packed_df.where("offered")
        if repack_df.isEmpty():
            break
        num_pools = -(-num_pools // config.partners)
        pooled_df = repack_df.withColumn("pool", expr(f"pool DIV {config.partners}"))

    all_rounds_df = union_by_name(round_dfs)
    assignments_df = all_rounds_df.where("NOT offered").select(
        col("key").alias(key_col), "sequence_id", "offset"
    )
    certificates_df = all_rounds_df.select(
        "exchange", "pool", "bins", "lower_bound"
    ).distinct()
    return PackingResult(
        keyed_df.join(assignments_df, key_col, "left").drop(key_col), certificates_df
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate pieces by ``sequence_id`` into concatenated ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed_df.where("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(
            aggregate(
                sorted_pieces["ids"], lit(b""), lambda acc, x: concat(acc, x)
            ).alias("ids"),
            sorted_pieces["doc_id"].alias("doc_ids"),
            sorted_pieces["offset"].alias("offsets"),
        )
    )


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each piece's bin index, assigning pieces longest first to the fullest bin that fits."""
    bins = np.empty(len(lengths), np.int64)
    bins_by_free_space: dict[int, list[int]] = defaultdict(list)
    free_space_mask = 0  # Bit r is set while some bin has exactly r tokens free.
    bin_counter = count()
    order = np.argsort(-lengths, kind="stable")
    for piece_idx, length in zip(order.tolist(), lengths[order].tolist()):
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_idx = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space, bin_idx = capacity, next(bin_counter)
        bins[piece_idx] = bin_idx
        bins_by_free_space[free_space - length].append(bin_idx)
        free_space_mask |= 1 << free_space - length
    return bins


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Compute a lower bound on the number of bins, using exact integer arithmetic.

    A dual feasible function maps lengths to weights such that any pieces that fit in one bin still
    fit, so the total weight gives a bound. This tries the identity and a family of staircase
    functions, each combined with every threshold. Pieces shorter than the threshold get zero weight,
    and pieces that leave less free space than the threshold count as a full bin.
    """
    length_counts = np.bincount(lengths, minlength=capacity + 1)
    sizes = np.arange(capacity + 1)
    low = np.arange(capacity // 2 + 1)
    high = capacity - low + 1
    dedicated_bins = len(lengths) - lengths_to_offsets(length_counts)[high]
    best_bound = 0
    for steps in range(_STAIRCASES + 1):
        quotient, remainder = np.divmod(sizes * (steps + 1), capacity)
        weights = (
            np.where(remainder == 0, sizes * steps, quotient * capacity)
            if steps
            else sizes
        )
        prefix_sums = lengths_to_offsets(length_counts * weights)
        shared_bins = -((prefix_sums[low] - prefix_sums[high]) // weights[capacity])
        best_bound = max(best_bound, int((dedicated_bins + shared_bins).max()))
    return best_bound


def _pack_pools(
    pooled_df: DataFrame, capacity: int, config: PoolingConfig, last: bool
) -> DataFrame:
    """Repack each pool, compute its lower bound, and flag pieces for the next exchange round."""

    def repack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by("key")
        lengths = pool["length"].to_numpy()
        sequence_ids, previous_bins = np.unique(
            pool["sequence_id"].to_numpy(), return_inverse=True
        )
        bins = min(previous_bins, best_fit_decreasing(lengths, capacity), key=np.max)
        num_bins = bins.max() + 1
        min_bins = lower_bound(lengths, capacity)
        centroids = np.bincount(bins, previous_bins * lengths) / np.bincount(
            bins, lengths
        )
        bin_ranks = np.argsort(np.argsort(centroids, kind="stable"))
        quota = (
            0 if last or num_bins == min_bins else config.max_pieces // config.partners
        )
        return pa.table(
            {
                "pool": pool["pool"],
                "key": pool["key"],
                "length": lengths,
                "sequence_id": sequence_ids[
                    bin_ranks[bins] * len(sequence_ids) // num_bins
                ],
                "offset": _offsets_in_bins(bins, lengths),
                "offered": _select_emptiest_bins(bins, lengths, capacity, quota),
                "bins": np.full(len(bins), num_bins),
                "lower_bound": np.full(len(bins), min_bins),
            }
        )

    return (
        pooled_df.select("pool", "key", "length", "sequence_id")
        .groupBy("pool")
        .applyInArrow(
            repack_pool,
            "pool long, key long, length long, sequence_id long, offset long, offered boolean,"
            " bins long, lower_bound long",
        )
    )


def _offsets_in_bins(bins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    order = np.argsort(bins, kind="stable")
    starts = lengths_to_offsets(lengths[order])
    offsets = np.empty_like(bins)
    offsets[order] = starts[:-1] - starts[np.searchsorted(bins[order], bins[order])]
    return offsets


def _select_emptiest_bins(
    bins: np.ndarray, lengths: np.ndarray, capacity: int, quota: int
) -> np.ndarray:
    """Return a mask of at most ``quota`` pieces, taking entire non-full bins, emptiest first."""
    loads = np.bincount(bins, lengths)
    order = np.argsort(loads, kind="stable")
    selected_bins = order[np.cumsum(np.bincount(bins)[order]) <= quota]
    return np.isin(bins, selected_bins[loads[selected_bins] < capacity])
