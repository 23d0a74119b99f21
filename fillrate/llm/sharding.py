"""Size-balanced sharding by sample-based range partitioning, using only DataFrame functions.

Records are ordered by key hash, then by id hash. A size-weighted sample gives quantile boundaries
(splitters) that partition this order into ranges. Range sizes are measured exactly, and oversized
ranges are resampled and split again. A shard consists of consecutive ranges, and rows are numbered
within each range, so no task ever sorts a whole shard.

Only about ``samples_per_range`` keys and one summary row per range are collected to the driver.
"""

from __future__ import annotations

import json
import math
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    from_json,
    get,
    greatest,
    lit,
    row_number,
    shiftrightunsigned,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from fillrate.toolkit.ranking import unique_column_name
from fillrate.toolkit.scratch import materialize

# Hashes are truncated to 62 bits so that a splitter at hash + 1 cannot overflow.
_HASH_BITS = 62

SortKey = tuple[int, int]


@dataclass(frozen=True)
class RangeSplitConfig:
    """Range partitioning settings.

    ``tolerance`` is the maximum shard boundary error, as a fraction of the shard size. Each range
    is sorted by a single task, so ranges with more than ``max_range_rows`` are also oversized.
    """

    ranges_per_shard: int = 32
    samples_per_range: int = 16
    tolerance: float = 0.002
    max_range_rows: int = 4_000_000

    def __post_init__(self) -> None:
        if self.ranges_per_shard < 3 or self.samples_per_range < 1:
            raise ValueError(
                "At least 3 ranges per shard and 1 sample per range are needed."
            )


class KeyRange(NamedTuple):
    """Exact statistics for the key range identified by ``number``."""

    number: int
    size: int
    rows: int
    several_keys: bool
    several_ids: bool


def assign_shards(
    records_df: DataFrame,
    num_shards: int,
    size: Column,
    key: Column,
    record_id: Column,
    config: RangeSplitConfig = RangeSplitConfig(),
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within that shard, both contiguous from 0.

    Each shard boundary is within the tolerance, or half a record, of its ideal position. Rows with
    equal keys are adjacent and are split across shards only when needed for balance. Null keys and
    ids are treated as ordinary values, a size that is null or below 1 counts as 1, and rows with
    the same key and id go to the same shard. Shards may be empty if records are too few or too
    large. Existing ``shard`` and ``slot`` columns are replaced. The result does not depend on the
    input's partitioning or row order.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    sort_key = struct(
        _hash_columns(key).alias("key"), _hash_columns(record_id).alias("id")
    )
    weight = greatest(size.cast("long"), lit(1))
    sort_keys_df = materialize(
        records_df.select(sort_key.alias("place"), weight.alias("size"))
    )

    splitters: list[SortKey] = []
    for attempt in count():
        ranges = _measure_ranges(sort_keys_df, splitters)
        oversized = dict(_find_oversized_ranges(ranges, num_shards, config))
        if not oversized:
            break
        strides = {
            key_range.number: key_range.size / (num_splits * config.samples_per_range)
            for key_range, num_splits in oversized.items()
        }
        samples = _sample_ranges(sort_keys_df, splitters, strides, attempt)
        new_splitters = [
            _quantile_splitters(samples[r.number], n, r.several_keys)
            for r, n in oversized.items()
        ]
        splitters = sorted(set(splitters).union(*new_splitters))

    range_col = unique_column_name(records_df, "range_number")
    range_start = _nested_literal(
        _range_starts(ranges, num_shards), "array<array<long>>"
    )[col(range_col)]
    rank = row_number().over(Window.partitionBy(range_col).orderBy(sort_key))
    return (
        records_df.withColumn(range_col, _range_number(sort_key, splitters))
        .withColumns(
            {"shard": range_start[0].cast("int"), "slot": range_start[1] + rank - 1}
        )
        .drop(range_col)
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard. Files sorted by name are in slot order."""
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def _measure_ranges(
    sort_keys_df: DataFrame, splitters: Sequence[SortKey]
) -> list[KeyRange]:
    """Return statistics for each non-empty range, sorted by range number."""
    stats_df = sort_keys_df.groupBy(_range_number(col("place"), splitters)).agg(
        F.sum("size"),
        F.count("*"),
        F.min("place.key") < F.max("place.key"),
        F.min("place.id") < F.max("place.id"),
    )
    return sorted(KeyRange(*row) for row in stats_df.collect())


def _find_oversized_ranges(
    ranges: Sequence[KeyRange], num_shards: int, config: RangeSplitConfig
) -> Iterator[tuple[KeyRange, int]]:
    """Yield each range that needs splitting, with the number of subranges to create.

    A splittable range qualifies if it exceeds three times the target size or row count, or if it
    straddles a shard boundary by more than the tolerance.
    """
    shard_size = sum(r.size for r in ranges) / num_shards
    slack = config.tolerance * shard_size
    target_size = shard_size / config.ranges_per_shard
    target_rows = sum(r.rows for r in ranges) / (num_shards * config.ranges_per_shard)
    target_rows = min(target_rows, config.max_range_rows / 3)
    for key_range, end in zip(ranges, accumulate(r.size for r in ranges)):
        load_factor = math.ceil(
            max(key_range.size / target_size, key_range.rows / target_rows)
        )
        straddles_boundary = (end - key_range.size + slack) // shard_size < (
            end - slack
        ) // shard_size
        if (straddles_boundary or load_factor > 3) and (
            key_range.several_keys or key_range.several_ids
        ):
            yield key_range, max(
                load_factor, straddles_boundary * config.ranges_per_shard
            )


def _sample_ranges(
    sort_keys_df: DataFrame,
    splitters: Sequence[SortKey],
    strides: dict[int, float],
    seed: int,
) -> dict[int, list[tuple[SortKey, float]]]:
    """Return sorted ``(sort key, weight)`` samples by range, about one per stride of record size."""
    stride_by_range = _nested_literal(strides, "map<string, double>")
    uniform_draw = _hash_columns(col("place"), lit(seed)) / 2.0**_HASH_BITS
    sampled_df = (
        sort_keys_df.withColumn("number", _range_number(col("place"), splitters))
        .withColumn(
            "stride", try_element_at(stride_by_range, col("number").cast("string"))
        )
        .where("stride IS NOT NULL")
        .groupBy("number", "place", "stride")
        .agg(F.sum("size").alias("size"))
        .where(uniform_draw * col("stride") < col("size"))
        .select("number", "place", greatest("size", "stride"))
    )
    samples = defaultdict(list)
    for range_number, sort_key, weight in sorted(sampled_df.collect()):
        samples[range_number].append((tuple(sort_key), weight))
    return samples


def _quantile_splitters(
    sample: Sequence[tuple[SortKey, float]], num_splits: int, split_by_key: bool
) -> Iterator[SortKey]:
    """Yield splitters at weighted quantiles. A hot key spanning several gets its own range."""
    if not sample:
        return
    cum_weights = list(accumulate(weight for _, weight in sample))
    quantile_keys = (
        sample[bisect_right(cum_weights, cum_weights[-1] * i / num_splits)][0]
        for i in range(1, num_splits)
    )
    splitter_counts = Counter(
        (key, 0 if split_by_key else id_hash) for key, id_hash in quantile_keys
    )
    for (key, id_hash), num_quantiles in splitter_counts.items():
        yield key, id_hash
        if num_quantiles > 1:
            yield (key + 1, 0) if split_by_key else (key, id_hash + 1)


def _range_starts(
    ranges: Sequence[KeyRange], num_shards: int
) -> list[tuple[int, int] | None]:
    """Return ``(shard, first slot)`` by range number. A range's midpoint determines its shard."""
    total_size = sum(r.size for r in ranges)
    starts, rows_per_shard = {}, Counter()
    for key_range, end in zip(ranges, accumulate(r.size for r in ranges)):
        shard = (2 * end - key_range.size) * num_shards // (2 * total_size)
        starts[key_range.number] = shard, rows_per_shard[shard]
        rows_per_shard[shard] += key_range.rows
    return [
        starts.get(range_number) for range_number in range(max(starts, default=0) + 1)
    ]


def _range_number(sort_key: Column, splitters: Sequence[SortKey]) -> Column:
    """Count the splitters less than or equal to ``sort_key``, using binary search."""
    bounds = _nested_literal(
        [{"key": key, "id": id_hash} for key, id_hash in splitters],
        "array<struct<key: long, id: long>>",
    )
    steps = lit([1 << bit for bit in range(len(splitters).bit_length(), -1, -1)])

    def binary_search(target: Column) -> Column:
        def advance(acc: Column, step: Column) -> Column:
            return when(get(bounds, acc + step - 1) <= target, acc + step).otherwise(
                acc
            )

        return aggregate(steps, lit(0), advance)

    # Bind the sort key to a lambda variable so it is hashed once rather than at every step.
    return transform(array(sort_key), binary_search)[0]


def _hash_columns(*columns: Column) -> Column:
    return shiftrightunsigned(xxhash64(*columns), 64 - _HASH_BITS)


def _nested_literal(value: object, schema: str) -> Column:
    """Build a nested literal from a single JSON string, which the optimizer constant-folds."""
    return from_json(lit(json.dumps(value)), schema)
