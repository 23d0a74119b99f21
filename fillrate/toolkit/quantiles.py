"""Exact order statistics by iterative histogram refinement.

Spark's exact ``percentile`` gathers every distinct value in one task. Here each pass counts the
values in a fixed number of buckets and keeps the bucket containing the target rank, until that
bucket has one distinct value. A pass narrows the range by a factor of about 16,000, so three or four
passes are enough for a trillion rows. Each pass collects only one summary row per target rank.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    from_json,
    get,
    inline,
    lit,
    posexplode,
)

from fillrate.errors import InvalidDataError
from fillrate.toolkit.joins import union_by_name
from fillrate.toolkit.scratch import materialize

_BUCKET_BITS = 14
_SMALLEST_EXPONENT = -1074
_LARGEST_EXPONENT = 1024


class RankRange(NamedTuple):
    """The range known to contain the value at the 1-based ``rank`` of a series.

    ``before`` counts the values below ``low``; ``inside`` counts those in ``[low, high]``.
    """

    series: int
    rank: int
    low: float
    high: float
    before: int
    inside: int


def find_key_at_rank(
    df: DataFrame,
    key: Column,
    rank_fn: Callable[[int], int],
    key_range: range | None = None,
) -> RankRange | None:
    """Find the integer key at rank ``rank_fn(row_count)``, or ``None`` if it is out of bounds.

    ``df`` is scanned once per pass and never shuffled, so it should be cheap to read. Passing a
    ``key_range`` that covers all keys avoids computing the keys in the first pass.
    """
    keys_df = df.select(
        lit(0).alias("series"), key.cast("long").alias("value"), lit(1).alias("count")
    )
    if key_range is None:
        low, high, row_count = keys_df.agg(
            F.min("value"), F.max("value"), F.count("*")
        ).first()
    else:
        low = key_range[0]
        high = key_range[-1]
        row_count = df.count()
    rank = rank_fn(row_count)
    if not 1 <= rank <= row_count:
        return None
    return _resolve_ranges(keys_df, [RankRange(0, rank, low, high, 0, row_count)])[
        0, rank
    ]


def find_values_at_ranks(
    df: DataFrame,
    columns: Sequence[str],
    ranks_fn: Callable[[int], Sequence[int]],
    repeating: Collection[str] = (),
    times: str = "1L",
) -> dict[str, tuple[int, list[float]]]:
    """Return each column's value count ``n`` and its values at the 1-based ranks ``ranks_fn(n)``.

    Nulls and NaNs are ignored, and columns without values are omitted. ``repeating`` lists columns
    whose values repeat together, such as those joined on the same key; they are pre-aggregated as a
    group. ``times`` is a SQL expression for each row's frequency weight.
    """
    df = df.withColumn("count", expr(times))
    groups = [
        (df, set(columns) - set(repeating)),
        (df.groupBy(*repeating).agg(F.sum("count").alias("count")), set(repeating)),
    ]
    values_df = union_by_name(
        _unpivot_counts(weighted_df, columns, subset) for weighted_df, subset in groups
    )
    grouped = values_df.where("value IS NOT NULL AND NOT isnan(value)").groupBy(
        "series", "value"
    )
    counts_df = materialize(grouped.agg(F.sum("count").alias("count")))
    stats_exprs = F.min("value"), F.max("value"), F.sum("count")
    series_stats = sorted(counts_df.groupBy("series").agg(*stats_exprs).collect())
    initial_ranges = [
        RankRange(series, rank, low, high, 0, count)
        for series, low, high, count in series_stats
        for rank in ranks_fn(count)
    ]
    resolved_ranges = _resolve_ranges(counts_df, initial_ranges)
    return {
        columns[series]: (
            count,
            [resolved_ranges[series, rank].low for rank in ranks_fn(count)],
        )
        for series, _, _, count in series_stats
    }


def exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    repeating: Collection[str] = (),
    times: str = "1L",
) -> dict[str, list[float]]:
    """Compute exact quantiles for each non-empty column, using linear interpolation."""

    def get_adjacent_ranks(count: int) -> list[int]:
        positions = (p * (count - 1) for p in probabilities)
        return [
            1 + round_fn(position)
            for position in positions
            for round_fn in (math.floor, math.ceil)
        ]

    order_stats = find_values_at_ranks(
        df, columns, get_adjacent_ranks, repeating, times
    )
    return {
        column: [
            low if low == high else low + (high - low) * (p * (count - 1) % 1)
            for p, low, high in zip(probabilities, values[::2], values[1::2])
        ]
        for column, (count, values) in order_stats.items()
    }


def _unpivot_counts(
    weighted_df: DataFrame, columns: Sequence[str], subset: Collection[str]
) -> DataFrame:
    """Unpivot ``subset`` into (series, value, count) rows; series is the index in ``columns``."""
    indices = [i for i, name in enumerate(columns) if name in subset]
    value_array = array(*(expr(f"double({columns[i]})") for i in indices)).cast(
        "array<double>"
    )
    series = get(lit(indices).cast("array<int>"), "pos").alias("series")
    exploded_df = weighted_df.where(lit(bool(subset))).select(
        posexplode(value_array), "count"
    )
    return exploded_df.select(series, col("col").alias("value"), "count")


def _resolve_ranges(
    counts_df: DataFrame, ranges: list[RankRange]
) -> dict[tuple[int, int], RankRange]:
    """Narrow each range to one value using (series, value, count) rows; key by (series, rank)."""
    ranges_by_key = {(r.series, r.rank): r for r in ranges}
    while unresolved := [r for r in ranges_by_key.values() if r.low != r.high]:
        narrowed = _narrow_ranges(counts_df, unresolved)
        if len(narrowed) != len(unresolved):
            raise InvalidDataError(
                "The values to rank hold nulls, or changed while being read."
            )
        ranges_by_key |= {(r.series, r.rank): r for r in narrowed}
    return ranges_by_key


def _narrow_ranges(counts_df: DataFrame, ranges: list[RankRange]) -> list[RankRange]:
    """Narrow each range to the histogram bucket that contains its rank."""
    value_type = dict(counts_df.dtypes)["value"]
    ranges_by_series = [
        [] for _ in range(1 + max(rank_range.series for rank_range in ranges))
    ]
    for rank_range in ranges:
        ranges_by_series[rank_range.series].append(
            rank_range._asdict() | {"step": _bucket_width(rank_range)}
        )
    ranges_col = from_json(
        lit(json.dumps(ranges_by_series)),
        f"array<array<struct<rank: long, low: {value_type}, high: {value_type}, before: long, step: {value_type}>>>",
    )
    bucket_sql = (
        "rint(value / step)"
        if value_type == "double"
        else "shiftright(value, CAST(step AS INT))"
    )
    histogram_df = (
        counts_df.select("*", inline(get(ranges_col, "series")))
        .where("value BETWEEN low AND high")
        .groupBy("series", "rank", "before", expr(bucket_sql))
        .agg(
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            F.sum("count").alias("inside"),
        )
    )
    running_count_sql = "sum(inside) OVER (PARTITION BY series, rank ORDER BY low)"
    cumulative_df = histogram_df.withColumn(
        "before", expr(f"before + {running_count_sql} - inside")
    )
    target_buckets_df = cumulative_df.where("before < rank AND rank <= before + inside")
    return [
        RankRange(*row)
        for row in target_buckets_df.select(*RankRange._fields).collect()
    ]


def _bucket_width(rank_range: RankRange) -> float:
    """Return the bucket width for a range: a bit shift for integers, a power of two for doubles.

    Both are exact, so the endpoints always fall in different buckets and every pass makes progress.
    """
    width = rank_range.high - rank_range.low
    if isinstance(width, int):
        return max(width.bit_length() - _BUCKET_BITS, 0)
    exponent = math.frexp(width)[1] if math.isfinite(width) else _LARGEST_EXPONENT
    return math.ldexp(1.0, max(exponent - _BUCKET_BITS, _SMALLEST_EXPONENT))
