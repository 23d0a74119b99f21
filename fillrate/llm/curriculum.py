"""Mix data sources to target weights following a curriculum schedule.

A plan assigns each source a weight, which sets how many words it contributes, and a schedule, which
sets when. The integral of the schedule is the source's cumulative demand for words. Documents are
repeated each epoch in the same seeded order, and each is scheduled at the time the demand reaches
its midpoint. A range-partitioned sort on that time gives the training order. Computing the order
shuffles only ids and sizes.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    element_at,
    explode,
    expr,
    greatest,
    least,
    lit,
    nanvl,
    regexp_count,
    shiftright,
    size,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

from fillrate.llm.frames import deduplicate_by_id, get_shuffle_partitions
from fillrate.toolkit.joins import broadcast_if_small, lookup_join
from fillrate.toolkit.ranking import unique_column_name, with_position
from fillrate.toolkit.scratch import materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


class SourceWeight(NamedTuple):
    """A source's weight and its relative sampling rate at evenly spaced points across training.

    Rates are linearly interpolated between points. The schedule is normalized, so its scale has
    no effect.
    """

    weight: float
    schedule: Sequence[float] = (1.0, 1.0)


@dataclass(frozen=True)
class MixBudget:
    """Word budget for a mix: ``share`` of the corpus, with each source capped at ``max_epochs``.

    A source's last document is truncated to meet its target. With ``whole_documents``, it is
    either included in full or dropped, whichever is closer to the target.
    """

    share: float = 1.0
    max_epochs: float = 3.0
    whole_documents: bool = False
    seed: int = 0


class MixResult(NamedTuple):
    """The output of mixing sources.

    ``documents`` has ``doc_id``, ``source``, ``size``, ``source_size`` and ``target`` for every
    document. ``order`` has one row per sampled document and epoch: ``doc_id``, ``source``,
    ``epoch``, ``words`` (the length of the prefix used), ``due`` (the scheduled time in [0, 1])
    and ``position`` (a contiguous zero-based index).
    """

    documents: DataFrame
    order: DataFrame


def build_round_robin_plan(
    docs: DataFrame, source_weights: Sequence[SourceWeight]
) -> DataFrame:
    """Assign ``source_weights`` round-robin to the sources, sorted by code point with nulls last."""
    sources = docs.select("source").distinct()
    numbered = with_position(sources, [col("source").asc_nulls_last()], "number").rows
    index = ((col("number") - 1) % len(source_weights)).cast("int")
    weights = lit([float(entry.weight) for entry in source_weights])
    schedules = array(
        *(lit([float(rate) for rate in entry.schedule]) for entry in source_weights)
    )
    plan_cols = {"weight": weights[index], "schedule": schedules[index]}
    return numbered.withColumns(plan_cols).drop("number")


def mix_sources(
    docs: DataFrame, plan: DataFrame, budget: MixBudget = MixBudget()
) -> MixResult:
    """Mix documents using a ``plan`` with one (``source``, ``weight``, ``schedule``) row per source.

    Document size is the word count; documents with null text or no words are never sampled. A null
    source is treated as a regular source. Sources without a positive weight contribute nothing. A
    schedule needs at least two non-negative rates with a positive sum, or it falls back to a
    constant rate. Ties in scheduled time are broken by ascending id. Rows with a null id are
    dropped, the rest are deduplicated by id, and columns other than ``doc_id``, ``text`` and
    ``source`` are ignored. The result does not depend on input partitioning or row order.
    """
    return _build_mix(
        deduplicate_by_id(docs.select("doc_id", "text", "source")), plan, budget
    )


def arrange_in_training_order(
    docs: DataFrame, plan: DataFrame, budget: MixBudget
) -> DataFrame:
    """Return the unmodified rows of ``docs`` in training order, once per occurrence in the mix."""
    if not budget.whole_documents:
        raise ValueError("Unchanged rows can only follow a budget of whole documents.")
    docs = deduplicate_by_id(docs)
    position_col = unique_column_name(docs, "position")
    samples = _build_mix(docs, plan, budget).order.select(
        "doc_id", col("position").alias(position_col)
    )
    sampled_docs = lookup_join(docs, broadcast_if_small(samples), "doc_id", how="inner")
    return sampled_docs.orderBy(position_col).drop(position_col)


def _build_mix(docs: DataFrame, plan: DataFrame, budget: MixBudget) -> MixResult:
    word_count = regexp_count(coalesce("text", lit("")), lit(_WORD_PATTERN)).cast(
        "long"
    )
    doc_sizes = materialize(docs.select("doc_id", "source", word_count.alias("size")))
    sources = broadcast_if_small(
        _with_cumulative_demand(_allocate_targets(doc_sizes, plan, budget))
    )
    doc_offsets = lookup_join(
        _with_word_offsets(doc_sizes, budget.seed), sources, "source", match_nulls=True
    )

    start_offset = col("epoch") * col("source_size") + col("words_before")
    remaining_words = F.round("target").cast("long") - start_offset
    if budget.whole_documents:
        words = when(2 * remaining_words > col("size"), col("size"))
    else:
        words = least("size", remaining_words)
    samples = (
        doc_offsets.withColumn(
            "epoch", explode(lit(list(range(math.ceil(budget.max_epochs)))))
        )
        .withColumn("words", words)
        .where("words > 0")
        .withColumn("progress", (start_offset + col("words") / 2) / col("target"))
    )
    scheduled = _with_due_time(samples).select(
        "doc_id", "source", "epoch", "words", "due"
    )
    order = with_position(scheduled, ["due", "doc_id", "epoch"], "position").rows
    targets = sources.select("source", "source_size", "target")
    return MixResult(
        lookup_join(doc_sizes, targets, "source", match_nulls=True),
        order.withColumn("position", col("position") - 1),
    )


def _allocate_targets(
    doc_sizes: DataFrame, plan: DataFrame, budget: MixBudget
) -> DataFrame:
    """Allocate the budget by weight, redistributing any excess over source caps (water-filling)."""
    totals = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weight = greatest(nanvl(col("weight").cast("double"), lit(0.0)), lit(0.0))
    source_weights = plan.select("source", "weight", "schedule")
    joined = lookup_join(totals, source_weights, "source", match_nulls=True)
    sources = materialize(joined.withColumn("weight", weight))

    cap = float(budget.max_epochs) * col("source_size")
    words_per_weight = 0.0
    while True:
        is_capped = cap < words_per_weight * col("weight")
        remaining = budget.share * F.sum("source_size") - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        (next_ratio,) = sources.agg(
            try_divide(remaining, F.sum(when(~is_capped, col("weight"))))
        ).first()
        if next_ratio is None or next_ratio <= words_per_weight:
            return sources.withColumn(
                "target", least(cap, words_per_weight * col("weight"))
            )
        words_per_weight = next_ratio


def _with_cumulative_demand(sources: DataFrame) -> DataFrame:
    """Add ``demand``, the cumulative trapezoidal integral of the schedule at each point."""
    is_valid = expr(
        "size(schedule) > 1 AND array_max(schedule) > 0"
        " AND forall(schedule, rate -> rate >= 0 AND rate < double('inf'))"
    )
    schedule = when(is_valid, col("schedule").cast("array<double>")).otherwise(
        lit([1.0, 1.0])
    )
    demand = expr(
        "transform(schedule, (rate, point) ->"
        " aggregate(slice(schedule, 1, point + 1), 0D, (total, next) -> total + next)"
        " - (schedule[0] + rate) / 2)"
    )
    return sources.withColumn("schedule", schedule).withColumn("demand", demand)


def _with_due_time(samples: DataFrame) -> DataFrame:
    """Add ``due``, the time at which the source's demand reaches ``progress`` of its total.

    Demand is quadratic between schedule points. The root is computed with the form of the
    quadratic formula that remains exact when the rate is constant.
    """
    target_area = least("progress", lit(1.0)) * element_at("demand", -1)
    step = greatest(
        size(F.filter("demand", lambda area: area < target_area)) - 1, lit(0)
    )
    rate = expr("schedule[step]")
    slope = expr("schedule[step + 1]") - rate
    remainder = target_area - expr("demand[step]")
    step_offset = try_divide(
        2 * remainder, rate + sqrt(greatest(rate**2 + 2 * slope * remainder, lit(0)))
    )
    due = (col("step") + coalesce(step_offset, lit(0.0))) / (size("schedule") - 1)
    return samples.withColumn("step", step).withColumn("due", due)


def _with_word_offsets(doc_sizes: DataFrame, seed: int) -> DataFrame:
    """Add ``words_before``, the word count of preceding same-source documents in seeded order.

    Documents are bucketed by the leading bits of their hash. Prefix sums are computed within
    buckets and across bucket totals, so even a large source is distributed over all tasks.
    """
    doc_hash = xxhash64("doc_id", lit(seed))
    bucket_bits = get_shuffle_partitions(doc_sizes).bit_length() + 2
    bucketed = doc_sizes.where("size > 0").withColumn(
        "bucket", shiftright(doc_hash, 64 - bucket_bits)
    )
    bucket_offset = _exclusive_running_sum(F.sum("size"), ["source"], [col("bucket")])
    bucket_starts = bucketed.groupBy("source", "bucket").agg(
        bucket_offset.alias("words_before")
    )
    local_offset = _exclusive_running_sum(
        col("size"), ["source", "bucket"], [doc_hash, col("doc_id")]
    )
    doc_offsets = bucketed.withColumn("inside", local_offset)
    joined = lookup_join(
        doc_offsets, bucket_starts, "source", "bucket", match_nulls=True
    )
    return joined.selectExpr(
        "doc_id", "source", "size", "words_before + inside AS words_before"
    )


def _exclusive_running_sum(
    value: Column, partition_by: Sequence[str], order_by: Sequence[Column]
) -> Column:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(value).over(window), lit(0))
