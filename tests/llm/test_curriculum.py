"""Tests for source mixing: hand-computed targets, schedule inversion and edge cases."""

from collections import Counter

import pytest

from fillrate.llm.curriculum import (
    MixBudget,
    SourceWeight,
    arrange_in_training_order,
    mix_sources,
    build_round_robin_plan,
)
from tests.builders import column
from tests.llm.corpus import documents, with_conflicting_columns

PLAN_SCHEMA = "source STRING, weight DOUBLE, schedule ARRAY<DOUBLE>"


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    sources = ["a"] + ["b"] * 12 + ["Z"] * 60 + [None] * 27
    docs_df = documents(spark, ["w " * 10] * 100, source=sources)
    mix = mix_sources(
        docs_df,
        build_round_robin_plan(
            docs_df, [SourceWeight(1), SourceWeight(5), SourceWeight(2)]
        ),
    )
    # "a" is capped at 30 of the 1,000 words. Redistributing its excess raises "b" from 222 to 485,
    # above its own cap of 360.
    expected_targets = {"a": 30, "b": 360, "Z": 305, None: 305}
    assert {row.source: row.target for row in mix.documents.collect()} == pytest.approx(
        expected_targets
    )

    ordered_rows = mix.order.orderBy("position").collect()
    words_by_source = Counter()
    for row in ordered_rows:
        words_by_source[row.source] += row.words
    assert (
        words_by_source == expected_targets
        and max(Counter(row.doc_id for row in ordered_rows).values()) == 3
    )
    assert [row.position for row in ordered_rows] == list(range(len(ordered_rows)))
    assert [row.due for row in ordered_rows] == sorted(row.due for row in ordered_rows)


def test_due_times_follow_schedules_regardless_of_partitioning(spark, build):
    # Each schedule with its CDF: the fraction of the source's words scheduled by time t.
    schedules = {
        "rising": ([0.0, 1.0], lambda t: t * t),
        "falling": ([3.0, 0.0], lambda t: 2 * t - t * t),
        "late": ([0.0, 0.0, 5.0], lambda t: max(2 * t - 1, 0) ** 2),
        "peaked": (
            [0.0, 1.0, 0.0],
            lambda t: 2 * t * t if t < 0.5 else 1 - 2 * (1 - t) ** 2,
        ),
        "unusable": ([1.0, -1.0, None], lambda t: t),
    }
    docs_df = documents(
        spark, ["w " * (1 + i % 7) for i in range(350)], source=list(schedules) * 70
    )
    plan_df = build.table(
        PLAN_SCHEMA,
        *((name, 1.0, schedule) for name, (schedule, _) in schedules.items()),
    )
    ordered_rows = mix_sources(docs_df, plan_df).order.orderBy("position").collect()

    cumulative_words = Counter()
    for row in ordered_rows:
        midpoint_fraction = (cumulative_words[row.source] + row.words / 2) / 280
        assert schedules[row.source][1](row.due) == pytest.approx(midpoint_fraction)
        cumulative_words[row.source] += row.words
    assert len(ordered_rows) == 350
    repartitioned_mix = mix_sources(docs_df.repartition(7, "text"), plan_df)
    assert repartitioned_mix.order.orderBy("position").collect() == ordered_rows


def test_repeats_whole_documents_unchanged_and_drops_ineligible_rows(spark, build):
    long_text = "w " * 1_000_000
    docs_df = documents(
        spark,
        [long_text, long_text, None, " ", "nameless", "unplanned " * 2_000_000],
        doc_id=[1, 1, 2, 3, None, 4],
        source=[None, None, None, "blank", None, "other"],
    )
    docs_df = with_conflicting_columns(docs_df, "position", "size", "weight", "bucket")
    plan_df = build.table(
        PLAN_SCHEMA, (None, 1.0, None), ("blank", 9.0, []), ("absent", 9.0, None)
    )
    mixed_df = arrange_in_training_order(
        docs_df, plan_df, MixBudget(whole_documents=True)
    )
    assert mixed_df.columns == docs_df.columns
    assert mixed_df.collect() == [docs_df.first()] * 3


def test_returns_rows_in_curriculum_order(spark, build):
    docs_df = documents(spark, ["w"] * 40, source=["second", "first"] * 20)
    plan_df = build.table(
        PLAN_SCHEMA, ("first", 1.0, [1.0, 0.0, 0.0]), ("second", 1.0, [0.0, 0.0, 1.0])
    )
    mixed_df = arrange_in_training_order(
        docs_df, plan_df, MixBudget(whole_documents=True)
    )
    assert column("source", mixed_df) == ["first"] * 20 + ["second"] * 20


def test_empty_corpus_returns_empty_mix(spark):
    docs_df = documents(spark, [])
    mix = mix_sources(docs_df, build_round_robin_plan(docs_df, [SourceWeight(1)]))
    assert mix.documents.collect() == mix.order.collect() == []
