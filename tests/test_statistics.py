"""Tests for diagnostics, drift detection and sketch-based profiling."""

import math

import pytest
from fillrate.models.backtests import triggered_retrain_backtest
from fillrate.operators import drift, profiling
from fillrate.operators.features import stock_history
from fillrate.operators.lines import valid_lines
from fillrate.plans.training_sql import TRIGGERED_RETRAIN_BACKTEST
from fillrate.sources.tables import Sources
from tests.builders import FEB, JAN, MAR, index_by
from tests.comparison import assert_matches_sql


@pytest.fixture(params=["sample", "awkward"])
def data(request):
    return request.getfixturevalue(request.param)


def test_mix_drift_includes_new_and_missing_products(build):
    products_by_month = {JAN: "aabb", FEB: "ab", MAR: "ac"}
    lines_df = build.table(
        "batch_month DATE, product STRING",
        *((m, p) for m in products_by_month for p in products_by_month[m]),
    )
    drift_df = drift.mix_drift(
        lines_df, stock_history(build.inventory()), base_deliveries=1
    )
    rows_by_month = index_by("batch_month", drift_df.where("dimension = 'product'"))
    assert rows_by_month[FEB][2:] == (2, 0, 0, 0)
    assert rows_by_month[MAR][2:] == pytest.approx(
        (2, 1, 0.5, 2 * (0.5 - 1e-6) * math.log(0.5 / 1e-6))
    )


@pytest.mark.parametrize("rows", [[], [{}]])
def test_numeric_drift_is_empty_until_base_period_ends(build, rows):
    assert drift.numeric_drift(valid_lines(build.sales(*rows))).collect() == []


def test_triggered_backtest_is_independent_of_models_per_pass(awkward):
    result_df = triggered_retrain_backtest(
        valid_lines(awkward.sales), models_per_pass=2
    )
    assert_matches_sql(result_df, TRIGGERED_RETRAIN_BACKTEST, awkward.path)


def test_approx_key_counts_are_within_tolerance_at_high_cardinality(spark, build):
    sales_df = spark.range(300_000).selectExpr(
        "string(id % 200000) AS so_number",
        "'C' AS pharmacy_name",
        "'Balm' AS product",
        "make_date(2025, 1 + int(id / 100000), 1) AS batch_month",
    )
    counts_df = profiling.approx_key_counts(
        Sources(build.inventory(), build.purchases(), sales_df)
    )
    order_counts = index_by(
        "period", counts_df.where("key_column = 'sales_invoiced.so_number'")
    )
    assert order_counts["2025-03"].approx_distinct == pytest.approx(100_000, rel=0.05)
    assert order_counts["all"].approx_distinct == pytest.approx(200_000, rel=0.05)
