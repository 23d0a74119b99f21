"""Test gates, feedback metrics, drift and point-in-time features against hand-computed results.

Unless overridden, a line has 20 units ordered at a unit price of 30, 15 units invoiced and a
predicted rate of 0.8.
"""

from datetime import datetime
from math import log

import pytest

from fillrate.jobs.monitoring import monitor
from fillrate.jobs.release import release_gate
from fillrate.models import backtests
from fillrate.operators import (
    drift,
    evaluation,
    monitoring,
    point_in_time,
    review,
    stock_warnings,
    violations,
)
from fillrate.operators.features import product_history, stock_history, vendor_features
from fillrate.operators.lines import valid_lines
from fillrate.operators.predictions import deduplicate_predictions, outcome_pairs
from fillrate.settings import MonitoringSettings, ReleaseCriteria, Settings
from fillrate.sources.schemas import SALES
from tests.builders import FEB, JAN, MAR, index_by
from tests.comparison import assert_same_rows


def make_invoiced_row(quantity, month=JAN, **overrides):
    return {"quantity_invoiced": str(quantity), "batch_month": month} | overrides


def score(order_number, rate, version=1, month=1, **overrides):
    timestamp = datetime(2025, month, 21)
    row = {"so_number": f"S{order_number}", "raw_score": rate, "model_version": version}
    return row | {"prediction_timestamp": timestamp} | overrides


def psi(*share_pairs):
    return sum((current - base) * log(current / base) for current, base in share_pairs)


def assert_result_rows(result_df, *expected_rows):
    assert_same_rows(result_df.collect(), expected_rows)


def test_promotion_gate_has_inclusive_threshold_and_requires_approval(build):
    registry_df = build.registry(
        {"baseline_mae": 0.5, "holdout_mae": 0.45},
        {"baseline_mae": 0.5, "holdout_mae": 0.451},
        {"baseline_mae": 0.0, "holdout_mae": 0.0},
        {"approved_by": "\xa0"},
    )
    pairs_df = outcome_pairs(
        build.log(score(1, 0.25), score(1, 0.5, 2)), valid_lines(build.sales({}))
    )
    assert_result_rows(
        evaluation.promotion_gate(registry_df, pairs_df),
        (1, True, 1, 0.5, False, True, True),
        (2, False, 1, 0.25, True, True, False),
        (3, False, 0, None, False, True, False),
        (4, True, 0, None, False, False, False),
    )


def test_release_gate_lists_all_failed_checks(build, workspace):
    sources = build.sources(
        sales=[make_invoiced_row(0), make_invoiced_row(0), make_invoiced_row(99, FEB)]
    )
    quarter_flagged = [(1, 0.1), (2, 0.9), (8, 0.9), (9, 0.9)]
    scores = [score(*args, version) for version in (1, 2) for args in quarter_flagged]
    registry_df = build.registry(
        {"trained_at": datetime(2025, 2, 28)},
        {"trained_at": datetime(2025, 2, 1), "approved_by": None},
        {"trained_at": datetime(2025, 3, 1)},
        {"trained_at": datetime(2025, 1, 31), "holdout_mae": None, "approved_by": ""},
    )
    settings = Settings(release=ReleaseCriteria(critical_high_recall_gte=0.5))
    all_checks = "mae, recall, queue, validation, approval"
    assert_result_rows(
        release_gate(
            sources,
            build.log(*scores, score(1, 0.1, 3)),
            registry_df,
            workspace,
            settings,
        ),
        (1, True, 0.5, 0.25, JAN, True, True, "", "production"),
        (2, True, 0.5, 0.25, JAN, True, False, "approval", "staging"),
        (3, True, 1.0, 1.0, FEB, False, True, "queue, validation", "development"),
        (4, False, None, None, None, None, False, all_checks, "development"),
    )


def test_shadow_comparison_uses_latest_scores_and_excludes_ties_from_wins(build):
    shadow_scores = [
        score(1, 0.0, 2),
        score(1, 0.85, 2, month=2),
        score(2, 0.75, 2),
        score(3, 0.1, 2),
    ]
    log_df = build.log(score(1, 0.65), score(2, 0.95), score(3, None), *shadow_scores)
    registry_df = build.registry({}, {"deployment_stage": "staging"})
    lines_df = valid_lines(build.sales({}, {}, {}))
    comparison_df = evaluation.shadow_comparison(log_df, registry_df, lines_df)
    assert_result_rows(comparison_df, (2, 1, 2, 0.05, 0.15, 0.5, 1))


def test_band_confusion_matrix_and_monthly_error_slices(build):
    lines_df = valid_lines(build.sales({}, {}, {}, make_invoiced_row(0, product="New")))
    log_df = build.log(score(1, 0.8), score(2, 0.75), score(3, None), score(4, 0.25))
    pairs_df = outcome_pairs(log_df, lines_df)
    assert_result_rows(
        evaluation.band_confusion_matrix(pairs_df),
        (1, "Low", "Low", 2, 2 / 3),
        (1, "Low", "Critical", 1, 1 / 3),
        (1, "Critical", "High", 1, 1.0),
    )
    assert_result_rows(
        evaluation.monthly_error_slices(
            pairs_df.dropna(), stock_history(build.inventory({}))
        ),
        (JAN, "inv_product_category", "Skin", 2, 0.025, 0.0),
        (JAN, "inv_vendor", "North Supply", 2, 0.025, 0.0),
        (JAN, "pharmacy_name", "Corner Chemist", 3, 0.1, 1.0),
    )


def test_threshold_sweep_is_inclusive_for_shortfall_and_exclusive_for_rate(build):
    lines_df = valid_lines(
        build.sales(make_invoiced_row(0), make_invoiced_row(5), make_invoiced_row(15))
    )
    high_value_score = score(3, 0.5, unit_price=10_000.0)
    log_df = build.log(score(1, 0.25), score(2, 0.9), high_value_score, score(4, 0.1))
    assert_result_rows(
        evaluation.threshold_sweep(log_df, lines_df, (25, 40), (100_000, None)),
        (25, "off", 1, 0.25, None, 0.0, 0.0),
        (25, "100000", 2, 0.5, 0.0, 0.0, 150 / 1200),
        (40, "off", 2, 0.5, 1.0, 0.5, 600 / 1200),
        (40, "100000", 3, 0.75, 0.5, 0.5, 750 / 1200),
    )


def test_feedback_signals_trigger_independently(build):
    precision_df = build.table(
        "report_month DATE, n_with_outcome BIGINT, review_precision DOUBLE",
        (JAN, 30, 0.8),
        (FEB, 10, 0.72),
        (MAR, 10, 0.7),
    )
    forms_df = build.forms(
        *(
            {
                "so_number": f"S{order_number}",
                "review_timestamp": datetime(2025, month, 9),
            }
            for order_number, month in enumerate([1, 1, 2, 3])
        )
    )
    registry_df = build.registry({"trained_at": datetime(2025, 3, 20)})
    assert_result_rows(
        monitoring.feedback_signals(
            precision_df, forms_df, registry_df, MonitoringSettings(new_decisions_gte=3)
        ),
        (JAN, 0.8, None, False, 2, 2, False, False),
        (FEB, 0.72, 0.8, False, 1, 3, True, True),
        (MAR, 0.7, 0.78, True, 1, 1, False, True),
    )


def test_mae_increase_of_exactly_fifteen_percent_does_not_trigger_retrain(build):
    log_df = build.log(
        score(1, 0.52), score(1, 0.519, month=2), score(1, 0.0, 2), score(1, 0.0, 3)
    )
    registry_df = build.registry(
        {}, {"deployment_stage": "staging"}, {"holdout_mae": 0.0}
    )
    assert_result_rows(
        monitoring.retrain_trigger(
            outcome_pairs(log_df, valid_lines(build.sales({}))), registry_df
        ),
        (JAN, 1, 1, 0.23, 0.0, 0.2, 1.15, False),
        (FEB, 1, 1, 0.231, 0.0, 0.2, 1.155, True),
        (JAN, 3, 1, 0.75, 0.0, 0.0, None, False),
    )


def test_monitor_flags_high_error_mix_drift_and_numeric_drift(build, workspace):
    april = MAR.replace(month=4)
    may = MAR.replace(month=5)
    drifted_rows = make_invoiced_row(15, MAR, product="Tonic"), make_invoiced_row(
        15, april, unit_price="31"
    )
    sales_rows = [{}, make_invoiced_row(15, FEB), *drifted_rows]
    sources = build.sources(inventory=[{}, {"product_name": "Tonic"}], sales=sales_rows)
    log_df = build.log(
        score(2, 0.75, month=2), score(2, 0.0, 2, month=2), score(2, 0.25, month=5)
    )
    settings = Settings(monitoring=MonitoringSettings(base_deliveries=1))
    assert_result_rows(
        monitor(sources, log_df, build.registry({}), workspace, settings).select(
            "report_month", "mae", "retrain", "investigate"
        ),
        (JAN, None, False, False),
        (FEB, 0.375, False, False),
        (MAR, None, True, False),
        (april, None, False, True),
        (may, 0.5, True, False),
    )


def test_duplicate_report_counts_corrections_but_not_resends_as_new_variants(build):
    duplicate_key = {"so_number": "S1"}
    null_key_rows = [{"so_number": None}] * 2
    sales_df = build.sales(
        {},
        make_invoiced_row(15, FEB) | duplicate_key,
        make_invoiced_row(9) | duplicate_key,
        {},
        *null_key_rows,
    )
    assert_result_rows(
        violations.find_duplicate_order_numbers(sales_df, SALES),
        ("sales_invoiced", "S1", 1, 3, 2, 2),
        ("sales_invoiced", None, 5, 6, 1, 1),
    )


def test_duplicate_decile_edges_collapse_into_one_bin(build):
    # Eight decile edges equal 1 and one equals 2, so the bins are (-inf, 1], (1, 2] and (2, inf).
    base = [1.0] * 8 + [2.0, 5.0]
    current = [0.5, 1.0, 3.0, 3.5]
    rows = [*((JAN, value) for value in base), *((FEB, value) for value in current)]
    drift_df = drift.numeric_drift(
        build.table("batch_month DATE, x DOUBLE", *rows), 1, ["x"]
    )
    assert_result_rows(
        drift_df, (FEB, "x", 4, 2.0, 1.5, psi((0.5, 0.8), (1e-6, 0.1), (0.5, 0.1)))
    )


def test_drift_is_weighted_per_vendor_and_features_per_row(build):
    def make_receipt_row(quantity, vendor, month, **overrides):
        row = {
            "qty_received": str(quantity),
            "total": str(10 * quantity),
            "vendor": vendor,
        }
        return row | {"batch_month": month} | overrides

    purchases_df = build.purchases(
        make_receipt_row(50, "A", JAN),
        make_receipt_row(30, "A", JAN, product_name="Balm "),
        make_receipt_row(25, "B", JAN),
        make_receipt_row(40, "A", FEB, product_name="Tonic"),
    )
    drift_df = drift.vendor_receipt_drift(purchases_df, 1)
    assert_result_rows(drift_df, (FEB, 1, 0.8, 0.65, psi((1, 0.5), (1e-6, 0.5))))
    assert_result_rows(
        vendor_features(purchases_df),
        ("A", 50.0, 10.0, 0.8, 6.0, 2 / 3, 3, 2),
        ("B", 50.0, 10.0, 0.5, 6.0, 1.0, 1, 1),
    )


def test_delivery_on_order_date_counts_as_future_leakage(build):
    purchases_df = build.purchases(
        {}, {"delivery_date": "20/01/2025", "qty_received": "20"}
    )
    sales_rows = [{"sales_order_date": f"2025-01-{day}"} for day in (5, 20, 21)]
    leakage_df = point_in_time.measure_future_leakage(
        build.sales(*sales_rows, {"product": "New"}), purchases_df
    )
    assert_result_rows(leakage_df, (JAN, 4, 2, 1, 0.5, 0.1))


def test_main_vendor_changes_as_deliveries_arrive(build):
    def make_delivery_row(day, vendor, **overrides):
        return {"delivery_date": f"{day}/1/2025", "vendor": vendor} | overrides

    purchases_df = build.purchases(
        make_delivery_row(4, " B"),
        make_delivery_row(6, "A"),
        make_delivery_row(8, "B", qty_received="50"),
        make_delivery_row(3, "A", product_name="Tonic", qty_received="20"),
        *[make_delivery_row(3, " ")] * 3,
    )
    sales_df = build.sales(
        *({"sales_order_date": f"2025-1-{day}"} for day in (4, 5, 7, 9))
    )
    assert_result_rows(
        point_in_time.point_in_time_vendor_features(sales_df, purchases_df).drop(
            "product", "sales_order_date"
        ),
        ("S1", None, None, None, None, None, 0),
        ("S2", "B", 50.0, 0.8, 2.0, 1.0, 1),
        ("S3", "A", 50.0, 0.6, 2.5, 1.0, 2),
        ("S4", "B", 50.0, 0.9, 4.0, 0.5, 2),
    )


def test_stock_warning_is_active_from_next_month_until_superseded(build):
    zero_stock_row = {"qty_on_hand": "0"}
    inventory_df = build.inventory(*[zero_stock_row] * 3, {"batch_month": MAR})
    monthly_rates = enumerate([0.9, None, 0.1, 0.9], start=1)
    log_df = build.log(*(score(1, rate, month=month) for month, rate in monthly_rates))
    predictions_df = review.with_history_rates(
        deduplicate_predictions(log_df),
        product_history(inventory_df, build.purchases()),
    )
    warnings_df = stock_warnings.get_active_warnings(log_df, inventory_df)
    routed_df = stock_warnings.route_with_warnings(predictions_df, warnings_df)
    warning_reasons = f"{stock_warnings.VALIDATION_WARNING_REASON}; {review.ZERO_STOCK_HISTORY_REASON}"
    assert_result_rows(
        routed_df[
            "prediction_id",
            "stock_month",
            "n_warnings",
            "review_required",
            "review_reason",
        ],
        (1, None, 0, False, ""),
        (2, JAN, 3, True, warning_reasons),
        (3, JAN, 3, True, f"{review.LOW_RATE_REASON}; {warning_reasons}"),
        (4, MAR, 0, False, ""),
    )


def test_monthly_and_triggered_retrain_backtests(build):
    april = MAR.replace(month=4)
    sales_df = build.sales(
        make_invoiced_row(12),
        make_invoiced_row(20),
        make_invoiced_row(11.4, FEB),
        make_invoiced_row(0, MAR, product="New"),
        make_invoiced_row(2, april, product="New"),
    )
    rows_by_month = index_by(
        "batch_month", backtests.monthly_retrain_backtest(valid_lines(sales_df))
    )
    assert rows_by_month.keys() == {FEB, MAR, april}
    assert rows_by_month[MAR][1:] == pytest.approx(
        (3, 1, 1, 2.17 / 3, 2.17 / 3, 0.0, False)
    )
    assert rows_by_month[april][1:] == pytest.approx(
        (4, 1, 0, 2.17 / 4 - 0.1, 0.1, 1.0, True)
    )
    assert_result_rows(
        backtests.triggered_retrain_backtest(valid_lines(sales_df)),
        (FEB, JAN, 0.2, 1, 0.23, False),
        (MAR, JAN, 0.2, 1, 0.8, True),
        (april, MAR, 2 * (1 - 2.17 / 3) / 4, 1, 0.1, False),
    )
