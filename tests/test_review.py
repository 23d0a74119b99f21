"""Tests for review routing rules and review queue ordering."""

from fillrate.operators import review
from fillrate.operators.review import (
    HIGH_SHORTFALL_REASON,
    LOW_RATE_REASON,
    REVIEW_REASONS,
    SHORT_RECEIPT_HISTORY_REASON,
)
from fillrate.settings import SIMPLE_REVIEW, ReviewThresholds
from tests.builders import column

NAN = float("nan")


def predictions(build, *rows):
    """Build ten-unit order lines from (rate, price, zero-stock rate, short-receipt rate) tuples."""
    return build.table(
        "so_number STRING, product STRING, pharmacy_name STRING, quantity_ordered DOUBLE, "
        "predicted_fulfillment_rate DOUBLE, unit_price DOUBLE, inv_zero_stock_rate DOUBLE, "
        "po_short_receipt_rate DOUBLE",
        *(
            (f"S{order_number}", "Balm", "C", 10, *row)
            for order_number, row in enumerate(rows, 1)
        ),
    )


def collect_review_decisions(routed_df):
    return [(row.review_required, row.review_reason) for row in routed_df.collect()]


def test_low_rate_gets_risk_band_shortfall_value_and_review_flag(build):
    (row,) = review.route(predictions(build, (0.25, 80))).collect()
    assert row[-4:] == ("High", 600, True, LOW_RATE_REASON)


def test_history_rates_add_reasons_but_never_trigger_review(build):
    routed_df = review.route(
        predictions(build, (0.9, 1, 1, 1), (0, 1e6, 1, 1), (0.1, 1, NAN, NAN))
    )
    assert collect_review_decisions(routed_df) == [
        (False, ""),
        (True, "; ".join(REVIEW_REASONS)),
        (True, LOW_RATE_REASON),
    ]


def test_threshold_boundary_values(build):
    routed_df = review.route(
        predictions(build, (0.4, 1, 0.7, 0.9), (0.5, 100_000, 0.7, 0.9))
    )
    assert collect_review_decisions(routed_df) == [
        (False, ""),
        (True, f"{HIGH_SHORTFALL_REASON}; {SHORT_RECEIPT_HISTORY_REASON}"),
    ]


def test_missing_rate_is_critical_but_does_not_trigger_review(build):
    routed_df = review.route(
        predictions(build, (None, 1e9), (NAN, 1e9), (-0.2, None), (1.3, 1e9))
    )
    assert column("predicted_fulfillment_rate", routed_df) == [None, None, 0, 1]
    assert column("predicted_risk_band", routed_df) == [
        "Critical",
        "Critical",
        "Critical",
        "OK",
    ]
    assert column("review_required", routed_df) == [False, False, True, False]


def test_thresholds_are_configurable(build):
    predictions_df = predictions(
        build, (0.45, 1, 1, 1), (0.5, 20_000, 1, 1), (0.5, 1e9)
    )
    assert collect_review_decisions(review.route(predictions_df, SIMPLE_REVIEW))[
        :2
    ] == [
        (True, LOW_RATE_REASON),
        (True, HIGH_SHORTFALL_REASON),
    ]
    shortfall_disabled_df = review.route(
        predictions_df, ReviewThresholds(high_value_shortfall=None)
    )
    assert column("review_required", shortfall_disabled_df) == [False, False, False]


def test_history_columns_are_optional(build):
    predictions_df = predictions(build, (0.1, 1, 1, 1)).drop(
        *review.HISTORY_RATE_COLUMNS
    )
    assert collect_review_decisions(review.route(predictions_df)) == [
        (True, LOW_RATE_REASON)
    ]


def test_queue_is_sorted_by_shortfall_value_then_rate_then_order_number(build):
    predictions_df = predictions(
        build, (0, None), (0.25, 4), (0.9, 1), (0, 3), (0.25, 4), (0.3, 1000)
    )
    queue_df, queue_length = review.review_queue(review.route(predictions_df))
    assert column("so_number", queue_df) == ["S6", "S4", "S2", "S5", "S1"]
    assert column("queue_position", queue_df) == [1, 2, 3, 4, 5] and queue_length == 5


def test_summaries_handle_empty_input(build):
    empty_df = review.route(predictions(build))
    assert tuple(review.summarize_reviews(empty_df).first()) == (
        0,
        0,
        None,
        0,
        0,
        0,
        0,
        0,
    )
    assert dict(review.count_review_reasons(empty_df).collect()) == dict.fromkeys(
        REVIEW_REASONS, 0
    )
