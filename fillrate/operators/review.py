"""Review routing: flag predictions for human review, record the reasons and rank the queue."""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    inline,
    lit,
    nvl,
    struct,
    when,
)

from fillrate.columns import (
    BAND,
    PREDICTION,
    REVIEW_QUEUE_COLUMNS,
    REVIEW_FORM_COLUMNS,
    SHORTFALL,
)
from fillrate.functions import any_of
from fillrate.functions.parsing import nan_to_null
from fillrate.functions.rates import BAND_NAMES, clip_rate, risk_band, shortfall_value
from fillrate.settings import ReviewThresholds, RiskBands
from fillrate.toolkit.joins import broadcast_if_small, lookup_join
from fillrate.toolkit.ranking import NumberedRows, with_position
from fillrate.toolkit.scratch import materialize

# Review reasons in output order. The first two trigger a review; the last two only add context
# to a line that is already flagged.
LOW_RATE_REASON = "predicted fulfillment rate below threshold"
HIGH_SHORTFALL_REASON = "estimated shortfall value above threshold"
ZERO_STOCK_HISTORY_REASON = "product has severe zero-stock history"
SHORT_RECEIPT_HISTORY_REASON = "supplier has severe short-receipt history"
REVIEW_REASONS = (
    LOW_RATE_REASON,
    HIGH_SHORTFALL_REASON,
    ZERO_STOCK_HISTORY_REASON,
    SHORT_RECEIPT_HISTORY_REASON,
)

HISTORY_RATE_COLUMNS = ("inv_zero_stock_rate", "po_short_receipt_rate")


def route(
    predictions: DataFrame,
    thresholds: ReviewThresholds = ReviewThresholds(),
    bands: RiskBands = RiskBands(),
    extra_triggers: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Clip the predicted rate and add the risk band, shortfall, review flag and review reason.

    A missing rate gets the Critical band but triggers no rule. ``extra_triggers`` maps additional
    reasons to conditions that also trigger a review. This is a projection and needs no shuffle.
    """
    risk_df = predictions.withColumn(PREDICTION, clip_rate(PREDICTION)).withColumns(
        {
            BAND: risk_band(PREDICTION, bands),
            SHORTFALL: shortfall_value(PREDICTION, "quantity_ordered", "unit_price"),
        }
    )
    return apply_review_rules(risk_df, thresholds, extra_triggers)


def apply_review_rules(
    df: DataFrame,
    thresholds: ReviewThresholds = ReviewThresholds(),
    extra_triggers: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add non-null ``review_required`` and ``review_reason`` columns based on rate and shortfall.

    A history reason is skipped if its input column is missing from ``df``.
    """
    conditions = build_review_triggers(thresholds) | dict(extra_triggers or {})
    needs_review = nvl(any_of(conditions.values()), lit(False))
    zero_stock_col, short_receipt_col = HISTORY_RATE_COLUMNS
    if zero_stock_col in df.columns:
        conditions[ZERO_STOCK_HISTORY_REASON] = _threshold_condition(
            zero_stock_col, operator.gt, thresholds.zero_stock_rate_gt
        )
    if short_receipt_col in df.columns:
        conditions[SHORT_RECEIPT_HISTORY_REASON] = severe_short_receipt(thresholds)
    reason_text = concat_ws(
        "; ", *(when(condition, reason) for reason, condition in conditions.items())
    )
    return df.withColumns(
        {
            "review_required": needs_review,
            "review_reason": when(needs_review, reason_text).otherwise(""),
        }
    )


def build_review_triggers(thresholds: ReviewThresholds) -> dict[str, Column]:
    """Return the non-null conditions that trigger a review, keyed by reason."""
    return {
        LOW_RATE_REASON: _threshold_condition(
            PREDICTION, operator.lt, thresholds.fulfillment_rate_lt
        ),
        HIGH_SHORTFALL_REASON: _threshold_condition(
            SHORTFALL, operator.ge, thresholds.high_value_shortfall
        ),
    }


def severe_short_receipt(thresholds: ReviewThresholds) -> Column:
    """Return a non-null condition for a short-receipt rate at or above the threshold."""
    return _threshold_condition(
        "po_short_receipt_rate", operator.ge, thresholds.po_short_receipt_rate_gte
    )


def select_history_rates(history: DataFrame) -> DataFrame:
    """Select the product history columns used by the review rules."""
    return history.select("product", *HISTORY_RATE_COLUMNS)


def with_history_rates(predictions: DataFrame, history: DataFrame) -> DataFrame:
    """Join stored predictions to the product rates required by the two history reasons."""
    return lookup_join(
        predictions, broadcast_if_small(select_history_rates(history)), "product"
    )


def queue_sort_order(shortfall_decimals: int | None = None) -> list[Column]:
    """Return the sort keys: shortfall descending, then predicted rate and ``so_number`` ascending.

    Set ``shortfall_decimals`` to round shortfalls so that floating-point noise does not break ties.
    """
    shortfall = (
        col(SHORTFALL)
        if shortfall_decimals is None
        else F.round(SHORTFALL, shortfall_decimals)
    )
    return [shortfall.desc_nulls_last(), asc(PREDICTION), asc("so_number")]


def review_queue(
    routed_df: DataFrame, shortfall_decimals: int | None = None
) -> NumberedRows:
    """Return all lines that require review, sorted and numbered by ``queue_sort_order``."""
    # Materialize first: range partitioning scans its input twice, once to sample the boundaries.
    flagged_df = materialize(
        routed_df.where("review_required").select(*REVIEW_QUEUE_COLUMNS)
    )
    queue_df, row_count = with_position(
        flagged_df, queue_sort_order(shortfall_decimals), "queue_position"
    )
    return NumberedRows(
        queue_df.select("queue_position", *REVIEW_QUEUE_COLUMNS), row_count
    )


def with_empty_review_fields(queue_df: DataFrame) -> DataFrame:
    """Add the empty fields that are filled in during review."""
    return queue_df.withColumns(dict.fromkeys(REVIEW_FORM_COLUMNS, lit("")))


def review_load_aggregates() -> list[Column]:
    """Return the ``n_review`` and ``review_rate`` aggregates for routed predictions."""
    return [
        expr("count_if(review_required) AS n_review"),
        expr("try_divide(count_if(review_required), count(*)) AS review_rate"),
    ]


def band_count_aggregates() -> list[Column]:
    """Return one count aggregate per risk band, from ``n_critical`` to ``n_ok``."""
    return [
        expr(f"count_if({BAND} = '{band}') AS n_{band.lower()}") for band in BAND_NAMES
    ]


def summarize_reviews(routed_df: DataFrame) -> DataFrame:
    """Return a single row with the prediction count, review load and counts per risk band."""
    return routed_df.agg(
        count("*").alias("n_rows"), *review_load_aggregates(), *band_count_aggregates()
    )


def count_review_reasons(routed_df: DataFrame) -> DataFrame:
    """Count the predictions for each of the four review reasons, including zero counts."""
    counts = (
        struct(
            lit(reason).alias("reason"),
            count_if(col("review_reason").contains(reason)).alias("n_rows"),
        )
        for reason in REVIEW_REASONS
    )
    return routed_df.agg(array(*counts).alias("counts")).select(inline("counts"))


def _threshold_condition(
    column: str, compare: Callable[[Column, float], Column], threshold: float | None
) -> Column:
    if threshold is None:
        return lit(False)
    return nvl(compare(nan_to_null(column), float(threshold)), lit(False))
