"""DuckDB SQL batch queries for the expected final output of the streaming jobs."""

from fillrate.plans.shared_sql import (
    ROUTED_COLUMNS,
    with_product_mean_rate,
    count,
    with_review_routing,
    build_statement,
)

STREAM_PRODUCT_MEAN_SCORING = build_statement(
    f"""
    SELECT request_id, received_at, {ROUTED_COLUMNS}
    FROM {with_review_routing(with_product_mean_rate("judged_requests"))} WHERE reject_reason IS NULL"""
)

STREAM_PURCHASE_FEATURES = build_statement("""
    SELECT purchase_features.*, po_short_receipt_rate >= 0.9 AS severe_short_receipt, last_row_no
    FROM purchase_features
    JOIN (SELECT product_name, max(row_no) AS last_row_no
          FROM purchase_orders GROUP BY product_name) USING (product_name)""")

STREAM_DAILY_REVIEW_LOAD = build_statement(
    f"""
    SELECT prediction_timestamp::DATE AS report_day, model_version, count(*) AS n_predictions,
        {count("predicted_risk_band IN ('Critical', 'High')")} AS n_critical_high,
        {count("review_required")} AS n_review, avg(rate) AS mean_predicted_rate,
        coalesce(sum(estimated_shortfall_value) FILTER (WHERE review_required), 0)
            AS review_shortfall_value
    FROM {with_review_routing("logged_predictions")} GROUP BY report_day, model_version"""
)

REVIEW_FEEDBACK_MERGE = build_statement("SELECT * FROM latest_forms")

STREAM_OUTCOME_MATCH = build_statement("""
    SELECT prediction_id, so_number, model_version, row_no, batch_month,
        rate AS predicted_fulfillment_rate, actual AS fulfillment_rate,
        abs(actual - rate) AS absolute_error
    FROM outcome_pairs""")
