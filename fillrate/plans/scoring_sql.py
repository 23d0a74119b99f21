"""DuckDB SQL queries for scoring, review routing and review queues."""

from fillrate.plans.shared_sql import (
    ASSESSMENT_COLUMNS,
    BAND_COUNT_AGGREGATES,
    ORDER_LINE_COLUMNS,
    REVIEW_LOAD_AGGREGATES,
    ROUTED_COLUMNS,
    with_product_mean_rate,
    with_review_routing,
    build_statement,
)

COSTLIEST_LINES_QUEUE = build_statement(
    f"""
    SELECT row_number() OVER (ORDER BY round(estimated_shortfall_value, 4) DESC, rate, so_number)
            AS queue_position,
        {ORDER_LINE_COLUMNS}, {ASSESSMENT_COLUMNS}, review_reason
    FROM {with_review_routing(with_product_mean_rate("valid_lines"))} WHERE review_required"""
)

OPEN_ORDER_SCORING = build_statement(
    f"""
    SELECT {ROUTED_COLUMNS}, used_global_mean
    FROM {with_review_routing(with_product_mean_rate("scorable_lines"))} WHERE is_open"""
)

PRODUCT_MEAN_SCORE_JOB = build_statement(
    f"""
    SELECT row_no, {ROUTED_COLUMNS}
    FROM sales_invoiced JOIN (
        SELECT row_no, {ASSESSMENT_COLUMNS}, review_required, review_reason
        FROM {with_review_routing(with_product_mean_rate("sales_rows"), simple=True)}) USING (row_no)"""
)

PREDICTION_CONTEXT = build_statement(
    f"SELECT prediction_id, {ROUTED_COLUMNS} FROM {with_review_routing('logged_predictions')}"
)

VALIDATION_WARNING_REVIEW = build_statement(f"""
    SELECT prediction_id, so_number, product, stock_month, coalesce(doubts, 0) AS n_warnings,
        predicted_fulfillment_rate, estimated_shortfall_value,
        review_required OR n_warnings > 0 AS review_required,
        CASE WHEN n_warnings = 0 THEN review_reason ELSE concat_ws('; ',
            CASE WHEN rate < 0.4 THEN 'predicted fulfillment rate below threshold' END,
            CASE WHEN estimated_shortfall_value >= 500000
                 THEN 'estimated shortfall value above threshold' END,
            'data validation produced a warning',
            CASE WHEN inv_zero_stock_rate > 0.7 THEN 'product has severe zero-stock history' END,
            CASE WHEN po_short_receipt_rate >= 0.9
                 THEN 'supplier has severe short-receipt history' END)
        END AS review_reason
    FROM {with_review_routing("logged_predictions")}
    ASOF LEFT JOIN (
        SELECT product_name AS stocked, batch_month AS stock_month,
            count(*) FILTER (WHERE total_location_stock > qty_on_hand) AS doubts
        FROM stock_rows GROUP BY ALL
    ) ON stocked = product AND stock_month < date_trunc('month', prediction_timestamp)::DATE
    LEFT JOIN stock_features ON stock_features.product_name = product
    LEFT JOIN purchase_features ON purchase_features.product_name = product""")

REVIEW_QUEUE_JOB = build_statement(f"""
    SELECT row_number() OVER (ORDER BY estimated_shortfall_value DESC NULLS LAST, rate, so_number)
            AS queue_position,
        {ORDER_LINE_COLUMNS}, {ASSESSMENT_COLUMNS}, review_reason, '' AS human_decision, '' AS adjusted_quantity,
        '' AS reviewer, '' AS review_notes, '' AS review_timestamp, '' AS final_outcome
    FROM {with_review_routing("current_predictions")} WHERE review_required""")

REVIEW_SUMMARY = build_statement(
    f"""
    SELECT count(*) AS n_rows, {REVIEW_LOAD_AGGREGATES}, {BAND_COUNT_AGGREGATES} FROM {with_review_routing("current_predictions")}"""
)

REVIEW_REASON_COUNTS = build_statement(f"""
    SELECT reason, count(review_reason) AS n_rows
    FROM (VALUES
        ('predicted fulfillment rate below threshold'),
        ('estimated shortfall value above threshold'),
        ('product has severe zero-stock history'),
        ('supplier has severe short-receipt history')) AS reasons (reason)
    LEFT JOIN {with_review_routing("current_predictions")} ON contains(review_reason, reason)
    GROUP BY reason""")

PREDICTIONS_FORMATTED = build_statement(f"""
    SELECT prediction_id, coalesce(so_number, '') AS so_number, coalesce(product, '') AS product,
        coalesce(printf('%.6f', rate), '') AS predicted_fulfillment_rate, predicted_risk_band,
        coalesce(printf('%.2f', estimated_shortfall_value), '') AS estimated_shortfall_value,
        review_required::VARCHAR AS review_required, review_reason
    FROM {with_review_routing("logged_predictions", simple=True)}""")
