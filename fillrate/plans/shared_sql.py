"""Shared DuckDB SQL helpers: parsing expressions, metric aggregates and common CTEs."""

from __future__ import annotations

import re

_WHITESPACE_PATTERN = r"[\t\n\x0B\f\r\x{85}\p{Z}]"
_NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def trim(expr: str) -> str:
    """Return SQL that strips leading and trailing Unicode whitespace."""
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def clean(expr: str) -> str:
    """Return SQL that trims a string and converts blanks to null."""
    return f"nullif({trim(expr)}, '')"


def blank(*exprs: str) -> str:
    """Return a SQL predicate that is true if any expression is null or blank."""
    return "(" + " OR ".join(f"{clean(expr)} IS NULL" for expr in exprs) + ")"


def number(expr: str) -> str:
    """Return SQL that parses a string as a finite double, or null if invalid."""
    cast_expr = f"TRY_CAST({trim(expr)} AS DOUBLE)"
    is_number = f"regexp_full_match({trim(expr)}, '{_NUMBER_PATTERN}') AND isfinite({cast_expr})"
    return f"(CASE WHEN {is_number} THEN {cast_expr} END)"


def numbers(*columns: str) -> str:
    """Return a select list that parses each column as a double, preserving its name."""
    return ", ".join(f"{number(column)} AS {column}" for column in columns)


def parse_ymd_date(expr: str) -> str:
    """Return SQL that parses a year-month-day date, or null if invalid."""
    return _parse_date(expr, "[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", "%Y-%m-%d")


def parse_dmy_date(expr: str) -> str:
    """Return SQL that parses a day/month/year date, or null if invalid."""
    return _parse_date(expr, "[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", "%d/%m/%Y")


def nan_to_null(expr: str) -> str:
    """Return SQL that replaces NaN with null."""
    return f"(CASE WHEN NOT isnan({expr}) THEN {expr} END)"


def clip(rate: str) -> str:
    """Return SQL that clips a rate to [0, 1]; null and NaN yield null."""
    return f"(CASE WHEN NOT isnan({rate}) THEN least(greatest({rate}, 0), 1) END)"


def band(rate: str) -> str:
    """Return SQL that maps a rate to its risk band."""
    return f"""(CASE WHEN {rate} >= 0.99 THEN 'OK' WHEN {rate} >= 0.75 THEN 'Low'
        WHEN {rate} >= 0.5 THEN 'Medium' WHEN {rate} >= 0.25 THEN 'High' ELSE 'Critical' END)"""


def count(condition: str) -> str:
    """Return a SQL aggregate that counts the rows matching a condition."""
    return f"count(*) FILTER (WHERE {condition})"


def share(condition: str, among: str = "true") -> str:
    """Return SQL for the fraction of rows matching ``among`` that also match ``condition``.

    The result is null if no rows match ``among``.
    """
    return f"{count(f'({among}) AND ({condition})')} / nullif({count(among)}, 0)"


def recall(rate: str) -> str:
    """Return SQL for recall on Critical and High lines, using ``actual`` as the label."""
    return f"coalesce({share(f'coalesce({rate}, 0) < 0.5', 'actual < 0.5')}, 0)"


def metrics(rate: str, prefix: str = "") -> str:
    """Return SQL for MAE, RMSE, R2, risk band accuracy and recall against ``actual``."""
    return f"""avg(abs(actual - {rate})) AS {prefix}mae,
        sqrt(avg(pow(actual - {rate}, 2))) AS {prefix}rmse,
        CASE WHEN min(actual) = max(actual) THEN 0
             ELSE round(1 - sum(pow(actual - {rate}, 2)) / var_pop(actual) / count(*), 6)
        END AS {prefix}r2,
        {share(f"{band('actual')} = {band(rate)}")} AS {prefix}risk_band_accuracy,
        {recall(rate)} AS {prefix}critical_high_recall"""


def passes_promotion_gate(candidate_error: str, baseline_error: str) -> str:
    """Return a SQL predicate for a candidate error at least 10% below a positive baseline error."""
    return f"coalesce({nan_to_null(baseline_error)} > 0 AND {nan_to_null(candidate_error)} <= {baseline_error} * 0.9::DOUBLE, false)"


def with_review_routing(scored_table: str, simple: bool = False) -> str:
    """Return a subquery that applies the review rules to rows with ``rate``, quantity and price."""
    rate_threshold, shortfall_threshold = (0.5, 100000) if simple else (0.4, 500000)
    return f"""(
        SELECT scored.*, rate AS predicted_fulfillment_rate, {band("rate")} AS predicted_risk_band,
            (1 - rate) * quantity_ordered * unit_price AS estimated_shortfall_value,
            coalesce(rate < {rate_threshold} OR estimated_shortfall_value >= {shortfall_threshold}, false)
                AS review_required,
            CASE WHEN review_required THEN concat_ws('; ',
                CASE WHEN rate < {rate_threshold} THEN 'predicted fulfillment rate below threshold' END,
                CASE WHEN estimated_shortfall_value >= {shortfall_threshold}
                     THEN 'estimated shortfall value above threshold' END,
                CASE WHEN NOT {simple} AND inv_zero_stock_rate > 0.7
                     THEN 'product has severe zero-stock history' END,
                CASE WHEN NOT {simple} AND po_short_receipt_rate >= 0.9
                     THEN 'supplier has severe short-receipt history' END)
            ELSE '' END AS review_reason
        FROM {scored_table} AS scored
        LEFT JOIN stock_features ON stock_features.product_name = scored.product
        LEFT JOIN purchase_features ON purchase_features.product_name = scored.product
    )"""


def with_product_mean_rate(table: str) -> str:
    """Return a subquery that adds the product-mean model's ``rate``, joining on ``product``."""
    return f"""(
        SELECT given.*, product_mean IS NULL AS used_global_mean,
            coalesce(product_mean, (SELECT max(global_mean) FROM product_means)) AS rate
        FROM {table} AS given LEFT JOIN product_means USING (product)
    )"""


def _parse_date(expr: str, pattern: str, date_format: str) -> str:
    is_date = f"regexp_full_match({expr}, '{pattern}') AND NOT contains({expr}, '0000')"
    return f"(CASE WHEN {is_date} THEN try_strptime({expr}, '{date_format}')::DATE END)"


def _mode(table: str, column: str) -> str:
    return f"""coalesce((
        SELECT label FROM (
            SELECT {clean(column)} AS label FROM {table} AS other
            WHERE other.product_name = own.product_name
        ) WHERE label IS NOT NULL GROUP BY label ORDER BY count(*) DESC, label LIMIT 1
    ), 'UNKNOWN')"""


def _json_text(field: str) -> str:
    return f"CASE WHEN json_type(body, '$.{field}') = 'VARCHAR' THEN body ->> '$.{field}' END"


ORDER_LINE_COLUMNS = "so_number, product, pharmacy_name, quantity_ordered, unit_price"
ASSESSMENT_COLUMNS = (
    "predicted_fulfillment_rate, predicted_risk_band, estimated_shortfall_value"
)
ROUTED_COLUMNS = (
    f"{ORDER_LINE_COLUMNS}, {ASSESSMENT_COLUMNS}, review_required, review_reason"
)
REPORT_MONTH = "date_trunc('month', prediction_timestamp)::DATE AS report_month"
REVIEW_LOAD_AGGREGATES = (
    f"{count('review_required')} AS n_review, {share('review_required')} AS review_rate"
)
BAND_COUNT_AGGREGATES = ", ".join(
    count(f"predicted_risk_band = '{band_name}'") + f" AS n_{band_name.lower()}"
    for band_name in ("Critical", "High", "Medium", "Low", "OK")
)

INVENTORY_AGGREGATES = """avg(sales_price) AS inv_sales_price_avg, avg(cost) AS inv_cost_avg,
    avg(qty_on_hand) AS inv_qty_on_hand_avg, avg(lagos) AS inv_lagos_avg,
    avg(ibadan) AS inv_ibadan_avg, avg(margin) AS inv_margin_avg,
    avg(margin_pct) AS inv_margin_pct_avg,
    avg(total_location_stock) AS inv_total_location_stock_avg,
    avg(zero_stock_flag) AS inv_zero_stock_rate, count(*) AS inv_record_count"""

PURCHASE_AGGREGATES = """avg(qty_ordered) AS po_ordered_qty_avg, avg(price) AS po_unit_price_avg,
    avg(po_receipt_rate) AS po_receipt_rate_avg, avg(po_lead_time_days) AS po_lead_time_days_avg,
    avg(po_short_receipt_flag) AS po_short_receipt_rate,
    count(po_short_receipt_flag) AS po_record_count"""

NUMERIC_INPUTS = (
    "quantity_ordered",
    "unit_price",
    "order_value",
    "inv_sales_price_avg",
    "inv_cost_avg",
    "inv_qty_on_hand_avg",
    "inv_lagos_avg",
    "inv_ibadan_avg",
    "inv_margin_avg",
    "inv_margin_pct_avg",
    "inv_total_location_stock_avg",
    "inv_zero_stock_rate",
    "inv_record_count",
    "po_ordered_qty_avg",
    "po_unit_price_avg",
    "po_receipt_rate_avg",
    "po_lead_time_days_avg",
    "po_short_receipt_rate",
    "po_record_count",
)
CATEGORICAL_INPUTS = (
    "pharmacy_name",
    "product",
    "inv_product_category",
    "inv_vendor",
    "inv_class",
    "inv_responsible",
    "po_primary_vendor",
)

# CTEs in dependency order: each may reference only the input tables and earlier CTEs.
SHARED_CTES = {
    "sales_rows": f"""
        SELECT * REPLACE (
                {numbers("quantity_ordered", "quantity_invoiced", "unit_price")},
                {parse_ymd_date("sales_order_date")} AS sales_order_date),
            row_no > min(row_no) OVER (PARTITION BY so_number) AS is_repeat,
            {blank("so_number", "pharmacy_name", "product")} AS is_unnamed,
            {blank("quantity_invoiced")} AS is_open
        FROM sales_invoiced""",
    "judged_sales": """
        SELECT *, CASE
            WHEN is_repeat THEN 'duplicate_key'
            WHEN quantity_ordered IS NULL THEN 'non_numeric_quantity_ordered'
            WHEN quantity_invoiced IS NULL THEN 'non_numeric_quantity_invoiced'
            WHEN unit_price IS NULL THEN 'non_numeric_unit_price'
            WHEN quantity_ordered <= 0 THEN 'non_positive_quantity'
            WHEN quantity_invoiced < 0 OR unit_price < 0 THEN 'negative_value'
            WHEN quantity_invoiced > quantity_ordered THEN 'over_invoiced'
            WHEN is_unnamed THEN 'empty_value' END AS violation
        FROM sales_rows""",
    "valid_lines": """
        SELECT *, quantity_invoiced / quantity_ordered AS actual,
            (quantity_ordered - quantity_invoiced) * unit_price AS lost
        FROM judged_sales WHERE violation IS NULL""",
    "scorable_lines": """
        SELECT * FROM sales_rows
        WHERE NOT is_repeat AND NOT is_unnamed AND quantity_ordered > 0 AND unit_price >= 0""",
    "purchase_rows": f"""
        SELECT *, qty_received / nullif(qty_ordered, 0) AS po_receipt_rate,
            (delivery_date - order_date)::INTEGER AS po_lead_time_days,
            coalesce(qty_received < qty_ordered, false)::INTEGER AS po_short_receipt_flag,
            abs(round_even(total * 100, 0) / 100 - round_even(qty_received * price * 100, 0) / 100)
                > 0.01::DOUBLE AS has_wrong_total
        FROM (
            SELECT row_no, po_number, vendor, product_name, batch_month,
                {numbers("qty_ordered", "qty_received", "total")}, {number("unit_price")} AS price,
                {parse_dmy_date("order_date")} AS order_date,
                {parse_dmy_date("delivery_date")} AS delivery_date,
                row_no > min(row_no) OVER (PARTITION BY po_number) AS is_repeat
            FROM purchase_orders)""",
    "judged_purchases": f"""
        SELECT *, CASE
            WHEN {blank("po_number", "vendor", "product_name")} THEN 'empty_value'
            WHEN is_repeat THEN 'duplicate_key'
            WHEN list_count([qty_ordered, qty_received, price, total]) < 4 THEN 'non_numeric'
            WHEN least(qty_ordered, qty_received, price, total) < 0 THEN 'negative_value'
            WHEN qty_ordered = 0 THEN 'non_positive_quantity'
            WHEN po_lead_time_days IS NULL THEN 'invalid_date'
            WHEN po_lead_time_days < 0 THEN 'delivery_before_order'
            WHEN qty_received > qty_ordered THEN 'over_received'
            WHEN has_wrong_total THEN 'wrong_total' END AS violation
        FROM purchase_rows""",
    "stock_rows": f"""
        SELECT *, sales_price - cost AS margin, margin / nullif(sales_price, 0) AS margin_pct,
            lagos + ibadan AS total_location_stock,
            coalesce(qty_on_hand <= 0, false)::INTEGER AS zero_stock_flag
        FROM (
            SELECT * REPLACE (
                {numbers("sales_price", "cost", "qty_on_hand", "lagos", "ibadan")},
                {parse_ymd_date("date_added")} AS date_added), date_added AS date_as_written
            FROM product_inventory)""",
    "stock_features": f"""
        SELECT product_name, {INVENTORY_AGGREGATES},
            {_mode("product_inventory", "product_category")} AS inv_product_category,
            {_mode("product_inventory", "vendors")} AS inv_vendor,
            {_mode("product_inventory", "class")} AS inv_class,
            {_mode("product_inventory", "responsible")} AS inv_responsible
        FROM stock_rows AS own WHERE product_name IS NOT NULL GROUP BY product_name""",
    "purchase_features": f"""
        SELECT product_name, {PURCHASE_AGGREGATES},
            {_mode("purchase_orders", "vendor")} AS po_primary_vendor
        FROM purchase_rows AS own WHERE product_name IS NOT NULL GROUP BY product_name""",
    "model_inputs": """
        SELECT so_number, pharmacy_name, product, quantity_ordered, unit_price,
            quantity_ordered * unit_price AS order_value,
            quantity_invoiced / quantity_ordered AS fulfillment_rate,
            stock.* EXCLUDE (product_name), purchases.* EXCLUDE (product_name)
        FROM scorable_lines
        LEFT JOIN stock_features AS stock ON stock.product_name = product
        LEFT JOIN purchase_features AS purchases ON purchases.product_name = product""",
    "training_rows": "SELECT * FROM model_inputs SEMI JOIN valid_lines USING (so_number)",
    "seeded_split": """
        SELECT *, row_number() OVER (ORDER BY md5('42:' || so_number), so_number)
            <= (count(*) OVER () + 4) // 5 AS is_test
        FROM valid_lines""",
    "file_order_split": """
        SELECT *, row_number() OVER (ORDER BY row_no) AS line_position,
            line_position > 4 * count(*) OVER () // 5 AS is_test
        FROM valid_lines""",
    "product_means": """
        SELECT product, count(*) AS train_rows, round(avg(actual), 12) AS product_mean,
            (SELECT round(avg(actual), 12) FROM file_order_split WHERE NOT is_test) AS global_mean
        FROM file_order_split WHERE NOT is_test GROUP BY product""",
    "logged_predictions": f"""
        SELECT DISTINCT prediction_id, so_number, product, pharmacy_name, model_version,
            {nan_to_null("quantity_ordered")} AS quantity_ordered, {nan_to_null("unit_price")} AS unit_price,
            {clip("raw_score")} AS rate, prediction_timestamp
        FROM prediction_log""",
    "current_predictions": """
        SELECT * FROM logged_predictions WHERE so_number IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY so_number ORDER BY prediction_timestamp DESC, prediction_id DESC) = 1""",
    "outcome_pairs": f"""
        SELECT prediction_id, model_version, {REPORT_MONTH}, rate, valid_lines.*
        FROM logged_predictions JOIN valid_lines USING (so_number)""",
    "latest_forms": f"""
        SELECT so_number, decision_id, lower({clean("human_decision")}) AS human_decision,
            {numbers("adjusted_quantity")}, reviewer, review_notes, review_timestamp,
            lower({clean("final_outcome")}) AS final_outcome, vendor_follow_up, data_issue,
            count(*) OVER (PARTITION BY so_number) AS n_forms
        FROM (SELECT DISTINCT * FROM review_decisions) WHERE so_number IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY so_number
            ORDER BY review_timestamp DESC NULLS LAST, decision_id DESC) = 1""",
    "judged_requests": f"""
        SELECT *, CASE
            WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN coalesce(so_number, '') = '' THEN 'SO_Number'
            WHEN coalesce(product, '') = '' THEN 'Product'
            WHEN coalesce(pharmacy_name, '') = '' THEN 'Pharmacy_Name'
            WHEN coalesce(quantity_ordered, 0) <= 0 THEN 'Quantity_Ordered'
            WHEN coalesce(unit_price, -1) < 0 THEN 'Unit_Price' END AS reject_reason
        FROM (
            SELECT *, {_json_text("SO_Number")} AS so_number, {_json_text("Product")} AS product,
                {_json_text("Pharmacy_Name")} AS pharmacy_name,
                {number("(body ->> '$.Quantity_Ordered')")} AS quantity_ordered,
                {number("(body ->> '$.Unit_Price')")} AS unit_price
            FROM (
                SELECT DISTINCT request_id, received_at,
                    CASE WHEN json_valid(body) THEN body END AS body
                FROM score_requests))""",
}


def build_statement(query: str, **extra_ctes: str) -> str:
    """Prefix ``query`` with the shared and extra CTEs it references, directly or transitively."""
    required_ctes, sql_to_scan = [], query
    for name, definition in reversed((SHARED_CTES | extra_ctes).items()):
        if re.search(rf"\b{name}\b", sql_to_scan):
            required_ctes.insert(0, f"{name} AS MATERIALIZED ({definition})")
            sql_to_scan += definition
    return (
        "WITH RECURSIVE " + ",\n".join(required_ctes) + "\n" + query
        if required_ctes
        else query
    )
