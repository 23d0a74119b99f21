"""DuckDB SQL reference queries for the feature tables."""

from fillrate.plans.shared_sql import (
    PURCHASE_AGGREGATES,
    INVENTORY_AGGREGATES,
    band,
    clean,
    clip,
    count,
    build_statement,
)


def _mode_sql(column: str) -> str:
    """Return a SQL aggregate for the mode of a trimmed column; ties go to the smallest value."""
    value_counts = f"map_entries(histogram({clean(column)}))"
    sort_keys = f"[{{'fewer': -vote.value::BIGINT, 'label': vote.key}} FOR vote IN {value_counts}]"
    return f"list_min({sort_keys}).label"


SALES_BASE = build_statement(f"""
    SELECT row_no, so_number, pharmacy_name, product, quantity_ordered, unit_price,
        quantity_ordered * unit_price AS order_value,
        quantity_invoiced / nullif(quantity_ordered, 0) AS fulfillment_rate,
        {clip("fulfillment_rate")} AS clipped_rate, {band("fulfillment_rate")} AS risk_band
    FROM sales_rows""")

INVENTORY_ROW_FEATURES = build_statement("""
    SELECT product_name, date_added, margin, margin_pct, total_location_stock, zero_stock_flag
    FROM stock_rows""")

PO_ROW_FEATURES = build_statement("""
    SELECT row_no, po_number, product_name, order_date, delivery_date, po_receipt_rate,
        po_lead_time_days, po_short_receipt_flag
    FROM purchase_rows""")

INVENTORY_FEATURES = build_statement("SELECT * FROM stock_features")

INCREMENTAL_INVENTORY_FEATURES = build_statement("""
    SELECT * FROM stock_features
    JOIN (SELECT product_name, max(batch_month) AS last_batch_month
          FROM product_inventory GROUP BY product_name) USING (product_name)""")

FEATURE_VERSION_JOB = build_statement(
    """
    SELECT stamped.*, stock.* EXCLUDE (version, product_name),
        purchases.* EXCLUDE (version, product_name)
    FROM (
        SELECT prediction_id, so_number, product, model_version,
            (SELECT max(version) FROM versions
             WHERE version < date_trunc('month', prediction_timestamp)) AS feature_version
        FROM logged_predictions) AS stamped
    LEFT JOIN stock_by_version AS stock
        ON stock.version = feature_version AND stock.product_name = product
    LEFT JOIN purchases_by_version AS purchases
        ON purchases.version = feature_version AND purchases.product_name = product""",
    versions="""
        SELECT batch_month AS version FROM product_inventory
        UNION SELECT batch_month FROM purchase_orders""",
    stock_by_version=f"""
        SELECT version, product_name, {INVENTORY_AGGREGATES},
            coalesce({_mode_sql("product_category")}, 'UNKNOWN') AS inv_product_category,
            coalesce({_mode_sql("vendors")}, 'UNKNOWN') AS inv_vendor,
            coalesce({_mode_sql("class")}, 'UNKNOWN') AS inv_class,
            coalesce({_mode_sql("responsible")}, 'UNKNOWN') AS inv_responsible
        FROM versions JOIN stock_rows ON batch_month <= version GROUP BY version, product_name""",
    purchases_by_version=f"""
        SELECT version, product_name, {PURCHASE_AGGREGATES},
            coalesce({_mode_sql("vendor")}, 'UNKNOWN') AS po_primary_vendor
        FROM versions JOIN purchase_rows ON batch_month <= version
        GROUP BY version, product_name""",
)

PURCHASE_ORDER_FEATURES = build_statement("SELECT * FROM purchase_features")

VENDOR_FEATURES = build_statement(f"""
    SELECT vendor, {PURCHASE_AGGREGATES}, count(DISTINCT {clean("product_name")}) AS n_products
    FROM purchase_rows WHERE vendor IS NOT NULL GROUP BY vendor""")

TRAINING_DATASET = build_statement("SELECT * FROM training_rows")

INFERENCE_DATASET = build_statement(
    "SELECT * EXCLUDE (fulfillment_rate) FROM model_inputs"
)

_POINT_IN_TIME_CTES = {
    "dated_lines": "SELECT * FROM valid_lines WHERE sales_order_date IS NOT NULL",
    "purchases_by_day": f"""
        SELECT product, sales_order_date, {PURCHASE_AGGREGATES}
        FROM (SELECT DISTINCT product, sales_order_date FROM dated_lines)
        LEFT JOIN purchase_rows ON product_name = product AND delivery_date < sales_order_date
        GROUP BY product, sales_order_date""",
}

DATED_PURCHASE_FEATURES = build_statement(
    """
    SELECT so_number, purchases_by_day.*
    FROM dated_lines JOIN purchases_by_day USING (product, sales_order_date)""",
    **_POINT_IN_TIME_CTES,
)

DATED_VENDOR_FEATURES = build_statement(
    """
    SELECT so_number, product, sales_order_date, main_vendor AS vendor,
        po_ordered_qty_avg AS vendor_ordered_qty_avg,
        po_receipt_rate_avg AS vendor_receipt_rate_avg,
        po_lead_time_days_avg AS vendor_lead_time_days_avg,
        po_short_receipt_rate AS vendor_short_receipt_rate, po_record_count AS vendor_record_count
    FROM dated_lines JOIN vendors_by_day USING (product, sales_order_date)""",
    **_POINT_IN_TIME_CTES,
    main_vendors=f"""
        SELECT product, sales_order_date, {_mode_sql("vendor")} AS main_vendor
        FROM (SELECT DISTINCT product, sales_order_date FROM dated_lines)
        LEFT JOIN purchase_rows ON product_name = product AND delivery_date < sales_order_date
        GROUP BY product, sales_order_date""",
    vendors_by_day=f"""
        SELECT product, sales_order_date, main_vendor, {PURCHASE_AGGREGATES}
        FROM main_vendors LEFT JOIN (SELECT *, {clean("vendor")} AS supplier FROM purchase_rows)
            ON supplier = main_vendor AND delivery_date < sales_order_date
        GROUP BY product, sales_order_date, main_vendor""",
)

STOCK_AT_ORDER_TIME = build_statement(
    """
    SELECT so_number, product, sales_order_date, stock_date, available_stock,
        (sales_order_date - stock_date)::INTEGER AS stock_age_days,
        available_stock >= quantity_ordered AS covers_order
    FROM dated_lines ASOF LEFT JOIN (
        SELECT product_name, date_added AS stock_date, avg(qty_on_hand) AS available_stock
        FROM stock_rows WHERE qty_on_hand IS NOT NULL AND date_added IS NOT NULL GROUP BY ALL
    ) ON product_name = product AND stock_date < sales_order_date""",
    **_POINT_IN_TIME_CTES,
)

FUTURE_LEAKAGE_AUDIT = build_statement(
    f"""
    SELECT date_trunc('month', sales_order_date)::DATE AS order_month, count(*) AS n_lines,
        {count("future > 0")} AS n_leaking,
        {count("future > 0 AND past.po_record_count = 0")} AS n_only_future,
        avg(future / nullif(future + past.po_record_count, 0)) AS mean_future_share,
        avg(abs(past.po_receipt_rate_avg - ever.po_receipt_rate_avg)) AS mean_receipt_rate_gap
    FROM dated_lines
    JOIN (
        SELECT *, (SELECT count(*) FROM purchase_rows
                   WHERE product_name = product AND delivery_date >= sales_order_date) AS future
        FROM purchases_by_day) AS past USING (product, sales_order_date)
    LEFT JOIN purchase_features AS ever ON ever.product_name = product
    GROUP BY order_month""",
    **_POINT_IN_TIME_CTES,
)
