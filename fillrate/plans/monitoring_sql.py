"""DuckDB SQL queries for the monitoring metrics."""

from fillrate.plans.evaluation_sql import REVIEW_FEEDBACK_RATES
from fillrate.plans.shared_sql import (
    BAND_COUNT_AGGREGATES,
    REPORT_MONTH,
    REVIEW_LOAD_AGGREGATES,
    count,
    nan_to_null,
    recall,
    with_review_routing,
    share,
    build_statement,
)


def _in_base_period(table: str) -> str:
    return (
        f"batch_month IN (SELECT DISTINCT batch_month FROM {table} ORDER BY 1 LIMIT 6)"
    )


def _shift(observations_sql: str) -> str:
    """Build a query that computes drift metrics from (series, batch_month, bin, value) rows.

    Base period rows are replicated for each comparison month.
    """
    comparison_months_sql = f"SELECT list(DISTINCT batch_month) FROM seen WHERE NOT {_in_base_period('seen')}"
    return f"""
        WITH seen AS ({observations_sql}),
        sides AS (
            SELECT series, batch_month AS month, bin, value, true AS own
            FROM seen WHERE NOT {_in_base_period("seen")}
            UNION ALL
            SELECT series, unnest(({comparison_months_sql})), bin, value, false
            FROM seen WHERE {_in_base_period("seen")}),
        sizes AS (
            SELECT series, month, {count("own")} AS n, {count("NOT own")} AS base_n,
                avg(value) FILTER (WHERE own) AS mean,
                avg(value) FILTER (WHERE NOT own) AS base_mean
            FROM sides GROUP BY ALL),
        shares AS (
            SELECT series, month, n, mean, base_mean, {count("own")} / n AS a,
                {count("NOT own")} / base_n AS e,
                coalesce(nullif(a, 0), 1e-6) AS a_floored, coalesce(nullif(e, 0), 1e-6) AS e_floored
            FROM sides JOIN sizes USING (series, month)
            GROUP BY series, month, bin, n, base_n, mean, base_mean)
        SELECT month AS batch_month, series, n, mean, base_mean, {count("e = 0")} AS n_new_values,
            sum(abs(a - e)) / 2 AS total_variation,
            sum((a_floored - e_floored) * ln(a_floored / e_floored)) AS psi
        FROM shares GROUP BY ALL"""


def _unmatched_rate_sql(table: str, join_key: str, inventory_key: str) -> str:
    has_match = f"EXISTS (FROM product_inventory AS known WHERE known.{inventory_key} = {table}.{join_key})"
    return f"SELECT batch_month, {share(f'NOT {has_match}')} AS rate FROM {table} GROUP BY batch_month"


_MONITORING_CTES = {
    "quality": f"""
        SELECT batch_month,
            1 - sum(list_count(dates)) / nullif(sum(len(dates)), 0) AS bad_date_rate,
            sum(len([x FOR x IN quantities IF x < 0]))::BIGINT AS negative_quantity_count,
            max(products.rate) AS product_join_failure_rate,
            max(vendors.rate) AS vendor_join_failure_rate
        FROM (
            SELECT batch_month, [date_added] AS dates, [qty_on_hand, lagos, ibadan] AS quantities
            FROM stock_rows
            UNION ALL SELECT batch_month, [order_date, delivery_date], [qty_ordered, qty_received]
            FROM purchase_rows
            UNION ALL SELECT batch_month, [], [quantity_ordered, quantity_invoiced] FROM sales_rows)
        LEFT JOIN ({_unmatched_rate_sql("sales_invoiced", "product", "product_name")}) AS products
            USING (batch_month)
        LEFT JOIN ({_unmatched_rate_sql("purchase_orders", "vendor", "vendors")}) AS vendors
            USING (batch_month)
        GROUP BY batch_month""",
    "monthly_predictions": f"""
        SELECT {REPORT_MONTH}, count(*) AS n_predictions, avg(rate) AS mean_predicted_rate,
            {BAND_COUNT_AGGREGATES}, {REVIEW_LOAD_AGGREGATES}
        FROM {with_review_routing("logged_predictions")} GROUP BY report_month""",
    "mix_shift": _shift("""
        SELECT *, 0 AS value
        FROM (SELECT batch_month, product, coalesce(inv_product_category, 'UNKNOWN') AS category
              FROM valid_lines LEFT JOIN stock_features ON product_name = product)
            UNPIVOT (bin FOR series IN (product, category))"""),
    "line_numbers": """
        FROM (SELECT batch_month, quantity_ordered, unit_price FROM valid_lines)
            UNPIVOT (value FOR series IN (quantity_ordered, unit_price))""",
    "deciles": f"""
        SELECT series, [sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)] AS edges
        FROM (SELECT series, list(value ORDER BY value) AS sorted
              FROM line_numbers WHERE {_in_base_period("line_numbers")} GROUP BY series)""",
    "number_shift": _shift("""
        SELECT series, batch_month, value, len([x FOR x IN edges IF x < value]) AS bin
        FROM line_numbers JOIN deciles USING (series)"""),
    "receipt_shift": _shift(
        """
        SELECT *, 'receipt' AS series, len([k FOR k IN range(1, 10) IF k / 10 <= value]) AS bin
        FROM (SELECT batch_month, round(avg(po_receipt_rate), 9) AS value
              FROM judged_purchases WHERE violation IS NULL GROUP BY batch_month, vendor)"""
    ),
    "error_growth": f"""
        SELECT report_month, model_version, count(*) AS n_pairs, avg(abs(actual - rate)) AS mae,
            {recall("rate")} AS critical_high_recall, at_training AS holdout_mae,
            CASE WHEN at_training > 0 THEN mae / at_training END AS mae_ratio,
            coalesce(round(mae_ratio, 9) > 1.15::DOUBLE, false) AS retrain
        FROM outcome_pairs JOIN (
            SELECT model_version, {nan_to_null("holdout_mae")} AS at_training
            FROM model_registry WHERE deployment_stage = 'production') USING (model_version)
        GROUP BY report_month, model_version, at_training""",
}

DATA_QUALITY_RATES = build_statement("SELECT * FROM quality", **_MONITORING_CTES)

PREDICTION_MONITOR = build_statement(
    "SELECT * FROM monthly_predictions", **_MONITORING_CTES
)

MIX_DRIFT = build_statement(
    """
    SELECT batch_month, series AS dimension, n AS n_lines, n_new_values, total_variation, psi
    FROM mix_shift""",
    **_MONITORING_CTES,
)

NUMERIC_DRIFT = build_statement(
    """
    SELECT batch_month, series AS feature, n AS n_lines, mean AS mean_value,
        base_mean AS reference_mean, psi
    FROM number_shift""",
    **_MONITORING_CTES,
)

VENDOR_RECEIPT_DRIFT = build_statement(
    """
    SELECT batch_month, n AS n_vendors, mean AS mean_receipt_rate, base_mean AS reference_mean, psi
    FROM receipt_shift""",
    **_MONITORING_CTES,
)

RETRAIN_TRIGGER = build_statement("SELECT * FROM error_growth", **_MONITORING_CTES)


def _metric_subquery(column: str, table: str, series: str) -> str:
    return f"(SELECT {column} FROM {table} WHERE series = '{series}' AND batch_month = report_month)"


MONTHLY_MONITORING_JOB = build_statement(
    f"""
    SELECT *,
        coalesce(round(product_mix_distance, 9) > 0.35::DOUBLE, false)
            OR report_month IN (SELECT report_month FROM error_growth WHERE retrain) AS retrain,
        coalesce(round(greatest(category_psi, quantity_psi, price_psi, vendor_receipt_psi), 9)
            > 0.25, false) AS investigate
    FROM (
        SELECT report_month, bad_date_rate, negative_quantity_count, product_join_failure_rate,
            vendor_join_failure_rate, coalesce(n_predictions, 0) AS n_predictions,
            mean_predicted_rate, review_rate, mae, critical_high_recall,
            {_metric_subquery("total_variation", "mix_shift", "product")} AS product_mix_distance,
            {_metric_subquery("psi", "mix_shift", "category")} AS category_psi,
            {_metric_subquery("psi", "number_shift", "quantity_ordered")} AS quantity_psi,
            {_metric_subquery("psi", "number_shift", "unit_price")} AS price_psi,
            {_metric_subquery("psi", "receipt_shift", "receipt")} AS vendor_receipt_psi
        FROM (SELECT batch_month AS report_month, * EXCLUDE (batch_month) FROM quality)
        FULL JOIN monthly_predictions USING (report_month)
        LEFT JOIN (
            SELECT report_month, avg(abs(actual - rate)) AS mae,
                {recall("rate")} AS critical_high_recall
            FROM outcome_pairs GROUP BY report_month) USING (report_month))""",
    **_MONITORING_CTES,
)

FEEDBACK_RETRAIN_SIGNALS = build_statement(
    """
    SELECT month AS report_month, review_precision, earlier_precision,
        coalesce(round(1 - review_precision / nullif(earlier_precision, 0), 9) > 0.1, false)
            AS precision_dropped,
        n_decisions, decisions_since_training, decisions_since_training >= 500 AS enough_decisions,
        precision_dropped OR enough_decisions AS retrain
    FROM (
        SELECT month,
            (SELECT review_precision FROM queue_rates WHERE report_month = month)
                AS review_precision,
            (SELECT sum(past.review_precision * n_with_outcome) / nullif(sum(n_with_outcome), 0)
             FROM queue_rates AS past WHERE report_month < month) AS earlier_precision,
            (SELECT count(*) FROM decision_months WHERE decided_in = month) AS n_decisions,
            (SELECT count(*) FROM decision_months WHERE decided_in <= month AND NOT EXISTS (
                FROM training_months WHERE trained_in > decided_in AND trained_in <= month))
                AS decisions_since_training
        FROM (SELECT report_month AS month FROM queue_rates
              UNION FROM decision_months UNION FROM training_months))""",
    queue_rates=REVIEW_FEEDBACK_RATES,
    decision_months="""
        SELECT date_trunc('month', review_timestamp)::DATE AS decided_in FROM latest_forms
        WHERE human_decision IN ('approved', 'adjusted', 'rejected') AND decided_in IS NOT NULL""",
    training_months="""
        SELECT date_trunc('month', trained_at)::DATE AS trained_in FROM model_registry""",
)
