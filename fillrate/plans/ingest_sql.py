"""DuckDB SQL reference queries for ingestion. Queries that parse CSV text are tested separately."""

from fillrate.plans.shared_sql import ORDER_LINE_COLUMNS, count, build_statement

MONTHLY_SALES_LOAD = build_statement(f"""
    SELECT batch_month, count(*) AS raw_rows, {count("violation IS NULL")} AS loaded_rows,
        count(violation) AS quarantined_rows, {count("is_repeat")} AS duplicate_rows,
        coalesce(sum(quantity_ordered) FILTER (WHERE violation IS NULL), 0) AS ordered_units,
        coalesce(sum(quantity_invoiced) FILTER (WHERE violation IS NULL), 0) AS invoiced_units
    FROM judged_sales GROUP BY batch_month""")

REQUEST_VALIDATION = build_statement(f"""
    SELECT request_id, reject_reason IS NULL AS accepted, reject_reason, {ORDER_LINE_COLUMNS}
    FROM (SELECT request_id, reject_reason FROM judged_requests)
    LEFT JOIN (SELECT request_id, {ORDER_LINE_COLUMNS} FROM judged_requests WHERE reject_reason IS NULL)
        USING (request_id)""")
