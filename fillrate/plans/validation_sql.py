"""DuckDB SQL for the source validation checks."""

from fillrate.plans.shared_sql import blank, clean, count, build_statement


def _build_findings_sql(
    relation: str, title: str, checks: list[tuple[str, str, str]]
) -> str:
    """Union one query per (finding, header, condition) check, counting violations per batch."""
    return " UNION ALL ".join(
        f"""SELECT batch_month, '{title.lower()}' AS table_name, '{finding}' AS finding,
            '{header.lower()}' AS column_name,
            '{"warning" if finding.startswith("Lagos") else "error"}' AS severity,
            count(*) AS n_bad,
            CASE WHEN '{header}' = '' THEN '{title} has ' || n_bad || ' rows where {finding}.'
                 ELSE '{title}.{header} has ' || n_bad || ' {finding}.' END AS message
        FROM {relation} WHERE {condition} GROUP BY batch_month"""
        for finding, header, condition in checks
    )


def _build_cell_checks(
    text_cols: list[str], numeric_cols: list[str], date_cols: list[str]
) -> list[tuple]:
    return [
        *(("empty values", header, blank(header)) for header in text_cols),
        *(
            ("non-numeric values", header, f"{header} IS NULL")
            for header in numeric_cols
        ),
        *(("negative values", header, f"{header} < 0") for header in numeric_cols),
        *(("invalid dates", header, f"{header} IS NULL") for header in date_cols),
    ]


_INVENTORY_CHECKS = [
    *_build_cell_checks(
        ["Product_Name", "Vendors"],
        ["Sales_Price", "Cost", "Qty_On_Hand", "Lagos", "Ibadan"],
        ["Date_Added"],
    ),
    (
        "Lagos + Ibadan is greater than Qty_On_Hand",
        "",
        "total_location_stock > qty_on_hand",
    ),
]
_PURCHASE_CHECKS = [
    *_build_cell_checks(
        ["PO_Number", "Vendor", "Product_Name"],
        ["Qty_Ordered", "Qty_Received", "Unit_Price", "Total"],
        ["Order_Date", "Delivery_Date"],
    ),
    ("duplicate values", "PO_Number", "is_repeat"),
    ("non-positive values", "Qty_Ordered", "qty_ordered <= 0"),
    (
        "Delivery_Date is before Order_Date",
        "",
        """po_lead_time_days < 0 AND batch_month NOT IN (
            SELECT batch_month FROM purchase_rows WHERE po_lead_time_days IS NULL)""",
    ),
    ("Qty_Received is greater than Qty_Ordered", "", "qty_received > qty_ordered"),
    ("Total does not equal Qty_Received * Unit_Price", "", "has_wrong_total"),
]
_SALES_CHECKS = [
    *_build_cell_checks(
        ["SO_Number", "Pharmacy_Name", "Product"],
        ["Quantity_Ordered", "Quantity_Invoiced", "Unit_Price"],
        [],
    ),
    ("duplicate values", "SO_Number", "is_repeat"),
    ("non-positive values", "Quantity_Ordered", "quantity_ordered <= 0"),
    (
        "Quantity_Invoiced is greater than Quantity_Ordered",
        "",
        "quantity_invoiced > quantity_ordered",
    ),
]

_KEY_SETS = {
    "sales products": ("sales_invoiced", "product"),
    "purchase-order products": ("purchase_orders", "product_name"),
    "purchase-order vendors": ("purchase_orders", "vendor"),
    "inventory products": ("product_inventory", "product_name"),
    "inventory vendors": ("product_inventory", "vendors"),
}

_VALIDATION_CTES = {
    "inventory_findings": _build_findings_sql(
        "stock_rows", "Product_Inventory", _INVENTORY_CHECKS
    ),
    "purchase_findings": _build_findings_sql(
        "(SELECT *, price AS unit_price FROM purchase_rows)",
        "Purchase_Orders",
        _PURCHASE_CHECKS,
    ),
    "sales_findings": _build_findings_sql(
        "sales_rows", "Sales_Invoiced", _SALES_CHECKS
    ),
    "table_findings": """
        FROM inventory_findings UNION ALL FROM purchase_findings UNION ALL FROM sales_findings""",
    "all_keys": " UNION ALL ".join(
        f"SELECT '{key_set}' AS key_set, {clean(column)} AS name, batch_month FROM {table}"
        for key_set, (table, column) in _KEY_SETS.items()
    ),
    "unknown_keys": """
        SELECT actual_name, expected_name, name, batch_month
        FROM (VALUES
            ('sales products', 'inventory products'),
            ('sales products', 'purchase-order products'),
            ('purchase-order products', 'inventory products'),
            ('purchase-order vendors', 'inventory vendors')) AS checks (actual_name, expected_name)
        JOIN all_keys AS used ON used.key_set = actual_name
        WHERE name IS NOT NULL AND NOT EXISTS (
            FROM all_keys AS known
            WHERE known.key_set = expected_name AND known.name = used.name)""",
    "coverage_findings": """
        SELECT batch_month, actual_name, expected_name, count(DISTINCT name) AS n_missing,
            n_missing || ' ' || actual_name || ' are missing from ' || expected_name || ': '
                || array_to_string(list_sort(list(DISTINCT name))[1:10], ', ')
                || CASE WHEN n_missing > 10 THEN ' and ' || (n_missing - 10) || ' more.'
                        ELSE '.' END AS message
        FROM unknown_keys GROUP BY batch_month, actual_name, expected_name""",
}

_SELECT_FINDING_COUNTS = "SELECT * EXCLUDE (table_name, message)"
VALIDATE_INVENTORY = build_statement(
    f"{_SELECT_FINDING_COUNTS} FROM inventory_findings", **_VALIDATION_CTES
)
VALIDATE_PURCHASE_ORDERS = build_statement(
    f"{_SELECT_FINDING_COUNTS} FROM purchase_findings", **_VALIDATION_CTES
)
VALIDATE_SALES = build_statement(
    f"{_SELECT_FINDING_COUNTS} FROM sales_findings", **_VALIDATION_CTES
)
VALIDATE_CROSS_TABLE = build_statement(
    "SELECT * FROM coverage_findings", **_VALIDATION_CTES
)

VALIDATION_FINDINGS = build_statement(
    """
    SELECT * FROM table_findings
    UNION ALL
    SELECT batch_month, 'cross_table', actual_name || ' are missing from ' || expected_name, '',
        'error', n_missing, message
    FROM coverage_findings
    WHERE batch_month NOT IN (SELECT batch_month FROM table_findings WHERE severity = 'error')""",
    **_VALIDATION_CTES,
)

VALIDATE_ALL = build_statement(
    f"""
    SELECT batch_month, inventory_rows, purchase_rows, sales_rows,
        coalesce(errors, 0) AS table_errors, coalesce(doubts, 0) AS warnings,
        CASE WHEN table_errors = 0 THEN coalesce(gaps, 0) END AS coverage_errors,
        table_errors = 0 AND gaps IS NULL AS passed
    FROM (
        SELECT batch_month, {count("source = 1")} AS inventory_rows,
            {count("source = 2")} AS purchase_rows, {count("source = 3")} AS sales_rows
        FROM (
            SELECT batch_month, 1 AS source FROM product_inventory
            UNION ALL SELECT batch_month, 2 FROM purchase_orders
            UNION ALL SELECT batch_month, 3 FROM sales_invoiced)
        GROUP BY batch_month)
    LEFT JOIN (
        SELECT batch_month, {count("severity = 'error'")} AS errors,
            {count("severity = 'warning'")} AS doubts
        FROM table_findings GROUP BY batch_month) USING (batch_month)
    LEFT JOIN (SELECT batch_month, count(*) AS gaps FROM coverage_findings GROUP BY batch_month)
        USING (batch_month)""",
    **_VALIDATION_CTES,
)

UNCOVERED_KEYS = build_statement(
    """
    SELECT actual_name, expected_name, name AS missing_key, count(*) AS n_rows,
        min(batch_month) AS first_batch_month, max(batch_month) AS last_batch_month
    FROM unknown_keys GROUP BY ALL""",
    **_VALIDATION_CTES,
)

SALES_ROW_VIOLATIONS = build_statement("""
    SELECT row_no, so_number, batch_month, violation
    FROM judged_sales WHERE violation IS NOT NULL""")

PURCHASE_ROW_VIOLATIONS = build_statement("""
    SELECT row_no, po_number, batch_month, violation
    FROM judged_purchases WHERE violation IS NOT NULL""")

INVENTORY_ROW_VIOLATIONS = build_statement(f"""
    SELECT product_name, vendors, date_as_written AS date_added, batch_month, violation,
        CASE violation WHEN 'location_stock' THEN 'warning' ELSE 'error' END AS severity
    FROM (
        SELECT *, CASE
            WHEN {blank("product_name", "vendors")} THEN 'empty_value'
            WHEN list_count([sales_price, cost, qty_on_hand, lagos, ibadan]) < 5 THEN 'non_numeric'
            WHEN least(sales_price, cost, qty_on_hand, lagos, ibadan) < 0 THEN 'negative_value'
            WHEN date_added IS NULL THEN 'invalid_date'
            WHEN total_location_stock > qty_on_hand THEN 'location_stock' END AS violation
        FROM stock_rows)
    WHERE violation IS NOT NULL""")

DUPLICATE_ORDER_NUMBERS = """
    SELECT table_name, order_number, min(row_no) AS first_row_no, max(row_no) AS last_row_no,
        count(*) - 1 AS n_duplicates, count(DISTINCT cells) AS n_variants
    FROM (
        SELECT 'sales_invoiced' AS table_name, so_number AS order_number, row_no,
            [pharmacy_name, product, quantity_ordered, quantity_invoiced, unit_price,
             sales_order_date] AS cells
        FROM sales_invoiced
        UNION ALL
        SELECT 'purchase_orders', po_number, row_no,
            [order_date, delivery_date, vendor, product_name, qty_ordered, qty_received,
             unit_price, total]
        FROM purchase_orders)
    GROUP BY table_name, order_number HAVING count(*) > 1"""
