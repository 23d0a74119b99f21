"""Point-in-time features, computed as of each line's order date to prevent data leakage.

Lines with the same product and order date share their features. These are computed once per product
and date, which bounds each window by the number of calendar days, and then joined to the lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, datediff, expr

from fillrate.columns import TARGET
from fillrate.functions.parsing import month_start
from fillrate.functions.text import trim_to_null
from fillrate.operators.datasets import LINE_INPUTS
from fillrate.operators.features import PURCHASE_FEATURES, purchase_row_features
from fillrate.operators.lines import dated, valid_lines
from fillrate.sources.schemas import INVENTORY, ORDER_DATE, PURCHASES
from fillrate.sources.tables import Sources
from fillrate.toolkit.joins import (
    as_of_join,
    as_of_join_many,
    broadcast_if_small,
    lookup_join,
)
from fillrate.toolkit.scratch import materialize

AS_OF_PURCHASE_FEATURES = (*PURCHASE_FEATURES.means, PURCHASE_FEATURES.record_count)
_PRODUCT_DATE_KEY = ("product", ORDER_DATE)

# Purchase features that also apply to vendors. Price is not comparable across products.
_VENDOR_FEATURES = {
    name: name.replace("po_", "vendor_", 1)
    for name in AS_OF_PURCHASE_FEATURES
    if "price" not in name
}


def point_in_time_purchase_features(
    sales: DataFrame, purchases: DataFrame
) -> DataFrame:
    """Return each dated valid line with features from purchases delivered before its order date."""
    lines = _join_to_order_lines(
        sales, with_purchases_as_of(_select_product_dates(sales), purchases)
    )
    return lines.select("so_number", *_PRODUCT_DATE_KEY, *AS_OF_PURCHASE_FEATURES)


def point_in_time_vendor_features(sales: DataFrame, purchases: DataFrame) -> DataFrame:
    """Return each dated valid line with its product's main vendor and that vendor's features.

    Both use only purchases delivered before the order date. The features measure receipt
    performance across all of the vendor's products.
    """
    order_lines = dated(valid_lines(sales)).select("so_number", *_PRODUCT_DATE_KEY)
    lines_with_vendor = materialize(with_main_vendor(order_lines, purchases))
    vendor_dates = (
        lines_with_vendor.where("vendor IS NOT NULL")
        .select("vendor", ORDER_DATE)
        .distinct()
    )
    vendor_features = _with_deliveries_as_of(
        vendor_dates, purchases, "vendor", trim_to_null("vendor")
    )
    lines = lookup_join(lines_with_vendor, vendor_features, "vendor", ORDER_DATE)
    renamed = lines.fillna({PURCHASE_FEATURES.record_count: 0}).withColumnsRenamed(
        _VENDOR_FEATURES
    )
    return renamed.select(
        "so_number", *_PRODUCT_DATE_KEY, "vendor", *_VENDOR_FEATURES.values()
    )


def stock_at_order_time(sales: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return each dated valid line with the latest stock level recorded before its order date."""
    lines = _join_to_order_lines(
        sales, with_latest_stock(_select_product_dates(sales), inventory)
    )
    covers_order = expr("available_stock >= quantity_ordered").alias("covers_order")
    return lines.select(
        "so_number",
        *_PRODUCT_DATE_KEY,
        "stock_date",
        "available_stock",
        "stock_age_days",
        covers_order,
    )


def build_point_in_time_dataset(sources: Sources) -> DataFrame:
    """Build a training set of dated valid lines using only history from before each order date."""
    histories = {
        "delivery_date": _cumulative_purchase_features(
            sources.purchases, "product", col("product_name")
        ),
        "stock_date": _daily_stock_levels(sources.inventory),
    }
    features = as_of_join_many(
        _select_product_dates(sources.sales), histories, *_PRODUCT_DATE_KEY
    )
    lines = _join_to_order_lines(
        sources.sales, _with_stock_age(_fill_missing_purchase_count(features))
    )
    stock_cols = ("available_stock", "stock_age_days")
    return lines.select(
        "so_number",
        ORDER_DATE,
        *LINE_INPUTS,
        TARGET,
        *AS_OF_PURCHASE_FEATURES,
        *stock_cols,
    )


def measure_future_leakage(sales: DataFrame, purchases: DataFrame) -> DataFrame:
    """Measure how much future data leaks into full-history purchase features, per order month."""
    full_history = (
        purchase_row_features(purchases)
        .groupBy(col("product_name").alias("product"))
        .agg(
            count("delivery_date").alias("dated"),
            avg("po_receipt_rate").alias("rate_ever"),
        )
    )
    line_counts = (
        dated(valid_lines(sales))
        .groupBy(*_PRODUCT_DATE_KEY)
        .agg(count("*").alias("lines"))
    )
    comparison = (
        with_purchases_as_of(line_counts, purchases)
        .join(full_history, "product", "left")
        .withColumns(
            {
                "future_share": expr("try_divide(dated - po_record_count, dated)"),
                "gap": expr("abs(po_receipt_rate_avg - rate_ever)"),
            }
        )
    )
    return comparison.groupBy(month_start(ORDER_DATE).alias("order_month")).agg(
        expr("sum(lines) AS n_lines"),
        expr("sum(if(future_share > 0, lines, 0)) AS n_leaking"),
        expr(
            "sum(if(future_share > 0 AND po_record_count = 0, lines, 0)) AS n_only_future"
        ),
        expr(f"{_line_weighted_mean_sql('future_share')} AS mean_future_share"),
        expr(f"{_line_weighted_mean_sql('gap')} AS mean_receipt_rate_gap"),
    )


def with_purchases_as_of(product_dates: DataFrame, purchases: DataFrame) -> DataFrame:
    """Add purchase features from all earlier deliveries to each product and order date."""
    return _with_deliveries_as_of(
        product_dates, purchases, "product", col("product_name")
    )


def with_main_vendor(product_dates: DataFrame, purchases: DataFrame) -> DataFrame:
    """Add the ``vendor`` with the most earlier deliveries to each product and order date.

    Ties resolve to the smallest vendor name. Cumulative counts never decrease, so the top vendor is
    the one with the highest count seen so far, and no date needs the counts of all vendors. The top
    vendor changes at most once a day and usually never, so each row only searches a short array of
    changes for its product.
    """
    deliveries = PURCHASES.typed(purchases).select(
        col("product_name").alias("product"),
        trim_to_null("vendor").alias("vendor"),
        "delivery_date",
    )
    daily_counts = (
        deliveries.dropna().groupBy("product", "vendor", "delivery_date").count()
    )
    cumulative_counts = daily_counts.repartition("product").withColumn(
        "deliveries", expr(f"sum(count) {_cumulative_window_sql('product, vendor')}")
    )
    top_vendors = cumulative_counts.groupBy("product", "delivery_date").agg(
        expr(
            f"min(min(struct(-deliveries, vendor))) {_cumulative_window_sql('product')} AS leader"
        )
    )
    previous_vendor = expr(
        "lag(leader.vendor) OVER (PARTITION BY product ORDER BY delivery_date)"
    )
    vendor_changes = (
        top_vendors.select(
            "product", "delivery_date", "leader.vendor", previous_vendor.alias("former")
        )
        .where("vendor IS DISTINCT FROM former")
        .groupBy("product")
        .agg(
            expr("sort_array(collect_list(struct(delivery_date, vendor))) AS _changes")
        )
    )
    prior_changes_sql = f"filter(_changes, lead -> lead.delivery_date < {ORDER_DATE})"
    return lookup_join(
        product_dates, broadcast_if_small(vendor_changes), "product"
    ).select(
        *product_dates.columns,
        expr(f"try_element_at({prior_changes_sql}, -1).vendor AS vendor"),
    )


def with_latest_stock(product_dates: DataFrame, inventory: DataFrame) -> DataFrame:
    """Add the latest daily mean stock level recorded before each product's order date."""
    joined = as_of_join(
        product_dates,
        _daily_stock_levels(inventory),
        *_PRODUCT_DATE_KEY,
        known_from="stock_date",
    )
    return _with_stock_age(joined)


def _daily_stock_levels(inventory: DataFrame) -> DataFrame:
    return (
        INVENTORY.typed(inventory)
        .groupBy(
            col("product_name").alias("product"), col("date_added").alias("stock_date")
        )
        .agg(avg("qty_on_hand").alias("available_stock"))
        .dropna()
    )


def _with_stock_age(df: DataFrame) -> DataFrame:
    return df.withColumn("stock_age_days", datediff(ORDER_DATE, "stock_date"))


def _with_deliveries_as_of(
    key_dates: DataFrame, purchases: DataFrame, key: str, key_expr: Column
) -> DataFrame:
    """Add purchase features from each key's deliveries before the order date."""
    history = _cumulative_purchase_features(purchases, key, key_expr)
    return _fill_missing_purchase_count(
        as_of_join(key_dates, history, key, ORDER_DATE, known_from="delivery_date")
    )


def _cumulative_purchase_features(
    purchases: DataFrame, key: str, key_expr: Column
) -> DataFrame:
    """Compute cumulative purchase features per key as of the end of each delivery date."""
    sums = PURCHASE_FEATURES.sums()
    daily_totals = (
        purchase_row_features(purchases)
        .withColumn(key, key_expr)
        .where(f"{key} IS NOT NULL AND delivery_date IS NOT NULL")
        .groupBy(key, "delivery_date")
        .agg(*(expr(f"{agg_sql} AS {name}") for name, agg_sql in sums.items()))
    )
    cumulative_sums = (
        f"sum({name}) {_cumulative_window_sql(key)} AS {name}" for name in sums
    )
    return daily_totals.selectExpr(key, "delivery_date", *cumulative_sums).selectExpr(
        key, "delivery_date", *PURCHASE_FEATURES.measures_from_sums()
    )


def _fill_missing_purchase_count(df: DataFrame) -> DataFrame:
    return df.drop("delivery_date").fillna({PURCHASE_FEATURES.record_count: 0})


def _cumulative_window_sql(partition_keys: str) -> str:
    return f"OVER (PARTITION BY {partition_keys} ORDER BY delivery_date ROWS UNBOUNDED PRECEDING)"


def _select_product_dates(sales: DataFrame) -> DataFrame:
    """Return the distinct product and order date pairs of all sales rows.

    This reads only two columns and yields a superset of the pairs in the valid lines.
    """
    return (
        dated(sales).where("product IS NOT NULL").select(*_PRODUCT_DATE_KEY).distinct()
    )


def _join_to_order_lines(sales: DataFrame, features: DataFrame) -> DataFrame:
    return lookup_join(dated(valid_lines(sales)), features, *_PRODUCT_DATE_KEY)


def _line_weighted_mean_sql(column: str) -> str:
    return f"try_divide(sum({column} * lines), sum(lines) FILTER (WHERE {column} IS NOT NULL))"
