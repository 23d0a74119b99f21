"""Aggregate inventory and purchase history into per-product features.

Duplicate and invalid rows are included, and product names are matched without normalisation.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    datediff,
    expr,
    isnotnull,
    lead,
    lit,
    mode,
    nvl,
    posexplode,
    struct,
    try_divide,
    when,
)

from fillrate.columns import UNKNOWN
from fillrate.functions.rates import indicator
from fillrate.functions.text import trim_to_null
from fillrate.sources.schemas import INVENTORY, PURCHASES

PRODUCT = "product_name"


def inventory_row_features(inventory: DataFrame) -> DataFrame:
    """Cast inventory rows and add margin, total depot stock and a zero-stock flag."""
    return INVENTORY.typed(inventory).withColumns(
        {
            "margin": expr("sales_price - cost"),
            "margin_pct": expr("try_divide(sales_price - cost, sales_price)"),
            "total_location_stock": expr("lagos + ibadan"),
            "zero_stock_flag": indicator(expr("qty_on_hand <= 0")),
        }
    )


def purchase_row_features(purchases: DataFrame) -> DataFrame:
    """Cast purchase orders and add receipt rate, lead time and a short-receipt flag."""
    return PURCHASES.typed(purchases).withColumns(
        {
            "po_receipt_rate": try_divide("qty_received", "qty_ordered"),
            "po_lead_time_days": datediff("delivery_date", "order_date"),
            "po_short_receipt_flag": indicator(expr("qty_received < qty_ordered")),
        }
    )


@dataclass(frozen=True)
class FeatureSet:
    """Feature definitions for one source: means, a record count and most frequent labels.

    ``means`` and ``labels`` map each feature name to its column in ``row_features``. Features can
    be computed in a single batch or incrementally from additive partial aggregates (totals).
    Totals also track the maximum of ``progress`` as a per-product high-water mark.
    """

    row_features: Callable[[DataFrame], DataFrame]
    means: Mapping[str, str]
    record_count: str
    labels: Mapping[str, str]
    progress: str

    @property
    def columns(self) -> list[str]:
        """The feature names in output column order."""
        return [*self.means, self.record_count, *self.labels]

    def summarise(self, source: DataFrame) -> DataFrame:
        """Return one feature row per product. Labels are only computed if the caller uses any."""
        rows = self._product_rows(source)
        measures = rows.groupBy(PRODUCT).agg(*self.measures())
        return self._with_labels(measures, rows, [PRODUCT], weight=lit(1))

    def running(self, source: DataFrame) -> DataFrame:
        """Compute the features and high-water mark in one aggregation, for stateful streaming.

        The state for each product holds its sums and one count per distinct label value seen.
        """
        modes = (
            nvl(mode(name, True), lit(UNKNOWN)).alias(name) for name in self.labels
        )
        max_progress = F.max(self.progress).alias(f"last_{self.progress}")
        return (
            self._product_rows(source)
            .groupBy(PRODUCT)
            .agg(*self.measures(), *modes, max_progress)
        )

    def measures(self) -> list[Column]:
        """Return aggregate expressions for the means and record count over ``row_features``."""
        means = [
            expr(f"avg({column}) AS {name}") for name, column in self.means.items()
        ]
        return [*means, expr(f"count(*) AS {self.record_count}")]

    def sums(self) -> dict[str, str]:
        """Return SQL for the partial sums and counts over ``row_features``, keyed by name."""
        partial_aggs = {
            f"{name}_{agg_func}": f"{agg_func}({column})"
            for name, column in self.means.items()
            for agg_func in ("sum", "count")
        }
        return partial_aggs | {self.record_count: "count(*)"}

    def measures_from_sums(self) -> list[str]:
        """Return SQL projections that derive the means and record count from ``sums``."""
        means = [
            f"try_divide({name}_sum, {name}_count) AS {name}" for name in self.means
        ]
        return [*means, self.record_count]

    def totals(self, source: DataFrame, *group_cols: str) -> DataFrame:
        """Compute partial aggregates grouped by ``group_cols``, product and labels."""
        sums = (expr(f"{agg_sql} AS {name}") for name, agg_sql in self.sums().items())
        grouped = self._product_rows(source).groupBy(*group_cols, PRODUCT, *self.labels)
        return grouped.agg(*sums, F.max(self.progress).alias(f"last_{self.progress}"))

    def add_totals(self, totals: DataFrame) -> DataFrame:
        """Merge partial aggregates computed from disjoint sets of rows."""
        return totals.groupBy(PRODUCT, *self.labels).agg(*self._added())

    def from_totals(self, totals: DataFrame, *group_cols: str) -> DataFrame:
        """Derive the ``summarise`` features and the high-water mark from partial aggregates."""
        keys = [*group_cols, PRODUCT]
        progress_col = f"last_{self.progress}"
        merged = totals.groupBy(keys).agg(*self._added())
        measures = merged.selectExpr(*keys, *self.measures_from_sums(), progress_col)
        features = self._with_labels(
            measures, totals, keys, weight=col(self.record_count)
        )
        return features.select(*keys, *self.columns, progress_col)

    def after_each(self, totals: DataFrame, period: str) -> DataFrame:
        """Compute each product's cumulative features for every ``period`` in which it has totals.

        Cumulative counts never decrease, so the mode is the label with the highest count seen so
        far. All windows share one shuffle, and each product's window partition holds one row per
        period and label combination.
        """

        def cumulative_window(*keys: str) -> WindowSpec:
            window = Window.partitionBy(PRODUCT, *keys).orderBy(period)
            return window.rowsBetween(Window.unboundedPreceding, 0)

        def label_sort_key(label: str) -> Column:
            label_count = F.sum(self.record_count).over(cumulative_window(label))
            return when(
                isnotnull(label), struct(-label_count, col(label).alias("text"))
            )

        next_period = lead(period).over(Window.partitionBy(PRODUCT).orderBy(period))
        with_sort_keys = totals.repartition(PRODUCT).withColumns(
            {n: label_sort_key(n) for n in self.labels}
        )
        cumulative = with_sort_keys.select(
            PRODUCT,
            period,
            *(
                F.sum(name).over(cumulative_window()).alias(name)
                for name in self.sums()
            ),
            *(
                F.min(name).over(cumulative_window()).alias(name)
                for name in self.labels
            ),
            next_period.alias("_following"),
        )
        modes = (f"nvl({name}.text, '{UNKNOWN}') AS {name}" for name in self.labels)
        period_end_rows = cumulative.where(f"_following IS DISTINCT FROM {period}")
        return period_end_rows.selectExpr(
            PRODUCT, period, *self.measures_from_sums(), *modes
        )

    def _product_rows(self, source: DataFrame) -> DataFrame:
        labels = {name: trim_to_null(column) for name, column in self.labels.items()}
        return (
            self.row_features(source)
            .where(f"{PRODUCT} IS NOT NULL")
            .withColumns(labels)
        )

    def _added(self) -> list[Column]:
        sums = [expr(f"sum({name}) AS {name}") for name in self.sums()]
        return [*sums, expr(f"max(last_{self.progress}) AS last_{self.progress}")]

    def _with_labels(
        self, measures: DataFrame, rows: DataFrame, keys: list[str], weight: Column
    ) -> DataFrame:
        modes = most_frequent_by_key(rows, keys, list(self.labels), weight)
        return measures.join(modes, keys, "left").fillna(
            UNKNOWN, subset=list(self.labels)
        )


def most_frequent_by_key(
    df: DataFrame, keys: Sequence[str], columns: list[str], weight: Column
) -> DataFrame:
    """Return the weighted mode of each string column per key, ignoring nulls.

    Ties resolve to the smallest value. Spark's ``mode`` holds all distinct values of a group in
    memory, so values are counted first to spread a high-cardinality hot key across the cluster.
    """
    value_counts = (
        df.select(
            *keys,
            weight.alias("_weight"),
            posexplode(array(columns)).alias("_at", "_text"),
        )
        .where("_text IS NOT NULL")
        .groupBy(*keys, "_at", "_text")
        .agg(F.sum("_weight").alias("_votes"))
    )
    modes = (
        expr(
            f"min_by(_text, struct(-_votes, _text)) FILTER (WHERE _at = {index}) AS {column}"
        )
        for index, column in enumerate(columns)
    )
    return value_counts.groupBy(*keys).agg(*modes)


INVENTORY_FEATURES = FeatureSet(
    row_features=inventory_row_features,
    means={
        "inv_sales_price_avg": "sales_price",
        "inv_cost_avg": "cost",
        "inv_qty_on_hand_avg": "qty_on_hand",
        "inv_lagos_avg": "lagos",
        "inv_ibadan_avg": "ibadan",
        "inv_margin_avg": "margin",
        "inv_margin_pct_avg": "margin_pct",
        "inv_total_location_stock_avg": "total_location_stock",
        "inv_zero_stock_rate": "zero_stock_flag",
    },
    record_count="inv_record_count",
    labels={
        "inv_product_category": "product_category",
        "inv_vendor": "vendors",
        "inv_class": "class",
        "inv_responsible": "responsible",
    },
    progress="batch_month",
)

PURCHASE_FEATURES = FeatureSet(
    row_features=purchase_row_features,
    means={
        "po_ordered_qty_avg": "qty_ordered",
        "po_unit_price_avg": "unit_price",
        "po_receipt_rate_avg": "po_receipt_rate",
        "po_lead_time_days_avg": "po_lead_time_days",
        "po_short_receipt_rate": "po_short_receipt_flag",
    },
    record_count="po_record_count",
    labels={"po_primary_vendor": "vendor"},
    progress="row_no",
)


def vendor_features(purchases: DataFrame) -> DataFrame:
    """Compute receipt performance and the distinct product count per vendor."""
    rows = purchase_row_features(purchases).where("vendor IS NOT NULL")
    product_count = count_distinct("_product").alias("n_products")
    grouped = rows.withColumn("_product", trim_to_null(PRODUCT)).groupBy("vendor")
    return grouped.agg(*PURCHASE_FEATURES.measures(), product_count)


def stock_history(inventory: DataFrame) -> DataFrame:
    """Return the inventory features keyed by ``product``, the join key of order lines."""
    return INVENTORY_FEATURES.summarise(inventory).withColumnRenamed(PRODUCT, "product")


def purchase_history(purchases: DataFrame) -> DataFrame:
    """Return the purchase features keyed by ``product``, the join key of order lines."""
    return PURCHASE_FEATURES.summarise(purchases).withColumnRenamed(PRODUCT, "product")


def product_history(inventory: DataFrame, purchases: DataFrame) -> DataFrame:
    """Combine both feature sets into one row per ``product`` so order lines need only one join.

    If a product is missing from a source, all of that source's features are null, including the
    record count and labels.
    """
    return stock_history(inventory).join(purchase_history(purchases), "product", "full")
