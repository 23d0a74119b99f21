"""Drift metrics comparing each delivery with a base period pooled from the earliest deliveries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    isnull,
    least,
    lit,
    ln,
    nvl,
    when,
    zeroifnull,
)

from fillrate.columns import UNKNOWN
from fillrate.operators.features import purchase_row_features
from fillrate.operators.lines import get_first_row_per_key
from fillrate.settings import MonitoringSettings
from fillrate.sources.schemas import PURCHASES
from fillrate.toolkit.joins import lookup_join
from fillrate.toolkit.quantiles import find_values_at_ranks
from fillrate.toolkit.scratch import materialize

# Replaces zero shares in the population stability index (PSI) to keep the logarithm defined.
PSI_EPSILON = 0.000001

NUMERIC_FEATURES = ("quantity_ordered", "unit_price")
_DECILES = range(1, 10)


def mix_drift(
    lines: DataFrame,
    stock_history: DataFrame,
    base_deliveries: int = MonitoringSettings.base_deliveries,
) -> DataFrame:
    """Compute product mix and category mix drift for each delivery after the base period."""
    line_counts = materialize(
        lines.groupBy("batch_month", "product").agg(count("*").alias("n"))
    )
    categories = stock_history.selectExpr("product", "inv_product_category AS category")
    observations = (
        _pool_base_period(line_counts, base_deliveries)
        .join(categories, "product", "left")
        .fillna({"category": UNKNOWN})
        .unpivot(["batch_month", "n"], ["product", "category"], "series", "value")
    )
    return distribution_shift(observations, col("value")).selectExpr(
        "batch_month",
        "series AS dimension",
        "n AS n_lines",
        "n_new_values",
        "total_variation",
        "psi",
    )


def numeric_drift(
    lines: DataFrame,
    base_deliveries: int = MonitoringSettings.base_deliveries,
    features: Sequence[str] = NUMERIC_FEATURES,
) -> DataFrame:
    """Compute numeric feature drift per later delivery, binned by exact base-period deciles.

    ``lines`` is scanned several times, so it should be materialized.
    """
    feature_df = lines.select("batch_month", *features)
    pooled_df = _pool_base_period(feature_df, base_deliveries).withColumn("n", lit(1))
    deciles = find_values_at_ranks(
        pooled_df.where("batch_month IS NULL"), features, _decile_ranks
    )
    bin_exprs = [
        when(col("series") == feature, _bin_index(edges, "<"))
        for feature, (_, edges) in deciles.items()
    ]
    observations = pooled_df.unpivot(
        ["batch_month", "n"], list(features), "series", "value"
    )
    drift_df = distribution_shift(
        observations, coalesce(*bin_exprs, lit(0)), measure=col("value")
    )
    return drift_df.selectExpr(
        "batch_month",
        "series AS feature",
        "n AS n_lines",
        "mean AS mean_value",
        "base_mean AS reference_mean",
        "psi",
    )


def vendor_receipt_drift(
    purchases: DataFrame, base_deliveries: int = MonitoringSettings.base_deliveries
) -> DataFrame:
    """Compute drift in monthly vendor receipt rates, counting each vendor once per delivery."""
    valid_df = get_first_row_per_key(purchase_row_features(purchases), PURCHASES).where(
        "is_valid"
    )
    avg_rate = F.round(avg("po_receipt_rate"), 9).alias("value")
    vendor_rates = (
        valid_df.groupBy("batch_month", "vendor")
        .agg(avg_rate)
        .selectExpr("'receipt_rate' AS series", "batch_month", "value", "1 AS n")
    )
    observations = _pool_base_period(materialize(vendor_rates), base_deliveries)
    rate_bin = _bin_index([k / 10 for k in _DECILES], "<=")
    return distribution_shift(observations, rate_bin, measure=col("value")).selectExpr(
        "batch_month",
        "n AS n_vendors",
        "mean AS mean_receipt_rate",
        "base_mean AS reference_mean",
        "psi",
    )


def distribution_shift(
    observations: DataFrame, bin_expr: Column, measure: Column | None = None
) -> DataFrame:
    """Compare each month's binned distribution with the base period's, per series.

    ``observations`` must have ``series``, a weight ``n`` and a ``batch_month`` that is null for the
    base period. The result contains each month's ``n``, ``n_new_values``, ``total_variation`` and
    ``psi``, plus the ``mean`` and ``base_mean`` of ``measure``.

    No rows are generated for bins missing from a month, as that would cross join every product with
    every month. Their contribution is derived instead: the total if all base bins were missing,
    minus the part of that total belonging to the bins that are present.
    """
    group_keys = ["series", "batch_month"]
    weighted_value = col("n") * (lit(0.0) if measure is None else measure)
    bin_counts = observations.groupBy(*group_keys, bin_expr.alias("bin")).agg(
        F.sum("n").alias("in_bin")
    )
    mean = (F.sum(weighted_value) / F.sum("n")).alias("mean")
    # Safe to broadcast: one row per series and month, regardless of input size.
    group_stats = broadcast(
        observations.groupBy(group_keys).agg(F.sum("n").alias("n"), mean)
    )
    shares = lookup_join(
        bin_counts, group_stats, *group_keys, match_nulls=True
    ).selectExpr("*", "in_bin / n AS share")

    share = col("share")
    base_share = col("base_share")
    epsilon = lit(PSI_EPSILON)
    totals = (
        shares.withColumn(
            "base_share", _base_period_value("share", per=["series", "bin"])
        )
        .groupBy(*group_keys, "n", "mean")
        .agg(
            count_if(base_share.isNull()).alias("n_new_values"),
            F.sum(least(share, zeroifnull(base_share))).alias("overlap"),
            F.sum(_psi_term(share, nvl(base_share, epsilon))).alias("psi_of_present"),
            F.sum(zeroifnull(_psi_term(epsilon, base_share))).alias("psi_if_gone"),
        )
    )
    missing_bins_psi = _base_period_value("psi_if_gone", per=["series"]) - col(
        "psi_if_gone"
    )
    return totals.select(
        *group_keys,
        "n",
        "n_new_values",
        expr("greatest(1 - overlap, 0) AS total_variation"),
        (col("psi_of_present") + greatest(missing_bins_psi, lit(0.0))).alias("psi"),
        "mean",
        _base_period_value("mean", per=["series"]).alias("base_mean"),
    ).where("batch_month IS NOT NULL")


def _pool_base_period(df: DataFrame, base_deliveries: int) -> DataFrame:
    """Set ``batch_month`` to null for the earliest ``base_deliveries`` deliveries."""
    base_months = (
        df.select("batch_month").distinct().orderBy("batch_month").take(base_deliveries)
    )
    last_base_month = base_months[-1].batch_month if base_months else None
    month = col("batch_month")
    return df.withColumn(
        "batch_month", when(month > lit(last_base_month).cast("date"), month)
    )


def _decile_ranks(size: int) -> list[int]:
    return [(k * size + 9) // 10 for k in _DECILES]


def _base_period_value(column: str, per: list[str]) -> Column:
    """Return a column's base-period value. Each window partition holds one row per month."""
    return F.max(when(isnull("batch_month"), col(column))).over(Window.partitionBy(per))


def _psi_term(actual: Column, expected: Column) -> Column:
    return (actual - expected) * ln(actual / expected)


def _bin_index(edges: Sequence[float], comparison: str) -> Column:
    return expr(
        " + ".join(f"int(double('{edge!r}') {comparison} value)" for edge in edges)
    )
