"""Single-pass data profiling with sketches, for when exact statistics are too expensive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline_outer,
)

from fillrate.operators.coverage import clean_keys
from fillrate.operators.diagnostics import QUARTILES
from fillrate.sources.tables import Sources
from fillrate.toolkit.joins import union_by_name
from fillrate.toolkit.scratch import create_small_dataframe

# KLL quantile sketch size that keeps the rank error below about 0.04%.
QUANTILE_SKETCH_SIZE = 8192

# Per-partition sketches are first merged into this many groups so no single task receives them all.
_MERGE_GROUPS = 512

# 2**14 HyperLogLog registers give a standard error of 0.8% in a sketch of at most 16 KB.
DISTINCT_SKETCH_BITS = 14


def approx_quartiles(dataset: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute exact counts, min and max, and approximate quartiles for each column.

    Returns one row per column even if the dataset is empty.
    """
    numeric_values = dataset.selectExpr(
        f"spark_partition_id() % {_MERGE_GROUPS} AS _group",
        *(f"nanvl(double({name}), NULL) AS {name}" for name in columns),
    )
    summaries = (expr(f"""struct(
                '{name}' AS feature, count({name}) AS known, count(*) AS total, min({name}) AS low,
                max({name}) AS high, kll_sketch_agg_double({name}, {QUANTILE_SKETCH_SIZE}) AS sketch
            )""") for name in columns)
    merged_sketch = f"kll_merge_agg_double(sketch, {QUANTILE_SKETCH_SIZE})"
    quartiles = (
        expr(
            f"if(sum(known) > 0, kll_sketch_get_quantile_double({merged_sketch}, {q}D), NULL) AS {name}"
        )
        for name, q in QUARTILES.items()
    )
    partial_summaries = numeric_values.groupBy("_group").agg(
        array(*summaries).alias("summaries")
    )
    zero_counts = [{"feature": name, "known": 0, "total": 0} for name in columns]
    defaults = create_small_dataframe(
        dataset.sparkSession, zero_counts, "feature STRING, known BIGINT, total BIGINT"
    )
    return (
        union_by_name([partial_summaries.select(inline_outer("summaries")), defaults])
        .groupBy("feature")
        .agg(
            expr("sum(known) AS n_values"),
            expr("sum(total - known) AS n_missing"),
            expr("min(low) AS min_value"),
            *quartiles,
            expr("max(high) AS max_value"),
        )
    )


def approx_key_counts(sources: Sources) -> DataFrame:
    """Estimate the distinct count of trimmed keys in each name column, per batch and overall.

    The overall estimate merges the per-batch sketches, so each key is hashed only once.
    """
    keys = union_by_name(
        clean_keys(df, {f"{schema.name}.{column}": column for column in schema.names})
        for df, schema in sources.with_schemas()
    )
    monthly_sketches = keys.groupBy("key_set", "batch_month").agg(
        count("*").alias("n_rows"),
        hll_sketch_agg("key", DISTINCT_SKETCH_BITS).alias("sketch"),
    )
    periods = expr("explode(array(left(string(batch_month), 7), 'all'))")
    return (
        monthly_sketches.withColumn("period", periods)
        .groupBy(col("key_set").alias("key_column"), "period")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_distinct"),
        )
    )
