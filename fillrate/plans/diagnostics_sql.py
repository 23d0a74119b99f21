"""DuckDB SQL reference queries for the exact diagnostics."""

from fillrate.plans.shared_sql import (
    NUMERIC_INPUTS,
    with_product_mean_rate,
    build_statement,
)

_TEST_ERRORS = f"""
    SELECT so_number, product, pharmacy_name, actual AS fulfillment_rate,
        rate AS predicted_fulfillment_rate, round(abs(actual - rate), 12) AS absolute_error,
        used_global_mean
    FROM {with_product_mean_rate("file_order_split")} WHERE is_test"""

HOLDOUT_ERRORS = build_statement(_TEST_ERRORS)

TOP_ERROR_SLICES = build_statement(
    """
    SELECT dimension, row_number() OVER (PARTITION BY dimension
            ORDER BY round(avg(absolute_error), 9) DESC, slice_value)::INTEGER AS rank_no,
        slice_value, count(*) AS n_lines, avg(absolute_error) AS mean_absolute_error,
        avg(fulfillment_rate) AS actual_fulfillment_rate,
        avg(predicted_fulfillment_rate) AS predicted_fulfillment_rate
    FROM (FROM test_errors LEFT JOIN stock_features ON product_name = product)
        UNPIVOT (slice_value FOR dimension
            IN (product, pharmacy_name, inv_product_category, inv_vendor))
    GROUP BY dimension, slice_value HAVING count(*) >= 2 QUALIFY rank_no <= 10""",
    test_errors=_TEST_ERRORS,
)

WORST_FULFILLMENT_SLICES = build_statement("""
    SELECT dimension, row_number() OVER (PARTITION BY dimension
            ORDER BY round(avg(actual), 9), slice_value)::INTEGER AS rank_no,
        slice_value, count(*) AS n_lines, avg(actual) AS mean_fulfillment_rate
    FROM valid_lines UNPIVOT (slice_value FOR dimension IN (product, pharmacy_name))
    GROUP BY dimension, slice_value HAVING count(*) >= 5 QUALIFY rank_no <= 10""")

TARGET_DISTRIBUTION = build_statement("""
    SELECT count(*) AS n_lines, avg(actual) AS mean_rate, stddev_samp(actual) AS std_rate,
        min(actual) AS min_rate, quantile_cont(actual, 0.25) AS p25,
        quantile_cont(actual, 0.5) AS p50, quantile_cont(actual, 0.75) AS p75,
        max(actual) AS max_rate
    FROM valid_lines""")

FEATURE_CORRELATIONS = build_statement(
    """
    SELECT row_number() OVER (ORDER BY abs(correlation) DESC, feature)::INTEGER AS rank_no, *
    FROM correlations QUALIFY rank_no <= 15""",
    correlations=" UNION ALL ".join(
        f"""SELECT '{name}' AS feature, round(corr({name}, fulfillment_rate), 9) AS correlation,
            count(*) AS n_lines
        FROM training_rows WHERE {name} IS NOT NULL
        HAVING count(DISTINCT {name}) > 1 AND count(DISTINCT fulfillment_rate) > 1"""
        for name in NUMERIC_INPUTS
    ),
)
