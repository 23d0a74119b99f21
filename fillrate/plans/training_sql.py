"""DuckDB SQL for the train/test splits, preprocessing and mean-based models."""

from fillrate.plans.shared_sql import (
    CATEGORICAL_INPUTS,
    NUMERIC_INPUTS,
    with_product_mean_rate,
    count,
    passes_promotion_gate,
    metrics,
    recall,
    build_statement,
)

HOLDOUT_SPLIT = build_statement(
    "SELECT so_number, actual AS fulfillment_rate, is_test FROM seeded_split"
)

ORDERED_SPLIT = build_statement(
    "SELECT row_no, so_number, line_position, is_test FROM file_order_split"
)

_IMPUTED_COLUMNS = ", ".join(
    [f"""coalesce({name}::DOUBLE, (
            SELECT median(known.{name}::DOUBLE) FROM split_rows AS known WHERE NOT known.is_test
        )) AS {name}""" for name in NUMERIC_INPUTS]
    + [f"coalesce({name}, 'UNKNOWN') AS {name}" for name in CATEGORICAL_INPUTS]
)

_ENCODING_CTES = {
    "split_rows": """
        SELECT so_number, is_test, training_rows.* EXCLUDE (so_number, fulfillment_rate)
        FROM training_rows JOIN seeded_split USING (so_number)""",
    "imputed_rows": f"SELECT * REPLACE ({_IMPUTED_COLUMNS}) FROM split_rows",
    "line_categories": " UNION ALL ".join(
        f"""SELECT so_number, is_test, {index} AS place, '{name}' AS feature, {name} AS category
        FROM imputed_rows"""
        for index, name in enumerate(CATEGORICAL_INPUTS)
    ),
    "vocabulary": """
        SELECT feature, category, row_number() OVER (ORDER BY place, category) - 1 AS slot,
            count(*) AS train_rows
        FROM line_categories WHERE NOT is_test GROUP BY place, feature, category""",
}

IMPUTE_FEATURES = build_statement("SELECT * FROM imputed_rows", **_ENCODING_CTES)

CATEGORY_VOCABULARY = build_statement("SELECT * FROM vocabulary", **_ENCODING_CTES)

PREPROCESS_VECTORS = build_statement(
    f"""
    SELECT so_number, is_test, len(numeric_values) + (SELECT count(*) FROM vocabulary) AS width,
        numeric_values, [slot + len(numeric_values) FOR slot IN coalesce(slots, [])] AS hot_slots
    FROM (
        SELECT so_number, is_test,
            [x FOR x IN [{", ".join(NUMERIC_INPUTS)}] IF x IS NOT NULL] AS numeric_values
        FROM imputed_rows)
    LEFT JOIN (
        SELECT so_number, list(slot ORDER BY slot) AS slots
        FROM line_categories JOIN vocabulary USING (feature, category) GROUP BY so_number
    ) USING (so_number)""",
    **_ENCODING_CTES,
)

MEAN_BASELINE = build_statement(
    f"""
    SELECT (SELECT train_rows FROM fitted) AS train_rows, count(*) AS test_rows,
        (SELECT rate FROM fitted) AS predicted_rate, {metrics("rate")}
    FROM (SELECT actual, (SELECT rate FROM fitted) AS rate FROM seeded_split WHERE is_test)""",
    fitted="""
        SELECT count(*) AS train_rows, round(avg(actual), 12) AS rate
        FROM seeded_split WHERE NOT is_test""",
)

PRODUCT_MEAN_MODEL = build_statement("SELECT * FROM product_means")

PRODUCT_MEAN_TRAIN_JOB = build_statement(f"""
    SELECT (SELECT count(*) FROM judged_sales) AS sales_rows,
        (SELECT count(violation) FROM judged_sales) AS rejected_rows,
        (SELECT {count("NOT is_test")} FROM file_order_split) AS train_rows,
        * EXCLUDE (baseline_r2, candidate_r2),
        {passes_promotion_gate("candidate_mae", "baseline_mae")} AS beats_baseline_mae_by_10pct
    FROM (
        SELECT count(*) AS test_rows, {metrics("mean", "baseline_")},
            {metrics("rate", "candidate_")}
        FROM (SELECT *, (SELECT max(global_mean) FROM product_means) AS mean
              FROM {with_product_mean_rate("file_order_split")} WHERE is_test))""")

# Train one product-mean model per month on an expanding window, and score every line with each.
_BACKTEST_CTES = {
    "months": """
        SELECT batch_month, row_number() OVER (ORDER BY batch_month) AS month_no
        FROM valid_lines GROUP BY batch_month""",
    "trained_overall": """
        SELECT month_no AS model_no, months.batch_month AS trained_through, count(*) AS train_rows,
            round(avg(actual), 12) AS global_mean
        FROM months JOIN valid_lines ON valid_lines.batch_month <= months.batch_month
        GROUP BY ALL""",
    "trained_by_product": """
        SELECT month_no AS model_no, product, round(avg(actual), 12) AS product_mean
        FROM months JOIN valid_lines ON valid_lines.batch_month <= months.batch_month
        GROUP BY ALL""",
    "replayed": """
        SELECT *, coalesce(product_mean, global_mean) AS rate
        FROM (SELECT batch_month, month_no, product, actual,
                  unnest((SELECT list(month_no) FROM months)) AS model_no
              FROM valid_lines JOIN months USING (batch_month))
        JOIN trained_overall USING (model_no)
        LEFT JOIN trained_by_product USING (model_no, product)""",
    "verdicts": """
        SELECT *, mae > 1.15::DOUBLE * training_mae + 1e-9 AS retrain
        FROM (SELECT model_no, month_no, batch_month, trained_through, count(*) AS n_lines,
                  avg(abs(actual - rate)) AS mae
              FROM replayed GROUP BY ALL)
        JOIN (SELECT model_no, avg(abs(actual - rate)) AS training_mae
              FROM replayed WHERE month_no <= model_no GROUP BY model_no) USING (model_no)""",
    "in_service": """
        SELECT 2::BIGINT AS month_no, 1::BIGINT AS model_no
        UNION ALL
        SELECT month_no + 1, CASE WHEN retrain THEN month_no ELSE model_no END
        FROM in_service JOIN verdicts USING (month_no, model_no)""",
}

MONTHLY_RETRAIN_BACKTEST = build_statement(
    f"""
    SELECT batch_month, train_rows, count(*) AS test_rows,
        {count("product_mean IS NULL")} AS unseen_rows,
        avg(abs(actual - global_mean)) AS baseline_mae, avg(abs(actual - rate)) AS candidate_mae,
        {recall("rate")} AS critical_high_recall,
        {passes_promotion_gate("candidate_mae", "baseline_mae")} AS beats_baseline_mae_by_10pct
    FROM replayed WHERE model_no = month_no - 1 GROUP BY batch_month, train_rows""",
    **_BACKTEST_CTES,
)

TRIGGERED_RETRAIN_BACKTEST = build_statement(
    """
    SELECT batch_month, trained_through, training_mae, n_lines, mae, retrain
    FROM in_service JOIN verdicts USING (month_no, model_no)""",
    **_BACKTEST_CTES,
)
