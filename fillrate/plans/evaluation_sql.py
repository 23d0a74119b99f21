"""DuckDB SQL reference queries for evaluating logged predictions and human reviews."""

from fillrate.plans.shared_sql import (
    REPORT_MONTH,
    band,
    blank,
    count,
    passes_promotion_gate,
    metrics,
    recall,
    with_review_routing,
    share,
    build_statement,
)
from fillrate.plans.validation_sql import VALIDATE_ALL

EVALUATE_PREDICTIONS = build_statement(f"""
    SELECT model_version, count(*) AS n_pairs, {metrics("rate")}
    FROM outcome_pairs GROUP BY model_version""")

RISK_BAND_CONFUSION = build_statement(f"""
    SELECT *, n_pairs / sum(n_pairs) OVER (PARTITION BY model_version, actual_band)
        AS share_of_actual
    FROM (SELECT model_version, {band("actual")} AS actual_band, {band("rate")} AS predicted_band,
              count(*) AS n_pairs
          FROM outcome_pairs GROUP BY ALL)""")

PROMOTION_GATE = build_statement(f"""
    SELECT model_version, {passes_promotion_gate("holdout_mae", "baseline_mae")} AS beats_baseline_mae_by_10pct,
        coalesce(pairs, 0) AS n_pairs, live_mae,
        {passes_promotion_gate("live_mae", "baseline_mae")} AS holds_on_outcomes,
        NOT {blank("approved_by")} AS approved,
        beats_baseline_mae_by_10pct AND approved AS production_eligible
    FROM model_registry LEFT JOIN (
        SELECT model_version, count(*) AS pairs, avg(abs(actual - rate)) AS live_mae
        FROM outcome_pairs GROUP BY model_version) USING (model_version)""")

RELEASE_GATE_JOB = build_statement(
    f"""
    SELECT model_version, {passes_promotion_gate("holdout_mae", "baseline_mae")} AS beats_baseline_mae_by_10pct,
        critical_high_recall, review_rate, batch_month AS data_month, passed AS data_passed,
        NOT {blank("approved_by")} AS approved,
        concat_ws(', ', if(beats_baseline_mae_by_10pct, NULL, 'mae'),
            if(critical_high_recall >= 0.55, NULL, 'recall'),
            if(review_rate <= 0.25, NULL, 'queue'), if(passed, NULL, 'validation'),
            if(approved, NULL, 'approval')) AS failed_gates,
        CASE failed_gates WHEN '' THEN 'production' WHEN 'approval' THEN 'staging'
            ELSE 'development' END AS eligible_stage
    FROM model_registry
    LEFT JOIN (
        SELECT model_version, {recall("rate")} AS critical_high_recall
        FROM outcome_pairs GROUP BY model_version) USING (model_version)
    LEFT JOIN (
        SELECT model_version, {share("review_required")} AS review_rate
        FROM {with_review_routing("logged_predictions")} GROUP BY model_version) USING (model_version)
    ASOF LEFT JOIN ({VALIDATE_ALL}) ON batch_month < date_trunc('month', trained_at)::DATE"""
)

SHADOW_COMPARISON = build_statement(
    f"""
    SELECT s.model_version AS staging_version, p.model_version AS production_version,
        count(*) AS n_lines, avg(s.miss) AS staging_mae, avg(p.miss) AS production_mae,
        {share("s.band = p.band")} AS band_agreement,
        {count("p.miss - s.miss > 1e-9")} AS n_staging_closer
    FROM last_scores AS s JOIN last_scores AS p USING (so_number)
    WHERE s.deployment_stage = 'staging' AND p.deployment_stage = 'production' GROUP BY ALL""",
    last_scores=f"""
        SELECT so_number, model_version, deployment_stage, abs(actual - rate) AS miss,
            {band("rate")} AS band
        FROM logged_predictions
        JOIN valid_lines USING (so_number) JOIN model_registry USING (model_version)
        WHERE rate IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY so_number, model_version
            ORDER BY prediction_timestamp DESC, prediction_id DESC) = 1""",
)

MONTHLY_ERROR_SLICES = build_statement(f"""
    SELECT report_month, dimension, slice_value, count(*) AS n_pairs,
        avg(abs(actual - rate)) AS mae, {recall("rate")} AS critical_high_recall
    FROM (SELECT report_month, actual, rate, inv_product_category, inv_vendor, pharmacy_name
          FROM outcome_pairs LEFT JOIN stock_features ON product_name = product)
        UNPIVOT (slice_value FOR dimension IN (inv_product_category, inv_vendor, pharmacy_name))
    WHERE rate IS NOT NULL GROUP BY ALL""")

REVIEW_THRESHOLD_SWEEP = build_statement(
    " UNION ALL ".join(
        f"""
        SELECT {rate} AS rate_limit_pct, '{shortfall}' AS shortfall_limit,
            {count("flagged")} AS n_flagged, {share("flagged")} AS review_rate,
            {share("actual < 0.5", "flagged AND actual IS NOT NULL")} AS review_precision,
            {share("flagged", "actual < 0.5")} AS short_recall,
            coalesce(sum(lost) FILTER (WHERE flagged), 0) / nullif(sum(lost), 0) AS value_captured
        FROM (SELECT *, rate < {rate} / 100 OR expected >= TRY_CAST('{shortfall}' AS DOUBLE)
                  AS flagged
              FROM with_outcomes)"""
        for rate in (25, 40, 50)
        for shortfall in ("100000", "500000", "off")
    ),
    with_outcomes="""
        SELECT rate, (1 - rate) * p.quantity_ordered * p.unit_price AS expected, actual, lost
        FROM current_predictions AS p LEFT JOIN valid_lines USING (so_number)""",
)

_HAS_DECISION = "human_decision IN ('approved', 'adjusted', 'rejected')"

REVIEW_FEEDBACK_RATES = build_statement(f"""
    SELECT {REPORT_MONTH}, count(*) AS queue_volume, {count(_HAS_DECISION)} AS n_decided,
        {share("human_decision = 'approved'", _HAS_DECISION)} AS approval_rate,
        {share("human_decision != 'approved'", _HAS_DECISION)} AS override_rate,
        count(actual) AS n_with_outcome,
        {share("actual < 0.5", "actual IS NOT NULL")} AS review_precision
    FROM {with_review_routing("current_predictions")}
    LEFT JOIN latest_forms USING (so_number) LEFT JOIN valid_lines USING (so_number)
    WHERE review_required GROUP BY report_month""")

REVIEW_OUTCOMES = build_statement(f"""
    SELECT coalesce(human_decision, 'unknown') AS human_decision,
        coalesce(final_outcome, 'unknown') AS final_outcome, count(*) AS n_lines,
        {count("vendor_follow_up")} AS n_vendor_follow_up, {count("data_issue")} AS n_data_issue,
        count(actual) AS n_invoiced, avg(actual) AS mean_fulfillment_rate,
        coalesce(sum(lost), 0) AS actual_shortfall_value
    FROM latest_forms LEFT JOIN valid_lines USING (so_number) GROUP BY 1, 2""")

PREDICTION_AUDIT_TRAIL = build_statement(
    f"""
    SELECT prediction_id, p.so_number, batch_month AS data_version, model_version, model_type,
        deployment_stage, prediction_timestamp, predicted_fulfillment_rate, predicted_risk_band,
        review_required, decision_id, human_decision, reviewer, review_notes, final_outcome,
        actual AS actual_fulfillment_rate
    FROM {with_review_routing("logged_predictions")} AS p
    LEFT JOIN model_registry USING (model_version)
    LEFT JOIN valid_lines ON valid_lines.so_number = p.so_number
    LEFT JOIN latest_forms
        ON latest_forms.so_number = p.so_number AND review_timestamp >= prediction_timestamp"""
)
