"""Column names shared across modules."""

TARGET = "fulfillment_rate"
PREDICTION = "predicted_fulfillment_rate"
BAND = "predicted_risk_band"
SHORTFALL = "estimated_shortfall_value"

# Placeholder label for unknown categories.
UNKNOWN = "UNKNOWN"

ORDER_LINE_COLUMNS = (
    "so_number",
    "product",
    "pharmacy_name",
    "quantity_ordered",
    "unit_price",
)
ROUTED_PREDICTION_COLUMNS = (
    *ORDER_LINE_COLUMNS,
    PREDICTION,
    BAND,
    SHORTFALL,
    "review_required",
    "review_reason",
)
REVIEW_QUEUE_COLUMNS = (
    *ORDER_LINE_COLUMNS,
    PREDICTION,
    BAND,
    SHORTFALL,
    "review_reason",
)

# Review queue columns left blank for the reviewer to fill in.
REVIEW_FORM_COLUMNS = (
    "human_decision",
    "adjusted_quantity",
    "reviewer",
    "review_notes",
    "review_timestamp",
    "final_outcome",
)
