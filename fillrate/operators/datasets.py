"""Build training and inference datasets and select their feature columns."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, NumericType

from fillrate.columns import PREDICTION, TARGET
from fillrate.sources.schemas import ORDER_DATE
from fillrate.toolkit.joins import broadcast_if_small, lookup_join

LINE_INPUTS = (
    "pharmacy_name",
    "product",
    "quantity_ordered",
    "unit_price",
    "order_value",
)

# Optional sample weight of a training line.
WEIGHT = "line_weight"

# Number of order lines represented by an aggregated row of shared features.
LINE_COUNT = "_line_count"

# Columns that would leak the target.
_OUTCOME_COLUMNS = {
    TARGET,
    "quantity_invoiced",
    "clipped_rate",
    "risk_band",
    PREDICTION,
}

# Identifier and bookkeeping columns, which are not features.
_METADATA_COLUMNS = {
    "so_number",
    "row_no",
    "batch_month",
    ORDER_DATE,
    "line_position",
    "is_test",
    WEIGHT,
    LINE_COUNT,
}


class ModelInputs(NamedTuple):
    """A dataset's numeric and categorical feature columns, each in schema order."""

    numeric: list[str]
    categorical: list[str]


def build_training_dataset(
    lines: DataFrame, history: DataFrame, *extra_cols: str
) -> DataFrame:
    """Join valid lines and their target to product history, without dropping or duplicating rows."""
    return build_inference_dataset(lines, history, TARGET, *extra_cols)


def build_inference_dataset(
    lines: DataFrame, history: DataFrame, *extra_cols: str
) -> DataFrame:
    """Build the same columns as ``build_training_dataset``, without the target."""
    line_features = lines.select("so_number", *LINE_INPUTS, *extra_cols)
    return lookup_join(line_features, broadcast_if_small(history), "product")


def build_product_features(lines: DataFrame, history: DataFrame) -> DataFrame:
    """Return the line count and history of each ordered product, including null and unknown ones."""
    counts = lines.groupBy("product").count().withColumnRenamed("count", LINE_COUNT)
    return counts.join(history, "product", "left")


def feature_columns(dataset: DataFrame) -> list[str]:
    """Return the feature columns, excluding outcome and metadata columns to prevent leakage."""
    return [
        column
        for column in dataset.columns
        if column.lower() not in _OUTCOME_COLUMNS | _METADATA_COLUMNS
    ]


def model_inputs(dataset: DataFrame) -> ModelInputs:
    """Split the feature columns into numeric (including boolean) and categorical (all others)."""
    columns = feature_columns(dataset)
    dtypes = {field.name: field.dataType for field in dataset.schema}
    numeric_cols = [
        name for name in columns if isinstance(dtypes[name], NumericType | BooleanType)
    ]
    return ModelInputs(
        numeric_cols, [name for name in columns if name not in numeric_cols]
    )
