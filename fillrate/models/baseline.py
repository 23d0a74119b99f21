"""The mean baseline and evaluation of models against it."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, create_map, explode, lit

from fillrate.columns import TARGET
from fillrate.errors import InvalidDataError
from fillrate.functions.metrics import GATE_COLUMN, metric_aggregates, passes_gate
from fillrate.settings import RiskBands

# Means are rounded to this many decimals so that summation order cannot change a risk band.
MEAN_DECIMALS = 12


def mean_rate(rate: Column) -> Column:
    """Return the rounded mean aggregate used by all mean-based models."""
    return F.round(avg(rate), MEAN_DECIMALS)


def compute_training_mean(train: DataFrame) -> tuple[int, float]:
    """Return the number of training lines and their mean rate. Raises if there are none."""
    line_count, mean = train.agg(F.count(TARGET), mean_rate(col(TARGET))).first()
    require_training_lines(line_count)
    return line_count, mean


def require_training_lines(count: int | None) -> None:
    """Raise ``InvalidDataError`` if the training set is empty."""
    if not count:
        raise InvalidDataError("There is no training line to learn from.")


def evaluate_mean_baseline(
    split_df: DataFrame, bands: RiskBands = RiskBands()
) -> DataFrame:
    """Return one row of metrics for predicting the training mean on every test line."""
    train_rows, mean = compute_training_mean(split_df.where("NOT is_test"))
    return split_df.where("is_test").agg(
        lit(train_rows).cast("long").alias("train_rows"),
        F.count("*").alias("test_rows"),
        lit(mean).alias("predicted_rate"),
        *metric_aggregates(TARGET, lit(mean), bands),
    )


def evaluate_models(
    scored_test: DataFrame,
    predictions: Mapping[str, Column],
    baseline_mean: float,
    bands: RiskBands = RiskBands(),
) -> DataFrame:
    """Return ``test_rows``, the five metrics and the promotion gate for each ``model_name``.

    All models are evaluated in a single pass over the same lines.
    """
    predictions_by_model = create_map(
        *(expr for name, rate in predictions.items() for expr in (lit(name), rate))
    )
    predictions_df = scored_test.select(
        TARGET, explode(predictions_by_model).alias("model_name", "rate")
    )
    metrics_df = predictions_df.groupBy("model_name").agg(
        F.count("*").alias("test_rows"),
        *metric_aggregates(TARGET, "rate", bands),
        avg(F.abs(col(TARGET) - baseline_mean)).alias("_baseline_mae"),
    )
    return metrics_df.withColumn(GATE_COLUMN, passes_gate("mae", "_baseline_mae")).drop(
        "_baseline_mae"
    )
