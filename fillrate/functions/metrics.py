"""Evaluation metrics as aggregate expressions, so any set of them is computed in one pass."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    count_if,
    lit,
    nvl,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from fillrate.columns import PREDICTION, TARGET
from fillrate.functions import ColumnOrName, as_column
from fillrate.functions.parsing import nan_to_null
from fillrate.functions.rates import clip_rate, is_critical_or_high, risk_band
from fillrate.settings import RiskBands

METRIC_NAMES = ("mae", "rmse", "r2", "risk_band_accuracy", "critical_high_recall")

# Promotion gate: a model's MAE must not exceed this fraction of the mean baseline's MAE.
GATE_COLUMN = "beats_baseline_mae_by_10pct"
GATE_MAX_MAE_RATIO = 0.9


def share(condition: Column, among: Column) -> Column:
    """Return the fraction of ``among`` rows that match ``condition``; null if there are none."""
    return try_divide(count_if(among & condition), count_if(among))


def absolute_error(
    actual: ColumnOrName = TARGET, predicted: ColumnOrName = PREDICTION
) -> Column:
    """Return the per-row absolute error between the actual rate and the clipped prediction."""
    return F.abs(as_column(actual) - clip_rate(predicted))


def mae(actual: ColumnOrName = TARGET, predicted: ColumnOrName = PREDICTION) -> Column:
    """Return the mean absolute error over the rows that have a prediction."""
    return avg(absolute_error(actual, predicted))


def critical_high_recall(
    actual: ColumnOrName = TARGET,
    predicted: ColumnOrName = PREDICTION,
    bands: RiskBands = RiskBands(),
) -> Column:
    """Return recall with Critical or High as the positive class; 0 if there are no positives."""
    recall = share(
        is_critical_or_high(predicted, bands), among=is_critical_or_high(actual, bands)
    )
    return nvl(recall, lit(0.0))


def metric_aggregates(
    actual: ColumnOrName = TARGET,
    predicted: ColumnOrName = PREDICTION,
    bands: RiskBands = RiskBands(),
    prefix: str = "",
) -> list[Column]:
    """Return the aggregates in ``METRIC_NAMES``. ``r2`` is 0 when all actual rates are equal."""
    error = absolute_error(actual, predicted)
    squared_error = error * error
    unexplained_ratio = try_divide(
        F.sum(squared_error), var_pop(actual) * count(actual)
    )
    same_band = risk_band(actual, bands) == risk_band(predicted, bands)
    aggregates = (
        avg(error),
        sqrt(avg(squared_error)),
        when(F.min(actual) == F.max(actual), 0.0).otherwise(
            F.round(1 - unexplained_ratio, 6)
        ),
        avg(same_band.cast("double")),
        critical_high_recall(actual, predicted, bands),
    )
    return [
        aggregate.alias(prefix + name)
        for name, aggregate in zip(METRIC_NAMES, aggregates)
    ]


def passes_gate(error: ColumnOrName, baseline_error: ColumnOrName) -> Column:
    """Check whether the error is at least 10% below a positive baseline error; never null."""
    baseline = nan_to_null(baseline_error)
    return nvl(
        (baseline > 0) & (nan_to_null(error) <= baseline * GATE_MAX_MAE_RATIO),
        lit(False),
    )
