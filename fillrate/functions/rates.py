"""Column expressions for fulfillment rates, risk bands and shortfall values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, nvl, when

from fillrate.functions import ColumnOrName, as_column
from fillrate.functions.parsing import nan_to_null
from fillrate.settings import RiskBands

# Risk bands in ascending order of fulfillment rate.
BAND_NAMES = ("Critical", "High", "Medium", "Low", "OK")


def clip_rate(rate: ColumnOrName) -> Column:
    """Clip the rate to [0, 1], returning null for null and NaN."""
    rate = nan_to_null(rate)
    return when(rate <= 0, 0.0).when(rate > 1, 1.0).otherwise(rate)


def risk_band(rate: ColumnOrName, bands: RiskBands = RiskBands()) -> Column:
    """Map a rate to its risk band. A missing rate is treated as the worst case, Critical."""
    rate = _fill_missing_rate(rate)
    critical, high, medium, low, ok = BAND_NAMES
    return (
        when(rate < bands.critical_lt, critical)
        .when(rate < bands.high_lt, high)
        .when(rate < bands.medium_lt, medium)
        .when(rate < bands.low_lt, low)
        .otherwise(ok)
    )


def is_critical_or_high(rate: ColumnOrName, bands: RiskBands = RiskBands()) -> Column:
    """Check whether the rate is in the Critical or High band; never null."""
    return _fill_missing_rate(rate) < bands.high_lt


def shortfall_value(
    rate: ColumnOrName, quantity: ColumnOrName, price: ColumnOrName
) -> Column:
    """Return the value of an order line's expected uninvoiced quantity."""
    return nan_to_null((1 - as_column(rate)) * as_column(quantity) * as_column(price))


def indicator(condition: Column) -> Column:
    """Return 1 if the condition is true, else 0. Nulls become 0, so averages include them."""
    return when(condition, 1).otherwise(0)


def _fill_missing_rate(rate: ColumnOrName) -> Column:
    return nvl(nan_to_null(rate), lit(0.0))
