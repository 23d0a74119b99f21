"""Views of the prediction log, which can contain duplicates and multiple predictions per line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc

from fillrate.columns import PREDICTION, TARGET
from fillrate.functions.parsing import month_start, nan_to_null
from fillrate.functions.rates import clip_rate
from fillrate.toolkit.joins import lookup_join
from fillrate.toolkit.ranking import first_per_key


def with_predicted_rate(log: DataFrame) -> DataFrame:
    """Replace ``raw_score`` with the clipped predicted rate and convert NaN values to null."""
    return log.withColumns(
        {
            "quantity_ordered": nan_to_null("quantity_ordered"),
            "unit_price": nan_to_null("unit_price"),
            PREDICTION: clip_rate("raw_score"),
        }
    ).drop("raw_score")


def deduplicate_predictions(log: DataFrame) -> DataFrame:
    """Deduplicate redelivered log rows by ``prediction_id``."""
    return with_predicted_rate(log).dropDuplicates(["prediction_id"])


def get_latest_predictions(log: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the latest prediction per order line and any ``extra_keys`` columns."""
    newest_first = [desc("prediction_timestamp"), desc("prediction_id")]
    return first_per_key(
        with_predicted_rate(log).where("so_number IS NOT NULL"),
        ["so_number", *extra_keys],
        newest_first,
    )


def filter_scored_by_stage(
    log: DataFrame, registry: DataFrame, stage: str
) -> DataFrame:
    """Return the log rows that have a score from a model in the given deployment stage."""
    versions = registry.where(col("deployment_stage") == stage).select("model_version")
    scored = log.where(nan_to_null("raw_score").isNotNull())
    return lookup_join(scored, versions, "model_version", how="left_semi")


def outcome_pairs(log: DataFrame, lines: DataFrame) -> DataFrame:
    """Deduplicate the prediction log and join each prediction to its valid order line."""
    return with_outcomes(deduplicate_predictions(log), lines)


def with_outcomes(deduplicated_log: DataFrame, lines: DataFrame) -> DataFrame:
    """Inner join deduplicated predictions to valid lines, adding target, product and pharmacy."""
    predictions = deduplicated_log.select(
        "prediction_id", "so_number", "model_version", report_month(), PREDICTION
    )
    actuals = lines.select("so_number", "product", "pharmacy_name", TARGET)
    return lookup_join(predictions, actuals, "so_number", how="inner")


def report_month() -> Column:
    """Truncate the prediction timestamp to the start of its month."""
    return month_start("prediction_timestamp").alias("report_month")
