"""Match predictions to invoiced sales lines as records arrive on either stream.

Each ``so_number`` resolves to the sales row with the lowest ``row_no``, so a late-arriving row can
replace or invalidate a match. Records may stay unmatched indefinitely, so the required columns are
stored in Parquet, which costs far less per row than stream-stream join state. Each micro-batch
reads only the stored records within its ``so_number`` range and filters them to its own keys before
joining. Matches, including those with invalid sales rows, are append-only and are deduplicated on
read to the lowest ``row_no`` per prediction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, isnull

from fillrate.columns import PREDICTION, TARGET
from fillrate.functions.metrics import absolute_error
from fillrate.jobs.workspace import Workspace
from fillrate.operators.lines import prepare_sales_lines
from fillrate.operators.predictions import with_predicted_rate
from fillrate.operators.violations import first_violation
from fillrate.sources.schemas import SALES
from fillrate.sources.stored import UpsertTable
from fillrate.streaming.runner import run_stream
from fillrate.toolkit.joins import lookup_join, union_by_name, with_keys_of
from fillrate.toolkit.ranking import first_per_key
from fillrate.toolkit.scratch import materialize

_PREDICTION_COLUMNS = ("prediction_id", "so_number", "model_version", PREDICTION)
_LINE_COLUMNS = ("so_number", "row_no", "batch_month", TARGET, "is_valid")
_MATCH_COLUMNS = (
    "prediction_id",
    "so_number",
    "model_version",
    "row_no",
    "batch_month",
    PREDICTION,
    TARGET,
)


def match_outcomes(
    log: DataFrame, sales: DataFrame, workspace: Workspace, every: str | None = None
) -> DataFrame:
    """Store matches and return one row per prediction with a valid sales line, with its absolute error."""
    stream_dir = workspace.path("streams", "outcome_matching")
    events_table = UpsertTable(
        workspace.spark, f"{stream_dir}/received", _deduplicate_events
    )
    matches_table = UpsertTable(
        workspace.spark, f"{stream_dir}/matches", _first_match_per_prediction
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_events = events_table.upsert(batch_df, batch_id)
        if events_table.has_batches(through=batch_id - 1):
            min_key, max_key = new_events.agg(
                F.min("so_number"), F.max("so_number")
            ).first()
            related_events = events_table.read(
                through=batch_id - 1, keys=new_events.select("so_number")
            )
            prior_events = materialize(
                related_events.where(col("so_number").between(min_key, max_key))
            )
            matches = union_by_name(
                [
                    _join_predictions_to_sales(
                        new_events, union_by_name([new_events, prior_events])
                    ),
                    _join_predictions_to_sales(prior_events, new_events),
                ]
            )
        else:
            matches = _join_predictions_to_sales(new_events, new_events)
        matches_table.upsert(_first_match_per_prediction(matches), batch_id)

    flagged_sales = prepare_sales_lines(sales).withColumn(
        "is_valid", first_violation(SALES).isNull()
    )
    events = union_by_name(
        [
            with_predicted_rate(log).select(*_PREDICTION_COLUMNS),
            flagged_sales.select(*_LINE_COLUMNS),
        ]
    )
    run_stream(
        events.where("so_number IS NOT NULL"), stream_dir, process_batch, every=every
    )
    return (
        matches_table.read()
        .where("is_valid")
        .select(*_MATCH_COLUMNS, absolute_error().alias("absolute_error"))
    )


def _join_predictions_to_sales(
    left_events: DataFrame, right_events: DataFrame
) -> DataFrame:
    """Join predictions in ``left_events`` to sales rows in ``right_events`` on ``so_number``.

    Only the sales row with the lowest ``row_no`` per key is used. Both inputs contain predictions
    and sales rows; ``is_valid`` is non-null only for sales rows.
    """
    predictions = left_events.where("is_valid IS NULL").select(*_PREDICTION_COLUMNS)
    sales_rows = right_events.where("is_valid IS NOT NULL").select(*_LINE_COLUMNS)
    sales_lines = first_per_key(
        with_keys_of(sales_rows, predictions, "so_number"), ["so_number"], ["row_no"]
    )
    return lookup_join(predictions, sales_lines, "so_number", how="inner")


def _deduplicate_events(received: DataFrame) -> DataFrame:
    """Keep one row per prediction and the sales row with the lowest ``row_no`` per ``so_number``."""
    return first_per_key(
        received, ["so_number", "prediction_id", isnull("is_valid")], ["row_no"]
    )


def _first_match_per_prediction(pairs: DataFrame) -> DataFrame:
    return first_per_key(pairs, ["prediction_id"], [asc("row_no")])
