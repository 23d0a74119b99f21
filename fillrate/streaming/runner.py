"""Shared helpers for deduplicating streams and running streaming queries."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Emit one row per key, no matter how often or how late duplicates arrive."""
    return deduplicate_within_batch(stream_df, key).dropDuplicates([key])


def deduplicate_within_batch(
    stream_df: DataFrame, key: str, order_by: str | None = None
) -> DataFrame:
    """Keep the first row per key in each Arrow batch, optionally sorted by ``order_by`` ascending.

    Stateful deduplication and joins have no map-side combine, so all rows of a key would be shuffled
    to one task. This stateless step reduces a hot key to one row per Arrow batch (10,000 rows).
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ordered = batch.sort_by(order_by) if order_by else batch
            yield ordered.take(pc.index_in(ordered[key].unique(), ordered[key]))

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema)


def run_stream(
    stream_df: DataFrame,
    output_dir: str,
    process_batch: Callable[[DataFrame, int], object],
    output_mode: str = "append",
    every: str | None = None,
) -> None:
    """Call ``process_batch`` with each micro-batch and its ID, checkpointing under ``output_dir``.

    By default, return once all available data is processed. If ``every`` is a trigger interval such
    as ``"1 minute"``, run until stopped.
    """
    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    query = (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{output_dir}/checkpoint")
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
