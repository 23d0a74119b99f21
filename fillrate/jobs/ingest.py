"""Ingest CSV files uploaded by depots: store valid files and quarantine the rest."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, count_if, expr

from fillrate.functions import first_matching_condition
from fillrate.jobs.workspace import Workspace
from fillrate.operators.violations import ERROR, first_violation, violation_severity
from fillrate.sources.schemas import SOURCE_SCHEMAS, SourceSchema
from fillrate.sources.stored import BatchTable
from fillrate.sources.uploads import missing_headers, parse_typed_records
from fillrate.toolkit.joins import lookup_join, union_by_name
from fillrate.toolkit.scratch import materialize
from fillrate.toolkit.session import run_concurrently

logger = logging.getLogger(__name__)


class UploadStore:
    """Store of uploaded files, partitioned by ingestion batch.

    Each run writes its batch to every table, then commits it by writing the file statuses.
    Uncommitted batches are ignored, and an interrupted run is retried with the same batch id,
    so each file is ingested atomically and never twice.
    """

    def __init__(self, workspace: Workspace) -> None:
        self.spark = workspace.spark
        table_path = partial(workspace.path, "uploads")
        self.raw = BatchTable(self.spark, table_path("raw"))
        self.quarantine = BatchTable(self.spark, table_path("quarantine"))
        self.statuses = BatchTable(self.spark, table_path("statuses"))
        self.tables = {
            schema.name: BatchTable(self.spark, table_path(schema.name))
            for schema in SOURCE_SCHEMAS
        }

    def ingest(self, uploads: DataFrame) -> None:
        """Ingest the three sources' files that have no status yet, validating each separately."""
        committed_batches = self.statuses.batches()
        pending_df = uploads.where(col("source_name").isin(*self.tables))
        if committed_batches:
            pending_df = pending_df.join(
                self.statuses.read(committed_batches), "file_id", "left_anti"
            )
            if pending_df.isEmpty():
                return
        batch_id = len(committed_batches)
        snapshot = self.raw.write(pending_df.hint("rebalance"), batch_id)
        write_tasks = (
            partial(self._store_accepted, snapshot, schema, batch_id)
            for schema in SOURCE_SCHEMAS
        )
        statuses = union_by_name(run_concurrently(self.spark, *write_tasks))
        rejected_df = statuses.where("status != 'accepted'").select("file_id", "status")
        self.quarantine.write(snapshot.join(rejected_df, "file_id"), batch_id)
        self.statuses.write(statuses, batch_id)
        logger.info("Ingested upload batch %d.", batch_id)

    def records(self, source_name: str) -> DataFrame:
        """Return the typed records from all accepted files of one source."""
        return self.tables[source_name].read(self.statuses.batches())

    def summary(self) -> DataFrame:
        """Return one row per file with its status, record count and stored record count."""
        stored_df = union_by_name(
            self.records(name).select("file_id") for name in self.tables
        )
        counts = stored_df.groupBy("file_id").agg(count("*").alias("n_stored"))
        return (
            self.statuses.read().join(counts, "file_id", "left").fillna({"n_stored": 0})
        )

    def _store_accepted(
        self, uploads: DataFrame, schema: SourceSchema, batch_id: int
    ) -> DataFrame:
        records = materialize(parse_typed_records(uploads, schema))
        statuses = materialize(
            compute_file_statuses(missing_headers(uploads, schema), records, schema)
        )
        accepted_df = statuses.where("status = 'accepted'").select("file_id")
        self.tables[schema.name].write(
            lookup_join(records, accepted_df, "file_id", how="left_semi"), batch_id
        )
        return statuses


def compute_file_statuses(
    headers: DataFrame, records: DataFrame, schema: SourceSchema
) -> DataFrame:
    """Return each file's ``status`` and ``n_records``. Duplicate keys are checked per file only."""
    has_error = count_if(violation_severity(col("violation")) == ERROR) > 0
    if schema.key is not None:
        has_error |= count_distinct(schema.key) < count("*")
    file_stats = (
        records.withColumn("violation", first_violation(schema))
        .groupBy("file_id")
        .agg(count("*").alias("n_records"), has_error.alias("has_error"))
    )
    status = first_matching_condition(
        {
            "missing_columns": "size(missing) > 0",
            "empty": "n_records IS NULL",
            "invalid": "has_error",
            "accepted": "true",
        }
    )
    return headers.join(file_stats, "file_id", "left").select(
        "file_id",
        "source_name",
        status.alias("status"),
        expr("nvl(n_records, 0) AS n_records"),
    )
