"""Merge monthly sales batches into a validated history table."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr, min_by, when

from fillrate.jobs.deliveries import DeliveryLedger, delivery_months
from fillrate.jobs.workspace import Workspace
from fillrate.operators.violations import (
    DUPLICATE_KEY,
    find_duplicate_keys,
    with_violation,
)
from fillrate.sources.schemas import SALES
from fillrate.sources.stored import MonthlyTable, month_filter
from fillrate.toolkit.joins import broadcast_if_small, union_by_name, with_keys_of
from fillrate.toolkit.scratch import materialize
from fillrate.toolkit.session import run_concurrently

logger = logging.getLogger(__name__)

# Cap the rows per snapshot file so that a single batch can be read by many tasks in parallel.
_ROWS_PER_FILE = 100_000


class SalesHistory:
    """Typed sales lines deduplicated by ``so_number``, plus raw snapshots and quarantined rows."""

    def __init__(self, workspace: Workspace) -> None:
        history_path = partial(workspace.path, "sales_history")
        self.spark = workspace.spark
        self.raw = MonthlyTable(
            self.spark, history_path("raw"), maxRecordsPerFile=_ROWS_PER_FILE
        )
        self.lines = MonthlyTable(self.spark, history_path("lines"))
        self.quarantine = MonthlyTable(self.spark, history_path("quarantine"))
        self.ledger = DeliveryLedger(self.spark, history_path("loaded.json"))

    def load(
        self, sales: DataFrame, months: Iterable[date] | None = None
    ) -> list[date]:
        """Load the given months (default: all), skip those already loaded, and return the new ones.

        Raw snapshots are written and duplicate keys detected once per run. Each batch is then
        validated, written and recorded separately, without rescanning earlier batches.
        """
        SALES.require_columns(sales)
        new_months = set(delivery_months(sales, only=months)) - self.ledger.finished
        if steps := self.ledger.steps_for(new_months):
            self.raw.replace(sales.where(month_filter(new_months)))
            snapshots = self.raw.read().where(
                month_filter(self.ledger.finished | new_months)
            )
            duplicates = materialize(_find_duplicate_so_numbers(snapshots, new_months))
            for step in steps:
                self._merge(snapshots, duplicates, step)
                self.ledger.record(step)
        logger.info("Loaded %d sales deliveries.", len(new_months))
        return sorted(new_months)

    def summary(self) -> DataFrame:
        """Return row counts and unit totals per loaded batch, computed from the stored tables."""
        tables = [
            self.raw.read().selectExpr("batch_month", "1 AS delivered"),
            self.lines.read().select(
                "batch_month", "quantity_ordered", "quantity_invoiced"
            ),
            self.quarantine.read().select("batch_month", "violation"),
        ]
        combined = union_by_name(tables).where(month_filter(self.ledger.finished))
        return combined.groupBy("batch_month").agg(
            expr("count(delivered) AS raw_rows"),
            expr("count(quantity_ordered) AS loaded_rows"),
            expr("count(violation) AS quarantined_rows"),
            expr(f"count_if(violation = '{DUPLICATE_KEY}') AS duplicate_rows"),
            expr("nvl(sum(quantity_ordered), 0) AS ordered_units"),
            expr("nvl(sum(quantity_invoiced), 0) AS invoiced_units"),
        )

    def _merge(
        self, snapshots: DataFrame, duplicates: DataFrame, new_months: set[date]
    ) -> None:
        """Validate a batch and write its valid and quarantined rows.

        Deduplication keeps the lowest ``row_no`` per ``so_number`` across all batches loaded so
        far. If a new row supersedes a previously loaded one, that row's batch is reprocessed.
        """
        in_scope = month_filter(self.ledger.finished | new_months)
        conflicts = broadcast_if_small(
            _resolve_so_number_conflicts(duplicates.where(in_scope), new_months)
        )
        superseded = (
            conflicts.where("former_owner != owner").select("former_owner").distinct()
        )
        affected_months = new_months | {month for (month,) in superseded.collect()}
        if affected_months != new_months:
            duplicates = _find_duplicate_so_numbers(
                snapshots.where(in_scope), affected_months
            )
            conflicts = broadcast_if_small(
                _resolve_so_number_conflicts(duplicates, affected_months)
            )

        rows = snapshots.where(month_filter(affected_months))
        validated = with_violation(
            rows, SALES, conflicts.select("so_number", "first_row_no")
        )
        valid = SALES.typed(validated.where("violation IS NULL").drop("violation"))
        run_concurrently(
            self.spark,
            lambda: self.lines.replace(valid, affected_months),
            lambda: self.quarantine.replace(
                validated.where("violation IS NOT NULL"), affected_months
            ),
        )


def _find_duplicate_so_numbers(sales: DataFrame, months: set[date]) -> DataFrame:
    """Return ``copies`` and the lowest ``row_no`` per batch for each duplicated key in ``months``.

    For other batches, only the key columns are read, and they are filtered to matching
    ``so_number`` values before any aggregation.
    """
    keys = sales.select("so_number", "row_no", "batch_month")
    current = keys.where(month_filter(months))
    others = keys.where(~month_filter(months))
    keys = (
        current
        if others.isEmpty()
        else current.union(with_keys_of(others, current, "so_number"))
    )
    duplicates = with_keys_of(keys, find_duplicate_keys(keys, "so_number"), "so_number")
    return duplicates.groupBy("so_number", "batch_month").agg(
        count("*").alias("copies"), F.min("row_no").alias("row_no")
    )


def _resolve_so_number_conflicts(duplicates: DataFrame, months: set[date]) -> DataFrame:
    """Return the batch with the lowest ``row_no`` for each duplicated key in ``months``.

    ``owner`` is chosen from all batches, and ``former_owner`` from those outside ``months``.
    """
    other_batch_row_no = when(~month_filter(months), col("row_no"))
    resolved = duplicates.groupBy("so_number").agg(
        (bool_or(month_filter(months)) & (F.sum("copies") > 1)).alias("is_contested"),
        F.min("row_no").alias("first_row_no"),
        min_by("batch_month", "row_no").alias("owner"),
        min_by("batch_month", other_batch_row_no).alias("former_owner"),
    )
    return resolved.where("is_contested").drop("is_contested")
