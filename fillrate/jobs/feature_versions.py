"""Product features versioned per delivery, so any prediction can be traced to its features."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, lit

from fillrate.errors import MissingInputError
from fillrate.functions.parsing import month_start
from fillrate.jobs.deliveries import delivery_months
from fillrate.jobs.feature_tables import VERSION, DeliveryTotals
from fillrate.jobs.workspace import Workspace
from fillrate.operators.predictions import deduplicate_predictions
from fillrate.sources.stored import MonthlyTable, month_filter, write_table
from fillrate.toolkit import files
from fillrate.toolkit.joins import lookup_join

_RUN_RECORD_FILE = "run.json"


class FeatureVersionStore:
    """Store of feature versions, each keyed by month and covering all deliveries up to it.

    A version is committed once its run record is written, and is immutable from then on.
    """

    def __init__(self, workspace: Workspace) -> None:
        self._spark = workspace.spark
        self._place = partial(workspace.path, "features", "versions")
        self._totals = DeliveryTotals(self._spark, self._place("totals"))
        self._features = MonthlyTable(self._spark, self._place("products"), VERSION)

    def names(self) -> list[date]:
        """Return the committed versions, oldest first."""
        folders = files.list_subfolders(
            self._spark, self._place("runs"), holding=_RUN_RECORD_FILE
        )
        return [date.fromisoformat(folder) for folder in folders]

    def update(self, inventory: DataFrame, purchases: DataFrame) -> list[date]:
        """Create and return a version for each new delivery, reading only those deliveries."""
        existing_versions = set(self.names())
        new_versions = set(delivery_months(inventory, purchases)) - existing_versions
        if new_versions or not existing_versions:
            self._totals.replace(inventory, purchases, new_versions)
            self._features.replace(self._totals.histories(new_versions))
        for version in sorted(new_versions):
            covered_months = sorted(
                month for month in existing_versions | new_versions if month <= version
            )
            record = {
                VERSION: version,
                "deliveries": covered_months,
                "created_at": files.utc_now(),
            }
            files.write_json(
                self._spark, self._place("runs", str(version), _RUN_RECORD_FILE), record
            )
        return sorted(new_versions)

    def read(self, version: date) -> DataFrame:
        """Return the features of every product in the given version."""
        if version not in self.names():
            raise MissingInputError(f"No feature version {version} at {self._place()}.")
        return (
            self._features.read().where(month_filter([version], VERSION)).drop(VERSION)
        )

    def trace(self, prediction_log: DataFrame) -> DataFrame:
        """Write each prediction with the latest version before its month and its feature values."""
        versions = lit(self.names()).cast("array<date>")
        prediction_month = month_start("prediction_timestamp")
        as_of_version = array_max(
            F.filter(versions, lambda version: version < prediction_month)
        )
        versioned_df = deduplicate_predictions(prediction_log).select(
            "prediction_id",
            "so_number",
            "product",
            "model_version",
            as_of_version.alias(VERSION),
        )
        lineage_df = lookup_join(
            versioned_df, self._features.read(), VERSION, "product"
        )
        return write_table(lineage_df, self._place("predictions"))
