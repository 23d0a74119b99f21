"""Input tables, resolved by name from a data directory."""

from __future__ import annotations

import posixpath
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from fillrate.errors import InvalidDataError, MissingInputError
from fillrate.sources.csv_files import read_source_csv
from fillrate.sources.numbering import union_with_row_numbers
from fillrate.sources.schemas import (
    INVENTORY,
    PURCHASES,
    SALES,
    SOURCE_SCHEMAS,
    TABLE_SCHEMAS,
    MissingColumns,
    SourceSchema,
)
from fillrate.toolkit import files
from fillrate.toolkit.session import build_streaming_session

_SCHEMA_BY_NAME = {schema.name: schema for schema in SOURCE_SCHEMAS}


def normalize_scan(
    scan_df: DataFrame, schema: SourceSchema, batch_month: date
) -> DataFrame:
    """Lowercase the column names of a file scan and add any missing ingestion metadata columns.

    ``row_no`` is ordered by file name, then by position within each file.
    """
    df = scan_df.withColumnsRenamed({name: name.lower() for name in scan_df.columns})
    if "batch_month" not in df.columns:
        df = df.withColumn("batch_month", lit(batch_month))
    return (
        df
        if schema.key is None or "row_no" in df.columns
        else union_with_row_numbers(df)
    )


@dataclass(frozen=True)
class Sources:
    """The three raw source tables: string columns plus ``row_no`` and ``batch_month``.

    ``column_gaps`` lists required columns that exist in a table but were missing from individual
    batches.
    """

    inventory: DataFrame
    purchases: DataFrame
    sales: DataFrame
    sales_schema: SourceSchema = SALES
    column_gaps: tuple[MissingColumns, ...] = ()

    @property
    def spark(self) -> SparkSession:
        """The session that the sources belong to."""
        return self.sales.sparkSession

    def with_schemas(self) -> list[tuple[DataFrame, SourceSchema]]:
        """Return each source paired with its expected schema."""
        return [
            (self.inventory, INVENTORY),
            (self.purchases, PURCHASES),
            (self.sales, self.sales_schema),
        ]

    def where(self, condition: Column) -> Sources:
        """Filter all three sources by a condition, usually on ``batch_month``."""
        inventory, purchases, sales = (
            df.where(condition) for df, _ in self.with_schemas()
        )
        return replace(self, inventory=inventory, purchases=purchases, sales=sales)

    def missing_columns(self) -> list[str]:
        """Return one message per ``column_gaps`` entry and per source missing required columns."""
        return [gap.message for gap in self.column_gaps] + [
            schema.missing_message(", ".join(missing))
            for df, schema in self.with_schemas()
            if (missing := schema.missing_headers(df))
        ]

    def require_columns(self) -> None:
        """Raise a single ``InvalidDataError`` listing the missing columns of all sources, if any."""
        messages = self.missing_columns()
        if messages:
            raise InvalidDataError(" ".join(messages))


@dataclass
class DataFolder:
    """A directory that stores each table as ``<name>.parquet``, either a file or a directory.

    The three sources may instead be CSV, such as ``Sales_Invoiced.csv``. ``delivery`` is the default
    ``batch_month`` for sources without one. ``locations`` overrides the path of individual tables,
    with either a full path or one relative to the directory.
    """

    spark: SparkSession
    path: str
    locations: Mapping[str, str] = field(default_factory=dict)
    delivery: date = field(
        default_factory=lambda: files.utc_now().date().replace(day=1)
    )
    keep_missing_tokens: bool = False

    def find(self, name: str) -> str | None:
        """Return the path of a table, or ``None`` if it does not exist."""
        if name in self.locations:
            candidates = [self.locations[name]]
        elif name in _SCHEMA_BY_NAME:
            candidates = [f"{name}.parquet", f"{_SCHEMA_BY_NAME[name].title}.csv"]
        else:
            candidates = [f"{name}.parquet"]
        paths = (
            candidate if "://" in candidate else posixpath.join(self.path, candidate)
            for candidate in candidates
        )
        return next((path for path in paths if files.exists(self.spark, path)), None)

    def table(self, name: str) -> DataFrame:
        """Read the current contents of a table as a batch DataFrame."""
        path = self._require(name)
        schema = _SCHEMA_BY_NAME.get(name)
        if schema is None:
            return self.spark.read.parquet(path)
        if path.lower().endswith(".csv"):
            keep_tokens = self.keep_missing_tokens
            csv_source = read_source_csv(
                self.spark, path, schema, self.delivery, keep_tokens
            )
            return csv_source.complete_columns()
        return normalize_scan(self.spark.read.parquet(path), schema, self.delivery)

    def stream(self, name: str, files_per_batch: int = 10_000) -> DataFrame:
        """Read a Parquet table as a streaming file source."""
        path = self._require(name)
        if files.is_file(self.spark, path):
            # The file source requires a directory or a glob, so express a single file as a glob.
            path = f"{path[:-1]}[{path[-1]}]"
        reader = self._streaming_session.readStream.schema(TABLE_SCHEMAS[name])
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)

    @cached_property
    def _streaming_session(self) -> SparkSession:
        return build_streaming_session(self.spark)

    def _require(self, name: str) -> str:
        path = self.find(name)
        if path is None:
            raise MissingInputError(f"No table {name} in {self.path}.")
        return path

    @cached_property
    def inventory(self) -> DataFrame:
        """Inventory records, many per product."""
        return self.table(INVENTORY.name)

    @cached_property
    def purchases(self) -> DataFrame:
        """Purchase orders with received quantities."""
        return self.table(PURCHASES.name)

    @cached_property
    def sales(self) -> DataFrame:
        """Sales order lines with invoiced quantities."""
        return self.table(SALES.name)

    @cached_property
    def sources(self) -> Sources:
        """The inventory, purchases and sales tables as a ``Sources`` bundle."""
        return Sources(self.inventory, self.purchases, self.sales)

    @cached_property
    def uploads(self) -> DataFrame:
        """CSV files uploaded by the depots, one file per row."""
        return self.table("csv_uploads")

    @cached_property
    def requests(self) -> DataFrame:
        """Requests to score an order line, each with a JSON body."""
        return self.table("score_requests")

    @cached_property
    def prediction_log(self) -> DataFrame:
        """Raw predictions logged by previous models."""
        return self.table("prediction_log")

    @cached_property
    def review_forms(self) -> DataFrame:
        """The forms saved during human review."""
        return self.table("review_decisions")

    @cached_property
    def registry(self) -> DataFrame:
        """Previous models with their stage, error metrics and approval status."""
        return self.table("model_registry")
