"""CSV I/O: read the three source tables and export predictions and work lists."""

from __future__ import annotations

import csv
import re
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, regexp_extract

from fillrate.errors import MissingInputError
from fillrate.functions.parsing import without_missing_token
from fillrate.sources.numbering import union_with_row_numbers
from fillrate.sources.schemas import ORDER_DATE, SALES, MissingColumns, SourceSchema
from fillrate.toolkit import files
from fillrate.toolkit.joins import union_by_name

# Extracts a file's batch month from its Hive-style partition directory.
_BATCH_MONTH_PATH_PATTERN = r"/batch_month=([0-9]{4}-[0-9]{2})(?:-01)?/"

_HEADER_READER_THREADS = 16

# RFC 4180 quoting (quotes are escaped by doubling, backslashes are literal), with no trimming.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Exports write null as an empty field and an empty string as "". Setting nullValue to a sentinel
# that never occurs in the data makes Spark distinguish the two on read.
_EXPORT_READ_OPTIONS = CSV_OPTIONS | {
    "lineSep": "\n",
    "nullValue": "\0",
    "enforceSchema": False,
}

PREDICTIONS_DDL = (
    "so_number STRING, product STRING, pharmacy_name STRING, quantity_ordered DOUBLE, "
    "unit_price DOUBLE, predicted_fulfillment_rate DOUBLE, predicted_risk_band STRING, "
    "estimated_shortfall_value DOUBLE, review_required BOOLEAN, review_reason STRING"
)


class CsvSource(NamedTuple):
    """A source table loaded from CSV. Columns missing from a file are null in its ``rows``."""

    rows: DataFrame
    gaps: list[MissingColumns]

    def complete_columns(self) -> DataFrame:
        """Drop required columns that are missing from any file, so that jobs reject the input."""
        return self.rows.drop(
            *{header.lower() for missing in self.gaps for header in missing.headers}
        )


def read_source_csv(
    spark: SparkSession,
    path: str,
    schema: SourceSchema,
    default_month: date,
    keep_missing_tokens: bool = False,
) -> CsvSource:
    """Read a source table from a CSV file or directory, mapping columns by each file's header.

    Values stay as strings because validation needs them unparsed. ``batch_month`` comes from a
    partition directory such as ``batch_month=2025-03-01``, falling back to ``default_month``.

    Only the first line of each file is read up front; files with identical headers then share a
    scan. Quoted fields may contain line breaks, so files are not splittable: supply a large source
    as many files.
    """
    file_paths = files.list_data_files(spark, path)
    if not file_paths:
        raise MissingInputError(f"No file of {schema.title} at {path}.")
    with ThreadPoolExecutor(_HEADER_READER_THREADS) as pool:
        header_lines = list(pool.map(partial(files.first_line, spark), file_paths))

    paths_by_header = defaultdict(list)
    missing_by_month = defaultdict(set)
    for file_path, line in zip(file_paths, header_lines):
        header = tuple(next(csv.reader([line])))
        paths_by_header[header].append(file_path)
        month_match = re.search(_BATCH_MONTH_PATH_PATTERN, file_path)
        month = (
            date.fromisoformat(f"{month_match[1]}-01") if month_match else default_month
        )
        missing_by_month[month] |= set(schema.headers) - set(header)

    dfs = [
        _scan_csv_files(
            spark, paths, header, schema, default_month, keep_missing_tokens
        )
        for header, paths in paths_by_header.items()
    ]
    missing = [
        MissingColumns(schema, month, tuple(sorted(cols)))
        for month, cols in missing_by_month.items()
        if cols
    ]
    return CsvSource(
        union_with_row_numbers(*dfs) if schema.key else union_by_name(dfs), missing
    )


def with_business_headers(df: DataFrame) -> DataFrame:
    """Rename order-line columns to the sales CSV headers that business users know."""
    headers = dict(zip(SALES.columns, SALES.headers))
    return df.toDF(*(headers.get(column, column) for column in df.columns))


def write_export(df: DataFrame, path: str) -> None:
    """Overwrite a CSV export with one part file per task, preserving sort order across parts."""
    with_business_headers(df).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_export(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """Read the output of ``write_export``. A header that does not match ``ddl`` is an error."""
    return spark.read.schema(ddl).options(**_EXPORT_READ_OPTIONS).csv(path)


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Read the ten-column predictions export, filling null review reasons with empty strings."""
    files.require_exists(spark, path, "predictions", "Run the scoring job first.")
    return read_export(spark, path, PREDICTIONS_DDL).fillna({"review_reason": ""})


def _scan_csv_files(
    spark: SparkSession,
    file_paths: list[str],
    header: tuple[str, ...],
    schema: SourceSchema,
    default_month: date,
    keep_missing_tokens: bool,
) -> DataFrame:
    """Read the known columns from files that share a header, and add ``batch_month``.

    If a column name is duplicated in the header, its first occurrence is used.
    """
    ddl = ", ".join(f"cell_{i} STRING" for i in range(max(len(header), 1)))
    escaped_paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in file_paths]
    raw_df = spark.read.schema(ddl).options(**CSV_OPTIONS).csv(escaped_paths)

    read_column = col if keep_missing_tokens else without_missing_token
    null_string = lit(None).cast("string")
    columns = {
        name.lower(): (
            read_column(f"cell_{header.index(name)}") if name in header else null_string
        )
        for name in (
            *schema.headers,
            *(name for name in header if name.lower() == ORDER_DATE),
        )
    }
    partition_month = regexp_extract(
        "_metadata.file_path", _BATCH_MONTH_PATH_PATTERN, 1
    ).try_cast("date")
    columns["batch_month"] = coalesce(partition_month, lit(default_month))
    return raw_df.select(*(column.alias(name) for name, column in columns.items()))
