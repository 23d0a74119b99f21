"""Parse uploaded CSV files, each stored as a single string with its own header.

Spark's CSV reader applies the first header it reads to every file, but column order varies between
depots. Uploads are therefore split into records and cells with column expressions, and each column
is resolved by name against its own file's header.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    array_sort,
    col,
    concat,
    format_string,
    get,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    transform,
    when,
)

from fillrate.functions.parsing import MISSING_TOKENS
from fillrate.sources.schemas import SOURCE_SCHEMAS, SourceSchema

# Possessive quantifiers prevent backtracking: matching is linear and cannot overflow the stack.
_CELL_PATTERN = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"(?!\A\ufeff|\r?\n|\z){_CELL_PATTERN}(?:,{_CELL_PATTERN})*+"


def parse_raw_records(
    uploads: DataFrame, schema: SourceSchema, nulls: tuple[str, ...] = ("",)
) -> DataFrame:
    """Parse a source's uploads into one row per record, with ``file_id`` and raw string columns.

    Values in ``nulls``, missing trailing cells and columns absent from the file become null. Empty
    lines, columns outside the schema and extra cells are dropped.
    """
    header_positions = array(
        *(array_position("header", header) for header in schema.headers)
    )
    records_df = (
        _with_header(uploads, schema)
        .select(
            "file_id", "content", header_positions.cast("array<int>").alias("places")
        )
        .select(
            "file_id",
            "places",
            posexplode(regexp_extract_all("content", lit(_RECORD_PATTERN), 0)).alias(
                "at", "record"
            ),
        )
        .where("at > 0")
        .select("file_id", "places", _split_cells(col("record")).alias("cells"))
    )

    def get_cell(position: Column) -> Column:
        return _text(get("cells", position - 1))

    cells = transform(
        transform("places", get_cell), lambda value: when(~value.isin(*nulls), value)
    )
    return records_df.select("file_id", cells.alias("cells")).selectExpr(
        "file_id",
        *(f"cells[{i}] AS {column}" for i, column in enumerate(schema.columns)),
    )


def parse_typed_records(uploads: DataFrame, schema: SourceSchema) -> DataFrame:
    """Like ``parse_raw_records``, but cast numbers and dates and treat tokens like ``NA`` as null."""
    return schema.typed(parse_raw_records(uploads, schema, nulls=("", *MISSING_TOKENS)))


def missing_headers(uploads: DataFrame, schema: SourceSchema) -> DataFrame:
    """Return each upload of a source with ``missing``, a sorted array of absent required headers."""
    required = lit(sorted(schema.headers))
    missing = array_sort(array_except(required, "header")).alias("missing")
    return _with_header(uploads, schema).select("file_id", "source_name", missing)


def find_uploads_missing_columns(uploads: DataFrame) -> DataFrame:
    """Return uploads from any source that lack a required column, each with an error message."""

    def check_headers(schema: SourceSchema) -> DataFrame:
        missing_names = array_join("missing", ", ")
        return missing_headers(uploads, schema).select(
            "file_id",
            "source_name",
            size("missing").alias("n_missing"),
            missing_names.alias("missing_columns"),
            format_string(schema.missing_message("%s"), missing_names).alias("message"),
        )

    return reduce(DataFrame.unionByName, map(check_headers, SOURCE_SCHEMAS)).where(
        "n_missing > 0"
    )


def _with_header(uploads: DataFrame, schema: SourceSchema) -> DataFrame:
    header = transform(
        _split_cells(regexp_extract("content", _RECORD_PATTERN, 0)), _text
    )
    return uploads.where(col("source_name") == schema.name).withColumn("header", header)


def _split_cells(record: Column) -> Column:
    quote_aware_split = regexp_extract_all(
        concat(record, lit(",")), lit(f"({_CELL_PATTERN}),"), 1
    )
    return when(record.contains('"'), quote_aware_split).otherwise(split(record, ","))


def _text(cell: Column) -> Column:
    unquoted = regexp_replace(cell, r'\A"|"("?)', "$1")
    return when(cell.startswith('"'), unquoted).otherwise(cell)
