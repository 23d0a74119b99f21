"""Parse numbers and dates from strings. Malformed values become null instead of failing the job."""

from __future__ import annotations

from enum import Enum

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, nanvl, trunc

from fillrate.functions import ColumnOrName, as_column

# A decimal number, optionally padded with whitespace. A plain cast also accepts "2f", "NaN" and hex.
_NUMBER_PATTERN = (
    r"(?U)\A\s*+([+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?)\s*+\z"
)

# Strings treated as missing values in a typed CSV scan.
MISSING_TOKENS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


class DateFormat(Enum):
    """Supported date formats. Day and month have one or two digits; the year has four."""

    YEAR_MONTH_DAY = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
    DAY_MONTH_YEAR = r"\A[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}\z"


def to_number(column: str) -> Column:
    """Parse a column as a finite double, returning null for invalid values."""
    text = f"string({column})"
    # Fast path: if the value starts with 1-9 and ends in a digit, the cast is as strict as the regex.
    can_skip_regex = (
        f"{text} >= '1' AND {text} < ':' AND contains('0123456789', right({text}, 1))"
    )
    number_text = (
        f"if({can_skip_regex}, {text}, regexp_extract({text}, r'{_NUMBER_PATTERN}', 1))"
    )
    return expr(
        f"nullif(nullif(try_cast({number_text} AS DOUBLE), double('inf')), double('-inf'))"
    )


def to_date(column: str, date_format: DateFormat) -> Column:
    """Parse a column as a date in the given format, without trimming; null if invalid."""
    text = iso_text = f"string({column})"
    if date_format is DateFormat.DAY_MONTH_YEAR:
        iso_text = f"array_join(reverse(split({text}, '/')), '-')"
    return expr(
        f"if({text} RLIKE r'{date_format.value}', try_cast({iso_text} AS DATE), NULL)"
    )


def nan_to_null(number: ColumnOrName) -> Column:
    """Replace NaN with null. Spark orders NaN above all numbers, so it exceeds any threshold."""
    return nanvl(number, lit(None))


def without_missing_token(column: str) -> Column:
    """Replace missing-value tokens such as ``NA`` and ``null`` with null."""
    tokens = ", ".join(f"'{token}'" for token in MISSING_TOKENS)
    return expr(f"if({column} IN ({tokens}), NULL, {column})")


def month_start(column: ColumnOrName) -> Column:
    """Truncate a date or a timezone-naive timestamp to the first day of its month."""
    return trunc(as_column(column).cast("date"), "month")
