"""String cleaning and formatting expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    array_repeat,
    call_function,
    concat,
    expr,
    floor,
    get,
    greatest,
    lit,
    log2,
    lpad,
    ltrim,
    transform,
    when,
)

from fillrate.functions import ColumnOrName, as_column

# Characters with the Unicode White_Space property. Spark's default trim only strips spaces.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Big-integer base and limb count: 18 limbs of 18 digits fit the largest double (309 digits).
_LIMB, _LIMBS = 10**18, 18


def blank_sql(column: str) -> str:
    """Return the ``is_blank`` predicate as a SQL string."""
    text = f"string({column})"
    return f"(({_has_visible_ascii_ends(text)} OR btrim({text}, '{WHITESPACE}') != '') IS NOT TRUE)"


def is_blank(column: str) -> Column:
    """Check whether a value is null, empty or only whitespace; never null."""
    return expr(blank_sql(column))


def trim_to_null(column: str) -> Column:
    """Trim leading and trailing whitespace, returning null if the result is empty."""
    text = f"string({column})"
    has_ascii_end = f"substring(binary({text}), -1) BETWEEN X'21' AND X'7E'"
    trimmed = f"nullif(btrim({text}, '{WHITESPACE}'), '')"
    return expr(
        f"if({_has_visible_ascii_ends(text)} AND {has_ascii_end}, {text}, {trimmed})"
    )


def format_fixed_point(number: ColumnOrName, decimals: int) -> Column:
    """Format a double with exactly ``decimals`` decimal places, without grouping or exponent.

    Rounding is half-even on the exact binary value: 2.675 gives ``2.67`` and 0.125 gives
    ``0.12``. The output is locale-independent. Infinity is formatted as ``inf``.
    """
    number = as_column(number)
    fraction_pattern = "0" * decimals

    def format_number(value: Column, pattern: str) -> Column:
        return call_function("format_number", value, lit(pattern))

    # The JVM only emits enough digits to identify a double, which loses decimals on large values.
    # Formatting the integer and fractional parts separately keeps both exact.
    magnitude = F.abs(number)
    sign = when(number < 0, "-").otherwise("")
    exact_text = concat(
        sign,
        _integer_part_digits(magnitude),
        format_number(magnitude % 1, f".{fraction_pattern}"),
    )
    return (
        when(
            magnitude < 2.0**53 / 10**decimals / 2,
            format_number(number, f"0.{fraction_pattern}"),
        )
        .when(magnitude < math.inf, exact_text)
        .when(magnitude == math.inf, concat(sign, lit("inf")))
    )


def _integer_part_digits(magnitude: Column) -> Column:
    """Return the exact decimal digits of the integer part of a finite double >= 1.

    The integer part equals ``mantissa * 2**exponent``, so the mantissa is doubled ``exponent``
    times using 18-digit limbs. A doubled limb is even, so adding a carry never propagates further.
    """
    exponent = greatest(floor(log2(magnitude)) - 58, lit(0)).cast("int")
    mantissa = (magnitude / F.pow(lit(2.0), exponent)).cast("long")

    def double_limbs(limbs: Column, _: Column) -> Column:
        def double_with_carry(limb: Column, index: Column) -> Column:
            return 2 * limb % _LIMB + when(
                2 * get(limbs, index + 1) >= _LIMB, 1
            ).otherwise(0)

        return transform(limbs, double_with_carry)

    initial_limbs = array_append(
        array_repeat(lit(0).cast("long"), _LIMBS - 1), mantissa
    )
    limbs = aggregate(array_repeat(lit(0), exponent), initial_limbs, double_limbs)
    padded_limbs = transform(limbs, lambda limb: lpad(limb.cast("string"), 18, "0"))
    return ltrim(array_join(padded_limbs, ""), lit("0"))


def _has_visible_ascii_ends(text: str) -> str:
    """Return a SQL predicate that is true only if the string starts with visible ASCII.

    Nearly all names start and end with visible ASCII, and testing for it is far cheaper than trim.
    """
    return f"{text} >= '!' AND {text} <= '~'"
