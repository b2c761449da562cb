"""Strict numeric parsing of raw strings. Unparseable values become null.

Each cast is guarded by a regex, because Spark's own casts also accept control characters, `NaN`,
hexadecimal and suffixes such as `1d`, and incur exception overhead on every invalid value.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from landfall.functions.text import as_column, is_missing

INTEGER_PATTERN = r"[+-]?[0-9]++"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def is_integer_text(text: Column | str) -> Column:
    """Check for optionally signed ASCII digits of any length, ignoring surrounding whitespace."""
    return as_column(text).rlike(rf"\A\s*+{INTEGER_PATTERN}\s*+\z")


def strip_commas(text: Column | str) -> Column:
    """Remove commas (thousands separators) from text."""
    return F.replace(as_column(text), F.lit(","), F.lit(""))


def parse_int(text: Column | str) -> Column:
    """Parse a 32-bit integer. `1,234`, `12.7` and values that overflow become null."""
    return F.when(is_integer_text(text), as_column(text).try_cast("int"))


def parse_count(text: Column | str) -> Column:
    """Parse a 32-bit integer, allowing commas as thousands separators."""
    return parse_int(strip_commas(text))


def parse_count_or_zero(text: Column | str) -> Column:
    """Parse a count, defaulting to 0 if missing. Invalid text stays null so it can be detected."""
    return F.when(is_missing(text), 0).otherwise(parse_count(text))


def is_finite(number: Column | str) -> Column:
    """Check whether a number is neither NaN nor infinite. Null input returns null."""
    return F.abs(as_column(number)) < math.inf


def parse_decimal(text: Column | str) -> Column:
    """Parse a finite decimal number as a double."""
    text = as_column(text)
    number = text.try_cast("double")
    return F.when(
        text.rlike(rf"\A\s*+{DECIMAL_PATTERN}\s*+\z") & is_finite(number), number
    )


def percentage(numerator: Column | str, denominator: Column | str) -> Column:
    """Return a ratio as a percentage, or null if either input is null or `denominator` is 0."""
    return F.try_divide(as_column(numerator), as_column(denominator)) * 100


def floor_div(number: Column | str, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity. Exact for all 64-bit values."""
    number = as_column(number)
    truncated = F.call_function("div", number, F.lit(divisor))
    return truncated - (number < truncated * divisor).cast("int")


def array_median(numbers: Column | str) -> Column:
    """Return the median of an array's non-null values, or null if there are none."""
    sorted_values = F.sort_array(F.array_compact(as_column(numbers)))
    lower = F.shiftright(F.size(sorted_values) - 1, 1)
    upper = F.shiftright(F.size(sorted_values), 1)
    return (F.get(sorted_values, lower) + F.get(sorted_values, upper)) / 2
