"""Spanish month names and calendar arithmetic."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from landfall.functions.text import ASCII_WHITE_SPACE, as_column
from landfall.schema import MONTH_NAMES


def month_number(name: Column | str) -> Column:
    """Map a Spanish month name to 1-12, ignoring case and surrounding whitespace, or else null."""
    name = as_column(name)
    numbers = F.lit(list(range(1, 13)))
    exact_lookup = F.map_from_arrays(F.lit(list(MONTH_NAMES)), numbers)
    lowercase_lookup = F.map_from_arrays(
        F.lit([month.lower() for month in MONTH_NAMES]), numbers
    )
    trimmed = F.btrim(name, F.lit(ASCII_WHITE_SPACE))
    normalized = F.translate(trimmed, string.ascii_uppercase, string.ascii_lowercase)
    # Nearly all records match the published spelling exactly and skip normalization.
    return F.coalesce(
        F.try_element_at(exact_lookup, name),
        F.try_element_at(lowercase_lookup, normalized),
    )


def month_index(year: Column | str, month_no: Column | str) -> Column:
    """Return months since January 1970, so consecutive months differ by one even across years."""
    return (as_column(year) - 1970) * 12 + as_column(month_no) - 1


def date_to_month_index(date: Column | str) -> Column:
    """Return the `month_index` of the month containing a date."""
    return month_index(F.year(date), F.month(date))


def month_index_to_date(index: Column | str) -> Column:
    """Return the first day of the month with the given `month_index`."""
    return F.add_months(F.lit("1970-01-01").cast("date"), as_column(index))
