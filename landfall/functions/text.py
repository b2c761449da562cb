"""String helpers and normalization of names and country codes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_WHITE_SPACE = " \t\n\x0b\f\r"
CODE_WIDTH = 3


def quote_identifier(name: str) -> str:
    """Quote a column name for SQL so that dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def as_column(value: Column | str) -> Column:
    """Convert a column name to a `Column`, or return an existing `Column` unchanged."""
    return F.expr(quote_identifier(value)) if isinstance(value, str) else value


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with null. Whitespace-only strings are preserved."""
    text = as_column(text)
    return F.when(text != "", text)


def is_missing(text: Column | str) -> Column:
    """Check whether text is null or empty. The result is never null."""
    text = as_column(text)
    return text.isNull() | (text == "")


def decode_utf8(payload: Column | str) -> Column:
    """Decode bytes as UTF-8, replacing each invalid sequence with U+FFFD."""
    return F.make_valid_utf8(as_column(payload).cast("string"))


def padded_code(code: Column | str) -> Column:
    """Left-pad a country code with zeros to `CODE_WIDTH`. Longer codes are not truncated."""
    code = as_column(code)
    return F.when(
        code != "", F.lpad(code, F.greatest(F.length(code), F.lit(CODE_WIDTH)), "0")
    )


def name_key(name: Column | str) -> Column:
    """Normalize a name for matching: lowercase, strip Spanish accents and collapse whitespace."""
    without_marks = F.regexp_replace(
        F.lower(as_column(name)), r"[\x{0300}-\x{036F}]", ""
    )
    unaccented = F.translate(without_marks, "áéíóúüñ", "aeiouun")
    return F.trim(F.regexp_replace(unaccented, r"\s+", " "))
