"""Strict reading of JSON objects whose fields may be missing or mistyped.

`from_json` alone falls short in three ways. It ignores whatever follows the first value of a text,
it lets some malformed escapes through, and it reports a mistyped field just as broken syntax.
"""

import secrets
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from landfall.functions.numbers import parse_decimal, parse_int

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}

# A key that no sender can know, and that never appears in a result.
_SENTINEL_KEY = f"k{secrets.token_hex(8)}"

_BAD_UNICODE_ESCAPE = r"\\(?<!\\\\)(?:\\\\)*+u(?![0-9A-Fa-f]{4})"
_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_KEY_OR_STRING_VALUE = rf'(")(?:({_STRING_BODY}"\s*+:)|{_STRING_BODY}("))'


def parse_object(text: Column, key_types: Mapping[str, str]) -> Column:
    """A struct of the given top-level keys; null unless the text is exactly one JSON object.

    A `string` takes any value, as JSON text if it is no string. An `int` takes a 32-bit JSON
    integer, so neither `"7"` nor `7.0`. A `double` takes a number or a string that holds one.
    A missing or mistyped field is null and spoils no other.
    """

    def converted(texts: Column) -> Column:
        def with_bare(bare: Column) -> Column:
            readers = {
                "string": lambda key: texts[key],
                "double": lambda key: parse_decimal(texts[key]),
                "int": lambda key: parse_int(bare[key]),
            }
            return F.struct(
                *[readers[to](key).alias(key) for key, to in key_types.items()]
            )

        return _evaluate_once(extract_unquoted_values(text, key_types), with_bare)

    # Nearly every text has the declared types. Only the others pay for a lenient reading, in which
    # any value passes as text, so that no field has a say in whether the object is complete.
    as_declared = _parse_strict(text, key_types, lambda found: found)
    lenient = _parse_strict(text, dict.fromkeys(key_types, "string"), converted)
    has_bad_escape = text.contains("\\u") & text.rlike(_BAD_UNICODE_ESCAPE)
    return F.when(~has_bad_escape, F.coalesce(as_declared, lenient))


def extract_unquoted_values(text: Column, keys: Iterable[str]) -> Column:
    """For a JSON object, a struct with the JSON text of each key's value; empty for a string."""
    emptied = F.regexp_replace(text, _KEY_OR_STRING_VALUE, "$1$2$3")
    return _parse_strict(emptied, dict.fromkeys(keys, "string"), lambda found: found)


def _parse_strict(
    text: Column, key_types: Mapping[str, str], finish: Callable[[Column], Column]
) -> Column:
    """`finish` of the object that a text holds; null if anything in the text fails to parse.

    The text goes into a sealed array, before a sealed last item. It is one whole value only if that
    item comes second; a text that closes the array can neither reopen it nor forge the item.
    """

    def if_whole(parsed: Column) -> Column:
        found = F.get(parsed[_SENTINEL_KEY], 0)
        last = F.get(parsed[_SENTINEL_KEY], 1)
        return F.when(
            parsed["broken"].isNull() & last[_SENTINEL_KEY] & found.isNotNull(),
            unsealed(found),
        )

    def unsealed(found: Column) -> Column:
        return finish(F.struct(*[found[key].alias(key) for key in key_types]))

    fields = ", ".join(f"`{key}` {data_type}" for key, data_type in key_types.items())
    schema = f"{_SENTINEL_KEY} array<struct<{fields}, {_SENTINEL_KEY} boolean>>, broken string"
    enclosed = F.concat(
        F.lit(f'{{"{_SENTINEL_KEY}":['), text, F.lit(f',{{"{_SENTINEL_KEY}":true}}]}}')
    )
    return _evaluate_once(F.from_json(enclosed, schema, _STRICT_JSON), if_whole)


def _evaluate_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """As the argument of a lambda, a value is computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), 0)
