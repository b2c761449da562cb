"""Serialization and parsing of JSON and delimited messages, for both batch and streaming jobs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.json_fields import parse_object
from landfall.functions.numbers import is_finite, parse_int
from landfall.functions.text import decode_utf8
from landfall.operators.projection import with_columns_no_pushdown
from landfall.schema import COORDINATE_FIELDS, COUNT_FIELDS, DELIMITED_FIELDS, JSON_KEYS

_JSON_TYPES = (
    dict.fromkeys(JSON_KEYS, "string")
    | dict.fromkeys(COUNT_FIELDS, "int")
    | dict.fromkeys(COORDINATE_FIELDS, "double")
)


def encode_json(records: DataFrame) -> DataFrame:
    """Serialize each record to a UTF-8 JSON `payload`, including null fields."""
    fields = F.struct(*[F.col(name).alias(key) for name, key in JSON_KEYS.items()])
    json_text = F.to_json(fields, {"ignoreNullFields": "false"})
    return records.select(json_text.cast("binary").alias("payload"))


def decode_published(messages: DataFrame) -> DataFrame:
    """Deserialize trusted payloads from `encode_json`, skipping the validation in `decode_json`."""
    schema = ", ".join(
        f"`{key}` {_JSON_TYPES[name]}" for name, key in JSON_KEYS.items()
    )
    records = messages.select(
        F.from_json(F.col("payload").cast("string"), schema).alias("record")
    )
    return records.select("record.*").toDF(*JSON_KEYS)


def decode_json(
    messages: DataFrame,
    fields: Sequence[str] = tuple(JSON_KEYS),
    *,
    year_as_text: bool = False,
) -> DataFrame:
    """Add `fields` from each JSON `payload` as columns, plus `is_object` (false if malformed).

    Missing or mistyped fields are null, as are all fields of a malformed message. The year and
    coordinates may be JSON numbers or strings. Only the requested fields are converted.
    """

    def parse_field(name: str) -> Column:
        value = F.col("_object")[JSON_KEYS[name]]
        if name in COORDINATE_FIELDS:
            return F.when(is_finite(value), value)
        return parse_int(value) if name == "anio" and not year_as_text else value

    key_types = {JSON_KEYS[name]: _JSON_TYPES[name] for name in fields}
    decoded = with_columns_no_pushdown(messages, {"_object": decode_utf8("payload")})
    parsed = with_columns_no_pushdown(
        decoded, {"_object": parse_object(F.col("_object"), key_types)}
    )
    columns = {name: parse_field(name) for name in fields} | {
        "is_object": F.col("_object").isNotNull()
    }
    return parsed.withColumns(columns).drop("_object")


def decode_delimited(messages: DataFrame) -> DataFrame:
    """Add the seven positional fields of each comma-delimited `payload` as columns.

    The format has no quoting, so a comma inside a name shifts the later fields. Extra fields are
    ignored and missing ones are null. Strings are unchanged; the year and counts become integers.
    """

    def parse_field(index: int, name: str) -> Column:
        value = F.get("_parts", index)
        return parse_int(value) if name == "anio" or name in COUNT_FIELDS else value

    parts = F.split(decode_utf8("payload"), ",", len(DELIMITED_FIELDS) + 1)
    fields = {
        name: parse_field(index, name) for index, name in enumerate(DELIMITED_FIELDS)
    }
    return (
        with_columns_no_pushdown(messages, {"_parts": parts})
        .withColumns(fields)
        .drop("_parts")
    )
