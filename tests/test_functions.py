"""Tests for column expressions, using hand-picked values and Python's parsers as a reference.

The malformed and corrupted inputs are synthetic.
"""

import csv
import json
import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from landfall.functions import coordinates, months, numbers, text
from landfall.functions.json_fields import parse_object
from tests.helpers import make_df


def apply_column_function(spark, function, values, data_type="string"):
    df = make_df(spark, [(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(function(F.col("value"))).collect()]


def make_corrupted_copies(original: str, fragments: list[str], count: int) -> list[str]:
    """Return fuzzed copies of a string, each with up to three random edits."""
    rng = random.Random(7)

    def mutate(value: str) -> str:
        for _ in range(rng.randint(0, 3)):
            pos = rng.randint(0, len(value))
            value = (
                value[:pos]
                + rng.choice(["", *fragments])
                + value[pos + rng.randint(0, 2) :]
            )
        return value

    return [mutate(original) for _ in range(count)]


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            numbers.parse_int,
            {" +7\r": 7, "0045": 45, "1,234": None, "12.7": None, "\x005": None},
        ),
        (
            numbers.parse_int,
            {"2147483647": 2**31 - 1, "2147483648": None, "５": None, None: None},
        ),
        (
            numbers.parse_count,
            {"1,234": 1234, " -1,2 ": -12, ",": None, "": None, "n/d": None},
        ),
        (
            numbers.parse_count_or_zero,
            {None: 0, "": 0, " ": None, "n/d": None, "5,001": 5001},
        ),
        (
            numbers.parse_decimal,
            {" -1.5": -1.5, ".5e1": 5, "1d": None, "NaN": None, "1e999": None},
        ),
        (
            months.month_number,
            {"Enero": 1, " DICIEMBRE\t": 12, "Ene.": None, "01": None},
        ),
        (
            text.padded_code,
            {"4": "004", "604": "604", "0004": "0004", "": None, None: None},
        ),
        (text.name_key, {"  PERÚ ": "peru", "Peru\N{COMBINING ACUTE ACCENT}": "peru"}),
        (text.name_key, {"La \t Coruña": "la coruna", " ": "", None: None}),
        (
            coordinates.parse_point,
            {"1.5, -2": (1.5, -2), "(1,2)": None, "1,2,3": None, "1": None},
        ),
    ],
)
def test_strings_are_parsed_strictly(spark, function, cases):
    assert apply_column_function(spark, function, cases) == list(cases.values())


def test_invalid_utf8_bytes_become_replacement_characters(spark):
    decoded = apply_column_function(
        spark, text.decode_utf8, ["Perú".encode(), b"Per\xfa!", None], "binary"
    )
    assert decoded == ["Perú", "Per\N{REPLACEMENT CHARACTER}!", None]


def test_floor_div_is_exact_for_negative_and_large_numbers(spark):
    values = [-(2**63), -1001, -1000, -1, 0, 999, 2**63 - 1]
    actual = apply_column_function(
        spark, lambda value: numbers.floor_div(value, 1000), values, "bigint"
    )
    assert actual == [value // 1000 for value in values]


def test_month_index_round_trip_returns_first_day_of_month(spark):
    days = [date(1900, 2, 28), date(1969, 12, 31), date(2024, 1, 1)]
    actual = apply_column_function(
        spark,
        lambda day: months.month_index_to_date(months.date_to_month_index(day)),
        days,
        "date",
    )
    assert actual == [day.replace(day=1) for day in days]


def test_parse_object_matches_python_json_module(spark):
    def parse_with_stdlib(document: str) -> tuple | None:
        try:
            parsed = json.loads(document)
        except ValueError:
            return None
        if not isinstance(parsed, dict):
            return None
        total = parsed.get("Total")
        return parsed.get("Mes"), (
            total if type(total) is int and abs(total) < 2**31 else None
        )

    original = '{"Mes": "En\\u00e9ro", "Total": 120, "Previo": {"Total": [1, null]}}'
    documents = make_corrupted_copies(
        original, [*"{}[]\",:\\.-e0 \n'", '"Total": 5,', "9" * 10], 3000
    )
    field_types = {"Mes": "string", "Total": "int"}
    actual = apply_column_function(
        spark, lambda value: parse_object(value, field_types), documents
    )
    assert dict(zip(documents, actual)) == {
        document: parse_with_stdlib(document) for document in documents
    }


def test_json_type_mismatch_does_not_affect_other_fields(spark):
    cases = {
        '{"s": "a", "i": 1, "d": 2}': ("a", 1, 2.0),
        '{"s": [1], "i": "7", "d": " 2.5 "}': ("[1]", None, 2.5),
        '{"s": 4, "i": 7.0, "d": true}': ("4", None, None),
        '{"i": {"i": 1}, "i": 3}': (None, 3, None),
        '{"s": "a:", "i": 3, "d": {"a": 1, "a": 2}}': ("a:", 3, None),
        '{"s": "a", "i": {"a": 1, "a": 2}}': ("a", None, None),
        '{"i": 1, "i": "1", "s": "\\\\uZ\\":"}': ('\\uZ":', None, None),
        '{"s": "\\u00ŁŁ"}': None,
        '{"i": 5}],"x":[': None,
        '{"i": 5}]} junk': None,
        "{}": (None, None, None),
        "null": None,
    }
    field_types = {"s": "string", "i": "int", "d": "double"}
    actual = apply_column_function(
        spark, lambda value: parse_object(value, field_types), cases
    )
    assert actual == list(cases.values())
