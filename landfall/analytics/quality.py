"""Validation, deduplication and count recovery for raw arrival records."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.coordinates import is_valid_location, parse_point
from landfall.functions.months import month_number
from landfall.functions.numbers import parse_count, parse_count_or_zero, parse_int
from landfall.functions.text import empty_to_null, is_missing, padded_code
from landfall.operators.groups import aggregate_small_groups
from landfall.operators.lookup import join_lookup
from landfall.operators.projection import with_columns_no_pushdown
from landfall.schema import ARRIVAL_FIELDS, COUNT_FIELDS, FIRST_YEAR, LAST_YEAR

_COMPONENT_FIELDS = ("femenino", "masculino", "indefinido")


def with_rule_violations(raw_df: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Add a `broken_rules` array listing the validation rules each record violates.

    - `bad_year`: the year is not an integer from 1900 to 2100.
    - `bad_month`: the month is not a Spanish month name.
    - `no_nationality`: the nationality is missing.
    - `unlisted_code`: the zero-padded country code is not in `country_codes`.
    - `bad_count`: the total, or a non-missing component count, is not a non-negative integer.
    - `sum_mismatch`: counts are valid and present for both sexes, but do not sum to the total.
    - `bad_coordinates`: coordinates are present but are not a valid location.
    """
    parsed_df = with_columns_no_pushdown(
        raw_df,
        {
            "_year": parse_int("anio"),
            "_code": padded_code("codigo_iso"),
            "_point": parse_point("latitud_longitud"),
            "_total": parse_count("total"),
            **{
                f"_{name}": parse_count_or_zero(name).cast("bigint")
                for name in _COMPONENT_FIELDS
            },
        },
    )
    codes_df = country_codes.select(
        F.col("codigo_iso").alias("_code"), F.lit(True).alias("_listed")
    )
    joined_df = join_lookup(parsed_df, codes_df, ["_code"], spread_by="row_id")

    def is_not_true(condition):
        return ~condition.eqNullSafe(True)

    bad_count = reduce(
        or_,
        [is_not_true(F.col(f"_{name}") >= 0) for name in ("total", *_COMPONENT_FIELDS)],
    )
    has_both_sexes = ~is_missing("femenino") & ~is_missing("masculino")
    sum_mismatch = sum(F.col(f"_{name}") for name in _COMPONENT_FIELDS) != F.col(
        "_total"
    )
    rules = {
        "bad_year": is_not_true(F.col("_year").between(FIRST_YEAR, LAST_YEAR)),
        "bad_month": month_number("mes").isNull(),
        "no_nationality": is_missing("nacionalidad"),
        "unlisted_code": F.col("_listed").isNull(),
        "bad_count": bad_count,
        "sum_mismatch": ~bad_count & has_both_sexes & sum_mismatch,
        "bad_coordinates": ~is_missing("latitud_longitud")
        & is_not_true(is_valid_location(F.col("_point"))),
    }
    violations = F.array(
        *[
            F.when(is_violated, rule).otherwise("")
            for rule, is_violated in rules.items()
        ]
    )
    return joined_df.select(
        *raw_df.columns, F.array_remove(violations, "").alias("broken_rules")
    )


def deduplicate_records(raw_df: DataFrame) -> DataFrame:
    """Return each distinct record with its lowest `row_id` and its occurrence count, `n_copies`.

    Each task holds a bounded number of records, and even a heavily duplicated record is shuffled as
    only a few rows.
    """
    normalized_df = raw_df.select(
        "row_id", *[empty_to_null(name).alias(name) for name in ARRIVAL_FIELDS]
    )
    deduplicated_df = aggregate_small_groups(
        normalized_df,
        ARRIVAL_FIELDS,
        F.min("row_id").alias("row_id"),
        F.count("*").alias("n_copies"),
    )
    return deduplicated_df.select("row_id", *ARRIVAL_FIELDS, "n_copies")


def recover_counts(raw_df: DataFrame) -> DataFrame:
    """Derive missing or unparseable counts from the other counts in the same record.

    Component counts sum to the total, so a single missing value among `femenino`, `masculino` and
    `total` can be `recovered` exactly. Records with a negative input or derived count are skipped.
    """
    counts = {f"_{name}": parse_count(name).cast("bigint") for name in COUNT_FIELDS}
    parsed_df = with_columns_no_pushdown(
        raw_df, counts | {"_indefinido": parse_count_or_zero("indefinido")}
    )
    female, male, total, unspecified = map(F.col, [*counts, "_indefinido"])
    derived_counts = {
        "femenino": total - unspecified - male,
        "masculino": total - unspecified - female,
        "total": female + male + unspecified,
    }

    def recover_if_null(name: str, value: Column) -> Column:
        details = F.struct(
            F.lit(name).alias("column_name"),
            empty_to_null(name).alias("raw_text"),
            value.try_cast("int").alias("recovered"),
        )
        return F.when(F.col(f"_{name}").isNull(), details)

    recovery = F.coalesce(
        *[recover_if_null(name, value) for name, value in derived_counts.items()]
    )
    return (
        parsed_df.filter(F.least(female, male, total, unspecified) >= 0)
        .select("row_id", F.inline(F.array(recovery)))
        .filter(F.col("recovered") >= 0)
    )
