"""Clean raw string records and cast them to typed columns.

The three cleaning strategies intentionally handle missing counts differently: `clean_with_defaults`
keeps every record, `drop_incomplete` keeps complete records, and `get_publishable_records` keeps
those with no unparseable counts. Analyses start from `filter_usable_records`.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.coordinates import (
    is_finite_point,
    is_valid_location,
    parse_point,
)
from landfall.functions.months import month_number
from landfall.functions.numbers import (
    is_integer_text,
    parse_count,
    parse_count_or_zero,
    parse_int,
    percentage,
    strip_commas,
)
from landfall.functions.text import empty_to_null, is_missing
from landfall.operators.projection import with_columns_no_pushdown
from landfall.schema import (
    ARRIVAL_FIELDS,
    COORDINATE_FIELDS,
    COUNT_FIELDS,
    FIRST_YEAR,
    JSON_KEYS,
    LAST_YEAR,
)

# Defaults that `clean_with_defaults` uses to fill missing values.
DEFAULTS = {
    "femenino": "0",
    "masculino": "0",
    "total": "0",
    "indefinido": "Desconocido",
}

# `drop_incomplete` drops records that are missing any of these fields.
REQUIRED_FIELDS = ("total", "codigo_iso")


def empty_strings_to_null(raw_df: DataFrame) -> DataFrame:
    """Convert empty strings to null, matching the CSV reader's behaviour."""
    return raw_df.withColumns({name: empty_to_null(name) for name in ARRIVAL_FIELDS})


def fill_missing(raw_df: DataFrame) -> DataFrame:
    """Fill missing values with `DEFAULTS`, leaving the columns as strings."""
    return empty_strings_to_null(raw_df).fillna(DEFAULTS)


def filter_complete_records(raw_df: DataFrame) -> DataFrame:
    """Return records that have all `REQUIRED_FIELDS`, leaving the columns as strings."""
    return empty_strings_to_null(
        raw_df.filter(reduce(and_, [F.col(name) != "" for name in REQUIRED_FIELDS]))
    )


def cast_integer_columns(records: DataFrame) -> DataFrame:
    """Cast the year and the three counts to integers; unparseable values become null."""
    counts = {name: parse_count(name) for name in COUNT_FIELDS}
    return records.withColumns({"anio": parse_int("anio"), **counts})


def with_coordinates(records: DataFrame, *, on_map_only: bool) -> DataFrame:
    """Add `latitud` and `longitud`, setting both to null if the pair is invalid.

    Any finite pair is accepted unless `on_map_only` is set, which requires a valid location.
    """
    point = F.col("_point")
    is_valid = is_valid_location(point) if on_map_only else is_finite_point(point)
    return (
        with_columns_no_pushdown(records, {"_point": parse_point("latitud_longitud")})
        .withColumns(
            {name: F.when(is_valid, point[name]) for name in COORDINATE_FIELDS}
        )
        .drop("_point")
    )


def clean_with_defaults(raw_df: DataFrame) -> DataFrame:
    """Fill missing values, cast integer columns and add `porcentaje_femenino`, keeping all records.

    Filling runs before casting so that an unparseable count stays null and isn't mistaken for 0.
    """
    return cast_integer_columns(fill_missing(raw_df)).withColumns(derived_columns())


def derived_columns() -> dict[str, Column]:
    """Return the columns that `clean_with_defaults` derives from the counts and appends."""
    return {"porcentaje_femenino": percentage("femenino", "total")}


def drop_incomplete(raw_df: DataFrame) -> DataFrame:
    """Keep records with a total and a country code, cast integer columns and drop `indefinido`.

    Filtering runs before casting, so a record with an unparseable total is kept with a null total.
    """
    return cast_integer_columns(filter_complete_records(raw_df)).drop("indefinido")


def has_parseable_counts() -> Column:
    """Return whether every count in a raw record is either missing or a 32-bit integer."""
    return reduce(
        and_, [parse_count_or_zero(name).isNotNull() for name in COUNT_FIELDS]
    )


def get_publishable_records(raw_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return records with parseable counts, treating missing counts as 0.

    The output has `extra_cols` followed by the message fields.
    """
    counts = {name: parse_count_or_zero(name) for name in COUNT_FIELDS}
    valid_df = with_columns_no_pushdown(empty_strings_to_null(raw_df), counts).dropna(
        subset=COUNT_FIELDS
    )
    return with_coordinates(valid_df, on_map_only=False).select(*extra_cols, *JSON_KEYS)


def get_rejected_records(raw_df: DataFrame) -> DataFrame:
    """Return the records that `get_publishable_records` rejects, unchanged."""
    counts = {name: F.col(name) for name in COUNT_FIELDS}
    # Fast path: a single regex skips the common case where all counts are short digit strings.
    joined_counts = F.concat_ws(
        ";", *[F.ifnull(name, F.lit("")) for name in COUNT_FIELDS]
    )
    has_simple_counts = joined_counts.rlike(
        r"\A" + ";".join(["[0-9]{0,9}+"] * len(COUNT_FIELDS)) + r"\z"
    )
    return with_columns_no_pushdown(raw_df.filter(~has_simple_counts), counts).filter(
        ~has_parseable_counts()
    )


def find_unparseable_counts(raw_df: DataFrame) -> DataFrame:
    """Return one row per unparseable count that blocks publishing, with the rejection reason."""
    counts = raw_df.unpivot("row_id", list(COUNT_FIELDS), "column_name", "raw_text")
    is_integer = is_integer_text(strip_commas("raw_text"))
    return counts.filter(parse_count_or_zero("raw_text").isNull()).withColumn(
        "reason", F.when(is_integer, "too_large").otherwise("not_integer")
    )


def flag_usable_records(raw_df: DataFrame, *required_cols: str) -> DataFrame:
    """Cast `total` to an integer and set `is_usable` if it is >= 0 and `required_cols` are valid.

    When required, `nacionalidad` must be non-empty, `anio` is cast to an integer and must be in the
    supported year range, and `month_no` is derived from `mes`, which must be a valid month.
    """
    parsed_cols = {"total": parse_count("total")}
    conditions = {"total": F.col("total") >= 0}
    if "nacionalidad" in required_cols:
        conditions["nacionalidad"] = F.col("nacionalidad") != ""
    if "anio" in required_cols:
        parsed_cols["anio"] = parse_int("anio")
        conditions["anio"] = F.col("anio").between(FIRST_YEAR, LAST_YEAR)
    if "month_no" in required_cols:
        parsed_cols["month_no"] = month_number("mes")
        conditions["month_no"] = F.col("month_no") > 0
    checks = [
        F.col(name).isNotNull() & condition for name, condition in conditions.items()
    ]
    return with_columns_no_pushdown(raw_df, parsed_cols).withColumn(
        "is_usable", reduce(and_, checks)
    )


def filter_usable_records(raw_df: DataFrame, *required_cols: str) -> DataFrame:
    """Return the records that `flag_usable_records` flags as usable."""
    return (
        flag_usable_records(raw_df, *required_cols)
        .filter("is_usable")
        .drop("is_usable")
    )


def aggregate_visitors(raw_df: DataFrame, *keys: str) -> DataFrame:
    """Aggregate usable records by `keys` into `n_records`, total `visitors` and `max_total`."""
    return (
        filter_usable_records(raw_df, *keys)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n_records"),
            F.sum("total").alias("visitors"),
            F.max("total").alias("max_total"),
        )
    )


def compare_cleaning_strategies(raw_df: DataFrame) -> DataFrame:
    """Count retained records, unparseable totals and visitors per cleaning strategy and year.

    `fill_plain` is `fill` without stripping thousands separators, and shows how many visitors a
    plain integer cast loses. All strategies are evaluated in a single scan.
    """
    records = with_columns_no_pushdown(
        raw_df,
        {
            "anio": parse_int("anio"),
            "plain": F.when(is_missing("total"), 0).otherwise(parse_int("total")),
            "count": parse_count_or_zero("total"),
            "complete": reduce(and_, [~is_missing(name) for name in REQUIRED_FIELDS]),
            "readable": has_parseable_counts(),
        },
    )
    strategies = {
        "fill_plain": (F.lit(True), F.col("plain")),
        "fill": (F.lit(True), F.col("count")),
        "drop": (F.col("complete"), F.col("count")),
        "publish": (F.col("readable"), F.col("count")),
    }
    metrics = [
        F.struct(
            F.lit(strategy).alias("recipe"),
            "anio",
            F.count_if(is_retained).alias("n_records"),
            F.count_if(is_retained & total.isNull()).alias("n_unreadable"),
            F.sum(F.when(is_retained, total)).alias("visitors"),
        )
        for strategy, (is_retained, total) in strategies.items()
    ]
    by_year = records.groupBy("anio").agg(F.array(*metrics).alias("outcomes"))
    return by_year.select(F.inline("outcomes")).filter(F.col("n_records") > 0)
