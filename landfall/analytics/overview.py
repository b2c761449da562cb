"""Summary queries over cleaned records: counts, sums, min/max and top-k."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.numbers import is_finite
from landfall.functions.text import as_column
from landfall.operators.quantiles import exact_quantiles
from landfall.operators.ranking import ranking_order, top_k
from landfall.operators.running import with_row_number
from landfall.operators.statistics import QUARTILES
from landfall.schema import HIGH_TOTAL


def filter_above_threshold(df: DataFrame, column: str, threshold: float) -> DataFrame:
    """Return rows where `column` is strictly greater than `threshold`. Nulls are excluded."""
    return df.filter(as_column(column) > threshold)


def count_records(records: DataFrame, key: str) -> DataFrame:
    """Count records per `key` as `n_records`. Nulls form their own group."""
    return records.groupBy(key).agg(F.count("*").alias("n_records"))


def count_records_per_year(records: DataFrame) -> DataFrame:
    """Count records per year, with `place` as the row number by ascending year (nulls first)."""
    year = F.col("anio")
    return with_row_number(
        count_records(records, "anio"), [], [year], block=F.shiftright(year, 16)
    )


def get_min_max_totals(records: DataFrame) -> DataFrame:
    """Return a single row with the maximum and minimum total."""
    return records.agg(
        F.max("total").alias("max_entradas"), F.min("total").alias("min_entradas")
    )


def find_months_above_threshold(
    records: DataFrame, threshold: int = HIGH_TOTAL
) -> DataFrame:
    """Return records whose total exceeds `threshold`, with their year, month and nationality."""
    return filter_above_threshold(records, "total", threshold).select(
        "row_id", "total", "anio", "mes", "nacionalidad"
    )


def largest_records(records: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` records by total, breaking ties by lowest `row_id`."""
    return top_k(records, ranking_order("total", "row_id"), k)


def sum_entries_by_nationality(records: DataFrame) -> DataFrame:
    """Sum totals per nationality as `total_entradas`, which is null if all its totals are null."""
    return records.groupBy("nacionalidad").agg(F.sum("total").alias("total_entradas"))


def get_top_nationalities(records: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` nationalities by total visitors."""
    order = ranking_order("total_entradas", "nacionalidad")
    return top_k(sum_entries_by_nationality(records), order, k)


def compute_exact_summary(df: DataFrame, column: str) -> DataFrame:
    """Return one row of summary statistics, with exact quartiles, for a column's finite values."""
    values = df.select(F.when(is_finite(column), as_column(column)).alias("value"))
    stats = values.agg(
        F.count("value").alias("n_values"),
        F.count_if(F.col("value").isNull()).alias("n_skipped"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("stddev"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    quartiles = exact_quantiles(values, [], "value", QUARTILES)
    output_cols = [
        "n_values",
        "n_skipped",
        "mean",
        "stddev",
        "min_value",
        *QUARTILES,
        "max_value",
    ]
    combined_df = stats.unionByName(quartiles, allowMissingColumns=True)
    return combined_df.agg(*[F.max(name).alias(name) for name in output_cols])
