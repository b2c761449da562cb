"""Counts, statistics and distributions of the raw tables."""

from pyspark.sql import DataFrame, SparkSession

from landfall.analytics import cleaning, distribution, overview
from landfall.operators import statistics
from landfall.schema import ARRIVAL_FIELDS, COUNT_FIELDS
from landfall.sources.raw_tables import load


def raw_text_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each string column of the arrivals before any cleaning."""
    return statistics.profile_text(load(spark, data_dir, "arrivals"), ARRIVAL_FIELDS)


def summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the year and counts of complete records, with approximate quartiles."""
    records = cleaning.drop_incomplete(load(spark, data_dir, "arrivals"))
    return statistics.summarize(records, ["anio", *COUNT_FIELDS])


def describe_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the year, counts and female percentage after filling missing values."""
    records = cleaning.clean_with_defaults(load(spark, data_dir, "arrivals"))
    columns = ["anio", *COUNT_FIELDS, "porcentaje_femenino"]
    return statistics.summarize(records, columns, quartiles=False)


def value_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the exchange rates, with exact quartiles."""
    return overview.compute_exact_summary(
        load(spark, data_dir, "rate_periods"), "valor"
    )


def count_by_nationality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records (not visitors) per nationality."""
    records = cleaning.empty_strings_to_null(load(spark, data_dir, "arrivals"))
    return overview.count_records(records, "nacionalidad")


def count_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count complete records per year, sorted by year ascending with nulls first."""
    records = cleaning.drop_incomplete(load(spark, data_dir, "arrivals"))
    return overview.count_records(records, "anio").orderBy("anio")


def total_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum and minimum total among complete records."""
    return overview.get_min_max_totals(
        cleaning.drop_incomplete(load(spark, data_dir, "arrivals"))
    )


def total_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a yearly histogram of record totals, binned by order of magnitude."""
    return distribution.compute_total_histogram(load(spark, data_dir, "arrivals"))


def relative_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records that are IQR outliers within their nationality."""
    return distribution.find_iqr_outliers(load(spark, data_dir, "arrivals"))


def approx_total_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of record totals per nationality."""
    return distribution.estimate_quantiles(load(spark, data_dir, "arrivals"))


def approx_distinct_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of records and spellings, per year and overall."""
    return distribution.estimate_distinct_counts(load(spark, data_dir, "arrivals"))


def stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic, weighted sample of up to 20 records per nationality."""
    return distribution.stratified_sample(load(spark, data_dir, "arrivals"))
