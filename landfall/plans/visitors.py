"""Visitor analytics by nationality, time period and origin."""

from pyspark.sql import DataFrame, SparkSession

from landfall.analytics import (
    cleaning,
    countries,
    exchange_rates,
    geography,
    monthly,
    overview,
    rankings,
)
from landfall.operators.ranking import ranking_order
from landfall.schema import OUTLIER_TOTAL
from landfall.sources.raw_tables import load


def top_nationalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 nationalities by visitor count."""
    records = cleaning.drop_incomplete(load(spark, data_dir, "arrivals"))
    return overview.get_top_nationalities(records)


def sum_by_nationality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum visitors per nationality over complete records."""
    records = cleaning.drop_incomplete(load(spark, data_dir, "arrivals"))
    return overview.sum_entries_by_nationality(records)


def visitors_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum visitors per official country, including those reported under alternate names."""
    country_codes = load(spark, data_dir, "country_codes")
    resolved = countries.resolve_countries(
        load(spark, data_dir, "arrivals"), country_codes
    )
    return countries.aggregate_visitors_by_country(resolved)


def top_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 complete records by total."""
    return overview.largest_records(
        cleaning.drop_incomplete(load(spark, data_dir, "arrivals"))
    )


def sort_descending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort all records by total descending after filling missing values."""
    records = cleaning.clean_with_defaults(load(spark, data_dir, "arrivals"))
    return records.orderBy(*ranking_order("total", "row_id"))


def filter_high_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year, month and nationality of each complete record with over 5,000 visitors."""
    return overview.find_months_above_threshold(
        cleaning.drop_incomplete(load(spark, data_dir, "arrivals"))
    )


def filter_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records with over 50,000 visitors after filling missing values."""
    records = cleaning.clean_with_defaults(load(spark, data_dir, "arrivals"))
    return overview.filter_above_threshold(records, "total", OUTLIER_TOTAL)


def filter_value_above(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exchange rates above 5,000 with their validity periods."""
    return overview.filter_above_threshold(
        load(spark, data_dir, "rate_periods"), "valor", 5000
    )


def busiest_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 calendar months by visitor count, each with its top nationality."""
    return rankings.get_top_months(load(spark, data_dir, "arrivals"))


def yearly_top_nationalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's top 10 nationalities with their previous year's rank."""
    return rankings.get_top_nationalities_by_year(load(spark, data_dir, "arrivals"))


def nationality_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each nationality's share and cumulative share of all visitors."""
    return rankings.compute_nationality_shares(load(spark, data_dir, "arrivals"))


def sex_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up visitors by sex per continent and year, with subtotals and a grand total."""
    country_codes = load(spark, data_dir, "country_codes")
    return rankings.rollup_visitors_by_sex(
        load(spark, data_dir, "arrivals"), country_codes
    )


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly visitors per nationality with growth, year-to-date and 12-month totals."""
    return monthly.compute_growth_metrics(load(spark, data_dir, "arrivals"))


def missing_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of consecutive months in which a nationality has no valid record."""
    return monthly.find_missing_months(load(spark, data_dir, "arrivals"))


def seasonal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each nationality's visitors by month of the year, and its peak month."""
    return monthly.compute_seasonal_profile(load(spark, data_dir, "arrivals"))


def nationality_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of monthly visitors for countries in the code lookup."""
    country_codes = load(spark, data_dir, "country_codes")
    return monthly.compute_country_correlations(
        load(spark, data_dir, "arrivals"), country_codes
    )


def monthly_visitors_and_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join monthly visitor counts with the average exchange rate in effect that month."""
    rates = load(spark, data_dir, "rate_periods")
    return exchange_rates.join_visitors_with_rates(
        load(spark, data_dir, "arrivals"), rates
    )


def origin_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate visitors by five-degree grid cell for map visualization."""
    return geography.aggregate_by_grid_cell(load(spark, data_dir, "arrivals"))
