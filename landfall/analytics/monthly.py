"""Monthly visitor time series per nationality.

All functions first aggregate by nationality and month. The valid year range bounds the length of
each series, so a nationality's window partition stays small regardless of its record count.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.analytics.cleaning import filter_usable_records, aggregate_visitors
from landfall.analytics.names import filter_official_names
from landfall.functions.months import month_index_to_date, month_index
from landfall.functions.numbers import percentage
from landfall.operators.correlation import correlate_series
from landfall.schema import MONTH_NAMES

MONTH_COLUMNS = tuple(name.lower() for name in MONTH_NAMES)


def aggregate_monthly_visitors(raw_df: DataFrame) -> DataFrame:
    """Sum `visitors` by nationality, `anio` and `month_no`, and add the `month` index."""
    totals = aggregate_visitors(raw_df, "nacionalidad", "anio", "month_no")
    month = month_index("anio", "month_no").alias("month")
    return totals.select("nacionalidad", "anio", "month_no", month, "visitors")


def find_missing_months(raw_df: DataFrame) -> DataFrame:
    """Find gaps of one or more months between each nationality's records."""
    month = F.col("month")
    next_month = F.lead(month).over(Window.partitionBy("nacionalidad").orderBy(month))
    gaps = aggregate_monthly_visitors(raw_df).select(
        "nacionalidad",
        month_index_to_date(month + 1).alias("gap_start"),
        month_index_to_date(next_month - 1).alias("gap_end"),
        (next_month - month - 1).alias("n_months"),
    )
    return gaps.filter(F.col("n_months") > 0)


def compute_growth_metrics(raw_df: DataFrame) -> DataFrame:
    """Return monthly visitors with year-on-year growth, year-to-date and trailing 12-month totals.

    Window frames range over calendar months rather than rows, so missing months don't widen them.
    """
    series_window = Window.partitionBy("nacionalidad").orderBy("month")
    ytd_window = Window.partitionBy("nacionalidad", "anio").orderBy("month")
    visitor_sum = F.sum("visitors")
    prior_visitors = visitor_sum.over(series_window.rangeBetween(-12, -12))
    return (
        aggregate_monthly_visitors(raw_df)
        .repartition("nacionalidad")
        .select(
            "nacionalidad",
            month_index_to_date("month").alias("month_start"),
            "visitors",
            prior_visitors.alias("prior_visitors"),
            percentage(F.col("visitors") - prior_visitors, prior_visitors).alias(
                "growth_pct"
            ),
            visitor_sum.over(ytd_window).alias("year_to_date"),
            visitor_sum.over(series_window.rangeBetween(-11, 0)).alias("trailing_year"),
        )
    )


def pivot_visitors_by_month(raw_df: DataFrame, *extra_keys: str) -> DataFrame:
    """Pivot visitors into the twelve `MONTH_COLUMNS`, grouped by nationality and `extra_keys`."""
    monthly_sums = [
        F.sum(F.when(F.col("month_no") == month_no, F.col("total")).otherwise(0)).alias(
            name
        )
        for month_no, name in enumerate(MONTH_COLUMNS, start=1)
    ]
    records = filter_usable_records(raw_df, "nacionalidad", "anio", "month_no")
    return records.groupBy("nacionalidad", *extra_keys).agg(*monthly_sums)


def compute_seasonal_profile(raw_df: DataFrame) -> DataFrame:
    """Return visitors by calendar month, the earliest peak month and the peak-to-average ratio."""
    monthly_totals = F.array(*MONTH_COLUMNS)
    peak = F.array_max(monthly_totals)
    total_visitors = sum(F.col(name) for name in MONTH_COLUMNS)
    return pivot_visitors_by_month(raw_df).withColumns(
        {
            "peak_month": F.array_position(monthly_totals, peak).cast("int"),
            "peak_index": F.try_divide(peak * 12.0, total_visitors),
        }
    )


def compute_country_correlations(
    raw_df: DataFrame, country_codes: DataFrame, min_months: int = 12
) -> DataFrame:
    """Compute pairwise correlations of monthly visitors between countries in `country_codes`.

    Months without records are treated as missing, not 0. The code list bounds the number of pairs.
    """
    series = filter_official_names(aggregate_monthly_visitors(raw_df), country_codes)
    pairs = correlate_series(series, "nacionalidad", "month", "visitors", min_months)
    return pairs.toDF("nationality_a", "nationality_b", "n_months", "correlation")
