"""Forecast monthly visitors a year ahead for each country in the reference list.

The forecast is the coming year's level times the month's seasonal share. Both are estimated with
medians, so a collapse such as a border closure, or a single outlier month, doesn't affect later
years. Most countries have few records, so growth is shrunk towards market growth, and each month's
share is smoothed with those of the adjacent months.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.analytics.monthly import MONTH_COLUMNS, pivot_visitors_by_month
from landfall.analytics.names import filter_official_names
from landfall.functions.numbers import array_median, floor_div
from landfall.workspace import materialize

_LEVEL_YEARS = 3
_GROWTH_SPAN_YEARS = 10
_MAX_GROWTH = math.log(1.25)


def forecast_year(
    raw_df: DataFrame, country_codes: DataFrame, year: int = 2024
) -> DataFrame:
    """Return `actual` visitors, a flat `baseline` and the `forecast` per country and month of `year`.

    Both predictions use earlier years only. The baseline is the country's monthly average, rounded
    down to an integer.
    """
    yearly_df = materialize(
        filter_official_names(pivot_visitors_by_month(raw_df, "anio"), country_codes)
    )
    history_df = yearly_df.filter(F.col("anio") < year)
    training_years = sorted(
        row.anio for row in history_df.select("anio").distinct().collect()
    )
    model_df = materialize(_fit(history_df))
    market_growth = model_df.agg(F.median("growth")).first()[0] or 0.0
    actual_df = yearly_df.filter(F.col("anio") == year).select(
        "nacionalidad", F.array(*MONTH_COLUMNS).alias("actual")
    )
    month = F.col("month")
    return (
        model_df.join(actual_df, "nacionalidad", "left")
        .withColumn("growth", _shrink_growth(F.col("growth"), market_growth))
        .withColumn("level", _estimate_level(training_years[-_LEVEL_YEARS:], year))
        .withColumn("month", F.explode(F.lit(list(range(12)))))
        .select(
            "nacionalidad",
            (month + 1).alias("month_no"),
            F.coalesce(F.get("actual", month), F.lit(0)).alias("actual"),
            floor_div("visitors", 12 * max(len(training_years), 1)).alias("baseline"),
            F.coalesce(F.col("level") * _smoothed_share(month), F.lit(0.0)).alias(
                "forecast"
            ),
        )
    )


def compute_forecast_errors(forecasts_df: DataFrame) -> DataFrame:
    """Return one row with the total absolute errors of the forecast and the baseline."""
    return forecasts_df.agg(
        F.count("*").alias("n_months"),
        F.sum(F.abs(F.col("forecast") - F.col("actual"))).alias("forecast_error"),
        F.sum(F.abs(F.col("baseline") - F.col("actual"))).alias("baseline_error"),
    )


def _fit(history_df: DataFrame) -> DataFrame:
    """Compute each country's yearly visitors (`by_year`), median monthly `shares` and `growth`.

    Growth is the median annualized change in log visitors over lags of one to ten years.
    """
    country_window = Window.partitionBy("nacionalidad").orderBy("anio")

    def lagged_diff(value: Column, lag: int) -> Column:
        return value - F.lag(value, lag).over(country_window)

    lags = range(1, _GROWTH_SPAN_YEARS + 1)
    slopes = [
        lagged_diff(F.log("yearly"), lag) / lagged_diff(F.col("anio"), lag)
        for lag in lags
    ]
    shares = [F.median(F.try_divide(month, "yearly")) for month in MONTH_COLUMNS]
    return (
        history_df.withColumn("yearly", sum(F.col(month) for month in MONTH_COLUMNS))
        .withColumn("slopes", F.array(*slopes))
        .groupBy("nacionalidad")
        .agg(
            F.sum("yearly").alias("visitors"),
            F.min("anio").alias("first_year"),
            F.map_from_entries(F.collect_list(F.struct("anio", "yearly"))).alias(
                "by_year"
            ),
            F.array(*shares).alias("shares"),
            array_median(F.flatten(F.collect_list("slopes"))).alias("growth"),
        )
    )


def _shrink_growth(growth: Column, market_growth: float) -> Column:
    shrunk_growth = (F.coalesce(growth, F.lit(market_growth)) + market_growth) / 2
    return F.greatest(F.lit(-_MAX_GROWTH), F.least(shrunk_growth, F.lit(_MAX_GROWTH)))


def _estimate_level(recent_years: list[int], year: int) -> Column:
    """Return the median of a country's recent yearly totals, extrapolated to `year` by its growth."""

    def extrapolate(past_year: Column) -> Column:
        visitors = F.coalesce(F.try_element_at("by_year", past_year), F.lit(0))
        projected = visitors * F.exp(F.col("growth") * (year - past_year))
        return F.when(past_year >= F.col("first_year"), projected)

    return array_median(
        F.transform(F.lit(recent_years).cast("array<int>"), extrapolate)
    )


def _smoothed_share(month: Column) -> Column:
    previous, current, following = (
        F.get("shares", F.pmod(month + offset, F.lit(12))) for offset in (-1, 0, 1)
    )
    return (previous + 2 * current + following) / 4
