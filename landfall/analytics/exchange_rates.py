"""Validate exchange rate quotes and join monthly rates to visitor arrivals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.analytics.cleaning import aggregate_visitors
from landfall.functions.months import (
    month_index_to_date,
    month_index,
    date_to_month_index,
)
from landfall.functions.numbers import is_finite
from landfall.operators.lookup import join_lookup
from landfall.operators.quantiles import exact_quantiles
from landfall.workspace import materialize


def compute_monthly_rates(
    rates: DataFrame, first_month: int, last_month: int
) -> DataFrame:
    """Compute the quote count, days covered and mean rate per `month` index in a range.

    Each quote is weighted by the number of days it is valid in the month. Quotes are pre-aggregated
    by validity period before exploding into months, so the explode scales with periods, not quotes.
    """
    start = F.col("vigenciadesde")
    end = F.col("vigenciahasta")
    periods = (
        rates.filter(_has_valid_value() & _has_valid_period())
        .groupBy(start, end)
        .agg(F.count("*").alias("n_quotes"), F.sum("valor").alias("summed"))
    )
    overlap_start = F.greatest(date_to_month_index(start), F.lit(first_month))
    overlap_end = F.least(date_to_month_index(end), F.lit(last_month))
    monthly_periods = (
        periods.filter(overlap_start <= overlap_end)
        .withColumn("month", F.explode(F.sequence(overlap_start, overlap_end)))
        .withColumn(
            "from_day", F.dayofmonth(F.greatest(start, month_index_to_date("month")))
        )
        .withColumn(
            "to_day",
            F.dayofmonth(F.least(end, F.last_day(month_index_to_date("month")))),
        )
    )
    n_days = F.col("to_day") - F.col("from_day") + 1
    day_bitmask = F.expr("shiftleft(1L, to_day + 1) - shiftleft(1L, from_day)")
    return monthly_periods.groupBy("month").agg(
        F.sum("n_quotes").alias("n_quotes"),
        F.bit_count(F.bit_or(day_bitmask)).alias("days_covered"),
        (F.sum(F.col("summed") * n_days) / F.sum(F.col("n_quotes") * n_days)).alias(
            "mean_rate"
        ),
    )


def join_visitors_with_rates(raw_df: DataFrame, rates: DataFrame) -> DataFrame:
    """Left join monthly visitor totals to the rates from `compute_monthly_rates`."""
    monthly_visitors = materialize(
        aggregate_visitors(raw_df, "anio", "month_no").select(
            month_index("anio", "month_no").alias("month"), "visitors"
        )
    )
    first_month, last_month = monthly_visitors.agg(
        F.min("month"), F.max("month")
    ).first()
    return (
        monthly_visitors.join(
            compute_monthly_rates(rates, first_month or 0, last_month or 0),
            "month",
            "left",
        )
        .fillna(0, ["n_quotes", "days_covered"])
        .withColumn("month_start", month_index_to_date("month"))
        .select("month_start", "visitors", "n_quotes", "days_covered", "mean_rate")
    )


def find_suspect_quotes(rates: DataFrame, factor: float = 2) -> DataFrame:
    """Return invalid or outlier quotes, each with the first `reason` that applies.

    The reasons are `no_value`, `bad_period`, `too_high` and `too_low`. The last two mean a quote is
    off by more than `factor` from `usual_rate`, the median of quotes starting in the same month.
    They catch misplaced decimal points, which pass every other check and distort the monthly mean.
    """
    value = F.col("valor")
    median_rate = F.col("usual_rate")
    quotes = rates.withColumn("month", date_to_month_index("vigenciadesde"))
    medians = exact_quantiles(
        quotes.filter(_has_valid_value()), ["month"], "valor", {"usual_rate": 50}
    )
    reason = (
        F.when(~_has_valid_value().eqNullSafe(True), "no_value")
        .when(~_has_valid_period().eqNullSafe(True), "bad_period")
        .when(value > median_rate * factor, "too_high")
        .when(value < median_rate / factor, "too_low")
    )
    return (
        join_lookup(quotes, materialize(medians), ["month"], spread_by="valor")
        .select(*rates.columns, median_rate, reason.alias("reason"))
        .dropna(subset="reason")
    )


def _has_valid_value() -> Column:
    return is_finite("valor") & (F.col("valor") > 0)


def _has_valid_period() -> Column:
    return F.col("vigenciadesde") <= F.col("vigenciahasta")
