"""Seasonal adjustment and linear trends of each nationality's monthly visitors."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.analytics.monthly import aggregate_monthly_visitors
from landfall.functions.months import month_index_to_date


def adjust_for_season(raw_df: DataFrame, iterations: int = 10) -> DataFrame:
    """Divide monthly visitors by the nationality's seasonal factor for that calendar month.

    Visitors are modelled as a level per year times a factor per month. Levels and factors are
    fitted alternately over the months that had visitors, so gaps bias neither, and the factors are
    then normalized to a mean of 1. All iterations share one shuffle.
    """
    nationality_window = Window.partitionBy("nacionalidad")
    year_window = Window.partitionBy("nacionalidad", "anio")
    month_window = Window.partitionBy("nacionalidad", "month_no")
    fit_df = (
        aggregate_monthly_visitors(raw_df)
        .filter(F.col("visitors") > 0)
        .repartition("nacionalidad")
        .withColumn("factor", F.lit(1.0))
    )
    for _ in range(iterations):
        fit_df = fit_df.withColumn(
            "level",
            F.sum("visitors").over(year_window) / F.sum("factor").over(year_window),
        )
        fit_df = fit_df.withColumn(
            "factor",
            F.sum("visitors").over(month_window) / F.sum("level").over(month_window),
        )
    # Each factor counts once in the mean, regardless of how many years it appears in.
    fit_df = fit_df.withColumn("share", 1 / F.count("*").over(month_window))
    factor_sum = F.sum(F.col("factor") * F.col("share")).over(nationality_window)
    factor = F.col("factor") * F.sum("share").over(nationality_window) / factor_sum
    return fit_df.select(
        "nacionalidad",
        month_index_to_date("month").alias("month_start"),
        "visitors",
        factor.alias("seasonal_factor"),
        (F.col("visitors") / factor).alias("adjusted"),
    )


def fit_linear_trends(raw_df: DataFrame, min_months: int = 3) -> DataFrame:
    """Fit a least-squares line to each nationality's monthly visitors.

    `slope` is in visitors per month and `intercept` is the fitted value in the nationality's first
    month. Months without records are excluded. A constant series has slope 0 and null `r_squared`.
    """
    has_variance = F.min("visitors") < F.max("visitors")
    slope = F.when(has_variance, F.regr_slope("visitors", "month")).otherwise(0.0)
    return (
        aggregate_monthly_visitors(raw_df)
        .groupBy("nacionalidad")
        .agg(
            F.count("*").cast("int").alias("n_months"),
            slope.alias("slope"),
            (F.avg("visitors") - slope * (F.avg("month") - F.min("month"))).alias(
                "intercept"
            ),
            F.when(has_variance, F.regr_r2("visitors", "month")).alias("r_squared"),
        )
        .filter(F.col("n_months") >= min_months)
    )
