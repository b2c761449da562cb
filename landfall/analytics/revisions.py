"""Revisions to monthly totals caused by late-arriving records."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.analytics.cleaning import filter_usable_records
from landfall.functions.months import (
    month_index_to_date,
    month_index,
    date_to_month_index,
)
from landfall.functions.numbers import percentage
from landfall.operators.quantiles import exact_quantiles

# Sentinel value the registry uses on receipts with an unknown filing date.
_PLACEHOLDER_DAY = date(1970, 1, 1)


def summarize_late_filings(raw_df: DataFrame) -> DataFrame:
    """Summarize total and late records and visitors per month, with the resulting revision.

    Records have no filing date, only a filing order in `row_id`, so a record counts as late if its
    `row_id` exceeds the next calendar month's median. Unlike the minimum, the median is robust to a
    few mistyped years. `revision_pct` is late visitors as a percentage of on-time visitors. When
    receipts are available, `compute_filing_delays` uses the actual filing dates.
    """
    month = month_index("anio", "month_no").alias("month")
    usable_df = filter_usable_records(raw_df, "anio", "month_no").select(
        month, "row_id", "total"
    )
    medians_df = exact_quantiles(usable_df, ["month"], "row_id", {"deadline": 50})
    # Safe to broadcast: the valid year range limits this to 2,412 rows.
    deadlines_df = F.broadcast(medians_df.withColumn("month", F.col("month") - 1))
    is_late = F.col("row_id") > F.col("deadline")
    late_visitors = F.col("late_visitors")
    return (
        usable_df.join(deadlines_df, "month", "left")
        .groupBy(month_index_to_date("month").alias("month_start"))
        .agg(
            F.count("*").alias("n_records"),
            F.sum("total").alias("visitors"),
            F.count_if(is_late).alias("n_late"),
            F.sum(F.when(is_late, F.col("total")).otherwise(0)).alias("late_visitors"),
        )
        .withColumn(
            "revision_pct", percentage(late_visitors, F.col("visitors") - late_visitors)
        )
    )


def compute_filing_delays(raw_df: DataFrame, receipts_df: DataFrame) -> DataFrame:
    """Aggregate records and visitors by calendar month and filing delay (`delay_months`).

    A record's filing date is its earliest receipt date, ignoring placeholders. The delay is null if
    there is no such date, and negative if the record was filed before the month it reports on.
    `known_pct` is the cumulative share of the month's visitors with a known filing date, which
    indicates when a monthly total becomes reliable.
    """
    month = month_index("anio", "month_no").alias("month")
    usable_df = filter_usable_records(raw_df, "anio", "month_no").select(
        month, "row_id", "total"
    )
    dated_df = receipts_df.filter(F.col("filed_on") != _PLACEHOLDER_DAY)
    filings_df = dated_df.groupBy("row_id").agg(
        date_to_month_index(F.min("filed_on")).alias("filed_in")
    )
    delay = (F.col("filed_in") - F.col("month")).alias("delay_months")
    visitors = F.sum(F.when(F.col("delay_months").isNotNull(), F.col("visitors")))
    month_window = Window.partitionBy("month_start")
    running_window = month_window.orderBy("delay_months")
    return (
        usable_df.join(filings_df, "row_id", "left")
        .groupBy(month_index_to_date("month").alias("month_start"), delay)
        .agg(F.count("*").alias("n_records"), F.sum("total").alias("visitors"))
        .withColumn(
            "known_pct",
            percentage(visitors.over(running_window), visitors.over(month_window)),
        )
    )
