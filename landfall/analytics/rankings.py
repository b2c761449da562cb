"""Visitor rankings, shares and breakdowns by nationality, period and sex."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.analytics.cleaning import aggregate_visitors, cast_integer_columns
from landfall.functions.numbers import percentage
from landfall.functions.text import padded_code
from landfall.operators.ranking import ranking_order, top_value_by_weight, top_k
from landfall.operators.running import with_row_number, with_running_aggregates
from landfall.schema import COUNT_FIELDS, OUTLIER_TOTAL


def get_top_months(raw_df: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` calendar months by visitors, each with its top nationality."""
    nationality = F.when(F.col("nacionalidad") != "", F.col("nacionalidad"))
    monthly_df = (
        aggregate_visitors(
            raw_df.withColumn("name", nationality), "anio", "month_no", "name"
        )
        .groupBy(F.make_date("anio", "month_no", F.lit(1)).alias("month_start"))
        .agg(
            F.sum("visitors").alias("visitors"),
            F.sum("n_records").alias("n_records"),
            top_value_by_weight("name", "visitors").alias("top_nationality"),
            F.max(F.when(F.col("name").isNotNull(), F.col("visitors"))).alias(
                "top_visitors"
            ),
        )
    )
    return top_k(monthly_df, ranking_order("visitors", "month_start"), k)


def get_top_nationalities_by_year(raw_df: DataFrame, k: int = 10) -> DataFrame:
    """Return each year's top `k` nationalities with their prior-year rank, which may exceed `k`."""
    totals_df = aggregate_visitors(raw_df, "anio", "nacionalidad").select(
        "anio", "nacionalidad", "visitors"
    )
    ranked_df = with_row_number(
        totals_df, ["anio"], ranking_order("visitors", "nacionalidad")
    )
    rank = F.col("place").cast("int")
    previous_year_window = (
        Window.partitionBy("nacionalidad").orderBy("anio").rangeBetween(-1, -1)
    )
    return ranked_df.select(
        "anio",
        rank.alias("place"),
        "nacionalidad",
        "visitors",
        F.max(rank).over(previous_year_window).alias("previous_place"),
    ).filter(F.col("place") <= k)


def compute_nationality_shares(
    raw_df: DataFrame, major_threshold: int = OUTLIER_TOTAL
) -> DataFrame:
    """Compute each nationality's rank, share and cumulative share of all visitors.

    Misspellings make the cardinality of names grow with the data, so ranking is done in blocks.
    """
    visitors = F.col("visitors")
    ranked_df = with_running_aggregates(
        aggregate_visitors(raw_df, "nacionalidad").select("nacionalidad", "visitors"),
        [],
        ranking_order("visitors", "nacionalidad"),
        {"place": (F.sum, F.lit(1)), "so_far": (F.sum, visitors)},
    )
    return ranked_df.select(
        "nacionalidad",
        F.col("place").cast("int"),
        visitors,
        percentage(visitors, "so_far_overall").alias("share_pct"),
        percentage("so_far", "so_far_overall").alias("cumulative_pct"),
        (visitors > major_threshold).alias("is_major"),
    )


def rollup_visitors_by_sex(raw_df: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Sum visitors by sex per continent and year, with subtotals and a grand total.

    `grain` identifies each row's aggregation level. Records are pre-aggregated by country code and
    year to reduce the input to the join and the cube.
    """
    sum_exprs = [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in COUNT_FIELDS]
    country_totals_df = (
        cast_integer_columns(raw_df)
        .groupBy("codigo_iso", "anio")
        .agg(F.count("*").alias("n_records"), *sum_exprs)
        .withColumn("codigo_iso", padded_code("codigo_iso"))
    )
    grains = F.lit(["continent_year", "continent", "year", "all"])
    return (
        country_totals_df.join(country_codes, "codigo_iso", "left")
        .cube("continente", "anio")
        .agg(
            F.get(grains, F.grouping_id().cast("int")).alias("grain"),
            F.sum("n_records").alias("n_records"),
            *sum_exprs,
        )
        .select("grain", "continente", "anio", "n_records", *COUNT_FIELDS)
        .withColumn("porcentaje_femenino", percentage("femenino", "total"))
    )
