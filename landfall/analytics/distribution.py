"""Distribution of record totals: histograms, quantiles, outliers, estimates and samples."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.analytics.cleaning import filter_usable_records
from landfall.analytics.overview import count_records
from landfall.functions.numbers import parse_int, percentage
from landfall.functions.text import empty_to_null
from landfall.operators.lookup import join_lookup
from landfall.operators.projection import create_literal_df
from landfall.operators.quantiles import exact_quantiles
from landfall.operators.ranking import top_k_per_group
from landfall.operators.statistics import QUANTILE_ACCURACY
from landfall.schema import ARRIVAL_FIELDS
from landfall.workspace import materialize

# 2^15 registers give a distinct count a standard error of about 0.6%.
_SKETCH_BITS = 15


def compute_total_histogram(raw_df: DataFrame) -> DataFrame:
    """Count records and visitors per year, bucketed by `total` into 0, 1-9, 10-99 and so on."""
    digits = F.when(
        F.col("total") > 0, F.length(F.col("total").cast("string"))
    ).otherwise(0)
    buckets = (
        filter_usable_records(raw_df, "anio")
        .groupBy("anio", digits.alias("digits"))
        .agg(F.count("*").alias("n_records"), F.sum("total").alias("visitors"))
    )
    year_window = Window.partitionBy("anio")
    n_at_or_above = F.sum("n_records").over(year_window.orderBy(F.desc("digits")))
    return buckets.select(
        "anio",
        F.floor(F.pow(F.lit(10), F.col("digits") - 1)).alias("band_low"),
        (F.floor(F.pow(F.lit(10), "digits")) - 1).alias("band_high"),
        "n_records",
        "visitors",
        percentage(n_at_or_above, F.sum("n_records").over(year_window)).alias(
            "pct_at_or_above"
        ),
    )


def find_iqr_outliers(raw_df: DataFrame, iqr_multiplier: int = 3) -> DataFrame:
    """Return records whose total exceeds Q3 + `iqr_multiplier` * IQR for their nationality."""
    records = filter_usable_records(raw_df, "nacionalidad").select(
        "row_id", "nacionalidad", "total"
    )
    quartiles = exact_quantiles(
        records, ["nacionalidad"], "total", {"q1": 25, "q3": 75}
    )
    q3 = F.col("q3").cast("bigint")
    fences = materialize(
        quartiles.withColumn("upper_fence", q3 + iqr_multiplier * (q3 - F.col("q1")))
    )
    return (
        join_lookup(records, fences, ["nacionalidad"], spread_by="row_id", how="inner")
        .filter(F.col("total") > F.col("upper_fence"))
        .select("row_id", "nacionalidad", "total", "q1", "q3", "upper_fence")
    )


def estimate_quantiles(raw_df: DataFrame) -> DataFrame:
    """Return the record count, approximate p50, p90 and p99, and maximum total per nationality."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = F.percentile_approx(
        "total", list(quantiles.values()), QUANTILE_ACCURACY
    )
    return (
        filter_usable_records(raw_df, "nacionalidad")
        .groupBy("nacionalidad")
        .agg(
            F.count("*").alias("n_records"),
            *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
            F.max("total").alias("max_total"),
        )
    )


def estimate_distinct_counts(raw_df: DataFrame) -> DataFrame:
    """Estimate distinct record and nationality counts per year and overall (`grain` = `all`).

    A single scan builds HyperLogLog sketches per year, which are merged for the overall row.
    """
    # xxhash64 skips nulls, so without coalescing, the same values in shifted columns would collide.
    record_hash = F.xxhash64(*[F.coalesce(name, F.lit("")) for name in ARRIVAL_FIELDS])
    name_hash = F.when(F.col("nacionalidad") != "", F.xxhash64("nacionalidad"))
    by_year = raw_df.groupBy(parse_int("anio").alias("year")).agg(
        F.count("*").alias("n_records"),
        F.hll_sketch_agg(record_hash, _SKETCH_BITS).alias("approx_records"),
        F.hll_sketch_agg(name_hash, _SKETCH_BITS).alias("approx_nationalities"),
    )
    by_grain = by_year.withColumn("grain", F.explode(F.lit(["year", "all"])))
    default_overall_row = create_literal_df(
        raw_df.sparkSession, [{"grain": "all", "n_records": 0}]
    )
    return (
        by_grain.unionByName(default_overall_row, allowMissingColumns=True)
        .groupBy("grain", F.when(F.col("grain") == "year", F.col("year")).alias("anio"))
        .agg(
            F.sum("n_records").alias("n_records"),
            *[
                F.hll_sketch_estimate(F.hll_union_agg(sketch)).alias(sketch)
                for sketch in ("approx_records", "approx_nationalities")
            ],
        )
    )


def stratified_sample(raw_df: DataFrame, size: int = 20, seed: int = 0) -> DataFrame:
    """Sample up to `size` records per nationality, with weights that sum to the stratum size.

    Records with the lowest seeded hash of `row_id` are selected, so the sample is deterministic
    regardless of row order or task retries.
    """
    records = raw_df.select(
        "row_id", F.coalesce("nacionalidad", F.lit("")).alias("stratum")
    )
    hash_order = [F.xxhash64(F.lit(seed), "row_id"), F.col("row_id")]
    sampled_df = top_k_per_group(records, ["stratum"], hash_order, size)
    return sampled_df.join(count_records(records, "stratum"), "stratum").select(
        empty_to_null("stratum").alias("nacionalidad"),
        F.col("place").alias("draw_no"),
        "row_id",
        "n_records",
        (F.col("n_records") / F.least("n_records", F.lit(size))).alias("weight"),
    )
