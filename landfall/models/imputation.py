"""Impute missing female counts from the female share of each country's visitors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.analytics.cleaning import filter_usable_records
from landfall.functions.numbers import parse_count
from landfall.functions.text import empty_to_null, padded_code
from landfall.operators.lookup import join_lookup
from landfall.operators.projection import with_columns_no_pushdown
from landfall.workspace import materialize

# Prior strength: with this many records, a group's own share has the same weight as the prior.
_PRIOR_RECORDS = 2


def estimate_female_counts(raw_df: DataFrame, test_from: int = 2024) -> DataFrame:
    """Return an `estimate` and a `baseline` for each usable record outside the training set.

    The model is trained on known counts before the year `test_from`. Later known counts have `role`
    `test`, and null or invalid ones `missing`. The baseline applies the overall female share. The
    estimate refines it by country code and then by name, weighting each group by its record count,
    so a record with a misspelt or missing name still gets its country's share.
    """
    female_count = F.col("femenino")
    total = F.col("total")
    parsed_df = with_columns_no_pushdown(
        filter_usable_records(raw_df, "anio"), {"femenino": parse_count("femenino")}
    )
    records_df = parsed_df.select(
        "row_id",
        "anio",
        total,
        F.when(female_count.between(0, total), female_count).alias("femenino"),
        padded_code("codigo_iso").alias("code"),
        empty_to_null("nacionalidad").alias("name"),
    )
    is_training = female_count.isNotNull() & (F.col("anio") < test_from)
    sums = [F.sum(name).alias(name) for name in ("n_records", "femenino", "total")]
    training_df = records_df.filter(is_training).withColumn("n_records", F.lit(1))
    training_totals_df = materialize(training_df.groupBy("code", "name").agg(*sums))
    overall_share = F.lit(
        training_totals_df.agg(F.ifnull(_female_ratio(), F.lit(0.5))).first()[0]
    )

    scored_df = records_df.filter(~is_training)
    share = overall_share
    for key in ("code", "name"):
        weight = F.sum("n_records") / (F.sum("n_records") + _PRIOR_RECORDS)
        group_shares_df = training_totals_df.groupBy(key).agg(
            _female_ratio().alias(f"{key}_share"), weight.alias(f"{key}_trust")
        )
        scored_df = join_lookup(scored_df, group_shares_df, [key], spread_by="row_id")
        correction = (F.col(f"{key}_share") - share) * F.col(f"{key}_trust")
        share = share + F.ifnull(correction, F.lit(0.0))
    return scored_df.select(
        "row_id",
        F.when(female_count.isNull(), "missing").otherwise("test").alias("role"),
        total,
        female_count,
        (total * overall_share).alias("baseline"),
        (total * share).alias("estimate"),
    )


def estimate_errors(estimates_df: DataFrame) -> DataFrame:
    """Return one row with the total absolute errors of the estimate and baseline on the test set."""
    return estimates_df.filter(F.col("role") == "test").agg(
        F.count("*").alias("n_records"),
        F.sum(F.abs(F.col("estimate") - F.col("femenino"))).alias("estimate_error"),
        F.sum(F.abs(F.col("baseline") - F.col("femenino"))).alias("baseline_error"),
    )


def _female_ratio() -> Column:
    return F.try_divide(F.sum("femenino"), F.sum("total"))
