"""Pairwise correlation of series with missing values."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.session import shuffle_partitions
from landfall.workspace import materialize


def correlate_series(
    df: DataFrame, name_col: str, step_col: str, value_col: str, min_common: int
) -> DataFrame:
    """Compute the Pearson correlation of each pair of series over their common time steps.

    `df` has one row per `name_col` and `step_col`, and the caller must bound the cardinality of
    both. The result has `name_a` < `name_b`, `n_common` of at least `min_common`, and a
    `correlation` that is null where either series is constant over the common steps.
    """
    # Subtract each series' minimum so small variations in large values aren't lost to rounding.
    shifted_value = F.col(value_col) - F.min(value_col).over(
        Window.partitionBy(name_col)
    )
    df = materialize(df.select(name_col, step_col, shifted_value.alias(value_col)))
    # The input is small but the self-join yields many pairs, so AQE must not coalesce its partitions.
    df = df.repartition(shuffle_partitions(df.sparkSession), step_col)
    left_df, right_df = (df.toDF(f"name_{side}", step_col, side) for side in "ab")
    # Equivalent to `corr`, which fails in ANSI mode when a series is constant.
    pearson = F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b"))
    both_vary = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    correlation = F.when(
        both_vary, F.greatest(F.lit(-1.0), F.least(pearson, F.lit(1.0)))
    )
    return (
        left_df.join(right_df, step_col)
        .filter(F.col("name_a") < F.col("name_b"))
        .groupBy("name_a", "name_b")
        .agg(
            F.count("*").cast("int").alias("n_common"), correlation.alias("correlation")
        )
        .filter(F.col("n_common") >= min_common)
    )
