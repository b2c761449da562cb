"""Top-k and argmax operators that avoid sorting or collecting entire groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions.text import as_column
from landfall.operators.running import with_row_number

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def ranking_order(measure: str, *tie_breakers: str) -> list[Column]:
    """Return the ranking sort order: measure descending, tie-breakers ascending, nulls last."""
    tie_breaker_order = [as_column(name).asc_nulls_last() for name in tie_breakers]
    return [as_column(measure).desc_nulls_last(), *tie_breaker_order]


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """Return the top `k` rows with a leading `place` column. Each task emits at most `k` rows."""
    row_number = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(k).select(row_number.alias("place"), "*")


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int
) -> DataFrame:
    """Return the top `k` rows of each group, with their rank in `place`.

    Spark also applies the limit before the shuffle, so each input task emits at most `k` rows per
    group. That optimization only applies to small `k`; larger values use block-wise row numbering.
    """
    if k <= int(df.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        group_window = Window.partitionBy(*keys).orderBy(*order)
        ranked = df.withColumn("place", F.row_number().over(group_window))
    else:
        ranked = with_row_number(df, keys, order)
    return ranked.filter(F.col("place") <= k).withColumn(
        "place", F.col("place").cast("int")
    )


def top_value_by_weight(value: Column | str, weight: Column | str) -> Column:
    """Aggregate to the non-null value with the highest weight, breaking ties by lowest value."""
    value = as_column(value)
    candidate = F.struct(-as_column(weight), value.alias("value"))
    return F.min(F.when(value.isNotNull(), candidate))["value"]
