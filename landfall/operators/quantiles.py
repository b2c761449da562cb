"""Exact quantiles computed without collecting a group's values in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from landfall.operators.running import with_running_aggregates
from landfall.workspace import materialize

# A 32-bit value falls in one of 65,536 blocks of 65,536 values each, so both the block size and
# the number of blocks are bounded regardless of data volume.
_INT_BLOCK_BITS = 16


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], column: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Return each group's non-null value at ascending rank ceiling(n * percentile / 100).

    `percentiles` maps output column names to integer percentiles. Equal values are counted before
    the shuffle, and ranks come from a cumulative sum over the distinct values.
    """
    value = F.col(column)
    counts_df = (
        df.filter(value.isNotNull())
        .groupBy(*keys, column)
        .agg(F.count("*").alias("_n"))
    )
    block = None
    if df.schema[column].dataType == IntegerType():
        counts_df = materialize(counts_df)
        block = F.shiftright(value, _INT_BLOCK_BITS)
    cumulative_df = with_running_aggregates(
        counts_df, keys, [value], {"_last": (F.sum, F.col("_n"))}, block
    )

    def value_at_percentile(percentile: int) -> Column:
        return F.min(
            F.when(F.col("_last") * 100 >= F.col("_last_overall") * percentile, value)
        )

    quantiles = [
        value_at_percentile(percentile).alias(name)
        for name, percentile in percentiles.items()
    ]
    return cumulative_df.groupBy(*keys).agg(*quantiles)
