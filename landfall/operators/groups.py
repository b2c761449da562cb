"""Aggregation by high-cardinality keys, where a few hot keys may hold most of the rows.

Spark sizes tasks by compressed bytes and keeps an entry for each distinct key in a task. These
helpers bound the number of rows per task instead, and process hot keys separately.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_TASK = 500_000

# Hot-key threshold: the expected sample count for a key that holds half a task's rows.
_HOT_KEY_SAMPLE_HITS = 50


def estimate_num_partitions(df: DataFrame) -> int:
    """Return a partition count giving at least one per core and at most `ROWS_PER_TASK` rows each."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return max(math.ceil(df.count() / ROWS_PER_TASK), cores)


def split_skewed_groups(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` into regular rows, repartitioned by `keys`, and hot-key rows, if any.

    A group is never split across the two; sampling only decides which side it goes to. It finds at
    most about two hot keys per task. `df` is counted and sampled first, so it should be materialized.
    """
    key_hash = F.xxhash64(*keys)
    sample_df = df.sample(min(2 * _HOT_KEY_SAMPLE_HITS / ROWS_PER_TASK, 1.0), seed=0)
    key_counts_df = sample_df.groupBy(key_hash.alias("key")).count()
    hot_key_hashes = [
        row.key
        for row in key_counts_df.filter(
            F.col("count") >= _HOT_KEY_SAMPLE_HITS
        ).collect()
    ]
    if not hot_key_hashes:
        return df.repartition(estimate_num_partitions(df), *keys), None
    is_hot_key = key_hash.isin(hot_key_hashes)
    return df.filter(~is_hot_key).repartition(
        estimate_num_partitions(df), *keys
    ), df.filter(is_hot_key)


def aggregate_small_groups(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute `groupBy(*keys).agg(*aggregates)`, optimized for nearly unique keys.

    Only hot keys are partially aggregated before the shuffle, so even a huge group shuffles few rows.
    """
    regular_df, skewed_df = split_skewed_groups(df, keys)
    aggregated_df = regular_df.groupBy(*keys).agg(*aggregates)
    if skewed_df is None:
        return aggregated_df
    return aggregated_df.unionByName(skewed_df.groupBy(*keys).agg(*aggregates))
