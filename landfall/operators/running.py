"""Running aggregates over groups too large for one task.

A standard window shuffles an entire group to one task. This module splits each group into ordered
blocks and pre-aggregates each block to one row. These partial aggregates provide the starting value
for every block, so the per-block windows can run in parallel.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.operators.groups import split_skewed_groups
from landfall.workspace import materialize

Aggregate = tuple[Callable[[str], Column], Column]


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    aggregates: Mapping[str, Aggregate],
    block: Column | None = None,
    *,
    mostly_small: bool = False,
) -> DataFrame:
    """Add running aggregates per group of `keys`, or over all rows if there are no keys.

    `aggregates` maps a new column name to `F.sum`, `F.min` or `F.max` and its input expression.
    Column `name` covers rows up to and including the current row; `name_overall` covers the group.

    `block` splits a group into blocks of bounded size and must be non-decreasing along `order`;
    `df` is then scanned twice. If omitted, blocks come from range partitioning, which relies on
    sampling, so they are materialized once to keep their boundaries stable.

    Set `mostly_small` when most groups are small, as one row per block would then nearly double
    the row count. Only skewed groups are split into blocks, and the rest are shuffled once. In
    this mode, pass a materialized `df`.
    """
    if mostly_small:
        non_skewed, skewed = split_skewed_groups(df, keys)
        non_skewed_result = _aggregate_over_group_window(
            non_skewed, keys, order, aggregates
        )
        if skewed is None:
            return non_skewed_result
        return non_skewed_result.unionByName(
            with_running_aggregates(skewed, keys, order, aggregates, block)
        )
    if block is None:
        range_partitioned = df.repartitionByRange(*keys, *order)
        rows = materialize(
            range_partitioned.withColumn("_block", F.spark_partition_id())
        )
    else:
        rows = df.withColumn("_block", block)
    rows = rows.withColumns({name: value for name, (_, value) in aggregates.items()})
    agg_exprs = {name: agg_func(name) for name, (agg_func, _) in aggregates.items()}

    block_window = Window.partitionBy(*keys).orderBy("_block")
    preceding_window = block_window.rowsBetween(Window.unboundedPreceding, -1)
    overall_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    prefix_aggregates = (
        rows.groupBy(*keys, "_block")
        .agg(*[expr.alias(name) for name, expr in agg_exprs.items()])
        .select(
            *keys,
            "_block",
            F.lit(True).alias("_carried"),
            *[
                expr.over(preceding_window).alias(name)
                for name, expr in agg_exprs.items()
            ],
            *[
                expr.over(overall_window).alias(f"{name}_overall")
                for name, expr in agg_exprs.items()
            ],
        )
    )

    running_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(F.desc_nulls_last("_carried"), *order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    window_exprs = {name: expr.over(running_window) for name, expr in agg_exprs.items()}
    window_exprs |= {
        f"{name}_overall": F.first(f"{name}_overall").over(running_window)
        for name in agg_exprs
    }
    return (
        rows.unionByName(prefix_aggregates, allowMissingColumns=True)
        .withColumns(window_exprs)
        .filter(F.col("_carried").isNull())
        .drop("_block", "_carried")
    )


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    block: Column | None = None,
) -> DataFrame:
    """Add a 1-based row number per group as `place`. See `with_running_aggregates` for `block`."""
    return with_running_aggregates(
        df, keys, order, {"place": (F.sum, F.lit(1))}, block
    ).drop("place_overall")


def _aggregate_over_group_window(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    aggregates: Mapping[str, Aggregate],
) -> DataFrame:
    # A leading hash lets the sort distinguish groups by one number instead of comparing their keys.
    group_window = Window.partitionBy("_group", *keys).orderBy(*order)
    running_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    overall_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    input_exprs = {name: value for name, (_, value) in aggregates.items()}
    agg_exprs = {name: agg_func(name) for name, (agg_func, _) in aggregates.items()}
    window_exprs = {name: expr.over(running_window) for name, expr in agg_exprs.items()}
    window_exprs |= {
        f"{name}_overall": expr.over(overall_window) for name, expr in agg_exprs.items()
    }
    rows = df.withColumns({"_group": F.xxhash64(*keys), **input_exprs})
    return rows.withColumns(window_exprs).drop("_group")
