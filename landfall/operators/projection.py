"""Projection, construction and union helpers that the DataFrame API doesn't provide."""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.text import quote_identifier


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Like `withColumns`, but each expression is evaluated once even if a filter follows.

    Catalyst pushes a filter below a projection by inlining the projected expression into every
    predicate that uses it, so a field is parsed repeatedly. A one-row generator blocks the inlining,
    stays within whole-stage codegen, and still allows predicate pushdown on other columns.
    """
    temp_names = {name: f"_parsed_{position}" for position, name in enumerate(columns)}
    row = F.struct(*[value.alias(temp_names[name]) for name, value in columns.items()])
    output_names = dict.fromkeys([*df.columns, *columns])
    return df.select("*", F.inline(F.array(row))).selectExpr(
        *[
            f"{quote_identifier(temp_names.get(name, name))} AS {quote_identifier(name)}"
            for name in output_names
        ]
    )


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping[str, object]]
) -> DataFrame:
    """Create a small DataFrame from literals. Unlike `createDataFrame`, this starts no Python worker."""
    structs = [
        F.struct(*[F.lit(value).alias(name) for name, value in row.items()])
        for row in rows
    ]
    return spark.range(0, 1, 1, 1).select(F.inline(F.array(*structs)))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
