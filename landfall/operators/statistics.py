"""Schema reports and column statistics for any table, returned as DataFrames."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from landfall.functions.text import as_column, empty_to_null
from landfall.operators.projection import create_literal_df, union_by_name

QUARTILES = {"p25": 25, "p50": 50, "p75": 75}

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000


def schema_report(df: DataFrame) -> DataFrame:
    """Return one row per column with its position, name, data type and nullability."""
    columns = [
        {
            "column_no": position,
            "column_name": field.name,
            "data_type": field.dataType.simpleString(),
            "nullable": field.nullable,
        }
        for position, field in enumerate(df.schema, start=1)
    ]
    return create_literal_df(df.sparkSession, columns)


def summarize(
    df: DataFrame, columns: Sequence[str] | None = None, *, quartiles: bool = True
) -> DataFrame:
    """Return one typed row of statistics per column, ignoring nulls and scanning each column once.

    Numeric columns get a count, mean, sample standard deviation, min, max and, unless disabled,
    approximate quartiles. Other columns get a count, `min_text` and `max_text`.
    """
    numeric_stats, text_stats = {}, {}
    for name in columns or df.columns:
        if isinstance(df.schema[name].dataType, NumericType):
            numeric_stats[name] = _numeric_statistics(name, quartiles)
        else:
            text_stats[name] = _text_statistics(name)
    # Aggregate separately: string min/max would disable code generation for the numeric aggregates.
    return union_by_name(
        _aggregate_column_statistics(df, statistics)
        for statistics in (numeric_stats, text_stats)
        if statistics
    )


def _aggregate_column_statistics(
    df: DataFrame, statistics: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    row_structs = [
        F.struct(
            F.lit(column).alias("column_name"),
            *[expr.alias(name) for name, expr in agg_exprs.items()],
        )
        for column, agg_exprs in statistics.items()
    ]
    return df.agg(F.array(*row_structs).alias("rows")).select(F.inline("rows"))


def _numeric_statistics(name: str, quartiles: bool) -> dict[str, Column]:
    value = as_column(name)
    statistics = {
        "n_values": F.count(value),
        "mean": F.avg(value).cast("double"),
        "stddev": F.stddev_samp(value),
        "min_value": F.min(value),
    }
    if quartiles:
        probabilities = [percent / 100 for percent in QUARTILES.values()]
        estimates = F.percentile_approx(value, probabilities, QUANTILE_ACCURACY)
        statistics |= {
            label: estimates[position] for position, label in enumerate(QUARTILES)
        }
    return statistics | {"max_value": F.max(value)}


def _text_statistics(name: str) -> dict[str, Column]:
    value = as_column(name)
    return {
        "n_values": F.count(value),
        "min_text": F.min(value).cast("string"),
        "max_text": F.max(value).cast("string"),
    }


def profile_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile each string column: populated, missing and distinct counts, min, max and max length.

    Nulls and empty strings count as missing. All columns share one scan, and only distinct values
    are shuffled.
    """
    value_counts = (
        df.unpivot([], [as_column(name) for name in columns], "column_name", "value")
        .groupBy("column_name", empty_to_null("value").alias("value"))
        .count()
    )
    zero_counts = [{"column_name": name, "count": 0} for name in columns]
    empty_input_defaults = create_literal_df(df.sparkSession, zero_counts)
    value_counts = value_counts.unionByName(
        empty_input_defaults, allowMissingColumns=True
    )
    is_populated = F.col("value").isNotNull()
    return value_counts.groupBy("column_name").agg(
        F.sum(F.when(is_populated, F.col("count")).otherwise(0)).alias("n_filled"),
        F.sum(F.when(is_populated, 0).otherwise(F.col("count"))).alias("n_missing"),
        F.count("value").alias("n_distinct"),
        F.min("value").alias("min_text"),
        F.max("value").alias("max_text"),
        F.max(F.length("value")).alias("max_length"),
    )
