"""Profile a CSV of dated values with an unknown schema."""

from pyspark.sql import SparkSession
from pyspark.sql.types import NumericType

from landfall.analytics.overview import filter_above_threshold
from landfall.functions.text import as_column
from landfall.operators.ranking import ranking_order, top_k
from landfall.operators.statistics import schema_report, summarize
from landfall.reporting import Report
from landfall.sources.csv_scan import scan_csv
from landfall.workspace import materialize


def profile_csv(
    spark: SparkSession,
    path: str,
    column: str = "VALOR",
    threshold: float = 5000,
    k: int = 20,
) -> Report:
    """Read a CSV with schema inference and return a profiling report.

    The report contains the `schema`, a 20-row `preview`, a `summary` of every column, the rows with
    `column` strictly `above` the threshold, and the `top` `k` rows by that column, with ties broken
    by the other columns from left to right. `set_aside_lines` holds lines with malformed quoting.
    """
    files = scan_csv(spark, path)
    inferred_df = files.typed()
    if column not in inferred_df.columns:
        raise ValueError(f"no column {column!r} among {inferred_df.columns}")
    values_df = inferred_df
    if not isinstance(inferred_df.schema[column].dataType, NumericType):
        # One non-numeric value makes the inferred type string, which would rank 9 above 10.
        values_df = inferred_df.withColumn(column, as_column(column).try_cast("double"))
    values_df = materialize(values_df)
    tiebreakers = [name for name in inferred_df.columns if name != column]
    return {
        "schema": schema_report(inferred_df),
        "set_aside_lines": files.set_aside,
        "preview": inferred_df.limit(20),
        "summary": summarize(values_df),
        "above": filter_above_threshold(values_df, column, threshold),
        "top": top_k(values_df, ranking_order(column, *tiebreakers), k),
    }
