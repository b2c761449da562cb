"""Write lossless UTF-8 CSV exports with headers, and read them back.

Use `csv_scan` for external files, which may have invalid quoting or be very large.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from landfall.filesystem import require_absent
from landfall.operators.groups import estimate_num_partitions
from landfall.operators.lookup import join_lookup
from landfall.operators.projection import with_columns_no_pushdown
from landfall.session import shuffle_partitions
from landfall.workspace import materialize

# RFC 4180: quotes are escaped by doubling, backslashes are literal and whitespace is preserved.
_DIALECT = {
    "escape": '"',
    # Defaults to NUL, which the reader would then drop from quoted values.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark pads part file numbers to five digits, so only this many files sort correctly by name.
_MAX_ORDERED_FILES = 100_000


def read_export(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read `write_csv` output. Each file was written by one task, so it needs no splitting."""
    options = {"multiLine": True, "enforceSchema": False}
    return spark.read.options(**_DIALECT, **options).csv(path, schema, header=True)


def write_csv(df: DataFrame, path: str, rows_per_file: int = 0, **options: str) -> None:
    """Write CSV to a new folder, one file per task by default. Fail if the path already exists."""
    require_absent(df.sparkSession, path)
    writer = df.write.mode("errorifexists").options(
        **_DIALECT, maxRecordsPerFile=rows_per_file
    )
    writer.options(**options).csv(path, header=True)


def write_sorted_csv(
    df: DataFrame,
    sort_cols: Sequence[Column],
    path: str,
    *,
    derived: Mapping[str, Column] | None = None,
    alike_by: str | None = None,
) -> None:
    """Write CSV to a new folder, globally sorted by `sort_cols` when read in file name order.

    End `sort_cols` with a unique column so that skewed values are spread across files. The task
    count scales with the row count to keep task size bounded. Two options reduce shuffle size:
    `derived` columns are added after the shuffle, and rows are clustered by the `alike_by` column
    before it so that correlated values compress well.
    """
    spark = df.sparkSession
    n_files = min(estimate_num_partitions(df), _MAX_ORDERED_FILES)
    if alike_by:
        # Catalyst eliminates the first of two consecutive sorts unless a generator separates them.
        df = with_columns_no_pushdown(
            df.sortWithinPartitions(F.hash(alike_by)), {alike_by: F.col(alike_by)}
        )
    is_large = n_files > spark.sparkContext.defaultParallelism
    if is_large or shuffle_partitions(spark) > _MAX_ORDERED_FILES:
        sorted_df = df.repartitionByRange(n_files, *sort_cols).sortWithinPartitions(
            *sort_cols
        )
    else:
        sorted_df = df.orderBy(*sort_cols)
    write_csv(sorted_df.withColumns(dict(derived or {})), path)


def read_csv_in_order(
    spark: SparkSession, path: str, schema: StructType | str, columns: Sequence[str]
) -> DataFrame:
    """Read `columns` from a CSV folder, adding a global row number (`place`) in file name order.

    Each file is read by a single task, so its rows get consecutive IDs. Computing the file offsets
    therefore sorts only one row per file and avoids shuffling the records.
    """
    rows = materialize(
        read_export(spark, path, schema).select(
            *columns,
            F.col("_metadata.file_name").alias("_file"),
            F.monotonically_increasing_id().alias("_position"),
        )
    )
    cumulative_count = F.sum(F.count("*")).over(Window.orderBy("_file"))
    offsets = rows.groupBy("_file").agg(
        (cumulative_count - F.max("_position")).alias("_shift")
    )
    joined = join_lookup(rows, materialize(offsets), ["_file"], spread_by="_position")
    return joined.select(
        *columns, (F.col("_position") + F.col("_shift")).alias("place")
    )
