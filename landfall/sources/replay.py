"""Replay archived raw tables through the sources that the live jobs read.

A backfill should run the same code as the live system. These functions expose an archived table in
its original form (CSV files, a landing folder or a topic), with every row and value unchanged.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall import filesystem
from landfall.operators.lookup import join_lookup
from landfall.sources.arrivals_csv import (
    ArrivalsCsv,
    rename_to_published_headers,
    read_arrivals_csv,
)
from landfall.sources.csv_files import write_csv
from landfall.sources.landing import watch_landing
from landfall.sources.raw_tables import load, table_path
from landfall.sources.topics import FolderTopic
from landfall.workspace import materialize, create_scratch_folder

MIN_BATCHES = 3

_BATCH_BYTES_PER_CORE = 256 * 2**20
_MIN_ROWS_PER_FILE = 10_000
_MAX_ROWS_PER_FILE = 2_000_000

_GZIP = {"compression": "gzip", "zlib.compress.level": "FOUR"}
# Gzip files are not splittable, so keep them small to balance the load across tasks.
_MAX_ROWS_PER_GZIP_FILE = 250_000


def write_csv_folder(df: DataFrame) -> str:
    """Write a DataFrame as gzipped CSV files of bounded size, and return the folder path."""
    folder = f"{create_scratch_folder(df.sparkSession, 'csv')}/files"
    rows_per_file = min(_rows_per_file(df, batches=1), _MAX_ROWS_PER_GZIP_FILE)
    write_csv(df, folder, rows_per_file, **_GZIP)
    return folder


def replay_arrivals_csv(spark: SparkSession, data_dir: str) -> ArrivalsCsv:
    """Export the archived arrivals as CSV in the published layout, and read them back."""
    folder = write_csv_folder(
        rename_to_published_headers(load(spark, data_dir, "arrivals"))
    )
    return read_arrivals_csv(spark, folder)


def replay_rates_csv(spark: SparkSession, data_dir: str) -> str:
    """Export the archived exchange rates as CSV with uppercase headers, and return the folder."""
    rates = load(spark, data_dir, "rate_periods")
    return write_csv_folder(rates.toDF(*[name.upper() for name in rates.columns]))


def replay_topic(
    spark: SparkSession, data_dir: str, name: str, batches: int = MIN_BATCHES
) -> DataFrame:
    """Stream an archived topic from the beginning."""
    return replay_capture(spark, table_path(data_dir, name), batches)


def replay_capture(
    spark: SparkSession, path: str, batches: int = MIN_BATCHES
) -> DataFrame:
    """Stream the capture at `path` in about `batches` micro-batches, or more if it is large.

    A capture with enough files is read in place. Otherwise it is first split into smaller files.
    """
    messages = FolderTopic(path).read(spark)
    if len(messages.inputFiles()) < max(batches, 2):
        path = create_scratch_folder(spark, "topic")
        FolderTopic(path).append(messages, _rows_per_file(messages, batches))
    n_files = len(FolderTopic(path).read(spark).inputFiles())
    topic = FolderTopic(path, _files_per_batch(spark, path, n_files, batches))
    return topic.from_start(spark)


def replay_deliveries(
    lines: DataFrame, lines_per_part: int = _MAX_ROWS_PER_FILE
) -> DataFrame:
    """Stream archived CSV lines from a landing folder. `archived_file_id` maps paths back to IDs.

    A file too large for one task to write is split into parts, each with a copy of the header.
    """
    spark = lines.sparkSession
    file_stats = materialize(
        lines.groupBy("file_id").agg(
            F.min("line_no").alias("header_no"),
            F.ceil(F.count("*") / lines_per_part).alias("n_parts"),
        )
    )
    all_parts = F.sequence(F.lit(0), F.col("n_parts") - 1)
    hashed_part = F.array(F.pmod(F.xxhash64("line_no"), F.col("n_parts")))
    parts = F.when(F.col("line_no") == F.col("header_no"), all_parts).otherwise(
        hashed_part
    )
    folder = f"{create_scratch_folder(spark, 'landing')}/files"
    (
        join_lookup(lines, file_stats, ["file_id"], spread_by="line_no")
        .withColumn("part", F.explode(parts))
        .select(
            F.concat_ws("_", "file_id", "part").alias("delivery"),
            "line_no",
            "line_text",
        )
        .repartition("delivery")
        .sortWithinPartitions("delivery", "line_no")
        .drop("line_no")
        .write.partitionBy("delivery")
        .option("maxRecordsPerFile", 0)
        .text(folder, lineSep="\r\n")
    )
    n_files = file_stats.agg(F.sum("n_parts")).first()[0] or 0
    return watch_landing(
        spark, folder, _files_per_batch(spark, folder, n_files, MIN_BATCHES)
    )


def archived_file_id(path_col: str) -> Column:
    """Extract the original `file_id` from a column of paths written by `replay_deliveries`."""
    return F.regexp_extract(path_col, r"/delivery=(-?[0-9]+)_[0-9]+/[^/]+\z", 1).cast(
        "bigint"
    )


def _rows_per_file(df: DataFrame, batches: int) -> int:
    """Choose a row count per file that uses all cores in each batch, within file size limits."""
    rows_per_batch = max(df.count(), 1) / batches
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_files = min(math.ceil(rows_per_batch / _MIN_ROWS_PER_FILE), n_cores)
    return min(math.ceil(rows_per_batch / n_files), _MAX_ROWS_PER_FILE)


def _files_per_batch(
    spark: SparkSession, folder: str, n_files: int, min_batches: int
) -> int:
    batch_bytes = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    n_batches = max(min_batches, filesystem.size_in_bytes(spark, folder) / batch_bytes)
    return max(math.ceil(n_files / n_batches), 1)
