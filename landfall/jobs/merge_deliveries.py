"""Incrementally merge delivered CSV files into yearly totals per nationality.

The updated totals, the list of applied files and their rejected lines are committed atomically, so
a file is either fully applied and recorded as such, or not applied at all.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.analytics.cleaning import flag_usable_records, aggregate_visitors
from landfall.analytics.deliveries import file_headers, parse_lines
from landfall.sources.landing import number_lines, watch_landing
from landfall.sources.store import Store, Table
from landfall.workspace import materialize, scratch_scope

YEARLY_TOTALS = Table(
    "yearly_totals",
    "anio int, nacionalidad string, n_records bigint, visitors bigint, n_delivered bigint",
)
APPLIED_FILES = Table("applied_files", "file_id string", append=True)
REJECTED_LINES = Table(
    "unused_lines", "file_id string, reason string, line_text string", append=True
)


def initialize_totals(raw_df: DataFrame, store: Store) -> None:
    """Write the initial totals of a new store from raw arrival records."""
    if store.last_commit() >= 0:
        raise FileExistsError(f"{store.path} already holds totals")
    totals_df = aggregate_visitors(raw_df, "anio", "nacionalidad").withColumn(
        "n_delivered", F.lit(0)
    )
    store.commit({YEARLY_TOTALS: totals_df})


def merge_files(lines_df: DataFrame, store: Store) -> int:
    """Merge the files in `lines_df` that have not been applied yet, and return their count.

    A line is valid if it is correctly quoted, matches its header's field count and has a usable
    year, nationality and total. All other lines are written to `REJECTED_LINES`.
    """
    applied_df = store.read(APPLIED_FILES).select(F.col("file_id").alias("applied"))
    was_applied = F.col("file_id").cast("string") == F.col("applied")
    with scratch_scope():
        new_files_df = materialize(
            file_headers(lines_df).join(applied_df, was_applied, "left_anti")
        )
        if n_new_files := new_files_df.count():
            records_df = materialize(_validate_lines(lines_df, new_files_df))
            is_valid = F.col("reason").isNull()
            merged_df = _add_records(
                store.read(YEARLY_TOTALS), records_df.filter(is_valid)
            )
            rejected_df = records_df.filter(~is_valid)
            store.commit(
                {
                    YEARLY_TOTALS: merged_df,
                    APPLIED_FILES: new_files_df,
                    REJECTED_LINES: rejected_df,
                }
            )
    return n_new_files


def merge_landing_folder(folder: str, store: Store) -> int:
    """Merge the new files under a landing folder and return their count.

    Uses a checkpointed stream with an `availableNow` trigger, so processed files are not reopened.
    """
    n_new_files = 0

    def merge_batch(batch_df: DataFrame, _batch_id: int) -> None:
        nonlocal n_new_files
        n_new_files += merge_files(number_lines(batch_df), store)

    lines_df = watch_landing(store.spark, folder)
    writer = lines_df.writeStream.foreachBatch(merge_batch).trigger(availableNow=True)
    writer.start(checkpointLocation=store.checkpoint).awaitTermination()
    return n_new_files


def read_current_totals(store: Store) -> DataFrame:
    """Read the totals with each row's merge `status`: `inserted`, `updated` or `unchanged`."""
    status = (
        F.when(F.col("n_delivered") == 0, "unchanged")
        .when(F.col("n_delivered") == F.col("n_records"), "inserted")
        .otherwise("updated")
    )
    return store.read(YEARLY_TOTALS).withColumn("status", status).drop("n_delivered")


def _validate_lines(lines_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    """Parse the fields needed for the totals, with a `reason` and raw text for rejected lines."""
    status = F.col("status")
    reason = F.when(status != "ok", status).when(~F.col("is_usable"), "unusable")
    return (
        flag_usable_records(parse_lines(lines_df, headers_df), "anio", "nacionalidad")
        .withColumn("reason", reason)
        .withColumn(
            "line_text", F.when(F.col("reason").isNotNull(), F.col("line_text"))
        )
        .select("file_id", "anio", "nacionalidad", "total", "reason", "line_text")
    )


def _add_records(totals_df: DataFrame, records_df: DataFrame) -> DataFrame:
    measures = {
        "n_records": F.lit(1),
        "visitors": F.col("total"),
        "n_delivered": F.lit(1),
    }
    return (
        totals_df.unionByName(
            records_df.withColumns(measures).select(*totals_df.columns)
        )
        .groupBy("anio", "nacionalidad")
        .agg(*[F.sum(name).alias(name) for name in measures])
    )
