"""Fill missing values in arrival records and export them as CSV."""

from functools import partial

from pyspark.sql import DataFrame

from landfall.analytics.cleaning import derived_columns, clean_with_defaults
from landfall.analytics.deliveries import describe_layouts
from landfall.analytics.overview import (
    filter_above_threshold,
    count_records,
    largest_records,
)
from landfall.filesystem import require_absent
from landfall.operators.ranking import ranking_order
from landfall.operators.statistics import schema_report, summarize
from landfall.reporting import Report, save_report
from landfall.schema import OUTLIER_TOTAL
from landfall.session import temporary_settings, filter_unset_settings
from landfall.sources.arrivals_csv import ArrivalsCsv
from landfall.sources.csv_files import write_csv, write_sorted_csv
from landfall.workspace import COMPACT_PARQUET_OPTIONS, materialize, run_concurrently

EXPORT_SCHEMA = (
    "row_id bigint, anio int, mes string, nacionalidad string, codigo_iso string, femenino int, "
    "masculino int, indefinido string, total int, latitud_longitud string, "
    "porcentaje_femenino double"
)

# Sorting expands a record to about 20x its stored size, so larger input splits would spill.
_SMALL_SPLITS = {"spark.sql.files.maxPartitionBytes": "8m"}


def clean_export(
    delivery: ArrivalsCsv, output: str, threshold: int = OUTLIER_TOTAL
) -> Report:
    """Write three CSV folders and a report under `output`, and return the report.

    `cleaned` contains all records, `outliers` those with a total above the threshold, and `sorted`
    all records by total descending. Nothing is written if any output already exists. The input is
    parsed once and materialized as Parquet, so each output reads only the data it needs. Lines with
    malformed quoting are excluded and reported unchanged in `set_aside_lines`.
    """
    raw_df, files = delivery.records, delivery.files
    spark = raw_df.sparkSession
    folders = {
        name: f"{output}/{name}" for name in ("cleaned", "outliers", "sorted", "report")
    }
    require_absent(spark, *folders.values())
    derived = derived_columns()
    cleaned = materialize(
        clean_with_defaults(raw_df).drop(*derived), COMPACT_PARQUET_OPTIONS
    ).withColumns(derived)
    record_count_order = ranking_order("n_records", "nacionalidad")
    report = {
        "delivered_schema": describe_layouts(
            files.headers, files.records, "header_place"
        ),
        "set_aside_lines": files.set_aside,
        "schema": schema_report(cleaned),
        "preview": raw_df.limit(5),
        "largest_records": largest_records(cleaned),
        "statistics": summarize(cleaned.drop("row_id"), quartiles=False),
        "records_per_nationality": count_records(cleaned, "nacionalidad").sort(
            record_count_order
        ),
    }
    write_tasks = [
        partial(write_csv, cleaned, folders["cleaned"]),
        partial(
            write_csv,
            filter_above_threshold(cleaned, "total", threshold),
            folders["outliers"],
        ),
        partial(export_sorted, cleaned, folders["sorted"]),
        partial(save_report, report, folders["report"]),
    ]
    return run_concurrently(spark, write_tasks)[-1]


def export_sorted(cleaned: DataFrame, folder: str) -> None:
    """Write cleaned records to a new CSV folder, sorted by `total` descending, then by `row_id`."""
    spark = cleaned.sparkSession
    derived = derived_columns()
    records_df = cleaned.drop(*derived)
    sort_order = ranking_order("total", "row_id")
    with temporary_settings(spark, filter_unset_settings(spark, _SMALL_SPLITS)):
        write_sorted_csv(
            records_df, sort_order, folder, derived=derived, alike_by="nacionalidad"
        )
