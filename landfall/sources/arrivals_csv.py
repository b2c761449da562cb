"""Reader for the published arrivals CSV files, supporting all known header layouts."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.schema import ARRIVAL_HEADERS, OPTIONAL_FIELDS
from landfall.sources.csv_scan import CsvScan, scan_csv


@dataclass(frozen=True)
class ArrivalsCsv:
    """String-typed `records` with canonical column names, and the raw scan of their `files`."""

    records: DataFrame
    files: CsvScan


def read_arrivals_csv(spark: SparkSession, path: str) -> ArrivalsCsv:
    """Read published arrivals files, quarantining lines with invalid quoting in `files.set_aside`.

    Unless every file has a `row_id` column, IDs are generated in order of file name and line
    number.
    """
    scan = scan_csv(spark, path)
    has_row_ids = all("row_id" in layout for layout in scan.layouts)
    row_id = scan.column("row_id").cast("bigint") if has_row_ids else F.col("place")
    columns = [row_id.alias("row_id")]
    for name, headers in ARRIVAL_HEADERS.items():
        for layout in scan.layouts:
            if name not in OPTIONAL_FIELDS and {*headers, name}.isdisjoint(layout):
                raise ValueError(f"no {headers[0]!r} column among {layout}")
        columns.append(scan.column(*headers, name).alias(name))
    return ArrivalsCsv(scan.records.select(*columns), scan)


def rename_to_published_headers(df: DataFrame) -> DataFrame:
    """Rename the canonical columns to their most common published headers."""
    return df.withColumnsRenamed(
        {name: headers[0] for name, headers in ARRIVAL_HEADERS.items()}
    )
