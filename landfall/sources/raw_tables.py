"""Archived raw inputs, stored as one Parquet file or folder per table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from landfall.filesystem import require_absent
from landfall.schema import ARRIVALS_SCHEMA, MESSAGE_SCHEMA

SCHEMAS = {
    "arrivals": ARRIVALS_SCHEMA,
    "country_codes": "codigo_iso string, nombre string, continente string",
    "csv_lines": "file_id bigint, line_no bigint, line_text string",
    "filing_receipts": "row_id bigint, filed_on date",
    "json_messages": MESSAGE_SCHEMA,
    "rate_periods": "valor double, vigenciadesde date, vigenciahasta date",
    "text_messages": MESSAGE_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a raw table under `data_dir`."""
    return f"{data_dir}/{name}.parquet"


def save(df: DataFrame, data_dir: str, name: str) -> None:
    """Write a raw table to `data_dir`. Fail if the table already exists."""
    require_absent(df.sparkSession, table_path(data_dir, name))
    df.to(StructType.fromDDL(SCHEMAS[name])).write.parquet(table_path(data_dir, name))


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table with an explicit schema, so no file is opened until an action runs."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
