"""Individual read and cleaning steps, for inspecting their output before running a full job."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.analytics import cleaning, deliveries
from landfall.functions.numbers import parse_count, parse_count_or_zero, parse_int
from landfall.functions.text import decode_utf8
from landfall.operators import statistics
from landfall.schema import COUNT_FIELDS, DELIMITED_FIELDS, JSON_KEYS, MESSAGE_ID
from landfall.sources import messages
from landfall.sources.csv_scan import scan_csv
from landfall.sources.raw_tables import load
from landfall.sources.replay import replay_arrivals_csv, replay_rates_csv


def csv_scan_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the exchange rates from CSV with schema inference.

    An empty column is inferred as a string, so it is cast to its archived type.
    """
    archived_schema = load(spark, data_dir, "rate_periods").schema
    columns = [
        F.col(f.name.upper()).cast(f.dataType).alias(f.name) for f in archived_schema
    ]
    return _read_inferred_rates(spark, data_dir).select(*columns)


def schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the name, inferred type and nullability of each column in the exchange rates CSV."""
    return statistics.schema_report(_read_inferred_rates(spark, data_dir))


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip arrivals through CSV with the published headers into standard string columns."""
    return replay_arrivals_csv(spark, data_dir).records


def csv_scan_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all delivered files into one table of string columns, regardless of their headers."""
    return deliveries.scan_text(load(spark, data_dir, "csv_lines"))


def fill_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing counts in the raw records with defaults."""
    return cleaning.fill_missing(load(spark, data_dir, "arrivals"))


def drop_null_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw records that have both a total and a country code."""
    return cleaning.filter_complete_records(load(spark, data_dir, "arrivals"))


def cast_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse counts as plain integers; values with thousands separators become null."""
    return _load_parsed_counts(spark, data_dir, parse_int)


def parse_grouped_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse counts as integers, allowing commas as thousands separators."""
    return _load_parsed_counts(spark, data_dir, parse_count)


def parse_grouped_int_or_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse counts using the publishing rules: 0 if missing, null if unparseable."""
    return _load_parsed_counts(spark, data_dir, parse_count_or_zero)


def female_percentage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's percentage of female visitors after filling missing values."""
    records = cleaning.clean_with_defaults(load(spark, data_dir, "arrivals"))
    return records.select("row_id", "femenino", "total", "porcentaje_femenino")


def split_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's coordinate string with its published latitude and longitude."""
    records = cleaning.with_coordinates(
        load(spark, data_dir, "arrivals"), on_map_only=False
    )
    return records.select("row_id", "latitud_longitud", "latitud", "longitud")


def json_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each publishable arrival record to a JSON string."""
    payloads = messages.encode_json(
        cleaning.get_publishable_records(load(spark, data_dir, "arrivals"))
    )
    return payloads.select(decode_utf8("payload").alias("text"))


def decode_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each delimited message's payload as UTF-8."""
    raw_messages = load(spark, data_dir, "text_messages")
    return raw_messages.select(*MESSAGE_ID, decode_utf8("payload").alias("text"))


def parse_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each delimited message into seven typed fields."""
    decoded = messages.decode_delimited(load(spark, data_dir, "text_messages"))
    return decoded.select(*MESSAGE_ID, *DELIMITED_FIELDS)


def json_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each JSON message into nine typed fields."""
    decoded = messages.decode_json(load(spark, data_dir, "json_messages"))
    return decoded.select(*MESSAGE_ID, *JSON_KEYS)


def _read_inferred_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_csv(spark, replay_rates_csv(spark, data_dir)).typed()


def _load_parsed_counts(
    spark: SparkSession, data_dir: str, parse: Callable[[str], Column]
) -> DataFrame:
    counts = [parse(name).alias(name) for name in COUNT_FIELDS]
    return load(spark, data_dir, "arrivals").select("row_id", *counts)
