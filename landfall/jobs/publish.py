"""Publish arrival records as JSON messages and backfill after an interrupted run."""

from functools import partial, reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.analytics.cleaning import get_publishable_records, get_rejected_records
from landfall.filesystem import require_absent
from landfall.functions.json_fields import extract_unquoted_values
from landfall.functions.text import decode_utf8, empty_to_null
from landfall.operators.projection import with_columns_no_pushdown
from landfall.operators.running import with_running_aggregates
from landfall.schema import COUNT_FIELDS, JSON_KEYS, MESSAGE_ID
from landfall.sources.arrivals_csv import ArrivalsCsv
from landfall.sources.csv_files import write_csv
from landfall.sources.messages import decode_json, encode_json
from landfall.sources.topics import Topic
from landfall.workspace import materialize, materialize_result, run_concurrently

_IDENTITY_FIELDS = ("anio", "mes", "nacionalidad")
MATCH_KEYS = (*_IDENTITY_FIELDS, *COUNT_FIELDS)

# A decoded value matching this pattern can only have been a JSON integer or string.
_INTEGER_OR_WORD = r"\A(?:-?[0-9]*+\z|\s*+(?!true|false|Infinity|NaN)\p{L})"


def publish(delivery: ArrivalsCsv, topic: Topic, rejects_path: str) -> None:
    """Publish one message per record with parseable counts, blocking until all are written.

    Rejected records are written unchanged as CSV to `rejects_path/records` for correction and
    reprocessing, and lines with malformed quoting to `rejects_path/lines`. Rejects are written
    first, so an accidental rerun fails before sending duplicates. Executors publish rows directly.
    """
    _write_rejects(delivery, rejects_path)
    topic.publish(encode_json(get_publishable_records(delivery.records)))


def backfill(delivery: ArrivalsCsv, topic: Topic, rejects_path: str) -> DataFrame:
    """Publish and return only the records missing from the topic, handling rejects like `publish`.

    Existing messages are left unchanged, and running against a complete topic sends nothing.
    """
    raw_df = delivery.records
    _write_rejects(delivery, rejects_path)
    spark = raw_df.sparkSession
    unpublished_df = materialize_result(
        spark, lambda: find_unpublished_records(raw_df, topic.read(spark))
    )
    topic.publish(encode_json(unpublished_df))
    return unpublished_df


def find_unpublished_records(raw_df: DataFrame, messages_df: DataFrame) -> DataFrame:
    """Return the publishable records that have no matching message, with their `row_id`.

    Messages have no record ID, so n messages match the first n records with the same `MATCH_KEYS`.
    A running sum of records minus messages finds the rest, regardless of the number of duplicates.
    """
    expected_df = get_publishable_records(raw_df, "row_id").withColumn(
        "change", F.lit(1)
    )
    published_df = (
        _get_matchable_messages(messages_df)
        .groupBy(*MATCH_KEYS)
        .agg((-F.count("*")).alias("change"))
    )
    deltas_df = materialize(
        expected_df.unionByName(published_df, allowMissingColumns=True)
    )
    aggregates = {"balance": (F.sum, F.col("change"))}
    published_first = [F.asc_nulls_first("row_id")]
    balances_df = with_running_aggregates(
        deltas_df, MATCH_KEYS, published_first, aggregates, mostly_small=True
    )
    return balances_df.filter(F.col("balance") > 0).select("row_id", *JSON_KEYS)


def _get_matchable_messages(messages_df: DataFrame) -> DataFrame:
    """Return distinct messages whose year, month and nationality are strings, integers or null."""
    keys = [JSON_KEYS[name] for name in _IDENTITY_FIELDS]
    decoded_df = decode_json(messages_df, MATCH_KEYS, year_as_text=True).dropna(
        subset=COUNT_FIELDS
    )
    is_unambiguous = [
        F.ifnull(name, F.lit("")).rlike(_INTEGER_OR_WORD) for name in _IDENTITY_FIELDS
    ]
    # Reparse only for ambiguous values such as `1.5` or `true`, to check whether they were strings.
    unquoted = F.when(
        ~reduce(and_, is_unambiguous),
        extract_unquoted_values(decode_utf8("payload"), keys),
    )
    decoded_df = with_columns_no_pushdown(decoded_df, {"bare": unquoted})
    has_valid_type = [
        F.ifnull(F.col("bare")[key], F.lit("")).rlike(r"\A-?[0-9]*\z") for key in keys
    ]
    identity_cols = [empty_to_null(name).alias(name) for name in _IDENTITY_FIELDS]
    matchable_df = decoded_df.filter(reduce(and_, has_valid_type))
    return matchable_df.select(*MESSAGE_ID, *identity_cols, *COUNT_FIELDS).distinct()


def _write_rejects(delivery: ArrivalsCsv, folder: str) -> None:
    spark = delivery.records.sparkSession
    require_absent(spark, folder)
    tables = {
        "records": get_rejected_records(delivery.records),
        "lines": delivery.files.set_aside,
    }
    run_concurrently(
        spark, [partial(write_csv, tables[name], f"{folder}/{name}") for name in tables]
    )
