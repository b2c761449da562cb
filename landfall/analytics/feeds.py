"""Reconcile captured topics against the published file and audit them for delivery faults."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.numbers import floor_div, parse_count
from landfall.functions.text import empty_to_null
from landfall.operators.projection import union_by_name
from landfall.operators.running import with_running_aggregates
from landfall.schema import MESSAGE_ID
from landfall.sources.messages import decode_json

# Shards are scanned in blocks of 2^16 offsets, which bounds the number of messages per task.
_OFFSET_BLOCK_BITS = 16


def reconcile(raw_df: DataFrame, json_messages: DataFrame) -> DataFrame:
    """Compare record and visitor counts between file and feed by raw year, month and nationality.

    Redelivered messages are deduplicated. The two sides are unioned and aggregated to avoid a join.
    """
    key_names = ("anio", "mes", "nacionalidad")
    keys = [empty_to_null(name).alias(name) for name in key_names]
    file_df = raw_df.select(
        *keys,
        F.lit(1).alias("file_records"),
        parse_count("total").alias("file_visitors")
    )
    feed_df = (
        decode_json(json_messages, [*key_names, "total"], year_as_text=True)
        .select(*MESSAGE_ID, *key_names, "total")
        .distinct()
        .select(
            *keys, F.lit(1).alias("feed_records"), F.col("total").alias("feed_visitors")
        )
    )
    measures = ("file_records", "feed_records", "file_visitors", "feed_visitors")
    file_records, feed_records, file_visitors, feed_visitors = map(F.col, measures)
    status = (
        F.when(feed_records == 0, "file_only")
        .when(file_records == 0, "feed_only")
        .when(
            (file_records == feed_records) & (file_visitors == feed_visitors), "equal"
        )
        .otherwise("different")
    )
    return (
        file_df.unionByName(feed_df, allowMissingColumns=True)
        .groupBy(*key_names)
        .agg(*[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in measures])
        .withColumn("status", status)
    )


def audit_shards(
    topics: Mapping[str, DataFrame],
    lateness_threshold: timedelta = timedelta(minutes=10),
) -> DataFrame:
    """Count distinct, redelivered, missing and late messages per topic and shard.

    Lateness is how far a message's send time lags the maximum send time up to its offset.
    """
    shard_keys = ["topic", "shard_id"]
    sent_micros = F.unix_micros("sent_at").alias("sent")
    deliveries = union_by_name(
        df.withColumn("topic", F.lit(name)) for name, df in topics.items()
    )
    messages = with_running_aggregates(
        deliveries.groupBy(*shard_keys, "msg_offset", sent_micros).count(),
        shard_keys,
        [F.col("msg_offset")],
        {"latest": (F.max, F.col("sent"))},
        block=F.shiftright("msg_offset", _OFFSET_BLOCK_BITS),
    )
    lateness = F.col("latest") - F.col("sent")
    n_messages = F.count("*")
    return messages.groupBy(*shard_keys).agg(
        n_messages.alias("n_messages"),
        (F.sum("count") - n_messages).alias("n_redelivered"),
        (F.max("msg_offset") - F.min("msg_offset") - (n_messages - 1)).alias(
            "n_missing"
        ),
        F.count_if(lateness > lateness_threshold // timedelta(microseconds=1)).alias(
            "n_late"
        ),
        floor_div(F.max(lateness), 1000).alias("max_lateness_ms"),
    )
