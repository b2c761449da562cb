"""Exact deduplication by Grace hashing (Kitsuregawa et al., 1983).

Records are spilled to shared storage and hash-partitioned into buckets. A bucket that fits in
memory is deduplicated with an open-addressing hash table that compares full contents. Oversized
buckets are spilled again and repartitioned with a different hash until every bucket fits.

Hashing on content cannot split the duplicates of a single text. Skewed groups are therefore salted
into partitions that fit, and only each partition's representative (`leader`) enters the next pass.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm.corpus import WHITESPACE, keep_representatives, row_key, text_or_empty
from landfall.operators.lookup import join_lookup
from landfall.session import shuffle_partitions
from landfall.workspace import materialize, materialize_result

BUCKET_BYTES = 16 * 2**20

# Groups with at most this many records are never split, regardless of their size in bytes.
_SMALL_GROUP_MAX_RECORDS = 8
_RECORD_BYTES = 160
_MIN_TARGET_BYTES = 64 * 2**10
# Matches any whitespace run except a single space, which is already normalized.
_IRREGULAR_WHITESPACE_PATTERN = rf"{WHITESPACE}{{2,}}|[\x09-\x0D]"


def find_exact_duplicates(
    docs: DataFrame, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Group rows whose texts are equal after collapsing each ASCII whitespace run to one space.

    Returns one row per input row, with its `doc_id`, the `keep_id` of the group's representative,
    `group_size`, `kept`, the `text_sha256` of the normalized text, and its `row_key`. Other columns
    are dropped. The representative is the row with the smallest id, nulls last. Identical rows
    count as duplicates, and exactly one row per group is `kept`. Null text is treated as empty.
    Empty input returns no rows.
    """
    spark = docs.sparkSession

    def find_duplicate_groups() -> DataFrame:
        content = F.regexp_replace(
            text_or_empty(), _IRREGULAR_WHITESPACE_PATTERN, " "
        ).cast("binary")
        metadata = {
            "record": F.monotonically_increasing_id(),
            "text_sha256": F.sha2("content", 256),
            "size": F.octet_length("content").cast("long") + _RECORD_BYTES,
            "group_size": F.lit(1).cast("long"),
        }
        records = materialize(
            docs.select(row_key(), content.alias("content")).withColumns(metadata)
        )
        target_bytes = max(
            _total_size(records) // (4 * shuffle_partitions(spark)), _MIN_TARGET_BYTES
        )
        grace_hash = _GraceHash(
            bucket_bytes, share=min(target_bytes, bucket_bytes // 2)
        )
        return grace_hash.resolve(records).select(
            "row_key.doc_id",
            "keep_id",
            "group_size",
            (F.col("record") == F.col("leader")).alias("kept"),
            "text_sha256",
            "row_key",
        )

    return materialize_result(spark, find_duplicate_groups)


def drop_exact_duplicates(
    docs: DataFrame, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Keep the row that `find_exact_duplicates` selects per group, with all columns unchanged."""
    return keep_representatives(
        docs,
        find_exact_duplicates(docs, bucket_bytes).withColumnRenamed("kept", "leads"),
    )


def find_first_occurrences(contents: list[bytes], hashes: list[int]) -> np.ndarray:
    """Return the index of each value's first occurrence, using a linear-probing hash table."""
    slots = [-1] * (2 * len(contents) + 1)
    first_indices = np.empty(len(contents), np.int64)
    for index, (content, hash_value) in enumerate(zip(contents, hashes)):
        slot = hash_value % len(slots)
        while slots[slot] >= 0 and contents[slots[slot]] != content:
            slot = (slot + 1) % len(slots)
        if slots[slot] < 0:
            slots[slot] = index
        first_indices[index] = slots[slot]
    return first_indices


@dataclass(frozen=True)
class _GraceHash:
    """Grace hash deduplicator with a target bucket size of `share` bytes and a cap of `limit`."""

    limit: int
    share: int

    def resolve(self, records: DataFrame, level: int = 0) -> DataFrame:
        """Add each record's `leader` and `keep_id`, and sum `group_size` over its group."""
        n_parts = F.least(
            F.col("size") / self.share, F.col("n_records") / _SMALL_GROUP_MAX_RECORDS
        )
        skewed_keys = _find_oversized_groups(records, "text_sha256", self.share)
        skewed_keys = materialize(
            skewed_keys.select("text_sha256", F.ceil(n_parts).alias("n_parts"))
        )
        if skewed_keys.isEmpty():
            return self._partition(records, level)

        joined = join_lookup(records, skewed_keys, ["text_sha256"], spread_by="record")
        is_skewed = F.col("n_parts").isNotNull()
        salted_key = F.xxhash64(
            "text_sha256", _hash_partition("record", level, F.col("n_parts"))
        )
        salted = (
            joined.filter(is_skewed).withColumn("bucket", salted_key).drop("n_parts")
        )
        salted = materialize(_probe(salted, leaders_go_on=True).drop("keep_id"))
        leaders = salted.filter(F.col("record") == F.col("leader")).drop("leader")
        resolved_leaders = self.resolve(leaders, level + 1).select(
            F.col("record").alias("via"), "leader", "keep_id", "group_size"
        )
        members = salted.withColumnRenamed("leader", "via").drop(
            "group_size", "content"
        )
        non_skewed = self._partition(joined.filter(~is_skewed).drop("n_parts"), level)
        return non_skewed.unionByName(members.join(resolved_leaders, "via").drop("via"))

    def _partition(self, records: DataFrame, level: int) -> DataFrame:
        n_buckets = math.ceil(_total_size(records) / self.share) or 1
        bucketed = records.withColumn(
            "bucket", _hash_partition("text_sha256", level, F.lit(n_buckets))
        )
        oversized = _find_oversized_groups(bucketed, "bucket", self.limit)
        oversized = materialize(
            oversized.select("bucket", F.lit(True).alias("overflows"))
        )
        if oversized.isEmpty():
            return _probe(bucketed)
        joined = join_lookup(bucketed, oversized, ["bucket"], spread_by="record")
        within_limit = joined.filter(F.col("overflows").isNull()).drop("overflows")
        overflow = materialize(joined.filter("overflows").drop("overflows", "bucket"))
        return _probe(within_limit).unionByName(self._partition(overflow, level + 1))


def _hash_partition(column: str, level: int, n_partitions: Column) -> Column:
    return F.pmod(F.xxhash64(F.lit(level), column), n_partitions)


def _total_size(records: DataFrame) -> int:
    return records.agg(F.sum("size")).first()[0] or 0


def _find_oversized_groups(records: DataFrame, key: str, size: int) -> DataFrame:
    groups = records.groupBy(key).agg(
        F.sum("size").alias("size"), F.count("*").alias("n_records")
    )
    return groups.filter(
        (F.col("size") > size) & (F.col("n_records") > _SMALL_GROUP_MAX_RECORDS)
    )


def _probe(records: DataFrame, leaders_go_on: bool = False) -> DataFrame:
    """Find duplicates per `bucket`. Drops `content`, except for leaders if `leaders_go_on`."""

    def resolve_bucket(bucket: pa.Table) -> pa.Table:
        sort_keys = [
            (name, "ascending")
            for name in ("row_key.doc_id", "row_key.text_hash", "record")
        ]
        sort_indices = pc.sort_indices(bucket.flatten(), sort_keys).to_numpy()
        contents = bucket["content"].to_numpy()[sort_indices]
        rows = bucket.drop_columns(["bucket", "content"]).take(sort_indices)
        hashes = [int(digest[:15], 16) for digest in rows["text_sha256"].to_numpy()]
        first_indices = find_first_occurrences(contents.tolist(), hashes)
        group_sizes = np.bincount(first_indices, rows["group_size"].to_numpy()).astype(
            np.int64
        )
        columns = dict(zip(rows.column_names, rows.columns)) | {
            "leader": rows["record"].take(first_indices),
            "keep_id": pc.struct_field(rows["row_key"], "doc_id").take(first_indices),
            "group_size": group_sizes[first_indices],
        }
        if leaders_go_on:
            is_duplicate = first_indices != np.arange(len(first_indices))
            columns["content"] = pa.array(
                contents, bucket["content"].type, mask=is_duplicate
            )
        return pa.table(columns)

    added_columns = {"leader": F.col("record"), "keep_id": F.col("row_key.doc_id")}
    dropped_columns = ["bucket"] if leaders_go_on else ["bucket", "content"]
    schema = records.withColumns(added_columns).drop(*dropped_columns).schema
    return records.groupBy("bucket").applyInArrow(resolve_bucket, schema)
