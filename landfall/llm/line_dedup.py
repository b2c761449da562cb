"""Remove lines shared by many documents, using an index that supports upserts and deletes.

A line's key is the line with ASCII whitespace trimmed and A-Z lowercased, stored as a 128-bit
digest. Exact tables track each document's keys and each key's document frequency. Sharded cuckoo
filters store the keys at or above the threshold, at about three bytes per key, so tasks rule out
nearly all other lines locally and only the remaining candidates are checked against the exact
counts.

As documents are added and deleted, a key is inserted into its filter when its count reaches the
threshold and removed when the count falls below it. A full filter is rebuilt from the counts.
"""

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.filesystem import require_absent
from landfall.llm.batches import map_batches, rebatch_by_bytes, expand_run_indices
from landfall.llm.corpus import join_by_row_key, let, row_key, text_or_empty
from landfall.llm.cuckoo import CuckooFilter, ShardedFilters
from landfall.operators.lookup import MAX_BROADCAST_BYTES, join_lookup
from landfall.session import shuffle_partitions
from landfall.workspace import materialize, materialize_result

# The high half of a digest selects the shard, and the low half is inserted into its filter.
_KEY_COLUMNS = ["key_high", "key_low"]
_INITIAL_CAPACITY = 300
_SCHEMAS = {
    "references": "doc_id long, key_high long, key_low long, change long",
    "counts": "key_high long, key_low long, change long",
    "filters": "shard long, tags binary",
}


@dataclass(frozen=True)
class LineIndex:
    """An immutable index of document lines. Updates return a new index and leave this one valid.

    `references` and `counts` are changelogs whose `change` values sum to the current state, so an
    update writes only deltas. Rows with the same `doc_id`, including null, count as one document.
    """

    min_docs: int
    min_chars: int
    n_shards: int
    references: DataFrame
    counts: DataFrame
    filters: DataFrame

    @classmethod
    def empty(
        cls,
        spark: SparkSession,
        min_docs: int = 10,
        min_chars: int = 1,
        n_shards: int = 0,
    ) -> Self:
        """Create an empty index.

        A line is dropped if its key has at least `min_chars` code points and occurs in at least
        `min_docs` documents. `n_shards` defaults to the number of shuffle partitions.
        """
        if min_docs < 1:
            raise ValueError("min_docs must be at least 1")
        n_shards = n_shards or shuffle_partitions(spark)
        tables = {
            name: spark.createDataFrame([], ddl).limit(0)
            for name, ddl in _SCHEMAS.items()
        }
        empty_filter = F.lit(
            CuckooFilter.with_room(_INITIAL_CAPACITY).to_bytes()
        ).alias("tags")
        tables["filters"] = spark.range(n_shards).select(
            F.col("id").alias("shard"), empty_filter
        )
        return cls(min_docs, min_chars, n_shards, **tables)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load an index written by `save`."""
        settings = spark.read.json(f"{path}/settings").first().asDict()
        return cls(
            **settings,
            **{name: spark.read.parquet(f"{path}/{name}") for name in _SCHEMAS},
        )

    def save(self, path: str) -> None:
        """Write the index to a new directory, compacting its changelogs."""
        spark = self.counts.sparkSession
        require_absent(spark, path)
        _sum_changes(self.references, "doc_id", *_KEY_COLUMNS).write.parquet(
            f"{path}/references"
        )
        _sum_changes(self.counts, *_KEY_COLUMNS).write.parquet(f"{path}/counts")
        self.filters.write.parquet(f"{path}/filters")
        setting_names = ("min_docs", "min_chars", "n_shards")
        settings = [F.lit(getattr(self, name)).alias(name) for name in setting_names]
        spark.range(1, numPartitions=1).select(*settings).write.json(f"{path}/settings")

    def insert(self, docs: DataFrame) -> Self:
        """Upsert documents by `doc_id`. Existing versions are replaced, so reruns are idempotent."""
        doc_keys = self._lines(docs).select("row_key.doc_id", *_KEY_COLUMNS).distinct()
        additions = doc_keys.withColumn("change", F.lit(1).cast("long"))
        return self._apply(additions.unionByName(self._withdrawals(docs)))

    def delete(self, docs: DataFrame) -> Self:
        """Delete documents from the index. Only `doc_id` is required; unknown ids are ignored."""
        return self._apply(self._withdrawals(docs))

    def repeated_keys(self) -> DataFrame:
        """Return the key digests found in at least `min_docs` documents, with exact `n_docs`."""
        counts = _sum_changes(self.counts, *_KEY_COLUMNS).withColumnRenamed(
            "change", "n_docs"
        )
        return counts.filter(F.col("n_docs") >= self.min_docs)

    def clean(
        self, docs: DataFrame, max_filter_bytes: int = MAX_BROADCAST_BYTES
    ) -> DataFrame:
        """Remove every line with a repeated key from `text`, and add `n_lines` and `n_dropped`.

        Null or empty text counts as one empty line, and text with all lines removed becomes empty.
        All rows are preserved, including duplicates and null ids, and other columns are unchanged.
        Filters are broadcast up to `max_filter_bytes`; lines in the remaining shards are all checked
        against the exact counts, so the limit does not affect the result.
        """
        spark = docs.sparkSession
        lines_to_drop = materialize_result(
            spark, lambda: self._drops(docs, max_filter_bytes)
        )
        text = F.coalesce(F.col("row.text").cast("string"), F.lit(""))
        dropped = F.col("dropped")

        def remove_dropped_lines(lines: Column) -> Column:
            retained_indices = F.array_except(
                F.sequence(F.lit(0), F.size(lines) - 1), dropped
            )
            return F.array_join(F.transform(retained_indices, lambda i: lines[i]), "\n")

        lines = F.split(text, "\n")
        cleaned_text = F.when(dropped.isNull(), text).otherwise(
            let(lines, remove_dropped_lines)
        )
        cleaned_row = (
            F.col("row")
            .withField("n_lines", F.size(lines).cast("long"))
            .withField(
                "n_dropped", F.coalesce(F.array_size(dropped), F.lit(0)).cast("long")
            )
            .withField("text", cleaned_text)
        )
        return (
            join_by_row_key(docs, lines_to_drop)
            .select(cleaned_row.alias("row"))
            .select("row.*")
        )

    def _drops(self, docs: DataFrame, max_filter_bytes: int) -> DataFrame:
        """Return the line numbers to remove, as `dropped`, for each affected `row_key`."""
        filters_bc = docs.sparkSession.sparkContext.broadcast(
            self._filters_within(max_filter_bytes)
        )
        n_shards = self.n_shards
        candidates = materialize(
            self._lines(docs, lambda: ShardedFilters(filters_bc.value, n_shards))
        )
        repeated = materialize(self.repeated_keys().select(*_KEY_COLUMNS))
        matches = join_lookup(
            candidates, repeated, _KEY_COLUMNS, spread_by="row_key", how="inner"
        )
        return matches.groupBy("row_key").agg(F.collect_set("line_no").alias("dropped"))

    def _filters_within(self, max_bytes: int) -> dict[int, bytes]:
        # The unpartitioned window is safe because it only processes one size per shard.
        sizes = self.filters.select("shard", F.length("tags").alias("size"))
        sizes = sizes.withColumn("so_far", F.sum("size").over(Window.orderBy("shard")))
        within_limit = self.filters.join(
            sizes.filter(F.col("so_far") <= max_bytes), "shard", "semi"
        )
        return {row.shard: bytes(row.tags) for row in within_limit.collect()}

    def _lines(
        self, docs: DataFrame, load_filters: Callable[[], ShardedFilters] | None = None
    ) -> DataFrame:
        """Hash the lines that meet `min_chars`, keeping only possible matches if given filters."""
        min_chars = self.min_chars
        n_shards = self.n_shards

        def extract_line_keys(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            filters = load_filters() if load_filters else None
            for batch in rebatch_by_bytes(batches, "text"):
                lines = _hash_lines(batch, min_chars)
                if filters:
                    high, low = (lines[column].to_numpy() for column in _KEY_COLUMNS)
                    lines = lines.filter(filters.may_hold(high % n_shards, low))
                yield lines

        keyed_docs = docs.select(row_key(), text_or_empty().alias("text"))
        key_type = keyed_docs.schema["row_key"].dataType.simpleString()
        schema = f"row_key {key_type}, line_no int, key_high long, key_low long"
        return map_batches(keyed_docs, extract_line_keys, schema)

    def _withdrawals(self, docs: DataFrame) -> DataFrame:
        doc_ids = docs.select(F.col("doc_id").alias("leaving")).distinct()
        existing = self.references.join(
            doc_ids, F.col("doc_id").eqNullSafe(F.col("leaving")), "semi"
        )
        return existing.withColumn("change", -F.col("change"))

    def _apply(self, changes: DataFrame) -> Self:
        reference_deltas = materialize(_sum_changes(changes, "doc_id", *_KEY_COLUMNS))
        count_deltas = materialize(_sum_changes(reference_deltas, *_KEY_COLUMNS))
        previous_counts = self.counts.join(
            count_deltas, _KEY_COLUMNS, "semi"
        ).withColumn("before", F.col("change"))
        threshold_crossings = (
            previous_counts.unionByName(count_deltas.withColumn("before", F.lit(0)))
            .groupBy(*_KEY_COLUMNS)
            .agg(
                (F.sum("before") >= self.min_docs).alias("was_member"),
                (F.sum("change") >= self.min_docs).alias("is_member"),
            )
            .filter(F.col("was_member") != F.col("is_member"))
        )
        shards = (
            self._by_shard(threshold_crossings)
            .groupBy("shard")
            .cogroup(self.filters.groupBy("shard"))
        )
        return replace(
            self,
            references=self.references.unionByName(reference_deltas),
            counts=self.counts.unionByName(count_deltas),
            filters=materialize(
                shards.applyInArrow(_update_filter, _SCHEMAS["filters"])
            ),
        )._rebuild_full_filters()

    def _rebuild_full_filters(self) -> Self:
        full_shards = self.filters.filter(F.col("tags").isNull()).select("shard")
        if full_shards.isEmpty():
            return self
        members = self._by_shard(self.repeated_keys()).join(
            F.broadcast(full_shards), "shard"
        )
        rebuilt = members.groupBy("shard").applyInArrow(
            _build_filter, _SCHEMAS["filters"]
        )
        return replace(
            self, filters=materialize(self.filters.dropna().unionByName(rebuilt))
        )

    def _by_shard(self, keys: DataFrame) -> DataFrame:
        return keys.withColumn("shard", F.pmod("key_high", F.lit(self.n_shards)))


def remove_repeated_lines(
    docs: DataFrame, min_docs: int = 10, min_chars: int = 1
) -> DataFrame:
    """Index the documents and remove their repeated lines. See `LineIndex.clean` for the output."""
    return (
        LineIndex.empty(docs.sparkSession, min_docs, min_chars).insert(docs).clean(docs)
    )


def _sum_changes(changelog: DataFrame, *keys: str) -> DataFrame:
    return (
        changelog.groupBy(*keys)
        .agg(F.sum("change").alias("change"))
        .filter(F.col("change") != 0)
    )


def _hash_lines(batch: pa.RecordBatch, min_chars: int) -> pa.RecordBatch:
    lines = pc.split_pattern(batch["text"], "\n")
    row_idx, line_no = expand_run_indices(pc.list_value_length(lines).to_numpy())
    keys = pc.ascii_lower(pc.ascii_trim_whitespace(lines.flatten()))
    eligible = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_chars)
    key_bytes = keys.cast(pa.large_binary()).to_numpy(zero_copy_only=False)[eligible]
    digests = b"".join([hashlib.sha256(key).digest() for key in key_bytes])
    high, low = np.frombuffer(digests, "<i8").reshape(-1, 4).T[:2]
    columns = [
        batch["row_key"].take(row_idx[eligible]),
        line_no[eligible].astype(np.int32),
        high,
        low,
    ]
    return pa.record_batch(columns, names=["row_key", "line_no", *_KEY_COLUMNS])


def _update_filter(key: tuple, crossings: pa.Table, stored: pa.Table) -> pa.Table:
    hashes = crossings["key_low"].to_numpy()
    is_member = crossings["is_member"].to_numpy()
    cuckoo_filter = CuckooFilter(stored["tags"][0].as_py())
    cuckoo_filter.delete(hashes[~is_member])
    return _serialize_filter(
        key, cuckoo_filter if cuckoo_filter.insert(np.sort(hashes[is_member])) else None
    )


def _build_filter(key: tuple, members: pa.Table) -> pa.Table:
    return _serialize_filter(
        key, CuckooFilter.holding(np.sort(members["key_low"].to_numpy()))
    )


def _serialize_filter(key: tuple, members: CuckooFilter | None) -> pa.Table:
    tags = pa.array([members.to_bytes() if members else None], pa.binary())
    return pa.table({"shard": pa.array([key[0].as_py()], pa.int64()), "tags": tags})
