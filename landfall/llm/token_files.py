"""Write a corpus as entropy-coded token ids in `doc_id` order, and read it back.

The output directory contains two Parquet tables, so Spark's commit protocol handles task failures:

- `frames`: one row per rANS frame, with the ids and lengths of its documents. Sorted by name, the
  files form a single token stream, with one `part` per file.
- `parts`: each part's start offset in the stream. Written last, it acts as the completion marker.
"""

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from landfall.filesystem import require_absent
from landfall.llm import rans
from landfall.llm.batches import (
    ID_TYPE,
    to_binary_array,
    sizes_to_offsets,
    buffers,
    map_batches,
    rebatch_by_bytes,
)
from landfall.llm.corpus import select_id_and_text
from landfall.llm.tokenizer import broadcast_encoder
from landfall.operators.lookup import join_lookup

_FRAME_SCHEMA = pa.schema(
    {
        "start_in_part": pa.int64(),
        "n_tokens": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int64()),
        "frame": pa.binary(),
    }
)

# Each row holds megabytes of encoded data, so check sizes after every row and keep row groups small.
_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.block.size": str(32 * 2**20),
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
}


def write_tokens(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int, frame_ids: int = 2**21
) -> None:
    """Tokenize each text, append `end_id`, and write the token ids to `path`, which must not exist.

    A null or empty text encodes to just `end_id`. Null document ids sort last, and rows with
    duplicate ids are all written, ordered by text hash. A frame ends with the document that pushes
    it past `frame_ids` tokens. Empty input produces a readable, empty dataset. Other columns are
    ignored.
    """
    spark = docs.sparkSession
    require_absent(spark, path)
    encoder_factory = broadcast_encoder(spark, tokenizer_path, end_id)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_factory()
        for batch in rebatch_by_bytes(batches, "text"):
            ids, offsets = encoder(batch["text"])
            ids_per_doc = to_binary_array(ids, offsets * ID_TYPE.itemsize)
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids_per_doc})

    def encode_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = 0
        for batch in rebatch_by_bytes(
            tokenize(batches), "ids", frame_ids * ID_TYPE.itemsize
        ):
            data, offsets = buffers(batch["ids"])
            ids = data.view(ID_TYPE)
            lengths = np.diff(offsets) // ID_TYPE.itemsize
            row = [
                start,
                len(ids),
                batch["doc_id"].to_pylist(),
                lengths,
                rans.encode(ids),
            ]
            yield pa.record_batch([[value] for value in row], schema=_FRAME_SCHEMA)
            start += len(ids)

    sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
    sorted_docs = (
        select_id_and_text(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    frames = map_batches(sorted_docs, encode_frames, from_arrow_schema(_FRAME_SCHEMA))
    frames = frames.withColumn("part", F.spark_partition_id())
    frames.write.options(**_WRITE_OPTIONS).parquet(f"{path}/frames")

    # The unpartitioned window is safe: its input has only one row per write task.
    part_start = F.sum("part_tokens").over(Window.orderBy("part")) - F.col(
        "part_tokens"
    )
    parts = _count_tokens_per_part(spark.read.parquet(f"{path}/frames")).withColumn(
        "part_start", part_start
    )
    parts.write.parquet(f"{path}/parts")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's `doc_id`, global `start` offset, `n_tokens` and `ids`.

    `ids` is a binary column of little-endian unsigned 32-bit integers. A missing file or a frame
    checksum mismatch raises an error.
    """
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return map_batches(
        _read_frames_with_offsets(spark, path), _decode_documents, schema
    )


def read_checksums(spark: SparkSession, path: str) -> DataFrame:
    """Read the same rows as `read_tokens`, replacing `ids` with its checksum, `ids_crc32`.

    Every frame is decoded, but the token ids, which are several times larger, never leave the task.
    """

    def compute_checksums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for docs in _decode_documents(batches):
            checksums = pa.array(
                [zlib.crc32(ids.as_buffer()) for ids in docs["ids"]], pa.int64()
            )
            yield docs.drop_columns("ids").append_column("ids_crc32", checksums)

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return map_batches(
        _read_frames_with_offsets(spark, path), compute_checksums, schema
    )


def _read_frames_with_offsets(spark: SparkSession, path: str) -> DataFrame:
    frames = spark.read.parquet(f"{path}/frames")
    parts = spark.read.parquet(f"{path}/parts")
    if (
        not parts.select("part", "part_tokens")
        .exceptAll(_count_tokens_per_part(frames))
        .isEmpty()
    ):
        raise ValueError(f"{path} lacks some of the frames that were written")
    joined = join_lookup(
        frames, parts, ["part"], spread_by="start_in_part", how="inner"
    )
    start = (F.col("part_start") + F.col("start_in_part")).alias("start")
    return joined.select(start, "doc_ids", "lengths", "frame")


def _count_tokens_per_part(frames: DataFrame) -> DataFrame:
    return frames.groupBy("part").agg(F.sum("n_tokens").alias("part_tokens"))


def _decode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, doc_ids, lengths, frame in zip(*batch.columns):
            ids = rans.decode(frame.as_py())
            offsets = sizes_to_offsets(lengths.values.to_numpy())
            if offsets[-1] != len(ids):
                raise ValueError(
                    "damaged token frame: its documents don't add up to its ids"
                )
            columns = {
                "doc_id": doc_ids.values,
                "start": start.as_py() + offsets[:-1],
                "n_tokens": lengths.values,
                "ids": to_binary_array(ids, offsets * ID_TYPE.itemsize).cast(
                    pa.binary()
                ),
            }
            yield pa.record_batch(columns)
