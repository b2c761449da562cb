"""SentencePiece encoding and decoding, where each distinct chunk is encoded only once.

A model replaces each space in the normalised text with a marker, and its pieces never extend from a
word into the next marker. A marked word, or *chunk*, therefore has the same ids in any context:

1. Each block of documents is dictionary-encoded into its distinct chunks and their positions.
2. The chunks are hash-partitioned into buckets, where each is segmented once for the whole corpus.
3. The ids are shuffled back to the blocks that requested them, and joined by position.

A block requests each chunk only once, which limits skew: even the most frequent word adds at most
one row per block. Shuffle data is sent as compressed columns, about half the size of the texts.
"""

import hashlib
import zlib
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from sentencepiece import SentencePieceProcessor

from landfall.llm import chunks
from landfall.llm.batches import (
    ID_TYPE,
    to_binary_array,
    sizes_to_offsets,
    buffers,
    map_batches,
    map_slices,
    rebatch_by_bytes,
)
from landfall.llm.corpus import select_id_and_text
from landfall.session import shuffle_partitions

WORD_START_MARKER = "▁"
BLOCK_BYTES = 4 * 2**20

# Buckets have negative addresses. They receive chunks and respond with token ids. Each block also
# sends itself a message with its chunk positions, its `doc_ids` and the bucket of each chunk.
_MESSAGE_SCHEMA = pa.schema(
    {
        "address": pa.int64(),
        "sender": pa.int64(),
        "sizes": pa.binary(),
        "content": pa.binary(),
        "doc_ids": pa.list_(pa.int64()),
        "buckets": pa.binary(),
    }
)


def encode(
    docs: DataFrame,
    model_path: str,
    *,
    add_bos: bool = False,
    add_eos: bool = True,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return `doc_id` and `ids` for each row, exactly matching SentencePiece without sampling.

    A null or empty text produces only the requested BOS and EOS ids. Duplicate rows and null ids
    are encoded like any other row, a text larger than `block_bytes` ends its block, an empty input
    returns no rows, and other columns are dropped. Models whose pieces can span words are rejected.
    """
    result_schema = "doc_id long, ids array<int>"
    return _encode(
        docs,
        model_path,
        lambda _, block: block,
        result_schema,
        add_bos,
        add_eos,
        block_bytes,
    )


def round_trip_digests(docs: DataFrame, model_path: str) -> DataFrame:
    """Encode each row as `encode` does, decode it again, and return digests of both results.

    Returns `doc_id`, `n_tokens`, `ids_sha256` (of the space-separated decimal ids) and
    `decoded_sha256` (of the decoded text). The ids never leave the task that assembled them.
    """
    result_schema = (
        "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
    return _encode(docs, model_path, _digest_block, result_schema)


def _encode(
    docs: DataFrame,
    model_path: str,
    postprocess: Callable[[bytes, pa.Table], pa.Table],
    result_schema: str,
    add_bos: bool = False,
    add_eos: bool = True,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Encode `docs`, calling `postprocess` on the model proto and each block's `doc_id` and `ids`."""
    spark = docs.sparkSession
    proto = Path(model_path).read_bytes()
    model = _load_model(proto)
    _require_word_pieces(model)
    prefix_ids = [model.bos_id()] * add_bos
    suffix_ids = [model.eos_id()] * add_eos
    broadcast_proto = spark.sparkContext.broadcast(proto)
    n_partitions = shuffle_partitions(spark)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = _load_model(broadcast_proto.value)
        partition_id = TaskContext.get().partitionId()
        for block_index, block in enumerate(
            rebatch_by_bytes(batches, "text", block_bytes)
        ):
            yield _split_block(
                processor, block, f"{partition_id}/{block_index}", 4 * n_partitions
            )

    def segment(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        if key[0].as_py() < 0:
            cache = chunks.ChunkCache(
                partial(_segment, _load_model(broadcast_proto.value))
            )
            for batch in batches:
                responses = [
                    _handle_request(cache, request) for request in batch.to_pylist()
                ]
                yield pa.RecordBatch.from_pylist(responses, _MESSAGE_SCHEMA)

    def assemble(messages: pa.Table, responses: pa.Table) -> pa.Table:
        return postprocess(
            broadcast_proto.value,
            _assemble_block(messages, responses, prefix_ids, suffix_ids),
        )

    # Sort so that a retried task forms the same blocks. Both later steps read the same shuffle and
    # skip each other's messages, because filters would split it into two scans.
    sorted_docs = select_id_and_text(docs).sortWithinPartitions("doc_id", "text")
    schema = from_arrow_schema(_MESSAGE_SCHEMA)
    messages = (
        map_batches(sorted_docs, split, schema)
        .repartition(n_partitions, "address")
        .groupBy("address")
    )
    responses = messages.applyInArrow(segment, schema).groupBy("address")
    return messages.cogroup(responses).applyInArrow(assemble, result_schema)


def decode(spark: SparkSession, ids: Column, model_path: str) -> Column:
    """Decode an array of token ids with SentencePiece. A null or empty array decodes to ''."""
    broadcast_proto = spark.sparkContext.broadcast(Path(model_path).read_bytes())
    ids_or_empty = F.coalesce(ids, F.array().cast("array<int>"))
    return map_slices(
        lambda: partial(_decode_rows, _load_model(broadcast_proto.value)),
        "string",
        ids_or_empty,
    )


def _decode_rows(model: SentencePieceProcessor, rows: pa.ListArray) -> pa.Array:
    return pa.array(
        [model.decode(row.values.to_numpy().tolist()) for row in rows], pa.string()
    )


def _digest_block(proto: bytes, block: pa.Table) -> pa.Table:
    def hash_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [hashlib.sha256(text.as_buffer()).hexdigest() for text in texts], "string"
        )

    ids = block["ids"]
    columns = {
        "doc_id": block["doc_id"],
        "n_tokens": pc.list_value_length(ids).cast(pa.int64()),
        "ids_sha256": hash_texts(pc.binary_join(ids.cast(pa.list_(pa.string())), " ")),
        "decoded_sha256": hash_texts(
            _decode_rows(_load_model(proto), ids) if len(ids) else []
        ),
    }
    return pa.table(columns)


def _load_model(proto: bytes) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=proto)


def _require_word_pieces(model: SentencePieceProcessor) -> None:
    pieces = model.id_to_piece(list(range(model.get_piece_size())))
    if any(WORD_START_MARKER in piece.lstrip(WORD_START_MARKER) for piece in pieces):
        raise ValueError(
            "this model has pieces that span words, so words can't be encoded apart"
        )
    if not model.normalize("a").startswith(WORD_START_MARKER):
        raise ValueError("this model doesn't mark the first word of a text")


def _split_block(
    model: SentencePieceProcessor,
    block: pa.RecordBatch,
    block_name: str,
    n_buckets: int,
) -> pa.RecordBatch:
    normalised = [
        model.normalize(text).replace(WORD_START_MARKER, " ")
        for text in block["text"].to_pylist()
    ]
    content, offsets = buffers(pa.array(normalised, pa.large_string()))
    is_marker = content == ord(" ")
    words = chunks.split_into_chunks(
        content, offsets, is_marker & ~np.roll(is_marker, 1)
    )
    hashes = map(zlib.crc32, words.distinct.to_numpy(zero_copy_only=False))
    buckets = np.fromiter(hashes, np.int64) % n_buckets
    # Hash the chunks into the address, so responses for another block can never join to this one.
    digest = hashlib.sha256(
        block_name.encode() + buffers(words.distinct)[0].tobytes()
    ).digest()
    address = int.from_bytes(digest[:8]) >> 1

    # A chunk's first occurrence is stored as 0, since its code can be inferred from the order.
    is_first = np.diff(np.maximum.accumulate(words.codes), prepend=-1) > 0
    positions_message = {
        "address": address,
        "sizes": _compress_ints(np.diff(words.bounds)),
        "content": _compress_ints(np.where(is_first, 0, words.codes + 1)),
        "doc_ids": block["doc_id"].to_pylist(),
        "buckets": _compress_ints(buckets),
    }
    messages = [positions_message]
    chunks_by_bucket = words.distinct.take(np.argsort(buckets, kind="stable"))
    distinct_buckets, counts = np.unique(buckets, return_counts=True)
    for bucket, start, count in zip(
        distinct_buckets.tolist(), sizes_to_offsets(counts), counts
    ):
        messages.append(
            _build_message(-1 - bucket, address, chunks_by_bucket.slice(start, count))
        )
    return pa.RecordBatch.from_pylist(messages, _MESSAGE_SCHEMA)


def _segment(model: SentencePieceProcessor, words: list[bytes]) -> list[bytes]:
    # SentencePiece restores the stripped leading marker, unless the rest of the word is empty.
    encoded = model.encode([word[1:].decode() for word in words], num_threads=1)
    encoded = [ids or [model.piece_to_id(WORD_START_MARKER)] for ids in encoded]
    ids = np.fromiter(chain.from_iterable(encoded), ID_TYPE)
    ids_per_word = to_binary_array(
        ids, sizes_to_offsets(list(map(len, encoded))) * ID_TYPE.itemsize
    )
    return ids_per_word.to_numpy(zero_copy_only=False).tolist()


def _handle_request(cache: chunks.ChunkCache, request: dict) -> dict:
    return _build_message(
        request["sender"],
        request["address"],
        cache.ids_of(_read_message_values(request)),
    )


def _assemble_block(
    messages: pa.Table,
    responses: pa.Table,
    prefix_ids: list[int],
    suffix_ids: list[int],
) -> pa.Table:
    schema = pa.schema({"doc_id": pa.int64(), "ids": pa.list_(pa.int32())})
    if messages["address"][0].as_py() < 0:
        return schema.empty_table()
    (block,) = messages.to_pylist()
    responses_by_bucket = responses.sort_by([("sender", "descending")]).to_pylist()
    response_ids = pa.concat_arrays(
        [
            pa.array([], pa.large_binary()),
            *map(_read_message_values, responses_by_bucket),
        ]
    )
    chunk_ids = response_ids.take(
        np.argsort(np.argsort(_decompress_ints(block["buckets"]), kind="stable"))
    )
    stored_codes = _decompress_ints(block["content"])
    codes = np.where(stored_codes == 0, np.cumsum(stored_codes == 0), stored_codes) - 1
    encoded_texts = chunks.concat_chunk_ids(
        chunk_ids, codes, sizes_to_offsets(_decompress_ints(block["sizes"]))
    )

    content, offsets = buffers(encoded_texts)
    offsets = offsets // ID_TYPE.itemsize
    doc_bounds = np.stack([offsets[:-1], offsets[1:]], axis=1)
    insert_positions = np.repeat(
        doc_bounds, [len(prefix_ids), len(suffix_ids)], axis=1
    ).ravel()
    ids = np.insert(
        content.view(np.int32),
        insert_positions,
        (prefix_ids + suffix_ids) * len(encoded_texts),
    )
    offsets += np.arange(len(offsets)) * len(prefix_ids + suffix_ids)
    id_lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids))
    return pa.table([block["doc_ids"], id_lists], schema=schema)


def _build_message(address: int, sender: int, values: pa.Array) -> dict:
    content, offsets = buffers(values)
    payload = {
        "sizes": _compress_ints(np.diff(offsets)),
        "content": zstandard.compress(content.tobytes()),
    }
    return {"address": address, "sender": sender, **payload}


def _read_message_values(parcel: dict) -> pa.Array:
    return to_binary_array(
        zstandard.decompress(parcel["content"]),
        sizes_to_offsets(_decompress_ints(parcel["sizes"])),
    )


def _compress_ints(values: np.ndarray) -> bytes:
    """Compress small integers by byte plane, lowest first, so the zero high bytes compress well."""
    return zstandard.compress(
        values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1
    )


def _decompress_ints(compressed: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(compressed), np.uint8).reshape(
        4, -1
    )
    return byte_planes.T.ravel().view("<u4").astype(np.int64)
