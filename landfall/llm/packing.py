"""Pack documents into training sequences with best-two-fit (Friesen and Langston, 1991).

Pieces of equal length are interchangeable, so the packing of a whole corpus depends only on its
length histogram, which has at most `capacity` rows. The plan is computed once, as repeating bin
patterns, and Spark assigns the pieces of each length to their positions. Packing is global rather
than per shard, so no space is wasted at shard boundaries.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.batches import (
    ID_TYPE,
    to_binary_array,
    sizes_to_offsets,
    map_batches,
    rebatch_by_bytes,
    expand_run_indices,
)
from landfall.llm.corpus import select_id_and_text
from landfall.llm.tokenizer import broadcast_encoder
from landfall.operators.running import with_row_number
from landfall.session import shuffle_partitions
from landfall.workspace import materialize

_RUN_COLUMNS = (
    "length first_rank n_pieces per_sequence first_sequence first_offset".split()
)


def split_into_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split only documents longer than `capacity`.

    Returns `doc_id`, `piece` (zero-based), `start`, `length` and `ids`, a binary column of
    little-endian unsigned 32-bit integers. Every piece of a document except the first is full. A
    null or empty text produces one piece containing only the end id. Duplicate rows and null ids
    are processed like any other row, an empty input returns no rows, and other columns are dropped.
    """
    make_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path, end_id)

    def encode_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = make_encoder()
        for batch in rebatch_by_bytes(batches, "text"):
            ids, offsets = encoder(batch["text"])
            n_full_pieces, remainder = np.divmod(np.diff(offsets) - 1, capacity)
            doc_index, piece_index = expand_run_indices(n_full_pieces + 1)
            end = remainder[doc_index] + 1 + piece_index * capacity
            length = np.minimum(end, capacity)
            columns = {
                "doc_id": batch["doc_id"].take(doc_index),
                "piece": piece_index.astype(np.int32),
                "start": end - length,
                "length": length,
                "ids": to_binary_array(
                    ids, sizes_to_offsets(length) * ID_TYPE.itemsize
                ).cast(pa.binary()),
            }
            yield pa.record_batch(columns)

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_batches(select_id_and_text(docs), encode_and_split, schema)


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add each piece's `sequence_id` and its `offset` in that sequence, zero-based with no gaps.

    `pieces` must have `doc_id`, `piece` and a `length` from 1 to `capacity`; any other length
    raises ValueError. Pieces of equal length are assigned in hash order, duplicate rows each get
    their own position, and other columns pass through.
    """
    spark = pieces.sparkSession
    rows = materialize(pieces).select(
        F.struct("*").alias("row"),
        "length",
        F.xxhash64("doc_id", "piece").alias("draw"),
    )
    counts = np.zeros(capacity + 1, np.int64)
    valid_length = F.when(
        F.col("length").between(1, capacity), F.col("length")
    ).otherwise(0)
    for length, count in rows.groupBy(valid_length).count().collect():
        counts[length] = count
    if counts[0]:
        raise ValueError(f"{counts[0]} pieces have no length from 1 to {capacity}")

    # Each pattern repeats until it exhausts a length, so the plan size scales only with capacity.
    runs = F.broadcast(spark.createDataFrame(_plan_runs(counts)))
    bucket = F.pmod("draw", F.lit(shuffle_partitions(spark)))
    ranked = with_row_number(rows, ["length"], [F.col("draw")], bucket)
    index_in_run = F.col("place") - 1 - F.col("first_rank")
    sequence_id = F.col("first_sequence") + F.call_function(
        "div", index_in_run, F.col("per_sequence")
    )
    offset = F.col("first_offset") + index_in_run % F.col("per_sequence") * F.col(
        "length"
    )
    packed_row = (
        F.col("row").withField("sequence_id", sequence_id).withField("offset", offset)
    )
    return (
        ranked.join(runs, "length")
        .filter((index_in_run >= 0) & (index_in_run < F.col("n_pieces")))
        .select(packed_row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its `ids` and the `doc_ids` and `offsets` of its pieces."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            ids.alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def best_two_fit(counts: np.ndarray) -> Iterator[tuple[dict[int, int], int]]:
    """Pack `counts[n]` pieces of length `n` into bins of capacity `len(counts) - 1`.

    Each bin is filled with the longest pieces that fit. If it holds more than one, the shortest is
    replaced by the two remaining pieces that best fill the gap, provided they leave less free
    space. Yields each bin pattern (piece count by length) and how many consecutive bins use it.
    """
    remaining = counts.copy()
    while remaining.any():
        greedy_pattern, free_space = _fill_greedily(remaining)
        pattern = greedy_pattern.copy()
        if free_space and greedy_pattern.sum() > 1:
            shortest = np.flatnonzero(greedy_pattern)[0]
            pair = _find_best_pair(remaining - greedy_pattern, free_space + shortest)
            if sum(pair) > shortest:
                pattern[shortest] -= 1
                np.add.at(pattern, pair, 1)
        lengths = np.flatnonzero(pattern)[::-1]
        surplus = remaining - np.maximum(greedy_pattern, pattern)
        repeats = 1 + int((surplus[lengths] // pattern[lengths]).min())
        remaining -= repeats * pattern
        yield dict(zip(lengths.tolist(), pattern[lengths].tolist())), repeats


def _fill_greedily(remaining: np.ndarray) -> tuple[np.ndarray, int]:
    pattern = np.zeros_like(remaining)
    free_space = len(remaining) - 1
    candidates = np.flatnonzero(remaining)
    while len(candidates):
        longest = candidates[-1]
        pattern[longest] = min(remaining[longest], free_space // longest)
        free_space -= pattern[longest] * longest
        candidates = candidates[
            : np.searchsorted(candidates[:-1], free_space, side="right")
        ]
    return pattern, free_space


def _find_best_pair(remaining: np.ndarray, gap: int) -> list[int]:
    """Return the two lengths with the largest sum that fits in `gap`, or [] if no pair fits.

    Ties go to the pair whose lengths differ the most.
    """
    # A pair can use at most two pieces of any one length.
    lengths = np.repeat(np.arange(gap), np.minimum(remaining[:gap], 2))
    complement_indices = np.searchsorted(lengths, gap - lengths, side="right") - 1
    shorter_indices = np.flatnonzero(complement_indices > np.arange(len(lengths)))
    if not len(shorter_indices):
        return []
    best = shorter_indices[
        np.argmax(
            lengths[shorter_indices] + lengths[complement_indices[shorter_indices]]
        )
    ]
    return [lengths[best], lengths[complement_indices[best]]]


def _plan_runs(counts: np.ndarray) -> pa.Table:
    """Return one row per pattern and length, mapping a range of piece ranks to their positions."""
    runs = []
    n_assigned = np.zeros_like(counts)
    sequence_id = 0
    for pattern, repeats in best_two_fit(counts):
        offset = 0
        for length, n in pattern.items():
            runs.append(
                [length, n_assigned[length], n * repeats, n, sequence_id, offset]
            )
            n_assigned[length] += n * repeats
            offset += n * length
        sequence_id += repeats
    columns = np.array(runs, np.int64).reshape(-1, len(_RUN_COLUMNS)).T
    return pa.table(dict(zip(_RUN_COLUMNS, columns)))
