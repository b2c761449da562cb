"""Near-duplicate detection with SimHash (Charikar, 2002), using Golay-code blocking keys.

Fingerprints are deduplicated before the search, so exact duplicates count once. Fingerprints that
share a key are grouped into a *cell*, where their exact Hamming distance is checked. Cells emit a
spanning forest instead of every matching pair. A skewed key is tiled into cells of bounded size,
and a key that needs too many tiles is first split on additional bits, so the work stays linear.
"""

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm.batches import map_slices
from landfall.llm.corpus import keep_representatives, row_key, text_or_empty
from landfall.llm.golay import MAX_DISTANCE, GolayCode
from landfall.operators.components import find_connected_components
from landfall.operators.lookup import join_lookup
from landfall.operators.projection import union_by_name
from landfall.session import shuffle_partitions
from landfall.workspace import materialize, materialize_result

SHINGLE_WORDS = 3
SEED = 42
CELL_ROWS = 512
MAX_TILES = 32

_KEYS_PER_FINGERPRINT = 33
_GROUP_ROWS = 250_000


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash as a long, by majority vote over its shingles' XXH64 hash bits.

    Text is split on ASCII whitespace, and only A-Z is lowercased. A text shorter than one shingle
    is treated as a single shingle. Tied bits are 0, and a null or blank text hashes to 0.
    """

    def hash_batch(texts: pa.Array) -> pa.Array:
        hashes = [
            _simhash(text, shingle_words)
            for text in texts.to_numpy(zero_copy_only=False)
        ]
        return pa.array(hashes, pa.int64())

    return map_slices(
        lambda: hash_batch, "long", F.coalesce(text, F.lit("")).cast("binary")
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Cluster rows into connected components, linking fingerprints within `max_distance` bits.

    Returns each row's `doc_id`, `fingerprint`, `component_id` (the component's smallest id),
    `row_key` and `leads` (whether that key is the component's representative). Null and empty texts
    have fingerprint 0 and are matched normally. Duplicate rows get identical results, and a null id
    is the representative only if there is no other id. Empty input produces empty output, and other
    columns are dropped.
    """
    fingerprint_col = fingerprint(text_or_empty(), shingle_words).alias("fingerprint")
    rows = materialize(docs.select(row_key(), fingerprint_col))
    representatives = materialize_result(
        docs.sparkSession, lambda: _find_representatives(rows, max_distance)
    )
    representative = F.coalesce("leader", "row_key")
    return join_lookup(
        rows, representatives, ["fingerprint"], spread_by="row_key"
    ).select(
        "row_key.doc_id",
        "fingerprint",
        representative["doc_id"].alias("component_id"),
        "row_key",
        (representative == F.col("row_key")).alias("leads"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster, preserving all columns."""
    return keep_representatives(
        docs, find_near_duplicates(docs, shingle_words, max_distance)
    )


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    cell_rows: int = CELL_ROWS,
    max_tiles: int = MAX_TILES,
) -> DataFrame:
    """Map each non-root `fingerprint` to `root`, the smallest one in its connected component.

    The input must be deduplicated and materialized. `cell_rows` and `max_tiles` only affect
    performance; the components are the same for any setting.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"the keys only bring together fingerprints within {MAX_DISTANCE} bits"
        )
    keyed = fingerprints.select("fingerprint").mapInArrow(
        _with_keys, "key long, fingerprint long"
    )
    n_rows = fingerprints.count() * _KEYS_PER_FINGERPRINT
    forests = []
    # Each split reduces the number of bits that vary within a key, so the loop terminates.
    while True:
        skewed_keys = materialize(
            _find_skewed_keys(keyed, max_distance, cell_rows, max_tiles)
        )
        is_tiled = F.col("masks").isNull()
        tiled_rows = F.sum(F.when(is_tiled, F.pow("n_tiles", 2) * cell_rows))
        n_tiled, n_to_split = skewed_keys.agg(tiled_rows, F.count("masks")).first()
        joined = join_lookup(keyed, skewed_keys, ["key"], spread_by="fingerprint")
        forests.append(
            _link_cells(joined.filter(is_tiled), n_rows + (n_tiled or 0), max_distance)
        )
        if not n_to_split:
            break
        exploded = joined.select("key", "fingerprint", F.explode("masks").alias("mask"))
        subkey = F.xxhash64(
            "key", "mask", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        keyed = materialize(exploded.select(subkey.alias("key"), "fingerprint"))
        n_rows = keyed.count()
    roots = find_connected_components(union_by_name(forests), "fingerprint", "root")
    return roots.withColumnRenamed("node", "fingerprint")


def _find_skewed_keys(
    keyed: DataFrame, max_distance: int, cell_rows: int, max_tiles: int
) -> DataFrame:
    """Find keys that need multiple tiles, with `masks` for splitting those above `max_tiles`.

    The bits that vary within a key are assigned round-robin to `max_distance + 1` masks. By the
    pigeonhole principle, two matching fingerprints agree on every bit of at least one mask.
    """
    n_tiles = F.ceil(F.count("*") / cell_rows).cast("int").alias("n_tiles")
    varying = (
        F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint")).alias("varying")
    )
    bits = F.array(*[F.shiftleft(F.lit(1).cast("long"), i) for i in range(64)])
    varying_bits = F.filter(bits, lambda bit: bit.bitwiseAND(F.col("varying")) != 0)

    def build_mask(mask_index: Column) -> Column:
        mask_bits = F.filter(
            varying_bits, lambda _, i: i % (max_distance + 1) == mask_index
        )
        return F.aggregate(
            mask_bits, F.lit(0).cast("long"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    masks = F.transform(F.sequence(F.lit(0), F.lit(max_distance)), build_mask)
    needs_split = (F.col("n_tiles") > max_tiles) & (
        F.bit_count("varying") > max_distance
    )
    skewed_keys = (
        keyed.groupBy("key").agg(n_tiles, varying).filter(F.col("n_tiles") > 1)
    )
    return skewed_keys.select(
        "key", "n_tiles", F.when(needs_split, masks).alias("masks")
    )


def _link_cells(keyed: DataFrame, n_rows: float, max_distance: int) -> DataFrame:
    """Build spanning forests of each key's verified matches. `n_rows` estimates total cell rows."""
    # Hash a skewed key's fingerprints into tiles; each pair of tiles forms a cell.
    n_tiles = F.coalesce("n_tiles", F.lit(1))
    tile = F.pmod(F.xxhash64("fingerprint"), n_tiles)
    cell = F.xxhash64(
        "key", F.least(tile, "other_tile"), F.greatest(tile, "other_tile")
    )
    tile_pairs = keyed.withColumn(
        "other_tile", F.explode(F.sequence(F.lit(0), n_tiles - 1))
    )
    cells = tile_pairs.select(cell.alias("cell"), "fingerprint")

    # Most cells contain a single fingerprint, so batch many cells into each group.
    n_groups = max(
        math.ceil(n_rows / _GROUP_ROWS), 4 * shuffle_partitions(keyed.sparkSession)
    )

    def verify_candidates(group: pa.Table) -> pa.Table:
        return _build_spanning_forest(group, max_distance)

    groups = cells.withColumn("group", F.pmod("cell", F.lit(n_groups))).groupBy("group")
    return groups.applyInArrow(verify_candidates, "fingerprint long, root long")


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(*[words[shift:] for shift in range(min(shingle_words, len(words)))])
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), "little", signed=True
    )


def _find_representatives(rows: DataFrame, max_distance: int) -> DataFrame:
    """Map each fingerprint in a multi-row component to `leader`, its smallest `row_key`."""
    aggregations = [F.min("row_key").alias("first"), F.count("*").alias("n_rows")]
    fingerprints = materialize(rows.groupBy("fingerprint").agg(*aggregations))
    with_roots = fingerprints.join(
        link_fingerprints(fingerprints, max_distance), "fingerprint", "left"
    )
    with_roots = materialize(
        with_roots.withColumn("root", F.coalesce("root", "fingerprint"))
    )
    components = with_roots.groupBy("root").agg(
        F.min("first").alias("leader"), F.sum("n_rows").alias("n")
    )
    duplicate_components = materialize(components.filter(F.col("n") > 1).drop("n"))
    joined = join_lookup(
        with_roots, duplicate_components, ["root"], spread_by="fingerprint", how="inner"
    )
    return joined.select("fingerprint", "leader")


def _with_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    code = GolayCode()
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        row_indices, keys = code.fuzzy_keys(fingerprints)
        yield pa.record_batch({"key": keys, "fingerprint": fingerprints[row_indices]})


def _build_spanning_forest(group: pa.Table, max_distance: int) -> pa.Table:
    """Link fingerprints to their component's minimum using union-find over each cell's matches."""
    cells = group["cell"].to_numpy()
    order = np.argsort(cells)
    cells = cells[order]
    fingerprints = group["fingerprint"].to_numpy()[order]
    distinct, nodes = np.unique(fingerprints, return_inverse=True)
    parents = np.arange(len(distinct))
    cell_ends = np.searchsorted(cells, cells, side="right")
    rows, offset = np.arange(len(cells)), 1
    while len(rows := rows[rows + offset < cell_ends[rows]]):
        matches = rows[
            _hamming_distance(fingerprints[rows], fingerprints[rows + offset])
            <= max_distance
        ]
        _union_sets(parents, nodes[matches], nodes[matches + offset])
        offset += 1
    non_roots = np.flatnonzero(parents != np.arange(len(parents)))
    return pa.table(
        {
            "fingerprint": distinct[non_roots],
            "root": distinct[_find_roots(parents, non_roots)],
        }
    )


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64))


def _union_sets(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while len(left):
        left = _find_roots(parents, left)
        right = _find_roots(parents, right)
        is_disjoint = left != right
        left, right = (
            np.minimum(left, right)[is_disjoint],
            np.maximum(left, right)[is_disjoint],
        )
        np.minimum.at(parents, right, left)


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    while (parents[nodes] != nodes).any():
        parents[nodes] = parents[parents[nodes]]
        nodes = parents[nodes]
    return nodes
