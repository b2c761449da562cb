"""Split texts into chunks that no token spans, so each distinct chunk is tokenized only once.

Token ids are packed as little-endian uint32, with one binary value per chunk or text.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from landfall.llm.batches import to_binary_array, buffers

_ENTRY_BYTES = 140


class ChunkedTexts(NamedTuple):
    """Dictionary-encoded texts: `codes[bounds[n]:bounds[n + 1]]` indexes `distinct` for text `n`."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def split_into_chunks(
    content: np.ndarray, text_offsets: np.ndarray, is_chunk_start: np.ndarray
) -> ChunkedTexts:
    """Split texts before each flagged byte. Chunk codes follow the order of first appearance."""
    is_boundary = np.append(is_chunk_start, True)
    is_boundary[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    encoded = to_binary_array(content, chunk_offsets).dictionary_encode()
    first_chunk_indices = np.searchsorted(chunk_offsets, text_offsets)
    return ChunkedTexts(
        encoded.dictionary, encoded.indices.to_numpy(), first_chunk_indices
    )


def concat_chunk_ids(
    chunk_ids: pa.Array, codes: np.ndarray, code_offsets: np.ndarray
) -> pa.Array:
    """Build each text's token ids by concatenating the token ids of its chunks."""
    data, chunk_offsets = buffers(chunk_ids.take(codes))
    return to_binary_array(data, chunk_offsets[code_offsets])


class ChunkCache:
    """Cache of token ids by chunk. Above `max_bytes`, evicts the newest (likely rarest) half."""

    def __init__(
        self,
        tokenize: Callable[[list[bytes]], list[bytes]],
        max_bytes: int = 48 * 2**20,
    ):
        self._segment = tokenize
        self._max_bytes = max_bytes
        self._known: dict[bytes, bytes] = {}
        self._bytes = 0

    def ids_of(self, distinct_chunks: pa.Array) -> pa.Array:
        """Return the token ids of each distinct chunk, tokenizing only the cache misses."""
        chunks = distinct_chunks.to_numpy(zero_copy_only=False).tolist()
        cache = self._known
        if misses := [chunk for chunk in chunks if chunk not in cache]:
            ids = self._segment(misses)
            cache.update(zip(misses, ids))
            self._bytes += (
                sum(map(len, misses)) + sum(map(len, ids)) + _ENTRY_BYTES * len(misses)
            )
        chunk_ids = pa.array(list(map(cache.get, chunks)), pa.large_binary())
        if self._bytes > self._max_bytes:
            while self._bytes > self._max_bytes // 2:
                self._bytes -= sum(map(len, cache.popitem())) + _ENTRY_BYTES
        return chunk_ids
