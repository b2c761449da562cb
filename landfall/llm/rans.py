"""Compress frames of token ids with a static range asymmetric numeral system (rANS; Duda, 2013).

All blocks in a frame share one frequency table. Within a block, ids are distributed round-robin
across `LANES` coders, whose output is interleaved into one stream of words (Giesen, 2014). A
block's checkpoint stores the initial decoder state of each lane, so blocks are independent. This
implementation processes them all in lockstep, with one vectorised operation per step.

Layout, little-endian:

    header       magic, number of ids (u64), symbols, precision, lanes, steps per block (u32 each)
    table        the id of each symbol, then its frequency out of 2 ** precision (u32 each)
    checkpoints  one state per block and lane (u64)
    directory    the word count of each block, then the CRC-32 of its ids (u32 each)
    checksum     the CRC-32 of everything above (u32)
    words        the encoded stream of each block (u32)

The last block is padded with the most frequent id.
"""

import math
import struct
import zlib

import numpy as np
import pyarrow as pa

from landfall.llm.batches import ID_TYPE, sizes_to_offsets

MAGIC = b"LFRANS01"
LANES = 32
BLOCK_IDS = 2**15

_HEADER_FORMAT = "<8sQIIII"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_WORD_BITS = 32
_STATE_BITS = 63
_STATE_LOWER_BOUND = 1 << (_STATE_BITS - _WORD_BITS)


def encode(ids: np.ndarray, block_ids: int = BLOCK_IDS) -> bytes:
    """Encode one or more unsigned 32-bit ids as a frame, with about `block_ids` ids per block."""
    steps = math.ceil(len(ids) / math.ceil(len(ids) / block_ids) / LANES)
    n_blocks = math.ceil(len(ids) / (steps * LANES))
    dict_encoded = pa.array(ids, pa.uint32()).dictionary_encode()
    alphabet = dict_encoded.dictionary.to_numpy().astype(ID_TYPE)
    symbols = dict_encoded.indices.to_numpy()
    counts = np.bincount(symbols)
    precision = max(16, len(alphabet).bit_length() + 4)
    frequencies = 1 + counts * (2**precision - len(alphabet)) // len(ids)
    frequencies[counts.argmax()] += 2**precision - frequencies.sum()

    padding = (0, n_blocks * steps * LANES - len(ids))
    blocks = np.pad(symbols, padding, constant_values=counts.argmax()).reshape(
        -1, steps, LANES
    )
    states, words, n_words = _encode_blocks(blocks, frequencies, precision)
    checksums = np.array([zlib.crc32(alphabet[block]) for block in blocks])
    sections = [
        alphabet,
        frequencies,
        states.astype("<u8").view("<u4"),
        n_words,
        checksums,
    ]
    metadata = struct.pack(
        _HEADER_FORMAT, MAGIC, len(ids), len(alphabet), precision, LANES, steps
    )
    metadata += b"".join(section.astype("<u4").tobytes() for section in sections)
    return metadata + struct.pack("<I", zlib.crc32(metadata)) + words.tobytes()


def decode(frame: bytes, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Decode the ids in `[start, stop)`, reading only their blocks. Raise ValueError if corrupt."""
    if len(frame) < _HEADER_BYTES or len(frame) % 4 or not frame.startswith(MAGIC):
        raise ValueError("damaged token frame: it has no header or is cut short")
    _, n_ids, n_symbols, precision, lanes, steps = struct.unpack_from(
        _HEADER_FORMAT, frame
    )
    block_ids = max(steps * lanes, 1)
    n_blocks = math.ceil(n_ids / block_ids)
    sizes = [n_symbols, n_symbols, 2 * n_blocks * lanes, n_blocks, n_blocks]
    metadata_end = _HEADER_BYTES + 4 * sum(sizes)
    if frame[metadata_end : metadata_end + 4] != struct.pack(
        "<I", zlib.crc32(frame[:metadata_end])
    ):
        raise ValueError(
            "damaged token frame: its table or checkpoints fail their checksum"
        )
    sections = np.split(
        np.frombuffer(frame, "<u4", offset=_HEADER_BYTES), np.cumsum([*sizes, 1])
    )
    alphabet, frequencies, checkpoints, n_words, checksums, _, words = sections
    if len(words) != n_words.sum():
        raise ValueError("damaged token frame: its length differs from its directory's")

    stop = n_ids if stop is None else min(stop, n_ids)
    block_indices = np.arange(start // block_ids, math.ceil(stop / block_ids))
    states = checkpoints.view("<i8").reshape(n_blocks, lanes)[block_indices]
    word_offsets = sizes_to_offsets(n_words)[block_indices]
    symbols, states = _decode_blocks(
        states, words, word_offsets, frequencies, precision, steps
    )
    blocks = alphabet[symbols]
    for block_index, block, final_states in zip(block_indices, blocks, states):
        if (
            zlib.crc32(block) != checksums[block_index]
            or (final_states != _STATE_LOWER_BOUND).any()
        ):
            raise ValueError(
                f"damaged token frame: block {block_index} fails its checksum"
            )
    return blocks.ravel()[start % block_ids :][: max(stop - start, 0)]


def _encode_blocks(
    blocks: np.ndarray, frequencies: np.ndarray, precision: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the final encoder states, the words in decoding order, and each block's word count."""
    cum_frequencies = sizes_to_offsets(frequencies).astype(np.uint64)
    frequencies = frequencies.astype(np.uint64)
    states = np.full((len(blocks), LANES), _STATE_LOWER_BOUND, np.uint64)
    words = np.empty(blocks.shape, "<u4")
    is_written = np.empty(blocks.shape, bool)
    for step in reversed(range(blocks.shape[1])):
        symbols = blocks[:, step].astype(np.intp)
        frequency = frequencies[symbols]
        needs_renorm = (states >> (_STATE_BITS - precision)) >= frequency
        words[:, step], is_written[:, step] = states, needs_renorm
        quotient, remainder = np.divmod(
            np.where(needs_renorm, states >> _WORD_BITS, states), frequency
        )
        states = (quotient << precision) + remainder + cum_frequencies[symbols]
    return states, words[is_written], is_written.sum(axis=(1, 2))


def _decode_blocks(
    states: np.ndarray,
    words: np.ndarray,
    word_offsets: np.ndarray,
    frequencies: np.ndarray,
    precision: int,
    steps: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the symbols and the final states, which should equal the encoder's initial states."""
    frequencies, cum_frequencies = frequencies.astype(np.int64), sizes_to_offsets(
        frequencies
    )
    slot_to_symbol = np.repeat(np.arange(len(frequencies)), frequencies)
    # Prepend a padding word so that the number of words read is the index of the last one read.
    words = np.concatenate([[0], words], dtype=np.int64)
    n_read = word_offsets[:, None]
    blocks = np.empty((len(states), steps, states.shape[1]), np.int32)
    for step in range(steps):
        slots = states & (2**precision - 1)
        blocks[:, step] = symbols = slot_to_symbol[slots]
        states = (
            frequencies[symbols] * (states >> precision)
            + slots
            - cum_frequencies[symbols]
        )
        needs_renorm = states < _STATE_LOWER_BOUND
        n_read = n_read[:, -1:] + np.cumsum(needs_renorm, axis=1)
        states = np.where(
            needs_renorm, states << _WORD_BITS | words.take(n_read, mode="clip"), states
        )
    return blocks, states
