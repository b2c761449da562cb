"""Golay code fuzzy keys: 64-bit values within Hamming distance 3 always share a key.

The binary Golay code is perfect: each 23-bit word is within distance 3 of exactly one of 4,096
codewords, its nearest codeword (`home`). A word's `nearby` codewords are those decoded from the
word and its 23 single-bit flips; there are either one or six. At distance 1, each word's nearby set
contains the other's nearest codeword. At distance 2, both sets contain the nearest codeword of an
intermediate word.

Each value is split into three segments. Up to three bit errors can be distributed in only two ways:

- One segment has no errors and the next, cyclically, has at most two. The key combines the first
  segment itself with a nearby codeword of the second.
- Each segment has exactly one error. The key combines one codeword per segment. The two values
  differ in the parity of every segment, so the first segment's parity determines which value
  enumerates nearby codewords for which segments; the other only needs its nearest codeword.

This yields about 33 keys per value, each carrying at least 33 bits of information about it.
"""

from itertools import combinations

import numpy as np

from landfall.llm.batches import expand_run_indices

MAX_DISTANCE = 3

# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101
_WORD_BITS, _CHECK_BITS, _INDEX_BITS = 23, 11, 12
# The bit offset and width of each segment.
_SEGMENTS = [(0, 22), (22, 21), (43, 21)]
_KIND_SHIFT = 40


class GolayCode:
    """Vectorized syndrome decoder that maps 23-bit words to 12-bit codeword indices."""

    def __init__(self):
        bit_masks = [1 << bit for bit in range(_WORD_BITS)]
        errors = np.array(
            [sum(masks) for n in range(4) for masks in combinations(bit_masks, n)]
        )
        self._errors = errors[np.argsort(_compute_syndromes(errors))]
        flips = np.array([0, *bit_masks])
        corrections = (
            flips
            ^ self._errors[np.arange(len(errors))[:, None] ^ _compute_syndromes(flips)]
        )
        distinct = [np.unique(row) for row in corrections]
        self._n_nearby = np.array([len(row) for row in distinct])
        self._nearby = np.array(
            [np.resize(row, self._n_nearby.max()) for row in distinct]
        )

    def home(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return (word indices, codeword indices) for the nearest codeword of each word."""
        return (
            np.arange(len(words)),
            (words ^ self._errors[_compute_syndromes(words)]) >> _CHECK_BITS,
        )

    def nearby(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return (word indices, codeword indices) for all nearby codewords of each word."""
        syndromes = _compute_syndromes(words)
        word_idx, nearby_idx = expand_run_indices(self._n_nearby[syndromes])
        return (
            word_idx,
            (words[word_idx] ^ self._nearby[syndromes[word_idx], nearby_idx])
            >> _CHECK_BITS,
        )

    def fuzzy_keys(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Generate the fuzzy keys of signed 64-bit values, returned as (value indices, keys)."""
        segments = [(values >> offset) & (2**width - 1) for offset, width in _SEGMENTS]
        value_indices, keys = [], []

        def add_keys(
            kind: int, rows: np.ndarray, key: np.ndarray, decodings: list[tuple]
        ) -> None:
            for decode, segment in decodings:
                word_idx, codeword_idx = decode(segment[rows])
                rows = rows[word_idx]
                key = key[word_idx] << _INDEX_BITS | codeword_idx
            value_indices.append(rows)
            keys.append(key | kind << _KIND_SHIFT)

        for i, segment in enumerate(segments):
            add_keys(
                i,
                np.arange(len(values)),
                segment,
                [(self.nearby, segments[(i + 1) % 3])],
            )

        parity0, parity1, parity2 = (
            np.bitwise_count(part).astype(np.int64) & 1 for part in segments
        )
        relative_parity = (parity0 ^ parity1) << 1 | (parity0 ^ parity2)
        decoders_by_parity = [
            (self.nearby, self.home, self.home),
            (self.home, self.nearby, self.nearby),
        ]
        for parity, decoders in enumerate(decoders_by_parity):
            rows = np.flatnonzero(parity0 == parity)
            add_keys(
                len(segments),
                rows,
                relative_parity[rows],
                list(zip(decoders, segments)),
            )
        return np.concatenate(value_indices), np.concatenate(keys)


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial over GF(2)."""
    for bit in reversed(range(_CHECK_BITS, _WORD_BITS)):
        words = words ^ ((words >> bit) & 1) * (
            _GENERATOR_POLYNOMIAL << (bit - _CHECK_BITS)
        )
    return words
