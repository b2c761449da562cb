"""Cuckoo filters (Fan et al., 2014): compact approximate sets of 64-bit hashes, with deletion.

A filter has no false negatives and a false positive rate of about 1 in 10,000.
"""

from collections.abc import Mapping
from random import Random
from typing import Self

import numpy as np

from landfall.llm.batches import sizes_to_offsets

_SLOTS_PER_BUCKET = 4
_TAG_DTYPE = np.dtype("<u2")
_MAX_EVICTIONS = 500
_INITIAL_LOAD_FACTOR = 0.7


class CuckooFilter:
    """A cuckoo filter with 2^n buckets of four 16-bit tags (fingerprints). 0 marks an empty slot."""

    def __init__(self, serialized: bytes):
        self._buckets = (
            np.frombuffer(serialized, _TAG_DTYPE).reshape(-1, _SLOTS_PER_BUCKET).copy()
        )

    @classmethod
    def with_room(cls, capacity: int) -> Self:
        """Create an empty filter sized for `capacity` hashes, plus headroom."""
        n_buckets = (
            1 << int(capacity / (_SLOTS_PER_BUCKET * _INITIAL_LOAD_FACTOR)).bit_length()
        )
        return cls(bytes(n_buckets * _SLOTS_PER_BUCKET * _TAG_DTYPE.itemsize))

    @classmethod
    def holding(cls, hashes: np.ndarray) -> Self:
        """Build a filter from `hashes`, retrying with a larger capacity if insertion fails."""
        for growth_factor in (1, 2, 4, 8):
            cuckoo_filter = cls.with_room(growth_factor * len(hashes))
            if cuckoo_filter.insert(hashes):
                return cuckoo_filter
        raise ValueError("too many of these hashes are equal for a filter of any size")

    def to_bytes(self) -> bytes:
        """Serialize the filter to the format accepted by the constructor."""
        return self._buckets.tobytes()

    def insert(self, hashes: np.ndarray) -> bool:
        """Insert hashes. Return False if the filter overflowed, lost an entry and needs a rebuild."""
        rng = Random(0)
        return all(self._place(*entry, rng) for entry in self._entries(hashes))

    def delete(self, hashes: np.ndarray) -> None:
        """Remove hashes, each of which must have been inserted."""
        for tag, primary_bucket, alt_bucket in self._entries(hashes):
            if not (
                self._replace(primary_bucket, tag, 0)
                or self._replace(alt_bucket, tag, 0)
            ):
                raise KeyError("only a hash that was inserted can be deleted")

    def _entries(self, hashes: np.ndarray) -> list[list[int]]:
        return np.stack(
            _compute_tags_and_buckets(hashes, len(self._buckets)), axis=1
        ).tolist()

    def _place(self, tag: int, primary_bucket: int, bucket: int, rng: Random) -> bool:
        if self._replace(primary_bucket, 0, tag):
            return True
        for _ in range(_MAX_EVICTIONS):
            if self._replace(bucket, 0, tag):
                return True
            slot = rng.randrange(_SLOTS_PER_BUCKET)
            tag, self._buckets[bucket, slot] = int(self._buckets[bucket, slot]), tag
            bucket = _alternate_bucket(bucket, tag, len(self._buckets))
        return False

    def _replace(self, bucket: int, old_tag: int, new_tag: int) -> bool:
        tags = self._buckets[bucket].tolist()
        if old_tag in tags:
            self._buckets[bucket, tags.index(old_tag)] = new_tag
        return old_tag in tags


class ShardedFilters:
    """Vectorized lookups across per-shard filters. A shard with no filter matches every hash."""

    def __init__(self, filters_by_shard: Mapping[int, bytes], n_shards: int):
        empty_bucket = bytes(_SLOTS_PER_BUCKET * _TAG_DTYPE.itemsize)
        filters = [
            filters_by_shard.get(shard, empty_bucket) for shard in range(n_shards)
        ]
        self._buckets = np.frombuffer(b"".join(filters), _TAG_DTYPE).reshape(
            -1, _SLOTS_PER_BUCKET
        )
        self._sizes = np.array([len(tags) // len(empty_bucket) for tags in filters])
        self._starts = sizes_to_offsets(self._sizes)
        self._is_absent = ~np.isin(np.arange(n_shards), list(filters_by_shard))

    def may_hold(self, shards: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the hashes that may be present in their shards."""
        tags, *candidates = _compute_tags_and_buckets(hashes, self._sizes[shards])
        slots = np.hstack(
            [self._buckets[self._starts[shards] + bucket] for bucket in candidates]
        )
        return self._is_absent[shards] | (slots == tags[:, None]).any(axis=1)


def _compute_tags_and_buckets(
    hashes: np.ndarray, n_buckets: int | np.ndarray
) -> tuple[np.ndarray, ...]:
    tags = np.maximum((hashes >> 48) & 0xFFFF, 1)
    primary_buckets = hashes & (n_buckets - 1)
    return tags, primary_buckets, _alternate_bucket(primary_buckets, tags, n_buckets)


def _alternate_bucket(bucket, tag, n_buckets):
    """Return a tag's other bucket. The original hash is not needed, so evicted tags can relocate."""
    return (bucket ^ (tag * 0x4F1BBCDCBFA5 >> 16)) & (n_buckets - 1)
