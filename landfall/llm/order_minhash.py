"""Order MinHash (Marçais et al., 2019): locality-sensitive hashing for edit distance.

Standard MinHash treats a text as a set of k-mers. Here each k-mer is paired with its occurrence
number, so repeats count. Each of several hash permutations selects its few smallest k-mers, which
are sorted by text position and hashed as a tuple. Two texts match on a tuple only if they share
those k-mers in the same order.

The permutations are rotations of a single hash ring, so a text is hashed and sorted once rather
than once per permutation. Only built-in row-level expressions are used: no shuffle or Python UDF.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm.corpus import WHITESPACE, let, text_or_empty

WORD_SEPARATOR = f"{WHITESPACE}+"
CHARACTER_SEPARATOR = ""

# Each k-mer is packed into a long (hash in the high bits, position in the low) to sort numerically.
_POSITION_BITS = 30
_POSITION_MASK = 2**_POSITION_BITS - 1


def signature(
    text: Column,
    k: int = 5,
    tuple_size: int = 2,
    n_tuples: int = 64,
    separator: str = WORD_SEPARATOR,
) -> Column:
    """Compute a signature: an array of `n_tuples` unsigned 32-bit hashes of `tuple_size` k-mers.

    Text is split into tokens on `separator`, and a k-mer is `k` consecutive tokens. Both ends are
    padded, so texts with fewer than `k` tokens still produce k-mers. All texts that are null or
    have no tokens share the same signature.
    """
    tokens = F.array_remove(F.split(F.coalesce(text, F.lit("")), separator), "")
    padding = F.array_repeat(F.lit(0).cast("long"), k - 1)
    padded = F.concat(
        padding, F.transform(tokens, lambda token: F.xxhash64(token)), padding
    )
    kmers = F.sort_array(let(padded, lambda hashes: _build_kmers(hashes, k)))
    hash_ring = F.sort_array(let(kmers, _number_occurrences))
    return let(hash_ring, lambda ring: _hash_tuples(ring, tuple_size, n_tuples))


def signature_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching tuples: 1 for identical texts, 0 for unrelated ones."""
    matches = F.filter(
        F.zip_with(left, right, lambda a, b: a == b), lambda is_match: is_match
    )
    return F.size(matches) / F.size(left)


def to_hex(hashes: Column) -> Column:
    """Encode a signature as a lowercase hex string with eight digits per tuple."""
    return F.lower(
        F.array_join(F.transform(hashes, lambda x: F.lpad(F.hex(x), 8, "0")), "")
    )


def add_signatures(docs: DataFrame, **options: int | str) -> DataFrame:
    """Add a `signature` column, preserving all rows, including those with duplicate or null ids."""
    return docs.withColumn("signature", signature(text_or_empty(), **options))


def _pack_hash_and_position(hash_value: Column, position: Column) -> Column:
    return _extract_hash(hash_value).bitwiseOR(position.cast("long"))


def _extract_hash(kmer: Column) -> Column:
    return kmer.bitwiseAND(~_POSITION_MASK)


def _extract_position(kmer: Column) -> Column:
    return kmer.bitwiseAND(_POSITION_MASK)


def _build_kmers(tokens: Column, k: int) -> Column:
    def build_kmer(start: Column) -> Column:
        return _pack_hash_and_position(
            F.xxhash64(*[F.get(tokens, start + i) for i in range(k)]), start
        )

    return F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(tokens) - k, F.lit(0))), build_kmer
    )


def _number_occurrences(kmers: Column) -> Column:
    """Rehash each k-mer in a sorted array together with its zero-based occurrence number."""

    def rehash_kmer(kmer: Column, index: Column) -> Column:
        is_repeat = F.get(kmers, index - 1) >= _extract_hash(kmer)
        occurrence = F.when(
            is_repeat, index - _count_below(kmers, _extract_hash(kmer))
        ).otherwise(0)
        return _pack_hash_and_position(
            F.xxhash64(_extract_hash(kmer), occurrence), _extract_position(kmer)
        )

    return F.transform(kmers, rehash_kmer)


def _hash_tuples(ring: Column, tuple_size: int, n_tuples: int) -> Column:
    def hash_tuple(start: Column) -> Column:
        min_kmers = [ring[(start + i) % F.size(ring)] for i in range(tuple_size)]
        entries = [
            F.struct(_extract_position(x).alias("at"), _extract_hash(x).alias("kmer"))
            for x in min_kmers
        ]
        return F.shiftrightunsigned(
            F.xxhash64(F.sort_array(F.array(*entries))["kmer"]), 32
        )

    origins = F.array(
        *[F.lit(i * 2**64 // n_tuples - 2**63).cast("long") for i in range(n_tuples)]
    )
    return F.transform(
        F.transform(origins, lambda origin: _count_below(ring, origin)), hash_tuple
    )


def _count_below(sorted_values: Column, limit: Column) -> Column:
    """Count the elements of a sorted array that are less than `limit`, using binary search."""

    def advance(count: Column, bit: Column) -> Column:
        candidate = count + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(F.get(sorted_values, candidate - 1) < limit, candidate).otherwise(
            count
        )

    highest_bit = F.log2(F.size(sorted_values) + 0.5).cast("int")
    return F.aggregate(F.sequence(highest_bit, F.lit(0), F.lit(-1)), F.lit(0), advance)
