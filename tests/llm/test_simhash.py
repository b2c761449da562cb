import re
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest
import xxhash

from landfall.llm import simhash
from landfall.llm.golay import GolayCode
from tests.helpers import make_df
from tests.llm.corpora import EDGE_CASE_ROWS, collect_row_counts, make_documents, prose


def signed(value):
    return (value + 2**63) % 2**64 - 2**63


def reference_simhash(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = (
        [words[n : n + 3] for n in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    bit_counts = [
        sum(shingle_hash >> bit & 1 for shingle_hash in hashes) for bit in range(64)
    ]
    return signed(
        sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))
    )


def brute_force_groups(fingerprints, max_distance):
    groups = {value: {value} for value in fingerprints}
    for a, b in combinations(list(groups), 2):
        if ((a ^ b) % 2**64).bit_count() <= max_distance and groups[a] is not groups[b]:
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return groups


def test_fingerprints_within_hamming_distance_three_share_a_key():
    code, rng = GolayCode(), Random(0)
    flip_masks = [
        sum(1 << bit for bit in bits)
        for n in range(4)
        for bits in combinations(range(64), n)
    ]
    flip_masks = np.array(list(map(signed, flip_masks)))
    for value in [0, -1, *(signed(rng.getrandbits(64)) for _ in range(10))]:
        row_indices, keys = code.fuzzy_keys(value ^ flip_masks)
        assert len(
            np.unique(row_indices[np.isin(keys, keys[row_indices == 0])])
        ) == len(flip_masks)


def test_random_fingerprints_have_few_key_collisions():
    _, keys = GolayCode().fuzzy_keys(
        np.random.default_rng(0).integers(-(2**63), 2**63 - 1, 20_000)
    )
    assert len(keys) < 34 * 20_000
    assert len(keys) - len(np.unique(keys)) < 20


@pytest.mark.parametrize(("max_distance", "cell_rows"), [(3, 8), (2, 512)])
def test_components_match_brute_force_for_dense_clusters_and_chains(
    spark, max_distance, cell_rows
):
    rng, fingerprints = Random(1), set()
    for cluster_size in (300, 20, 5, 2, 2, 1):
        centre = rng.getrandbits(64)
        for _ in range(cluster_size):
            flipped_bits = rng.sample(range(64), rng.randint(1, 4))
            fingerprints.add(centre ^ sum(1 << bit for bit in flipped_bits))
    fingerprints |= {centre ^ (2 ** (3 * step) - 1) for step in range(22)}
    fingerprints = set(map(signed, fingerprints))

    fingerprints_df = make_df(
        spark, [(value,) for value in fingerprints], "fingerprint long"
    )
    roots_df = simhash.link_fingerprints(fingerprints_df, max_distance, cell_rows)
    groups = brute_force_groups(fingerprints, max_distance)
    expected = [
        (value, min(group)) for value, group in groups.items() if value != min(group)
    ]
    assert collect_row_counts(roots_df, "fingerprint", "root") == Counter(expected)


def test_near_duplicates_match_reference_for_edge_cases_and_edited_copies(spark):
    edited_rows = [
        (50 + n, prose(50, 2000).upper().lower() + " more" * n) for n in range(3)
    ]
    rows = [*EDGE_CASE_ROWS, *edited_rows, (60, "TWO words"), (61, "É"), (62, "é")]
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    groups = brute_force_groups({value for _, value in doc_fingerprints}, 3)

    def get_component_id(value):
        doc_ids = [
            doc_id
            for doc_id, other in doc_fingerprints
            if other in groups[value] and doc_id is not None
        ]
        return min(doc_ids, default=None)

    result_df = simhash.find_near_duplicates(make_documents(spark, rows))
    expected = Counter(
        (doc_id, value, get_component_id(value)) for doc_id, value in doc_fingerprints
    )
    assert (
        collect_row_counts(result_df, "doc_id", "fingerprint", "component_id")
        == expected
    )
    assert get_component_id(reference_simhash(edited_rows[1][1])) == 50


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [(4, "a b"), (4, "a b"), (6, "A  b"), (None, "a b"), (8, None), (9, "")]
    docs = make_documents(spark, rows)
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_row_counts(deduplicated_df, "doc_id", "text", "leads") == {
        (4, "a b", "mine"): 1,
        (8, None, "mine"): 1,
    }


def test_deduplication_handles_empty_input(spark):
    assert simhash.drop_near_duplicates(make_documents(spark, [])).count() == 0


def test_rejects_unsupported_max_distance(spark):
    with pytest.raises(ValueError, match="within 3 bits"):
        simhash.link_fingerprints(
            make_df(spark, [], "fingerprint long"), max_distance=4
        )


@pytest.mark.parametrize("max_distance", [1, 3])
def test_splitting_skewed_keys_preserves_components(spark, max_distance):
    rng = np.random.default_rng(7)
    # All fingerprints share their low 43 bits, so some keys collide. The varying bits include the sign bit.
    base_fingerprints = rng.integers(-(2**20), 2**20, 120) << 43
    flip_masks = np.bitwise_or.reduce(
        1 << rng.integers(43, 64, (max_distance, len(base_fingerprints)))
    )
    fingerprints = np.unique([base_fingerprints, base_fingerprints ^ flip_masks])
    is_linked = (
        np.bitwise_count((fingerprints[:, None] ^ fingerprints).view(np.uint64))
        <= max_distance
    )
    roots = fingerprints
    for _ in fingerprints:
        roots = np.where(is_linked, roots, roots.max()).min(axis=1)

    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints.tolist()], "fingerprint long"
    )
    result_df = simhash.link_fingerprints(
        fingerprints_df.coalesce(1), max_distance, cell_rows=8, max_tiles=2
    )
    expected = {
        value: root for value, root in zip(fingerprints, roots) if value != root
    }
    assert dict(result_df.collect()) == expected
    assert len(set(roots)) > 50
