from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

from landfall.llm import packing
from landfall.llm.corpus import get_tokenizer_path
from landfall.llm.queries import BYTE_TOKENIZER
from tests.helpers import make_df
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents, prose


def reference_bin_packing(lengths, capacity):
    unpacked, bins = sorted(lengths, reverse=True), []
    while unpacked:
        current_bin = []
        for length in list(unpacked):
            if sum(current_bin) + length <= capacity:
                current_bin.append(length)
                unpacked.remove(length)
        available_space = capacity - sum(current_bin[:-1])
        pairs = [
            pair
            for pair in combinations(unpacked, 2)
            if current_bin[-1] < sum(pair) <= available_space
        ]
        if len(current_bin) > 1 and pairs:
            best_pair = max(pairs, key=lambda pair: (sum(pair), pair))
            remaining = Counter([*unpacked, current_bin.pop()]) - Counter(best_pair)
            unpacked, current_bin = sorted(remaining.elements(), reverse=True), [
                *current_bin,
                *best_pair,
            ]
        bins.append(Counter(current_bin))
    return bins


def expand_packing_plan(lengths, capacity):
    plan = packing.best_two_fit(np.bincount(lengths, minlength=capacity + 1))
    return [pattern for pattern, repeats in plan for _ in range(repeats)]


def test_replacing_smallest_piece_with_pair_saves_a_bin():
    assert expand_packing_plan([4, 4, 3, 3, 3, 3], 10) == [{4: 1, 3: 2}] * 2


def test_packing_plan_matches_bin_by_bin_reference():
    for seed in range(200):
        rng = Random(seed)
        capacity = rng.randint(1, 40)
        candidate_lengths = [
            rng.randint(1, capacity) for _ in range(rng.randint(1, 12))
        ]
        lengths = rng.choices(candidate_lengths, k=60)
        assert expand_packing_plan(lengths, capacity) == reference_bin_packing(
            lengths, capacity
        )


def test_edge_case_tokens_are_packed_exactly_once_without_gaps(spark, many_partitions):
    rows = EDGE_CASE_ROWS + [(100 + n, prose(n, n)) for n in range(120)]
    capacity = 64
    tokenizer_path = get_tokenizer_path(BYTE_TOKENIZER)
    pieces = packing.split_into_pieces(
        make_documents(spark, rows), tokenizer_path, capacity, end_id=2
    )
    packed = packing.pack(pieces, capacity)
    assembled = packing.assemble_sequences(packed).collect()
    sequences = {r.sequence_id: np.frombuffer(r.ids, "<u4") for r in assembled}

    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = Counter()
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for piece, end in enumerate(reversed(range(len(token_ids), 0, -capacity))):
            start = max(end - capacity, 0)
            expected[doc_id, piece, start, *token_ids[start:end]] += 1
    actual = [
        (
            r.doc_id,
            r.piece,
            r.start,
            *sequences[r.sequence_id][r.offset :][: r.length].tolist(),
        )
        for r in packed.collect()
    ]
    assert Counter(actual) == expected
    n_tokens = sum(len(piece) - 3 for piece in actual)
    assert sum(map(len, sequences.values())) == n_tokens
    assert max(map(len, sequences.values())) == capacity
    assert sorted(sequences) == list(range(len(sequences)))
    assert len(sequences) <= n_tokens / capacity + 8


def test_pack_preserves_extra_columns_and_overwrites_existing_offsets(spark):
    ddl = "doc_id long, piece int, length long, place string, offset string"
    packed = packing.pack(
        make_df(spark, [(1, 0, 3, "a", "x"), (2, 0, 5, "b", "y")], ddl), 8
    )
    assert sorted(map(tuple, packed.collect())) == [
        (1, 0, 3, "a", 5, 0),
        (2, 0, 5, "b", 0, 0),
    ]


def test_pack_rejects_invalid_lengths(spark):
    pieces = make_df(
        spark, [(1, 0, 9), (2, 0, None)], "doc_id long, piece int, length long"
    )
    with pytest.raises(ValueError, match="2 pieces"):
        packing.pack(pieces, 8)


def test_empty_input_produces_no_pieces(spark):
    pieces = packing.split_into_pieces(
        make_documents(spark, []), get_tokenizer_path(BYTE_TOKENIZER), 8, end_id=2
    )
    assert packing.pack(pieces, 8).count() == 0
