from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from landfall.llm.batches import rebatch_by_bytes
from landfall.llm.chunks import ChunkCache
from landfall.llm.corpus import get_tokenizer_path
from landfall.llm.queries import BYTE_TOKENIZER
from landfall.llm.tokenizer import DocumentEncoder
from tests.llm.corpora import EDGE_CASE_ROWS

FRAGMENTS = [*"asZ9.'_ \n\t\r\x1c\x85\xa0é€²東  　🙂", "'re", "  ", "<|endoftext|>"]


@cache
def encoders(name):
    tokenizer_json = Path(get_tokenizer_path(name)).read_text(encoding="utf-8")
    return DocumentEncoder(tokenizer_json, end_id=7), Tokenizer.from_str(tokenizer_json)


def assert_matches_reference_encoding(name, texts):
    encoder, reference_tokenizer = encoders(name)
    ids, offsets = encoder(pa.array(texts, pa.string()))
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids + [7]
        for text in texts
    ]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, "word_bpe_49k.json"])
def test_edge_case_texts_match_reference_encoding(name):
    assert_matches_reference_encoding(name, [text or "" for _, text in EDGE_CASE_ROWS])


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_pretokenization_preserves_token_ids(texts):
    assert_matches_reference_encoding(BYTE_TOKENIZER, texts)


@pytest.mark.parametrize(("max_bytes", "n_segmented"), [(10_000, 3), (0, 4)])
def test_chunk_is_segmented_once_while_cache_has_capacity(max_bytes, n_segmented):
    segmented_chunks = []

    def segment(chunks):
        segmented_chunks.extend(chunks)
        return [chunk.upper() for chunk in chunks]

    chunk_cache = ChunkCache(segment, max_bytes)
    assert chunk_cache.ids_of(pa.array([b"a", b"b"])).to_pylist() == [b"A", b"B"]
    assert chunk_cache.ids_of(pa.array([b"c", b"a"])).to_pylist() == [b"C", b"A"]
    assert len(segmented_chunks) == n_segmented


def test_rebatching_is_independent_of_input_batch_size():
    table = pa.table({"text": ["x" * (n * 37 % 400) for n in range(100)]})
    batch_sizes = [
        [len(b) for b in rebatch_by_bytes(table.to_batches(size), "text", 1000)]
        for size in (1, 7, 100)
    ]
    assert batch_sizes[0] == batch_sizes[1] == batch_sizes[2]
    assert sum(batch_sizes[0]) == 100 and len(batch_sizes[0]) > 15
