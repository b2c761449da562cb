import hashlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from landfall.llm import queries, sentence_pieces
from landfall.llm.corpus import get_tokenizer_path
from tests.helpers import make_df, physical_plan
from tests.llm.corpora import EDGE_CASE_ROWS, collect_row_counts, make_documents, prose


@pytest.fixture(scope="module")
def path():
    return get_tokenizer_path(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def library(path):
    return SentencePieceProcessor(model_file=path)


@pytest.mark.parametrize(
    "ends", [{"add_eos": True}, {"add_bos": True, "add_eos": False}]
)
def test_token_ids_match_reference_for_edge_cases_across_blocks(
    spark, path, library, ends
):
    rows = EDGE_CASE_ROWS + [(100 + n, prose(n % 20)) for n in range(60)]
    encoded_df = sentence_pieces.encode(
        make_documents(spark, rows), path, block_bytes=3000, **ends
    )
    expected = Counter(
        (doc_id, tuple(library.encode(text or "", **ends))) for doc_id, text in rows
    )
    assert collect_row_counts(encoded_df, "doc_id", "ids") == expected


def test_encode_handles_blocks_without_chunks_and_empty_input(spark, path):
    encoded_df = sentence_pieces.encode(
        make_documents(spark, [(1, None), (2, "")]), path, add_eos=False
    )
    assert collect_row_counts(encoded_df, "doc_id", "ids") == {(1, ()): 1, (2, ()): 1}
    assert sentence_pieces.encode(make_documents(spark, []), path).count() == 0


def test_null_and_empty_arrays_decode_to_empty_strings(spark, path, library):
    ids_df = make_df(
        spark, [(None,), ([],), (library.encode(" a\nb"),)], "ids array<int>"
    )
    decoded_df = ids_df.select(
        sentence_pieces.decode(spark, F.col("ids"), path).alias("text")
    )
    assert collect_row_counts(decoded_df, "text") == {("",): 2, (" a\nb",): 1}


def test_round_trip_query_matches_reference_and_reuses_exchange(
    spark, sample_dir, library
):
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = Counter()
    for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist():
        ids = library.encode(row["text"] or "", add_eos=True)
        digests = digest(" ".join(map(str, ids))), digest(library.decode(ids))
        expected[row["doc_id"], len(ids), *digests] += 1
    result_df = queries.sentencepiece_round_trip(spark, sample_dir)
    assert Counter(map(tuple, result_df.collect())) == expected
    assert "ReusedExchange" in physical_plan(result_df)


def test_round_trip_digests_match_reference(spark):
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    path = get_tokenizer_path(queries.PIECE_MODEL)
    expected = []
    model = SentencePieceProcessor(model_file=path)
    for doc_id, text in EDGE_CASE_ROWS:
        ids = model.encode(text or "", add_eos=True)
        expected.append(
            (
                doc_id,
                len(ids),
                digest(" ".join(map(str, ids))),
                digest(model.decode(ids)),
            )
        )
    actual = sentence_pieces.round_trip_digests(
        make_documents(spark, EDGE_CASE_ROWS), path
    ).collect()
    assert sorted(map(tuple, actual), key=repr) == sorted(expected, key=repr)
    assert (
        sentence_pieces.round_trip_digests(make_documents(spark, []), path).count() == 0
    )
