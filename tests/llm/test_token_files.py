import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from landfall.llm import rans, token_files
from landfall.llm.corpus import get_tokenizer_path
from landfall.llm.queries import BYTE_TOKENIZER
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents, prose

SKEWED_TOKEN_IDS = np.minimum(np.random.default_rng(1).zipf(1.3, 300_000), 2_000)


@pytest.mark.parametrize(
    "ids",
    [[5], [0] * 1000, [2**32 - 1, 0] * 33, range(70_000), SKEWED_TOKEN_IDS],
    ids=lambda ids: len(ids),
)
def test_frame_round_trip_preserves_token_ids(ids):
    ids = np.array(ids, np.uint32)
    assert np.array_equal(rans.decode(rans.encode(ids)), ids)


def test_frame_size_is_close_to_entropy_bound():
    _, counts = np.unique(SKEWED_TOKEN_IDS, return_counts=True)
    entropy_bytes = -(counts * np.log2(counts / len(SKEWED_TOKEN_IDS))).sum() / 8
    assert len(rans.encode(SKEWED_TOKEN_IDS)) < 1.02 * entropy_bytes + 8 * len(counts)


def test_blocks_decode_independently_and_corruption_is_detected():
    # The frames below are corrupted on purpose.
    frame = bytearray(rans.encode(SKEWED_TOKEN_IDS[:10_000], block_ids=1024))
    frame[-40] ^= 1
    assert np.array_equal(
        rans.decode(bytes(frame), 3000, 5000), SKEWED_TOKEN_IDS[3000:5000]
    )
    with pytest.raises(ValueError, match="block 9"):
        rans.decode(bytes(frame))
    with pytest.raises(ValueError, match="length"):
        rans.decode(bytes(frame[:-4]))
    frame[40] ^= 1
    with pytest.raises(ValueError, match="table or checkpoints"):
        rans.decode(bytes(frame), 0, 1)


def test_edge_case_rows_round_trip_as_contiguous_stream_in_doc_id_order(
    spark, tmp_path, many_partitions
):
    rows = EDGE_CASE_ROWS + [(1000 - 7 * n, prose(n)) for n in range(80)]
    path = str(tmp_path / "tokens")
    tokenizer_path = get_tokenizer_path(BYTE_TOKENIZER)
    token_files.write_tokens(
        make_documents(spark, rows), path, tokenizer_path, end_id=0, frame_ids=900
    )
    token_rows = token_files.read_tokens(spark, path).orderBy("start").collect()

    reference_tokenizer = Tokenizer.from_file(tokenizer_path)
    encodings = reference_tokenizer.encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    expected = Counter(
        (doc_id, *encoding.ids, 0) for (doc_id, _), encoding in zip(rows, encodings)
    )
    assert (
        Counter((r.doc_id, *np.frombuffer(r.ids, "<u4").tolist()) for r in token_rows)
        == expected
    )
    sorted_doc_ids = sorted(doc_id for doc_id, _ in rows if doc_id is not None)
    assert [r.doc_id for r in token_rows] == [*sorted_doc_ids, None, None]
    assert [r.start for r in token_rows] == np.cumsum(
        [0, *(r.n_tokens for r in token_rows[:-1])]
    ).tolist()
    assert all(4 * r.n_tokens == len(r.ids) for r in token_rows)
    checksums = token_files.read_checksums(spark, path).orderBy("start").collect()
    assert checksums == [(*r[:3], zlib.crc32(r.ids)) for r in token_rows]
    assert len(list(Path(path).glob("frames/part-*"))) > 1

    with pytest.raises(FileExistsError):
        token_files.write_tokens(
            make_documents(spark, rows), path, tokenizer_path, end_id=0
        )


def test_rejects_directory_with_missing_frames(spark, tmp_path):
    complete_dir = tmp_path / "whole"
    partial_dir = tmp_path / "partial"
    docs = make_documents(spark, [(n, prose(n)) for n in range(4)])
    token_files.write_tokens(
        docs, str(complete_dir), get_tokenizer_path(BYTE_TOKENIZER), 0, frame_ids=10
    )
    partial_dir.mkdir()
    pq.write_table(pq.read_table(complete_dir / "parts"), partial_dir / "parts")
    pq.write_table(
        pq.read_table(complete_dir / "frames").slice(1), partial_dir / "frames"
    )
    with pytest.raises(ValueError, match="lacks"):
        token_files.read_tokens(spark, str(partial_dir))


def test_empty_input_round_trips(spark, tmp_path):
    path = str(tmp_path / "tokens")
    token_files.write_tokens(
        make_documents(spark, []), path, get_tokenizer_path(BYTE_TOKENIZER), end_id=0
    )
    assert token_files.read_tokens(spark, path).count() == 0
    assert token_files.read_checksums(spark, path).count() == 0
