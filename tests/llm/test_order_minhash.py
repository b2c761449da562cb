import re
import struct
from collections import Counter

import xxhash
from pyspark.sql import functions as F

from landfall.llm import order_minhash
from tests.helpers import make_df, physical_plan
from tests.llm.corpora import EDGE_CASE_ROWS, collect_row_counts, make_documents, prose


def chained(*parts):
    seed = 42
    for part in parts:
        part_bytes = struct.pack("<Q", part) if isinstance(part, int) else part
        seed = xxhash.xxh64_intdigest(part_bytes, seed)
    return seed


def reference_order_minhash(text, k, tuple_size, n_tuples):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode())
    tokens = [0] * (k - 1) + list(map(chained, words)) + [0] * (k - 1)
    kmer_counts, ranks = Counter(), []
    for start in range(len(tokens) - k + 1):
        kmer = chained(*tokens[start : start + k]) >> 30 << 30
        ranks.append(chained(kmer, struct.pack("<i", kmer_counts[kmer])) >> 30 << 30)
        kmer_counts[kmer] += 1
    hashes = []
    for permutation in range(n_tuples):
        origin = permutation * 2**64 // n_tuples + 2**63
        ranked_positions = sorted(
            range(len(ranks)), key=lambda i: (ranks[i] - origin) % 2**64
        )
        selected_positions = sorted((ranked_positions * tuple_size)[:tuple_size])
        hashes.append(chained(*[ranks[i] for i in selected_positions]) >> 32)
    return tuple(hashes)


def compute_similarities(spark, pairs, **options):
    texts = make_df(spark, pairs, "a string, b string")
    signatures = [order_minhash.signature(F.col(name), **options) for name in "ab"]
    return [
        row[0]
        for row in texts.select(
            order_minhash.signature_similarity(*signatures)
        ).collect()
    ]


def test_edge_case_signatures_match_reference(spark):
    rows = [*EDGE_CASE_ROWS, (20, "la la la di " * 50)]
    signatures = order_minhash.add_signatures(
        make_documents(spark, rows), k=3, tuple_size=3, n_tuples=12
    )
    expected = Counter(
        (doc_id, reference_order_minhash(text, 3, 3, 12)) for doc_id, text in rows
    )
    assert collect_row_counts(signatures, "doc_id", "signature") == expected


def test_similarity_decreases_with_edit_distance(spark):
    words = prose(1, 1000).split()
    replacements = prose(2, 1000).split()
    pairs = [
        (" ".join(words), " ".join(replacements[:n] + words[n:]))
        for n in (0, 20, 200, 500, 1000)
    ]
    scores = compute_similarities(spark, pairs)
    assert scores[0] == 1 > scores[1] > scores[2] > scores[3] > scores[4] == 0


def test_similarity_is_sensitive_to_token_order_and_frequency(spark):
    letters = "".join(map(chr, range(0x400, 0x600)))
    pairs = [(letters, letters[::-1]), ("ab" * 10, "ab" * 200), (None, "")]
    reordered, repeated, blank = compute_similarities(
        spark, pairs, k=1, separator=order_minhash.CHARACTER_SEPARATOR
    )
    assert (reordered, blank) == (0, 1) and repeated < 0.1


def test_signature_plan_has_no_python_udf_or_shuffle(spark, sample_dir):
    signatures = order_minhash.add_signatures(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
    )
    assert not re.search("Python|Arrow|Exchange", physical_plan(signatures))
    hex_signature = signatures.select(order_minhash.to_hex(F.col("signature"))).first()[
        0
    ]
    assert re.fullmatch("[0-9a-f]{512}", hex_signature)


def test_empty_input(spark):
    assert order_minhash.add_signatures(make_documents(spark, [])).collect() == []
