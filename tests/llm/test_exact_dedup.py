import hashlib
import re
from collections import Counter, defaultdict

from landfall.llm import exact_dedup, queries
from tests.helpers import assert_same_table
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    make_documents,
    prose,
    select_from_documents,
)


def reference_exact_dedup(rows):
    ids_by_text = defaultdict(list)
    results = Counter()
    for doc_id, text in rows:
        ids_by_text[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    for text, doc_ids in ids_by_text.items():
        doc_ids.sort(key=lambda doc_id: (doc_id is None, doc_id or 0))
        digest = hashlib.sha256(text.encode()).hexdigest()
        results.update(
            (doc_id, doc_ids[0], len(doc_ids), i == 0, digest)
            for i, doc_id in enumerate(doc_ids)
        )
    return results


def collect_dedup_results(docs, **options):
    results = exact_dedup.find_exact_duplicates(docs, **options)
    return collect_row_counts(
        results, "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def test_find_first_occurrences_handles_hash_collisions():
    contents = [b"a", b"b", b"a", b"", b"ab", b"b", b""]
    assert exact_dedup.find_first_occurrences(contents, [14] * 7).tolist() == [
        0,
        1,
        0,
        3,
        4,
        1,
        3,
    ]


def test_edge_cases_match_reference(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (20, "Two\nwords "),
        (21, "Two words"),
        (22, "two words"),
        (23, "\xa0"),
    ]
    assert collect_dedup_results(make_documents(spark, rows)) == reference_exact_dedup(
        rows
    )


def test_oversized_buckets_and_large_duplicate_groups_are_split(spark, monkeypatch):
    original_probe = exact_dedup._probe
    max_bucket_sizes = []

    def probe_spy(records, **options):
        sizes = records.groupBy("bucket").agg({"size": "sum", "*": "count"}).collect()
        max_bucket_sizes.append(
            max([r["sum(size)"] for r in sizes if r["count(1)"] > 8], default=0)
        )
        return original_probe(records, **options)

    monkeypatch.setattr(exact_dedup, "_probe", probe_spy)
    rows = [
        (n, "same  text" if n % 3 == 0 else f"text {n % 200}")
        for n in range(1500, 0, -1)
    ]
    assert collect_dedup_results(
        make_documents(spark, rows), bucket_bytes=6000
    ) == reference_exact_dedup(rows)
    assert len(max_bucket_sizes) > 3 and max(max_bucket_sizes) <= 6000


def test_drop_duplicates_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (5, "a  b"),
        (5, "a  b"),
        (7, "a b"),
        (None, "a\tb"),
        (None, "c"),
        (5, prose(1)),
    ]
    docs = make_documents(spark, rows)
    deduplicated = exact_dedup.drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected = [(5, "a  b", "mine"), (None, "c", "mine"), (5, prose(1), "mine")]
    assert collect_row_counts(deduplicated, "doc_id", "text", "row_key") == Counter(
        expected
    )


def test_empty_input(spark):
    assert exact_dedup.drop_exact_duplicates(make_documents(spark, [])).count() == 0


def test_query_matches_reference_sql(spark, sample_dir):
    expected = select_from_documents(sample_dir, queries.EXACT_DUPLICATES_SQL)
    assert_same_table(queries.exact_duplicates(spark, sample_dir), expected)
