from collections import Counter, defaultdict

import numpy as np
import pytest

from landfall.llm import queries
from landfall.llm.cuckoo import CuckooFilter, ShardedFilters
from landfall.llm.line_dedup import LineIndex, remove_repeated_lines
from tests.helpers import assert_same_table, make_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    make_documents,
    select_from_documents,
)

RESULT_COLUMNS = ("doc_id", "text", "n_lines", "n_dropped")


def reference_line_dedup(rows, indexed_rows, min_docs):
    def normalize(line):
        return line.encode().strip().lower()

    ids_by_line, results = defaultdict(set), Counter()
    for doc_id, text in indexed_rows:
        for line in filter(normalize, (text or "").split("\n")):
            ids_by_line[normalize(line)].add(doc_id)
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line for line in lines if len(ids_by_line[normalize(line)]) < min_docs
        ]
        results[
            doc_id,
            "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        ] += 1
    return results


def count_tags(index):
    return sum(
        np.count_nonzero(np.frombuffer(r.tags, "<u2")) for r in index.filters.collect()
    )


def test_cuckoo_filter_membership_false_positives_and_deletion():
    hashes = np.random.default_rng(0).integers(-(2**63), 2**63 - 1, 105_000)
    cuckoo_filter = CuckooFilter.holding(hashes[:5000])
    cuckoo_filter.delete(hashes[:2000])
    hits = ShardedFilters({1: cuckoo_filter.to_bytes()}, 2).may_hold(
        np.ones(len(hashes), int), hashes
    )
    assert hits[2000:5000].all()
    assert hits.sum() < 3030
    with pytest.raises(KeyError):
        cuckoo_filter.delete(hashes[-1:])
    assert not CuckooFilter.with_room(10).insert(hashes[:100])


def test_edge_cases_match_reference(spark):
    overlapping_texts = ["Menu", "  MENU\t\r", "menu\nmenu\n\nÉ\nonce"]
    overlapping_texts += ["x\nmenu\né\n \nÉ", "É\n\né\nonce\nonce"]
    rows = EDGE_CASE_ROWS + list(enumerate(overlapping_texts, start=30))
    docs = make_documents(spark, rows)
    cleaned = remove_repeated_lines(docs, min_docs=3)
    assert cleaned.columns == [*docs.columns, "n_lines", "n_dropped"]
    assert collect_row_counts(cleaned, *RESULT_COLUMNS) == reference_line_dedup(
        rows, rows, 3
    )


def test_incremental_inserts_and_deletes_match_full_rebuild(spark, tmp_path):
    notice = "\n".join(f"notice {n}" for n in range(1500))
    first_batch = [(1, f"footer\n{notice}"), (2, "a\nfooter"), (3, "b\nheader")]
    second_batch = [(4, f"{notice}\nheader"), (2, "a\nb")]
    rows = first_batch + second_batch
    docs = make_documents(spark, rows)

    initial_index = LineIndex.empty(spark, min_docs=2, n_shards=2).insert(
        make_documents(spark, first_batch)
    )
    updated_index = initial_index.insert(make_documents(spark, second_batch))
    assert collect_row_counts(
        updated_index.clean(docs), *RESULT_COLUMNS
    ) == reference_line_dedup(rows, [first_batch[0], first_batch[2], *second_batch], 2)
    assert (count_tags(initial_index), count_tags(updated_index)) == (1, 1502)

    updated_index.save(str(tmp_path / "index"))
    ids_to_delete = make_df(spark, [(4,), (4,), (99,)], "doc_id long")
    index_after_delete = LineIndex.load(spark, str(tmp_path / "index")).delete(
        ids_to_delete
    )
    expected = reference_line_dedup(
        rows, [first_batch[0], first_batch[2], second_batch[1]], 2
    )
    assert count_tags(index_after_delete) == 1
    assert (
        collect_row_counts(index_after_delete.clean(docs), *RESULT_COLUMNS) == expected
    )
    assert (
        collect_row_counts(
            index_after_delete.clean(docs, max_filter_bytes=0), *RESULT_COLUMNS
        )
        == expected
    )


def test_empty_input(spark):
    assert remove_repeated_lines(make_documents(spark, [])).count() == 0


def test_query_matches_reference_sql(spark, sample_dir):
    expected = select_from_documents(sample_dir, queries.LINE_DEDUP_SQL)
    assert_same_table(queries.line_dedup_report(spark, sample_dir), expected)
