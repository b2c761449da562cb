from itertools import product

import numpy as np
import pytest

from landfall.llm import linear_chain, queries, toxicity
from landfall.llm.corpus import read_table
from tests.helpers import make_df
from tests.llm.corpora import (
    INSULTS,
    EDGE_CASE_ROWS,
    abuse,
    collect_row_counts,
    make_documents,
    make_labels,
    prose,
)


def make_mixed_toxicity_rows(doc_ids):
    return [(n, (abuse if n % 5 == 0 else prose)(n)) for n in doc_ids]


def extract_toxic_spans(scored_rows):
    return [
        [row.text[span.start : span.end] for span in row.spans] for row in scored_rows
    ]


@pytest.fixture(scope="module")
def model(spark):
    near_duplicates = [(1000 + n, abuse(0) + f" {n}") for n in range(40)]
    label_rows = [(n, int(n % 5 == 0)) for n in range(300)] + [
        (n, 1) for n, _ in near_duplicates
    ]
    return toxicity.fit(
        make_documents(spark, make_mixed_toxicity_rows(range(300)) + near_duplicates),
        make_labels(spark, label_rows),
    )


@pytest.mark.parametrize("cohesion", [-3.0, 0.0, 2.5])
def test_marginals_match_brute_force_enumeration(cohesion):
    chains = [np.random.default_rng(n).normal(0, 3, n) for n in (1, 7, 2, 10, 1)]
    unary_marginals, pairwise_marginals = [], []
    for emissions in chains:
        tags = np.array(list(product([0, 1], repeat=len(emissions))))
        pairs = tags * np.pad(tags, [(0, 0), (1, 0)])[:, :-1]
        weights = np.exp(tags @ emissions + cohesion * pairs.sum(axis=1))
        unary_marginals.extend(weights @ tags / weights.sum())
        pairwise_marginals.extend(weights @ pairs / weights.sum())
    is_chain_start = np.concatenate(
        [np.arange(len(emissions)) == 0 for emissions in chains]
    )
    actual = linear_chain.marginals(np.concatenate(chains), cohesion, is_chain_start)
    assert actual[0] == pytest.approx(unary_marginals) and actual[1] == pytest.approx(
        pairwise_marginals
    )


def test_marginals_are_numerically_stable_for_long_chain_with_extreme_emissions():
    emissions = np.repeat([-500.0, 500.0], 200_000)
    toxic_probs, _ = linear_chain.marginals(
        emissions, 5.0, np.arange(len(emissions)) == 0
    )
    assert np.allclose(toxic_probs, emissions > 0)


def test_learns_insults_from_document_labels_without_overfitting_to_duplicates(model):
    assert sorted(model.known[0]) == sorted(INSULTS)


def test_filters_unseen_documents_by_toxicity(spark, model):
    docs = make_documents(spark, make_mixed_toxicity_rows(range(2000, 2100)))
    filtered_df = model.keep(docs)
    assert filtered_df.columns == docs.columns
    assert set(collect_row_counts(filtered_df, "doc_id", "score")) == {
        (n, "mine") for n in range(2000, 2100) if n % 5
    }


def test_spans_use_code_point_offsets_and_cover_end_of_long_text(spark, model):
    rows = [
        (1, "🙂 é “Zorgle” ba blarg, xyzzard."),
        (2, prose(1, 50_000) + " blarg zorgle"),
    ]
    scored_rows = model.score(make_documents(spark, rows)).orderBy("doc_id").collect()
    assert extract_toxic_spans(scored_rows) == [
        ["Zorgle", "blarg, xyzzard"],
        ["blarg zorgle"],
    ]
    assert all(row.score > 0.5 for row in scored_rows)


def test_edge_case_rows_score_as_non_toxic(spark, model):
    scored_rows = model.score(make_documents(spark, EDGE_CASE_ROWS)).collect()
    assert len(scored_rows) == len(EDGE_CASE_ROWS)
    assert all(0 <= row.score < 0.1 and row.spans == [] for row in scored_rows)
    assert model.score(make_documents(spark, [])).collect() == []


def test_learns_rare_toxic_words_from_span_annotations(spark):
    rows = [(n, prose(n)) for n in range(30)] + [
        (30, "you snarf wibble there"),
        (31, "a snarf"),
    ]
    label_rows = [(n, 0, None) for n in range(30)] + [
        (30, 1, [(4, 16)]),
        (31, 1, [(2, 7)]),
    ]
    labels = make_df(
        spark, label_rows, f"doc_id long, label int, spans {toxicity.SPANS_SCHEMA}"
    )
    trained_model = toxicity.fit(make_documents(spark, rows), labels)
    scored_rows = trained_model.score(
        make_documents(spark, [(1, "there you Snarf wibble ba")])
    ).collect()
    assert extract_toxic_spans(scored_rows) == [["Snarf wibble"]]


def test_untrained_model_keeps_all_rows(spark):
    docs = make_documents(spark, make_mixed_toxicity_rows(range(6)))
    assert toxicity.fit(docs, make_labels(spark, [(1, None)])).keep(docs).count() == 6


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    scores = queries.toxicity_scores(spark, sample_dir).filter("held_out")
    labelled_rows = scores.join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    ).collect()
    assert np.mean([row.predicted == row.toxic for row in labelled_rows]) >= 0.95
