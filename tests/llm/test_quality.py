from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from landfall.llm import quality, queries
from landfall.llm.corpus import read_table
from landfall.llm.training import sample_labelled_documents
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    make_documents,
    junk,
    make_labels,
    prose,
)

RNG = np.random.default_rng(0)
WEIGHTS = RNG.normal(size=(4, 6))
FEATURES = quality.Features(
    3, np.array([0, 0, 0, 2, 2]), np.array([0, 3, 5, 1, 3]), RNG.normal(size=5)
)


def make_mixed_quality_rows(doc_ids):
    return [(n, (junk if n % 4 == 0 else prose)(n, 10 + n % 90)) for n in doc_ids]


@pytest.fixture(scope="module")
def model(spark):
    docs = make_documents(spark, make_mixed_quality_rows(range(200))).withColumn(
        "age", F.nullif("doc_id", F.lit(3))
    )
    labels = make_labels(spark, [(n, int(n % 4 > 0)) for n in range(200)])
    return quality.fit(docs, labels, metadata=["age", "size"])


def test_log_odds_match_explicit_pairwise_interactions():
    def reference_log_odds(row):
        row_features = [(c, x) for r, c, x in zip(*FEATURES[1:]) if r == row]
        interactions = [
            WEIGHTS[1:, a] @ WEIGHTS[1:, b] * x * y
            for (a, x), (b, y) in combinations(row_features, 2)
        ]
        return sum(WEIGHTS[0, column] * x for column, x in row_features) + sum(
            interactions
        )

    assert quality.log_odds(WEIGHTS, FEATURES)[0] == pytest.approx(
        list(map(reference_log_odds, range(3)))
    )


def test_gradient_matches_finite_differences():
    labels = np.array([1, 0, 0])

    def loss(weights):
        logits, _ = quality.log_odds(weights, FEATURES)
        return (np.logaddexp(0, logits) - labels * logits).sum()

    perturbations = 1e-6 * np.eye(WEIGHTS.size).reshape(-1, *WEIGHTS.shape)
    numerical_gradient = [
        (loss(WEIGHTS + delta) - loss(WEIGHTS - delta)) / 2e-6
        for delta in perturbations
    ]
    assert quality.gradient(WEIGHTS, FEATURES, labels).ravel() == pytest.approx(
        numerical_gradient, abs=1e-6
    )


def test_filters_unseen_documents_by_quality(spark, model):
    docs = make_documents(spark, make_mixed_quality_rows(range(1000, 1100))).withColumn(
        "age", F.lit(50)
    )
    filtered_df = model.keep(docs)
    assert filtered_df.columns == docs.columns
    assert set(collect_row_counts(filtered_df, "doc_id", "score")) == {
        (n, "mine") for n in range(1000, 1100) if n % 4
    }


def test_edge_case_scores_depend_only_on_text(spark, model):
    docs = make_documents(spark, EDGE_CASE_ROWS).withColumn(
        "age", F.lit(None).cast("long")
    )
    scored_rows = model.score(docs).select("text", "score").collect()
    assert len(scored_rows) == len(EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    distinct_texts = {text or "" for _, text in EDGE_CASE_ROWS}
    assert len({(row.text or "", row.score) for row in scored_rows}) == len(
        distinct_texts
    )
    assert model.score(docs.limit(0)).collect() == []


def test_untrained_model_returns_neutral_scores_and_keeps_all_rows(spark):
    docs = make_documents(spark, make_mixed_quality_rows(range(5)))
    untrained_model = quality.fit(
        docs, make_labels(spark, [(1, None), (None, 1), (99, 0)])
    )
    assert collect_row_counts(untrained_model.score(docs), "score") == {(0.5,): 5}
    assert untrained_model.keep(docs).count() == 5


def test_sampling_respects_limits_and_is_independent_of_partitioning(spark):
    rows = [(n, "x" * 100) for n in range(50)] * 2
    labels = make_labels(spark, [(n, 1) for n in range(50)])
    row_limited_ids = sample_labelled_documents(
        make_documents(spark, rows, 1), labels, 20, 10_000
    )["doc_id"].to_pylist()
    byte_limited_ids = sample_labelled_documents(
        make_documents(spark, rows, 5), labels, 20, 950
    )["doc_id"].to_pylist()
    assert len(set(row_limited_ids)) == 20 and byte_limited_ids == row_limited_ids[:9]


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    scores = queries.quality_scores(spark, sample_dir).filter("held_out")
    labelled_rows = scores.join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    ).collect()
    assert np.mean([row.predicted == row.quality for row in labelled_rows]) >= 0.97
