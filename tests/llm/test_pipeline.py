import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.helpers import make_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    abuse,
    collect_row_counts,
    make_documents,
    junk,
    prose,
)

LONG_TEXT = prose(500, 3000)
DUPLICATE_ROWS = [
    (500, LONG_TEXT),
    (501, LONG_TEXT.replace(" ", "  ")),
    (502, f"{LONG_TEXT} Ba."),
    (500, LONG_TEXT),
]


def write_corpus(spark, corpus_dir, rows, label_rows):
    docs = make_documents(spark, rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    docs.write.parquet(f"{corpus_dir}/documents.parquet")
    labels = make_df(spark, label_rows, "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{corpus_dir}/labels.parquet")
    return docs


def test_each_stage_filters_expected_rows_and_rerun_skips_completed_stages(
    spark, tmp_path, monkeypatch
):
    text_generators = [junk, abuse, prose, prose, prose]
    rows = [(n, text_generators[n % 5](n, 20 + n % 150)) for n in range(100, 400)]
    label_rows = [(n, int(n % 5 != 0), int(n % 5 == 1)) for n in range(100, 350)] + [
        (9, None, None)
    ]
    docs = write_corpus(
        spark, tmp_path, [*rows, *DUPLICATE_ROWS, *EDGE_CASE_ROWS], label_rows
    )
    output_dir = str(tmp_path / "out")
    pieces = corpus_pipeline.run(spark, str(tmp_path), output_dir)

    def read_stage_doc_ids(stage):
        stage_df = spark.read.parquet(f"{output_dir}/{stage}")
        assert stage_df.dtypes == docs.dtypes
        return sorted(
            row.doc_id
            for row in stage_df.filter("doc_id BETWEEN 100 AND 999").collect()
        )

    high_quality_ids = [n for n in range(100, 400) if n % 5]
    non_toxic_ids = [n for n in high_quality_ids if n % 5 != 1]
    assert read_stage_doc_ids("quality") == [*high_quality_ids, 500, 500, 501, 502]
    assert read_stage_doc_ids("toxicity") == [*non_toxic_ids, 500, 500, 501, 502]
    assert read_stage_doc_ids("exact_dedup") == [*non_toxic_ids, 500, 502]
    assert read_stage_doc_ids("simhash_near_dedup") == [*non_toxic_ids, 500]
    final_stage_df = spark.read.parquet(f"{output_dir}/simhash_near_dedup")
    assert collect_row_counts(
        pieces.filter("piece = 0"), "doc_id"
    ) == collect_row_counts(final_stage_df, "doc_id")

    def fail_if_called(*_):
        pytest.fail("a finished stage ran again")

    stages = [(name, fail_if_called) for name, _ in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    assert (
        corpus_pipeline.run(spark, str(tmp_path), output_dir).count() == pieces.count()
    )


def test_empty_corpus_produces_no_pieces(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_failed_stage_is_retried_in_new_output_directory(spark, tmp_path, monkeypatch):
    docs = write_corpus(spark, tmp_path, [(1, "a"), (2, "b")], [])
    output_dir = tmp_path / "out"

    def run_single_stage(stage):
        monkeypatch.setattr(corpus_pipeline, "STAGES", [("only", stage)])
        return corpus_pipeline.run(spark, str(tmp_path), str(output_dir))

    def failing_stage(spark, docs, sf_dir):
        return docs.filter(
            F.assert_true(F.col("doc_id") != 2, "made-up failure").isNull()
        )

    for _ in range(2):
        with pytest.raises(Exception, match="made-up failure"):
            run_single_stage(failing_stage)
    assert collect_row_counts(
        run_single_stage(lambda spark, docs, sf_dir: docs), "doc_id"
    ) == collect_row_counts(docs, "doc_id")
    assert collect_row_counts(
        run_single_stage(failing_stage), "doc_id"
    ) == collect_row_counts(docs, "doc_id")
    assert sorted(path.name for path in output_dir.iterdir()) == [
        "only",
        "only-2",
        "only-3",
    ]
