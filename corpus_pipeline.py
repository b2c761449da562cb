"""From raw documents to a plan of training sequences: filter, deduplicate and pack.

    python corpus_pipeline.py CORPUS OUTPUT

A corpus is a directory containing the Parquet tables `documents` and `labels`. Each stage takes the
session, the previous stage's output, and the corpus directory, whose labelled documents are used to
train the classifiers. All stages except the last only filter rows and leave every column unchanged.

Every stage treats null text as empty, processes long texts without truncation, reserves no column
names, and returns an empty result for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from landfall.filesystem import exists
from landfall.llm import exact_dedup, queries, simhash
from landfall.llm.corpus import read_table
from landfall.session import build_session
from landfall.workspace import create_scratch_folder, scratch_scope


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows with a quality score below 0.7. Keep all rows if there are no labels."""
    return queries.fit_quality(spark, sf_dir).keep(docs)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows with a toxicity score of 0.5 or more. Keep all rows if there are no labels."""
    return queries.fit_toxicity(spark, sf_dir).keep(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, including identical rows, keeping the smallest id (nulls last)."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster texts transitively by SimHash distance <= 3 and keep each cluster's smallest id."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into chunks and assign each chunk a sequence and an offset within it."""
    return queries.build_packing_plan(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on a corpus and return the final stage's result.

    Each result is written as Parquet to a directory under `output` (shared scratch space by
    default) and read back for the next stage. Rerunning with the same `output` skips completed
    stages, so each corpus needs its own `output`.
    """
    output = output or create_scratch_folder(spark, "pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = resolve_stage_dir(spark, output, name)
        if not exists(spark, path):
            with scratch_scope():
                stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


def resolve_stage_dir(spark: SparkSession, output: str, name: str) -> str:
    """Return the directory of a stage's completed output, or the next unused path to write to.

    This is `output/name` unless it holds an incomplete write. Partial output is neither read nor
    deleted, and retries go to `name-2`, `name-3` and so on.
    """
    path, attempt = f"{output}/{name}", 1
    while exists(spark, path) and not exists(spark, f"{path}/_SUCCESS"):
        attempt += 1
        path = f"{output}/{name}-{attempt}"
    return path


def main() -> None:
    """Run the pipeline from the command line and print each stage's row count and output path."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="folder that gets one table for each stage")
    args = parser.parse_args()
    spark = build_session("landfall-corpus")
    run(spark, args.corpus, args.output)
    for name, _ in STAGES:
        path = resolve_stage_dir(spark, args.output, name)
        print(name, spark.read.parquet(path).count(), path)


if __name__ == "__main__":
    main()
