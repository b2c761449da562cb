"""Helpers for reading corpus tables and joining operator results back to document rows."""

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.operators.lookup import join_lookup
from landfall.workspace import materialize

WHITESPACE = r"[\x20\x09-\x0D]"


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet: `documents`, `labels` or `pages`."""
    return spark.read.parquet(f"{corpus_dir.rstrip('/')}/{name}.parquet")


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(tokenizer_dir, name)


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select `doc_id` as a long and `text` as a non-null string."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it per array element."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def row_key() -> Column:
    """Build a row key that handles duplicate and null ids. It sorts by `doc_id`, nulls last."""
    return F.struct(
        F.col("doc_id").isNull().alias("lacks_id"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    ).alias("row_key")


def join_by_row_key(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left-join materialized results on `row_key`, nesting the document's columns under `row`."""
    keyed_docs = docs.select(F.struct("*").alias("row"), row_key())
    return join_lookup(keyed_docs, results, ["row_key"], spread_by="row_key")


def keep_representatives(docs: DataFrame, members: DataFrame) -> DataFrame:
    """Keep each group's representative (`leads` in `members`), deduplicated by `row_key`."""
    duplicate_keys = materialize(
        members.groupBy("row_key")
        .agg(F.max("leads").alias("leads"), F.count("*").alias("repeats"))
        .filter(~F.col("leads") | (F.col("repeats") > 1))
        .drop("repeats")
    )
    joined = join_by_row_key(docs, duplicate_keys)
    representatives = joined.filter(F.col("leads").isNull())
    if not duplicate_keys.filter("leads").isEmpty():
        representatives = representatives.unionByName(
            joined.filter("leads").dropDuplicates(["row_key"])
        )
    return representatives.select("row.*")
