"""Small synthetic corpora for tests."""

import os
from collections import Counter
from collections.abc import Iterable
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import make_df

SYLLABLES = "ba co de fi gu ha jo ke li mu na pé qui ro sü ta vo wi".split()
# Made-up insults.
INSULTS = ["zorgle", "blarg", "xyzzard"]
CONFLICTING_COLUMNS = (
    "row row_key _key _salt _ways leads content record bucket size dropped score spans fingerprint"
    " ids length place draw label address signature spread ruling"
).split()


def prose(seed: int, n_words: int = 80) -> str:
    """Generate sentences of random synthetic words."""
    rng = Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    sentences = [
        " ".join(words[i : i + 9]).capitalize() + "." for i in range(0, n_words, 9)
    ]
    return "".join(sentence + rng.choice("   \n") for sentence in sentences).rstrip()


def junk(seed: int, n_words: int = 80) -> str:
    """Generate low-quality text with symbol noise, repeated words or all caps, chosen by seed."""
    words = prose(seed, n_words).split()
    corrupted_variants = [
        [f"{word}###" for word in words],
        [word for word in words[::8] for _ in range(8)],
        [f"{word.upper()}!!" for word in words],
    ]
    return " ".join(corrupted_variants[seed % 3])


def abuse(seed: int, n_words: int = 80) -> str:
    """Generate text containing two made-up insults."""
    rng = Random(seed)
    words = prose(seed, n_words).split(" ")
    for insult in rng.choices(INSULTS, k=2):
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


# Nulls, empty and very long texts, special characters, duplicate rows and duplicate IDs.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " "),
    (4, "\n\n"),
    (5, "one"),
    (6, "Two  words \t\r\n"),
    (
        7,
        "  it's  I'll x's 12,5 ² ＡＢ ﬁ a▁b▁ 東京　 🙂 \x00\x1f <s> </s> �  \x85 é\n x   y ",
    ),
    (8, "before<|endoftext|>after <|endoftext|> <|endof"),
    (9, prose(9, 60_000)),
    (10, "a" * 20_000),
    (11, prose(11)),
    (11, prose(11)),
    (11, prose(12)),
    (None, prose(11)),
    (None, prose(13)),
    (-(2**63), prose(14)),
    (2**63 - 1, prose(14)),
]


def make_documents(
    spark: SparkSession, rows: Iterable[tuple], n_partitions: int = 3
) -> DataFrame:
    """Build documents from (ID, text) rows, adding columns that clash with operator internals."""
    docs = make_df(spark, rows, "doc_id long, text string").repartition(n_partitions)
    return docs.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMNS})


def make_labels(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, rows, "doc_id long, label int")


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Count occurrences of each distinct row, converting arrays to tuples."""
    rows = df.select(*columns).toArrow().to_pylist()
    return Counter(
        tuple(tuple(x) if isinstance(x, list) else x for x in r.values()) for r in rows
    )


def select_from_documents(corpus_dir: str, statement: str) -> pa.Table:
    connection = duckdb.connect()
    connection.read_parquet(os.path.join(corpus_dir, "documents.parquet")).create_view(
        "documents"
    )
    return connection.sql(statement).to_arrow_table()
