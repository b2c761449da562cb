"""Named queries: each applies one operator, with its production settings, to a whole corpus.

They return digests instead of texts and token ids, so that two runs are cheap to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm import (
    exact_dedup,
    line_dedup,
    packing,
    quality,
    sentence_pieces,
    simhash,
    token_files,
    toxicity,
)
from landfall.llm.corpus import read_table, get_tokenizer_path
from landfall.workspace import create_scratch_folder

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024

# DuckDB reference queries for `line_dedup_report` and `exact_duplicates`.
LINE_DEDUP_SQL = r"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents),
lines AS (SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place FROM split),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM lines),
verdicts AS (
    SELECT line_key, line_key <> '' AND count(DISTINCT doc_id) >= 10 AS dropped
    FROM keyed GROUP BY line_key)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), ''))
           AS kept_sha256
FROM keyed JOIN verdicts USING (line_key) GROUP BY doc_id
"""

EXACT_DUPLICATES_SQL = r"""
WITH normalised AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content
    FROM documents)
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = min(doc_id) OVER copies AS kept, sha256(content) AS text_sha256
FROM normalised WINDOW copies AS (PARTITION BY content)
"""


def sentencepiece_round_trip(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its ids and decoded text."""
    model_path = get_tokenizer_path(PIECE_MODEL)
    return sentence_pieces.round_trip_digests(
        _read_documents(spark, corpus_dir), model_path
    )


def line_dedup_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return per-document line counts and a digest after removing lines found in 10+ documents."""
    cleaned = line_dedup.remove_repeated_lines(
        _read_documents(spark, corpus_dir), min_docs=10
    )
    digest = F.sha2("text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest)


def token_file_round_trip(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Write token files and read back each document's position, length and checksum."""
    path = f"{create_scratch_folder(spark, 'tokens')}/corpus"
    docs = _read_documents(spark, corpus_dir)
    token_files.write_tokens(docs, path, get_tokenizer_path(BYTE_TOKENIZER), end_id=0)
    return token_files.read_checksums(spark, path)


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's quality score and whether it is in the holdout set."""
    scored = fit_quality(spark, corpus_dir).score(_read_documents(spark, corpus_dir))
    return scored.select(*_prediction_columns(_is_quality_holdout(), quality.THRESHOLD))


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's toxicity score and spans, and whether it is in the holdout set."""
    scored = fit_toxicity(spark, corpus_dir).score(_read_documents(spark, corpus_dir))
    return scored.select(
        *_prediction_columns(_is_toxicity_holdout(), toxicity.THRESHOLD), "spans"
    )


def near_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest id in its near-duplicate group."""
    groups = simhash.find_near_duplicates(_read_documents(spark, corpus_dir))
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def exact_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the size of each document's exact-duplicate group and which member is kept."""
    return exact_dedup.find_exact_duplicates(_read_documents(spark, corpus_dir)).drop(
        "row_key"
    )


def packed_pieces(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the sequence id and offset of every piece of every document."""
    return build_packing_plan(_read_documents(spark, corpus_dir))


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences of `SEQUENCE_TOKENS`, with a checksum of each piece's ids."""
    pieces = packing.split_into_pieces(
        docs, get_tokenizer_path(BYTE_TOKENIZER), SEQUENCE_TOKENS, end_id=2
    )
    return packing.pack(_with_checksum(pieces), SEQUENCE_TOKENS)


def fit_quality(spark: SparkSession, corpus_dir: str) -> quality.QualityModel:
    """Fit the quality model on a corpus, holding out a quarter of the labels for evaluation."""
    labels = _read_labels(spark, corpus_dir, "quality").filter(~_is_quality_holdout())
    return quality.fit(_read_documents(spark, corpus_dir), labels, metadata=["n_chars"])


def fit_toxicity(spark: SparkSession, corpus_dir: str) -> toxicity.ToxicityModel:
    """Fit the toxicity model on a corpus, holding out a fifth of the labels for evaluation."""
    labels = _read_labels(spark, corpus_dir, "toxic").filter(~_is_toxicity_holdout())
    return toxicity.fit(_read_documents(spark, corpus_dir), labels)


def _read_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    return read_table(spark, corpus_dir, "documents")


def _read_labels(spark: SparkSession, corpus_dir: str, column: str) -> DataFrame:
    return read_table(spark, corpus_dir, "labels").select(
        "doc_id", F.col(column).alias("label")
    )


def _is_quality_holdout() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def _is_toxicity_holdout() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def _prediction_columns(is_holdout: Column, threshold: float) -> list[Column]:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return [F.col("doc_id"), is_holdout.alias("held_out"), F.col("score"), predicted]


def _with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
