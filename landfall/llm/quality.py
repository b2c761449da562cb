"""A quality classifier: a factorisation machine (Rendle, 2010) over words, structure and metadata.

Each feature has a linear weight and a short vector of latent factors, and each pair of features
interacts through the dot product of their factors. The pairwise interactions sum to
(sum(v * x)^2 - sum((v * x)^2)) / 2, so scoring a document is linear in its number of features.
"""

import string
import zlib
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from landfall.llm.batches import buffers, map_slices, release_memory
from landfall.llm.corpus import text_or_empty
from landfall.llm.training import (
    MAX_BYTES,
    MAX_ROWS,
    Adagrad,
    sample_labelled_documents,
    shuffled_epochs,
    sigmoid,
)

THRESHOLD = 0.7

_BATCH_DOCS = 64
_MAX_DEVIATIONS = 6
# ASCII character classes. The fraction of a text in each class is a structural feature.
_PROSE_MARKS = ".,'\"-"
_CHARACTER_CLASSES = [
    string.ascii_uppercase,
    string.digits,
    _PROSE_MARKS,
    "".join(char for char in string.punctuation if char not in _PROSE_MARKS),
]


class Features(NamedTuple):
    """A sparse feature matrix in coordinate (COO) format, with one row per document."""

    n_rows: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class QualityModel:
    """A fitted factorisation machine.

    Row 0 of `weights` holds the linear weights, and the other rows hold the latent factors. The
    first columns are the bias term and the structural statistics, which are standardised using
    `centres` and `spreads`. Words and metadata are hashed into the remaining columns.
    """

    weights: np.ndarray
    centres: np.ndarray
    spreads: np.ndarray
    metadata: Sequence[str]
    n_examples: int

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `score`, the probability that a document is high quality.

        Each row is scored using only its full text and metadata, regardless of its id. Null text
        is treated as empty, and null metadata as a separate category. A model fitted on no
        examples returns 0.5.
        """
        return docs.withColumn("score", self._probability(docs))

    def keep(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Filter to rows scoring at least `threshold`. A model fitted on no examples keeps all."""
        return (
            docs.filter(self._probability(docs) >= threshold)
            if self.n_examples
            else docs
        )

    def features(self, statistics: np.ndarray, hashed: Features) -> Features:
        """Build the model's input matrix from the output of `extract_features`."""
        z_scores = (statistics - self.centres) / self.spreads
        dense = np.insert(
            z_scores.clip(-_MAX_DEVIATIONS, _MAX_DEVIATIONS), 0, 1, axis=1
        )
        rows, columns = np.indices(dense.shape).reshape(2, -1)
        hashed_columns = dense.shape[1] + hashed.columns % (
            self.weights.shape[1] - dense.shape[1]
        )
        return Features(
            len(dense),
            np.concatenate([rows, hashed.rows]),
            np.concatenate([columns, hashed_columns]),
            np.concatenate([dense.ravel(), hashed.values], dtype=np.float32),
        )

    def _probability(self, docs: DataFrame) -> Column:
        broadcast_weights = docs.sparkSession.sparkContext.broadcast(self.weights)
        model_without_weights = replace(self, weights=self.weights[:0])

        def score(texts: pa.Array, metadata: pa.Array) -> pa.Array:
            features = model_without_weights.features(
                *extract_features(texts, metadata)
            )
            return pa.array(sigmoid(log_odds(broadcast_weights.value, features)[0]))

        return map_slices(
            lambda: score,
            "double",
            text_or_empty(),
            _hash_metadata(docs, self.metadata),
        )


def fit(
    docs: DataFrame,
    labels: DataFrame,
    *,
    metadata: Sequence[str] = (),
    n_features: int = 2**17,
    rank: int = 8,
    max_rows: int = MAX_ROWS,
    max_bytes: int = MAX_BYTES,
) -> QualityModel:
    """Fit a model on `labels`, which has a `doc_id` and a `label` of 1 for high-quality documents.

    `metadata` lists additional columns of `docs` to use as features: numeric columns are bucketed
    by order of magnitude, and all others are treated as categorical. Training uses a sample of at
    most `max_rows` documents and `max_bytes` of text.
    """
    int_labels = labels.select("doc_id", F.col("label").try_cast("int").alias("label"))
    metadata_hashes = _hash_metadata(docs, metadata).alias("metadata")
    shape = 1 + rank, n_features
    model = _fit_sample(
        sample_labelled_documents(
            docs, int_labels, max_rows, max_bytes, metadata_hashes
        ),
        metadata,
        shape,
    )
    release_memory()
    return model


def _fit_sample(
    sample: pa.Table, metadata: Sequence[str], shape: tuple[int, int]
) -> QualityModel:
    weights = np.zeros(shape, np.float32)
    if not len(sample):
        return QualityModel(weights, np.zeros(1), np.ones(1), metadata, 0)

    batches = sample.to_batches(_BATCH_DOCS)
    raw_features = [
        extract_features(batch["text"], batch["metadata"]) for batch in batches
    ]
    statistics = np.vstack([dense for dense, _ in raw_features])
    weights[1:] = np.random.default_rng(0).normal(0, 0.01, weights[1:].shape)
    means = statistics.mean(axis=0)
    scales = statistics.std(axis=0) + 0.02
    model = QualityModel(weights, means, scales, metadata, len(sample))

    optimiser = Adagrad(weights, rate=0.2, decay=0.02)
    for batch, batch_features in shuffled_epochs(
        list(zip(batches, raw_features)), 2, 120
    ):
        features = model.features(*batch_features)
        active_columns, columns = np.unique(features.columns, return_inverse=True)
        reindexed = features._replace(columns=columns)
        optimiser.step(
            gradient(weights[:, active_columns], reindexed, batch["label"].to_numpy()),
            active_columns,
        )
    return model


def log_odds(weights: np.ndarray, features: Features) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's logit, and each factor's weighted sum over the row's features."""
    sums = np.empty((len(weights), features.n_rows))
    squares = np.zeros(len(features.values))
    for i, weight_row in enumerate(weights):
        terms = weight_row[features.columns] * features.values
        sums[i] = np.bincount(features.rows, terms, features.n_rows)
        squares += terms**2 if i else 0
    interactions = (sums[1:] ** 2).sum(axis=0) - np.bincount(
        features.rows, squares, features.n_rows
    )
    return sums[0] + interactions / 2, sums[1:]


def gradient(weights: np.ndarray, features: Features, labels: np.ndarray) -> np.ndarray:
    """Return the gradient of the summed logistic loss, with the same shape as `weights`."""
    logits, factor_sums = log_odds(weights, features)
    linear_grad = (sigmoid(logits) - labels)[features.rows] * features.values
    other_feature_sums = (
        factor_sums[:, features.rows] - weights[1:, features.columns] * features.values
    )
    terms = [linear_grad, *(linear_grad * other_feature_sums)]
    return np.array(
        [np.bincount(features.columns, term, weights.shape[1]) for term in terms]
    )


def extract_features(
    texts: pa.Array, metadata: pa.ListArray
) -> tuple[np.ndarray, Features]:
    """Return each text's structural statistics and its 32-bit hashed word and metadata features."""
    tokens = pc.utf8_split_whitespace(texts)
    is_word = pc.greater(pc.binary_length(tokens.flatten()), 0)
    encoded = tokens.flatten().filter(is_word).dictionary_encode()
    vocabulary = encoded.dictionary
    word_indices = encoded.indices.to_numpy()
    doc_indices = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
    n_words = np.maximum(np.bincount(doc_indices, minlength=len(texts)), 1)

    lowercased = (
        pc.utf8_lower(vocabulary).cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    )
    doc_word_keys = (
        doc_indices << 32
        | np.fromiter(map(zlib.crc32, lowercased), np.int64)[word_indices]
    )
    distinct_keys, counts = np.unique(doc_word_keys, return_counts=True)
    key_doc_indices = distinct_keys >> 32

    def word_fraction(mask: np.ndarray) -> np.ndarray:
        return np.bincount(doc_indices[mask], minlength=len(texts)) / n_words

    def to_word_mask(vocabulary_mask: pa.Array) -> np.ndarray:
        return vocabulary_mask.to_numpy(zero_copy_only=False)[word_indices]

    statistics = [
        *_character_shares(texts).T,
        word_fraction(to_word_mask(pc.utf8_is_upper(vocabulary))),
        word_fraction(to_word_mask(pc.equal(pc.utf8_length(vocabulary), 1))),
        word_fraction(
            ~to_word_mask(pc.utf8_is_alpha(pc.ascii_trim(vocabulary, _PROSE_MARKS)))
        ),
        word_fraction(np.diff(doc_word_keys, prepend=-1) == 0),
        np.bincount(key_doc_indices, minlength=len(texts)) / n_words,
        np.minimum(pc.count_substring(texts, "\n").to_numpy() / n_words, 1),
        np.log1p(pc.utf8_length(texts).to_numpy() / n_words),
        np.log(n_words),
    ]
    metadata_hashes = metadata.flatten().to_numpy()
    hashed = Features(
        len(texts),
        np.concatenate(
            [key_doc_indices, pc.list_parent_indices(metadata).to_numpy()]
        ).astype(np.int32),
        np.concatenate([distinct_keys, metadata_hashes]).astype(np.uint32),
        np.concatenate(
            [np.sqrt(counts / n_words[key_doc_indices]), np.ones(len(metadata_hashes))],
            dtype=np.float32,
        ),
    )
    return np.stack(statistics, axis=1), hashed


def _character_shares(texts: pa.Array) -> np.ndarray:
    content, offsets = buffers(texts)
    byte_to_class = np.zeros(256, np.uint8)
    for class_id, characters in enumerate(_CHARACTER_CLASSES, start=1):
        byte_to_class[list(characters.encode())] = class_id
    class_ids = np.frombuffer(
        content.tobytes().translate(byte_to_class.tobytes()), np.uint8
    )
    class_positions = (
        np.flatnonzero(class_ids == i + 1) for i in range(len(_CHARACTER_CLASSES))
    )
    counts = np.stack(
        [np.diff(np.searchsorted(positions, offsets)) for positions in class_positions],
        axis=1,
    )
    return counts / np.maximum(np.diff(offsets), 1)[:, None]


def _hash_metadata(docs: DataFrame, metadata: Sequence[str]) -> Column:
    def to_category(name: str) -> Column:
        if not isinstance(docs.schema[name].dataType, NumericType):
            return F.col(name).cast("string")
        value = F.col(name).cast("double")
        return F.signum(value) * F.rint(F.log1p(F.abs(value)))

    hashes = [F.xxhash64(F.lit(name), to_category(name)) for name in metadata]
    return F.array(*hashes).cast("array<long>")
