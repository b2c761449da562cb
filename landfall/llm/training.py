"""Shared classifier training utilities: bounded document sampling and gradient descent."""

from collections.abc import Iterator, Sequence
from itertools import accumulate, islice
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm.corpus import text_or_empty
from landfall.workspace import materialize, scratch_scope

MAX_ROWS = 10_000
MAX_BYTES = 32 * 2**20

Batch = TypeVar("Batch")


def sample_labelled_documents(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int,
    max_bytes: int,
    *extra_cols: Column,
) -> pa.Table:
    """Sample labelled documents by id hash, up to `max_rows` rows and `max_bytes` of text.

    `labels` must have `doc_id` and `label`. The result includes all of its columns, `text` and
    `extra_cols`, sorted by id hash. Labels other than 0 and 1 are ignored, and conflicting labels
    resolve to 1. Rows are deduplicated by id, and texts over a quarter of `max_bytes` are excluded.
    """
    id_hash = F.xxhash64("doc_id")
    valid_labels = labels.filter(F.col("label").isin(0, 1)).join(
        docs.select("doc_id"), "doc_id", "semi"
    )
    sampled_labels = _deduplicate_by_id(valid_labels).orderBy(id_hash).limit(max_rows)
    texts = docs.select("doc_id", text_or_empty().alias("text"), *extra_cols)
    texts = texts.filter(F.octet_length("text") <= max_bytes // 4)
    with scratch_scope():
        candidates = materialize(
            _deduplicate_by_id(texts.join(F.broadcast(sampled_labels), "doc_id"))
        )
        sizes = sorted(candidates.select(id_hash, F.octet_length("text")).collect())
        cumulative_bytes = accumulate(size for _, size in sizes)
        selected_hashes = [
            doc_hash
            for (doc_hash, _), total in zip(sizes, cumulative_bytes)
            if total <= max_bytes
        ]
        sample = (
            candidates.withColumn("draw", id_hash)
            .filter(id_hash <= max(selected_hashes, default=0))
            .toArrow()
        )
    return sample.sort_by("draw").combine_chunks()


def _deduplicate_by_id(df: DataFrame) -> DataFrame:
    payload = F.struct(*[name for name in df.columns if name != "doc_id"])
    return (
        df.groupBy("doc_id").agg(F.max(payload).alias("row")).select("doc_id", "row.*")
    )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def shuffled_epochs(
    batches: Sequence[Batch], min_epochs: int, min_steps: int
) -> Iterator[Batch]:
    """Iterate over batches with a seeded shuffle per epoch, until both minimums are met."""
    rng = np.random.default_rng(0)
    n_steps = max(min_epochs * len(batches), min_steps)
    indices = (i for _ in range(n_steps) for i in rng.permutation(len(batches)))
    return (batches[i] for i in islice(indices, n_steps))


class Adagrad:
    """AdaGrad optimizer with L2 weight decay. Updates the weights in place."""

    def __init__(self, weights: np.ndarray, rate: float, decay: float):
        self._weights = weights
        self._rate = rate
        self._decay = decay
        self._squares = np.ones_like(weights)

    def step(
        self, gradient: np.ndarray, columns: np.ndarray | slice = slice(None)
    ) -> None:
        """Apply one gradient update to the given weight columns, which must be distinct."""
        gradient = gradient + self._decay * self._weights[..., columns]
        self._squares[..., columns] = sum_squares = (
            self._squares[..., columns] + gradient**2
        )
        self._weights[..., columns] -= self._rate * gradient / np.sqrt(sum_squares)
