"""Toxic span detection with a linear-chain conditional random field (Lafferty et al., 2001).

The CRF tags each token as clean or toxic based on the word, its stems and the neighbouring tags.
Forward-backward computes each token's marginal probability. Runs of high-probability tokens form
the toxic spans, and logistic regression combines the probabilities into a document score.

Training uses token-level labels, taken from annotated spans where available. Documents with only a
document-level label are weakly supervised: a token in a toxic document is labelled toxic if its
word or stem is a *cue*, one with a strong, statistically significant association with toxicity.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm import linear_chain
from landfall.llm.batches import (
    sizes_to_offsets,
    map_slices,
    rebatch_by_bytes,
    release_memory,
)
from landfall.llm.corpus import text_or_empty
from landfall.llm.training import (
    MAX_BYTES,
    MAX_ROWS,
    Adagrad,
    sample_labelled_documents,
    shuffled_epochs,
    sigmoid,
)

THRESHOLD = 0.5
SPANS_SCHEMA = "array<struct<start: int, end: int>>"

_TOKEN_PATTERN = re.compile(r"\w+")
_STEM_LENGTHS = range(3, 10)
# A cue's minimum toxic document count, and minimum fraction of occurrences in toxic documents.
_CUE_DOCS, _CUE_PRECISION = 3, 0.75
# Scoring ignores tokens below this probability, so length alone can't make a document toxic.
_FAINT = 0.05
_BATCH_DOCS = 64
_SPAN_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))


class Tokens(NamedTuple):
    """Dictionary-encoded tokens for a batch of texts.

    Text `i` is `codes[bounds[i]:bounds[i + 1]]`, where each code indexes the lowercased `words`.
    """

    words: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that each token belongs to."""
        return np.repeat(
            np.arange(len(self.bounds) - 1, dtype=np.int32), np.diff(self.bounds)
        )

    def starts_text(self) -> np.ndarray:
        """Return a mask of the first token in each text."""
        return np.diff(self.owners(), prepend=-1) > 0


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted CRF toxicity model.

    `known` holds the vocabularies of terms labelled toxic in training: one for words, then one per
    stem length. Their size is bounded by the sample. `weights` holds the bias, the transition
    weight, and then, per vocabulary, an out-of-vocabulary weight followed by one weight per term.
    `calibration` holds the coefficients for the output of `_summarize_token_scores`.
    """

    known: list[list[str]]
    weights: np.ndarray
    calibration: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `score`, the probability that a document is toxic, and its toxic `spans`.

        Spans are `[start, end)` ranges of zero-based code point offsets. Each row is scored only
        on its full text, regardless of id. A null or empty text has no spans and gets the baseline
        score of a text with no evidence of toxicity. A model trained without toxic tokens detects
        none.
        """
        prediction = self._verdict()
        return docs.withColumns(
            {"score": prediction["score"], "spans": prediction["spans"]}
        )

    def keep(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score below `threshold`, unchanged."""
        return docs.filter(self._verdict()["score"] < threshold)

    def features(self, words: pa.Array) -> np.ndarray:
        """Return each word's feature indices into `weights`, one row per vocabulary in `known`."""
        offsets = 2 + sizes_to_offsets([1 + len(vocab) for vocab in self.known])
        rows = [
            offset
            + 1
            + pc.index_in(terms, pa.array(vocab, terms.type)).fill_null(-1).to_numpy()
            for offset, vocab, terms in zip(
                offsets.tolist(), self.known, _iter_words_and_stems(words)
            )
        ]
        return np.stack(rows)

    def marginals(
        self, features: np.ndarray, tokens: Tokens
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return P(token is toxic) and P(token and its predecessor are both toxic) per token."""
        emissions = self.weights[0] + self.weights[features].sum(axis=0)
        return linear_chain.marginals(
            emissions[tokens.codes], self.weights[1], tokens.starts_text()
        )

    def _verdict(self) -> Column:
        result_type = f"struct<score: double, spans: {SPANS_SCHEMA}>"
        return map_slices(lambda: self._judge, result_type, text_or_empty())

    def _judge(self, texts: pa.Array) -> pa.Array:
        tokens = _tokenize(texts)
        token_probs, _ = self.marginals(self.features(tokens.words), tokens)
        spans = [[] for _ in texts]
        is_toxic = token_probs >= 0.5
        for i in np.unique(tokens.owners()[is_toxic]):
            spans[i] = _extract_toxic_spans(
                texts[i].as_py(), is_toxic[tokens.bounds[i] : tokens.bounds[i + 1]]
            )
        scores = sigmoid(
            _summarize_token_scores(token_probs, tokens) @ self.calibration
        )
        return pa.StructArray.from_arrays(
            [scores, pa.array(spans, _SPAN_TYPE)], ["score", "spans"]
        )


def fit(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = MAX_ROWS,
    max_bytes: int = MAX_BYTES,
) -> ToxicityModel:
    """Fit a model on `labels` with the columns `doc_id`, `label` (1 = toxic) and optional `spans`.

    Spans use the format returned by `score`. Toxic documents with null spans are labelled using
    cue words. Training uses a sample of at most `max_rows` documents and `max_bytes` of text.
    """
    spans = (F.col("spans") if "spans" in labels.columns else F.lit(None)).cast(
        SPANS_SCHEMA
    )
    label = F.col("label").try_cast("int").alias("label")
    annotations = labels.select("doc_id", label, spans.alias("spans"))
    model = _fit_sample(
        sample_labelled_documents(docs, annotations, max_rows, max_bytes)
    )
    release_memory()
    return model


def _fit_sample(sample: pa.Table) -> ToxicityModel:
    is_toxic = sample["label"].to_numpy() == 1
    tokens = _tokenize_sample(sample)
    release_memory()
    tags = _label_tokens(sample, tokens, is_toxic)

    toxic_words = tokens.words.take(np.unique(tokens.codes[tags]))
    vocabs = [
        terms.drop_null().unique().to_pylist()
        for terms in _iter_words_and_stems(toxic_words)
    ]
    weights = np.zeros(2 + sum(1 + len(vocab) for vocab in vocabs))
    weights[0] = np.log((tags.sum() + 1e-6) / (len(tags) + 1))
    model = ToxicityModel(vocabs, weights, np.zeros(0))
    get_batch = partial(_slice_batch, model.features(tokens.words), tokens, tags)
    batch_starts = range(0, len(sample), _BATCH_DOCS)
    optimizer = Adagrad(weights, rate=0.7, decay=1e-3)
    for start in shuffled_epochs(batch_starts, 3, 150):
        optimizer.step(gradient(model, *get_batch(start)))

    batches = map(get_batch, batch_starts)
    summaries = [
        _summarize_token_scores(model.marginals(features, batch)[0], batch)
        for features, batch, _ in batches
    ]
    return replace(model, calibration=_calibrate(summaries, is_toxic))


def gradient(
    model: ToxicityModel, features: np.ndarray, tokens: Tokens, tags: np.ndarray
) -> np.ndarray:
    """Compute the negative log-likelihood gradient: expected minus observed feature counts."""
    token_probs, pair_probs = model.marginals(features, tokens)
    residuals = np.bincount(tokens.codes, token_probs - tags, features.shape[1])
    grad = np.zeros(len(model.weights))
    grad += np.bincount(features.ravel(), np.tile(residuals, len(features)), len(grad))
    grad[0] = residuals.sum()
    grad[1] = pair_probs.sum() - (tags & np.roll(tags, 1) & ~tokens.starts_text()).sum()
    return grad


def _tokenize(texts: pa.Array) -> Tokens:
    tokenized = [_TOKEN_PATTERN.findall(text) for text in texts.to_pylist()]
    encoded = pa.array(
        list(chain.from_iterable(tokenized)), pa.large_string()
    ).dictionary_encode()
    offsets = sizes_to_offsets([len(tokens) for tokens in tokenized])
    return Tokens(
        pc.utf8_lower(encoded.dictionary), encoded.indices.to_numpy(), offsets
    )


def _tokenize_sample(sample: pa.Table) -> Tokens:
    """Tokenize the sample in batches and merge their dictionaries so each word has one code."""
    parts = [_tokenize(pa.array([], pa.string()))]
    parts += [
        _tokenize(batch["text"])
        for batch in rebatch_by_bytes(sample.to_batches(), "text")
    ]
    encoded = pa.concat_arrays([part.words for part in parts]).dictionary_encode()
    code_maps = np.split(
        encoded.indices.to_numpy(), np.cumsum([len(part.words) for part in parts])
    )
    codes = np.concatenate(
        [code_map[part.codes] for code_map, part in zip(code_maps, parts)]
    )
    sizes = np.concatenate([np.diff(part.bounds) for part in parts])
    return Tokens(encoded.dictionary, codes, sizes_to_offsets(sizes))


def _iter_words_and_stems(words: pa.Array) -> Iterator[pa.Array]:
    """Yield the words, then their prefixes of each stem length (null unless the word is longer)."""
    yield words
    lengths = pc.utf8_length(words)
    for length in _STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(words, 0, length)
        yield pc.if_else(pc.greater(lengths, length), stems, None)


def _label_tokens(sample: pa.Table, tokens: Tokens, is_toxic: np.ndarray) -> np.ndarray:
    tags = _find_cue_words(tokens, is_toxic)[tokens.codes] & is_toxic[tokens.owners()]
    for i in np.flatnonzero(is_toxic & sample["spans"].is_valid().to_numpy()):
        starts, ends = _find_token_offsets(sample["text"][i].as_py())
        doc_tags = tags[tokens.bounds[i] : tokens.bounds[i + 1]]
        doc_tags[:] = False
        for span in sample["spans"][i].as_py():
            doc_tags |= (starts < span["end"]) & (ends > span["start"])
    return tags


def _find_cue_words(tokens: Tokens, is_toxic: np.ndarray) -> np.ndarray:
    """Return a mask of words that are cues or have a cue stem. Words count once per document."""
    is_cue = np.zeros(len(tokens.words), bool)
    texts = np.split(tokens.codes, tokens.bounds[1:-1])
    toxic_docs, clean_docs = (
        [
            np.unique(text)
            for text in _deduplicate_texts([texts[i] for i in np.flatnonzero(mask)])
        ]
        for mask in (is_toxic, ~is_toxic)
    )
    if not toxic_docs or not clean_docs:
        return is_cue
    doc_freqs = [
        np.bincount(np.concatenate(docs), minlength=len(is_cue))
        for docs in (toxic_docs, clean_docs)
    ]
    base_rate = doc_freqs[0].sum() / (doc_freqs[0].sum() + doc_freqs[1].sum())
    for terms in _iter_words_and_stems(tokens.words):
        term_ids = terms.dictionary_encode().indices.fill_null(-1).to_numpy() + 1
        n_toxic, n_clean = (np.bincount(term_ids, freqs) for freqs in doc_freqs)
        toxic_term_ids = np.concatenate(
            [np.unique(term_ids[text]) for text in toxic_docs]
        )
        has_min_support = (
            np.bincount(toxic_term_ids, minlength=len(n_toxic)) >= _CUE_DOCS
        )
        precision = np.clip(n_toxic / np.maximum(n_toxic + n_clean, 1), 1e-9, 1 - 1e-9)
        llr = n_toxic * np.log(precision / base_rate) + n_clean * np.log(
            (1 - precision) / (1 - base_rate)
        )
        # Multiple testing: among n candidates, the log-likelihood ratio reaches ~log(n) by chance.
        n_candidates = (1 + len(_STEM_LENGTHS)) * (n_toxic + n_clean >= _CUE_DOCS).sum()
        is_significant = llr >= np.log1p(n_candidates)
        is_precise = precision >= max(_CUE_PRECISION, base_rate)
        is_cue |= (has_min_support & is_significant & is_precise)[term_ids] & (
            term_ids > 0
        )
    return is_cue


def _deduplicate_texts(texts: list[np.ndarray]) -> Iterator[np.ndarray]:
    """Drop near-duplicate texts and repeated passages, whose words would become spurious cues."""
    is_seen = np.zeros(16 * sum(map(len, texts)) + 1009, bool)
    for text in texts:
        words = text.astype(np.int64)
        trigram_hashes = (
            words * 1_000_003 + np.roll(words, 1)
        ) * 998_244_353 + np.roll(words, -1)
        buckets = trigram_hashes % len(is_seen)
        if 2 * is_seen[buckets].sum() < len(text):
            yield text[~is_seen[buckets]]
        is_seen[buckets] = True


def _slice_batch(
    features: np.ndarray, tokens: Tokens, tags: np.ndarray, first: int
) -> tuple:
    """Slice a mini-batch of features, tokens and tags from text `first`, dropping unused words."""
    offsets = tokens.bounds[first : first + _BATCH_DOCS + 1]
    word_ids, codes = np.unique(
        tokens.codes[offsets[0] : offsets[-1]], return_inverse=True
    )
    batch_tokens = Tokens(tokens.words.take(word_ids), codes, offsets - offsets[0])
    return features[:, word_ids], batch_tokens, tags[offsets[0] : offsets[-1]]


def _summarize_token_scores(token_probs: np.ndarray, tokens: Tokens) -> np.ndarray:
    """Aggregate token probabilities into one row of calibration features per text.

    The features are an intercept, the maximum token probability, and the log1p of the expected
    count and percentage of toxic tokens.
    """
    n_tokens = np.diff(tokens.bounds)
    meets_cutoff = token_probs >= _FAINT
    text_indices = tokens.owners()[meets_cutoff]
    max_probs = np.zeros(len(n_tokens))
    np.maximum.at(max_probs, text_indices, token_probs[meets_cutoff])
    expected_count = np.bincount(text_indices, token_probs[meets_cutoff], len(n_tokens))
    expected_pct = 100 * expected_count / np.maximum(n_tokens, 1)
    return np.stack(
        [np.ones(len(n_tokens)), max_probs, *np.log1p([expected_count, expected_pct])],
        axis=1,
    )


def _calibrate(summaries: list[np.ndarray], is_toxic: np.ndarray) -> np.ndarray:
    """Fit a logistic regression with non-negative feature weights by coordinate descent.

    The constraint ensures that more evidence never lowers a score. Weights are weakly regularized
    towards a prior under which one high-probability token makes a document toxic.
    """
    prior = np.array([-4.0, 6.0, 1.0, 1.0])
    l2_penalty = 0.1
    features = np.vstack([np.zeros((0, len(prior))), *summaries])
    weights = prior.copy()
    for _ in range(100):
        for i, column in enumerate(features.T):
            scores = sigmoid(features @ weights)
            grad = column @ (scores - is_toxic) + l2_penalty * (weights[i] - prior[i])
            curvature = column**2 @ (scores * (1 - scores)) + l2_penalty
            weights[i] -= np.clip(grad / curvature, -1, 1)
            weights[1:] = np.maximum(weights[1:], 0)
    return weights


def _find_token_offsets(text: str) -> np.ndarray:
    """Return the start and end offsets of the tokens in a text."""
    return (
        np.array([match.span() for match in _TOKEN_PATTERN.finditer(text)], int)
        .reshape(-1, 2)
        .T
    )


def _extract_toxic_spans(text: str, is_toxic: np.ndarray) -> list[tuple[int, int]]:
    starts, ends = _find_token_offsets(text)
    boundaries = np.flatnonzero(np.diff(is_toxic, prepend=False, append=False))
    return list(
        zip(starts[boundaries[::2]].tolist(), ends[boundaries[1::2] - 1].tolist())
    )
