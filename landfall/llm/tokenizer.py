"""Tokenize texts using a Hugging Face `tokenizers` file."""

import os
from collections.abc import Callable, Iterable
from functools import partial
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from landfall.llm import chunks
from landfall.llm.batches import ID_TYPE, to_binary_array, sizes_to_offsets, buffers

_WORDS_PER_CALL = 64
# An optional space, then Latin, Greek or Cyrillic letters. The pre-tokenizer never splits these.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ώЀ-џ]+$"
# A byte-level vocabulary maps these bytes to themselves, and all others to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


class DocumentEncoder:
    """Encodes each text as `tokenizers` would, without adding special tokens, and appends `end_id`.

    Byte-level BPE never merges across words, so each distinct word is encoded once and cached.
    Other tokenizers fall back to encoding the full texts.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._end_id = end_id
        self._added = tokenizer.get_added_tokens_decoder()
        use_word_cache = _is_byte_level_bpe(tokenizer)
        self._table = (
            chunks.ChunkCache(_WordSegmenter(tokenizer)) if use_word_cache else None
        )

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets that delimit each text."""
        data, offsets = buffers(
            self._words(texts) if self._table else self._whole(texts)
        )
        offsets = offsets // ID_TYPE.itemsize
        ids = np.insert(data.view(ID_TYPE), offsets[1:], self._end_id)
        return ids, offsets + np.arange(len(offsets))

    def _whole(self, texts: pa.Array) -> pa.Array:
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return pa.array(
            [np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encodings],
            pa.binary(),
        )

    def _words(self, texts: pa.Array) -> pa.Array:
        data, offsets = buffers(texts)
        is_boundary = _find_safe_word_boundaries(data)
        for token in self._added.values():
            contains_token = pc.match_substring(texts, token.content).to_numpy(
                zero_copy_only=False
            )
            for i in np.flatnonzero(contains_token):
                is_boundary[offsets[i] : offsets[i + 1]] = False
        words = chunks.split_into_chunks(data, offsets, is_boundary)
        return chunks.concat_chunk_ids(
            self._table.ids_of(words.distinct), words.codes, words.bounds
        )


def broadcast_encoder(
    spark: SparkSession, path: str, end_id: int
) -> Callable[[], DocumentEncoder]:
    """Broadcast a local tokenizer file and return a factory that builds its encoder in a task."""
    tokenizer_json = spark.sparkContext.broadcast(
        Path(path).read_text(encoding="utf-8")
    )
    return lambda: DocumentEncoder(tokenizer_json.value, end_id)


class _WordSegmenter:
    """Batch-encodes words with a byte-level tokenizer and splits the resulting ids by word."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._bare_model = Tokenizer(tokenizer.model)
        is_printable = np.isin(np.arange(256), _PRINTABLE_BYTES)
        self._letters = np.where(
            is_printable, np.arange(256), 255 + np.cumsum(~is_printable)
        )
        self._fence = chr(self._letters[0])
        vocabulary = tokenizer.get_vocab()
        added_tokens = tokenizer.get_added_tokens_decoder()
        self._fence_id = vocabulary[self._fence]
        added_texts = pa.array(
            [token.content for token in added_tokens.values()], pa.string()
        )
        self._can_fence = (
            "".join(vocabulary).count(self._fence) == 1
            and not tokenizer.model.ignore_merges
            and not pc.any(pc.match_substring_regex(added_texts, r"^[ \pL]*$")).as_py()
        )
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._token_bytes[list(added_tokens)] = pc.binary_length(added_texts).to_numpy()

    def __call__(self, raw_words: list[bytes]) -> list[bytes]:
        words = pa.array(raw_words, pa.large_string())
        encoded = np.empty(len(raw_words), object)
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        is_plain = is_plain & self._can_fence
        for mask, encode in (
            (is_plain, self._encode_fenced),
            (~is_plain, self._encode_any),
        ):
            subset = words.filter(mask)
            ids = encode(subset)
            id_offsets = np.searchsorted(
                sizes_to_offsets(self._token_bytes[ids]), buffers(subset)[1]
            )
            ids_per_word = to_binary_array(ids, id_offsets * ID_TYPE.itemsize)
            encoded[mask] = ids_per_word.to_numpy(zero_copy_only=False)
        return encoded.tolist()

    def _encode_any(self, words: pa.Array) -> np.ndarray:
        starts = range(0, len(words), _WORDS_PER_CALL)
        batches = (words.slice(start, _WORDS_PER_CALL).to_pylist() for start in starts)
        return _encode_to_ids(self._tokenizer, batches, is_pretokenized=True)

    def _encode_fenced(self, words: pa.Array) -> np.ndarray:
        """Encode NUL-delimited words directly with the BPE model; no merge crosses a NUL byte.

        This skips pre-tokenization, which costs more than the merges.
        """
        data, offsets = buffers(words)
        delimited = self._letters.astype("<u2")[np.insert(data, offsets[1:], 0)]
        text = delimited.tobytes().decode("utf-16-le")
        batch_offsets = [
            *(offsets + np.arange(len(offsets)))[::_WORDS_PER_CALL],
            len(text),
        ]
        ids = _encode_to_ids(
            self._bare_model,
            (text[start:end] for start, end in pairwise(batch_offsets)),
        )
        return ids[ids != self._fence_id]


def _encode_to_ids(
    tokenizer: Tokenizer, inputs: Iterable, **options: bool
) -> np.ndarray:
    encode = partial(tokenizer.encode_batch_fast, add_special_tokens=False, **options)
    return np.fromiter(
        chain.from_iterable(encode([item])[0].ids for item in inputs), ID_TYPE
    )


def _is_byte_level_bpe(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer is a plain byte-level BPE, with one character per byte."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and None not in map(model.token_to_id, ByteLevel.alphabet())
    )


def _find_safe_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes before which the byte-level pre-tokenizer splits in any context.

    These are an ASCII non-letter after an ASCII letter, and a space or newline after
    non-whitespace. The pre-tokenizer still applies any boundaries missed here.
    """
    is_letter = ((data | 0x20) - ord("a")) < 26
    is_non_whitespace = data > ord(" ")
    # In UTF-8, non-ASCII whitespace is two bytes starting with C2, or three starting with E1-E3.
    is_non_whitespace[1:] &= data[:-1] != 0xC2
    is_non_whitespace[2:] &= (data[:-2] - 0xE1) > 2
    is_separator = (data == ord(" ")) | (data == ord("\n"))
    is_boundary = np.zeros(len(data), bool)
    is_boundary[1:] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    is_boundary[1:] |= is_non_whitespace[:-1] & is_separator[1:]
    return is_boundary
