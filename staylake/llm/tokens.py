"""Tokenization using a ``tokenizers`` file, with a per-worker cache of encoded words."""

import json
import os
import string
from dataclasses import dataclass
from pathlib import Path
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from staylake.llm.arrays import to_binary_array, to_bytes_and_offsets
from staylake.llm.words import is_space

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Per-worker LRU cache limits: maximum entries and maximum bytes per word (about 25 MB in total).
_REMEMBERED_WORDS, _REMEMBERED_BYTES = 600_000, 40
_WORDS_PER_CALL = 2000

_IS_PUNCTUATION = bytes(chr(byte) in string.punctuation for byte in range(256))


@dataclass(frozen=True)
class Vocabulary:
    """A broadcast tokenizer definition, with its vocabulary size and end-of-document token id."""

    definition: Broadcast
    size: int
    end_id: int

    @classmethod
    def load(
        cls, spark: SparkSession, path: str | None = None, end_id: int = 0
    ) -> "Vocabulary":
        """Load a tokenizer JSON file, defaulting to the byte-level BPE in ``$TOKENIZER_DIR``."""
        tokenizer_path = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        )
        definition = tokenizer_path.read_text("utf-8")
        vocab_size = (
            max(end_id, *Tokenizer.from_str(definition).get_vocab().values()) + 1
        )
        return cls(spark.sparkContext.broadcast(definition), vocab_size, end_id)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated 32-bit token ids of all texts and the offsets that delimit them.

        Each text is followed by ``end_id``. No other special tokens are added, and special token
        strings in the input are encoded as ordinary text.
        """
        token_ids, offsets = _get_encoder(self.definition).encode(texts)
        return np.insert(token_ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


class _Encoder:
    """Encodes word by word if the tokenizer splits at word boundaries, otherwise text by text."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _splits_at_word_boundaries(json.loads(definition))
        self._known = self._tokenize(pa.array([], pa.binary()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = to_bytes_and_offsets(texts)
        is_boundary = (
            _find_word_ends(data) if self._by_word else np.zeros(len(data) + 1, bool)
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(data, boundaries).dictionary_encode()
        token_bytes, word_offsets = to_bytes_and_offsets(
            self._ids_of(words.dictionary).take(words.indices)
        )
        return (
            token_bytes.view("<u4"),
            word_offsets[np.searchsorted(boundaries, offsets)] // 4,
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words as bytes, and update the LRU cache."""
        is_hit = pc.is_in(self._known["word"], words)
        hits = self._known.filter(is_hit)
        misses = words.filter(pc.invert(pc.is_in(words, hits["word"])))
        chunks = (
            misses.slice(start, _WORDS_PER_CALL)
            for start in range(0, len(misses), _WORDS_PER_CALL)
        )
        encoded = pa.concat_batches([hits, *map(self._tokenize, chunks)])
        cacheable = encoded.filter(
            pc.less_equal(pc.binary_length(encoded["word"]), _REMEMBERED_BYTES)
        )
        self._known = self._known.filter(pc.invert(is_hit))
        self._known = pa.concat_batches([cacheable, self._known]).slice(
            0, _REMEMBERED_WORDS
        )
        return encoded["ids"].take(pc.index_in(words, encoded["word"]))

    def _tokenize(self, words: pa.Array) -> pa.RecordBatch:
        texts = words.cast(pa.string()).to_pylist()
        encoding = self._tokenizer.encode(
            texts, is_pretokenized=True, add_special_tokens=False
        )
        byte_offsets = 4 * np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        token_ids = to_binary_array(
            np.array(encoding.ids, "<u4").view(np.uint8), byte_offsets
        )
        return pa.record_batch({"word": words, "ids": token_ids})


_encoders: WeakKeyDictionary[Broadcast, _Encoder] = WeakKeyDictionary()


def _get_encoder(definition: Broadcast) -> _Encoder:
    """Get or create this worker's encoder, which is cached until the worker drops the broadcast."""
    if definition not in _encoders:
        _encoders[definition] = _Encoder(definition.value)
    return _encoders[definition]


def _splits_at_word_boundaries(definition: dict) -> bool:
    """Return whether this is a plain byte-level tokenizer whose regex splits at word boundaries."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and all(token["special"] for token in definition.get("added_tokens", []))
    )


def _find_word_ends(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the byte offsets at which a word ends.

    A word ends where ASCII whitespace follows a character that is definitely not whitespace, or
    where ASCII punctuation follows an ASCII letter.
    """
    is_whitespace = is_space(data)
    may_end_whitespace = data <= 0x20
    # Non-ASCII whitespace in UTF-8 is two bytes starting with C2, or three starting with E1 to E3.
    may_end_whitespace[1:] |= data[:-1] == 0xC2
    may_end_whitespace[2:] |= data[:-2] - np.uint8(0xE1) <= 2
    is_word_end = np.zeros(len(data) + 1, bool)
    is_word_end[1:-1] = is_whitespace[1:] & ~may_end_whitespace[:-1]
    is_punctuation = np.frombuffer(data.tobytes().translate(_IS_PUNCTUATION), bool)
    is_word_end[1:-1] |= is_punctuation[1:] & (
        (data[:-1] | 0x20) - np.uint8(ord("a")) < 26
    )
    return is_word_end
