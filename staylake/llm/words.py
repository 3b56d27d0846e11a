"""Tokenize batches of texts into words and word shingles, represented as 64-bit hashes."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from staylake.llm.arrays import (
    GOLDEN_RATIO_64,
    hash_spans,
    mix64,
    lengths_to_segment_ids,
    to_bytes_and_offsets,
)

_IS_ALPHANUMERIC = np.array([byte > 0x7F or chr(byte).isalnum() for byte in range(256)])

# Sorted, half-open code point ranges for general, ideographic and full-width punctuation,
# and for scripts written without spaces (Thai and Lao; kana and Han).
_PUNCTUATION_RANGES = [
    (0x2000, 0x2070),
    (0x3000, 0x3040),
    (0xFEFF, 0xFF10),
    (0xFF1A, 0xFF21),
]
_UNSPACED_SCRIPT_RANGES = [(0x0E00, 0x0F00), (0x3040, 0xA000)]


@dataclass(frozen=True)
class Words:
    """Flat arrays of word ``hashes`` and byte ``lengths``. Text n starts at word ``bounds[n]``."""

    hashes: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    def shingles(self, width: int, whole_if_short: bool = False) -> "Shingles":
        """Hash every window of ``width`` consecutive words within each text.

        With ``whole_if_short``, a shorter non-empty text produces one shingle of all its words.
        """
        word_counts = np.diff(self.bounds)
        text_indices = lengths_to_segment_ids(word_counts)
        words_remaining = self.bounds[1:][text_indices] - np.arange(len(text_indices))
        hashes = self.hashes.copy()
        for shift in range(1, width):
            hashes *= GOLDEN_RATIO_64
            hashes[:-shift] += self.hashes[shift:] * (words_remaining[:-shift] > shift)
        is_start = words_remaining >= width
        if whole_if_short:
            is_start[self.bounds[:-1][word_counts > 0]] = True
        starts = np.flatnonzero(is_start)
        return Shingles(mix64(hashes[starts]), text_indices[starts], starts)


@dataclass(frozen=True)
class Shingles:
    """Shingle ``hashes`` in text order.

    ``owners`` holds each shingle's text index and ``starts`` holds the index of its first word.
    """

    hashes: np.ndarray
    owners: np.ndarray
    starts: np.ndarray


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes (space, tab, LF, VT, FF and CR)."""
    return (data == 0x20) | (data - np.uint8(0x09) <= 4)


def split_on_whitespace(texts: pa.Array) -> Words:
    """Tokenize on ASCII whitespace without normalization."""
    data, offsets = to_bytes_and_offsets(texts)
    return _extract_words(data, offsets, ~is_space(data))


def split_normalized_words(texts: pa.Array) -> Words:
    """Tokenize into lowercase words without punctuation. Unspaced scripts split per character."""
    data, offsets = to_bytes_and_offsets(pc.utf8_lower(texts))
    word_mask = _IS_ALPHANUMERIC[data]
    # The UTF-8 lead byte is C2 for Latin-1 punctuation and E0 to EF for three-byte characters.
    word_mask[np.flatnonzero(data == 0xC2)[:, None] + np.arange(2)] = False
    three_byte_indices = np.flatnonzero(data >> 4 == 0xE)[:, None] + np.arange(3)
    code_points = (data[three_byte_indices] & [0x0F, 0x3F, 0x3F]) @ [1 << 12, 1 << 6, 1]
    word_mask[three_byte_indices[_in_ranges(code_points, _PUNCTUATION_RANGES)]] = False
    unspaced_starts = three_byte_indices[
        _in_ranges(code_points, _UNSPACED_SCRIPT_RANGES), 0
    ]
    return _extract_words(
        data, offsets, word_mask, unspaced_starts, unspaced_starts + 3
    )


def _in_ranges(values: np.ndarray, ranges: list[tuple[int, int]]) -> np.ndarray:
    return np.searchsorted(np.ravel(ranges), values, "right") % 2 == 1


def _extract_words(
    data: np.ndarray,
    offsets: np.ndarray,
    word_mask: np.ndarray,
    *split_offsets: np.ndarray
) -> Words:
    """Hash the byte runs marked by ``word_mask``, split at text boundaries and ``split_offsets``."""
    is_continuation = np.zeros(len(data) + 1, bool)
    is_continuation[1:-1] = word_mask[:-1] & word_mask[1:]
    is_continuation[np.concatenate([offsets, *split_offsets])] = False
    starts = np.flatnonzero(word_mask & ~is_continuation[:-1])
    lengths = np.flatnonzero(word_mask & ~is_continuation[1:]) + 1 - starts
    return Words(
        hash_spans(data, starts, lengths), lengths, np.searchsorted(starts, offsets)
    )
