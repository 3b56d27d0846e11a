"""SimHash fingerprints of word windows (Charikar, 2002) and exact Hamming radius search."""

from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa

from staylake.llm.arrays import lengths_to_offsets, concat_ranges
from staylake.llm.words import split_normalized_words

_BLOCKS, _BLOCK_BITS = 4, 16
_MAX_WORD_LENGTH = 16


class WeightedShingles:
    """Ordered shingle hashes and weights for a batch of texts. Text n starts at ``bounds[n]``."""

    def __init__(self, texts: pa.Array, width: int):
        words = split_normalized_words(texts)
        shingles = words.shingles(width)
        cum_lengths = lengths_to_offsets(
            np.minimum(words.lengths, _MAX_WORD_LENGTH)
        ).astype(np.int32)
        self.hashes = shingles.hashes
        self.weights = (
            cum_lengths[shingles.starts + width] - cum_lengths[shingles.starts]
        )
        self.bounds = np.searchsorted(shingles.owners, np.arange(len(texts) + 1))

    def fingerprints(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute each window's SimHash from prefix sums of the weighted bit votes.

        The windows must be in ascending order.
        """
        positions = covered_positions(starts, ends)
        bits = (
            np.unpackbits(self.hashes[positions].view(np.uint8))
            .reshape(-1, 64)
            .view(np.int8)
        )
        votes = np.zeros((len(positions) + 1, 64), np.int32)
        np.cumsum((2 * bits - 1) * self.weights[positions, None], axis=0, out=votes[1:])
        totals = (
            votes[np.searchsorted(positions, ends)]
            - votes[np.searchsorted(positions, starts)]
        )
        return np.packbits(totals > 0).view(np.uint64)

    def bag(self, start: int, end: int) -> Counter:
        """Return the total weight of each shingle in a window."""
        totals, window = Counter(), slice(start, end)
        for shingle, weight in zip(
            self.hashes[window].tolist(), self.weights[window].tolist()
        ):
            totals[shingle] += weight
        return totals


def covered_positions(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the distinct positions covered by the windows, which must be in ascending order."""
    clipped_starts = np.maximum(starts, np.concatenate([[0], ends[:-1]]))
    return concat_ranges(clipped_starts, ends - clipped_starts)


def find_pairs_within_radius(
    left: np.ndarray, right: np.ndarray, radius: int
) -> np.ndarray:
    """Return all index pairs within Hamming distance ``radius``, as an array of shape (2, n).

    A matching pair differs by at most ``radius // _BLOCKS`` bits in at least one block. The smaller
    side probes the other side's sorted blocks with every value within that distance of its own.
    """
    if len(left) > len(right):
        return find_pairs_within_radius(right, left, radius)[::-1]
    masks = _bit_flip_masks(radius // _BLOCKS)
    encoded_pairs = []
    for block in range(_BLOCKS):
        left_keys, right_keys = (
            side.view(np.uint16)[block::_BLOCKS] for side in (left, right)
        )
        order = np.argsort(right_keys, kind="stable")
        is_present = np.zeros(1 << _BLOCK_BITS, bool)
        is_present[right_keys] = True
        probes = left_keys[:, None] ^ masks
        query_idx, mask_idx = np.nonzero(is_present[probes])
        lo = np.searchsorted(right_keys, probes[query_idx, mask_idx], "left", order)
        hi = np.searchsorted(right_keys, probes[query_idx, mask_idx], "right", order)
        left_idx = np.repeat(query_idx, hi - lo)
        right_idx = order[concat_ranges(lo, hi - lo)]
        is_match = np.bitwise_count(left[left_idx] ^ right[right_idx]) <= radius
        encoded_pairs.append(left_idx[is_match] * len(right) + right_idx[is_match])
    return np.stack(
        np.divmod(np.unique(np.concatenate(encoded_pairs)), max(len(right), 1))
    )


@cache
def _bit_flip_masks(bits: int) -> np.ndarray:
    values = np.arange(1 << _BLOCK_BITS).astype(np.uint16)
    return values[np.bitwise_count(values) <= bits]
