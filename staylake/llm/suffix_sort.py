"""Suffix sorting and duplicate window detection within a single bucket."""

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from staylake.llm.anchors import WindowShape
from staylake.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    runs,
    to_bytes_and_offsets,
)


def multikey_quicksort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort a matrix's rows lexicographically (Bentley and Sedgewick, 1997).

    Each segment is partitioned three ways on the token at its current depth, and only the partition
    equal to the pivot advances to the next token. Each step is vectorized over all active segments.
    """
    order = np.arange(len(keys))
    rng = np.random.default_rng(0)
    starts, sizes, depths = np.array([[0], [len(keys)], [0]])
    while (is_active := (sizes > 1) & (depths < keys.shape[1])).any():
        starts = starts[is_active]
        sizes = sizes[is_active]
        depths = depths[is_active]
        positions = concat_ranges(starts, sizes)
        segment_ids = lengths_to_segment_ids(sizes)
        tokens = keys[order[positions], depths[segment_ids]]
        pivots = tokens[lengths_to_offsets(sizes)[:-1] + rng.integers(sizes)][
            segment_ids
        ]
        partition_ids = 3 * segment_ids + (tokens >= pivots) + (tokens > pivots)
        order[positions] = order[positions[np.argsort(partition_ids, kind="stable")]]
        counts = np.bincount(partition_ids, minlength=3 * len(sizes)).reshape(-1, 3)
        starts = (starts[:, None] + counts.cumsum(axis=1) - counts).ravel()
        sizes = counts.ravel()
        depths = (depths[:, None] + [0, 1, 0]).ravel()
    return order


class _SuffixArray:
    """A sparse suffix array over the given positions, sorted by each suffix's first ``width`` bytes."""

    def __init__(self, data: np.ndarray, positions: np.ndarray, width: int):
        padded_width = 8 * (width // 8 + 1)
        prefixes = sliding_window_view(np.pad(data, (0, padded_width)), padded_width)[
            positions
        ]
        order = multikey_quicksort(prefixes.view(">u8").astype(np.uint64))
        is_mismatch = prefixes[order[1:]] != prefixes[order[:-1]]
        is_mismatch[:, -1] = True
        self._common = np.concatenate([[0], is_mismatch.argmax(axis=1)])
        self._ranks = np.argsort(order)

    def classes(self, prefix_length: int, indices: np.ndarray) -> np.ndarray:
        """Return class ids that group the given suffixes by their first ``prefix_length`` bytes."""
        return np.cumsum(self._common < prefix_length)[self._ranks[indices]]


def repeated_windows(
    contexts: pa.Array, anchor_offsets: np.ndarray, shape: WindowShape
) -> np.ndarray:
    """Return a boolean mask of the windows that occur more than once in this bucket.

    Entry ``[n, d]`` refers to the window that starts d bytes before anchor n. A context holds the
    bytes covered by an anchor's windows. Equal windows match both in the d bytes before their
    anchors and in the remaining bytes, so the suffixes are sorted in both directions.
    """
    encoded = contexts.dictionary_encode()
    context_ids, (data, offsets) = encoded.indices.to_numpy(), to_bytes_and_offsets(
        encoded.dictionary
    )
    max_offsets = np.zeros(len(offsets) - 1, np.int64)
    max_offsets[context_ids] = anchor_offsets
    anchors = offsets[:-1] + max_offsets
    forward = _SuffixArray(data, anchors, shape.length)
    backward = _SuffixArray(data[::-1], len(data) - anchors, shape.reach)
    min_offsets = shape.length - (offsets[1:] - anchors)
    is_duplicate_context = np.bincount(context_ids) > 1
    is_duplicate = np.zeros((shape.reach, len(anchors)), bool)
    for offset in range(shape.reach):
        candidates = np.flatnonzero((min_offsets <= offset) & (offset <= max_offsets))
        class_ids = forward.classes(shape.length - offset, candidates) << 32
        class_ids |= backward.classes(offset, candidates)
        order = np.argsort(class_ids)
        _, sizes = runs(class_ids[order])
        is_duplicate[offset, candidates[order]] = (
            np.repeat(sizes > 1, sizes) | is_duplicate_context[candidates[order]]
        )
    return is_duplicate.T[context_ids]
