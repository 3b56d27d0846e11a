"""Minimizer sampling: select a subset of suffixes that represents every window of a text.

A window's *anchor* (minimizer) is the position in it whose prefix has the smallest hash (Roberts
et al., 2004). This depends only on the window's content, so identical windows have their anchors
at the same offset, and adjacent windows usually share an anchor.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from staylake.llm.arrays import hash_spans, hash_windows, runs

_WINDOW_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class WindowShape:
    """Minimizer parameters for windows of ``length`` bytes."""

    length: int

    @property
    def lead(self) -> int:
        """Length of an anchor's prefix: the bytes guaranteed to lie within all of its windows."""
        return -(-self.length // 3)

    @property
    def reach(self) -> int:
        """Number of candidate anchor offsets in a window."""
        return self.length - self.lead + 1


class Anchors(NamedTuple):
    """Parallel arrays of each anchor's prefix hash (``lead``) and ``count`` windows from ``start``.

    ``before`` is the anchor's byte offset within its first window.
    """

    lead: np.ndarray
    start: np.ndarray
    count: np.ndarray
    before: np.ndarray


def find_anchors(
    data: np.ndarray, offsets: np.ndarray, shape: WindowShape
) -> Iterator[Anchors]:
    """Yield the anchors of all windows that do not cross a text boundary in ``offsets``."""
    boundaries = np.concatenate([offsets, offsets - shape.length + 1])
    for base in range(0, len(data) - shape.length + 1, _WINDOW_BATCH_SIZE):
        chunk = data[base : base + _WINDOW_BATCH_SIZE + shape.length - 1]
        prefix_hashes = hash_windows(chunk, shape.lead)
        anchors = _sliding_window_argmin(prefix_hashes, shape.reach)
        chunk_boundaries = (
            boundaries[(boundaries > base) & (boundaries < base + len(anchors))] - base
        )
        starts = np.union1d(runs(anchors)[0], chunk_boundaries)
        counts = np.diff(starts, append=len(anchors))
        bytes_left = (
            offsets[np.searchsorted(offsets, base + starts, "right")] - base - starts
        )
        starts = starts[bytes_left >= shape.length]
        counts = counts[bytes_left >= shape.length]
        keep_mask = ~_find_redundant_anchors(
            chunk, prefix_hashes[anchors[starts]], starts, counts, shape.length
        )
        starts = starts[keep_mask]
        counts = counts[keep_mask]
        yield Anchors(
            prefix_hashes[anchors[starts]],
            base + starts,
            counts,
            anchors[starts] - starts,
        )


def _sliding_window_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the argmin of each window of ``width`` hashes, comparing only the upper 32 bits."""
    packed = hashes & np.uint64(0xFFFFFFFF00000000) | np.arange(
        len(hashes), dtype=np.uint64
    )
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        packed = np.minimum(packed[:-step], packed[step:])
        current_width += step
    return packed.astype(np.int32)


def _find_redundant_anchors(
    chunk: np.ndarray,
    prefix_hashes: np.ndarray,
    starts: np.ndarray,
    counts: np.ndarray,
    length: int,
) -> np.ndarray:
    """Return a mask of the anchors that can be dropped from periodic text.

    Periodic text has an anchor in every period, all with identical windows. Keeping the first, the
    last and one per window length is enough: they match each other and cover the same bytes.
    """
    is_repeat = (prefix_hashes[1:] == prefix_hashes[:-1]) & (
        starts[1:] == starts[:-1] + counts[:-1]
    )
    is_redundant = np.zeros(len(starts), bool)
    if is_repeat.any():
        span_hashes = hash_spans(chunk, starts, counts + length - 1)
        is_repeat &= span_hashes[1:] == span_hashes[:-1]
        in_same_bucket = starts[1:-1] // length == starts[:-2] // length
        is_redundant[1:-1] = is_repeat[:-1] & is_repeat[1:] & in_same_bucket
    return is_redundant
