"""An index file that maps 64-bit keys to fixed-width records with a minimal perfect hash function.

The function is a cascade of bit arrays (Limasset, Rizk, Chikhi and Peterlongo, 2017). A key sets
its bit in the first level where it has no collision, and its slot is that bit's rank (the number
of set bits before it). Each level places about 60% of the remaining keys, so a lookup takes an
expected constant number of reads.

All numbers are little-endian. The file holds the number of levels and each level's size in words
(8 bytes each), then the words (``_WORD_DTYPE``), then one slot per key: a fingerprint and the
record.
"""

from collections.abc import Callable

import numpy as np

from staylake.llm.arrays import mix64, lengths_to_offsets

_WORD_DTYPE = np.dtype([("bits", "<u8"), ("set_before", "<u4")])
_BITS_PER_KEY = 2

# Reads one item of the given dtype at each byte offset.
Reader = Callable[[np.dtype, np.ndarray], np.ndarray]


def _make_slot_dtype(record_dtype: np.dtype) -> np.dtype:
    return np.dtype([("fingerprint", "<u8"), ("record", record_dtype)])


def _hash_to_bit_index(
    fingerprints: np.ndarray, level: int, num_words: int
) -> np.ndarray:
    return (mix64(fingerprints + np.uint64(level)) % np.uint64(64 * num_words)).astype(
        np.int64
    )


def build(keys: np.ndarray, records: np.ndarray) -> bytes:
    """Build the serialized index from distinct keys and their records."""
    if len(np.unique(keys)) < len(keys):
        raise ValueError("A perfect hash function needs distinct keys.")
    slots = np.empty(len(keys), _make_slot_dtype(records.dtype))
    slots["fingerprint"], slots["record"] = mix64(keys), records
    levels, slot_buffers = [], []
    while len(slots):
        num_words = -(-_BITS_PER_KEY * len(slots) // 64)
        bit_indices = _hash_to_bit_index(slots["fingerprint"], len(levels), num_words)
        bitmap = np.bincount(bit_indices, minlength=64 * num_words) == 1
        is_collision_free = bitmap[bit_indices]
        levels.append(np.packbits(bitmap, bitorder="little").tobytes())
        slot_buffers.append(
            slots[is_collision_free][
                np.argsort(bit_indices[is_collision_free])
            ].tobytes()
        )
        slots = slots[~is_collision_free]
    header = np.array([len(levels), *(len(level) // 8 for level in levels)], "<i8")
    words = np.empty(header[1:].sum(), _WORD_DTYPE)
    words["bits"] = np.frombuffer(b"".join(levels), "<u8")
    words["set_before"] = lengths_to_offsets(np.bitwise_count(words["bits"]))[:-1]
    return b"".join([header.tobytes(), words.tobytes(), *slot_buffers])


def find(
    read: Reader, keys: np.ndarray, record_dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Look up ``keys`` and return the indices of those found, along with their records.

    Unknown keys can also hash to a slot. The stored fingerprint rejects them with no false
    positives, because distinct keys always have distinct fingerprints.
    """
    slot_dtype = _make_slot_dtype(record_dtype)
    num_levels = int(read(np.dtype("<i8"), np.array([0]))[0])
    level_sizes = read(np.dtype([("header", "<i8", (1 + num_levels,))]), np.array([0]))[
        "header"
    ][0, 1:]
    level_offsets = (
        8
        + 8 * len(level_sizes)
        + _WORD_DTYPE.itemsize * lengths_to_offsets(level_sizes)
    )
    fingerprints = mix64(keys)
    slot_indices = np.full(len(keys), -1)
    for level, num_words in enumerate(level_sizes):
        pending = np.flatnonzero(slot_indices < 0)
        if not len(pending):
            break
        bit_indices = _hash_to_bit_index(fingerprints[pending], level, num_words)
        words = read(
            _WORD_DTYPE,
            level_offsets[level] + _WORD_DTYPE.itemsize * (bit_indices // 64),
        )
        bit_masks = np.uint64(1) << (bit_indices % 64).astype(np.uint64)
        rank = words["set_before"].astype(np.int64) + np.bitwise_count(
            words["bits"] & (bit_masks - 1)
        )
        slot_indices[pending] = np.where(words["bits"] & bit_masks, rank, -1)
    key_indices = np.flatnonzero(slot_indices >= 0)
    slots = read(
        slot_dtype, level_offsets[-1] + slot_dtype.itemsize * slot_indices[key_indices]
    )
    is_match = slots["fingerprint"] == fingerprints[key_indices]
    return key_indices[is_match], slots["record"][is_match]


def make_memory_reader(content: bytes) -> Reader:
    """Create a reader over a file loaded into memory, for bulk lookups."""
    data = np.frombuffer(content, np.uint8)
    return (
        lambda dtype, offsets: data[offsets[:, None] + np.arange(dtype.itemsize)]
        .ravel()
        .view(dtype)
    )


def make_random_access_reader(read_at: Callable[[int, int], bytes]) -> Reader:
    """Create a reader that fetches byte ranges via ``read_at(size, offset)``, for point lookups."""
    return lambda dtype, offsets: np.frombuffer(
        b"".join(read_at(dtype.itemsize, offset) for offset in offsets.tolist()), dtype
    )
