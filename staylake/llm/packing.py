"""Pack documents into training sequences with best-two-fit (Friesen and Langston, 1991).

Chunks of equal length are interchangeable, so bin packing runs on the length histogram, whose size
depends on the capacity rather than the corpus. Chunks are then ranked within each length and joined
to their planned slots. Packing is global, with no shard boundaries.
"""

import zlib
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.functions.sql import aliased_columns
from staylake.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)
from staylake.llm.corpus import select_id_and_text
from staylake.llm.tasks import Batches, Columns, blocks, map_batches
from staylake.llm.tokens import Vocabulary
from staylake.sources.folders import stored

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "first_sequence",
    "first_offset",
    "abreast",
)

# Salting for the per-length ranking: minimum number of salts and approximate max chunks per salt.
_LEAST_SALTS, _PIECES_PER_SALT = 256, 1_000_000


def pack_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = 2048,
    with_ids: bool = False,
) -> DataFrame:
    """Return one row per document chunk, with its ``sequence_id`` and ``offset`` in that sequence.

    A document is split only if it exceeds ``capacity`` tokens, including the EOS token; the first
    chunk holds the remainder. Each row has the chunk index (``piece``), its ``start`` in the
    document, its ``length``, ``ids_crc32`` (computed over the token IDs as little-endian 32-bit
    integers) and, if ``with_ids`` is set, the ``ids``. Null or empty text produces one chunk
    containing only the EOS token. Every row is packed, regardless of its document ID.
    """
    split_fn = partial(
        _tokenize_and_split, vocabulary=vocabulary, capacity=capacity, with_ids=with_ids
    )
    schema = f"{_PIECE_SCHEMA}, ids array<int>" if with_ids else _PIECE_SCHEMA
    return place_pieces(
        stored(map_batches(select_id_and_text(documents), split_fn, schema)), capacity
    )


def assemble_sequences(chunks: DataFrame) -> DataFrame:
    """Concatenate chunks into each sequence's ``ids``, with their ``doc_ids`` and ``offsets``."""
    sorted_parts = F.expr(
        "array_sort(collect_list(struct(offset, doc_id, ids))) AS parts"
    )
    columns = aliased_columns(
        ids="flatten(parts.ids)", doc_ids="parts.doc_id", offsets="parts.offset"
    )
    return (
        chunks.groupBy("sequence_id").agg(sorted_parts).select("sequence_id", *columns)
    )


def place_pieces(chunks: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to chunks with lengths from 1 to ``capacity``."""
    histogram = dict(chunks.groupBy("length").count().collect())
    plan = np.array(list(_plan_slots(histogram, capacity)), np.int64).reshape(
        -1, len(_SLOT_COLUMNS)
    )
    slots = chunks.sparkSession.createDataFrame(
        pa.table(dict(zip(_SLOT_COLUMNS, plan.T)))
    )
    placement_columns = aliased_columns(
        sequence_id="first_sequence + (rank - first_rank) DIV abreast",
        offset="first_offset + (rank - first_rank) % abreast * length",
    )
    num_salts = max(
        _LEAST_SALTS, max(histogram.values(), default=0) // _PIECES_PER_SALT
    )
    return (
        _rank_within_length(chunks, num_salts)
        .join(F.broadcast(slots), "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .select(*chunks.columns, *placement_columns)
    )


def pack_best_two_fit(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[list[int], int]]:
    """Yield each packing pattern as its chunk lengths and the number of bins that use it.

    Each bin is filled greedily with the longest chunks that fit. Its smallest chunk is then
    swapped for the best-fitting pair of unpacked chunks, if that leaves less free space. The
    pattern repeats while enough chunks remain, so the run time does not grow with the counts.
    """
    remaining_counts = np.zeros(capacity + 1, np.int64)
    remaining_counts[list(histogram)] = list(histogram.values())
    while remaining_counts.any():
        pattern = _fill_greedily(remaining_counts, capacity)
        free_space = capacity - sum(pattern)
        if pair := _find_best_fit_pair(
            remaining_counts, pattern[-1] + 1, pattern[-1] + free_space
        ):
            remaining_counts[pattern.pop()] += 1
            np.subtract.at(remaining_counts, pair, 1)
            pattern += pair
        lengths, counts_per_bin = np.unique(pattern, return_counts=True)
        repeats = int((remaining_counts[lengths] // counts_per_bin).min())
        remaining_counts[lengths] -= repeats * counts_per_bin
        yield pattern, repeats + 1


def _fill_greedily(remaining_counts: np.ndarray, free_space: int) -> list[int]:
    available_lengths = np.flatnonzero(remaining_counts).tolist()
    pattern = []
    while num_candidates := bisect_right(available_lengths, free_space):
        length = available_lengths.pop(num_candidates - 1)
        num_packed = min(int(remaining_counts[length]), free_space // length)
        pattern += [length] * num_packed
        remaining_counts[length] -= num_packed
        free_space -= num_packed * length
    return pattern


def _find_best_fit_pair(
    remaining_counts: np.ndarray, min_sum: int, max_sum: int
) -> list[int]:
    """Return the two unpacked lengths with the largest sum in range, or an empty list.

    Ties go to the most balanced pair.
    """
    lengths = np.repeat(
        np.arange(max_sum + 1), np.minimum(remaining_counts[: max_sum + 1], 2)
    )
    longer_indices = np.searchsorted(lengths, max_sum - lengths, "right") - 1
    shorter_indices = np.flatnonzero(longer_indices > np.arange(len(lengths)))[::-1]
    sums = lengths[shorter_indices] + lengths[longer_indices[shorter_indices]]
    if sums.max(initial=0) < min_sum:
        return []
    best_index = shorter_indices[sums.argmax()]
    return [int(lengths[longer_indices[best_index]]), int(lengths[best_index])]


def _plan_slots(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    """Yield ``_SLOT_COLUMNS`` rows that map each length's rank ranges to sequences and offsets.

    The ``abreast`` column is the number of chunks of that length per bin.
    """
    next_rank, sequence_id = Counter(), 0
    for pattern, num_bins in pack_best_two_fit(histogram, capacity):
        offset = 0
        for length, per_bin in Counter(pattern).items():
            yield length, next_rank[length], next_rank[
                length
            ] + per_bin * num_bins, sequence_id, offset, per_bin
            next_rank[length] += per_bin * num_bins
            offset += per_bin * length
        sequence_id += num_bins


def _rank_within_length(chunks: DataFrame, num_salts: int) -> DataFrame:
    """Add a consecutive, zero-based ``rank`` per length, salting to avoid partition skew."""
    key_columns = "doc_id, piece, start, ids_crc32"
    salted = chunks.selectExpr(
        "*", f"pmod(xxhash64({key_columns}), {num_salts}) AS salt"
    )
    offset_expr = (
        "sum(count) OVER (PARTITION BY length ORDER BY salt) - count AS before"
    )
    salt_offsets = (
        salted.groupBy("length", "salt")
        .count()
        .selectExpr("length", "salt", offset_expr)
    )
    row_number_expr = (
        f"row_number() OVER (PARTITION BY length, salt ORDER BY {key_columns})"
    )
    return salted.join(salt_offsets, ["length", "salt"]).selectExpr(
        "*", f"before + {row_number_expr} - 1 AS rank"
    )


def _tokenize_and_split(
    batches: Batches, vocabulary: Vocabulary, capacity: int, with_ids: bool
) -> Iterator[Columns]:
    for block in blocks(batches):
        token_ids, doc_offsets = vocabulary.encode(block["text"])
        extra_chunks, remainder = np.divmod(np.diff(doc_offsets) - 1, capacity)
        doc_indices = lengths_to_segment_ids(extra_chunks + 1)
        chunk_indices = concat_ranges(0, extra_chunks + 1)
        lengths = np.where(chunk_indices == 0, remainder[doc_indices] + 1, capacity)
        chunk_offsets = lengths_to_offsets(lengths)
        checksums = [
            zlib.crc32(token_ids[start:end])
            for start, end in zip(chunk_offsets, chunk_offsets[1:])
        ]
        starts = chunk_offsets[:-1] - doc_offsets[doc_indices]
        columns = [
            block["doc_id"].take(doc_indices),
            chunk_indices,
            starts,
            lengths,
            checksums,
        ]
        yield (
            [*columns, pa.LargeListArray.from_arrays(chunk_offsets, token_ids)]
            if with_ids
            else columns
        )
