"""Build a corpus's shingle sets, reduced to shared shingles and annotated with frequencies.

A shingle unique to one text cannot be in any intersection, so it only counts toward the set size.
Shingles that occur in exactly the same texts are interchangeable in every intersection, so they
are merged into one *gram*, weighted by their count. Two near duplicates of a long text thus share
a handful of grams instead of thousands of shingles, and all intersection sizes are preserved.

Each block of texts emits one posting per distinct shingle, with a ``holder``: the ID of the group
of one or more texts that contain it. A bucket therefore receives at most one record per block for
a shingle, however common it is. Shingles and grams are identified by 64-bit hashes.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from staylake.functions.sql import aliased_columns
from staylake.llm import packets
from staylake.llm.arrays import (
    to_binary_array,
    mix64,
    lengths_to_segment_ids,
    concat_ranges,
    runs,
    to_bytes_and_offsets,
)
from staylake.llm.corpus import text_id, coalesce_text
from staylake.llm.tasks import Batches, Columns, blocks, map_batches
from staylake.llm.words import split_on_whitespace
from staylake.sources.folders import Scratch

_POSTING_DTYPE = np.dtype([("shingle", "<u8"), ("holder", "<i8"), ("texts", "<i4")])
_MEMBER_DTYPE = np.dtype([("holder", "<i8"), ("text_id", "<u8", 2), ("size", "<i8")])
_GRAM_COUNT_SCHEMA = (
    "holder long, gram long, frequency long, weight long, text_id binary, size long"
)

_TEXT_BYTES_PER_BUCKET = 3 << 20
# A group ID (``holder``) is the partition ID followed by a task-local counter of this many bits.
_HOLDER_BITS = 36
_MANY_HOLDERS, _UNCOUNTED = 100_000, 1 << 62


def build_shingle_sets(
    documents: DataFrame, width: int, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Return two DataFrames: the set ``size`` per ``text_id``, and one row per text and ``gram``.

    The second also has each gram's ``weight`` and corpus ``frequency``. Exact duplicates within a
    block count once toward the frequency.
    """
    buckets = packets.compute_num_buckets(documents, _TEXT_BYTES_PER_BUCKET)
    # Sorting makes duplicates adjacent and keeps group IDs deterministic across task retries.
    texts = documents.select(
        text_id(), coalesce_text().alias("text")
    ).sortWithinPartitions("text_id")
    packets_df = map_batches(
        texts,
        partial(_emit_postings, width=width, buckets=buckets),
        packets.PACKET_SCHEMA,
    )
    counts_df = scratch.keep(
        packets.map_buckets(packets_df, _decode_bucket, _GRAM_COUNT_SCHEMA)
    )
    members = counts_df.filter("text_id IS NOT NULL").select(
        "holder", "text_id", "size"
    )
    grams = (
        counts_df.filter("gram IS NOT NULL")
        .groupBy("holder", "gram", "frequency")
        .agg(*aliased_columns(weight="sum(weight)"))
    )
    text_grams = grams.join(members, "holder")
    return members.drop("holder").distinct(), text_grams.drop("holder").distinct()


def _emit_postings(batches: Batches, width: int, buckets: int) -> Iterator[Columns]:
    """Yield posting packets, plus group membership packets under negative bucket IDs."""
    base_group_id = TaskContext.get().partitionId() << _HOLDER_BITS
    for block in blocks(batches):
        text_ids = to_bytes_and_offsets(block["text_id"])[0].view("<u8").reshape(-1, 2)
        unique_indices, _ = runs(*text_ids.T)
        shingles, text_indices = _extract_distinct_shingles(
            block["text"].take(unique_indices), width
        )
        starts, counts = runs(shingles)
        group_ids, member_groups, member_texts = _holders(
            text_indices, starts, counts, len(unique_indices)
        )

        postings = np.empty(len(starts), _POSTING_DTYPE)
        postings["shingle"], postings["texts"] = shingles[starts], counts
        postings["holder"] = base_group_id + group_ids
        yield packets.to_packets(
            postings, packets.assign_buckets(postings["shingle"], buckets)
        )

        members = np.empty(len(member_texts), _MEMBER_DTYPE)
        members["holder"] = base_group_id + member_groups
        members["text_id"] = text_ids[unique_indices[member_texts]]
        members["size"] = np.bincount(text_indices, minlength=len(unique_indices))[
            member_texts
        ]
        yield packets.to_packets(
            members, ~packets.assign_buckets(mix64(members["holder"]), buckets)
        )
        base_group_id = int(members["holder"][-1]) + 1


def _extract_distinct_shingles(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (shingle hash, text index) pairs, sorted by hash."""
    all_shingles = split_on_whitespace(pc.ascii_lower(texts)).shingles(
        width, whole_if_short=True
    )
    order = np.argsort(all_shingles.hashes, kind="stable")
    shingles = all_shingles.hashes[order]
    text_indices = all_shingles.owners[order]
    unique_indices, _ = runs(shingles, text_indices)
    return shingles[unique_indices], text_indices[unique_indices]


def _holders(
    text_indices: np.ndarray, starts: np.ndarray, counts: np.ndarray, num_texts: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each shingle's group ID and all (group ID, text index) pairs, sorted by group ID."""
    group_ids = text_indices[starts]
    shared = np.flatnonzero(counts > 1)
    signatures = np.add.reduceat(mix64(text_indices), starts)[shared]
    _, first_indices, group_indices = np.unique(
        signatures, return_index=True, return_inverse=True
    )
    group_ids[shared] = num_texts + group_indices
    group_starts = starts[shared[first_indices]]
    group_sizes = counts[shared[first_indices]]
    return (
        group_ids,
        np.concatenate(
            [np.arange(num_texts), num_texts + lengths_to_segment_ids(group_sizes)]
        ),
        np.concatenate(
            [
                np.arange(num_texts),
                text_indices[concat_ranges(group_starts, group_sizes)],
            ]
        ),
    )


def _decode_bucket(bucket: int, content: Iterable[bytes]) -> Iterator[Columns]:
    """Yield ``_GRAM_COUNT_SCHEMA`` rows, each pairing a group ID with a gram or a member text."""
    if bucket >= 0:
        for grams in _aggregate_postings(packets.from_packets(content, _POSTING_DTYPE)):
            yield [*grams, *[pa.nulls(len(grams[0]))] * 2]
        return
    for members in packets.from_packets(content, _MEMBER_DTYPE):
        digests = np.frombuffer(members["text_id"].tobytes(), np.uint8)
        text_ids = to_binary_array(digests, 16 * np.arange(len(members) + 1))
        yield [
            members["holder"],
            *[pa.nulls(len(members))] * 3,
            text_ids,
            members["size"],
        ]


def _aggregate_postings(chunks: Iterable[np.ndarray]) -> Iterator[Columns]:
    """Aggregate a bucket's postings into group IDs, grams, frequencies and weights.

    A hot shingle (one found in very many groups) becomes its own gram, with a sentinel frequency
    that sorts after all real counts. Its postings need no total, so they are streamed rather than
    buffered to limit memory use.
    """
    buffered = np.empty(0, _POSTING_DTYPE)
    hot_shingles = np.empty(0, np.uint64)
    for chunk in chunks:
        buffered = np.concatenate([buffered, chunk]) if len(buffered) else chunk
        buffered = buffered[np.argsort(buffered["shingle"])]
        starts, counts = runs(buffered["shingle"])
        hot_shingles = np.union1d(
            hot_shingles, buffered["shingle"][starts[counts >= _MANY_HOLDERS]]
        )
        if len(hot_shingles):
            is_hot = np.isin(buffered["shingle"], hot_shingles)
            hot_postings = buffered[is_hot]
            buffered = buffered[~is_hot]
            ones = np.ones(len(hot_postings), np.int64)
            yield [
                hot_postings["holder"],
                hot_postings["shingle"].view(np.int64),
                ones * _UNCOUNTED,
                ones,
            ]
    yield _shared_ngrams(buffered)


def _shared_ngrams(postings: np.ndarray) -> Columns:
    starts, counts = runs(postings["shingle"])
    frequencies = np.add.reduceat(postings["texts"], starts, dtype=np.int64)
    shared = np.flatnonzero(frequencies > 1)
    signatures = np.add.reduceat(mix64(postings["holder"]), starts)[shared].view(
        np.int64
    )
    grams, first_indices, weights = np.unique(
        signatures, return_index=True, return_counts=True
    )
    first_indices = shared[first_indices]
    group_ids = postings["holder"][
        concat_ranges(starts[first_indices], counts[first_indices])
    ]
    gram_columns = (grams, frequencies[first_indices], weights)
    return [
        group_ids,
        *(np.repeat(column, counts[first_indices]) for column in gram_columns),
    ]
