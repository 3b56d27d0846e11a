"""Exact substring deduplication (Lee et al., 2022) using a sparse suffix array.

1. Represent each minimum-length window by the suffix at its anchor. A suffix with a unique prefix
   cannot be part of a duplicate, so it is filtered out before any text is shuffled.
2. Range-partition the remaining suffixes by prefix, using sampled boundaries.
3. Sort each bucket with multikey quicksort and find its duplicate windows from common prefixes.
4. Compare windows across bucket boundaries by 128-bit fingerprint. Only a bucket's first and last
   prefixes can also occur in another bucket, so only their windows need this check. This handles
   skew: a passage shared by a third of all documents can span any number of buckets.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.functions.sql import aliased_columns
from staylake.llm import packets
from staylake.llm.anchors import Anchors, WindowShape, find_anchors
from staylake.llm.arrays import (
    to_binary_array,
    hash_windows,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    runs,
    to_bytes_and_offsets,
)
from staylake.llm.corpus import ROW_KEY, build_row_key, coalesce_text
from staylake.llm.suffix_sort import repeated_windows
from staylake.llm.tasks import Batches, Columns, blocks, map_batches

# The byte range covered by a group of windows in a document, and the byte count before the anchor.
_LOCATION_FIELDS = {
    "row_id": "<i8",
    "row_hash": "<i8",
    "start": "<i4",
    "size": "<i4",
    "before": "<i4",
}
_LOCATION_SCHEMA = "row_id long, row_hash long, start int, size int, before int"

# A location with a fingerprint. Its role marks it as awaiting a duplicate check (_ASKS), only a
# reference for others to match against (_TESTIFIES), or a confirmed duplicate (_REPEATED).
_OCCURRENCE_DTYPE = np.dtype(
    [("first", "<u8"), ("second", "<u8"), ("role", "u1"), *_LOCATION_FIELDS.items()]
)
_ASKS, _TESTIFIES, _REPEATED = range(3)

_RESULT_SCHEMA = "doc_id long, n_bytes long, kept binary, spans array<struct<start: long, end: long>>"


def remove_duplicate_substrings(
    documents: DataFrame, min_bytes: int = 200
) -> DataFrame:
    """Remove every byte covered by a substring of length ``min_bytes`` that occurs more than once.

    All occurrences are removed, including overlapping ones and those within a single document.
    Each output row has the ``doc_id``, the original UTF-8 length ``n_bytes``, the ``kept`` bytes,
    the maximal removed ``spans``, and the remaining ``text``, in which a partially removed
    character becomes U+FFFD. Null text is treated as empty, and identical rows count as duplicates
    of each other.
    """
    if min_bytes < 1:
        raise ValueError("A repeat must have at least one byte.")
    shape = WindowShape(min_bytes)
    buckets = packets.compute_num_buckets(documents, min_bytes << 16)
    binary_text = coalesce_text().cast("binary").alias("text")
    texts_df = documents.select(
        F.col("doc_id").cast("long"), *build_row_key(), binary_text
    )

    # Sort the input of both passes so that a retried task emits the same packets.
    sorted_df = texts_df.drop("doc_id").sortWithinPartitions(ROW_KEY)
    emit_prefixes = partial(_emit_lead_occurrences, shape=shape, buckets=buckets)
    candidates_df = _find_duplicate_locations(
        map_batches(sorted_df, emit_prefixes, packets.PACKET_SCHEMA)
    )
    suffixes_df = _with_contexts(texts_df.join(candidates_df, ROW_KEY))
    sort_keys = [
        F.expr(f"substring(context, before + 1, {shape.lead})"),
        "row_hash",
        "doc_id",
        "start",
    ]
    partitioned_df = (
        suffixes_df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("doc_id")
    )
    sort_buckets = partial(_sort_buckets, shape=shape, buckets=buckets)
    duplicates_df = _find_duplicate_locations(
        map_batches(partitioned_df, sort_buckets, packets.PACKET_SCHEMA)
    )

    joined_df = texts_df.join(duplicates_df, ROW_KEY, "left").drop(*ROW_KEY)
    result_df = map_batches(joined_df, _remove_spans, _RESULT_SCHEMA)
    return result_df.selectExpr("*", "make_valid_utf8(string(kept)) AS text")


def _find_duplicate_locations(packets_df: DataFrame) -> DataFrame:
    """Collect each document's locations with duplicate fingerprints into ``places``."""
    duplicates_df = packets.map_buckets(
        packets_df, _find_bucket_duplicates, _LOCATION_SCHEMA
    )
    return duplicates_df.groupBy(ROW_KEY).agg(
        *aliased_columns(places="collect_set(struct(start, size, before))")
    )


def _with_contexts(df: DataFrame) -> DataFrame:
    """Explode to one row per location, with the bytes covered by its windows as ``context``."""
    suffix_expr = (
        "struct(p.start, p.before, substring(bytes, p.start + 1, p.size) AS context)"
    )
    # Bind the text to a lambda variable so it is copied once per row instead of once per location.
    suffixes_expr = (
        f"transform(array(text), bytes -> transform(places, p -> {suffix_expr}))[0]"
    )
    return df.selectExpr("doc_id", *ROW_KEY, f"inline({suffixes_expr})")


def _emit_lead_occurrences(
    batches: Batches, shape: WindowShape, buckets: int
) -> Iterator[Columns]:
    for block in blocks(batches):
        data, offsets = to_bytes_and_offsets(block["text"])
        if anchor_chunks := list(find_anchors(data, offsets, shape)):
            anchors = Anchors(*map(np.concatenate, zip(*anchor_chunks)))
            rows = np.searchsorted(offsets, anchors.start, "right") - 1
            sizes = anchors.count + shape.length - 1
            occurrences = _build_occurrences(
                block, rows, anchors.start - offsets[rows], sizes
            )
            occurrences["first"], occurrences["before"] = anchors.lead, anchors.before
            yield _partition_occurrences(occurrences, buckets)


def _sort_buckets(
    batches: Batches, shape: WindowShape, buckets: int
) -> Iterator[Columns]:
    for bucket in blocks(batches, "context"):
        anchor_offsets = bucket["before"].to_numpy()
        is_duplicate = repeated_windows(bucket["context"], anchor_offsets, shape)
        # An anchor's windows overlap, so its first and last duplicate windows cover the rest.
        rows = np.flatnonzero(is_duplicate.any(axis=1))
        min_offsets = is_duplicate[rows].argmax(axis=1)
        max_offsets = shape.reach - 1 - is_duplicate[rows, ::-1].argmax(axis=1)
        starts = (bucket["start"].to_numpy() + anchor_offsets)[rows] - max_offsets
        local_duplicates = _build_occurrences(
            bucket, rows, starts, max_offsets - min_offsets + shape.length
        )
        local_duplicates["role"] = _REPEATED
        yield _partition_occurrences(
            np.concatenate(
                [
                    local_duplicates,
                    _boundary_window_occurrences(bucket, is_duplicate, shape),
                ]
            ),
            buckets,
        )


def _boundary_window_occurrences(
    bucket: pa.RecordBatch, is_duplicate: np.ndarray, shape: WindowShape
) -> np.ndarray:
    """Fingerprint the windows of each distinct context with the bucket's first or last prefix."""
    data, offsets = to_bytes_and_offsets(bucket["context"])
    anchor_offsets = bucket["before"].to_numpy()
    prefixes = np.lib.stride_tricks.sliding_window_view(data, shape.lead)[
        offsets[:-1] + anchor_offsets
    ]
    rows = np.flatnonzero(
        (prefixes == prefixes[0]).all(axis=1) | (prefixes == prefixes[-1]).all(axis=1)
    )
    contexts = bucket["context"].take(rows).dictionary_encode()
    rows = rows[np.unique(contexts.indices.to_numpy(), return_index=True)[1]]
    data, offsets = to_bytes_and_offsets(contexts.dictionary)
    counts = np.diff(offsets) - shape.length + 1
    rows = np.repeat(rows, counts)
    window_offsets = concat_ranges(0, counts)
    positions = concat_ranges(offsets[:-1], counts)
    windows = _build_occurrences(
        bucket, rows, bucket["start"].to_numpy()[rows] + window_offsets, shape.length
    )
    windows["first"] = hash_windows(data, shape.length, seed=1)[positions]
    windows["second"] = hash_windows(data, shape.length, seed=2)[positions]
    windows["role"] = np.where(
        is_duplicate[rows, anchor_offsets[rows] - window_offsets], _TESTIFIES, _ASKS
    )
    return windows


def _build_occurrences(
    block: pa.RecordBatch, rows: np.ndarray, starts: np.ndarray, sizes: np.ndarray | int
) -> np.ndarray:
    occurrences = np.zeros(len(rows), _OCCURRENCE_DTYPE)
    for name in ROW_KEY:
        occurrences[name] = block[name].to_numpy()[rows]
    occurrences["start"], occurrences["size"] = starts, sizes
    return occurrences


def _deduplicate_by_fingerprint(
    occurrences: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return one occurrence per fingerprint for further matching, and the confirmed duplicates."""
    is_confirmed = occurrences["role"] == _REPEATED
    pending = occurrences[~is_confirmed]
    pending = pending[np.lexsort([pending["second"], pending["first"]])]
    starts, sizes = runs(pending["first"], pending["second"])
    matched = pending[np.repeat(sizes > 1, sizes) & (pending["role"] == _ASKS)]
    pending["role"][starts[sizes > 1]] = _TESTIFIES
    matched["role"], matched["first"], matched["second"] = _REPEATED, 0, 0
    return pending[starts], np.concatenate([occurrences[is_confirmed], matched])


def _partition_occurrences(occurrences: np.ndarray, buckets: int) -> Columns:
    """Hash-partition distinct fingerprints and spread confirmed duplicates evenly over buckets."""
    distinct, duplicates = _deduplicate_by_fingerprint(occurrences)
    salted_buckets = (
        duplicates["row_hash"] + duplicates["row_id"] + np.arange(len(duplicates))
    ) % buckets
    # Anchors are selected for their small hashes, so rehash to avoid skew toward the first buckets.
    bucket_ids = [
        packets.assign_buckets(mix64(distinct["first"]), buckets),
        salted_buckets,
    ]
    return packets.to_packets(
        np.concatenate([distinct, duplicates]), np.concatenate(bucket_ids)
    )


def _find_bucket_duplicates(bucket: int, content: Iterable[bytes]) -> Iterator[Columns]:
    """Yield a bucket's duplicate locations, retaining only one occurrence per fingerprint."""
    distinct = np.empty(0, _OCCURRENCE_DTYPE)
    for chunk in packets.from_packets(content, _OCCURRENCE_DTYPE):
        distinct, duplicates = _deduplicate_by_fingerprint(
            np.concatenate([distinct, chunk])
        )
        yield [duplicates[name] for name in _LOCATION_FIELDS]


def _remove_spans(batches: Batches) -> Iterator[Columns]:
    for block in blocks(batches):
        data, offsets = to_bytes_and_offsets(block["text"])
        rows, starts, ends = _maximal_spans(block["places"], offsets)
        boundaries = np.concatenate(
            [[0], np.stack([starts, ends], axis=1).ravel(), [len(data)]]
        )
        retained_bytes = data[
            np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
        ]
        span_offsets = np.searchsorted(rows, np.arange(len(offsets)))
        cum_removed_bytes = lengths_to_offsets(ends - starts)[span_offsets]
        spans = pa.record_batch(
            {"start": starts - offsets[rows], "end": ends - offsets[rows]}
        )
        yield [
            block["doc_id"],
            np.diff(offsets),
            to_binary_array(retained_bytes, offsets - cum_removed_bytes),
            pa.LargeListArray.from_arrays(span_offsets, spans.to_struct_array()),
        ]


def _maximal_spans(locations: pa.Array, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent byte ranges within each row.

    Return the row, start and end of each merged span, with positions relative to the whole block.
    """
    rows = pc.list_parent_indices(locations).to_numpy()
    flattened = locations.flatten()
    starts = offsets[rows] + flattened.field("start").to_numpy()
    order = np.argsort(starts)
    rows, starts = rows[order], starts[order]
    ends = np.maximum.accumulate(starts + flattened.field("size").to_numpy()[order])
    group_ids = np.cumsum(starts > np.roll(ends, 1))
    run_starts, run_lengths = runs(rows, group_ids)
    return rows[run_starts], starts[run_starts], ends[run_starts + run_lengths - 1]
