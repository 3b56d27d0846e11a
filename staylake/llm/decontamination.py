"""Detect exact and near-duplicate copies of benchmark items in training documents.

For each distinct item length, a window of that length slides over each document one word at a
time; a shorter document is a single window. Each window is compared with every item that shares
enough shingle weight to reach the threshold, and matches are decided by the weighted Jaccard
similarity of the two bags of shingles. Each match also reports the Hamming distance between their
64-bit SimHashes (Charikar, 2002).

Case and punctuation are ignored, and each Chinese, Japanese or Thai character counts as a word.
Shingles are weighted by the length of their words, which downweights runs of short common words.
Windows with too little weight in common with the benchmark to reach the threshold are pruned
before fingerprinting; this does not affect the results.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.llm.arrays import lengths_to_offsets, lengths_to_segment_ids
from staylake.llm.corpus import (
    ROW_KEY,
    build_row_key,
    unwrap_row_struct,
    coalesce_text,
    wrap_row_struct,
)
from staylake.llm.simhash import (
    WeightedShingles,
    covered_positions,
    find_pairs_within_radius,
)
from staylake.llm.tasks import Batches, Columns, blocks, map_batches
from staylake.operators.joins import lookup
from staylake.sources.folders import stored

_MATCH_SCHEMA = (
    "doc_id long, row_id long, row_hash long, "
    "item_id long, similarity double, distance int, first_word int, n_words int"
)
_PRESENCE_BITS = 24
_WINDOW_BATCH_SIZE = 4096


@dataclass(frozen=True)
class MatchConfig:
    """Match criteria and the size of each broadcast benchmark chunk.

    If ``radius`` is None, every window that reaches ``threshold`` matches. Otherwise, candidates
    are looked up within that Hamming distance by multi-index hashing (Norouzi, Punjani and Fleet,
    2012). This misses some edited items, because similarity bounds the distance only on average.

    A benchmark larger than ``bytes_per_pass`` requires multiple passes over the documents.
    """

    width: int = 3
    radius: int | None = None
    threshold: float = 0.6
    bytes_per_pass: int = 16 << 20


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per document row and benchmark item (``item_id``, ``text``) it contains.

    Each row describes the best-matching window: its ``similarity``, Hamming ``distance``,
    ``first_word`` and ``n_words``. Documents and items that are null or shorter than one shingle
    never match. Benchmark rows are deduplicated.
    """
    return _find_matches(documents, benchmark, config).drop(*ROW_KEY)


def decontaminate(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows that contain a benchmark item, preserving all input columns."""
    contaminated_keys = stored(
        _find_matches(documents, benchmark, config).select(ROW_KEY).distinct()
    )
    return unwrap_row_struct(
        lookup(
            wrap_row_struct(documents, *build_row_key()),
            contaminated_keys,
            ROW_KEY,
            "left_anti",
        )
    )


class _BenchmarkChunk:
    """A size-bounded chunk of the benchmark, indexed for matching."""

    def __init__(self, ids: list[int | None], texts: list[str], config: MatchConfig):
        self._ids, self._matching = ids, config
        self._shingles = WeightedShingles(pa.array(texts, pa.string()), config.width)
        bounds = self._shingles.bounds
        sizes = np.diff(bounds)
        self._by_size = {
            int(size): np.flatnonzero(sizes == size) for size in set(sizes) - {0}
        }
        self._fingerprints = np.zeros(len(ids), np.uint64)
        for item_idx in np.flatnonzero(sizes)[:, None]:
            self._fingerprints[item_idx] = self._shingles.fingerprints(
                bounds[item_idx], bounds[item_idx + 1]
            )

    def search(self, texts: pa.Array) -> list[tuple]:
        """Return the text index, item id and best-match fields for each matching text and item."""
        doc_shingles = WeightedShingles(texts, self._matching.width)
        doc_indices = lengths_to_segment_ids(np.diff(doc_shingles.bounds))
        best_matches = {}
        for start, end, item_idx, distance in self._candidates(
            doc_shingles, doc_indices
        ):
            doc_idx = int(doc_indices[start])
            if (best_similarity := best_matches.get((doc_idx, item_idx), [0])[0]) == 1:
                continue
            window_bag = doc_shingles.bag(start, end)
            item_bag = self._bag(item_idx)
            intersection = (window_bag & item_bag).total()
            similarity = intersection / (
                window_bag.total() + item_bag.total() - intersection
            )
            if similarity > best_similarity and similarity >= self._matching.threshold:
                n_words = end - start + self._matching.width - 1
                best_matches[doc_idx, item_idx] = (
                    similarity,
                    distance,
                    start - int(doc_shingles.bounds[doc_idx]),
                    n_words,
                )
        return [
            (doc_idx, self._ids[item_idx], *match)
            for (doc_idx, item_idx), match in best_matches.items()
        ]

    def _bag(self, item_idx: int) -> Counter:
        return self._shingles.bag(*self._shingles.bounds[item_idx : item_idx + 2])

    def _candidates(
        self, doc_shingles: WeightedShingles, doc_indices: np.ndarray
    ) -> Iterator[list[int]]:
        """Yield the window start and end, item index and Hamming distance of each candidate."""
        for size, all_starts, all_ends in self._windows(doc_shingles, doc_indices):
            items = self._by_size[size]
            for offset in range(0, len(all_starts), _WINDOW_BATCH_SIZE):
                starts, ends = (
                    a[offset : offset + _WINDOW_BATCH_SIZE]
                    for a in (all_starts, all_ends)
                )
                window_simhashes = doc_shingles.fingerprints(starts, ends)
                item_simhashes = self._fingerprints[items]
                if self._matching.radius is None:
                    window_idx, item_idx = self._sharing_enough(
                        doc_shingles, starts, ends, size
                    )
                else:
                    window_idx, item_idx = find_pairs_within_radius(
                        window_simhashes, item_simhashes, self._matching.radius
                    )
                distance = np.bitwise_count(
                    window_simhashes[window_idx] ^ item_simhashes[item_idx]
                )
                columns = [
                    starts[window_idx],
                    ends[window_idx],
                    items[item_idx],
                    distance,
                ]
                yield from np.stack(columns, axis=1).tolist()

    def _sharing_enough(
        self,
        doc_shingles: WeightedShingles,
        starts: np.ndarray,
        ends: np.ndarray,
        size: int,
    ) -> np.ndarray:
        """Pair sorted windows with candidate items of the given size, as a 2 x N index array.

        Similarity is bounded above by the shared shingle weight divided by the larger total weight.
        """
        positions = covered_positions(starts, ends)
        threshold = self._matching.threshold
        lo = np.searchsorted(positions, starts)
        hi = np.searchsorted(positions, ends)
        unique_hashes, inverse = np.unique(
            doc_shingles.hashes[positions], return_inverse=True
        )
        weights = doc_shingles.weights[positions]
        cum_weights = lengths_to_offsets(weights)
        item_positions = self._shingles.bounds[self._by_size[size], None] + np.arange(
            size
        )
        item_hashes = self._shingles.hashes[item_positions]
        item_weights = self._shingles.weights[item_positions]
        hash_indices = np.searchsorted(unique_hashes, item_hashes) % len(unique_hashes)
        is_present = unique_hashes[hash_indices] == item_hashes
        item_totals = item_weights.sum(axis=1)
        pairs = [np.empty((2, 0), np.int64)]
        for item_idx in np.flatnonzero(
            (item_weights * is_present).sum(axis=1) / item_totals >= threshold
        ):
            is_shared = np.zeros(len(unique_hashes), bool)
            is_shared[hash_indices[item_idx, is_present[item_idx]]] = True
            cum_shared = lengths_to_offsets(weights * is_shared[inverse])
            max_totals = np.maximum(
                cum_weights[hi] - cum_weights[lo], item_totals[item_idx]
            )
            windows = np.flatnonzero(
                (cum_shared[hi] - cum_shared[lo]) / max_totals >= threshold
            )
            pairs.append(np.stack([windows, np.full_like(windows, item_idx)]))
        return np.concatenate(pairs, axis=1)

    def _windows(
        self, doc_shingles: WeightedShingles, doc_indices: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each item size, yield the windows with enough weighted overlap with the benchmark."""
        presence_filter = np.zeros(1 << _PRESENCE_BITS, bool)
        presence_filter[self._shingles.hashes >> (64 - _PRESENCE_BITS)] = True
        is_present = presence_filter[doc_shingles.hashes >> (64 - _PRESENCE_BITS)]
        cum_margin = lengths_to_offsets(
            doc_shingles.weights
            * (100 * is_present - int(100 * self._matching.threshold))
        )
        doc_starts = doc_shingles.bounds[:-1]
        doc_ends = doc_shingles.bounds[1:]
        is_candidate = (doc_ends > doc_starts) & (
            cum_margin[doc_ends] >= cum_margin[doc_starts]
        )
        for size in self._by_size:
            starts = np.flatnonzero(cum_margin[size:] >= cum_margin[:-size])
            starts = starts[starts + size <= doc_ends[doc_indices[starts]]]
            starts = np.union1d(
                starts, doc_starts[is_candidate & (doc_ends - doc_starts < size)]
            )
            yield size, starts, np.minimum(starts + size, doc_ends[doc_indices[starts]])


def _iter_benchmark_chunks(
    benchmark: DataFrame, config: MatchConfig
) -> Iterator[_BenchmarkChunk]:
    """Collect the benchmark to the driver one chunk of about ``bytes_per_pass`` at a time."""
    items = benchmark.select(
        F.col("item_id").cast("long"), coalesce_text().alias("text")
    )
    total_bytes = items.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 1
    n_chunks = -(-total_bytes // config.bytes_per_pass)
    for chunk_idx in range(n_chunks):
        rows = (
            items.filter(f"pmod(xxhash64(item_id, text), {n_chunks}) = {chunk_idx}")
            .distinct()
            .collect()
        )
        yield _BenchmarkChunk(
            [row.item_id for row in rows], [row.text for row in rows], config
        )


def _find_matches(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    texts = documents.select(
        F.col("doc_id").cast("long"), *build_row_key(), coalesce_text().alias("text")
    )
    broadcasts = map(
        documents.sparkSession.sparkContext.broadcast,
        _iter_benchmark_chunks(benchmark, config),
    )
    chunk_matches = (
        map_batches(texts, partial(_search_batches, items=items), _MATCH_SCHEMA)
        for items in broadcasts
    )
    return reduce(DataFrame.union, chunk_matches)


def _search_batches(batches: Batches, items: Broadcast) -> Iterator[Columns]:
    for block in blocks(batches):
        if matches := items.value.search(block["text"]):
            row_indices, *columns = map(list, zip(*matches))
            yield [*block.drop_columns("text").take(row_indices).columns, *columns]
