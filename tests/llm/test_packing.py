"""Test best-two-fit against a naive bin packer, and packed sequences against their source texts."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from staylake.llm import queries
from staylake.llm.packing import pack_best_two_fit, pack_documents, assemble_sequences
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_df,
    make_rows_with_ids,
    assert_same_rows,
    random_sentence,
    token_ids,
)


def naive_pack_sequences(lengths, capacity):
    unpacked = sorted(lengths, reverse=True)
    while unpacked:
        current_bin = []
        for length in list(unpacked):
            if sum(current_bin) + length <= capacity:
                current_bin.append(length)
                unpacked.remove(length)
        free_space = capacity - sum(current_bin[:-1])
        if pairs := [
            pair
            for pair in combinations(unpacked, 2)
            if current_bin[-1] < sum(pair) <= free_space
        ]:
            unpacked = sorted([*unpacked, current_bin.pop()], reverse=True)
            for length in max(pairs, key=lambda pair: (sum(pair), min(pair))):
                current_bin.append(length)
                unpacked.remove(length)
        yield current_bin


def test_replaces_smallest_chunk_with_tighter_fitting_pair():
    assert list(pack_best_two_fit({5: 1, 4: 2, 3: 1, 2: 2}, 10)) == [
        ([5, 3, 2], 1),
        ([4, 4, 2], 1),
    ]


@pytest.mark.parametrize("seed", range(10))
def test_histogram_packing_matches_naive_packing(seed):
    rng = random.Random(seed)
    lengths = rng.choices(
        [rng.randint(1, 40) for _ in range(rng.randint(1, 15))], k=150
    )
    actual = [
        pattern
        for pattern, num_bins in pack_best_two_fit(Counter(lengths), 40)
        for _ in range(num_bins)
    ]
    assert actual == list(naive_pack_sequences(lengths, 40))


def test_packing_plan_stays_small_for_trillions_of_chunks():
    histogram = {length: 10**12 // length for length in range(1, 513)}
    plan = list(pack_best_two_fit(histogram, 512))
    packed_counts = Counter()
    for pattern, num_bins in plan:
        for length in pattern:
            packed_counts[length] += num_bins
    assert packed_counts == histogram and len(plan) < 4 * 512


def test_sequences_contain_each_chunk_once_without_gaps(spark, vocabulary):
    rng, capacity = random.Random(0), 64
    boundary_texts = [
        "a" + " a" * (count - 2) for count in (capacity, capacity + 1, 2 * capacity)
    ]
    rows = make_rows_with_ids(
        [
            *EDGE_CASE_TEXTS,
            *boundary_texts,
            *(random_sentence(rng, rng.randint(1, 50)) for _ in range(100)),
        ]
    )
    expected = []
    for doc_id, text in rows:
        ids = token_ids(text)
        ends = list(range(len(ids), 0, -capacity))[::-1]
        for chunk, (start, end) in enumerate(zip([0, *ends], ends)):
            checksum = zlib.crc32(np.array(ids[start:end], "<u4"))
            expected.append(
                (doc_id, chunk, start, end - start, checksum, ids[start:end])
            )
    packed_df = pack_documents(
        make_df(spark, rows), vocabulary, capacity, with_ids=True
    )
    chunks = packed_df.orderBy("offset").collect()
    ids_by_sequence = defaultdict(list)
    assert_same_rows((chunk[:6] for chunk in chunks), expected)
    for chunk in chunks:
        assert (
            chunk.offset
            == len(ids_by_sequence[chunk.sequence_id])
            <= capacity - chunk.length
        )
        ids_by_sequence[chunk.sequence_id] += chunk.ids
    assert {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    } == ids_by_sequence


def test_sample_corpus_sequence_count_is_near_lower_bound(spark, sample):
    chunks = queries.packed_pieces(spark, sample).collect()
    lower_bound = sum(chunk.length for chunk in chunks) / 2048
    assert len({chunk.sequence_id for chunk in chunks}) <= 1.005 * lower_bound + 1
