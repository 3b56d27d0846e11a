"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from staylake.llm import jaccard_join, packets, queries, shingle_sets
from staylake.llm.jaccard_join import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    make_df,
    make_rows_with_ids,
    assert_same_rows,
    words,
)


def get_shingle_set(text, width):
    tokens = (text or "").encode().lower().split()
    starts = range(max(len(tokens) - width, 0) + 1) if tokens else []
    return {b" ".join(tokens[start : start + width]) for start in starts}


def all_links(rows, width, threshold):
    doc_shingles = [get_shingle_set(text, width) for _, text in rows]
    for (i, left), (j, right) in combinations(enumerate(doc_shingles), 2):
        if overlap := len(left & right):
            similarity = Fraction(overlap, len(left) + len(right) - overlap)
            if similarity >= Fraction(str(threshold)):
                yield i, j, float(similarity)


def expected_groups(rows, width, threshold):
    groups = [{n} for n in range(len(rows))]
    for i, j, _ in all_links(rows, width, threshold):
        merged = groups[i] | groups[j]
        for member in merged:
            groups[member] = merged
    for (doc_id, text), group in zip(rows, groups):
        ids = [rows[member][0] for member in group if rows[member][0] is not None]
        yield doc_id, len(get_shingle_set(text, width)), min(ids, default=None)


def generate_near_duplicate_clusters(seed):
    """Generate star and chain clusters of edited copies near the threshold, many sharing a passage."""
    rng = random.Random(seed)
    texts = list(EDGE_CASE_TEXTS)
    shared_passage = words(rng, 40)
    for _ in range(14):
        cluster = [
            words(rng, rng.choice([3, 9, 40, 150])) + rng.choice([[], shared_passage])
        ]
        for _ in range(rng.randrange(25)):
            parent = rng.choice([cluster[0], cluster[-1]])
            cluster.append(apply_random_edits(rng, parent, rng.randint(0, 2)) or ["x"])
        texts += [rng.choice([" ", "\n", "  "]).join(member) for member in cluster]
    return make_rows_with_ids(texts)


@pytest.mark.parametrize(("width", "threshold"), [(5, 0.8), (1, 0.55)])
def test_groups_match_brute_force(spark, monkeypatch, width, threshold):
    monkeypatch.setattr(jaccard_join, "_TILE", 4)
    rows = generate_near_duplicate_clusters(width)
    groups_df = find_near_duplicate_groups(make_df(spark, rows), width, threshold)
    assert_same_rows(groups_df.collect(), expected_groups(rows, width, threshold))


def test_sample_corpus_groups_match_brute_force(spark, sample, sample_texts):
    actual = queries.near_duplicate_components(spark, sample).collect()
    assert_same_rows(actual, expected_groups(list(sample_texts.items()), 4, 0.85))


def test_finds_all_similar_pairs_of_distinct_texts_with_inclusive_threshold(spark):
    texts = {text for _, text in generate_near_duplicate_clusters(3)} | {
        "a b c d e f",
        "a b c d e",
    }
    rows = list(enumerate(texts))
    pairs_df, members_df = find_similar_pairs(
        make_df(spark, rows), width=2, threshold=0.8
    )
    doc_ids = {bytes(row.text_id): row.doc_id for row in members_df.collect()}
    actual = [
        (*sorted([doc_ids[bytes(a)], doc_ids[bytes(b)]]), similarity)
        for a, b, similarity in pairs_df.collect()
    ]
    assert_same_rows(actual, all_links(rows, 2, 0.8))
    assert 0.8 in {similarity for _, _, similarity in actual}


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(0)
    pair_counts = []
    original_verified = jaccard_join._PrefixJoin.verified

    def count_and_verify(join, pairs):
        pair_counts.append(pairs.count())
        return original_verified(join, pairs)

    monkeypatch.setattr(jaccard_join._PrefixJoin, "verified", count_and_verify)
    base_words = words(rng, 150)
    rows = [(n, " ".join(apply_random_edits(rng, base_words, 1))) for n in range(1500)]
    rows += [rows[0], (2000, None), (2001, None)]
    assert_same_rows(drop_near_duplicates(make_df(spark, rows)).collect(), rows[-3:])
    assert sum(pair_counts) < 30 * len(rows)


def test_decode_bucket_preserves_all_postings_of_high_frequency_shingle(monkeypatch):
    monkeypatch.setattr(shingle_sets, "_MANY_HOLDERS", 3)
    monkeypatch.setattr(packets, "_PORTION_BYTES", 1)
    inverted_index = {7: range(6), 8: [0, 5], 9: [0, 5], 10: [2]}
    postings = [
        (shingle, text_id, 1)
        for shingle, text_ids in inverted_index.items()
        for text_id in text_ids
    ]
    postings = np.array(postings, shingle_sets._POSTING_DTYPE)
    _, content = packets.to_packets(postings, postings["holder"])
    batches = shingle_sets._decode_bucket(0, content)
    actual = [
        np.stack([text_ids, counts, weights], 1)
        for text_ids, _, counts, weights, *_ in batches
    ]
    expected = [
        (0, 2, 2),
        (5, 2, 2),
        *((n, shingle_sets._UNCOUNTED, 1) for n in range(6)),
    ]
    assert_same_rows(np.concatenate(actual).tolist(), expected)
