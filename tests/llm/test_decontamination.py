"""Test benchmark decontamination against a brute-force sliding-window search."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from staylake.llm import queries
from staylake.llm.decontamination import MatchConfig, decontaminate, find_contamination
from staylake.llm.simhash import WeightedShingles, find_pairs_within_radius
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    make_df,
    make_rows_with_ids,
    assert_same_rows,
    words,
)

ITEM_SCHEMA = "item_id long, text string"


def get_weighted_shingles(text):
    shingles = WeightedShingles(pa.array([text or ""]), MatchConfig.width)
    return list(zip(shingles.hashes.tolist(), shingles.weights.tolist()))


def compute_simhash_bits(shingles):
    hashes, weights = np.array(shingles, np.uint64).T
    bits = (hashes[:, None] >> np.arange(64, dtype=np.uint64)) & np.uint64(1)
    return 2 * (weights @ bits) > weights.sum()


def find_best_window(text, item, radius=64):
    doc_shingles = get_weighted_shingles(text)
    item_shingles = get_weighted_shingles(item)
    best_similarity = 0
    for start in (
        range(max(len(doc_shingles) - len(item_shingles), 0) + 1)
        if doc_shingles and item_shingles
        else []
    ):
        window = doc_shingles[start : start + len(item_shingles)]
        intersection, union = Counter(window) & Counter(item_shingles), Counter(
            window
        ) | Counter(item_shingles)
        similarity = sum(w for _, w in intersection.elements()) / sum(
            w for _, w in union.elements()
        )
        if (
            similarity > best_similarity
            and (
                compute_simhash_bits(window) != compute_simhash_bits(item_shingles)
            ).sum()
            <= radius
        ):
            best_similarity = similarity
    return best_similarity


@pytest.mark.parametrize("radius", [0, 3, 7, 15])
def test_finds_all_fingerprint_pairs_within_hamming_radius(radius):
    rng = np.random.default_rng(radius)
    left = rng.integers(0, 1 << 64, 50, np.uint64)
    bit_flips = np.packbits(rng.random((800, 64)) < rng.random((800, 1)) * 0.3).view(
        np.uint64
    )
    right = np.resize(left, 800) ^ bit_flips
    expected = np.argwhere(np.bitwise_count(left[:, None] ^ right) <= radius)
    assert_same_rows(
        find_pairs_within_radius(left, right, radius).T.tolist(), expected.tolist()
    )
    assert_same_rows(
        find_pairs_within_radius(right, left, radius)[::-1].T.tolist(),
        expected.tolist(),
    )


@pytest.mark.parametrize("bytes_per_pass", [1 << 20, 600])
def test_contamination_matches_brute_force_search(spark, bytes_per_pass):
    rng = random.Random(2)
    items = [words(rng, count) for count in (3, 14, 14, 30, 60)]
    texts = [*EDGE_CASE_TEXTS, " ".join(items[4][:50]), " ".join(items[3] * 3)]
    for item in items * 6:
        leak = apply_random_edits(rng, item, rng.randint(0, 2))
        prefix = words(rng, rng.choice([0, 20]))
        suffix = words(rng, rng.choice([0, 9]))
        texts.append(" ".join(prefix + leak + suffix))
    rows = make_rows_with_ids(texts)
    benchmark = list(enumerate([*map(" ".join, items), None, "", "one"]))
    config = MatchConfig(bytes_per_pass=bytes_per_pass)
    matches_df = find_contamination(
        make_df(spark, rows), make_df(spark, benchmark * 2, ITEM_SCHEMA), config
    )
    scored_pairs = [
        (doc_id, item_id, find_best_window(text, item))
        for doc_id, text in rows
        for item_id, item in benchmark
    ]
    expected = [match for match in scored_pairs if match[2] >= config.threshold]
    assert_same_rows(
        matches_df.select("doc_id", "item_id", "similarity").collect(), expected
    )
    assert sum(similarity < 1 for _, _, similarity in expected) > 5


def test_near_threshold_matches_are_missed_only_when_radius_is_set(spark):
    rng = random.Random(3)
    items = [words(rng, 30) for _ in range(100)]
    leaks = [
        words(rng, 5) + apply_random_edits(rng, item, 3) + words(rng, 5)
        for item in items
    ]
    rows, benchmark = (
        list(enumerate(map(" ".join, texts))) for texts in (leaks, items)
    )
    match_counts = []
    for config, radius in [(MatchConfig(), 64), (MatchConfig(radius=15), 15)]:
        scored_pairs = [
            (n, n, find_best_window(text, benchmark[n][1], radius)) for n, text in rows
        ]
        expected = [match for match in scored_pairs if match[2] >= config.threshold]
        matches_df = find_contamination(
            make_df(spark, rows), make_df(spark, benchmark, ITEM_SCHEMA), config
        )
        assert_same_rows(
            matches_df.select("doc_id", "item_id", "similarity").collect(), expected
        )
        match_counts.append(len(expected))
    assert match_counts[0] > match_counts[1]


def test_matching_ignores_case_and_punctuation(spark):
    item = "Which river flows through the old town of Győr, and where does it end?"
    leak = "Quiz: “WHICH river flows\nthrough the old town of GYŐR” — and where does it end"
    rows = [(1, leak), (1, "Which river is the longest?"), (None, None)]
    clean_df = decontaminate(
        make_df(spark, rows), make_df(spark, [(None, item)], ITEM_SCHEMA)
    )
    assert_same_rows(clean_df.collect(), rows[1:])
    assert_same_rows(
        decontaminate(make_df(spark, rows), make_df(spark, [], ITEM_SCHEMA)).collect(),
        rows,
    )


def test_finds_items_in_languages_without_word_spacing(spark):
    items = [
        "水在海平面的沸点是100度，为什么？",
        "日本で一番長い川はどこですか。",
        "แม่น้ำสายใดยาวที่สุด",
    ]
    rows = [(n, f"問題abc{item}答案") for n, item in enumerate(items)]
    rows += [
        (3, "水在海平面的沸点是 100 度, 为什么"),
        (4, "水在高山上的沸点更低，因为气压更小。"),
    ]
    matches_df = find_contamination(
        make_df(spark, rows), make_df(spark, list(enumerate(items)), ITEM_SCHEMA)
    )
    expected = [(0, 0, 1.0), (1, 1, 1.0), (2, 2, 1.0), (3, 0, 1.0)]
    assert_same_rows(
        matches_df.select("doc_id", "item_id", "similarity").collect(), expected
    )


def test_finds_all_verbatim_leaks_in_sample(spark, sample, sample_texts):
    items = pq.read_table(f"{sample}/benchmark.parquet").to_pylist()
    expected = {
        (doc_id, item["item_id"])
        for doc_id, text in sample_texts.items()
        for item in items
        if item["text"] in text
    }
    matches = queries.benchmark_leaks(spark, sample).collect()
    assert expected and expected == {
        (row.doc_id, row.item_id) for row in matches if row.similarity == 1
    }
