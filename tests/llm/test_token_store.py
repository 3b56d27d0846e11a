"""Test tokenization, the perfect hash function and token store round trips."""

import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from staylake.llm import perfect_hash, queries
from staylake.llm.token_store import TokenStore, write_token_store
from staylake.llm.tokens import Vocabulary
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_df,
    make_rows_with_ids,
    assert_same_rows,
    token_ids,
)

EDGE_CASE_TEXT = st.text(
    " \t\n\r\x0b\x0c\x1c\x00\x85\xa0\u1680\u180e\u2003\u2028\u3000'stl1.é漢あ😀"
)


@settings(deadline=None, max_examples=300, database=None)
@given(st.lists(EDGE_CASE_TEXT | st.text(), min_size=1, max_size=4))
def test_per_word_encoding_matches_full_text_encoding(vocabulary, texts):
    ids, offsets = vocabulary.encode(pa.array(texts))
    assert [doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])] == list(
        map(token_ids, texts)
    )


def test_other_tokenizer_type_falls_back_to_full_text_encoding(spark):
    tokenizer_file = "word_bpe_49k.json"
    other_vocabulary = Vocabulary.load(
        spark, str(Path(os.environ["TOKENIZER_DIR"], tokenizer_file))
    )
    ids, _ = other_vocabulary.encode(pa.array(EDGE_CASE_TEXTS))
    assert ids.tolist() == [
        token for text in EDGE_CASE_TEXTS for token in token_ids(text, tokenizer_file)
    ]


@pytest.mark.parametrize("count", [0, 1, 2, 50_000])
def test_hash_is_minimal_perfect_and_rejects_unknown_keys(count):
    keys = np.arange(count) * 7 - 70
    record_dtype = np.dtype("<i8")
    index_bytes = perfect_hash.build(keys, 3 * keys)
    lookup_keys = np.concatenate([keys, np.arange(1000) * 7 + 1])
    positions, records = perfect_hash.find(
        perfect_hash.make_memory_reader(index_bytes), lookup_keys, record_dtype
    )
    assert (
        positions.tolist() == list(range(count))
        and records.tolist() == (3 * keys).tolist()
    )
    assert len(index_bytes) <= 16.7 * count + 100


def test_lookup_has_bounded_read_count_and_size():
    keys, read_sizes = np.arange(200_000), []
    index_bytes = perfect_hash.build(keys, keys)

    def read_at(size, offset):
        read_sizes.append(size)
        return index_bytes[offset : offset + size]

    for key in keys[:100, None]:
        assert (
            perfect_hash.find(
                perfect_hash.make_random_access_reader(read_at), key, keys.dtype
            )[1]
            == key
        )
    assert len(read_sizes) < 100 * 6 and max(read_sizes) < 300


def test_store_contains_all_rows_in_order_and_supports_key_lookup(
    spark, vocabulary, tmp_path
):
    rows = make_rows_with_ids([*EDGE_CASE_TEXTS, *(f"Text {n}." for n in range(40))])
    store_dir = tmp_path / "a store"
    write_token_store(
        make_df(spark, rows),
        str(store_dir),
        vocabulary,
        shard_tokens=30,
        keys_per_part=1,
    )
    store = TokenStore.open(str(store_dir))
    stored_rows = store.read(store.catalog(spark)).orderBy("start").collect()
    actual = [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in stored_rows
    ]
    assert_same_rows(actual, ((doc_id, token_ids(text)) for doc_id, text in rows))
    assert [row.doc_id for row in stored_rows] == [
        *sorted(row.doc_id for row in stored_rows[:-1]),
        None,
    ]

    shard_tokens = np.concatenate(
        [np.fromfile(shard, "<u2") for shard in sorted(store_dir.glob("shards/*"))]
    )
    assert shard_tokens.tolist() == [token for _, ids in actual for token in ids]
    ends = [row.start + row.n_tokens for row in stored_rows]
    assert [0, *ends] == [*(row.start for row in stored_rows), len(shard_tokens)]
    for doc_id, ids in dict(reversed(actual[:-1])).items():
        assert store.get(doc_id).tolist() == ids
    assert all(store.get(unknown_id) is None for unknown_id in range(9000, 9030))
    assert store.unindexed(spark).count() == 3
    with pytest.raises(FileExistsError):
        write_token_store(make_df(spark, rows), str(store_dir), vocabulary)


def test_sample_corpus_round_trip_preserves_tokens(spark, sample, sample_texts):
    expected, start = [], 0
    for doc_id, text in sorted(sample_texts.items()):
        ids = np.array(token_ids(text), "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_same_rows(queries.token_store_round_trip(spark, sample).collect(), expected)
