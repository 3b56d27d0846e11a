"""Test that operators that assign IDs or write files are idempotent when every Python task is retried."""

import random

import pytest
from pyspark import TaskContext
from pyspark.sql.classic.dataframe import DataFrame

from staylake.llm import queries
from tests.llm.corpora import make_df, random_prose, assert_same_rows


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Write a multi-file synthetic corpus with one exact and one near duplicate of each text."""
    rng = random.Random(0)
    corpus_dir = tmp_path_factory.mktemp("retried")
    originals = [random_prose(rng) for _ in range(20)]
    texts = [*originals, *originals, *(f"{text} Again." for text in originals)]
    docs_df = make_df(spark, list(enumerate(texts)))
    docs_df.write.parquet(f"{corpus_dir}/documents.parquet")
    pages_df = docs_df.selectExpr("doc_id AS page_id", "'u' AS url", "text AS html")
    pages_df.write.parquet(f"{corpus_dir}/pages.parquet")
    return str(corpus_dir)


def fail_first_attempts(monkeypatch, retry_counter):
    """Fail each Python task's first attempt after it completes its work, including file writes."""
    original_map_in_arrow = DataFrame.mapInArrow

    def failing_map_in_arrow(df, func, schema):
        def run_attempt(batches):
            yield from func(batches)
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("A failure that is made up for the test.")
            retry_counter.add(1)

        return original_map_in_arrow(df, run_attempt, schema)

    monkeypatch.setattr(DataFrame, "mapInArrow", failing_map_in_arrow)


@pytest.mark.parametrize(
    "query",
    [
        queries.near_duplicate_components,
        queries.packed_pieces,
        queries.repeated_passages,
        queries.token_store_round_trip,
        queries.warc_round_trip,
    ],
)
def test_task_retries_do_not_change_results(spark, corpus, monkeypatch, query):
    expected = query(spark, corpus).collect()
    retry_counter = spark.sparkContext.accumulator(0)
    fail_first_attempts(monkeypatch, retry_counter)
    assert_same_rows(query(spark, corpus).collect(), expected)
    assert len(expected) == 60 and retry_counter.value > 0
