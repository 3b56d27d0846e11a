"""Test Spark queries against their reference SQL in DuckDB."""

import random
from importlib.resources import files

import duckdb
import pytest

from staylake.llm import queries
from tests.llm.corpora import EDGE_CASE_TEXTS, make_df, assert_same_rows


@pytest.fixture(scope="module")
def odd(spark, tmp_path_factory):
    rng = random.Random(0)
    corpus_dir = tmp_path_factory.mktemp("odd")
    fragments = ["a ", "B ", "é\t", "#|", "\n", "\n", " ", "c\r\n", "d. ", "e "]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randrange(150))) for _ in range(60)),
    ]
    docs_df = make_df(spark, list(enumerate(texts * 2)))
    docs_df.write.parquet(f"{corpus_dir}/documents.parquet")
    pages_df = docs_df.selectExpr("doc_id AS page_id", "'u' AS url", "text AS html")
    pages_df.write.parquet(f"{corpus_dir}/pages.parquet")
    return str(corpus_dir)


@pytest.mark.parametrize("folder", ["sample", "odd"])
@pytest.mark.parametrize("query", [queries.quality_verdicts, queries.warc_round_trip])
def test_query_matches_reference_sql(spark, request, folder, query):
    source_dir = request.getfixturevalue(folder)
    conn = duckdb.connect()
    for table in ("documents", "pages"):
        conn.register(
            table, spark.read.parquet(f"{source_dir}/{table}.parquet").toArrow()
        )
    expected = conn.sql(
        (files("staylake.llm") / "sql" / f"{query.__name__}.sql").read_text()
    )
    assert_same_rows(
        query(spark, source_dir).select(expected.columns).collect(), expected.fetchall()
    )
