"""Test the pipeline and its operators on synthetic cases, empty tables and conflicting column names."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from staylake.functions.sql import quoted
from staylake.llm import queries
from staylake.llm.corpus import read_table
from staylake.llm.html_extraction import (
    extract_main_text,
    fit_content_model,
    label_by_markup,
)
from staylake.llm.quality_rules import judge_quality
from staylake.llm.secret_scan import scan_secrets
from staylake.sources.folders import stored
from tests.llm.corpora import (
    make_df,
    random_prose,
    assert_same_rows,
    random_sentence,
    token_ids,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PAGES_SCHEMA = "page_id long, url string, html string"
CONFLICTING_COLUMN_NAMES = [
    "row",
    "row_id",
    "key",
    "turn",
    "runs",
    "Kept",
    "secrets",
    "c0",
    "a.b",
    "length",
]


def write_source(spark, folder, documents, items):
    make_df(spark, documents, DOCUMENTS_SCHEMA).write.parquet(
        f"{folder}/documents.parquet"
    )
    make_df(spark, items, "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    make_df(spark, [], PAGES_SCHEMA).write.parquet(f"{folder}/pages.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def nothing(spark, tmp_path_factory):
    return write_source(spark, tmp_path_factory.mktemp("nothing"), [], [])


def test_each_stage_drops_expected_rows_and_preserves_columns(spark, tmp_path):
    rng = random.Random(0)
    clean_text = random_prose(rng)
    other_text = random_prose(rng)
    long_text = random_sentence(rng, 200)
    benchmark_text = random_sentence(rng, 30)
    texts = {
        1: f"{clean_text}\nHome | News | Sport",
        2: "Too short.",
        3: clean_text,
        4: f"{other_text}\n{clean_text.splitlines()[0]}",
        5: long_text,
        6: f"Once more: {long_text}",
        7: f"{random_prose(rng)} {benchmark_text}",
        8: None,
        None: random_prose(rng),
    }
    rows = [
        (doc_id, text, None, "web", None)
        for doc_id, text in [*texts.items(), (5, long_text)]
    ]
    source_dir = write_source(spark, tmp_path, rows, [(0, benchmark_text)])
    docs_df = read_table(spark, source_dir, "documents").withColumns(
        {c: F.lit(c) for c in CONFLICTING_COLUMN_NAMES}
    )
    columns = docs_df.columns
    remaining_ids = [row[0] for row in rows]
    for (_, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [(2, 8), (3,), (5, 6), (7,)]
    ):
        docs_df = stored(stage(spark, docs_df, source_dir))
        for doc_id in removed_ids:
            remaining_ids.remove(doc_id)
        assert docs_df.columns == columns
        assert_same_rows(docs_df.select("doc_id").collect(), zip(remaining_ids))
    expected_texts = {1: clean_text, 4: other_text, 5: long_text, None: texts[None]}
    assert_same_rows(
        docs_df.collect(),
        (
            (n, t, None, "web", len(t), *CONFLICTING_COLUMN_NAMES)
            for n, t in expected_texts.items()
        ),
    )
    packed_df = corpus_pipeline.packing(spark, docs_df, source_dir).select(
        "doc_id", "length"
    )
    assert_same_rows(
        packed_df.collect(),
        ((n, len(token_ids(text))) for n, text in expected_texts.items()),
    )


def test_cli_writes_tokens_of_cleaned_documents(spark, tmp_path):
    rng = random.Random(1)
    long_text = random_prose(rng, 9)
    short_text = random_prose(rng)
    texts = [f"{long_text}\nHome | News | Sport", short_text, short_text, "Too short."]
    rows = [(doc_id, text, "en", "web", len(text)) for doc_id, text in enumerate(texts)]
    corpus_pipeline.main(
        [write_source(spark, tmp_path, rows, []), str(tmp_path / "packed")]
    )
    (sequence,) = spark.read.parquet(str(tmp_path / "packed")).collect()
    assert (sequence.ids, sequence.doc_ids) == (
        token_ids(long_text) + token_ids(short_text),
        [0, 1],
    )


@pytest.mark.parametrize(
    "operator, replaced", [(judge_quality, "Kept"), (scan_secrets, "secrets")]
)
def test_output_columns_overwrite_only_same_named_input_columns(
    spark, operator, replaced
):
    result_df = operator(
        make_df(spark, [(None, None)]).withColumns(
            {c: F.lit(c) for c in CONFLICTING_COLUMN_NAMES}
        )
    )
    preserved_columns = [name for name in CONFLICTING_COLUMN_NAMES if name != replaced]
    assert (
        list(result_df.select(*map(quoted, preserved_columns)).first())
        == preserved_columns
    )
    assert result_df.select(replaced).first()[0] in (False, [])


@pytest.mark.parametrize(
    "query",
    [
        queries.near_duplicate_components,
        queries.benchmark_leaks,
        queries.repeated_passages,
        queries.token_store_round_trip,
        queries.deduplicated_lines,
        queries.secret_spans,
        queries.warc_round_trip,
    ],
)
def test_query_returns_no_rows_for_empty_tables(spark, nothing, query):
    assert query(spark, nothing).collect() == []


def test_pipeline_writes_empty_output_for_empty_tables(spark, nothing, tmp_path):
    corpus_pipeline.main([nothing, str(tmp_path / "pieces")])
    output_df = spark.read.parquet(str(tmp_path / "pieces"))
    assert output_df.isEmpty() and "sequence_id" in output_df.columns


def test_model_fit_on_empty_training_set_extracts_no_content(spark, nothing):
    model = fit_content_model(label_by_markup(read_table(spark, nothing, "pages")))
    assert (
        extract_main_text(make_df(spark, [("<p>Text.",)], "html string"), model)
        .first()
        .text
        == ""
    )
