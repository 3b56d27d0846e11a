"""Test line-level quality rules on known examples, and document filtering against the sample labels."""

import random

import pyarrow.parquet as pq

from staylake.llm import queries
from staylake.llm.quality_rules import QualityRules, judge_quality, filter_by_quality
from tests.llm.corpora import make_df, random_prose, assert_same_rows

BODY = random_prose(random.Random(0))
# Synthetic boilerplate lines, each mapped to the rule it violates.
BOILERPLATE_LINES = {
    "cheap flights cheap hotels best deals": "punctuation",
    "Buy*** now### and$$$ save%%% today.": "punctuation",
    "WIN!! A!! PRIZE!! NOW!!": "punctuation",
    "Home | News | Sport | Example Inc.": "navigation",
    "Read more...": "navigation",
    "© 2024 Example. All rights reserved.": "boilerplate",
    "This site uses cookies to work.": "boilerplate",
    "Click here to subscribe!": "boilerplate",
    "Share this article with a friend.": "boilerplate",
}


def test_each_rule_removes_matching_lines_and_preserves_prose(spark):
    valid_lines = [
        'She said "it costs $5."',
        "It ends. Or not",
        "",
        "以上です。",
        "Either a | b.",
    ]
    valid_lines += ["Sie sagte: „Es ist vorbei.“", "It was proven.[3][4]", "جملہ ہے۔"]
    valid_lines += ["**This whole sentence is set in bold type.**"]
    rows = [
        (n, f"{BODY}\n{line}")
        for n, line in enumerate([*BOILERPLATE_LINES, *valid_lines])
    ]
    results = judge_quality(make_df(spark, rows)).orderBy("doc_id").collect()
    for row, rule in zip(results, BOILERPLATE_LINES.values()):
        assert (row.clean_text, row.kept, row[f"n_{rule}_lines"]) == (BODY, True, 1)
    assert all(row.clean_text == row.text for row in results[len(BOILERPLATE_LINES) :])


def test_drops_documents_exceeding_removal_limit_or_failing_base_rules(spark):
    menu = " | ".join(f"entry{n}" for n in range(60))
    texts = [f"{BODY}\nMenu", f"{menu}\n{BODY}", "Too short.", f"{BODY}\n{BODY}", None]
    rows = list(enumerate(texts))
    assert_same_rows(filter_by_quality(make_df(spark, rows)).collect(), [(0, BODY)])
    lenient_rules = QualityRules(max_lost_share=0.9, min_words=1)
    assert_same_rows(
        filter_by_quality(make_df(spark, rows), lenient_rules).collect(),
        [(0, BODY), (1, BODY), rows[2]],
    )


def test_custom_rules_replace_built_in_rules(spark):
    rules = QualityRules({"draft": lambda lines: lines.contain("^DRAFT")})
    row = judge_quality(make_df(spark, [(1, f"DRAFT.\n{BODY}\nMenu")]), rules).first()
    assert (row.n_draft_lines, row.clean_text) == (1, f"{BODY}\nMenu")


def test_quality_verdicts_agree_with_sample_labels(spark, sample):
    labels = pq.read_table(f"{sample}/labels.parquet").to_pydict()
    label_by_doc_id = dict(zip(labels["doc_id"], labels["quality"]))
    results = queries.quality_verdicts(spark, sample).filter("n_words >= 50").collect()
    passed_by_label = [
        [row.kept for row in results if label_by_doc_id.get(row.doc_id) == label]
        for label in (0, 1)
    ]
    assert (
        sum(passed_by_label[0]) / len(passed_by_label[0]) < 0.1
        and sum(passed_by_label[1]) / len(passed_by_label[1]) > 0.97
    )
