"""Test message passing against brute force, malformed HTML parsing and held-out page extraction."""

import html
import random
import re
from itertools import product

import numpy as np
import pytest

from staylake.llm.corpus import read_table
from staylake.llm.html_extraction import (
    ContentModel,
    extract_main_text,
    fit_content_model,
    label_by_markup,
    sample_training_pages,
)
from staylake.llm.page_features import ParsedPages
from staylake.llm.tree_model import Trees
from tests.llm.corpora import make_df, random_sentence


def test_sum_product_marginals_match_brute_force():
    parents = np.array([-1, 0, 1, 1, 0, 4, -1, 6])
    depths = np.array([0, 1, 2, 2, 1, 2, 0, 1])
    potentials = np.random.default_rng(0).normal(0, 2, (8, 2, 2))
    nodes = np.arange(8)
    expected = np.zeros_like(potentials)
    for states in map(np.array, product((0, 1), repeat=8)):
        indices = nodes, np.where(parents < 0, 1, states[parents]), states
        expected[indices] += np.exp(potentials[indices].sum())
    actual = Trees(parents, depths).pair_marginals(potentials)
    np.testing.assert_allclose(actual, expected / expected[0].sum())


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("<P>a <b>b</B>c\n\t d<p>&lt;e&gt; &amp;amp; &#233;", "a bc d\n<e> &amp; é"),
        (
            '<script>x="</p><p>"</script><style>p{}</style><!-- <p>no -->yes<title>t</title>',
            "yes",
        ),
        (
            "<div title='a > b'>1 < 2</span></div></div>3<br>4<svg/>5<!-- open",
            "1 < 2\n3\n45",
        ),
        ("<table><tr><td>a<td>b<tr><td>c</table><ul><li>d<li>e", "a\nb\nc\nd\ne"),
        pytest.param("<div>" * 3000 + "deep" + "<a href='" * 3000, "deep", id="deep"),
    ],
)
def test_parses_malformed_html_into_visible_text_blocks(page, expected):
    parsed = ParsedPages([page])
    assert parsed.joined(np.ones(len(parsed.texts), bool)) == [expected]


ARTICLE_SENTENCE = (
    "The tide came in at noon, and it went out again before the boats were back."
)


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ('<article class="tag-social has-comments overflow-hidden">{}</article>', "{}"),
        ("<form><nav>Home</nav><article>{}</article></form>", "{}"),
        (
            '<div class="widget"><div class="post">{}</div></div><p class="widget">About me',
            "{}",
        ),
        (
            '<div class="sidebar-wrap"><article><h1>T</h1>{0}</article></div><p>{0} {0}',
            "T\n{}",
        ),
        (
            "<header><h1>Site</h1></header><article><header><h2>T</h2></header>{}",
            "T\n{}",
        ),
        ('<article><h2 id="social">T</h2><section id="the-search-for-it">{}', "T\n{}"),
        (
            '<article>a <span class="ad">b <span>c</span> d</span> e<span hidden>f<p>{}',
            "a e\n{}",
        ),
        (
            '<article>a <span class="search-term">b</span><video>No video.</video>{}',
            "a b\n{}",
        ),
        ('<article><pre><span class="comment"># a</span> b</pre>{}', "# a b\n{}"),
        ("<article>{}</article><article><a>Another story</a> in brief</article>", "{}"),
    ],
)
def test_declared_content_ignores_misleading_tags_and_attributes(page, expected):
    parsed = ParsedPages([page.format(ARTICLE_SENTENCE)])
    assert parsed.joined(parsed.declared_content()) == [
        expected.format(ARTICLE_SENTENCE)
    ]


def generate_non_semantic_page(rng):
    """Return the HTML and article text of a synthetic page with no semantic tags or attributes."""
    lines = [random_sentence(rng, rng.randint(1, 40)) for _ in range(rng.randint(2, 8))]
    article = f"<h1>{lines[0]}</h1>" + "".join(f"<p>{line}" for line in lines[1:])
    links = "".join(f"<li><a>{random_sentence(rng, 2)}</a>" for _ in range(4))
    comments = "".join(
        f"<div><a>Reader</a><p>{random_sentence(rng, 30)}</div>" for _ in range(3)
    )
    parts = rng.sample(
        [article, f"<ul>{links}</ul>", comments, f"<p>{random_sentence(rng)}"], 4
    )
    return "".join(f"<div>{part}</div>" for part in parts), "\n".join(lines)


def test_model_learns_non_semantic_layout_and_round_trips_through_json(spark):
    rng = random.Random(0)
    schema = "html string, main_text string"
    pages = [generate_non_semantic_page(rng) for _ in range(300)]
    model = fit_content_model(
        make_df(spark, [*pages[:200], (None, None)], schema), max_pages=60
    )
    held_out_df = make_df(spark, [*pages[200:], (None, ""), ("", "")], schema)
    rows = extract_main_text(
        held_out_df, ContentModel.from_json(model.to_json())
    ).collect()
    assert len(rows) == 102 and all(row.n_chars == len(row.text) for row in rows)
    assert sum(row.text == row.main_text for row in rows) >= 100


def test_training_sample_respects_total_size_limit(spark):
    pages_df = make_df(spark, [(letter * 400,) for letter in "aabcd"], "html string")
    assert sample_training_pages(pages_df, 10, 1000).count() == 2
    with pytest.raises(ValueError, match="No training page"):
        sample_training_pages(pages_df, 10, 399)


def test_extracts_articles_from_held_out_sample_pages(spark, sample):
    pages_df = read_table(spark, sample, "pages")
    model = fit_content_model(label_by_markup(pages_df.filter("page_id < 100")))
    for row in extract_main_text(pages_df.filter("page_id >= 100"), model).collect():
        article = re.search("<article>(.*)</article>", row.html, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        assert row.text == "\n".join(filter(None, blocks))
