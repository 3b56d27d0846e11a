"""Extract the main text of web pages using a graphical model over each page's HTML tree.

Each node has a binary state: whether it contains any article text. Parent-child potentials are
learned from pages whose main text is known. Evidence propagates up and down the tree, so a bare
heading can be kept because of its neighbours, and a long comment dropped because of its ancestors.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass
from difflib import SequenceMatcher
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.llm.corpus import coalesce_text
from staylake.llm.page_features import ParsedPages
from staylake.llm.tasks import Batches, Columns, annotate, blocks, map_batches
from staylake.llm.tree_model import Trees, fit_weights, compute_marginals
from staylake.sources.folders import Scratch, stored


@dataclass(frozen=True)
class ContentModel:
    """Weights of the potentials, one per feature and pair of states."""

    weights: np.ndarray

    def to_json(self) -> str:
        """Serialize the model to a JSON string that ``from_json`` can load."""
        return json.dumps(self.weights.tolist())

    @classmethod
    def from_json(cls, text: str) -> "ContentModel":
        """Load a fitted model from a JSON string."""
        return cls(np.array(json.loads(text)))


def extract_main_text(pages: DataFrame, model: ContentModel) -> DataFrame:
    """Add the main ``text`` of each row's ``html``, its ``n_chars`` and the model's ``certainty``.

    The text contains the blocks with a content probability above 0.5, one per line in page order,
    with character references decoded and whitespace collapsed. It is empty for null pages and pages
    without content. ``certainty`` is the marginal of the page's least confident prediction.
    """

    def extract(html: pa.Array) -> Columns:
        parsed = ParsedPages(html.to_pylist())
        marginals = compute_marginals(
            parsed.trees, parsed.features(), model.weights
        ).round(6)
        texts = parsed.joined(marginals > 0.5)
        certainty = np.minimum.reduceat(
            np.maximum(marginals, 1 - marginals), parsed.bounds[:-1]
        )
        return [texts, list(map(len, texts)), certainty.round(4)]

    return annotate(
        pages, "html", extract, "text string, n_chars long, certainty double"
    )


def label_by_markup(pages: DataFrame) -> DataFrame:
    """Return the pages with article markup, labelled with the article's text as ``main_text``."""

    def extract_article_text(html: pa.Array) -> Columns:
        parsed = ParsedPages(html.to_pylist())
        return [parsed.joined(parsed.declared_content())]

    return annotate(pages, "html", extract_article_text, "main_text string").filter(
        "main_text != ''"
    )


def sample_training_pages(
    pages: DataFrame, max_pages: int, total_bytes: int
) -> DataFrame:
    """Sample up to ``max_pages`` distinct rows by hash, with at most ``total_bytes`` of HTML.

    Raises ValueError if the input is not empty but no single page fits within the byte limit.
    """
    key = F.xxhash64(*pages.columns)
    size = F.octet_length("html")
    sizes = pages.filter(size <= total_bytes).select(key.alias("key"), size).distinct()
    sampled_keys, remaining_bytes = [], total_bytes
    for page_key, n_bytes in sizes.orderBy("key").limit(max_pages).collect():
        if n_bytes <= remaining_bytes:
            sampled_keys.append(page_key)
            remaining_bytes -= n_bytes
    if not sampled_keys and not pages.isEmpty():
        raise ValueError(f"No training page fits into {total_bytes} bytes")
    return pages.filter(key.isin(sampled_keys)).distinct().orderBy(key).limit(max_pages)


def sample_labelled_pages(
    pages: DataFrame, max_pages: int, total_bytes: int
) -> DataFrame:
    """Sample pages with article markup and return their ``html`` and ``main_text``.

    Labels increasing fractions of the input until enough pages are found or all have been tried,
    then applies ``sample_training_pages``.
    Raises ValueError if any page has text but none has article markup.
    """
    html = pages.select(coalesce_text("html").alias("html"))
    n_distinct = html.agg(F.approx_count_distinct(F.xxhash64("html"))).first()[0]
    sample_modulus = max(1, n_distinct // (2 * max_pages))
    with Scratch(pages.sparkSession) as scratch:
        while True:
            sample = html.filter(f"xxhash64(html) % {sample_modulus} = 0")
            article_pages = scratch.keep(
                label_by_markup(sample).select("html").distinct()
            )
            if sample_modulus == 1 or article_pages.count() >= max_pages:
                break
            sample_modulus = max(1, sample_modulus // 4)
        if article_pages.isEmpty() and _has_text(html):
            raise ValueError(
                "No training page: the pages have text, but none marks up an article"
            )
        return stored(
            label_by_markup(
                sample_training_pages(article_pages, max_pages, total_bytes)
            )
        )


def _has_text(pages: DataFrame) -> bool:
    def detect_text(html: pa.Array) -> Columns:
        parsed = ParsedPages(html.to_pylist())
        return [list(map(bool, parsed.joined(np.ones(len(parsed.texts), bool))))]

    return (
        not annotate(pages, "html", detect_text, "has_text boolean")
        .filter("has_text")
        .isEmpty()
    )


def fit_content_model(
    labelled: DataFrame, max_pages: int = 1000, total_bytes: int = 100_000_000
) -> ContentModel:
    """Fit a model on rows with ``html`` and the expected ``main_text``.

    Spark parses a sample limited to ``max_pages`` pages and ``total_bytes``, and only the node
    features are collected to the driver. A model fitted on empty input never predicts content.
    """
    examples = labelled.select(
        *(coalesce_text(name).alias(name) for name in ("html", "main_text"))
    )
    schema = "up int, depth int, state int, features array<float>"
    nodes = map_batches(
        sample_training_pages(examples, max_pages, total_bytes),
        _build_node_examples,
        schema,
    ).toArrow()
    parent_offsets, depths, states = (
        nodes[name].to_numpy() for name in ("up", "depth", "state")
    )
    trees = Trees(
        np.where(depths == 0, -1, np.arange(len(parent_offsets)) - parent_offsets),
        depths,
    )
    features = (
        nodes["features"].combine_chunks().flatten().to_numpy().astype(np.float64)
    )
    n_features = ParsedPages([""]).features().shape[1]
    return ContentModel(fit_weights(trees, features.reshape(-1, n_features), states))


def _build_node_examples(batches: Batches) -> Iterator[Columns]:
    """Emit one training row per node in document order; ``up`` is the row offset to its parent."""
    for block in blocks(batches, "html"):
        parsed = ParsedPages(block["html"].to_pylist())
        is_content = np.zeros(len(parsed.texts), bool)
        for (start, end), main_text in zip(
            pairwise(parsed.bounds), block["main_text"].to_pylist()
        ):
            leaves = [node for node in range(start, end) if parsed.texts[node]]
            leaf_texts = [parsed.texts[node] for node in leaves]
            lines = [" ".join(line.split()) for line in main_text.split("\n")]
            for match in SequenceMatcher(
                None, leaf_texts, lines, autojunk=False
            ).get_matching_blocks():
                is_content[leaves[match.a : match.a + match.size]] = True
        features = parsed.features()
        yield [
            np.arange(len(features)) - parsed.trees.parents,
            parsed.depths,
            (parsed.trees.summed_upward(is_content) > 0).astype(np.int32),
            pa.FixedSizeListArray.from_arrays(features.ravel(), features.shape[1]),
        ]
