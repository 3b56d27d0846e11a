"""Per-node features of HTML pages for the content extraction model."""

from collections.abc import Iterable
from itertools import chain

import numpy as np

from staylake.llm.html_tree import Forest, PurposeHint, NodeKind
from staylake.llm.tree_model import Trees

# Minimum fraction of a page's non-link text for a content wrapper and for the main article.
_WRAPPER_SHARE, _STORY_SHARE = 0.7, 0.15
# An article with links but no headline is a teaser if the page's longest exceeds it by this factor.
_TEASER_RATIO = 4


class ParsedPages:
    """Parsed nodes for a batch of pages. The nodes of page n start at ``bounds[n]``."""

    def __init__(self, pages: Iterable[str]):
        forest = Forest()
        for html in pages:
            forest.add_page(html)
        nodes = np.fromiter(chain.from_iterable(forest.nodes), np.int64).reshape(-1, 5)
        parents, self.depths, self._kinds, self._hints, link_chars = nodes.T
        self.texts, self.trees = forest.texts, Trees(parents, self.depths)
        self.bounds = np.append(self.trees.roots, len(nodes))
        self._page = np.cumsum(parents < 0) - 1
        self._above = np.where(parents < 0, np.arange(len(nodes)), parents)
        self._own_chars = np.fromiter(map(len, self.texts), np.int64)
        self._linked = link_chars
        self._has_headline = self._holds(self._kinds == NodeKind.HEADLINE)
        # Count all text to distinguish wrappers from boilerplate, then recount without boilerplate.
        self._count_text(self._kinds == NodeKind.TEXT)
        self._in_furniture = self.trees.inherited(self._is_furniture())
        self._count_text(self._is_counted & ~self._in_furniture)

    def joined(self, is_content: np.ndarray) -> list[str]:
        """Join each page's selected text nodes with newlines, in document order."""
        selected = np.flatnonzero(is_content & (self._kinds == NodeKind.TEXT))
        texts = [self.texts[node] for node in selected]
        offsets = np.searchsorted(selected, self.bounds)
        return ["\n".join(texts[start:end]) for start, end in zip(offsets, offsets[1:])]

    def declared_content(self) -> np.ndarray:
        """Flag nodes that the markup places inside an article and outside any boilerplate."""
        return self._region(PurposeHint.ARTICLE)[0]

    def features(self) -> np.ndarray:
        """Build the feature matrix: node kind, markup context and text statistics for each node.

        The text statistics are repeated as interaction features for pages with no article markup,
        where the model has to rely on them alone.
        """
        in_article, outside_article = self._region(PurposeHint.ARTICLE)
        context = [
            self._in_furniture,
            in_article,
            outside_article,
            *self._region(PurposeHint.MAIN),
        ]
        kinds = [self._kinds == kind for kind in NodeKind]
        text_stats = self._measures()
        lacks_markup = ~self._of_page(in_article) & ~self._in_furniture
        interactions = [lacks_markup, *(stat * lacks_markup for stat in text_stats)]
        return np.stack(
            [*kinds, *context, *text_stats, *interactions], axis=1, dtype=np.float32
        )

    def _count_text(self, leaf_mask: np.ndarray) -> None:
        """Count total and non-link characters over the selected leaves of each subtree."""
        self._is_counted = leaf_mask
        self._chars = self.trees.summed_upward(self._own_chars * leaf_mask)
        self._prose = self._chars - self.trees.summed_upward(self._linked * leaf_mask)

    def _measures(self) -> list[np.ndarray]:
        is_text, parents = self._is_counted, self._above
        block_counts = np.maximum(self.trees.summed_upward(is_text), 1)
        is_sentence = np.array(
            [text.endswith((".", "!", "?", "。")) for text in self.texts], bool
        )
        is_body_text = np.isin(
            self._kinds, [NodeKind.PARAGRAPH, NodeKind.HEADLINE, NodeKind.HEADING]
        )
        body_chars = np.bincount(parents, self._prose * is_body_text, len(parents))
        has_most_text = (body_chars > 0) & (body_chars == self._of_page(body_chars))
        has_headline_child = (
            np.bincount(parents, self._kinds == NodeKind.HEADLINE, len(parents)) > 0
        )
        page_has_links = self._of_page(self._prose < self._chars)
        return [
            np.minimum(np.log1p(self._chars / block_counts), 7) / 3 - 1,
            1 - self._prose / np.maximum(self._chars, 1),
            self.trees.summed_upward(is_sentence & is_text) / block_counts,
            self._share(),
            self._share()[parents],
            self._has_headline,
            page_has_links,
            self.trees.inherited(has_headline_child),
            self.trees.inherited(has_most_text),
            is_body_text | is_text & is_body_text[parents],
        ]

    def _is_furniture(self) -> np.ndarray:
        """Flag nodes marked up as boilerplate, excluding content wrappers and article headers."""
        is_site_header = (self._hints == PurposeHint.HEADER) & ~self._is_story_header()
        has_boilerplate_hint = (
            np.isin(self._hints, [PurposeHint.FURNITURE, PurposeHint.WIDGET])
            | is_site_header
        )
        return has_boilerplate_hint & ~self._is_wrapper()

    def _is_story_header(self) -> np.ndarray:
        """Flag nodes with an article heading, or the page's only headline next to paragraphs."""
        in_article = self.trees.inherited(self._hints == PurposeHint.ARTICLE)
        in_region = in_article | self.trees.inherited(self._hints == PurposeHint.MAIN)
        headline_counts = self.trees.summed_upward(self._kinds == NodeKind.HEADLINE)
        paragraph_counts = np.bincount(
            self._above, self._kinds == NodeKind.PARAGRAPH, len(self._above)
        )
        is_body_header = (headline_counts == self._of_page(headline_counts)) & (
            paragraph_counts[self._above] > 1
        )
        in_content = in_region | is_body_header & (self._prose == self._chars)
        has_heading = self._holds(self._kinds == NodeKind.HEADING)
        return self._has_headline & in_content | has_heading & in_article

    def _is_wrapper(self) -> np.ndarray:
        """Flag nodes that contain the main article, which some sites wrap in a form or widget."""
        is_region = np.isin(self._hints, [PurposeHint.ARTICLE, PurposeHint.MAIN])
        text_ratio = self._share()
        article_ratio = text_ratio * (is_region & self._has_headline)
        has_main_article = self._holds(
            (article_ratio > _STORY_SHARE)
            & (article_ratio == self._of_page(article_ratio))
        )
        is_layout_widget = (self._hints == PurposeHint.WIDGET) & self._holds(is_region)
        return has_main_article | (self._has_headline | is_layout_widget) & (
            text_ratio > _WRAPPER_SHARE
        )

    def _region(self, hint: PurposeHint) -> tuple[np.ndarray, np.ndarray]:
        """Return masks of the nodes inside and outside elements with ``hint``, ignoring teasers.

        The outside mask excludes ancestors of those elements, and pages that have none.
        """
        is_region = (self._hints == hint) & ~self._in_furniture
        is_short = _TEASER_RATIO * self._prose < self._of_page(self._prose * is_region)
        is_region &= ~is_short | self._has_headline | (self._prose == self._chars)
        inside = self.trees.inherited(is_region) & ~self._in_furniture
        return inside, self._of_page(is_region) & ~inside & ~self._holds(is_region)

    def _holds(self, flags: np.ndarray) -> np.ndarray:
        """Return whether each node or any of its descendants is flagged."""
        return self.trees.summed_upward(flags) > 0

    def _share(self) -> np.ndarray:
        """Return each node's fraction of its page's non-link text."""
        return self._prose / np.maximum(self._of_page(self._prose), 1)

    def _of_page(self, values: np.ndarray) -> np.ndarray:
        """Return, for each node, the maximum value on its page."""
        return np.maximum.reduceat(values, self.bounds[:-1])[self._page]
