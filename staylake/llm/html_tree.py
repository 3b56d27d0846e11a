"""Parse possibly malformed HTML into a tree of block elements with text nodes as leaves."""

import re
from collections import Counter
from dataclasses import dataclass, field
from enum import IntEnum
from functools import lru_cache
from html import unescape


class NodeKind(IntEnum):
    """Node type, derived from the HTML tag."""

    BOX, TEXT, PARAGRAPH, HEADLINE, HEADING, LIST, ITEM = range(7)


class PurposeHint(IntEnum):
    """An element's likely purpose, inferred from its tag or attributes."""

    NONE, MAIN, ARTICLE, HEADER, WIDGET, FURNITURE = range(6)


# Elements whose text is fallback content, shown only if the browser cannot render the element.
_EMBEDDED_TAGS = "audio canvas object video"
# HTML block elements, plus form controls and embedded media, which are treated as blocks.
_TAGS_BY_KIND = {
    NodeKind.BOX: "address article aside button center details dialog div fieldset figure footer form "
    f"header hgroup label legend main menu nav search section select {_EMBEDDED_TAGS}",
    NodeKind.PARAGRAPH: "blockquote caption figcaption p pre summary",
    NodeKind.HEADLINE: "h1",
    NodeKind.HEADING: "h2 h3 h4 h5 h6",
    NodeKind.LIST: "dl ol table tbody tfoot thead tr ul",
    NodeKind.ITEM: "dd dt li option td th",
}
_KIND_BY_TAG = {
    tag: kind for kind, tags in _TAGS_BY_KIND.items() for tag in tags.split()
}
_INLINE_BOXES = ("span", "ins")

# Open elements that each start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "option": {"option"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords that mark an element as non-content, even in the middle of a sentence.
_AD_AND_HIDDEN_WORDS = "ad ads adsbygoogle advert advertisement advertising adverts hidden sponsor sponsored"
# Keywords in tags, classes, ids and roles that indicate a purpose; the first matching hint is used.
_RAW_HINT_WORDS = {
    PurposeHint.FURNITURE: f"{_AD_AND_HIDDEN_WORDS} alert aside banner breadcrumb breadcrumbs button comment "
    "commentlist comments complementary consent contentinfo cookie cookies copyright dialog "
    "disclaimer discussion disqus foot footer gdpr login masthead menu modal nav navbar navigation "
    "newsletter notice notification pager pagination popup promo promoted recommended related "
    "replies reply search select share sharing side sidebar signup social subscribe tags toc "
    "toolbar topbar",
    PurposeHint.WIDGET: "form widget",
    PurposeHint.HEADER: "head header",
    PurposeHint.ARTICLE: "article entry post story",
    PurposeHint.MAIN: "content main",
}
_HINT_WORDS = {
    hint: frozenset(words.split()) for hint, words in _RAW_HINT_WORDS.items()
}
# Names that describe an element's state, topic or styling, not its purpose, such as "has-sidebar".
_NON_SEMANTIC_NAME = re.compile(
    r"(category|has|no|overflow|tag|with|without)[-_A-Z].*|.*[-_](closed|enabled|free|open)|.*:.*"
)
# Matches an id that is a slug of a section title.
_SLUG = re.compile(r"[a-z0-9]++(?:-[a-z0-9]++){3,}")

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | [!?][^>]*>?
           | (script|style|title|textarea|noscript|template|svg|iframe)(?=[\s/>])
             (?:[^<>]*/>|.*?(?:</\1\s*>|\Z))
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>? )""",
    re.ASCII | re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


@dataclass
class Forest:
    """The nodes of multiple pages in document order; each page's root has parent index -1."""

    nodes: list[tuple[int, int, NodeKind, PurposeHint, int]] = field(
        default_factory=list
    )
    texts: list[str] = field(default_factory=list)

    def add(
        self,
        parent: int,
        depth: int,
        kind: NodeKind,
        hint: PurposeHint,
        text="",
        link_chars=0,
    ) -> int:
        """Append a node and return its index. ``link_chars`` counts its characters inside links."""
        self.nodes.append((parent, depth, kind, hint, link_chars))
        self.texts.append(text)
        return len(self.texts) - 1

    def add_page(self, html: str) -> None:
        """Parse and append a page in linear time, skipping scripts, styles and comments."""
        builder = _PageBuilder(self)
        parts = _MARKUP.split(html.removeprefix("\ufeff"))
        builder.text(parts[0])
        for slash, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            if slash:
                builder.end(tag.lower())
            elif tag:
                builder.start(tag.lower(), attributes)
            if text:
                builder.text(text)
        builder.end_block()


def _is_semantic_name(tag: str, attribute: str, name: str) -> bool:
    if attribute == "id":
        return _KIND_BY_TAG.get(tag) not in (
            NodeKind.HEADLINE,
            NodeKind.HEADING,
        ) and not _SLUG.fullmatch(name)
    return attribute in (
        "class",
        "role",
        "itemprop",
    ) and not _NON_SEMANTIC_NAME.fullmatch(name)


@lru_cache(maxsize=4096)
def _extract_purpose_words(tag: str, attributes: str) -> frozenset[str]:
    """Extract keywords from a tag and its attributes, adding "hidden" if its text is not shown."""
    words = {"hidden" if tag in _EMBEDDED_TAGS.split() else tag}
    for attribute, value in _ATTRIBUTE.findall(attributes):
        attribute = attribute.lower()
        names = value.strip("\"'").split()
        if (
            attribute == "hidden"
            or attribute == "style"
            and "display:none" in "".join(names)
        ):
            words.add("hidden")
        for name in names:
            if _is_semantic_name(tag, attribute, name):
                words.update(map(str.lower, _NAME_WORD.findall(name)))
    return frozenset(words)


@lru_cache(maxsize=4096)
def _infer_hint(tag: str, attributes: str) -> PurposeHint:
    words = _extract_purpose_words(tag, attributes)
    return next(
        (hint for hint, keywords in _HINT_WORDS.items() if keywords & words),
        PurposeHint.NONE,
    )


class _PageBuilder:
    """Builds one page's tree, ignoring unmatched end tags and inferring missing ones."""

    def __init__(self, forest: Forest):
        self._forest = forest
        self._open = [("", forest.add(-1, 0, NodeKind.BOX, PurposeHint.NONE))]
        self._open_count = Counter()
        self._pending: list[str] = []
        self._linked = 0
        self._in_link = False
        self._muted_depth = 0

    def text(self, text: str) -> None:
        if not self._muted_depth and (self._pending or not text.isspace()):
            self._pending.append(unescape(text))
            self._linked += len(text) * self._in_link

    def start(self, tag: str, attributes: str) -> None:
        if tag in _KIND_BY_TAG:
            self.end_block()
            while (
                self._open[-1][0] in _IMPLIED_END_TAGS.get(tag, ())
                or self._open[-1][0] == "p"
            ):
                self._close()
            self._enter(tag, _KIND_BY_TAG[tag], _infer_hint(tag, attributes))
        elif tag in ("br", "hr"):
            self.end_block()
        elif tag == "a":
            self._in_link = True
        elif tag in _INLINE_BOXES:
            self._start_inline(tag, attributes)

    def end(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        elif self._muted_depth and tag in _INLINE_BOXES:
            self._muted_depth -= 1
        elif self._open_count.get(tag):
            self.end_block()
            while self._close() != tag:
                continue
        elif tag == "p":
            self.end_block()

    def end_block(self) -> None:
        if self._pending:
            if text := " ".join("".join(self._pending).split()):
                parent = self._open[-1][1]
                link_chars = min(self._linked, len(text))
                self._forest.add(
                    parent,
                    len(self._open),
                    NodeKind.TEXT,
                    PurposeHint.NONE,
                    text,
                    link_chars,
                )
            self._pending, self._linked, self._muted_depth = [], 0, 0

    def _start_inline(self, tag: str, attributes: str) -> None:
        """Add a node for boilerplate that starts a block; skip ads and hidden text mid-block.

        In preformatted text, names such as "comment" only indicate syntax highlighting.
        """
        if self._pending:
            words = _extract_purpose_words(tag, attributes)
            if self._muted_depth or not words.isdisjoint(_AD_AND_HIDDEN_WORDS.split()):
                self._muted_depth += 1
        elif not self._open_count["pre"]:
            if (
                _infer_hint(tag, attributes) == PurposeHint.FURNITURE
                or self._open_count[tag]
            ):
                self._enter(tag, NodeKind.BOX, PurposeHint.FURNITURE)

    def _enter(self, tag: str, kind: NodeKind, hint: PurposeHint) -> None:
        self._open.append(
            (tag, self._forest.add(self._open[-1][1], len(self._open), kind, hint))
        )
        self._open_count[tag] += 1

    def _close(self) -> str:
        tag, _ = self._open.pop()
        self._open_count[tag] -= 1
        return tag
