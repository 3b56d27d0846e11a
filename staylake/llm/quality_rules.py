"""Quality filtering: remove non-prose lines, then drop documents that lose too much text."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from staylake.llm.arrays import mix64, lengths_to_offsets, runs, to_bytes_and_offsets
from staylake.llm.corpus import unwrap_row_struct, coalesce_text, wrap_row_struct
from staylake.llm.tasks import Columns, annotate
from staylake.llm.words import Words, split_on_whitespace

SYMBOLS = b"#*$%&|<>"

# Patterns for sentence endings, menu separators, standalone menu entries, and phrases that mark a
# short line as a legal or technical notice.
_SENTENCE_END = r"""[.!?…؟۔।։።]["'“”‘’«»)\]*_]*(\[\d+\])*(\s|$)|[。！？]|:\s*$"""
_SEPARATOR = r"\s[|>»›·•]\s"
_MENU_ENTRY = (
    r"(?i)^\W*(home|menu|search|share|print|subscribe|(log|sign) ?(in|out|up)|read more"
    r"|(next|previous)( page| post| article)?|back to top|skip to (main )?content"
    r"|about us|contact( us)?|page \d+( of \d+)?)[\s[:punct:]»›…]*$"
)
_BOILERPLATE_NOTICE = (
    r"(?i)all rights reserved|^\s*(©|copyright (©|\(c\)|\d{4}))|licensed under|spdx-license"
    r"|privacy policy|terms of (use|service)|cookie (policy|settings)|(uses?|accept) (all )?cookies"
    r"|(enable|requires) javascript|javascript is (disabled|required)|to our newsletter|lorem ipsum"
    r"|^\W*(click here|follow us on|posted by|share this (article|page|post|story))\b"
)
_NOTICE_WORDS = 40

_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, lost_share double, clean_text string"
)


class LineBatch:
    """Lines from a block of documents, with the per-line statistics that rules use."""

    def __init__(self, texts: pa.Array):
        self.texts = texts
        self.words = split_on_whitespace(texts)
        self.n_words = np.diff(self.words.bounds)
        self.n_chars = pc.utf8_length(texts).to_numpy()
        self.n_bytes = pc.binary_length(texts).to_numpy()
        self.n_symbols = self.count_of(SYMBOLS)

    def count_of(self, characters: bytes) -> np.ndarray:
        """Count occurrences of the given ASCII characters in each line."""
        data, offsets = to_bytes_and_offsets(self.texts)
        byte_mask = data.tobytes().translate(
            bytes(byte in characters for byte in range(256))
        )
        return np.diff(
            np.searchsorted(np.flatnonzero(np.frombuffer(byte_mask, bool)), offsets)
        )

    def contain(self, pattern: str) -> np.ndarray:
        """Flag lines that contain a match for an RE2 pattern."""
        return pc.match_substring_regex(self.texts, pattern).to_numpy(
            zero_copy_only=False
        )


def bad_punctuation(lines: LineBatch) -> np.ndarray:
    """Flag lines with no sentence ending, a symbol ratio above 1/8, or too many ``!`` and ``?``."""
    is_symbol_heavy = (lines.n_symbols > 2) & (8 * lines.n_symbols > lines.n_chars)
    n_marks = lines.count_of(b"!?")
    return (
        ~lines.contain(_SENTENCE_END)
        | is_symbol_heavy
        | (n_marks > 3) & (2 * n_marks > lines.n_words)
    )


def navigation(lines: LineBatch) -> np.ndarray:
    """Flag lines that are a delimited list of short entries or a single menu entry."""
    n_separators = pc.count_substring_regex(lines.texts, _SEPARATOR).to_numpy()
    return (n_separators > 1) & (5 * n_separators >= lines.n_words) | lines.contain(
        _MENU_ENTRY
    )


def boilerplate(lines: LineBatch) -> np.ndarray:
    """Flag short copyright, cookie, JavaScript or newsletter notices."""
    return (lines.n_words <= _NOTICE_WORDS) & lines.contain(_BOILERPLATE_NOTICE)


LINE_RULES = {
    "punctuation": bad_punctuation,
    "navigation": navigation,
    "boilerplate": boilerplate,
}


@dataclass(frozen=True)
class QualityRules:
    """Named line-level rules and document-level thresholds for quality filtering."""

    line_rules: Mapping[str, Callable[[LineBatch], np.ndarray]] = field(
        default_factory=LINE_RULES.copy
    )
    max_lost_share: float = 0.4
    min_words: int = 50
    max_repeat_percent: int = 50


def judge_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics, ``clean_text`` and a ``kept`` flag, evaluating each row independently.

    Words are delimited by ASCII whitespace. These metrics are computed on the original text:

    - ``n_words``, ``word_chars`` (characters in those words) and ``n_symbols``;
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words covered by a repeated trigram;
    - ``base_failed``: too few words or too many repeated words. True for null or empty text.

    ``n_<rule>_lines`` counts the lines that fail a rule; blank lines never fail. ``lost_share`` is
    the fraction of line characters that are in failed lines. ``kept`` is false if that exceeds
    ``max_lost_share`` or ``base_failed`` is true.
    """
    added_schema = ", ".join(
        [_METRICS_SCHEMA, *(f"n_{name}_lines long" for name in rules.line_rules)]
    )
    return annotate(
        documents, "text", partial(_evaluate_rules, rules=rules), added_schema
    )


def filter_by_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass the rules, with their original columns and cleaned ``text``."""
    passed_df = judge_quality(
        wrap_row_struct(documents, coalesce_text().alias("text")), rules
    ).filter("kept")
    return unwrap_row_struct(passed_df, text=passed_df["clean_text"])


def _evaluate_rules(texts: pa.Array, rules: QualityRules) -> Columns:
    doc_lines = pc.split_pattern(texts, "\n")
    lines = LineBatch(doc_lines.flatten())
    doc_offsets = doc_lines.offsets.to_numpy()

    def sum_per_doc(values: np.ndarray) -> np.ndarray:
        return np.diff(lengths_to_offsets(values)[doc_offsets])

    has_words = lines.n_words > 0
    rule_failures = [rule(lines) & has_words for rule in rules.line_rules.values()]
    failed_mask = np.logical_or.reduce([np.zeros_like(has_words), *rule_failures])
    removed_ratio = sum_per_doc(lines.n_chars * failed_mask) / np.maximum(
        sum_per_doc(lines.n_chars), 1
    )
    clean_lines = lines.texts.filter(~failed_mask)
    clean_doc_lines = pa.LargeListArray.from_arrays(
        lengths_to_offsets(~failed_mask)[doc_offsets], clean_lines
    )

    words = Words(
        lines.words.hashes, lines.words.lengths, lines.words.bounds[doc_offsets]
    )
    n_words = np.diff(words.bounds)
    n_repeat_words = _count_repeated_ngram_words(words)
    n_spaces = sum_per_doc(lines.n_bytes) - np.diff(
        lengths_to_offsets(words.lengths)[words.bounds]
    )
    is_repetitive = 100 * n_repeat_words > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive
    return [
        n_words,
        sum_per_doc(lines.n_chars) - n_spaces,
        sum_per_doc(lines.n_symbols),
        sum_per_doc(has_words & _flag_duplicate_lines(doc_lines)),
        n_repeat_words,
        base_failed,
        ~base_failed & (removed_ratio <= rules.max_lost_share),
        removed_ratio,
        pc.binary_join(clean_doc_lines, pa.scalar("\n", texts.type)),
        *map(sum_per_doc, rule_failures),
    ]


def _flag_duplicate_lines(doc_lines: pa.ListArray) -> np.ndarray:
    """Flag lines that duplicate an earlier line in the same document."""
    line_codes = doc_lines.flatten().dictionary_encode().indices.to_numpy()
    _, first_indices = np.unique(
        pc.list_parent_indices(doc_lines).to_numpy() << 32 | line_codes,
        return_index=True,
    )
    is_duplicate = np.ones(len(line_codes), bool)
    is_duplicate[first_indices] = False
    return is_duplicate


def _count_repeated_ngram_words(words: Words, width: int = 3) -> np.ndarray:
    shingles = words.shingles(width)
    keys = shingles.hashes + mix64(shingles.owners)
    order = np.argsort(keys)
    _, counts = runs(keys[order])
    is_covered = np.zeros(len(words.hashes), bool)
    is_covered[
        shingles.starts[order[np.repeat(counts > 1, counts)], None] + np.arange(width)
    ] = True
    return np.diff(lengths_to_offsets(is_covered)[words.bounds])
