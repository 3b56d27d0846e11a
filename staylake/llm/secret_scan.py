"""Detect credentials in documents using regex patterns and assignments to sensitive names."""

import re
from collections.abc import Iterator
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from staylake.llm.assignments import Value, parse_assignments
from staylake.llm.tasks import Columns, annotate

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "literal", "propagated")

# Each base kind maps to a regex that captures the secret, and the secret's minimum length.
_BASE_NAMES = "password|passwd|secret|token|api_?key"
_PATTERNS = {
    "assign": (rf"""(?ai)(?:{_BASE_NAMES})["']? *[:=] *["']?([A-Z0-9+/_.=-]+)""", 8),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}

# How strongly a word in an assignment target's name suggests a secret.
_SENSITIVE_WORDS = {
    1.0: "apikey credential credentials passphrase passwd password pwd secret token",
    0.8: "auth authorization bearer dsn pass pw",
    0.55: "key salt signature",
}
# Qualifiers that make "key" sensitive, and suffixes that indicate metadata rather than a secret.
_KEY_KINDS = (
    "access account api client encryption license master private session signing ssh"
)
_METADATA_WORDS = (
    "count dir endpoint env error expiry field file format header hint id label length message "
    "method mode name path pattern policy prefix prompt regex size timeout ttl type uri url user"
)
_WORD_WEIGHTS = {
    word: weight for weight, words in _SENSITIVE_WORDS.items() for word in words.split()
}
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_PLACEHOLDER = re.compile(
    r"(?i)change_?me|example|password|placeholder|redacted|required|optional|disabled|undefined"
    r"|default|string|your[\W_].*|<.*>|\[.*\]|%\(\w+\)s"
)

# Any text with a detectable secret matches this pattern, so other texts skip the full scan.
_PREFILTER_PATTERN = r"[:=]|</|AKIA|[0-9a-f]{32}"

_SECRETS_SCHEMA = "secrets array<struct<kind: string, start: long, end: long, score: double, prefix: long>>"


class Secret(NamedTuple):
    """A detected secret, located by an end-exclusive span in code points.

    The full regex match starts ``prefix`` code points earlier, at the assignment target's name.
    """

    kind: str
    start: int
    end: int
    score: float = 1.0
    prefix: int = 0


def scan_secrets(
    documents: DataFrame, threshold: float = 0.5, mask: str = "[SECRET]"
) -> DataFrame:
    """Add ``secrets``, sorted by start and then ``KINDS`` order, and the ``redacted`` text.

    Each base kind reports the leftmost matches of its regex, and different kinds may overlap. In
    addition, a ``literal`` secret is assigned directly to a sensitive name, and a ``propagated``
    secret reaches one through other variables; both must score at least ``threshold``. Null text
    is treated as empty. Rows are scanned independently.
    """
    scan_fn = partial(_scan, threshold=threshold, mask=mask)
    return annotate(documents, "text", scan_fn, f"{_SECRETS_SCHEMA}, redacted string")


def find_secrets(text: str, threshold: float = 0.5) -> list[Secret]:
    """Find the secrets in one text, skipping assigned spans that a base pattern already matched."""
    base_secrets = [
        Secret(kind, *match.span(1), prefix=match.start(1) - match.start())
        for kind, (pattern, min_length) in _PATTERNS.items()
        for match in re.finditer(pattern, text)
        if len(match[1]) >= min_length
    ]
    base_spans = {(secret.start, secret.end) for secret in base_secrets}
    by_span = {
        (secret.start, secret.end): secret
        for secret in _find_assigned_secrets(text, threshold)
    }
    assigned_secrets = (
        secret for span, secret in by_span.items() if span not in base_spans
    )
    return sorted(
        [*base_secrets, *assigned_secrets],
        key=lambda secret: (secret.start, KINDS.index(secret.kind)),
    )


def _find_assigned_secrets(text: str, threshold: float) -> Iterator[Secret]:
    """Yield, once each, the literals of constant assignments that score at least ``threshold``."""
    visited: set[Value] = set()
    for name, value in parse_assignments(text):
        score = _score_name_sensitivity(name) and _score_name_sensitivity(
            name
        ) * _score_secret_likelihood(value)
        stack = [(value, "literal")] if score >= threshold else []
        while stack:
            node, kind = stack.pop()
            if node not in visited:
                visited.add(node)
                stack += [(dependency, "propagated") for dependency in node.parts]
                stack += [(fragment, kind) for fragment in node.pieces]
                for start, end in node.literals:
                    if not _PLACEHOLDER.fullmatch(text, start, end):
                        yield Secret(kind, start, end, round(score, 3))


@lru_cache(maxsize=4096)
def _score_name_sensitivity(name: str) -> float:
    """Score an identifier's sensitivity from 0 to 1 based on its words, in any case style."""
    words = [word.lower() for word in _NAME_WORD.findall(name)]
    if not words or words[-1] in _METADATA_WORDS.split() or "public" in words:
        return 0.0
    if "key" in words and not set(words).isdisjoint(_KEY_KINDS.split()):
        return 1.0
    return max(_WORD_WEIGHTS.get(word, 0.0) for word in words)


def _score_secret_likelihood(value: Value) -> float:
    """Score a value from 0 to 1 by length and character diversity, penalizing prose."""
    if value.length < 6 or len(value.characters) < 4:
        return 0.0
    char_class_checks = (
        str.islower,
        str.isupper,
        str.isdigit,
        "!#$%*+/=?@^~".__contains__,
    )
    num_classes = sum(any(map(check, value.characters)) for check in char_class_checks)
    is_prose = " " in value.characters and not any(map(str.isdigit, value.characters))
    return min(0.3 + 0.15 * num_classes + min(value.length, 32) / 100, 1.0) * (
        0.5 if is_prose else 1
    )


def _redact(text: str, secrets: list[Secret], mask: str) -> str:
    parts, position = [], 0
    for secret in secrets:
        if secret.start >= position:
            parts += [text[position : secret.start], mask]
        position = max(position, secret.end)
    return "".join([*parts, text[position:]])


def _scan(texts: pa.Array, threshold: float, mask: str) -> Columns:
    is_candidate = pc.match_substring_regex(texts, _PREFILTER_PATTERN)
    secrets_by_row, redacted = [[]] * len(texts), []
    for row in np.flatnonzero(is_candidate):
        text = texts[row].as_py()
        secrets_by_row[row] = find_secrets(text, threshold)
        redacted.append(_redact(text, secrets_by_row[row], mask))
    return [
        secrets_by_row,
        pc.replace_with_mask(texts, is_candidate, pa.array(redacted, texts.type)),
    ]
