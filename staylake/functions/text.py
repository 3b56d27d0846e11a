"""Expressions for normalising labels and names."""

from staylake.functions.sql import literal

# Word characters: Unicode letters, Unicode digits and the apostrophe.
_WORD = r"\p{L}\p{N}'"
_WORD_OR_GAP = literal(f"[{_WORD}]+|[^{_WORD}]+")
_WORD_START = literal(f"^[{_WORD}]")


def lower_and_trim(expr: str) -> str:
    """Lowercase a string and trim leading and trailing spaces. Tabs are preserved."""
    return f"lower(trim({expr}))"


def title_case(expr: str) -> str:
    """Capitalise every word. Unlike ``initcap``, this treats hyphens and dots as word boundaries."""
    tokens = f"regexp_extract_all({expr}, {_WORD_OR_GAP}, 0)"
    capitalised = f"IF(run RLIKE {_WORD_START}, upper(left(run, 1)) || lower(substr(run, 2)), run)"
    return f"array_join(transform({tokens}, run -> {capitalised}), '')"
