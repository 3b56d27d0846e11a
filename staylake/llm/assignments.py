"""Parse assignments in source code and configuration, with constant propagation.

A single lexer covers the syntax shared by common languages. It recognises these targets:

- ``name = value``, ``:``, ``:=``, ``=>`` or ``+=``, including quoted, indexed or typed names;
- ``#define name value``, ``ENV name value`` or the option ``--name value``;
- a setter, ``setName(value)``, or a keyed call, ``put("name", value)``;
- ``<name>value</name>``, or a ``name`` or ``key`` entry followed by a ``value`` entry;
- the password component of a URL.

A value combines literals and previously assigned names by concatenation or as fallbacks. A literal
is unquoted, quoted or a YAML block, and may interpolate ``$name``, ``${name}`` or ``{name}``.
"""

import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import count

_NAME = r"[A-Za-z_][\w.-]*+"
_OPERATOR = r":[ \t]*+[\w.&<>\[\]]++[ \t]++=(?!=) | :[=-] | => | (?P<appends>\+)?=(?!=) | :(?![:/])"
_KEYED_CALL = r"""\b(?i:add|define|env|fetch|get|put|set)\w*+\(\s*+["']"""
_TARGET = re.compile(
    rf"""(?<![\w.-])-{{0,2}}(?P<variable>{_NAME})["']?\]?[ \t]*+(?:{_OPERATOR})[ \t]*+
       | (?:^[ \t]*+(?:\#define|ENV|setenv)[ \t]++|(?<!\S)--)(?P<option>{_NAME})[ \t]++(?![-=])
       | {_KEYED_CALL}(?P<key>{_NAME})["']\s*+,\s*+
       | \b(?:set|with)(?P<setter>[A-Z_]\w*+)\(\s*+
       | <(?P<element>{_NAME})>(?P<content>[^<>\n]++)(?=</)
       | ://[^\s:/@]*+:(?P<password>[^\s/@]++)(?=@)""",
    re.ASCII | re.MULTILINE | re.VERBOSE,
)
_OPERAND = re.compile(
    r"""[rbfu]{0,2}(?P<fence>"{3}|'{3})(?P<fenced>(?s:.)*?)(?P=fence)
      | [rbfu]{0,2}(?P<quote>["'`])(?P<quoted>(?:\\.|(?!(?P=quote))[^\\\n])*+)(?P=quote)
      | [|>][+-]?\r?\n(?P<indent>[ \t]++)(?P<block>[^\r\n]++(?:\r?\n(?P=indent)[^\r\n]*+)*+)
      | (?P<bare>(?:[^\s"'`,;&()<>\[\]{}$]++|\$(?:\{[\w.-]++\})?)++)(?P<call>[(\[])?""",
    re.ASCII | re.VERBOSE,
)
# Optional value prefix: a YAML anchor, a parenthesis, or a lookup with the value as its default.
_VALUE_PREFIX = re.compile(
    rf"""&(?P<anchor>{_NAME})[ \t]++ | (?P<parenthesis>\()\s*+
       | (?P<lookup>(?:\w++\.)*+{_KEYED_CALL}{_NAME}["']\s*+,\s*+) |""",
    re.ASCII | re.VERBOSE,
)
_JOIN_OPERATOR_PATTERN = (
    r"""(?:\+|\.\.?(?=[ \t]*+["'$])|\|\||\?\?|or\b|\\\n)\s*+|(?=["'])"""
)
_JOIN_OPERATOR = re.compile(rf"[ \t]*+(?:{_JOIN_OPERATOR_PATTERN})")
_MULTILINE_JOIN_OPERATOR = re.compile(rf"\s*+(?:{_JOIN_OPERATOR_PATTERN})")
_REFERENCE = re.compile(rf"\$?\{{({_NAME})\}}|\$([A-Za-z_]\w*+)", re.ASCII)
_MEMBER_ACCESS = re.compile(r"[A-Za-z_]+(?:\.[A-Za-z_]+)+")
_BLOCK_START = re.compile(r"[|>][+-]?\r?\n(?P<indent>[ \t]++)(?=[^\r\n])")
_OPERATOR_SIGN = re.compile("[:=]")

# Cap on tracked value length, so that repeated self-concatenation cannot produce huge integers.
_LENGTH_THRESHOLD = 1000


@dataclass(eq=False, slots=True)
class Value:
    """A constant made of literal spans (``literals``) and earlier constants (``parts``).

    ``pieces`` holds further fragments of its own text, which enclosing or nested values may share.
    """

    literals: list[tuple[int, int]] = field(default_factory=list)
    parts: list["Value"] = field(default_factory=list)
    pieces: list["Value"] = field(default_factory=list)
    n_literals: int = 0
    last_literal: tuple[int, int] | None = None
    length: int = 0
    characters: frozenset[str] = frozenset()

    def add_literal(self, start: int, end: int, characters: frozenset[str]) -> None:
        """Append a literal span, given the set of characters it contains."""
        if start < end:
            self.literals.append((start, end))
            self.n_literals += 1
            self.last_literal = start, end
            self._grow(end - start, characters)

    def add_part(self, part: "Value") -> None:
        """Append a reference to an earlier constant."""
        self.parts.append(part)
        self._grow(part.length, part.characters)

    def add_piece(self, piece: "Value") -> None:
        """Append a fragment of this value's own text."""
        if piece.length:
            self.pieces.append(piece)
            self.n_literals += piece.n_literals
            self.last_literal = piece.last_literal or self.last_literal
            self._grow(piece.length, piece.characters)

    def _grow(self, length: int, new_chars: frozenset[str]) -> None:
        self.length = min(self.length + length, _LENGTH_THRESHOLD)
        self.characters = (
            new_chars if self.characters <= new_chars else self.characters | new_chars
        )


def parse_assignments(text: str) -> Iterator[tuple[str, Value]]:
    """Yield each target's name and the constant part of its value, in source order."""
    symbols: dict[str, Value] = {}
    parser = _ValueParser(text, symbols)
    key_span = None
    for target in _TARGET.finditer(text):
        names = target.group("variable", "option", "key", "setter", "element")
        name = next(filter(None, names), "password")
        value = Value()
        if target["appends"] and name in symbols:
            value.add_part(symbols[name])
        if target["content"] or target["password"]:
            value.add_piece(
                _Literal(text, *target.span(target.lastgroup), symbols).value
            )
        else:
            parser.read(target, value)
        if name.lower() == "value" and key_span:
            name = text[key_span[0] : min(key_span[1], target.start())] or name
        is_key_entry = name.lower() in ("name", "key") and value.n_literals == 1
        key_span = value.last_literal if is_key_entry else None
        symbols[name] = value
        yield name, value


class _Literal:
    """A literal parsed into ``value``. An embedded ``$name`` that is undefined stays plain text."""

    def __init__(self, text: str, start: int, end: int, symbols: dict[str, Value]):
        self._text = text
        self._starts = [start]
        self._ends = []
        parts = []
        for reference in _REFERENCE.finditer(text, start, end):
            part = symbols.get(reference[1] or reference[2])
            if part or reference[1] or reference.span() == (start, end):
                self._ends.append(reference.start())
                self._starts.append(reference.end())
                parts.append(part or Value())
        self._ends.append(end)
        # For each span between references: the value after it, and each character's last offset.
        self._after = [Value() for _ in self._ends]
        self._last_places: dict[int, dict[str, int]] = {}
        self.value = Value()
        for span_idx in reversed(range(len(self._ends))):
            start = self._starts[span_idx]
            end = self._ends[span_idx]
            value = self._after[span_idx - 1] if span_idx else self.value
            if span_idx:
                value.add_part(parts[span_idx - 1])
            value.add_literal(start, end, frozenset(text[start:end]))
            value.add_piece(self._after[span_idx])

    def tail(self, position: int) -> Value:
        """Return the value of the suffix starting at ``position`` without reparsing it."""
        span_idx = bisect_left(self._ends, position)
        value = Value()
        start = self._starts[span_idx]
        end = self._ends[span_idx]
        if span_idx not in self._last_places:
            self._last_places[span_idx] = dict(zip(self._text[start:end], count(start)))
        last_offsets = self._last_places[span_idx].items()
        value.add_literal(
            position, end, frozenset(c for c, last in last_offsets if last >= position)
        )
        value.add_piece(self._after[span_idx])
        return value


class _ValueParser:
    """Parses each value in a text in full, including values nested inside other values.

    An operand that starts inside unquoted text, or inside a block with the same indentation, ends
    where the enclosing operand does. These operands and the suffixes of concatenations are cached
    to avoid reparsing them for every target.
    """

    def __init__(self, text: str, symbols: dict[str, Value]):
        self._text, self._known = text, symbols
        # Latest block match per indentation; the empty key holds the latest unquoted operand.
        self._latest: dict[str, re.Match] = {}
        self._literals: dict[str, _Literal] = {}
        self._rests: dict[tuple[int, bool], Value] = {}

    def read(self, target: re.Match, value: Value) -> None:
        """Parse the operands that follow ``target`` and append them to ``value``."""
        prefix = _VALUE_PREFIX.match(self._text, target.end())
        is_code = any(
            [*target.group("key", "setter"), *prefix.group("parenthesis", "lookup")]
        )
        first_operand, end = self._operand(prefix.end(), is_code)
        value.add_piece(first_operand)
        value.add_piece(self._rest(end, bool(prefix["parenthesis"])))
        if prefix["anchor"]:
            self._known[f"*{prefix['anchor']}"] = value

    def _rest(self, end: int | None, multiline: bool) -> Value:
        """Parse the rest of the expression after the operand ending at ``end``."""
        join_pattern = _MULTILINE_JOIN_OPERATOR if multiline else _JOIN_OPERATOR
        operands = []
        while end is not None and (cache_key := (end, multiline)) not in self._rests:
            join_match = join_pattern.match(self._text, end)
            operand, end = (
                self._operand(join_match.end(), True) if join_match else (Value(), None)
            )
            operands.append((cache_key, operand))
        suffix = self._rests.get((end, multiline)) or Value()
        for cache_key, operand in reversed(operands):
            combined = self._rests[cache_key] = Value()
            combined.add_piece(operand)
            combined.add_piece(suffix)
            suffix = combined
        return suffix

    def _operand(self, position: int, is_code: bool) -> tuple[Value, int | None]:
        """Return the operand at ``position`` and its end offset (None if no operand can follow)."""
        block = _BLOCK_START.match(self._text, position)
        indent, start = (block["indent"], block.end()) if block else ("", position)
        enclosing = self._latest.get(indent)
        if enclosing and enclosing.start() < position < enclosing.end():
            if block:
                return self._literal(indent).tail(start), enclosing.end()
            # With no operator left, it may be an identifier and no other operand starts inside it.
            if _OPERATOR_SIGN.search(self._text, start, enclosing.end()):
                return (
                    Value()
                    if is_code or enclosing["call"]
                    else self._literal("").tail(start)
                ), None
        if not (operand := _OPERAND.match(self._text, position)):
            return Value(), None
        if not (bare := operand["bare"]) and not block:
            quoted = _Literal(self._text, *operand.span(operand.lastgroup), self._known)
            return quoted.value, operand.end()
        self._latest[indent], value = operand, Value()
        self._literals.pop(indent, None)
        if block:
            return self._literal(indent).value, operand.end()
        if operand["call"]:
            return value, None
        if resolved := self._known.get(bare.removeprefix("$")):
            value.add_part(resolved)
        elif not _MEMBER_ACCESS.fullmatch(bare):
            # In config, unquoted text is the whole value; in code, it is an unresolved identifier.
            return value if is_code else self._literal("").value, None
        return value, operand.end()

    def _literal(self, indent: str) -> _Literal:
        if indent not in self._literals:
            span = self._latest[indent].span("block" if indent else "bare")
            self._literals[indent] = _Literal(self._text, *span, self._known)
        return self._literals[indent]
