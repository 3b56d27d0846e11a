"""Expressions for parsing RFC 4180 CSV content stored in a column.

``from_csv`` parses a single record, does not expose its field count and drops some control
characters, whereas Bronze needs whole files and unmodified text. The patterns use possessive
quantifiers, so they run in linear time and constant stack space regardless of field length.
"""

from staylake.functions.sql import literal

# A quote is special only if it starts a field and has a closing quote. Any other quote is treated
# as literal text, so an unmatched quote cannot consume the following records.
_QUOTED = r'(?:"[^"]*+")*+'
_FIELD = _QUOTED + r"(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD = literal(rf"\G(?:\A\uFEFF)?+(?:\r?\n)*+(?!\z)({_FIELD}(?:,{_FIELD})*+)")
_FIELD_AND_COMMA = literal(f"({_QUOTED}[^,]*+),")
_QUOTE = literal('"')
_DOUBLED_QUOTE = literal('""')


def extract_records(content: str) -> str:
    """Split a file into raw records, dropping the byte-order mark, line endings and empty lines."""
    return f"regexp_extract_all({content}, {_RECORD}, 1)"


def extract_first_record(content: str) -> str:
    """Extract the first record, or null if there is none, without parsing the rest of the file."""
    return f"nullif(regexp_extract({content}, {_RECORD}, 1), '')"


def fields(record: str) -> str:
    """Split a record into unquoted fields. Empty fields become empty strings."""
    raw_fields = f"regexp_extract_all({record} || ',', {_FIELD_AND_COMMA}, 1)"
    is_quoted = f"startswith(field, {_QUOTE}) AND endswith(field, {_QUOTE}) AND field != {_QUOTE}"
    unquoted = (
        f"replace(substr(field, 2, length(field) - 2), {_DOUBLED_QUOTE}, {_QUOTE})"
    )
    return f"""IF(
        contains({record}, {_QUOTE}),
        transform({raw_fields}, field -> IF({is_quoted}, {unquoted}, field)),
        split({record}, ',')
    )"""
