"""Safe casts from raw strings that return null on invalid input.

Spark's built-in casts are too lenient here: they parse '2024-05' as May 1 and accept digits from
any script. Values are therefore validated against a regex before casting.
"""

from staylake.functions.sql import literal
from staylake.schemas import DATE

# The number and ISO date patterns try the common format first, which is much cheaper to match.
_DIGITS = r"(?:\d++(?:\.\d*+)?|\.\d++)"
_NUMBER_PATTERN = (
    rf"\A(?:\d++\.?+\d*+\z|\s*[+-]?{_DIGITS}(?:[eE][+-]?0*\d{{1,4}})?\s*\z)"
)
# Matches zero with any exponent, or a number whose exponent is so negative that casting would stall.
_ZERO_OR_UNDERFLOW_PATTERN = (
    rf"\A\s*[+-]?(?:(?:0++\.?0*+|\.0++)[eE][+-]?\d+|{_DIGITS}[eE]-0*[1-9]\d{{4,}})\s*\z"
)

_ISO_DATE_PATTERN = (
    r"\A(?:20\d\d-\d\d-\d\d\z|\s*(?!0000)\d{4}-\d\d-\d\d(?:[ T]\d\d?:\d\d.*)?\s*\z)"
)
_US_DATE_PATTERN = r"\A\s*(\d\d)/(\d\d)/(?!0000)(\d{4})\s*\z"


def parse_decimal(expr: str, data_type: str) -> str:
    """Parse a decimal with an optional sign, point and exponent, rounding half away from zero.

    Invalid strings and values that overflow the decimal type ``data_type`` become null.
    """
    return f"""coalesce(
        try_cast(IF({expr} RLIKE {literal(_NUMBER_PATTERN)}, {expr}, NULL) AS {data_type}),
        IF({expr} RLIKE {literal(_ZERO_OR_UNDERFLOW_PATTERN)}, cast(0 AS {data_type}), NULL)
    )"""


def parse_date(expr: str) -> str:
    """Parse MM/DD/YYYY, or YYYY-MM-DD with an optional time. Invalid dates become null."""
    iso_pattern = literal(_ISO_DATE_PATTERN)
    us_pattern = literal(_US_DATE_PATTERN)
    return f"""try_cast(CASE
        WHEN {expr} RLIKE {iso_pattern} THEN {expr}
        WHEN {expr} RLIKE {us_pattern} THEN regexp_replace({expr}, {us_pattern}, '$3-$1-$2')
    END AS date)"""


def parse_as_type(expr: str, data_type: str) -> str:
    """Parse a string as a date or a decimal, depending on ``data_type``."""
    return parse_date(expr) if data_type == DATE else parse_decimal(expr, data_type)


def parse_boolean(expr: str) -> str:
    """Parse 'true' case-insensitively. Anything else is false, including padded values and null."""
    return f"equal_null(lower({expr}), 'true')"
