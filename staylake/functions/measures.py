"""Arithmetic expressions and booking predicates shared by marts and reports."""

from staylake.schemas import AMOUNT, PERCENT

# A booking with a null status is neither cancelled nor revenue-generating: both predicates are null.
IS_CANCELLED = "booking_status = 'cancelled'"
IS_REVENUE_GENERATING = "booking_status != 'cancelled'"


def format_month(date_expr: str) -> str:
    """Format a date as YYYY-MM."""
    return f"date_format({date_expr}, 'yyyy-MM')"


def coalesce_zero(expr: str) -> str:
    """Replace null with 0."""
    return f"coalesce({expr}, 0)"


def sum_amounts(amount: str) -> str:
    """Compute the exact sum of amounts, or null if there are none."""
    return f"cast(sum({amount}) AS {AMOUNT})"


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide without rounding, returning null if the denominator is 0."""
    return f"try_divide(double({numerator}), double({denominator}))"


def mean(expr: str) -> str:
    """Compute the mean as a double, using an exact sum so row order cannot affect the result."""
    return safe_divide(f"sum({expr})", f"count({expr})")


def share_pct(part: str, total: str) -> str:
    """Compute ``part`` as an unrounded percentage of ``total``, or null if ``total`` is 0."""
    return safe_divide(f"100 * ({part})", total)


def rounded_ratio(numerator: str, denominator: str, data_type: str) -> str:
    """Divide and round once, half away from zero, returning null if the denominator is 0.

    Spark keeps only six decimal places when dividing a high-precision decimal, and double rounding
    would turn 4.7949996 into 4.80. Reducing the numerator's precision leaves a scale of at least 18.
    """
    return f"cast(try_divide(cast({numerator} AS decimal(22,2)), {denominator}) AS {data_type})"


def percentage(part: str, total: str) -> str:
    """Compute the count ``part`` as a percentage of ``total``, rounded to two decimal places."""
    return rounded_ratio(f"100 * ({part})", total, PERCENT)
