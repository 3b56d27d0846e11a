"""Helpers for building SQL expressions."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", '"': '\\"', "{": "\\{"})


def aliased_columns(**expressions: str) -> list[Column]:
    """Build columns for ``select``, ``groupBy`` or ``agg``, using each keyword as the alias."""
    return [F.expr(f"{expr} AS {quoted(name)}") for name, expr in expressions.items()]


def listed(expressions: Iterable[str]) -> str:
    """Join expressions into a comma-separated list."""
    return ", ".join(expressions)


def quoted(name: str) -> str:
    """Quote and escape a column name with backticks so it can contain any character."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: object) -> str:
    """Render None, a string, date, number or boolean as a SQL literal, or a list as an array."""
    match value:
        case None:
            return "NULL"
        case str():
            return f"'{value.translate(_ESCAPES)}'"
        case date():
            return f"DATE '{value.isoformat()}'"
        case float():
            return f"double('{value}')"
        case list() | tuple():
            return f"array({listed(map(literal, value))})"
        case _:
            return str(value)
