"""Declarative data test types.

Every test groups a table's candidate rows by a value and derives its failures from the counts.
This shared structure lets ``runner`` evaluate any number of tests in one job.
"""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import ClassVar, Protocol

from pyspark.sql import DataFrame

from staylake.functions.sql import listed, literal, quoted
from staylake.operators.joins import semi_join, anti_join


class TableProvider(Protocol):
    """Resolves a table name to a DataFrame, e.g. a dict, lazy models or a materialized build."""

    def __getitem__(self, name: str, /) -> DataFrame: ...


@dataclass(frozen=True)
class Check(ABC):
    """A data test on one table. Subclasses also define a ``name`` and the ``column`` under test."""

    table: str

    # SQL expression for the failure count of one candidate value. It can reference ``occurrences``
    # (the value's count in this table) and ``parents`` (its count in the parent table).
    failures: ClassVar[str] = "occurrences"

    @property
    @abstractmethod
    def suspect(self) -> str:
        """SQL expression for a row's grouping value; null for rows that cannot fail."""

    @property
    def parent_table(self) -> str | None:
        """The referenced table in which candidate values are looked up, if any."""
        return None

    @property
    def label(self) -> tuple[str, str, str]:
        """The test, table and column names shown in reports."""
        return self.name, self.table, self.column

    def offending_rows(self, tables: TableProvider) -> DataFrame:
        """Return the rows that fail the test, for debugging."""
        return tables[self.table].filter(f"{self.suspect} IS NOT NULL")


@dataclass(frozen=True)
class NotNull(Check):
    """Counts one failure per row with a null value. Empty strings pass."""

    column: str
    name = "not_null"

    @property
    def suspect(self) -> str:
        return f"IF({quoted(self.column)} IS NULL, '', NULL)"


@dataclass(frozen=True)
class Unique(Check):
    """Counts one failure per distinct duplicated value."""

    column: str
    name = "unique"
    failures = "IF(occurrences > 1, 1, 0)"

    @property
    def suspect(self) -> str:
        return quoted(self.column)

    def offending_rows(self, tables: TableProvider) -> DataFrame:
        df = super().offending_rows(tables)
        return semi_join(
            df, df.groupBy(self.suspect).count().filter("count > 1"), self.column
        )


@dataclass(frozen=True)
class AcceptedValues(Check):
    """Counts one failure per distinct value not in ``values``. Nulls pass."""

    column: str
    values: tuple
    name = "accepted_values"
    failures = "1"

    @property
    def suspect(self) -> str:
        column = quoted(self.column)
        return f"IF({column} IN ({listed(map(literal, self.values))}), NULL, {column})"


@dataclass(frozen=True)
class Relationship(Check):
    """Counts one failure per row whose foreign key is not in the same column of ``parent``."""

    column: str
    parent: str
    name = "relationships"
    failures = "IF(parents = 0, occurrences, 0)"

    @property
    def suspect(self) -> str:
        return quoted(self.column)

    @property
    def parent_table(self) -> str:
        return self.parent

    def offending_rows(self, tables: TableProvider) -> DataFrame:
        return anti_join(
            super().offending_rows(tables), tables[self.parent], self.column
        )


@dataclass(frozen=True)
class NoOrphans(Relationship):
    """A referential integrity test reported as a named business rule."""

    rule: str

    @property
    def label(self) -> tuple[str, str, str]:
        return self.rule, self.table, ""


@dataclass(frozen=True)
class BusinessRule(Check):
    """Counts one failure per row matching the SQL predicate ``violation``."""

    name: str
    violation: str
    column = ""

    @property
    def suspect(self) -> str:
        return f"IF({self.violation}, '', NULL)"

    def offending_rows(self, tables: TableProvider) -> DataFrame:
        return tables[self.table].filter(self.violation)
