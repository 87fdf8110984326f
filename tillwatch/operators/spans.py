"""The min/max range of an integer column in a batch, used as a pushdown filter on a large table.

A join alone makes Spark scan the full table. A literal range is pushed down to the scan, where it prunes partitions
and skips Parquet row groups, so a batch of recent steps or ids stays cheap regardless of the size of the history.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit


@dataclass(frozen=True)
class Span:
    """An inclusive range of ``column`` values from ``first`` to ``last``, plus null if ``has_null``."""

    column: str
    first: int | None
    last: int | None
    has_null: bool = False

    @classmethod
    def of(cls, df: DataFrame, column: str) -> "Span":
        """Return the smallest span that covers every value of ``column`` in ``df``."""
        return cls(
            column,
            *df.agg(F.min(column), F.max(column), count(column) < count("*")).first()
        )

    def widened(self, back: int = 0, ahead: int = 0) -> "Span":
        """Return the span with its lower bound extended by ``back`` and its upper bound by ``ahead``."""
        return (
            self
            if self.first is None
            else replace(self, first=self.first - back, last=self.last + ahead)
        )

    def holds_row(self) -> Column:
        """Return a predicate that is true for rows within the span."""
        value = col(self.column)
        in_range = (
            lit(False) if self.first is None else value.between(self.first, self.last)
        )
        return in_range | value.isNull() if self.has_null else in_range
