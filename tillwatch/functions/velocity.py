"""The four velocity measures: 1-day and 7-day payment counts, 7-day amount sum and 30-day maximum amount.

Each is a sum or a maximum, so it can be merged from partial aggregates (*totals*) at any granularity: a single
payment, an hour, or part of an hour. All window bounds are inclusive.
"""

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, when

from tillwatch.functions.periods import DAY, MONTH, WEEK, step_as_long

AggregateFunction = Callable[[Column | str], Column]

# Maps each partial aggregate column to the function that merges its values.
TOTAL_AGGREGATES: dict[str, AggregateFunction] = {
    "payments": F.sum,
    "amount_sum": F.sum,
    "amount_max": F.max,
}


class Measure(NamedTuple):
    """A rolling aggregate of ``total`` over the current step and the preceding ``reach`` steps."""

    name: str
    total: str
    reach: int

    @property
    def fold(self) -> AggregateFunction:
        """The aggregate function that merges partial values of this measure."""
        return TOTAL_AGGREGATES[self.total]


MEASURES = (
    Measure("tx_count_1d", "payments", DAY),
    Measure("tx_count_7d", "payments", WEEK),
    Measure("sum_amount_7d", "amount_sum", WEEK),
    Measure("max_amount_30d", "amount_max", MONTH),
)
MEASURE_NAMES = tuple(measure.name for measure in MEASURES)
MEASURE_TOTALS = tuple(measure.total for measure in MEASURES)
LOOKBACK = max(measure.reach for measure in MEASURES)


def named(columns: Iterable[Column], names: Iterable[str]) -> list[Column]:
    """Alias each column with the corresponding name."""
    return [column.alias(name) for column, name in zip(columns, names, strict=True)]


def single_payment_totals() -> dict[str, Column]:
    """Return the partial aggregates for a single payment."""
    return {
        "payments": lit(1),
        "amount_sum": col("amount"),
        "amount_max": col("amount"),
    }


def merge_totals() -> list[Column]:
    """Return expressions that merge rows of partial aggregates into one."""
    return [agg_fn(column).alias(column) for column, agg_fn in TOTAL_AGGREGATES.items()]


def single_payment_measures(condition: Column | None = None) -> list[Column]:
    """Return a single payment's contribution to each measure, or nulls if it does not meet ``condition``."""
    totals = single_payment_totals()
    return [
        totals[total] if condition is None else when(condition, totals[total])
        for total in MEASURE_TOTALS
    ]


def trailing_measures(
    partition_keys: Sequence[Column | str],
    input_cols: Sequence[str] = MEASURE_TOTALS,
    through: int = 0,
) -> list[Column]:
    """Compute each measure from its input column over a range window ending ``through`` steps after the current step.

    Rows with a null step are aggregated only with each other.
    """
    step_window = Window.partitionBy(*partition_keys).orderBy(step_as_long())
    return [
        measure.fold(column).over(step_window.rangeBetween(-measure.reach, through))
        for measure, column in zip(MEASURES, input_cols, strict=True)
    ]


def running_measures(
    partition_keys: Sequence[Column | str],
    input_cols: Sequence[str],
    order_col: str,
    through: int = 0,
) -> list[Column]:
    """Compute each measure over the earlier hours in its lookback plus a running window within the current hour.

    The running window is ordered by ``order_col`` and ends ``through`` rows after the current row.
    """
    hour_window = (
        Window.partitionBy(*partition_keys, "step")
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, through)
    )
    combined = []
    for measure, column, trailing in zip(
        MEASURES,
        input_cols,
        trailing_measures(partition_keys, input_cols, through=-1),
        strict=True,
    ):
        prior = when(col("step").isNotNull(), trailing)
        current = measure.fold(column).over(hour_window)
        combined.append(
            greatest(prior, current)
            if measure.fold is F.max
            else coalesce(prior + current, prior, current)
        )
    return combined


def measures_as_of(as_of_step: Column, condition: Column | None = None) -> list[Column]:
    """Merge partial aggregates into the measures as of ``as_of_step``. No row may have a later step."""
    age = (
        as_of_step - step_as_long()
        if condition is None
        else when(condition, as_of_step - step_as_long())
    )
    return [
        measure.fold(when(age <= measure.reach, col(measure.total)))
        for measure in MEASURES
    ]
