"""Calendar arithmetic on ``step``, the hour in which a payment was made."""

from collections.abc import Collection
from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, floor, isnull, lit, pmod

Steps = Collection[int | None]

# Durations in steps (hours).
DAY = 24
WEEK = 7 * DAY
MONTH = 30 * DAY

STEP_ZERO = datetime(2025, 3, 3, tzinfo=timezone.utc)
MICROS_PER_SECOND = 1_000_000
MICROS_PER_STEP = 3600 * MICROS_PER_SECOND


def day() -> Column:
    """Return the payment's day index; negative steps map to negative days."""
    return floor(col("step") / DAY).cast("int")


def week() -> Column:
    """Return the payment's week index; negative steps map to negative weeks."""
    return floor(col("step") / WEEK).cast("int")


def hour_of_day() -> Column:
    """Return the payment's hour of day, from 0 to 23 even for negative steps."""
    return pmod("step", lit(DAY))


def step_as_long(column: str = "step") -> Column:
    """Cast a step column to long, so that adding or subtracting hours cannot overflow."""
    return col(column).cast("long")


def step_start_micros(step_zero: datetime = STEP_ZERO) -> Column:
    """Return the start of the payment's hour, in microseconds since the Unix epoch."""
    return (
        step_as_long() * MICROS_PER_STEP
        + int(step_zero.timestamp()) * MICROS_PER_SECOND
    )


def steps_of_day(day_index: int) -> range:
    """Return the 24 steps of the given day."""
    return range(day_index * DAY, (day_index + 1) * DAY)


def get_days_in_window(steps: Steps, back: int = 0, ahead: int = 0) -> set[int | None]:
    """Return the days from ``back`` hours before to ``ahead`` hours after each step; a null step maps to ``None``."""
    day_ranges = {
        ((step - back) // DAY, (step + ahead) // DAY)
        for step in steps
        if step is not None
    }
    return {
        day_index for first, last in day_ranges for day_index in range(first, last + 1)
    } | ({None} & set(steps))


def in_steps(steps: Steps) -> Column:
    """Return whether the payment's step is in ``steps``, where ``None`` matches a null step."""
    return is_one_of("step", steps)


def is_one_of(column: str, values: Collection[int | None]) -> Column:
    """Build an IN predicate on an integer column, where ``None`` in ``values`` matches nulls."""
    in_list = ", ".join(f"{value:d}" for value in values if value is not None)
    predicate = expr(f"{column} IN ({in_list})" if in_list else "false")
    return predicate | isnull(column) if None in values else predicate
