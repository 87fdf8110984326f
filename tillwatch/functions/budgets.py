"""Review budgets: the number of payments a review rate allows, and the resulting fraud recall."""

from decimal import Decimal
from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import ceil, floor, greatest, lit

Rounding = Literal["ceil", "floor"]

# Review rates used in reports, keyed by column suffix.
REVIEW_RATES = {"p001": 0.001, "p005": 0.005, "p010": 0.01}

# The fraction of payments that analysts review, and the score quantile used as the alert threshold.
QUEUE_RATE = 0.005
ALERT_QUANTILE = 0.99


def decimal_literal(rate: float) -> Column:
    """Return a rate as a decimal literal, so that 7% of 100 rows is 7 and not 7.000000000000001."""
    if not 0 <= rate <= 1:
        raise ValueError(f"a rate must lie between 0 and 1, not {rate}")
    return lit(Decimal(str(rate)))


def budget(
    row_count: Column, rate: float | Column, rounding: Rounding = "ceil"
) -> Column:
    """Return the number of rows to review out of ``row_count`` at ``rate``, with a minimum of one."""
    rate_col = rate if isinstance(rate, Column) else decimal_literal(rate)
    round_fn = {"ceil": ceil, "floor": floor}[rounding]
    return greatest(round_fn(row_count * rate_col).cast("long"), lit(1))


def recall(true_positives: Column, fraud_count: Column) -> Column:
    """Return the fraction of fraudulent payments detected, or 0 if there are none."""
    return true_positives / greatest(fraud_count, lit(1))
