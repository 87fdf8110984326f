"""Row-level payment expressions and aggregates shared by most reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, log1p, try_divide, when

from tillwatch.schema import PAYMENT_TYPES

# Maximum absolute difference at which two monetary amounts are considered equal.
MONEY_TOLERANCE = 1.0


def to_flag(condition: Column) -> Column:
    """Cast a boolean condition to 1 or 0, preserving nulls."""
    return condition.cast("int")


def amounts_match(left: Column, right: Column) -> Column:
    """Return whether two amounts are equal within ``MONEY_TOLERANCE``."""
    return F.abs(left - right) <= MONEY_TOLERANCE


def silver_columns() -> dict[str, Column]:
    """Return the derived columns that silver adds to bronze.

    ``is_weekend`` applies the modulo to the step itself, not to its day. Saved models were trained on that
    definition, so it must not change.
    """
    return {
        "is_renewal": to_flag(col("type") == "PAYMENT"),
        "delta_bal": col("newbalanceOrig") - col("oldbalanceOrg"),
        "is_weekend": to_flag(col("step") % 7 >= 5),
    }


def row_features() -> dict[str, Column]:
    """Return the model features that depend only on the payment's own silver row."""
    amount = col("amount")
    dest_balance_delta = col("newbalanceDest") - col("oldbalanceDest")
    return {
        "delta_bal_dest": dest_balance_delta,
        "dest_zero_before": to_flag(col("oldbalanceDest") == 0),
        "dest_zero_after": to_flag(col("newbalanceDest") == 0),
        "amount_close_to_delta_orig": to_flag(amounts_match(amount, col("delta_bal"))),
        "amount_close_to_delta_dest": to_flag(
            amounts_match(amount, dest_balance_delta)
        ),
        "log_amount": log1p(amount),
        "amt_over_old_org": try_divide(amount, col("oldbalanceOrg") + 1),
        "amt_over_old_dest": try_divide(amount, col("oldbalanceDest") + 1),
        **{f"type_{name}": to_flag(col("type") == name) for name in PAYMENT_TYPES},
    }


def type_group() -> Column:
    """Return the payment type if it is known, otherwise ``OTHER``."""
    return when(col("type").isin(*PAYMENT_TYPES), col("type")).otherwise("OTHER")


def has_label() -> Column:
    """Return whether the payment has a valid fraud label (0 or 1)."""
    return col("isFraud").isin(0, 1)


def is_fraud() -> Column:
    """Return whether the payment is labelled as fraud; false if the label is null."""
    return col("isFraud").eqNullSafe(1)


def is_alert(threshold: Column | float | None) -> Column:
    """Return whether the score is at or above the threshold; false if either is null."""
    return coalesce(col("score") >= lit(threshold).cast("double"), lit(False))


def all_not_null(*columns: str) -> Column:
    """Return whether all columns are non-null, in a form that supports Parquet predicate pushdown."""
    return expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def sum_amounts(condition: Column | None = None) -> Column:
    """Sum the signed amounts, optionally filtered by ``condition``; return 0 if there are none."""
    amount = col("amount") if condition is None else when(condition, col("amount"))
    return coalesce(F.sum(amount), lit(0.0))


def sum_labels() -> Column:
    """Sum the labels to get the fraud count; return 0 if no rows are labelled."""
    return coalesce(F.sum("isFraud"), lit(0))
