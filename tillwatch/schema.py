"""Schemas and column names for payments and model features."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Payment export columns, in file order and named exactly as in the source system.
PAYMENT_SCHEMA = (
    StructType()
    .add("step", "integer")
    .add("type", "string")
    .add("amount", "double")
    .add("nameOrig", "string")
    .add("oldbalanceOrg", "double")
    .add("newbalanceOrig", "double")
    .add("nameDest", "string")
    .add("oldbalanceDest", "double")
    .add("newbalanceDest", "double")
    .add("isFraud", "integer")
    .add("isFlaggedFraud", "integer")
)
PAYMENT_COLUMNS = tuple(PAYMENT_SCHEMA.fieldNames())
PAYMENT_DDL = ", ".join(
    f"{field.name} {field.dataType.simpleString()}" for field in PAYMENT_SCHEMA
)
SILVER_DDL = f"{PAYMENT_DDL}, is_renewal int, delta_bal double, is_weekend int"

# Feed message schema: a full payment record plus delivery metadata.
FEED_DDL = f"delivery_id bigint, received_at timestamp, txn_id bigint, {PAYMENT_DDL}"

# Known payment types in the source system.
PAYMENT_TYPES = ("PAYMENT", "TRANSFER", "CASH_OUT", "CASH_IN", "DEBIT")

BALANCES = ("oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest")

# Maps each payment side (sender or receiver) to its account ID column.
SIDES = {"orig": "nameOrig", "dest": "nameDest"}


def velocity_names(side: str) -> tuple[str, ...]:
    """Return the four velocity feature names for the given side."""
    return (
        f"tx_count_{side}_1d",
        f"tx_count_{side}_7d",
        f"sum_amount_{side}_7d",
        f"max_amount_{side}_30d",
    )


VELOCITY_FEATURES = (*velocity_names("orig"), *velocity_names("dest"))

# Hourly velocity includes the payment's entire hour; point-in-time velocity includes it only up to its ``txn_id``.
HOURLY, POINT_IN_TIME = VELOCITY_KINDS = ("hourly", "point_in_time")

# All available model features, in the default input order used unless a model specifies its own list.
FEATURES = (
    "step",
    "amount",
    "oldbalanceOrg",
    "newbalanceOrig",
    "delta_bal",
    "oldbalanceDest",
    "newbalanceDest",
    "delta_bal_dest",
    "is_weekend",
    "dest_zero_before",
    "dest_zero_after",
    "amount_close_to_delta_orig",
    "amount_close_to_delta_dest",
    "log_amount",
    "amt_over_old_org",
    "amt_over_old_dest",
    *(f"type_{name}" for name in PAYMENT_TYPES),
    *VELOCITY_FEATURES,
)


def require_columns(df: DataFrame, *columns: str, source: str) -> DataFrame:
    """Return ``df`` unchanged, or raise ``ValueError`` if any required column is missing."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise ValueError(f"{source} lacks the column(s) {', '.join(missing)}")
    return df
