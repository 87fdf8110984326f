"""Velocity features: account activity over the trailing day, week and month.

Per-payment velocity needs one shuffle of the ledger for each side and no join:

- A regular account is one window partition, in which each payment contributes its own amount.
- A hot account would overload one task, so it is split into *slices* of at most an hour, each its own partition.
  Its payments contribute nothing to that window. Instead they are pre-aggregated per slice on the map side, a window
  over these few totals computes the final measures, and each slice gets them as a synthetic row with no ``txn_id``.

The same window then gives the correct result in both cases, and the synthetic rows are dropped.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when

from tillwatch.functions.payments import all_not_null
from tillwatch.functions.velocity import (
    LOOKBACK,
    MEASURE_NAMES,
    MEASURE_TOTALS,
    measures_as_of,
    running_measures,
    merge_totals,
    named,
    single_payment_measures,
    single_payment_totals,
    trailing_measures,
)
from tillwatch.operators.joins import salted_left_join, null_safe_join
from tillwatch.operators.skew import SLICE, HotKeys, Slicing, find_hot_keys
from tillwatch.operators.spans import Span
from tillwatch.schema import SIDES, VELOCITY_FEATURES, velocity_names
from tillwatch.sources.scratch import stage

# An account's outgoing and incoming payments are aggregated separately.
ACCOUNT_SIDE = ("account", "side")

_ACCOUNT_KEYS = [[account] for account in SIDES.values()]
_ACCOUNT_HOUR_KEYS = [[account, "step"] for account in SIDES.values()]


def account_entries(payments: DataFrame, *columns: str) -> DataFrame:
    """Explode each payment into two rows with ``side``, that side's ``account`` and the given columns."""
    sides = [
        struct(lit(side).alias("side"), col(name).alias("account"))
        for side, name in SIDES.items()
    ]
    return payments.select(inline(array(*sides)), *columns)


def hourly_totals(payments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate the ``payments`` count, ``amount_sum`` and ``amount_max`` per key and step."""
    return (
        payments.withColumns(single_payment_totals())
        .groupBy(*keys, "step")
        .agg(*merge_totals())
    )


def ledger_hourly_totals(payments: DataFrame) -> DataFrame:
    """Return hourly totals per side and account, including null keys."""
    return hourly_totals(account_entries(payments, "step", "amount"), ACCOUNT_SIDE)


def with_velocity(payments: DataFrame) -> DataFrame:
    """Add the eight velocity features to a full ledger. Each payment's window includes its entire hour."""
    hot_orig, hot_dest, hot_orig_hours, hot_dest_hours = find_hot_keys(
        payments, *_ACCOUNT_KEYS, *_ACCOUNT_HOUR_KEYS
    )
    with_orig = _with_side_velocity(
        payments, payments, "orig", hot_orig, hot_orig_hours
    )
    return _with_side_velocity(with_orig, payments, "dest", hot_dest, hot_dest_hours)


def _with_side_velocity(
    df: DataFrame, ledger: DataFrame, side: str, hot_keys: HotKeys, hot_hours: HotKeys
) -> DataFrame:
    """Add one side's velocity features. ``ledger`` has the same payments as ``df`` but is cheap to rescan."""
    account = SIDES[side]
    names = velocity_names(side)
    salt = hot_hours.salt("txn_id")
    df = df.select(
        "*",
        *named(single_payment_measures(~hot_keys.contain_row()), names),
        salt.alias(SLICE)
    )
    if hot_keys:
        totals = hourly_totals(
            ledger.filter(hot_keys.contain_row()).withColumn(SLICE, salt),
            [account, SLICE],
        )
        slice_measures = totals.select(
            account, "step", SLICE, *named(trailing_measures([account]), names)
        )
        df = df.unionByName(slice_measures, allowMissingColumns=True)
    return _apply_windows(
        df, trailing_measures(_window_partition_keys(hot_keys), names), names
    )


def with_point_in_time_velocity(payments: DataFrame) -> DataFrame:
    """Add velocity without look-ahead: within a payment's own hour, only payments up to its ``txn_id`` count."""
    hot_orig, hot_dest = find_hot_keys(payments, *_ACCOUNT_KEYS)
    with_orig = _with_point_in_time_side_velocity(payments, payments, "orig", hot_orig)
    return _with_point_in_time_side_velocity(with_orig, payments, "dest", hot_dest)


def point_in_time_velocity(payments: DataFrame) -> DataFrame:
    """Return each payment's ``txn_id``, ``step`` and point-in-time velocity features."""
    projected = payments.select("txn_id", "step", "amount", *SIDES.values())
    return with_point_in_time_velocity(projected).select(
        "txn_id", "step", *VELOCITY_FEATURES
    )


def _with_point_in_time_side_velocity(
    df: DataFrame, ledger: DataFrame, side: str, hot_keys: HotKeys
) -> DataFrame:
    """Like ``_with_side_velocity``, but a slice is an id range whose synthetic row covers only earlier payments."""
    account, names = SIDES[side], velocity_names(side)
    df = df.select("*", *named(single_payment_measures(), names))
    if hot_keys:
        slicing = Slicing.of(ledger, [col("txn_id")], by=[account, "step"])
        totals = hourly_totals(
            slicing.apply(ledger.filter(hot_keys.contain_row())), [account, SLICE]
        )
        preceding = named(
            running_measures([account], MEASURE_TOTALS, SLICE, through=-1), names
        )
        df = slicing.apply(df).unionByName(
            totals.select(account, "step", SLICE, *preceding), allowMissingColumns=True
        )
    partition_keys = _window_partition_keys(hot_keys)
    return _apply_windows(
        df.repartition(*partition_keys),
        running_measures(partition_keys, names, "txn_id"),
        names,
    )


def _window_partition_keys(hot_keys: HotKeys) -> list[Column | str]:
    """Return the window partition keys: the account, plus the step and slice for hot accounts."""
    slice_columns = ("step", SLICE) if hot_keys else ()
    return [
        *hot_keys.columns,
        *(when(hot_keys.contain_row(), col(name)) for name in slice_columns),
    ]


def _apply_windows(
    df: DataFrame, measures: Sequence[Column], names: Sequence[str]
) -> DataFrame:
    """Apply the window expressions and drop the synthetic per-slice rows."""
    return (
        df.withColumns(dict(zip(names, measures, strict=True)))
        .filter(all_not_null("txn_id"))
        .drop(SLICE)
    )


def with_ledger_velocity(payments: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add the eight velocity features to a small batch of payments, using a ledger that includes them.

    Only the steps in their lookback window are read from the ledger, and only its hourly totals are shuffled.
    """
    step_span = Span.of(payments, "step")
    lookback_totals = ledger_hourly_totals(
        ledger.filter(step_span.widened(back=LOOKBACK).holds_row())
    )
    totals = null_safe_join(
        lookback_totals, account_entries(payments).distinct(), ACCOUNT_SIDE, "semi"
    )
    measures = totals.select(
        *ACCOUNT_SIDE, "step", *named(trailing_measures(ACCOUNT_SIDE), MEASURE_NAMES)
    )
    batch_measures = stage(measures.filter(step_span.holds_row()))

    enriched = payments
    for side, hot_hours in zip(
        SIDES, find_hot_keys(payments, *_ACCOUNT_HOUR_KEYS), strict=True
    ):
        features = (
            batch_measures.filter(col("side") == side)
            .drop("side")
            .toDF(*hot_hours.columns, *velocity_names(side))
        )
        enriched = salted_left_join(enriched, features, hot_hours, spread_by="txn_id")
    return enriched


def account_hourly_totals(payments: DataFrame) -> DataFrame:
    """Return hourly totals per side and account, excluding entries with a null step or account."""
    return hourly_totals(
        account_entries(payments, "step", "amount").filter(
            all_not_null("account", "step")
        ),
        ACCOUNT_SIDE,
    )


def hourly_velocity(payments: DataFrame) -> DataFrame:
    """Return the velocity of every sender and receiver for each hour in which it was active."""
    measures = named(trailing_measures(ACCOUNT_SIDE), MEASURE_NAMES)
    totals = account_hourly_totals(payments)
    return totals.select(
        "side", "account", "step", col("payments").alias("tx_count_hour"), *measures
    )


def velocity_snapshot(payments: DataFrame, as_of_step: int) -> DataFrame:
    """Return each account's outgoing and incoming velocity at ``as_of_step``. Inactive accounts get counts of 0."""
    entries = account_entries(
        payments.filter(col("step") <= as_of_step), "step", "amount"
    ).filter(all_not_null("account"))
    as_of = lit(as_of_step)
    measures = [
        measure
        for side in SIDES
        for measure in measures_as_of(as_of, col("side") == side)
    ]
    return (
        entries.withColumns(single_payment_totals())
        .groupBy("account")
        .agg(
            as_of.alias("as_of_step"),
            F.max("step").alias("last_step"),
            *named(measures, VELOCITY_FEATURES)
        )
        .fillna(0, [name for name in VELOCITY_FEATURES if name.startswith("tx_count")])
    )
