"""Velocity features as of each payment's arrival time.

A payment contributes to another's velocity if its step is within the lookback and it arrived no later. With
late-arriving payments, event order and arrival order differ, so no single window can express this. Each account's
arrivals are therefore split into slices: data known before a slice starts is carried forward as hourly totals, and
within the slice a payment contributes to each of the slice's hours whose lookback includes it.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    explode_outer,
    isnull,
    lead,
    lit,
    unix_micros,
    when,
)

from tillwatch.functions.payments import all_not_null
from tillwatch.functions.periods import step_as_long
from tillwatch.functions.velocity import (
    LOOKBACK,
    MEASURE_NAMES,
    MEASURES,
    TOTAL_AGGREGATES,
    merge_totals,
    named,
    single_payment_totals,
    trailing_measures,
)
from tillwatch.operators.joins import broadcast_if_small, null_safe_join
from tillwatch.operators.skew import SLICE, with_slices
from tillwatch.operators.spans import Span
from tillwatch.operators.velocity import ACCOUNT_SIDE, account_entries, hourly_totals
from tillwatch.schema import SIDES, VELOCITY_FEATURES
from tillwatch.sources.scratch import stage

_ACCOUNT_SLICE = (*ACCOUNT_SIDE, SLICE)

# History is treated as a slice that sorts before all others.
_HISTORY_SLICE = -1


def with_arrival_velocity(arrivals: DataFrame, history: DataFrame) -> DataFrame:
    """Add the eight velocity features to ``arrivals``, using ``history`` and all arrivals up to and including each row.

    ``history`` holds rows from ``ledger_hourly_totals``. It must exclude ``arrivals`` and may contain several partial
    totals for the same hour. Arrivals are ordered by ``received_at``, then ``delivery_id``.
    """
    lookback_history = history.filter(
        Span.of(arrivals, "step").widened(back=LOOKBACK).holds_row()
    )
    timestamped = arrivals.withColumn("arrived", unix_micros("received_at"))
    entries = account_entries(
        timestamped, "txn_id", "arrived", "delivery_id", "step", "amount"
    )
    sliced = stage(
        with_slices(entries, [col("arrived"), col("delivery_id")], ACCOUNT_SIDE)
    )
    single_slice = sliced.filter(col(SLICE) == 0)
    multi_slice = sliced.filter(col(SLICE) > 0)

    # Measures from before the slice have a null arrival time, so they sort first.
    running_window = (
        Window.partitionBy(*_ACCOUNT_SLICE, "hour")
        .orderBy(asc_nulls_first("arrived"), "delivery_id")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    side_aggregates = [
        F.max(when(col("side") == side, col(name)))
        for side in SIDES
        for name in MEASURE_NAMES
    ]
    features = (
        _contributions_within_slice(sliced)
        .unionByName(
            _measures_from_history(single_slice, lookback_history),
            allowMissingColumns=True,
        )
        .unionByName(
            _measures_before_slice(multi_slice, lookback_history),
            allowMissingColumns=True,
        )
        .withColumns(
            {
                measure.name: measure.fold(measure.name).over(running_window)
                for measure in MEASURES
            }
        )
        .filter(all_not_null("txn_id"))
        .groupBy("txn_id")
        .agg(*named(side_aggregates, VELOCITY_FEATURES))
    )
    return arrivals.join(features, "txn_id")


def _contributions_within_slice(sliced: DataFrame) -> DataFrame:
    """Explode each payment into its contribution to each ``hour`` of its slice.

    A payment yields at most 721 rows, and one or two on a live feed. Only the row for its own hour keeps ``txn_id``.
    """
    slice_hours = collect_set("step").over(Window.partitionBy(*_ACCOUNT_SLICE))
    affected_hours = F.filter(
        "hours", lambda hour: (hour - step_as_long()).between(0, LOOKBACK)
    )
    age = coalesce(col("hour") - step_as_long(), lit(0))
    payment_totals = single_payment_totals()
    return (
        sliced.withColumn("hours", slice_hours)
        .withColumn("hour", explode_outer(affected_hours))
        .select(
            *_ACCOUNT_SLICE,
            "hour",
            "arrived",
            "delivery_id",
            when(age == 0, col("txn_id")).alias("txn_id"),
            *(
                when(age <= measure.reach, payment_totals[measure.total]).alias(
                    measure.name
                )
                for measure in MEASURES
            ),
        )
    )


def _measures_from_history(single_slice: DataFrame, history: DataFrame) -> DataFrame:
    """Compute measures over the history for each ``hour`` of the single-slice accounts.

    All operations share one non-null key, so the history is shuffled only once. It is aggregated only for hours in
    which the account has an arrival, and in step order so that floating-point rounding matches a trailing window.
    """
    key = concat_ws(":", *ACCOUNT_SIDE)
    target_hours = single_slice.groupBy(key.alias("key"), *_ACCOUNT_SLICE).agg(
        collect_set("step").alias("hours")
    )
    partial_totals = history.select(key.alias("key"), "step", *TOTAL_AGGREGATES).join(
        target_hours, "key", "semi"
    )
    history_totals = partial_totals.groupBy("key", "step").agg(*merge_totals())
    age = coalesce(col("hour") - step_as_long(), lit(0))
    measures = [
        measure.fold(when(age <= measure.reach, col(measure.total)))
        for measure in MEASURES
    ]
    return (
        history_totals.join(target_hours.hint("merge"), "key")
        .sortWithinPartitions("step")
        .withColumn("hour", explode_outer(when(all_not_null("step"), col("hours"))))
        .filter(isnull("step") | (all_not_null("hour") & age.between(0, LOOKBACK)))
        .groupBy("key", *_ACCOUNT_SLICE, "hour")
        .agg(*named(measures, MEASURE_NAMES))
        .drop("key")
    )


def _measures_before_slice(sliced: DataFrame, history: DataFrame) -> DataFrame:
    """Compute measures over the history and the account's earlier slices for each ``hour`` of each slice."""
    slice_totals = hourly_totals(sliced, _ACCOUNT_SLICE)
    slices = sliced.groupBy(*ACCOUNT_SIDE).agg(collect_set(SLICE).alias("slices"))
    account_history = null_safe_join(
        history, broadcast_if_small(slices.select(*ACCOUNT_SIDE)), ACCOUNT_SIDE, "semi"
    )
    history_totals = account_history.groupBy(*ACCOUNT_SIDE, "step").agg(*merge_totals())

    # An hour's totals are valid from the slice that updated them (exclusive) to the next one that does (inclusive).
    hour_window = Window.partitionBy(*ACCOUNT_SIDE, "step").orderBy(SLICE)
    valid_slices = F.filter(
        "slices", lambda n: (n > col(SLICE)) & (n <= coalesce(col("next_change"), n))
    )
    running_totals = (
        history_totals.withColumn(SLICE, lit(_HISTORY_SLICE))
        .unionByName(slice_totals)
        .withColumns(
            {
                total: agg_func(total).over(hour_window)
                for total, agg_func in TOTAL_AGGREGATES.items()
            }
        )
        .withColumn("next_change", lead(SLICE).over(hour_window))
    )
    prior_totals = null_safe_join(running_totals, slices, ACCOUNT_SIDE, "inner").select(
        *ACCOUNT_SIDE, explode(valid_slices).alias(SLICE), "step", *TOTAL_AGGREGATES
    )
    target_hours = slice_totals.select(
        *_ACCOUNT_SLICE, "step", lit(True).alias("asked")
    )
    measures = named(trailing_measures(_ACCOUNT_SLICE), MEASURE_NAMES)
    return (
        prior_totals.unionByName(target_hours, allowMissingColumns=True)
        .select(*_ACCOUNT_SLICE, col("step").alias("hour"), "asked", *measures)
        .filter("asked")
        .drop("asked")
    )
