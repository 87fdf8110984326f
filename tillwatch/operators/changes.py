"""Deduplication of deliveries and verdicts, and detection of the payments affected by a change."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, expr, floor, inline, lit, struct

from tillwatch.functions.payments import all_not_null
from tillwatch.functions.periods import step_as_long
from tillwatch.functions.velocity import LOOKBACK
from tillwatch.operators.joins import salted_left_join
from tillwatch.operators.skew import find_hot_keys
from tillwatch.schema import SIDES

_BOUNDS_DDL = "struct<_period: bigint, _from: bigint, _to: bigint>"


def arrival() -> Column:
    """Return a sort key that orders deliveries by arrival."""
    return struct("received_at", "delivery_id")


def deduplicate_payments(df: DataFrame, *order_by: Column) -> DataFrame:
    """Keep the first row per non-null ``txn_id``. Each task deduplicates locally before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy("txn_id").orderBy(*order_by))
    return (
        df.filter(all_not_null("txn_id"))
        .withColumn("_place", row_number)
        .filter(col("_place") == 1)
        .drop("_place")
    )


def get_latest_deliveries(feed: DataFrame) -> DataFrame:
    """Return the latest delivery for each payment, which is its current version."""
    return deduplicate_payments(feed, desc("received_at"), desc("delivery_id"))


def get_latest_decided_verdicts(verdicts: DataFrame) -> DataFrame:
    """Return the latest verdict for each payment, ignoring undecided verdicts."""
    return deduplicate_payments(
        verdicts.filter(all_not_null("isFraud")), desc("decided_at"), desc("verdict_id")
    )


def find_velocity_changes(previous: DataFrame, updated: DataFrame) -> DataFrame:
    """Return new payments, and both versions of payments that changed in a column velocity depends on."""
    compare_cols = ["txn_id", "step", "amount", *SIDES.values()]
    versions = previous.select(compare_cols).union(updated.select(compare_cols))
    return versions.groupBy(compare_cols).count().filter("count = 1").drop("count")


def find_affected_payments(ledger: DataFrame, changed: DataFrame) -> DataFrame:
    """Return payments in ``ledger`` whose lookback includes a change with the same sender or receiver.

    Steps are bucketed into periods of one lookback. A change affects the rest of its period and part of the next,
    so an account's changes reduce to two bounds per period, regardless of their number or spacing.
    """
    period = floor(col("step") / (LOOKBACK + 1))
    bounds = array(
        struct(period, "step", lit(None)).cast(_BOUNDS_DDL),
        struct(period + 1, lit(None), step_as_long() + LOOKBACK).cast(_BOUNDS_DDL),
    )
    is_affected = expr("_touched AND (step IS NULL OR step >= _from OR step <= _to)")
    flagged = ledger.withColumns({"_period": period, "_reached": lit(False)})
    for key in find_hot_keys(flagged, *([name, "_period"] for name in SIDES.values())):
        ranges = changed.select("*", inline(bounds)).groupBy(*key.columns)
        ranges = ranges.agg(
            F.min("_from").alias("_from"),
            F.max("_to").alias("_to"),
            lit(True).alias("_touched"),
        )
        flagged = (
            salted_left_join(flagged, ranges, key, spread_by="txn_id")
            .withColumn("_reached", col("_reached") | is_affected)
            .drop("_from", "_to", "_touched")
        )
    return flagged.filter("_reached").drop("_period", "_reached")
