"""Incremental updates to silver and gold for new days and for late-arriving or corrected payments.

Each job is idempotent: rerunning it after an interruption, or with the same input, produces the same state.
"""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct

from tillwatch.functions.payments import all_not_null
from tillwatch.functions.periods import day, get_days_in_window, in_steps, steps_of_day
from tillwatch.functions.velocity import LOOKBACK
from tillwatch.models.loading import Model
from tillwatch.operators.changes import (
    arrival,
    get_latest_deliveries,
    find_affected_payments,
    find_velocity_changes,
)
from tillwatch.operators.features import to_silver
from tillwatch.operators.joins import selective_join, semi_join, selective_anti_join
from tillwatch.plans.lakehouse import Lakehouse
from tillwatch.plans.score import gold_rows
from tillwatch.schema import PAYMENT_COLUMNS, SIDES, VELOCITY_FEATURES
from tillwatch.sources.gold import (
    distinct_steps,
    recover_pending_update,
    read_gold,
    replace_steps,
    upsert_payments,
)
from tillwatch.sources.quarantine import add_to_quarantine
from tillwatch.sources.scratch import scratch_folder, stage, temporary_stages
from tillwatch.sources.silver import (
    DELIVERY_COLUMNS,
    merge_into_silver,
    read_silver,
    read_silver_with_metadata,
)

log = logging.getLogger(__name__)


def _pending_changes(feed: DataFrame, lake: Lakehouse) -> tuple[DataFrame, DataFrame]:
    """Quarantine deliveries with a null ``txn_id``. Return the silver rows to upsert for the rest, and the
    ``txn_id, step, day`` of the rows they replace, which are looked up without reading full rows.
    """
    add_to_quarantine(
        feed.filter(col("txn_id").isNull()),
        f"{lake.quarantine}/deliveries",
        "delivery_id",
    )
    matched = semi_join(
        read_silver_with_metadata(feed.sparkSession, lake.silver),
        feed.select("txn_id").dropna(),
    )
    stored = matched.select(
        "txn_id", struct("step", "day", arrival().alias("arrival")).alias("stored")
    )
    latest = get_latest_deliveries(feed).select(
        "txn_id", *PAYMENT_COLUMNS, *DELIVERY_COLUMNS
    )
    joined = latest.join(stored, "txn_id", "left")
    upserts = stage(
        joined.filter(
            isnull("stored.arrival.delivery_id") | (arrival() > col("stored.arrival"))
        )
    )
    return to_silver(upserts.drop("stored")), upserts.filter(
        all_not_null("stored")
    ).select("txn_id", "stored.step", "stored.day")


def merge_feed(feed: DataFrame, lake: Lakehouse) -> None:
    """Upsert each payment's latest delivery into silver. Only the changes are written, in one commit.

    Gold is unchanged until the next full scoring run; use ``apply_corrections`` to update both layers.
    """
    with temporary_stages(feed.sparkSession):
        changes, replaced = _pending_changes(feed, lake)
        merge_into_silver(changes, lake.silver, replaced)


def score_day(
    payments: DataFrame, day_number: int, lake: Lakehouse, model: Model
) -> None:
    """Merge one day's payments into silver and overwrite that day's gold partitions.

    Only the silver partitions in the 30-day velocity lookback window are read. Use ``apply_corrections`` for
    payments that are already stored under another day or that affect previously scored days.
    """
    spark = payments.sparkSession
    steps = steps_of_day(day_number)
    merge_into_silver(to_silver(payments.filter(in_steps(steps))), lake.silver)
    with temporary_stages(spark):
        day_payments = stage(read_silver(spark, lake.silver, [day_number]))
        history = read_silver(
            spark, lake.silver, get_days_in_window(steps, back=LOOKBACK) - {day_number}
        )
        replace_steps(
            gold_rows(day_payments, lake, model, ledger=history.union(day_payments)),
            lake.gold,
            steps,
        )
    log.info("scored day %d", day_number)


def score_new_days(feed: DataFrame, lake: Lakehouse, model: Model) -> list[int]:
    """Score the feed's new payments one day at a time, in ascending order, and return those days.

    A payment is new if it is not in any of silver's file loads and falls after the last day in those loads.
    """
    spark = feed.sparkSession
    loaded = spark.read.schema("txn_id bigint, step int").parquet(lake.silver)
    last_day = loaded.agg(F.max(day())).first()[0]
    is_new_day = all_not_null("day") if last_day is None else col("day") > last_day
    unmatched = get_latest_deliveries(feed).join(
        semi_join(loaded, feed.select("txn_id")), "txn_id", "anti"
    )
    new_payments = unmatched.withColumn("day", day()).filter(is_new_day)

    with scratch_folder(spark, "new-days") as folder:
        new_payments.write.partitionBy("day").parquet(folder)
        by_day = spark.read.schema(new_payments.schema).parquet(folder)
        days = sorted(row.day for row in by_day.select("day").distinct().collect())
        for day_number in days:
            score_day(
                by_day.filter(col("day") == day_number).drop("day"),
                day_number,
                lake,
                model,
            )
    return days


def apply_corrections(feed: DataFrame, lake: Lakehouse, model: Model) -> DataFrame:
    """Merge a feed into silver and gold, rescoring its payments and any others whose velocity they affect.

    Payments are read only from days within the lookback distance of a change, and only gold partitions with changed
    rows are rewritten. Returns ``txn_id``, ``previous_score`` and ``score`` for the rescored payments. Silver is
    committed last, so retrying an interrupted run detects the same changes.
    """
    spark = feed.sparkSession
    recover_pending_update(spark, lake.gold)
    changes, replaced = _pending_changes(feed, lake)
    corrected = changes.drop(*DELIVERY_COLUMNS)
    old_steps = distinct_steps(replaced)
    changed_ids = changes.select("txn_id")

    old_rows = selective_join(
        read_silver(spark, lake.silver, get_days_in_window(old_steps)),
        changed_ids,
        "txn_id",
        "inner",
    )
    velocity_changes = stage(find_velocity_changes(old_rows, corrected))
    candidates = read_silver(
        spark,
        lake.silver,
        get_days_in_window(distinct_steps(velocity_changes), ahead=LOOKBACK),
    )
    dependent_ids = find_affected_payments(
        candidates.select("txn_id", "step", *SIDES.values()), velocity_changes
    ).select("txn_id")
    dependents = selective_join(
        candidates,
        stage(dependent_ids.join(changed_ids, "txn_id", "anti").distinct()),
        "txn_id",
        "inner",
    )
    affected = stage(dependents.unionByName(corrected))
    steps = distinct_steps(affected)
    unchanged = selective_anti_join(
        read_silver(spark, lake.silver, get_days_in_window(steps, back=LOOKBACK)),
        changed_ids,
        "txn_id",
    )
    new_gold = gold_rows(affected, lake, model, ledger=unchanged.unionByName(corrected))

    old_gold = read_gold(spark, lake.gold, steps | old_steps).select(
        "txn_id", _features_and_score().alias("before")
    )
    old_values = selective_join(
        old_gold, affected.select("txn_id").distinct(), "txn_id", "inner"
    )
    correction_flags = changes.select("txn_id", lit(True).alias("named"))
    rescored = stage(
        new_gold.join(old_values, "txn_id", "left").join(
            correction_flags, "txn_id", "left"
        )
    )
    upserts = rescored.filter(
        col("named") | ~_features_and_score().eqNullSafe(col("before"))
    )
    upsert_payments(upserts.select(new_gold.columns), lake.gold, old_steps)
    merge_into_silver(changes, lake.silver, replaced)
    return rescored.select(
        "txn_id", col("before.score").alias("previous_score"), "score"
    )


def _features_and_score() -> Column:
    """Return a struct of the gold columns that a correction to another payment can change."""
    return struct(*VELOCITY_FEATURES, "score")
