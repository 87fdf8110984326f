"""Update gold labels from analyst verdicts and chargebacks.

Each payment's effective verdict is stored in a separate table, so verdicts can arrive out of order and across
multiple runs, and reruns are idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from tillwatch.operators.changes import get_latest_decided_verdicts
from tillwatch.operators.joins import salted_left_join, semi_join
from tillwatch.plans.lakehouse import Lakehouse
from tillwatch.sources.gold import (
    distinct_steps,
    recover_pending_update,
    read_gold,
    upsert_payments,
)
from tillwatch.sources.quarantine import add_to_quarantine
from tillwatch.sources.scratch import stage
from tillwatch.sources.versioned import KeyedTable

_VERDICT_COLUMNS = ("txn_id", "verdict_id", "decided_at", "isFraud")
_EFFECTIVE_VERDICT_DDL = "txn_id bigint, verdict_id bigint, decided_at timestamp, isFraud int, previous_label int"


def effective_verdicts_table(spark: SparkSession, lake: Lakehouse) -> KeyedTable:
    """Return the table holding each payment's effective verdict and its original, pre-verdict gold label."""
    return KeyedTable(spark, lake.rulings, _EFFECTIVE_VERDICT_DDL, keys=("txn_id",))


def with_verdict_labels(scored_df: DataFrame, lake: Lakehouse) -> DataFrame:
    """Override labels with stored verdicts where present, so that rescoring never reverts a verdict."""
    verdicts_table = effective_verdicts_table(scored_df.sparkSession, lake)
    if not verdicts_table.next_version():
        return scored_df
    joined_df = scored_df.join(
        verdicts_table.read().select("txn_id", col("isFraud").alias("_ruled")),
        "txn_id",
        "left",
    )
    return joined_df.withColumn("isFraud", coalesce("_ruled", "isFraud")).select(
        scored_df.columns
    )


def merge_verdicts(verdicts_df: DataFrame, lake: Lakehouse) -> None:
    """Update gold labels from each payment's latest verdict, and quarantine verdicts with no matching payment."""
    spark = verdicts_df.sparkSession
    recover_pending_update(spark, lake.gold)
    matched_df = semi_join(read_gold(spark, lake.gold), verdicts_df.select("txn_id"))
    gold_labels_df = stage(
        matched_df.select("txn_id", "step", col("isFraud").alias("gold_label"))
    )

    joined_df = salted_left_join(
        verdicts_df,
        gold_labels_df.select("txn_id", lit(True).alias("known")),
        ["txn_id"],
        spread_by="verdict_id",
    )
    add_to_quarantine(
        joined_df.filter(col("known").isNull()).drop("known"),
        f"{lake.quarantine}/verdicts",
        "verdict_id",
    )

    verdicts_table = effective_verdicts_table(spark, lake)
    effective_df = stage(
        _resolve_effective_verdicts(
            verdicts_df,
            verdicts_table.read(for_keys=gold_labels_df.select("txn_id")),
            gold_labels_df,
        )
    )
    verdicts_table.upsert(effective_df.select(*_VERDICT_COLUMNS, "previous_label"))
    _relabel(
        effective_df.filter(~col("isFraud").eqNullSafe(col("gold_label"))), lake.gold
    )


def _resolve_effective_verdicts(
    incoming_df: DataFrame, existing_df: DataFrame, gold_labels_df: DataFrame
) -> DataFrame:
    """Return the latest verdict and original label for each payment in ``gold_labels_df`` with a decided verdict."""
    candidates_df = incoming_df.select(*_VERDICT_COLUMNS).unionByName(
        existing_df.select(*_VERDICT_COLUMNS)
    )
    original_labels_df = existing_df.select(
        "txn_id", "previous_label", lit(True).alias("ruled_before")
    )
    original_label = when(col("ruled_before"), col("previous_label")).otherwise(
        col("gold_label")
    )
    return (
        get_latest_decided_verdicts(candidates_df)
        .join(gold_labels_df, "txn_id")
        .join(original_labels_df, "txn_id", "left")
        .withColumn("previous_label", original_label)
    )


def _relabel(changed_labels_df: DataFrame, gold_path: str) -> None:
    """Upsert changed labels into gold, rewriting only the affected partitions."""
    steps = distinct_steps(changed_labels_df)
    if not steps:
        return
    gold_df = read_gold(changed_labels_df.sparkSession, gold_path, steps)
    updated_df = gold_df.drop("isFraud").join(
        changed_labels_df.select("txn_id", "isFraud"), "txn_id"
    )
    upsert_payments(updated_df.select(gold_df.columns), gold_path)
