"""Incremental updates to the lakehouse layers from the payment feed and verdicts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tillwatch.functions.payments import all_not_null, is_alert
from tillwatch.models.registry import ModelRegistry
from tillwatch.models.trees import CURRENT
from tillwatch.operators.features import to_silver
from tillwatch.operators.joins import selective_join
from tillwatch.plans import incremental
from tillwatch.plans.rollout import roll_out
from tillwatch.plans.score import score_to_gold
from tillwatch.plans.verdicts import merge_verdicts, effective_verdicts_table
from tillwatch.queries import inputs
from tillwatch.schema import VELOCITY_FEATURES
from tillwatch.sources.gold import read_gold, write_gold
from tillwatch.sources.silver import (
    LINEAGE_COLUMNS,
    read_silver_with_metadata,
    write_silver,
)
from tillwatch.sources.tables import read_table


def merge_feed_into_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver, upsert the feed's new, late and corrected payments, and return the updated table.

    A payment's latest delivery replaces the entire row and is identified by ``delivery_id``. Deliveries without a
    payment are quarantined.
    """
    lake = inputs.lake_with_silver(spark, data_dir)
    incremental.merge_feed(read_table(spark, data_dir, "payment_feed"), lake)
    return read_silver_with_metadata(spark, lake.silver).drop(
        "received_at", "day", *LINEAGE_COLUMNS
    )


def score_new_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally score each day in the feed after the end of the ledger, and return the resulting gold table.

    Each day's velocity lookback includes stored history, so the result matches a full batch run.
    """
    lake = inputs.lake_with_silver(spark, data_dir)
    model = inputs.model(spark, data_dir)
    scored_days = incremental.score_new_days(
        read_table(spark, data_dir, "payment_feed"), lake, model
    )
    gold_df = (
        read_gold(spark, lake.gold)
        if scored_days
        else model.score(inputs.matrix(spark, data_dir)).limit(0)
    )
    return gold_df.select("txn_id", "step", "amount", *VELOCITY_FEATURES, "score")


def rescore_after_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the ledger, apply the feed to gold, and return gold with each payment's previous and current scores.

    A correction also changes the velocity of later payments on the same accounts, so those are rescored too.
    """
    lake = inputs.lake_with_silver(spark, data_dir)
    score_to_gold(spark, lake)
    feed_df = read_table(spark, data_dir, "payment_feed")
    rescored_df = incremental.apply_corrections(
        feed_df, lake, inputs.model(spark, data_dir)
    )
    gold_df = selective_join(
        read_gold(spark, lake.gold),
        rescored_df.withColumnRenamed("score", "new_score"),
        "txn_id",
        "left",
    )
    previous_score = when(all_not_null("new_score"), col("previous_score")).otherwise(
        col("score")
    )
    return gold_df.select(
        "txn_id",
        "step",
        *VELOCITY_FEATURES,
        previous_score.alias("previous_score"),
        "score",
    )


def merge_verdicts_into_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the scored payments to gold, merge the verdicts, and return the previous and current labels.

    This keeps evaluation labels up to date. The latest verdict per payment takes precedence, and scores are unchanged.
    """
    lake = inputs.new_lake(spark)
    write_gold(inputs.scored(spark, data_dir), lake.gold)
    merge_verdicts(read_table(spark, data_dir, "fraud_verdicts"), lake)
    verdicts_df = (
        effective_verdicts_table(spark, lake)
        .read()
        .select("txn_id", "verdict_id", "previous_label")
    )
    previous_label = when(all_not_null("verdict_id"), col("previous_label")).otherwise(
        col("isFraud")
    )
    gold_df = read_gold(spark, lake.gold).join(verdicts_df, "txn_id", "left")
    return gold_df.select(
        "txn_id",
        "step",
        "score",
        previous_label.alias("previous_label"),
        "isFraud",
        "verdict_id",
    )


def roll_out_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote the candidate model, rescore the gold table left by a retired model, and return the published scores.

    Verdicts are merged first, and rescoring preserves their labels. Returns one row per payment, with its previous
    and new scores and whether it meets the new alert threshold.
    """
    lake = inputs.new_lake(spark)
    previous_gold_df = inputs.scored(spark, data_dir)
    write_silver(to_silver(previous_gold_df.drop("score")), lake.silver)
    write_gold(previous_gold_df, lake.gold)
    merge_verdicts(read_table(spark, data_dir, "fraud_verdicts"), lake)
    for name in (CURRENT, "candidate"):
        ModelRegistry(spark, lake.registry).add(
            inputs.model(spark, data_dir, name), name
        )

    alert = is_alert(roll_out(spark, lake, "candidate").first().threshold).alias(
        "alert"
    )
    scores_df = spark.read.parquet(f"{lake.published}/scores")
    return scores_df.select(
        "txn_id",
        "step",
        "model_name",
        "previous_score",
        "score",
        "isFraud",
        "verdict_id",
        alert,
    )
