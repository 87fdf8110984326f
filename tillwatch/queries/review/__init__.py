"""Summaries, alerts and review queues for analysts and dashboards."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions.budgets import QUEUE_RATE
from tillwatch.functions.periods import day
from tillwatch.operators import alerts, review
from tillwatch.plans.publish import publish, publish_review_queue
from tillwatch.queries import inputs
from tillwatch.sources.scratch import scratch_path


def publish_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the scores and their summary, using the 99th percentile as the alert threshold.

    Returns the single summary row: payment count, mean score, fraud count, alert count and threshold.
    """
    return publish(spark, inputs.gold_path(data_dir), scratch_path(spark, "published"))


def publish_summary_fixed_threshold(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Publish the scores and their summary, using a fixed alert threshold.

    Unlike a percentile, a fixed threshold lets alert volume track fraud volume. Returns the single summary row.
    """
    return publish(
        spark, inputs.gold_path(data_dir), scratch_path(spark, "published"), threshold
    )


def top_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 highest-scoring payments.

    These appear at the top of the model report. Rows are numbered by ``position``.
    """
    return review.top_scores(inputs.scored(spark, data_dir), 50).select(
        "position", "txn_id", "step", "amount", "score"
    )


def top_scores_with_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 highest-scoring payments with the sender's opening and closing balances.

    The balances show whether an account was drained. Rows are numbered by ``position``.
    """
    top_df = review.top_scores(inputs.scored(spark, data_dir), 20)
    return top_df.select(
        "position",
        "txn_id",
        "step",
        "amount",
        "oldbalanceOrg",
        "newbalanceOrig",
        "score",
    )


def review_queue(
    spark: SparkSession, data_dir: str, rate: float = QUEUE_RATE
) -> DataFrame:
    """Publish the analyst review queue: the top ``rate`` fraction of all payments, in review order.

    The rate fixes the queue size, so ties at the cutoff do not add rows. The queue for a lower rate is a prefix of
    this one.
    """
    return publish_review_queue(
        inputs.scored(spark, data_dir), scratch_path(spark, "queue"), rate
    )


def daily_review_queue(
    spark: SparkSession, data_dir: str, rate: float = QUEUE_RATE
) -> DataFrame:
    """Build a review queue per day from the top ``rate`` fraction of that day's payments.

    The workload scales with daily volume. Positions restart at 1 each day.
    """
    queues_df = review.top_fraction(
        inputs.scored(spark, data_dir).withColumn("day", day()), rate, by=["day"]
    )
    return queues_df.select(
        "day", "position", "txn_id", "amount", "nameOrig", "nameDest", "score"
    )


def alert_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all payments scoring at or above the 99th percentile.

    Unlike the review queue, this includes all ties at the threshold, so the row count matches the summary's alert
    count.
    """
    scored_df = inputs.scored(spark, data_dir)
    alerts_df = alerts.alerts(scored_df, alerts.alert_threshold(scored_df))
    return alerts_df.select(
        "txn_id",
        "step",
        "amount",
        "nameOrig",
        "nameDest",
        "isFraud",
        "score",
        "threshold",
    )


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily summaries, using each day's 99th percentile as its alert threshold.

    Returns one row per day, with the same metrics as the published summary.
    """
    return alerts.daily_summary(inputs.scored(spark, data_dir))


def threshold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest alerting without look-ahead bias, deriving each day's threshold from the previous seven days.

    Returns one row per day, with the alerts that would have been raised and the frauds they would have detected.
    """
    return alerts.threshold_backtest(inputs.scored(spark, data_dir))


def rule_flag_vs_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the source system's rule-based flag against the model's alerts.

    Shows what each detects that the other misses, and so whether the rule is still needed. Returns four rows, one per
    combination.
    """
    scored_df = inputs.scored(spark, data_dir)
    return alerts.rule_flag_overlap(scored_df, alerts.alert_threshold(scored_df))


def time_to_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hours to first alert, and the fraud after that alert, for each defrauded sender.

    The subsequent fraud count and amount show what blocking the account at the first alert would have prevented.
    """
    scored_df = inputs.scored(spark, data_dir)
    return alerts.time_to_flag(scored_df, alerts.alert_threshold(scored_df))


def receiver_risk_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank merchants and other receivers by the number of alerts on their incoming payments.

    Returns one row per receiver with at least one alert. Ties are broken by the highest score.
    """
    scored_df = inputs.scored(spark, data_dir)
    return alerts.receiver_ranking(scored_df, alerts.alert_threshold(scored_df))
