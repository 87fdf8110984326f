"""Backfill the streaming jobs from stored tables.

Every row is replayed unchanged in one of two batches, and the stream is stopped and restarted between them. Unless
a job depends on arrival order, the split ignores event time, so half of the rows arrive late.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, percentile_approx, unix_micros, xxhash64

from tillwatch.queries import inputs
from tillwatch.sources.csv_export import restore_csv_files
from tillwatch.sources.scratch import scratch_path
from tillwatch.sources.tables import read_table
from tillwatch.streaming import accounts, alerts, ingest, scoring


def _split_batches(df: DataFrame, in_first_batch: Column) -> list[DataFrame]:
    return [df.filter(in_first_batch), df.filter(~in_first_batch)]


def _split_batches_by_hash(df: DataFrame, key: str = "txn_id") -> list[DataFrame]:
    return _split_batches(df, xxhash64(key) < 0)


def stream_csv_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append CSV files to bronze and silver exactly once as they land, and return silver.

    Parsing rules match the batch load. Files that land while the stream is stopped are picked up on restart.
    """
    lake = inputs.new_lake(spark)
    landing_dir = scratch_path(spark, "landing")
    checkpoint_dir = scratch_path(spark, "stream")
    for lines_df in _split_batches_by_hash(
        read_table(spark, data_dir, "payment_lines"), "file_name"
    ):
        restore_csv_files(lines_df, landing_dir)
        silver_df = ingest.catch_up_layers(
            spark, landing_dir, lake.bronze, lake.silver, checkpoint_dir
        )
    return silver_df.drop("txn_id")


def stream_feed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed to maintain the current version of every payment.

    Returns one row per payment, from its latest delivery regardless of arrival order, with a ``versions`` count.
    """
    feed_df = read_table(spark, data_dir, "payment_feed")
    job = ingest.CurrentPayments(spark, scratch_path(spark, "stream"))
    return job.replay(_split_batches_by_hash(feed_df, "delivery_id"))


def stream_score_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each new payment in the feed using only the data available when it arrived.

    Returns one row per payment, from its first delivery. Velocity features exclude later arrivals, and scores are
    never updated.
    """
    feed_df = read_table(spark, data_dir, "payment_feed")
    received_micros = unix_micros("received_at")
    median_micros = feed_df.agg(percentile_approx(received_micros, 0.5, 100)).first()[0]
    history_df = inputs.payments(spark, data_dir)
    model = inputs.model(spark, data_dir)
    job = scoring.ArrivalScores(spark, scratch_path(spark, "stream"), history_df, model)
    return job.replay(_split_batches(feed_df, received_micros <= lit(median_micros)))


def stream_account_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each sender's and receiver's velocity features as of its latest payment.

    This is the online feature store, with one row per side and account. Late payments count towards every window that
    covers their hour.
    """
    job = accounts.AccountFeatures(spark, scratch_path(spark, "stream"))
    return job.replay(_split_batches_by_hash(inputs.payments(spark, data_dir)))


def stream_receiver_inflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each receiver's incoming payments over one-day windows that slide every six hours.

    An inflow spike suggests a collection account. Returns one row per receiver and non-empty window.
    """
    job = accounts.ReceiverInflow(spark, scratch_path(spark, "stream"))
    return job.replay(_split_batches_by_hash(inputs.payments(spark, data_dir)))


def stream_hourly_summary(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Compute the published summary metrics for each hour.

    Returns one row per step, plus one for payments with a null step. The counts sum to those of the batch summary.
    """
    job = alerts.HourlySummary(spark, scratch_path(spark, "stream"), threshold)
    return job.replay(_split_batches_by_hash(inputs.scored(spark, data_dir)))


def stream_top_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the 50 highest-scoring payments per day.

    A late payment is still ranked within its event day and may evict another payment.
    """
    job = alerts.DailyTopScores(spark, scratch_path(spark, "stream"))
    return job.replay(_split_batches_by_hash(inputs.scored(spark, data_dir)))


def stream_alert_cases(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Sessionize each sender's alerts into one case per incident.

    Alerts at most a day apart belong to the same case, so a late alert can merge two cases. Returns one row per case.
    """
    job = alerts.AlertCases(spark, scratch_path(spark, "stream"), threshold)
    return job.replay(_split_batches_by_hash(inputs.scored(spark, data_dir)))


def stream_alert_verdicts(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Left-join each alert to the verdicts that followed within a week.

    Returns one row per alert and verdict, with the delay between them. A null verdict means the alert was not decided
    within that window.
    """
    scored_df = inputs.scored(spark, data_dir)
    verdicts_df = read_table(spark, data_dir, "fraud_verdicts")
    job = alerts.AlertVerdicts(spark, scratch_path(spark, "stream"), threshold)
    return job.replay(
        _split_batches_by_hash(scored_df),
        _split_batches_by_hash(verdicts_df, "verdict_id"),
    )
