"""Queries for model features, velocity variants and feature statistics."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import devices, drift, velocity
from tillwatch.plans.publish import publish_account_snapshot
from tillwatch.queries import inputs
from tillwatch.sources.scratch import scratch_path
from tillwatch.sources.tables import read_table


def build_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature matrix, with the 29 model features and the label.

    Training and scoring both use this table to avoid training-serving skew. Returns one row per payment.
    """
    return inputs.matrix(spark, data_dir)


def account_hourly_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing-window velocity for every sender and receiver at each hour in which it was active.

    Returns one row per side, account and step. Values match the features of the account's payments in that hour.
    """
    return velocity.hourly_velocity(inputs.payments(spark, data_dir))


def point_in_time_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time velocity features, with no leakage from later payments in the same hour.

    Use these to train models that score payments on arrival. Returns one row per payment; payments within an hour are
    ordered by ``txn_id``.
    """
    return velocity.point_in_time_velocity(inputs.payments(spark, data_dir))


def account_feature_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a snapshot of every account's sender and receiver velocity as of the ledger's latest hour.

    Populates a feature store for lookups by account, overwriting any snapshot for the same hour. Returns one row per
    account.
    """
    return publish_account_snapshot(
        inputs.payments(spark, data_dir), scratch_path(spark, "feature-store")
    )


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every feature for fraudulent, legitimate and unlabelled payments.

    Returns one row per feature and label class, with missing values, range, mean and spread.
    """
    return drift.feature_profile(inputs.matrix(spark, data_dir))


def feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's univariate ROC-AUC, to screen for predictive signal and label leakage.

    Returns one row per feature, computed over labelled payments where it is not missing. 0.5 means no signal.
    """
    return drift.feature_auc(inputs.matrix(spark, data_dir))


def device_geo_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the feature matrix with session signals: new device, shared device and impossible travel.

    Returns one row per payment. Signals look back at earlier payments only, and are null where session data is
    insufficient.
    """
    sessions_df = read_table(spark, data_dir, "sessions")
    return devices.with_session_signals(
        inputs.matrix(spark, data_dir), inputs.payments(spark, data_dir), sessions_df
    )
