"""Queries that detect behavioural patterns in the ledger for fraud analysis."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import graph, patterns
from tillwatch.queries import inputs


def hour_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute payment volume and fraud rate by hour of day and payment type.

    Returns one row per hour and type, with unknown types grouped as ``OTHER`` and hourly totals as ``ALL``.
    """
    return patterns.hour_of_day_profile(inputs.payments(spark, data_dir))


def renewal_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect subscriptions among renewal payments, with their billing cadence and price changes.

    Returns one row per sender-receiver pair with charges in at least three distinct hours. Off-cycle charges warrant
    review.
    """
    return patterns.detect_subscriptions(inputs.payments(spark, data_dir))


def micro_payment_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bursts of three or more micro-payments (amount up to 3) from one sender, at most two hours apart.

    Fraudsters use these to test a compromised account before draining it. Returns one row per burst.
    """
    return patterns.micro_payment_bursts(inputs.payments(spark, data_dir))


def balance_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments where an account's opening balance does not match its previous closing balance.

    A mismatch means funds moved without a recorded payment. Returns one row per payment side with a discrepancy
    greater than 1.
    """
    return patterns.balance_breaks(inputs.payments(spark, data_dir))


def transfer_cash_out_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transfers whose receiver cashes out the same amount within a day.

    This is a typical money mule pattern. Returns one row per pair whose amounts differ by at most 1, so a payment may
    appear in multiple pairs.
    """
    return patterns.transfer_cash_out_pairs(inputs.payments(spark, data_dir))


def fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fraud rings: connected components of accounts linked by fraudulent payments.

    Returns one row per account involved in fraud, with its ring's size, fraud count and amount. Each ring is
    identified by its first account.
    """
    return graph.find_fraud_rings(inputs.payments(spark, data_dir))


def fraud_fund_tracing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace stolen funds to every account they may have reached through subsequent transfers.

    These are the accounts to freeze. Returns one row per account, with the earliest hour at which the funds could
    have arrived.
    """
    return graph.trace_stolen_funds(inputs.payments(spark, data_dir))
