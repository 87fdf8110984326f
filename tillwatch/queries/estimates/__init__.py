"""Low-cost approximate queries with known error bounds, for frequent monitoring of very large tables."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import sketches
from tillwatch.queries import inputs


def approx_alert_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the score thresholds for review rates of 0.1%, 0.5% and 1%.

    Returns one row per rate, computed in a single scan. Each threshold is an observed score with a rank error below
    0.01% of the row count.
    """
    return sketches.alert_thresholds(inputs.scored(spark, data_dir))


def approx_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC-AUC to within 0.002 and average precision to within 0.01.

    Returns one row, with exact counts. Only a histogram is shuffled, so it is cheap enough to run after every batch.
    """
    return sketches.approx_auc_metrics(inputs.scored(spark, data_dir))


def approx_report_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample the ROC and precision-recall curves for plotting.

    Sampled points are exact, and every omitted point is within 0.005 of one of them. Returns one row per sampled
    threshold, at most 802, including the highest and lowest scores.
    """
    return sketches.sample_curve_points(inputs.scored(spark, data_dir))


def approx_receiver_fan_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct senders per receiver over the trailing week.

    High fan-in highlights accounts that collect from many victims. Returns one row per receiver and day with incoming
    payments, with the exact payment count and the approximate sender count.
    """
    return sketches.receiver_fan_in(inputs.payments(spark, data_dir))


def approx_hot_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: senders and receivers with at least 0.5% of all payments.

    These hot keys dominate the velocity features and their compute cost. Returns one row per side and account, with
    its count.
    """
    return sketches.hot_accounts(inputs.payments(spark, data_dir))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles 1 to 99 of every model feature.

    These serve as bin edges and as a baseline for drift checks. Returns one row per feature and percentile, with a
    rank error below 0.1% of the value count.
    """
    return sketches.feature_quantiles(inputs.matrix(spark, data_dir))
