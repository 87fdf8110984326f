"""Queries for model evaluation, score drift and calibration."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import drift, metrics
from tillwatch.operators.changes import get_latest_decided_verdicts
from tillwatch.operators.label_delay import label_delays
from tillwatch.plans import calibrate
from tillwatch.plans.report import write_report
from tillwatch.queries import inputs
from tillwatch.sources.scratch import scratch_path
from tillwatch.sources.tables import read_table


def model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the model report (curves, top scores and report page) and return its eight metrics.

    The metrics are ROC-AUC, average precision, and precision and recall in the top 0.1%, 0.5% and 1%, with review
    budgets rounded up.
    """
    return write_report(
        spark, inputs.gold_path(data_dir), scratch_path(spark, "report")
    )


def full_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROC-AUC, average precision, and precision and recall at three review budgets.

    Returns one row. Budgets are rounded down, so use this when the review rate is a hard limit.
    """
    return metrics.compute_summary_metrics(
        inputs.scored(spark, data_dir), rounding="floor"
    )


def roc_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC curve and mark the points needed for plotting.

    Returns one row per distinct score, with flagged payment counts and true and false positive rates, plus one row
    for the origin.
    """
    return metrics.roc_curve(metrics.operating_points(inputs.scored(spark, data_dir)))


def pr_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact precision-recall curve.

    Given the class imbalance, it is more informative than the ROC curve. Returns one row per distinct score, plus one
    for the point where nothing is flagged.
    """
    return metrics.pr_curve(metrics.operating_points(inputs.scored(spark, data_dir)))


def review_budget_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud detected at each review budget from 0.1% to 5%.

    Shows the marginal value of an extra analyst. Returns one row per 0.1% increment, with the detected fraud count
    and amount.
    """
    return metrics.budget_curve(inputs.scored(spark, data_dir))


def threshold_for_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the alert thresholds that maximise recall at 50, 80, 90 and 97% precision.

    Returns one row per target, with the lowest score that meets it. Unreachable targets have no threshold.
    """
    return metrics.thresholds_for_precision(
        metrics.operating_points(inputs.scored(spark, data_dir))
    )


def cost_optimal_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the alert thresholds that maximise savings at a cost per review of 1, 10, 100 or 1,000.

    Unlike precision, this weights each fraud by its amount. Returns one row per review cost.
    """
    return metrics.cost_optimal_thresholds(inputs.scored(spark, data_dir))


def metrics_after_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare model metrics on scoring-time labels and on labels updated by later verdicts and chargebacks.

    Returns two rows. The difference shows how much evaluating on recent payments overstates performance.
    """
    latest_verdicts_df = get_latest_decided_verdicts(
        read_table(spark, data_dir, "fraud_verdicts")
    )
    return metrics.auc_before_and_after_verdicts(
        inputs.scored(spark, data_dir), latest_verdicts_df
    )


def label_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile label delay by verdict channel, to help choose a cutoff for training data.

    Returns one row per channel, with exact delay quantiles and the fraction of labels finalised within 1, 7 and 30
    days.
    """
    return label_delays(
        inputs.scored(spark, data_dir), read_table(spark, data_dir, "fraud_verdicts")
    )


def metrics_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute model metrics per day and per payment type.

    Overall metrics can hide an underperforming segment. Returns one row per segment, with ROC-AUC, average precision
    and the results for that segment's top 0.5%.
    """
    return metrics.segment_metrics(inputs.scored(spark, data_dir))


def score_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reliability curve: mean score versus observed fraud rate in ten bins.

    Where the two differ, scores need calibration before they can be read as probabilities. Empty bins are included.
    """
    return metrics.reliability_curve(inputs.scored(spark, data_dir))


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the week-over-week population stability index (PSI) of the scores.

    PSI needs no labels, so it detects drift long before chargebacks arrive. Returns one row per week that has a
    preceding week.
    """
    return drift.weekly_score_drift(inputs.scored(spark, data_dir))


def isotonic_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save an isotonic calibration from scores to probabilities, and apply it to every payment.

    Returns one row per payment, with raw and calibrated scores. The mapping is monotonic, so it never reverses the
    order of two payments.
    """
    calibrated_df = calibrate.calibrate_isotonic(
        inputs.scored(spark, data_dir), scratch_path(spark, "calibration")
    )
    return calibrated_df.select("txn_id", "score", "calibrated")


def sigmoid_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a two-parameter sigmoid calibration on the earlier period, and evaluate it on the later one.

    It needs far fewer fraud examples than isotonic calibration. Returns one row, with the parameters and the Brier
    score before and after calibration.
    """
    return calibrate.calibrate_sigmoid(
        inputs.scored(spark, data_dir), scratch_path(spark, "calibration")
    )
