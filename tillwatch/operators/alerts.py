"""Alert thresholds and alert summaries for scored payments."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    when,
)

from tillwatch.functions.budgets import ALERT_QUANTILE
from tillwatch.functions.payments import (
    sum_amounts,
    all_not_null,
    is_alert,
    is_fraud,
    sum_labels,
)
from tillwatch.functions.periods import day, step_as_long
from tillwatch.operators.joins import broadcast_if_small
from tillwatch.operators.ranking import quantile, quantiles, with_rank
from tillwatch.sources.scratch import checkpoint
from tillwatch.sources.tables import local_table


def alert_threshold(scored: DataFrame, level: float = ALERT_QUANTILE) -> float | None:
    """Return the exact score quantile used as the alert threshold, or ``None`` if there are no scores."""
    return quantile(scored, "score", level)


def summary_aggregates(threshold: Column | float | None) -> list[Column]:
    """Return aggregate expressions for the payment count, mean score, fraud count and alert count."""
    return [
        count("*").alias("n"),
        avg("score").alias("avg_score"),
        sum_labels().alias("fraud_count"),
        count_if(is_alert(threshold)).alias("alerts"),
    ]


def summary(scored: DataFrame, threshold: float | None = None) -> DataFrame:
    """Summarize scored payments in one row. ``threshold`` defaults to the 99th percentile score."""
    if threshold is None:
        threshold = alert_threshold(scored)
    return scored.agg(
        *summary_aggregates(threshold), lit(threshold).cast("double").alias("threshold")
    )


def alerts(scored: DataFrame, threshold: float | None) -> DataFrame:
    """Return payments scoring at or above the threshold, with the threshold added as a column."""
    threshold_col = lit(threshold).cast("double")
    return scored.filter(col("score") >= threshold_col).withColumn(
        "threshold", threshold_col
    )


def _daily_thresholds(scores_by_day: DataFrame, level: float) -> DataFrame:
    thresholds = quantiles(scores_by_day, "score", level, by=["day"])
    return broadcast_if_small(thresholds.withColumnRenamed("quantile", "threshold"))


def daily_summary(scored: DataFrame, level: float = ALERT_QUANTILE) -> DataFrame:
    """Summarize each day using a threshold computed from that day's scores."""
    scores_by_day = scored.filter(all_not_null("step")).withColumn("day", day())
    return (
        scores_by_day.join(_daily_thresholds(scores_by_day, level), "day", "left")
        .groupBy("day")
        .agg(
            *summary_aggregates(col("threshold")), F.max("threshold").alias("threshold")
        )
    )


def threshold_backtest(
    scored: DataFrame, lookback_days: int = 7, level: float = ALERT_QUANTILE
) -> DataFrame:
    """Backtest each day's alerts using a threshold computed from the preceding ``lookback_days`` days."""
    scores_by_day = scored.filter(all_not_null("step", "score")).withColumn(
        "day", day()
    )
    target_days = array(
        *(col("day") + offset for offset in range(1, lookback_days + 1))
    )
    thresholds = _daily_thresholds(
        scores_by_day.select(explode(target_days).alias("day"), "score"), level
    )
    alert = is_alert(col("threshold"))
    return (
        scores_by_day.join(thresholds, "day")
        .groupBy("day", "threshold")
        .agg(
            count("*").alias("n"),
            count_if(alert).alias("alerts"),
            count_if(is_fraud()).alias("frauds"),
            count_if(alert & is_fraud()).alias("caught"),
        )
    )


def rule_flag_overlap(scored: DataFrame, threshold: float | None) -> DataFrame:
    """Count payments and frauds for all four combinations of the source's rule flag and the model alert."""
    keys = ["rule_flag", "model_alert"]
    combinations = local_table(
        scored.sparkSession,
        [(rule, model) for rule in (False, True) for model in (False, True)],
        "rule_flag boolean, model_alert boolean",
    )
    with_flags = scored.withColumns(
        {
            "rule_flag": col("isFlaggedFraud").eqNullSafe(1),
            "model_alert": is_alert(threshold),
            "payment": lit(True),
        }
    )
    return (
        with_flags.unionByName(combinations, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            count("payment").alias("n"),
            count_if(is_fraud()).alias("frauds"),
            count_if(col("payment") & col("isFraud").isNull()).alias("unlabelled"),
            sum_amounts(is_fraud()).alias("fraud_amount"),
        )
    )


def time_to_flag(scored: DataFrame, threshold: float | None) -> DataFrame:
    """Compute each defrauded sender's time to first alert, and the fraud preventable by blocking at that alert."""
    alert = is_alert(threshold)
    hourly_stats = (
        scored.filter(all_not_null("nameOrig", "step") & (alert | is_fraud()))
        .groupBy("nameOrig", "step")
        .agg(
            count_if(is_fraud()).alias("hour_frauds"),
            sum_amounts(is_fraud()).alias("amount"),
            bool_or(alert).alias("alerted"),
        )
    )
    sender_window = Window.partitionBy("nameOrig")
    step = col("step")
    is_after_alert = step > col("alert_step")
    return (
        hourly_stats.withColumn(
            "first_fraud_step",
            F.min(when(col("hour_frauds") > 0, step)).over(sender_window),
        )
        .filter(step >= col("first_fraud_step"))
        .withColumn("alert_step", F.min(when(col("alerted"), step)).over(sender_window))
        .groupBy("nameOrig")
        .agg(
            F.sum("hour_frauds").alias("frauds"),
            F.min("first_fraud_step").alias("first_fraud_step"),
            F.min("alert_step").alias("alert_step"),
            F.min(step_as_long("alert_step") - col("first_fraud_step")).alias(
                "hours_to_flag"
            ),
            F.sum(when(is_after_alert, col("hour_frauds")).otherwise(0)).alias(
                "later_frauds"
            ),
            sum_amounts(is_after_alert).alias("later_amount"),
        )
    )


def receiver_ranking(scored: DataFrame, threshold: float | None) -> DataFrame:
    """Rank receivers with at least one alert by alert count, then by maximum score."""
    alert = is_alert(threshold)
    receivers = (
        scored.filter(all_not_null("nameDest"))
        .groupBy("nameDest")
        .agg(
            count("*").alias("n"),
            count_if(alert).alias("alerts"),
            count_distinct(when(alert, col("nameOrig"))).alias("alert_senders"),
            sum_amounts(alert).alias("alert_amount"),
            F.max("score").alias("max_score"),
        )
        .filter(col("alerts") > 0)
    )
    return with_rank(
        checkpoint(receivers), "risk_rank", ["alerts", "max_score"], key="nameDest"
    )
