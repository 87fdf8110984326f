"""Score and feature distributions: profiling, drift and predictive power."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    ceil,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    lit,
    log,
    size,
    sort_array,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from tillwatch.functions.payments import all_not_null
from tillwatch.functions.periods import week
from tillwatch.operators.features import (
    feature_name,
    unpivot_features,
    reindex_by_feature,
)
from tillwatch.operators.joins import broadcast_if_small
from tillwatch.operators.metrics import compute_auc_metrics
from tillwatch.operators.ranking import values_at_positions
from tillwatch.operators.running import running_sums
from tillwatch.operators.splits import TimeSplit, usable
from tillwatch.schema import FEATURES
from tillwatch.sources.scratch import stage


def weekly_score_drift(scored: DataFrame, bins: int = 10) -> DataFrame:
    """Compute the weekly population stability index (PSI) of scores, binned by the previous week's exact quantiles.

    Additive smoothing of 0.5 per bin keeps the index finite when a bin is empty.
    """
    scores = scored.filter(all_not_null("step", "score")).select(
        week().alias("week"), "score"
    )

    def get_edge_positions(n: Column) -> list[Column]:
        return [ceil(n * edge / bins) for edge in range(1, bins)]

    weekly_quantiles = values_at_positions(
        scores, "score", get_edge_positions, by=["week"]
    )
    edges = weekly_quantiles.select(
        (col("week") + 1).alias("week"), col("values").alias("edges")
    )
    bin_index = expr(
        " + ".join(f"int(edges[{edge}] < score)" for edge in range(bins - 1))
    )
    counts = (
        scores.withColumn("weeks_ago", explode(lit([0, 1])))
        .withColumn("week", col("week") + col("weeks_ago"))
        .join(broadcast_if_small(edges), "week")
        .groupBy("week", bin_index.alias("bin"))
        .agg(
            count_if(col("weeks_ago") == 0).alias("now"),
            count_if(col("weeks_ago") == 1).alias("before"),
        )
        .groupBy("week")
        .agg(
            F.sum("now").alias("n"),
            F.sum("before").alias("previous_n"),
            sort_array(collect_list(struct("now", "before"))).alias("filled_bins"),
        )
    )

    def psi_term(count: Column, prev_count: Column) -> Column:
        share = (count + 0.5) / (col("n") + bins / 2)
        prev_share = (prev_count + 0.5) / (col("previous_n") + bins / 2)
        return (share - prev_share) * log(share / prev_share)

    empty_bins_psi = (bins - size("filled_bins")) * psi_term(lit(0), lit(0))
    psi = aggregate(
        "filled_bins",
        empty_bins_psi,
        lambda acc, x: acc + psi_term(x["now"], x["before"]),
    )
    return counts.filter(col("n") > 0).select(
        "week", "n", "previous_n", psi.alias("psi")
    )


def feature_profile(matrix: DataFrame) -> DataFrame:
    """Compute the null count, range, mean and population standard deviation of each feature by label."""
    label = (
        when(col("isFraud") == 1, "fraud")
        .when(col("isFraud") == 0, "legit")
        .otherwise("unlabelled")
    )
    is_constant = F.min("value") == F.max("value")
    profile = (
        unpivot_features(matrix, "isFraud")
        .groupBy("feature", "isFraud")
        .agg(
            F.count("*").alias("n"),
            (F.count("*") - F.count("value")).alias("null_count"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            avg("value").alias("mean_value"),
            when(is_constant, 0.0).otherwise(stddev_pop("value")).alias("std_value"),
        )
    )
    return profile.withColumns(
        {"feature": feature_name(), "isFraud": label}
    ).withColumnRenamed("isFraud", "label")


def feature_drift(matrix: DataFrame, split: TimeSplit) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between each feature's training and validation values."""
    values = unpivot_features(
        _round_amount_sums(usable(matrix)), (split.part() == "train").alias("trains")
    ).filter(all_not_null("value"))
    value_counts = values.groupBy("feature", "value").agg(
        count_if("trains").alias("train"), count_if(~col("trains")).alias("valid")
    )
    cumulative = running_sums(
        stage(value_counts), [col("value")], ["train", "valid"], by=["feature"]
    )
    cdf_diff = try_divide("train_so_far", "train_total") - try_divide(
        "valid_so_far", "valid_total"
    )
    distances = cumulative.groupBy("feature").agg(
        F.sum("train").alias("train_n"),
        F.sum("valid").alias("valid_n"),
        F.max(F.abs(cdf_diff)).alias("ks"),
    )
    return reindex_by_feature(distances).fillna(0, ["train_n", "valid_n"])


def feature_auc(matrix: DataFrame) -> DataFrame:
    """Compute each feature's univariate ROC AUC. A value near 0 or 1 may indicate label leakage."""
    values = unpivot_features(_round_amount_sums(matrix), "isFraud").withColumnRenamed(
        "value", "score"
    )
    return reindex_by_feature(
        compute_auc_metrics(values, by=["feature"]).drop("pr_auc")
    ).fillna(0, ["n", "frauds"])


def _round_amount_sums(matrix: DataFrame) -> DataFrame:
    """Round the amount sums so that ties do not depend on floating-point summation order."""
    return matrix.withColumns(
        {name: F.round(name, 2) for name in FEATURES if name.startswith("sum_amount")}
    )
