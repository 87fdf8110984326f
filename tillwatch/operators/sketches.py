"""Approximations with known error bounds, for checks that run too often to justify exact computation.

Except for the per-receiver fan-in, they only scan their input and shuffle a fixed amount of data.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    ifnull,
    lit,
    percentile_approx,
    posexplode,
    sequence,
    when,
    xxhash64,
)

from tillwatch.functions.budgets import decimal_literal
from tillwatch.functions.payments import all_not_null, is_fraud
from tillwatch.functions.periods import day
from tillwatch.operators.features import unpivot_features, reindex_by_feature
from tillwatch.operators.metrics import area_aggregates, roc_and_pr_curves, labelled
from tillwatch.operators.skew import singleton_bucket_splits, with_bucket
from tillwatch.operators.velocity import account_entries
from tillwatch.schema import SIDES


def alert_thresholds(
    scored: DataFrame, per_milles: Sequence[int] = (1, 5, 10), accuracy: int = 30_000
) -> DataFrame:
    """Estimate the score threshold at each review rate, with a relative rank error of at most ``1 / accuracy``."""
    levels = [1 - per_mille / 1000 for per_mille in per_milles]
    sketch = scored.agg(
        count("score").alias("n"),
        percentile_approx("score", levels, accuracy).alias("found"),
    )
    return sketch.select(
        "*", posexplode(lit(list(per_milles))).alias("index", "per_mille")
    ).select("per_mille", "n", get("found", "index").alias("threshold"))


def feature_quantiles(features: DataFrame, accuracy: int = 3_000) -> DataFrame:
    """Estimate percentiles 1 to 99 of every feature, with a relative rank error of at most ``1 / accuracy``."""
    percents = sequence(lit(1), lit(99))
    quantile = get("found", "index")
    percentiles = percentile_approx(
        "value", [percent / 100 for percent in range(1, 100)], accuracy
    )
    sketches = (
        unpivot_features(features)
        .groupBy("feature")
        .agg(count("value").alias("n"), percentiles.alias("found"))
    )
    exploded = reindex_by_feature(sketches).select(
        "*", posexplode(percents).alias("index", "pct")
    )
    return exploded.select(
        "feature",
        "pct",
        ifnull("n", lit(0)).alias("n"),
        quantile.alias("quantile_value"),
    )


def approx_auc_metrics(scored: DataFrame, resolution: int = 4096) -> DataFrame:
    """Estimate ROC-AUC and average precision from a histogram whose bin edges are quantiles of the fraud scores.

    Each edge gets its own bin, so heavily tied scores stay exact and every other bin holds about ``1 / resolution``
    of the frauds. This bounds the ROC-AUC error by ``1 / resolution`` and the average precision error by about
    ``2 ln(resolution) / resolution``, regardless of the score distribution.
    """
    labelled_df = labelled(scored)
    (edges,) = _evenly_spaced_quantiles(
        labelled_df.filter(col("isFraud") == 1), ["score"], resolution
    )
    true_positives = col("caught")
    flagged = col("flagged")
    midpoint_precision = (true_positives - (col("frauds") - 1) / 2) / (
        flagged - (col("n") - 1) / 2
    )
    precision = when(
        col("score") == col("top_score"), true_positives / flagged
    ).otherwise(midpoint_precision)
    return _binned_points(labelled_df, singleton_bucket_splits(edges)).agg(
        *area_aggregates(precision)
    )


def sample_curve_points(scored: DataFrame, resolution: int = 400) -> DataFrame:
    """Sample up to ``2 * (resolution + 1)`` exact points from the ROC and precision-recall curves.

    The thresholds are per-class quantiles, so neither recall nor the false positive rate changes by more than
    ``1.5 / resolution`` between an omitted point and the next one above it. Returns no rows if either class is missing.
    """
    labelled_df = labelled(scored)
    by_class = labelled_df.select(
        when(is_fraud(), col("score")).alias("fraud"),
        when(~is_fraud(), col("score")).alias("other"),
    )
    fraud_edges, non_fraud_edges = _evenly_spaced_quantiles(
        by_class, ["fraud", "other"], resolution
    )
    return roc_and_pr_curves(_binned_points(labelled_df, fraud_edges + non_fraud_edges))


def _evenly_spaced_quantiles(
    df: DataFrame, columns: Sequence[str], resolution: int
) -> list[list[float]]:
    """Estimate evenly spaced quantiles of each column, from min to max. A column with no values gets an empty list."""
    levels = expr(
        f"array({', '.join(f'{level / resolution}D' for level in range(resolution + 1))})"
    )
    quantile_row = df.agg(
        *(
            percentile_approx(name, levels, 4 * resolution).alias(name)
            for name in columns
        )
    ).first()
    return [values or [] for values in quantile_row]


def _binned_points(df: DataFrame, edges: Sequence[float]) -> DataFrame:
    """Compute the operating point at each bin's minimum ``score``. The window processes only one row per bin."""
    bins = (
        with_bucket(df, "bin", col("score"), edges)
        .groupBy("bin")
        .agg(
            F.min("score").alias("score"),
            F.max("score").alias("top_score"),
            count("*").alias("n"),
            count_if(is_fraud()).alias("frauds"),
        )
    )
    cumulative_window = Window.orderBy(desc("bin"))
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return bins.withColumns(
        {
            "flagged": F.sum("n").over(cumulative_window),
            "caught": F.sum("frauds").over(cumulative_window),
            "all_rows": F.sum("n").over(total_window),
            "all_frauds": F.sum("frauds").over(total_window),
        }
    )


def receiver_fan_in(
    payments: DataFrame, days: int = 7, precision_bits: int = 13
) -> DataFrame:
    """Count payments (``n``) and approximate distinct ``senders`` over a trailing window, per receiver and active day.

    Merges each receiver's daily HyperLogLog sketches across the window; the standard error is about 1.2%.
    """
    sender_hash = when(all_not_null("nameOrig"), xxhash64("nameOrig"))
    daily = (
        payments.filter(all_not_null("nameDest", "step"))
        .groupBy("nameDest", day().alias("day"))
        .agg(
            count("*").alias("n"),
            hll_sketch_agg(sender_hash, precision_bits).alias("sketch"),
        )
    )
    trailing_window = (
        Window.partitionBy("nameDest").orderBy("day").rangeBetween(1 - days, 0)
    )
    return daily.select(
        "nameDest",
        "day",
        F.sum("n").over(trailing_window).alias("n"),
        hll_sketch_estimate(hll_union_agg("sketch").over(trailing_window)).alias(
            "senders"
        ),
    )


def hot_accounts(payments: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find the senders and receivers that account for at least ``min_share`` of all payments.

    A frequent-items sketch yields at most ``2 / min_share`` candidates per side, with no false negatives. A second
    scan counts only those candidates.
    """
    total = payments.count()
    frequent_items = payments.stat.freqItems(
        list(SIDES.values()), support=min_share / 2
    ).first()
    candidates = sorted(
        {
            account
            for accounts in frequent_items
            for account in accounts
            if account is not None
        }
    )
    return (
        account_entries(payments)
        .filter(col("account").isin(candidates))
        .groupBy("side", "account")
        .agg(count("*").alias("estimated_count"))
        .filter(col("estimated_count") >= total * decimal_literal(min_share))
    )
