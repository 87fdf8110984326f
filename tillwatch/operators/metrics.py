"""Exact ranking metrics: ROC and precision-recall curves, AUC, and precision and recall at a review budget.

Only rows with both a score and a label are evaluated. Tied scores are handled exactly, and no step requires all of
a group's scores in a single partition.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    explode,
    floor,
    least,
    lit,
    max_by,
    sequence,
    struct,
    try_divide,
    when,
)

from tillwatch.functions.budgets import (
    QUEUE_RATE,
    REVIEW_RATES,
    Rounding,
    budget,
    decimal_literal,
    recall,
)
from tillwatch.functions.payments import (
    sum_amounts,
    all_not_null,
    has_label,
    is_fraud,
    type_group,
)
from tillwatch.functions.periods import day
from tillwatch.operators.joins import merge_aggregates
from tillwatch.operators.review import top_fraction
from tillwatch.operators.running import running_sums
from tillwatch.sources.scratch import stage
from tillwatch.sources.tables import local_table


def labelled(scored: DataFrame) -> DataFrame:
    """Filter to rows that have both a score and a label."""
    return scored.filter(all_not_null("score") & has_label())


def score_levels(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count rows (``n``) and ``frauds`` per group and distinct score."""
    return (
        labelled(scored)
        .groupBy(*by, "score")
        .agg(count("*").alias("n"), count_if(is_fraud()).alias("frauds"))
    )


def operating_points(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each distinct score with the number of rows (``flagged``) and frauds (``caught``) at or above it.

    ``all_rows`` and ``all_frauds`` are the group totals, and ``next_lower`` holds the counts of the next lower score.
    """
    count_cols = ["n", "frauds"]
    cumulative = running_sums(
        stage(score_levels(scored, by)),
        [col("score")],
        count_cols,
        by,
        previous=count_cols,
    )
    return cumulative.selectExpr(
        *by,
        "score",
        *count_cols,
        "n_total - n_so_far + n AS flagged",
        "frauds_total - frauds_so_far + frauds AS caught",
        "n_total AS all_rows",
        "frauds_total AS all_frauds",
        "previous AS next_lower",
    )


def false_positive_rate() -> Column:
    """Return the false positive rate of an operating point, or null if there are no negatives."""
    return try_divide(
        col("flagged") - col("caught"), col("all_rows") - col("all_frauds")
    )


def area_aggregates(precision: Column) -> list[Column]:
    """Build the ``n``, ``frauds``, ``roc_auc`` and ``pr_auc`` aggregate expressions over operating points.

    ``precision`` is the precision assigned to each point's frauds when computing average precision.
    """
    n, frauds = F.sum("n"), F.sum("frauds")
    has_both_classes = (frauds > 0) & (frauds < n)
    concordant_pairs = F.sum(
        (col("n") - col("frauds")) * (col("caught") - col("frauds") / 2)
    )
    return [
        coalesce(n, lit(0)).alias("n"),
        coalesce(frauds, lit(0)).alias("frauds"),
        when(
            has_both_classes, concordant_pairs / (frauds.cast("double") * (n - frauds))
        ).alias("roc_auc"),
        when(has_both_classes, F.sum(col("frauds") * precision) / frauds).alias(
            "pr_auc"
        ),
    ]


def compute_auc_from_points(points: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the same result as ``compute_auc_metrics`` from precomputed operating points."""
    return points.groupBy(*by).agg(*area_aggregates(col("caught") / col("flagged")))


def compute_auc_metrics(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n``, ``frauds``, ROC-AUC (ties count as half) and average precision (``pr_auc``) per group.

    Both AUC metrics are null unless both classes are present. The input is evaluated only once.
    """
    return compute_auc_from_points(operating_points(scored, by), by)


def compute_budget_metrics(
    scored: DataFrame,
    rates: Mapping[str, float] = REVIEW_RATES,
    rounding: Rounding = "ceil",
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute precision and recall among each group's highest scores, for each named review rate."""
    queue = top_fraction(
        labelled(scored).select(*by, "txn_id", "score", "isFraud"),
        max(rates.values()),
        by,
    )
    agg_exprs = []
    for name, rate in rates.items():
        is_reviewed = col("position") <= budget(col("n"), rate, rounding)
        true_positives = F.sum(when(is_reviewed, col("isFraud")))
        agg_exprs.append(
            (true_positives / count_if(is_reviewed)).alias(f"precision_{name}")
        )
        agg_exprs.append(
            recall(true_positives, F.max("all_frauds")).alias(f"recall_{name}")
        )
    fraud_counts = (
        labelled(scored).groupBy(*by).agg(count_if(is_fraud()).alias("all_frauds"))
    )
    return (
        queue.unionByName(fraud_counts, allowMissingColumns=True)
        .groupBy(*by)
        .agg(*agg_exprs)
    )


def compute_summary_metrics(
    scored: DataFrame, rounding: Rounding = "ceil"
) -> DataFrame:
    """Return one row with ROC-AUC, PR-AUC, and precision and recall at the three standard review rates."""
    return merge_aggregates(
        compute_auc_metrics(scored).select("roc_auc", "pr_auc"),
        compute_budget_metrics(scored, rounding=rounding),
    )


def segment_metrics(scored: DataFrame) -> DataFrame:
    """Compute ROC-AUC, PR-AUC, and precision and recall at the queue rate, per day and per payment type."""
    segments = create_map(lit("day"), day().cast("string"), lit("type"), type_group())
    by = ["dimension", "segment"]
    exploded = scored.select(
        explode(segments).alias(*by), "txn_id", "score", "isFraud"
    ).filter(all_not_null("segment"))
    return merge_aggregates(
        compute_auc_metrics(exploded, by),
        compute_budget_metrics(exploded, {"p005": QUEUE_RATE}, by=by),
        by=by,
    )


def auc_before_and_after_verdicts(scored: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Compute AUC metrics with the labels known at scoring time and after applying ``verdicts``.

    ``verdicts`` must have one row per ``txn_id``. The difference shows how reliable an early evaluation is before
    chargebacks arrive.
    """
    joined = scored.join(
        verdicts.select("txn_id", col("isFraud").alias("ruled")), "txn_id", "left"
    )
    labels = {
        "at_scoring": col("isFraud"),
        "after_verdicts": coalesce("ruled", "isFraud"),
    }
    unpivoted = joined.withColumns(labels).unpivot(
        "score", list(labels), "labels", "isFraud"
    )
    label_names = local_table(
        scored.sparkSession, [(name,) for name in labels], "labels string"
    )
    return merge_aggregates(
        label_names, compute_auc_metrics(unpivoted, ["labels"]), by=["labels"]
    ).fillna(0, ["n", "frauds"])


def roc_curve(points: DataFrame) -> DataFrame:
    """Build the ROC curve from operating points, starting at the origin.

    ``plotted`` is false where the segments before and after a point have the same direction and length, so plots
    can omit that point.
    """
    is_top_score = col("flagged") == col("n")
    curve = points.select(
        "flagged",
        col("score").alias("threshold"),
        false_positive_rate().alias("fpr"),
        try_divide("caught", "all_frauds").alias("tpr"),
        (is_top_score | ~col("next_lower").eqNullSafe(struct("n", "frauds"))).alias(
            "plotted"
        ),
    )
    schema = "flagged bigint, threshold double, fpr double, tpr double, plotted boolean"
    return curve.unionByName(
        local_table(points.sparkSession, [(0, None, 0.0, 0.0, True)], schema)
    )


def pr_curve(points: DataFrame) -> DataFrame:
    """Build the precision-recall curve from operating points, ending at precision 1 and recall 0."""
    curve = points.select(
        "flagged",
        col("score").alias("threshold"),
        (col("caught") / col("flagged")).alias("precision"),
        recall(col("caught"), col("all_frauds")).alias("recall"),
    )
    schema = "flagged bigint, threshold double, precision double, recall double"
    return curve.unionByName(
        local_table(points.sparkSession, [(0, None, 1.0, 0.0)], schema)
    )


def roc_and_pr_curves(points: DataFrame) -> DataFrame:
    """Return each operating point's ROC and precision-recall coordinates, or no rows if either class is missing."""
    return points.filter("all_frauds > 0 AND all_frauds < all_rows").select(
        col("score").alias("threshold"),
        "flagged",
        false_positive_rate().alias("fpr"),
        try_divide("caught", "all_frauds").alias("recall"),
        (col("caught") / col("flagged")).alias("precision"),
    )


def downsample_curve(points: DataFrame, resolution: int) -> DataFrame:
    """Downsample to at most ``2 * resolution + 1`` operating points.

    Keeps the highest threshold and every point where recall or the false positive rate enters a new bin.
    """

    def crosses_bin_edge(cumulative: str, increment: str, total: str) -> Column:
        return F.expr(
            f"({cumulative}) * {resolution} div greatest({total}, 1) "
            f"> ({cumulative} - ({increment})) * {resolution} div greatest({total}, 1)"
        )

    is_new_recall_bin = crosses_bin_edge("caught", "frauds", "all_frauds")
    is_new_fpr_bin = crosses_bin_edge(
        "flagged - caught", "n - frauds", "all_rows - all_frauds"
    )
    return points.filter(
        is_new_recall_bin | is_new_fpr_bin | (col("flagged") == col("n"))
    )


def thresholds_for_precision(
    points: DataFrame, targets_pct: Sequence[int] = (50, 80, 90, 97)
) -> DataFrame:
    """Find the lowest threshold that meets each target precision (in percent), with the metrics at that threshold."""
    targets = local_table(
        points.sparkSession, [(target,) for target in targets_pct], "target_pct int"
    )
    qualifying_points = points.withColumn(
        "target_pct", explode(lit(list(targets_pct)))
    ).filter(100 * col("caught") >= col("target_pct") * col("flagged"))
    alerts = F.max("flagged")
    true_positives = coalesce(F.max("caught"), lit(0))
    return (
        qualifying_points.unionByName(targets, allowMissingColumns=True)
        .groupBy("target_pct")
        .agg(
            F.min("score").alias("threshold"),
            coalesce(alerts, lit(0)).alias("alerts"),
            true_positives.alias("caught"),
            (true_positives / alerts).alias("precision"),
            recall(true_positives, F.max("all_frauds")).alias("recall"),
        )
    )


def cost_optimal_thresholds(
    scored: DataFrame, review_costs: Sequence[float] = (1, 10, 100, 1000)
) -> DataFrame:
    """For each cost per review, find the threshold that maximises the prevented fraud amount minus review costs.

    Only positive amounts count as prevented. Ties are broken by fewest alerts. If no threshold has a positive net
    saving, the result is a null threshold with zero alerts.
    """
    prevented_amount = sum_amounts(is_fraud() & (col("amount") > 0))
    agg_exprs = {
        "alerts": count("*"),
        "caught": count_if(is_fraud()),
        "caught_amount": prevented_amount,
    }
    per_score = stage(
        labelled(scored)
        .groupBy("score")
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
    )
    cumulative = running_sums(per_score, [-col("score")], list(agg_exprs))
    points = cumulative.select(
        "score", *(col(f"{name}_so_far").alias(name) for name in agg_exprs)
    )
    no_alerts = local_table(
        scored.sparkSession,
        [(0, 0, 0.0)],
        "alerts bigint, caught bigint, caught_amount double",
    )

    saving = (col("caught_amount") - col("review_cost") * col("alerts")).alias(
        "net_saving"
    )
    optimum = max_by(
        struct(col("score").alias("threshold"), *agg_exprs, saving),
        struct(saving, -col("alerts")),
    )
    return (
        points.unionByName(no_alerts, allowMissingColumns=True)
        .withColumn("review_cost", explode(lit([float(cost) for cost in review_costs])))
        .groupBy("review_cost")
        .agg(optimum.alias("choice"))
        .select("review_cost", "choice.*")
    )


def budget_curve(scored: DataFrame, max_per_mille: int = 50) -> DataFrame:
    """Compute the detected fraud count and amount at each review budget from 1 to ``max_per_mille`` per mille."""
    labelled_df = labelled(scored).select("txn_id", "score", "isFraud", "amount")
    total_frauds = labelled_df.filter(col("isFraud") == 1).count()

    # Aggregate rows by the smallest budget that includes them, leaving at most one row per budget.
    budget_bins = (
        top_fraction(labelled_df, max_per_mille / 1000)
        .groupBy(
            "n", F.expr("(position - 1) * 1000 div n + 1").alias("first_per_mille")
        )
        .agg(
            F.max("position").alias("k"),
            F.min("score").alias("min_score"),
            count_if(is_fraud()).alias("caught"),
            sum_amounts(is_fraud()).alias("caught_amount"),
        )
    )
    cumulative_window = Window.orderBy("first_per_mille")
    return (
        budget_bins.withColumns(
            {
                name: F.sum(name).over(cumulative_window)
                for name in ("caught", "caught_amount")
            }
        )
        .withColumn("per_mille", explode(sequence(lit(1), lit(max_per_mille))))
        .filter(col("k") == budget(col("n"), col("per_mille") * decimal_literal(0.001)))
        .select(
            "per_mille",
            "k",
            "min_score",
            "caught",
            (col("caught") / col("k")).alias("precision"),
            recall(col("caught"), lit(total_frauds)).alias("recall"),
            "caught_amount",
        )
    )


def reliability_curve(scored: DataFrame, bands: int = 10) -> DataFrame:
    """Compute mean score, observed fraud rate and Brier score per equal-width score band, including empty bands."""
    band = least(floor(col("score") * bands), lit(bands - 1)).cast("int").alias("band")
    all_bands = local_table(
        scored.sparkSession, [(index,) for index in range(bands)], "band int"
    )
    binned = (
        labelled(scored)
        .select(band, "score", "isFraud")
        .unionByName(all_bands, allowMissingColumns=True)
    )
    error = col("score") - col("isFraud")
    return binned.groupBy("band").agg(
        count("score").alias("n"),
        count_if(is_fraud()).alias("frauds"),
        avg("score").alias("mean_score"),
        avg("isFraud").alias("fraud_rate"),
        avg(error * error).alias("brier"),
    )
