"""Review queues: the highest-scoring payments, in the order analysts review them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number

from tillwatch.functions.budgets import QUEUE_RATE, budget
from tillwatch.functions.payments import all_not_null
from tillwatch.operators.ranking import top_n_per_group


def review_order() -> list[Column]:
    """Return sort keys for descending score, with ``txn_id`` as a tiebreaker so partitioning never affects order."""
    return [-col("score"), col("txn_id")]


def top_scores(scored: DataFrame, limit: int, by: Sequence[str] = ()) -> DataFrame:
    """Return the top ``limit`` rows of each group by score, with their 1-based ``position``.

    Intended for small limits: Spark keeps ``limit`` rows per group in each task before the shuffle.
    """
    candidates = scored.filter(all_not_null("score"))
    if not by:
        candidates = candidates.orderBy(*review_order()).limit(limit)
    ranked = candidates.withColumn(
        "position", row_number().over(Window.partitionBy(*by).orderBy(*review_order()))
    )
    return ranked.filter(col("position") <= limit).withColumn(
        "position", col("position").cast("long")
    )


def top_fraction(
    scored: DataFrame, rate: float = QUEUE_RATE, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``rate`` fraction of each group by score, rounded up, with ``position`` and group size ``n``."""
    return top_n_per_group(
        scored.filter(all_not_null("score", *by)),
        review_order(),
        lambda n: budget(n, rate),
        by,
    )
