"""Transformations from bronze payments to the model's feature matrix."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit, posexplode

from tillwatch.functions.payments import row_features, silver_columns
from tillwatch.operators.joins import merge_aggregates
from tillwatch.operators.velocity import (
    point_in_time_velocity,
    with_ledger_velocity,
    with_velocity,
    with_point_in_time_velocity,
)
from tillwatch.schema import FEATURES, HOURLY
from tillwatch.sources.tables import local_table


def to_silver(bronze: DataFrame) -> DataFrame:
    """Add the renewal flag, the sender's balance change and the weekend flag; no row is changed or dropped."""
    return bronze.withColumns(silver_columns())


def feature_matrix(
    silver: DataFrame,
    ledger: DataFrame | None = None,
    extra_cols: Sequence[str] = (),
    velocity: str = HOURLY,
) -> DataFrame:
    """Build one row per payment with ``txn_id``, the 29 features for the given ``velocity`` mode, and the label.

    If ``silver`` is a subset of the payments, pass the full set as ``ledger`` so that velocity includes them all.
    ``extra_cols`` lists passthrough columns, such as the accounts, that are not model inputs.
    """
    if velocity == HOURLY:
        enriched = (
            with_velocity(silver)
            if ledger is None
            else with_ledger_velocity(silver, ledger)
        )
    elif ledger is None:
        enriched = with_point_in_time_velocity(silver)
    else:
        enriched = silver.join(point_in_time_velocity(ledger).drop("step"), "txn_id")
    return enriched.withColumns(row_features()).select(
        "txn_id", *FEATURES, "isFraud", *extra_cols
    )


def unpivot_features(matrix: DataFrame, *columns: str | Column) -> DataFrame:
    """Unpivot the matrix to long format: the given columns, the ``feature`` index and its ``value`` as a double."""
    return matrix.select(
        *columns, posexplode(array(*FEATURES)).alias("feature", "value")
    )


def feature_name(index_col: str = "feature") -> Column:
    """Look up a feature's name by its index."""
    return lit(list(FEATURES))[col(index_col)]


def reindex_by_feature(results: DataFrame) -> DataFrame:
    """Replace indices with names in a result with one row per feature, adding a null row for each missing feature."""
    indices = local_table(
        results.sparkSession,
        [(index,) for index in range(len(FEATURES))],
        "feature int",
    )
    return merge_aggregates(indices, results, by=["feature"]).withColumn(
        "feature", feature_name()
    )
