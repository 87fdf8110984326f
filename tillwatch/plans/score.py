"""Batch scoring job: score the full silver table with a saved model and write the results to gold."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tillwatch.models.loading import Model, load_model
from tillwatch.models.registry import ModelRegistry
from tillwatch.operators.features import feature_matrix
from tillwatch.plans.lakehouse import Lakehouse
from tillwatch.plans.verdicts import with_verdict_labels
from tillwatch.sources.gold import write_gold
from tillwatch.sources.silver import read_silver

log = logging.getLogger(__name__)


def serving_model_path(spark: SparkSession, lake: Lakehouse) -> str:
    """Return the serving model's path: the registry if it exists, otherwise the saved model."""
    return lake.registry if ModelRegistry(spark, lake.registry).exists() else lake.model


def gold_rows(
    silver_df: DataFrame, lake: Lakehouse, model: Model, ledger: DataFrame | None = None
) -> DataFrame:
    """Compute features and scores for the payments, and apply any stored verdict labels.

    If ``silver_df`` is a subset of the payments, ``ledger`` must cover the full velocity lookback window.
    """
    return with_verdict_labels(
        model.score(feature_matrix(silver_df, ledger, velocity=model.velocity)), lake
    )


def score_to_gold(
    spark: SparkSession, lake: Lakehouse, model: Model | None = None
) -> None:
    """Score every payment and overwrite gold.

    ``model`` defaults to the serving model. If that is missing, the job fails before gold is modified.
    """
    model = model or load_model(spark, serving_model_path(spark, lake))
    write_gold(gold_rows(read_silver(spark, lake.silver), lake, model), lake.gold)
    log.info("scored %s into %s", lake.silver, lake.gold)
