"""Queries for payment scoring, the daily pipeline and inspecting saved models."""

from pyspark.sql import DataFrame, SparkSession
from tillwatch.models.external import AmountBaseline, ExternalModel, save_model_object
from tillwatch.models.loading import load_model
from tillwatch.models.trees import CURRENT
from tillwatch.operators.features import feature_matrix
from tillwatch.operators.joins import merge_aggregates
from tillwatch.operators.metrics import compute_auc_metrics
from tillwatch.operators.review import top_fraction
from tillwatch.plans import calibrate, daily, score
from tillwatch.queries import inputs
from tillwatch.sources.gold import read_gold
from tillwatch.sources.scratch import scratch_path, stage


def score_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every payment with the saved model and write the results to gold, partitioned by step.

    Gold stores the features, label and score, so every score can be explained later. Returns the written gold table.
    """
    lake = inputs.lake_with_silver(spark, data_dir)
    score.score_to_gold(spark, lake)
    return read_gold(spark, lake.gold)


def score_with_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a calibration for the saved model, then score with both to write calibrated probabilities to gold.

    The calibration is monotonic and fitted only on training-period labels. Returns the written gold table, with
    ``calibrated`` alongside the raw score.
    """
    lake = inputs.lake_with_silver(spark, data_dir)
    calibration_path = scratch_path(spark, "calibration")
    calibrate.calibrate_model(
        spark, lake, inputs.model(spark, data_dir), calibration_path
    )
    score.score_to_gold(
        spark, lake, load_model(spark, lake.model, calibration_path=calibration_path)
    )
    return read_gold(spark, lake.gold)


def score_with_user_model(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Score every payment with a pickled model; if none is given, save and use the amount baseline.

    Supports models trained outside Spark. Returns the feature matrix with a ``score`` column added.
    """
    if model_file is None:
        model_file = f"{scratch_path(spark, 'model')}.pkl"
        save_model_object(spark, AmountBaseline(), model_file)
    return ExternalModel.load(spark, model_file).score(inputs.matrix(spark, data_dir))


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, score and publish from the raw CSV files; return the summary and the published scores' ROC-AUC.

    This is the scheduled daily pipeline. Tasks exchange data only through persisted layers, and a failed task stops
    the remaining ones.
    """
    lake = inputs.new_lake(spark)
    daily.run_tasks(
        spark, daily.daily_tasks(spark, inputs.csv_export(spark, data_dir), lake), lake
    )
    summary_df, scores_df = (
        spark.read.parquet(f"{lake.published}/{name}") for name in ("summary", "scores")
    )
    return merge_aggregates(
        summary_df, compute_auc_metrics(scores_df).select("roc_auc")
    )
