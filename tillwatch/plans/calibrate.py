"""Jobs that fit a calibration and save it for later scoring runs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count_if, lit, when

from tillwatch.functions.payments import all_not_null
from tillwatch.models.calibration import IsotonicMap, SigmoidMap, bind_calibration
from tillwatch.models.external import ExternalModel
from tillwatch.models.trees import TreeModel
from tillwatch.operators.splits import TimeSplit
from tillwatch.plans.lakehouse import Lakehouse
from tillwatch.plans.score import gold_rows
from tillwatch.sources.scratch import stage
from tillwatch.sources.silver import read_silver

METHODS = {"isotonic": IsotonicMap, "sigmoid": SigmoidMap}


def calibrate_model(
    spark: SparkSession,
    lake: Lakehouse,
    model: TreeModel | ExternalModel,
    path: str,
    method: str = "isotonic",
) -> None:
    """Fit a calibrator on the model's scores for silver's training period and save it for that model only."""
    scored = stage(
        gold_rows(read_silver(spark, lake.silver), lake, model).select(
            "step", "isFraud", "score"
        )
    )
    METHODS[method].fit(TimeSplit.of(scored).train(scored)).save(spark, path)
    bind_calibration(spark, path, model.digest)


def calibrate_isotonic(scored: DataFrame, path: str) -> DataFrame:
    """Fit and save an isotonic calibrator on all labelled scores, and return every payment with ``calibrated``."""
    calibrator = IsotonicMap.fit(scored)
    calibrator.save(scored.sparkSession, path)
    return calibrator.apply(scored)


def calibrate_sigmoid(scored: DataFrame, path: str) -> DataFrame:
    """Fit and save a sigmoid calibrator on the training period.

    Returns the split sizes, the coefficients and the validation Brier score before and after calibration.
    """
    df = scored.filter(all_not_null("score"))
    split = TimeSplit.of(df)
    calibrator = SigmoidMap.fit(split.train(df))
    calibrator.save(scored.sparkSession, path)

    def brier_score(probability_col: str) -> Column:
        return avg(
            when(split.part() == "valid", (col(probability_col) - col("isFraud")) ** 2)
        )

    return calibrator.apply(df).agg(
        *(
            count_if(split.part() == part).alias(f"{part}_n")
            for part in ("train", "valid")
        ),
        lit(calibrator.slope).cast("double").alias("slope"),
        lit(calibrator.intercept).cast("double").alias("intercept"),
        brier_score("score").alias("brier_before"),
        brier_score("calibrated").alias("brier_after"),
    )
