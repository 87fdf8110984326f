"""Probability calibration. Class weighting causes a model's raw scores to overestimate fraud risk."""

import math
from dataclasses import astuple, dataclass

import numpy as np
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, get, greatest, lit, log, log1p, when

from tillwatch.operators.metrics import score_levels
from tillwatch.operators.skew import with_bucket
from tillwatch.sources import files
from tillwatch.sources.scratch import checkpoint
from tillwatch.sources.tables import local_table, replace_table

# An isotonic fit on n labels has roughly n**(1/3) steps, so this limit is far above any realistic calibration.
MAX_ISOTONIC_STEPS = 1_000_000

SCORE_CLIP = 0.000001
MAX_NEWTON_STEPS = 200


@dataclass(frozen=True)
class IsotonicMap:
    """Isotonic calibration: an increasing step function stored as (lower score bound, probability) pairs."""

    steps: tuple[tuple[float, float], ...]

    @classmethod
    def fit(cls, scored: DataFrame) -> "IsotonicMap":
        """Fit a least-squares isotonic regression. Spark pools each range of distinct scores in a separate task."""
        score_counts = checkpoint(
            score_levels(scored).withColumn("rate", col("frauds") / col("n"))
        )
        if score_counts.isEmpty():
            return cls(())
        model = IsotonicRegression(
            featuresCol="score", labelCol="rate", weightCol="n"
        ).fit(score_counts)
        boundaries = model.boundaries.toArray()
        probabilities = model.predictions.toArray()
        is_step_start = np.diff(probabilities, prepend=-np.inf) > 0
        if is_step_start.sum() > MAX_ISOTONIC_STEPS:
            raise ValueError(f"the fit has more than {MAX_ISOTONIC_STEPS} steps")
        return cls(
            tuple(
                zip(
                    boundaries[is_step_start].tolist(),
                    probabilities[is_step_start].tolist(),
                    strict=True,
                )
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "IsotonicMap":
        """Load a saved calibration."""
        steps_df = spark.read.parquet(path)
        if steps_df.count() > MAX_ISOTONIC_STEPS:
            raise ValueError(f"{path} holds more than {MAX_ISOTONIC_STEPS} steps")
        return cls(tuple(sorted(map(tuple, steps_df.collect()))))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the calibration, overwriting any existing table at ``path``."""
        replace_table(
            local_table(
                spark, self.steps, "from_score double, calibrated double"
            ).coalesce(1),
            path,
        )

    def apply(self, scored: DataFrame) -> DataFrame:
        """Add the ``calibrated`` column. Scores below the first step get that step's probability."""
        probabilities = lit([probability for _, probability in self.steps]).cast(
            "array<double>"
        )
        bucketed = with_bucket(
            scored, "_step", col("score"), [score for score, _ in self.steps[1:]]
        )
        return bucketed.withColumn("calibrated", get(probabilities, "_step")).drop(
            "_step"
        )


def _log_odds() -> Column:
    score = col("score")
    clipped = (
        when(score < SCORE_CLIP, SCORE_CLIP)
        .when(score > 1 - SCORE_CLIP, 1 - SCORE_CLIP)
        .otherwise(score)
    )
    return log(clipped / (1 - clipped))


def _sigmoid(margin: Column) -> Column:
    return 1 / (1 + exp(-margin))


@dataclass(frozen=True)
class SigmoidMap:
    """Platt scaling on the score's log-odds. The parameters are None if there is no unique maximum-likelihood fit."""

    slope: float | None = None
    intercept: float | None = None

    @classmethod
    def fit(cls, scored: DataFrame) -> "SigmoidMap":
        """Fit by maximum likelihood with Newton's method. Each iteration is one aggregation over distinct scores."""
        score_counts = checkpoint(
            score_levels(scored).select(_log_odds().alias("x"), "n", "frauds")
        )
        fraud_x = when(col("frauds") > 0, col("x"))
        non_fraud_x = when(col("frauds") < col("n"), col("x"))
        classes_overlap = (F.min(fraud_x) < F.max(non_fraud_x)) & (
            F.min(non_fraud_x) < F.max(fraud_x)
        )
        has_maximum, n, frauds = score_counts.agg(
            classes_overlap, F.sum("n"), F.sum("frauds")
        ).first()
        if not has_maximum:
            return cls()

        params = np.array([0.0, math.log(frauds / (n - frauds))])
        step = np.zeros(2)
        best_loglik = -math.inf
        for _ in range(MAX_NEWTON_STEPS):
            loglik, gradient, neg_hessian = _log_likelihood_with_derivatives(
                score_counts, *(params + step).tolist()
            )
            if loglik < best_loglik - 1e-9 * abs(best_loglik):
                step /= 2
                continue
            params = params + step
            step = np.linalg.solve(neg_hessian, gradient)
            best_loglik = loglik
            if np.allclose(params + step, params, rtol=1e-7, atol=1e-7):
                return cls(*(params + step).tolist())
        raise ArithmeticError(
            f"the calibration did not converge in {MAX_NEWTON_STEPS} steps"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SigmoidMap":
        """Load saved parameters."""
        return cls(*spark.read.parquet(path).first())

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the parameters, overwriting any existing table at ``path``."""
        replace_table(
            local_table(spark, [astuple(self)], "slope double, intercept double"), path
        )

    def apply(self, scored: DataFrame) -> DataFrame:
        """Add the ``calibrated`` column, which is null if the parameters are None."""
        return scored.withColumn(
            "calibrated", _sigmoid(_log_odds() * self.slope + self.intercept)
        )


Calibration = IsotonicMap | SigmoidMap


def bind_calibration(spark: SparkSession, path: str, model_digest: str) -> None:
    """Record the digest of the model whose scores a saved calibration was fitted on."""
    files.write_note(spark, f"{path}/_model", {"digest": model_digest})


def load_calibration(
    spark: SparkSession, path: str, model_digest: str | None = None
) -> Calibration:
    """Load an isotonic or sigmoid calibration. If ``model_digest`` is given, it must match the recorded digest."""
    calibration_cls = (
        SigmoidMap if "slope" in spark.read.parquet(path).columns else IsotonicMap
    )
    if model_digest is not None and files.read_json_metadata(
        spark, f"{path}/_model"
    ) != {"digest": model_digest}:
        raise ValueError(
            f"the calibration at {path} was not fitted on this model's scores"
        )
    return calibration_cls.load(spark, path)


def _log_likelihood_with_derivatives(
    score_counts: DataFrame, slope: float, intercept: float
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the log-likelihood, gradient and negative Hessian at the given slope and intercept."""
    x = col("x")
    n = col("n")
    frauds = col("frauds")
    margin = slope * x + intercept
    softplus = greatest(margin, lit(0.0)) + log1p(exp(-F.abs(margin)))
    residual = frauds - n * _sigmoid(margin)
    weight = n * _sigmoid(margin) * _sigmoid(-margin)
    terms = [
        frauds * margin - n * softplus,
        residual * x,
        residual,
        weight * x * x,
        weight * x,
        weight,
    ]
    loglik, grad_slope, grad_intercept, sum_wxx, sum_wx, sum_w = score_counts.agg(
        *map(F.sum, terms)
    ).first()
    return (
        loglik,
        np.array([grad_slope, grad_intercept]),
        np.array([[sum_wxx, sum_wx], [sum_wx, sum_w]]),
    )
