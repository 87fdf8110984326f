"""Scoring with externally trained models serialized with pickle or joblib."""

import hashlib
import io
import pickle
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
import pandas as pd
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import pandas_udf, struct

from tillwatch.schema import FEATURES, HOURLY
from tillwatch.sources import files

MAX_MODEL_BYTES = 256 * 2**20


@dataclass(frozen=True)
class ExternalModel:
    """A serialized model that maps a pandas DataFrame of ``features`` (all 29 by default) to fraud probabilities.

    The model must have a scikit-learn-style ``predict_proba`` or be callable. Nulls are passed as NaN, and the label
    is never passed. Unpickling can execute arbitrary code, so only load trusted files.
    """

    saved: Broadcast
    digest: str
    features: tuple[str, ...]
    velocity: str

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        path: str,
        features: Sequence[str] = FEATURES,
        velocity: str = HOURLY,
    ) -> "ExternalModel":
        """Broadcast the model file if it is within the size limit. Only the executors need the model's library."""
        payload = files.read_bytes(spark, path, MAX_MODEL_BYTES)
        return cls(
            spark.sparkContext.broadcast(payload),
            hashlib.sha256(payload).hexdigest(),
            tuple(features),
            velocity,
        )

    def score(self, features_df: DataFrame) -> DataFrame:
        """Add ``score`` to a feature matrix. Other columns do not round-trip through Python, so they are unchanged."""
        model_broadcast = self.saved

        @pandas_udf("double")
        def apply_model(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
            model = _deserialize_model(model_broadcast.value)
            predict = getattr(model, "predict_proba", model)
            for features in batches:
                probabilities = np.asarray(predict(features), dtype=float)
                yield pd.Series(
                    probabilities if probabilities.ndim == 1 else probabilities[:, -1]
                )

        return features_df.withColumn("score", apply_model(struct(*self.features)))


def save_model_object(spark: SparkSession, model: Any, path: str) -> None:
    """Serialize a model to a file that ``ExternalModel.load`` can read."""
    files.write_bytes(spark, path, cloudpickle.dumps(model))


def _deserialize_model(payload: bytes) -> Any:
    try:
        import joblib
    except ImportError:
        return pickle.loads(payload)
    return joblib.load(io.BytesIO(payload))


@dataclass(frozen=True)
class AmountBaseline:
    """A heuristic baseline that needs no training. Risk increases with amount, faster for transfers and cash-outs."""

    even_odds_amount: float = 100.0
    outflow_factor: float = 4.0

    def __call__(self, features: pd.DataFrame) -> pd.Series:
        is_outflow = features[["type_TRANSFER", "type_CASH_OUT"]].eq(1).any(axis=1)
        exposure = features["amount"].fillna(0).clip(lower=0) * np.where(
            is_outflow, self.outflow_factor, 1.0
        )
        return (exposure / (exposure + self.even_odds_amount)).where(
            np.isfinite(exposure), 1.0
        )
