"""A common interface and loader for payment scoring models."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from tillwatch.models.calibration import Calibration, load_calibration
from tillwatch.models.external import ExternalModel
from tillwatch.models.registry import ModelRegistry
from tillwatch.models.trees import CURRENT, TreeModel
from tillwatch.sources import files


class Model(Protocol):
    """The model interface required by scoring jobs."""

    @property
    def velocity(self) -> str:
        """The type of velocity features the model expects."""

    def score(self, features_df: DataFrame) -> DataFrame:
        """Add the fraud probability to a feature matrix as ``score``."""


@dataclass(frozen=True)
class CalibratedModel:
    """A model paired with the calibration fitted on its scores."""

    model: Model
    calibration: Calibration

    @property
    def velocity(self) -> str:
        """The type of velocity features the model expects."""
        return self.model.velocity

    def score(self, features_df: DataFrame) -> DataFrame:
        """Add the model's raw ``score`` and the ``calibrated`` probability."""
        return self.calibration.apply(self.model.score(features_df))


def load_model(
    spark: SparkSession,
    path: str,
    name: str = CURRENT,
    calibration_path: str | None = None,
) -> Model:
    """Load a model, optionally with a saved calibration. Raise if either is missing or they do not match.

    For a registry, load the active version. For a Parquet table of trees, load the model called ``name``. Any other
    file is treated as a pickled model.
    """
    registry = ModelRegistry(spark, path)
    if registry.exists():
        model = registry.load(registry.active())
    elif files.is_file(spark, path) and not path.endswith(".parquet"):
        model = ExternalModel.load(spark, path)
    else:
        model = TreeModel.load(spark, path, name)
    if calibration_path is None:
        return model
    return CalibratedModel(
        model, load_calibration(spark, calibration_path, model.digest)
    )
