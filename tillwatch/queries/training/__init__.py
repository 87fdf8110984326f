"""Queries for training, tuning and promoting the fraud model."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.models.registry import ModelRegistry
from tillwatch.models.trees import CURRENT
from tillwatch.queries import inputs
from tillwatch.schema import FEATURES, POINT_IN_TIME
from tillwatch.sources.scratch import scratch_path
from tillwatch.sources.tables import local_table
