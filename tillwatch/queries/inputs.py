"""Input loaders and setup helpers shared by the queries."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.models.trees import CURRENT, TreeModel
from tillwatch.operators.features import feature_matrix, to_silver
from tillwatch.plans.ingest import build_silver
from tillwatch.plans.lakehouse import Lakehouse
from tillwatch.sources.csv_export import restore_csv_files
from tillwatch.sources.gold import read_gold
from tillwatch.sources.scratch import scratch_path
from tillwatch.sources.tables import read_table, table_path


def payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed payments ledger."""
    return read_table(spark, data_dir, "payments")


def silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ledger and add the derived silver columns."""
    return to_silver(payments(spark, data_dir))


def matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature matrix for the full ledger."""
    return feature_matrix(silver(spark, data_dir))


def gold_path(data_dir: str) -> str:
    """Return the path of the pre-scored payments table."""
    return table_path(data_dir, "scored_payments")


def scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the pre-scored payments."""
    return read_gold(spark, gold_path(data_dir))


def model_path(data_dir: str) -> str:
    """Return the path of the saved models."""
    return table_path(data_dir, "model_trees")


def model(spark: SparkSession, data_dir: str, name: str = CURRENT) -> TreeModel:
    """Load a saved model by name."""
    return TreeModel.load(spark, model_path(data_dir), name)


def csv_export(spark: SparkSession, data_dir: str) -> str:
    """Restore the CSV export from its archived lines into a new directory and return the path."""
    export_dir = scratch_path(spark, "export")
    restore_csv_files(read_table(spark, data_dir, "payment_lines"), export_dir)
    return export_dir


def new_lake(spark: SparkSession, **path_overrides: str) -> Lakehouse:
    """Create an empty lakehouse in the shared scratch directory, with optional path overrides."""
    return Lakehouse.under(scratch_path(spark, "lake"), **path_overrides)


def lake_with_silver(spark: SparkSession, data_dir: str) -> Lakehouse:
    """Create a lakehouse with the saved models and with the ledger as bronze, then build silver."""
    lake = new_lake(
        spark, bronze=table_path(data_dir, "payments"), model=model_path(data_dir)
    )
    build_silver(spark, lake.bronze, lake.silver)
    return lake
