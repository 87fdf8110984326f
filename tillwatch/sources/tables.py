"""Helpers for plain Parquet tables and small DataFrames built from Python values."""

from collections.abc import Iterable, Sequence
from contextlib import AbstractContextManager
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwatch.session import preferring

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_MIN_PARTITION_SIZE_KEY = "spark.sql.adaptive.coalescePartitions.minPartitionSize"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the Parquet table ``name`` in ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Create or overwrite a Parquet table and return a DataFrame over the written files."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_partitioned(
    df: DataFrame,
    path: str,
    *by: str,
    rebalance: bool = True,
    keep_others: bool = False,
) -> None:
    """Overwrite a Parquet table partitioned on the ``by`` columns. ``keep_others`` enables dynamic partition overwrite.

    Rebalancing writes each small partition as one file and splits large partitions across tasks.
    """
    options = {
        "partitionOverwriteMode": "dynamic" if keep_others else "static",
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    }
    writer = (df.hint("rebalance", *by) if rebalance else df).write.options(**options)
    # Per-file overhead dominates for small partitions, so prevent AQE from coalescing them all into one task.
    with preferring(df.sparkSession, _MIN_PARTITION_SIZE_KEY, "1k"):
        writer.parquet(path, mode="overwrite", partitionBy=list(by))


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap partition discovery parallelism. By default, Spark starts one listing task per directory."""
    return preferring(
        spark, _LISTING_PARALLELISM_KEY, spark.sparkContext.defaultParallelism
    )


def with_txn_ids(df: DataFrame) -> DataFrame:
    """Add a synthetic ``txn_id`` if an external writer omitted it. The IDs serve only as tie-breakers within a run.

    Apply this directly to a file scan, whose row order is deterministic across task retries.
    """
    return (
        df
        if "txn_id" in df.columns
        else df.select(monotonically_increasing_id().alias("txn_id"), "*")
    )


def local_table(
    spark: SparkSession, rows: Iterable[Sequence[Any]], ddl: str
) -> DataFrame:
    """Create a small DataFrame from Python rows, using Arrow so that evaluating it needs no Python workers."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.fieldNames(), row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
