"""Quarantine tables for messages that could not be applied and need manual review."""

from pyspark.sql import DataFrame

from tillwatch.operators.joins import anti_join
from tillwatch.sources import files


def add_to_quarantine(messages: DataFrame, path: str, key: str) -> None:
    """Deduplicate messages and append them to a quarantine table, skipping those whose ``key`` already exists."""
    spark = messages.sparkSession
    new_messages = messages.distinct()
    if files.exists(spark, path):
        # An empty append would still create a file that every later run has to open.
        if messages.isEmpty():
            return
        new_messages = anti_join(
            new_messages, spark.read.schema(messages.schema).parquet(path), key
        )
    new_messages.select(messages.columns).write.mode("append").parquet(path)
