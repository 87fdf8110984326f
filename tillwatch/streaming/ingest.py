"""Streaming payment ingestion: CSV files into bronze and silver, and the feed into a latest-version table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, struct, when
from pyspark.sql.streaming import StreamingQuery

from tillwatch.functions.payments import all_not_null
from tillwatch.plans.ingest import append_lines
from tillwatch.schema import FEED_DDL, PAYMENT_COLUMNS
from tillwatch.sources import files
from tillwatch.sources.csv_export import number_lines, read_csv_text_stream
from tillwatch.sources.scratch import stage, temporary_stages
from tillwatch.sources.silver import read_silver
from tillwatch.sources.versioned import AppendTable, KeyedTable
from tillwatch.streaming.job import StreamJob, start_stream


def csv_to_layers(
    spark: SparkSession,
    landing_path: str,
    bronze_path: str,
    silver_path: str,
    checkpoint_path: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append each new CSV file in ``landing_path`` to bronze and silver exactly once, using the batch load logic."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with temporary_stages(spark):
            append_lines(number_lines(batch_df), bronze_path, silver_path)

    files.make_folder(spark, silver_path)
    return start_stream(
        read_csv_text_stream(spark, landing_path).writeStream.foreachBatch(
            process_batch
        ),
        checkpoint_path,
        every,
    )


def catch_up_layers(
    spark: SparkSession,
    landing_path: str,
    bronze_path: str,
    silver_path: str,
    checkpoint_path: str,
) -> DataFrame:
    """Ingest all CSV files added since the last run into bronze and silver, and return the silver table."""
    csv_to_layers(
        spark, landing_path, bronze_path, silver_path, checkpoint_path
    ).awaitTermination()
    return read_silver(spark, silver_path)


class CurrentPayments(StreamJob):
    """Maintains the latest version of each payment from a feed with duplicate, corrected and out-of-order messages."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.quarantine = AppendTable(spark, f"{folder}/quarantine", FEED_DDL)
        self.payments = KeyedTable(
            spark,
            f"{folder}/payments",
            f"{FEED_DDL}, versions bigint",
            keys=("txn_id",),
        )

    def prepare(self, feed_df: DataFrame) -> DataFrame:
        # Give each delivery with a null txn_id its own group so that it is emitted exactly once.
        quarantine_key = when(isnull("txn_id"), col("delivery_id")).alias("stray")
        latest = F.max(struct("received_at", "delivery_id", *PAYMENT_COLUMNS)).alias(
            "latest"
        )
        per_payment = feed_df.dropDuplicates(["delivery_id"]).groupBy(
            "txn_id", quarantine_key
        )
        return per_payment.agg(latest, count("*").alias("versions")).select(
            "txn_id", "latest.*", "versions"
        )

    def apply(self, batch_df: DataFrame, version: int) -> None:
        updates_df = stage(batch_df)
        self.quarantine.append(
            updates_df.filter(isnull("txn_id")).drop("versions"), version
        )
        self.payments.upsert(updates_df.filter(all_not_null("txn_id")), version)

    def read(self) -> DataFrame:
        return self.payments.read().select(
            "txn_id", "delivery_id", "versions", *PAYMENT_COLUMNS
        )
