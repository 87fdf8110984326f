"""Queries that load, validate and read the bronze, silver and gold layers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwatch.functions.payments import silver_columns
from tillwatch.operators import quality
from tillwatch.plans import ingest
from tillwatch.queries import inputs
from tillwatch.schema import PAYMENT_COLUMNS
from tillwatch.sources.csv_export import archived_name, restore_csv_files
from tillwatch.sources.gold import read_latest_day, write_gold
from tillwatch.sources.scratch import scratch_path, stage
from tillwatch.sources.silver import LINEAGE_COLUMNS, read_silver_with_metadata
from tillwatch.sources.tables import local_table, read_table, table_path


def ingest_csv_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw CSV files permissively with the payment schema and write them to bronze.

    Every line except headers and blank lines produces a row, and unparseable fields become null. Returns the written
    bronze table.
    """
    bronze_df = ingest.load_bronze(
        spark, inputs.csv_export(spark, data_dir), inputs.new_lake(spark).bronze
    )
    return bronze_df.select(*PAYMENT_COLUMNS)


def append_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a CSV export to bronze and silver in three incremental loads, and return silver with lineage columns.

    The first load ingests every second file, the second load ingests the rest, and the third is a no-op.
    ``first_txn_id`` is a payment's ID after the first load, which later loads must not change.
    """
    lines_df = read_table(spark, data_dir, "payment_lines")
    export_dir = scratch_path(spark, "export")
    lake = inputs.new_lake(spark)
    file_names = sorted(
        row.file_name for row in lines_df.select("file_name").distinct().collect()
    )
    initial_files_df = local_table(spark, zip(file_names[::2]), "file_name string")

    restore_csv_files(lines_df.join(initial_files_df, "file_name", "semi"), export_dir)
    ingest.append_export(spark, export_dir, lake.bronze, lake.silver)
    initial_ids_df = stage(
        read_silver_with_metadata(spark, lake.silver).selectExpr(
            "file_name", "line_no", "txn_id AS first_txn_id"
        )
    )
    restore_csv_files(lines_df.join(initial_files_df, "file_name", "anti"), export_dir)
    for _ in range(2):
        ingest.append_export(spark, export_dir, lake.bronze, lake.silver)

    silver_df = read_silver_with_metadata(spark, lake.silver).join(
        initial_ids_df, ["file_name", "line_no"], "left"
    )
    result_df = silver_df.withColumn("file_name", archived_name(col("file_name")))
    return result_df.select(
        *LINEAGE_COLUMNS, "txn_id", "first_txn_id", *PAYMENT_COLUMNS, *silver_columns()
    )


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid CSV lines to bronze, and quarantine those that permissive parsing would silently corrupt.

    Returns one row per rejected line, with its file name, line number and rejection reason, so that the export can be
    fixed upstream.
    """
    lake = inputs.new_lake(spark)
    lines_df = read_table(spark, data_dir, "payment_lines")
    return ingest.load_checked_bronze(lines_df, lake.bronze, f"{lake.quarantine}/lines")


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ledger to silver, adding the renewal flag, the sender's balance change and the weekend flag.

    No payment is modified or dropped. Returns the written silver table.
    """
    return ingest.build_silver(
        spark, table_path(data_dir, "payments"), inputs.new_lake(spark).silver
    )


def payment_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily data quality violations that would produce null or misleading features.

    Returns one row per day and check. Checks cover nulls in each column, unknown types, and negative amounts,
    balances and steps.
    """
    return quality.daily_quality_metrics(inputs.payments(spark, data_dir))


def repeated_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate payments, which inflate the velocity features.

    Returns one row per duplicate, referencing the original: the identical payment with the lowest ``txn_id``.
    """
    duplicates_df = quality.find_duplicates(inputs.payments(spark, data_dir))
    return duplicates_df.select("txn_id", "first_txn_id", "copies", "step", "amount")


def gold_latest_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the scored payments partitioned by step, and read back only the latest day's partitions.

    This is the analysts' current batch. Payments with a null step are written but belong to no day.
    """
    path = inputs.new_lake(spark).gold
    write_gold(inputs.scored(spark, data_dir), path)
    return read_latest_day(spark, path)
