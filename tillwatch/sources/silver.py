"""The silver layer: base Parquet data partitioned by load and day, plus merge commits partitioned by day."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillwatch.functions.periods import day, is_one_of
from tillwatch.schema import SILVER_DDL, require_columns
from tillwatch.sources import files
from tillwatch.sources.tables import limit_listing_parallelism, write_partitioned
from tillwatch.sources.versioned import DELETED, KeyedTable

# Loaded payments record their source. Merged ones record their delivery, so older deliveries cannot overwrite them.
LINEAGE_COLUMNS = ("file_name", "line_no", "load_no")
DELIVERY_COLUMNS = ("delivery_id", "received_at")

_STORED_DDL = (
    f"txn_id bigint, {SILVER_DDL}, delivery_id bigint, received_at timestamp, "
    "file_name string, line_no bigint, load_no int, day int"
)

Days = Collection[int | None]


def write_silver(
    silver: DataFrame, path: str, files_per_day: int | None = None
) -> DataFrame:
    """Overwrite the entire silver table, including merge commits, and return a DataFrame over the written files."""
    output_df = silver.withColumn("day", day())
    if "load_no" not in output_df.columns:
        output_df = output_df.withColumn("load_no", lit(0))
    if files_per_day is not None:
        output_df = output_df.repartition(files_per_day, "txn_id")
    write_partitioned(
        output_df, path, "load_no", "day", rebalance=files_per_day is None
    )
    with limit_listing_parallelism(silver.sparkSession):
        return (
            silver.sparkSession.read.schema(output_df.schema)
            .parquet(path)
            .select(silver.columns)
        )


def add_load(silver: DataFrame, path: str, load_no: int) -> None:
    """Write one load's payments, overwriting any output from a previous attempt at that load."""
    write_partitioned(
        silver.withColumn("day", day()), f"{path}/load_no={load_no}", "day"
    )


def merge_into_silver(
    changes: DataFrame, path: str, existing_keys: DataFrame | None = None
) -> None:
    """Upsert payments in a single commit. ``existing_keys`` holds the ``txn_id, day`` of the rows being replaced."""
    commit_df = changes.withColumns({"day": day(), DELETED: lit(False)})
    if existing_keys is not None:
        stale_keys = existing_keys.select("txn_id", "day").subtract(
            commit_df.select("txn_id", "day")
        )
        commit_df = commit_df.unionByName(
            stale_keys.withColumn(DELETED, lit(True)), allowMissingColumns=True
        )
    _table(changes.sparkSession, path).upsert(commit_df)


def read_silver_with_metadata(
    spark: SparkSession, path: str, days: Days | None = None
) -> DataFrame:
    """Read current payments with lineage, delivery and ``day`` columns, optionally pruning partitions to ``days``."""
    with limit_listing_parallelism(spark):
        return _table(spark, path).read(
            where=None if days is None else is_one_of("day", days)
        )


def read_silver(spark: SparkSession, path: str, days: Days | None = None) -> DataFrame:
    """Read current payments, one row per ``txn_id``, optionally filtered to ``days``."""
    return read_silver_with_metadata(spark, path, days).drop(
        *LINEAGE_COLUMNS, *DELIVERY_COLUMNS, "day"
    )


class _SilverTable(KeyedTable):
    def base(self) -> DataFrame:
        base_df = self.spark.read.schema(self.ddl).parquet(self.path)
        if all(
            name.startswith(("load_no=", "_", "."))
            for name in files.child_names(self.spark, self.path)
        ):
            return base_df
        # Unpartitioned silver from an external writer has no day directories, so derive the column.
        require_columns(self.spark.read.parquet(self.path), "txn_id", source=self.path)
        return base_df.withColumn("day", day())


def _table(spark: SparkSession, path: str) -> KeyedTable:
    return _SilverTable(
        spark, path, _STORED_DDL, keys=("txn_id", "day"), partition_by=("day",)
    )
