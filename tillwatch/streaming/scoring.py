"""Streaming job that scores each new payment on arrival."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, current_timestamp, floor, pmod, struct
from pyspark.sql.streaming import StreamingQuery

from tillwatch.functions.payments import all_not_null, row_features
from tillwatch.functions.periods import is_one_of
from tillwatch.functions.velocity import LOOKBACK
from tillwatch.models.loading import Model
from tillwatch.operators.arrival_velocity import with_arrival_velocity
from tillwatch.operators.features import to_silver
from tillwatch.operators.velocity import ledger_hourly_totals
from tillwatch.schema import PAYMENT_COLUMNS, VELOCITY_FEATURES
from tillwatch.session import (
    ROCKSDB_STATE_STORE_PROVIDER,
    STATE_STORE_PROVIDER_KEY,
    preferring,
)
from tillwatch.sources import files
from tillwatch.sources.scratch import stage
from tillwatch.sources.versioned import AppendTable
from tillwatch.streaming.job import StreamJob, read_table_stream

_SCORES_DDL = ", ".join(
    [
        "txn_id bigint, step int",
        *(
            f"{name} {'bigint' if name.startswith('tx_count') else 'double'}"
            for name in VELOCITY_FEATURES
        ),
        "score double",
    ]
)
_HOURLY_TOTALS_DDL = (
    "account string, side string, step int, "
    "payments bigint, amount_sum double, amount_max double, month int, bucket int"
)


class ArrivalScores(StreamJob):
    """Scores the first delivery of each new payment using point-in-time features. Scores are never updated.

    Micro-batches must be in arrival order. Rows within a micro-batch may be in any order.

    The history is read once, on the first start. Its transaction IDs seed the state store, and its hourly totals per
    account seed a table that each batch appends to. That table is partitioned by month and account hash modulo
    ``buckets``, so a batch reads only the partitions for its accounts and lookback window.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        history_df: DataFrame,
        model: Model,
        buckets: int = 16,
    ) -> None:
        super().__init__(spark, folder)
        self.history = history_df
        self.model = model
        self.buckets = buckets
        self.scores = AppendTable(spark, f"{folder}/scores", _SCORES_DDL)
        self.hours = AppendTable(
            spark,
            f"{folder}/hours-{buckets}",
            _HOURLY_TOTALS_DDL,
            partition_by=("month", "bucket"),
        )

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        # Use RocksDB: the state has one row per historical payment, and the default store keeps them all on the heap.
        with preferring(
            self.spark, STATE_STORE_PROVIDER_KEY, ROCKSDB_STATE_STORE_PROVIDER
        ):
            return super().start(*streams, every=every)

    def prepare(self, feed_df: DataFrame) -> DataFrame:
        history_ids_path = f"{self.folder}/history"
        if not files.exists(self.spark, f"{history_ids_path}/_SUCCESS"):
            self.hours.append(self._placed_hours(self.history), 0)
            self.history.select("txn_id").write.mode("overwrite").parquet(
                history_ids_path
            )

        delivery = struct("received_at", "delivery_id", *PAYMENT_COLUMNS).alias(
            "delivery"
        )
        deliveries_df = feed_df.filter(all_not_null("txn_id")).select(
            "txn_id", delivery, current_timestamp().alias("batch_time")
        )
        history_ids_df = read_table_stream(
            self.spark, history_ids_path, "txn_id bigint"
        )
        combined_df = deliveries_df.unionByName(
            history_ids_df, allowMissingColumns=True
        )
        # A payment is new if it is not in the history and all its deliveries are in one batch, i.e. the current one.
        is_new = bool_and(all_not_null("delivery")) & (
            F.min("batch_time") == F.max("batch_time")
        )
        payments_df = combined_df.groupBy("txn_id").agg(
            F.min("delivery").alias("first"), is_new.alias("is_new")
        )
        return payments_df.filter("is_new").select("txn_id", "first.*")

    def apply(self, batch_df: DataFrame, version: int) -> None:
        new_payments_df = stage(batch_df)
        new_totals_df = self._placed_hours(new_payments_df)
        prior_totals_df = self.hours.read(before=version + 1).filter(
            _lookback_partition_filter(new_totals_df)
        )
        enriched_df = with_arrival_velocity(to_silver(new_payments_df), prior_totals_df)
        scored_df = self.model.score(enriched_df.withColumns(row_features()))
        self.scores.append(
            scored_df.select("txn_id", "step", *VELOCITY_FEATURES, "score"), version
        )
        self.hours.append(new_totals_df, version + 1)

    def read(self) -> DataFrame:
        return self.scores.read()

    def _placed_hours(self, payments_df: DataFrame) -> DataFrame:
        month = floor(col("step") / LOOKBACK).cast("int")
        bucket = pmod(F.hash("account"), self.buckets)
        return ledger_hourly_totals(payments_df).withColumns(
            {"month": month, "bucket": bucket}
        )


def _lookback_partition_filter(hourly_totals_df: DataFrame) -> Column:
    """Build a partition-pruning predicate that covers the lookback window of the given hourly totals."""
    partitions = hourly_totals_df.select("month", "bucket").distinct().collect()
    months = {month for month, _ in partitions} | {
        month - 1 for month, _ in partitions if month is not None
    }
    return is_one_of("month", months) & is_one_of(
        "bucket", {bucket for _, bucket in partitions}
    )
