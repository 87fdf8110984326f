"""Streaming aggregations of account activity."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    inline,
    struct,
    timestamp_micros,
    window,
)

from tillwatch.functions.payments import all_not_null
from tillwatch.functions.periods import DAY, MICROS_PER_STEP, step_as_long
from tillwatch.functions.velocity import (
    LOOKBACK,
    MEASURE_NAMES,
    TOTAL_AGGREGATES,
    measures_as_of,
    named,
    single_payment_totals,
)
from tillwatch.operators.velocity import ACCOUNT_SIDE, account_entries
from tillwatch.streaming.job import AggregateJob
from tillwatch.streaming.state import pre_aggregate


class AccountFeatures(AggregateJob):
    """An online feature store with velocity features for each sender and receiver, as of its latest payment.

    State holds an account's hourly totals for each 30-day period along with those of the preceding period. The latest
    payment's period therefore covers the full lookback window, and a batch never touches more than 60 days of totals.
    A late payment may also emit features for an older period, but these never overwrite newer ones.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        ddl = (
            "side string, account string, last_step int, "
            "tx_count_1d bigint, tx_count_7d bigint, sum_amount_7d double, max_amount_30d double"
        )
        super().__init__(spark, folder, ddl, keys=ACCOUNT_SIDE)
        self.groups = replace(self.groups, precedence=("last_step",))

    def prepare(self, payments: DataFrame) -> DataFrame:
        entries = (
            account_entries(payments, "step", "amount")
            .filter(all_not_null("account", "step"))
            .withColumns(single_payment_totals())
        )
        entries = entries.withColumn("payments", col("payments").cast("long"))
        hourly_df = pre_aggregate(
            entries,
            [*ACCOUNT_SIDE, "step"],
            payments="sum",
            amount_sum="sum",
            amount_max="max",
        )
        period = floor(col("step") / LOOKBACK)
        return (
            hourly_df.withColumn("period", explode(array(period, period + 1)))
            .groupBy(*ACCOUNT_SIDE, "period")
            .agg(
                F.max("step").alias("last_step"),
                collect_list(struct("step", *TOTAL_AGGREGATES)).alias("hours"),
            )
            .filter(floor(col("last_step") / LOOKBACK) == col("period"))
        )

    def apply(self, batch: DataFrame, version: int) -> None:
        grouped = batch.select(*ACCOUNT_SIDE, "last_step", inline("hours")).groupBy(
            *ACCOUNT_SIDE, "last_step"
        )
        super().apply(
            grouped.agg(*named(measures_as_of(col("last_step")), MEASURE_NAMES)),
            version,
        )


class ReceiverInflow(AggregateJob):
    """Aggregate incoming payments per receiver over sliding windows of ``length`` steps, one every ``slide`` steps.

    By default, late payments always update their windows, so state is never evicted. Setting ``max_lateness`` adds a
    watermark that closes and evicts windows that ended that many steps before the latest payment.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        length: int = DAY,
        slide: int = 6,
        max_lateness: int | None = None,
    ) -> None:
        ddl = "nameDest string, window_start bigint, n bigint, amount_sum double, amount_max double"
        super().__init__(spark, folder, ddl, keys=("nameDest", "window_start"))
        self.length = length
        self.slide = slide
        self.max_lateness = max_lateness

    def prepare(self, payments: DataFrame) -> DataFrame:
        # Treat steps as offsets from the Unix epoch, because Spark aligns its windows to the epoch.
        event_time = timestamp_micros(step_as_long() * MICROS_PER_STEP)
        events = payments.filter(all_not_null("nameDest", "step")).withColumn(
            "time", event_time
        )
        if self.max_lateness is not None:
            events = events.withWatermark("time", f"{self.max_lateness} hours")
        windows = events.groupBy(
            "nameDest", window("time", f"{self.length} hours", f"{self.slide} hours")
        ).agg(
            count("*").alias("n"),
            F.sum("amount").alias("amount_sum"),
            F.max("amount").alias("amount_max"),
        )
        first_step = expr(f"unix_micros(window.start) div {MICROS_PER_STEP}")
        return windows.withColumn("window_start", first_step).drop("window")
