"""Jobs that publish the tables used by dashboards and analysts."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from tillwatch.functions.budgets import QUEUE_RATE
from tillwatch.operators.alerts import summary
from tillwatch.operators.joins import semi_join
from tillwatch.operators.review import top_fraction
from tillwatch.operators.velocity import velocity_snapshot
from tillwatch.sources.gold import read_gold
from tillwatch.sources.scratch import stage
from tillwatch.sources.tables import replace_table

log = logging.getLogger(__name__)

QUEUE_COLUMNS = (
    "position",
    "txn_id",
    "step",
    "type",
    "amount",
    "nameOrig",
    "nameDest",
    "score",
)


def publish(
    spark: SparkSession,
    gold_path: str,
    folder: str,
    threshold: float | None = None,
    database: str | None = None,
) -> DataFrame:
    """Create or replace the ``scores`` and ``summary`` tables in ``folder``, and return the summary.

    ``threshold`` is the alert cutoff and defaults to the 99th percentile of the scores. If ``database`` is given,
    both tables are also registered under it in the session catalog.
    """
    return publish_scores(read_gold(spark, gold_path), folder, threshold, database)


def publish_scores(
    scored: DataFrame,
    folder: str,
    threshold: float | None = None,
    database: str | None = None,
) -> DataFrame:
    """Like ``publish``, but takes a DataFrame of gold rows, which may have extra columns."""

    def overwrite_table(df: DataFrame, name: str) -> DataFrame:
        if database is None:
            return replace_table(df, f"{folder}/{name}")
        df.write.mode("overwrite").format("parquet").saveAsTable(
            f"{database}.{name}", path=f"{folder}/{name}"
        )
        return scored.sparkSession.table(f"{database}.{name}")

    published = overwrite_table(
        summary(overwrite_table(scored, "scores"), threshold), "summary"
    )
    log.info("published to %s", folder)
    return published


def publish_review_queue(
    gold: DataFrame,
    queue_path: str,
    rate: float = QUEUE_RATE,
    silver: DataFrame | None = None,
) -> DataFrame:
    """Overwrite the review queue with the top-scoring fraction of gold and return the written table.

    Analysts need each payment's type and accounts. If gold contains only features, pass ``silver`` to supply them.
    """
    queue = top_fraction(gold, rate)
    if silver is not None:
        queue = stage(queue)
        missing_cols = [name for name in QUEUE_COLUMNS if name not in queue.columns]
        queue = queue.join(
            semi_join(silver.select("txn_id", *missing_cols), queue.select("txn_id")),
            "txn_id",
            "left",
        )
    return replace_table(queue.select(*QUEUE_COLUMNS), queue_path)


def publish_account_snapshot(payments: DataFrame, store_path: str) -> DataFrame:
    """Write each account's velocity as of the latest hour to a feature store, overwriting that hour's snapshot."""
    as_of_step = payments.agg(coalesce(F.max("step"), lit(0))).first()[0]
    snapshot = velocity_snapshot(payments, as_of_step)
    stored = replace_table(
        snapshot.drop("as_of_step"), f"{store_path}/as_of_step={as_of_step}"
    )
    return stored.withColumn("as_of_step", lit(as_of_step)).select(snapshot.columns)
