"""The daily pipeline from raw export to published summary, with support for resuming an interrupted run."""

import logging
from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_distinct, lit

from tillwatch.functions.payments import sum_amounts, sum_labels
from tillwatch.models.growing import TreeSettings
from tillwatch.plans.ingest import build_silver, load_bronze
from tillwatch.plans.lakehouse import Lakehouse
from tillwatch.plans.publish import publish
from tillwatch.plans.score import score_to_gold
from tillwatch.plans.train import train_from_silver
from tillwatch.sources import files
from tillwatch.sources.gold import read_gold
from tillwatch.sources.silver import read_silver
from tillwatch.sources.tables import replace_table

log = logging.getLogger(__name__)

Tasks = Mapping[str, Callable[[], object]]


def daily_tasks(
    spark: SparkSession,
    csv_path: str,
    lake: Lakehouse,
    training: TreeSettings | None = TreeSettings(),
    threshold: float | None = None,
) -> Tasks:
    """Return the pipeline's tasks in order. They share only stored data, so a scheduler can run each separately.

    The first task loads bronze and silver and trains a model. With ``training=None`` it only loads, and scoring
    uses the currently deployed model.
    """

    def load_and_train() -> None:
        load_bronze(spark, csv_path, lake.bronze)
        build_silver(spark, lake.bronze, lake.silver)
        if training is not None:
            replace_table(
                train_from_silver(spark, lake, training),
                f"{lake.published}/training_metrics",
            )

    return {
        "load" if training is None else "train": load_and_train,
        "score": partial(score_to_gold, spark, lake),
        "publish": partial(publish, spark, lake.gold, lake.published, threshold),
    }


def run_tasks(
    spark: SparkSession, tasks: Tasks, lake: Lakehouse, resume: bool = False
) -> None:
    """Run tasks in order, stopping at the first failure.

    ``resume`` skips the tasks that an interrupted run finished. After a complete run, nothing is skipped.
    """
    finished = (
        (files.read_json_metadata(spark, lake.progress) or {}).get("finished", [])
        if resume
        else []
    )
    files.write_note(spark, lake.progress, {"finished": finished})
    for name, task in tasks.items():
        if name in finished:
            log.info("task %s is already done", name)
            continue
        log.info("running task %s", name)
        task()
        finished.append(name)
        files.write_note(
            spark,
            lake.progress,
            {"finished": [] if set(tasks) <= set(finished) else finished},
        )


def reconcile(spark: SparkSession, lake: Lakehouse) -> DataFrame:
    """Return control totals for each layer. After a complete run they all match, except for the mean score."""
    layers = {
        "bronze": spark.read.parquet(lake.bronze),
        "silver": read_silver(spark, lake.silver),
        "gold": read_gold(spark, lake.gold),
        "scores": spark.read.parquet(f"{lake.published}/scores"),
    }

    def compute_totals(name: str, df: DataFrame) -> DataFrame:
        score = col("score") if "score" in df.columns else lit(None).cast("double")
        return df.agg(
            lit(name).alias("layer"),
            count("*").alias("n"),
            sum_labels().alias("fraud_count"),
            sum_amounts().alias("amount_sum"),
            count_distinct("step").alias("step_count"),
            avg(score).alias("avg_score"),
        )

    return reduce(
        DataFrame.unionByName, (compute_totals(name, df) for name, df in layers.items())
    )
