"""Deploy a registered model: promote it, rescore historical payments and publish the results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillwatch.models.registry import ModelRegistry
from tillwatch.plans.lakehouse import Lakehouse
from tillwatch.plans.publish import publish_scores
from tillwatch.plans.score import score_to_gold
from tillwatch.plans.verdicts import effective_verdicts_table
from tillwatch.sources import files
from tillwatch.sources.gold import read_gold
from tillwatch.sources.tables import replace_table


def roll_out(spark: SparkSession, lake: Lakehouse, model_name: str) -> DataFrame:
    """Promote the latest version of a model, rescore all of silver with it, publish and return the new summary.

    The published scores also include ``model_name``, the retired model's ``previous_score`` and, for labels set by a
    verdict, the ``verdict_id``. The previous scores are saved before promotion, so repeating a rollout or retrying
    an interrupted one publishes the same rows.
    """
    registry = ModelRegistry(spark, lake.registry)
    latest = registry.newest(model_name)
    retired_path = f"{lake.registry}/retired_scores/{latest.version}"
    if not (latest.active and files.exists(spark, f"{retired_path}/_SUCCESS")):
        replace_table(
            read_gold(spark, lake.gold).select(
                "txn_id", col("score").alias("previous_score")
            ),
            retired_path,
        )
        registry.record([], activate=latest)
    score_to_gold(spark, lake)

    scores = (
        read_gold(spark, lake.gold)
        .join(spark.read.parquet(retired_path), "txn_id", "left")
        .join(
            effective_verdicts_table(spark, lake).read().select("txn_id", "verdict_id"),
            "txn_id",
            "left",
        )
        .withColumn("model_name", lit(latest.model_name))
    )
    return publish_scores(scores, lake.published)
