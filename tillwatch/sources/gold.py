"""The gold layer: scored payments as Parquet, partitioned by step.

A journal next to the table directory records whether the last write completed. Readers reject a partially written
table, and an interrupted partition update can be replayed from a staged copy of its new rows.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tillwatch.functions.periods import DAY, Steps, in_steps, steps_of_day
from tillwatch.operators.joins import selective_anti_join
from tillwatch.schema import require_columns
from tillwatch.sources import files
from tillwatch.sources.scratch import scratch_folder
from tillwatch.sources.tables import (
    limit_listing_parallelism,
    replace_table,
    write_partitioned,
)

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class IncompleteGoldError(RuntimeError):
    """Raised when the last write to the gold table did not complete."""


def _journal_path(path: str) -> str:
    return f"{path.rstrip('/')}.journal"


def _folder_name(step: int | None) -> str:
    return f"step={_NULL_PARTITION if step is None else step}"


def read_gold(spark: SparkSession, path: str, steps: Steps | None = None) -> DataFrame:
    """Read gold from a Parquet file or partitioned directory. It must be fully written and have scores and labels.

    If ``steps`` is set, all other partitions are pruned without listing their files.
    """
    journal = files.read_json_metadata(spark, _journal_path(path))
    if journal is not None and not journal.get("complete"):
        raise IncompleteGoldError(
            f"the last write to {path} did not finish; run it again"
        )
    journal_schema = StructType.fromJson(journal["schema"]) if journal else StructType()
    return require_columns(
        _read_partitions(spark, path, journal_schema, steps),
        "score",
        "isFraud",
        source=path,
    )


def _read_partitions(
    spark: SparkSession, path: str, written: StructType, steps: Steps | None
) -> DataFrame:
    """Read using the files' schema. The ``written`` schema sets column order and is the fallback if no files exist."""
    names = [
        name
        for name in files.child_names(spark, path)
        if not name.startswith(("_", "."))
    ]
    if written and not names:
        return spark.read.schema(written).parquet(path)
    reader, input_paths = spark.read, [path]
    if steps is not None and (
        partitions := [name for name in names if name.startswith("step=")]
    ):
        selected_partitions = (
            set(map(_folder_name, steps)).intersection(partitions) or partitions[:1]
        )
        reader = reader.option("basePath", path)
        input_paths = [f"{path}/{name}" for name in selected_partitions]
    with limit_listing_parallelism(spark):
        gold = reader.parquet(*input_paths)
    if "step" in gold.columns:
        gold = gold.withColumn("step", col("step").cast("int"))
    gold = gold.select(
        list(
            dict.fromkeys(
                [name for name in written.names if name in gold.columns] + gold.columns
            )
        )
    )
    return gold if steps is None else gold.filter(in_steps(steps))


def read_latest_day(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest non-empty day of payments from a partitioned gold table, using partition names to find it."""
    step_matches = (
        re.fullmatch(r"step=(-?\d+)", name) for name in files.child_names(spark, path)
    )
    for day_number in sorted(
        {int(match[1]) // DAY for match in step_matches if match}, reverse=True
    ):
        payments = read_gold(spark, path, steps_of_day(day_number))
        # Corrections may have moved all payments out of a day.
        if not payments.isEmpty():
            return payments
    return read_gold(spark, path, steps=[])


def distinct_steps(df: DataFrame) -> set[int | None]:
    """Collect the distinct ``step`` partition values in ``df``. There is at most one per hour of history."""
    return {row.step for row in df.select("step").distinct().collect()}


@contextmanager
def writing_gold(
    spark: SparkSession, path: str, schema: StructType, **redo: Any
) -> Iterator[None]:
    """Mark gold as incomplete in the journal until the context exits successfully."""
    journal = {"schema": schema.jsonValue()}
    files.write_note(
        spark, _journal_path(path), {**journal, "redo": redo, "complete": False}
    )
    yield
    files.write_note(spark, _journal_path(path), {**journal, "complete": True})


def write_partitions(scored: DataFrame, path: str, keep_others: bool = False) -> None:
    """Write scored payments partitioned by step."""
    write_partitioned(scored, path, "step", keep_others=keep_others)


def write_gold(scored: DataFrame, path: str) -> None:
    """Overwrite the entire gold table, removing all existing partitions."""
    with writing_gold(scored.sparkSession, path, scored.schema):
        write_partitions(scored, path)


def replace_steps(scored: DataFrame, path: str, steps: Steps) -> None:
    """Overwrite the given partitions with ``scored``, leaving all others unchanged."""
    spark = scored.sparkSession
    recover_pending_update(spark, path)
    with scratch_folder(spark, "gold-rows") as copy_path:
        replace_table(scored, copy_path)
        _update(
            spark,
            path,
            scored.schema,
            copy_path,
            _stored_steps(spark, path, steps),
            merge=False,
        )


def upsert_payments(scored: DataFrame, path: str, former_steps: Steps = ()) -> None:
    """Upsert payments by ``txn_id``, rewriting only the affected partitions, once each.

    ``former_steps`` lists the previous partitions of payments whose step has changed.
    """
    spark = scored.sparkSession
    recover_pending_update(spark, path)
    with scratch_folder(spark, "gold-rows") as copy_path:
        if steps := distinct_steps(replace_table(scored, copy_path)):
            existing_steps = _stored_steps(spark, path, {*steps, *former_steps})
            _update(spark, path, scored.schema, copy_path, existing_steps, merge=True)


def recover_pending_update(spark: SparkSession, path: str) -> None:
    """Replay an interrupted update from the journal, if there is one."""
    journal = files.read_json_metadata(spark, _journal_path(path))
    if journal is None or journal.get("complete"):
        return
    redo = journal.get("redo")
    # A crash while Spark swaps a partition loses the existing rows that a merge must preserve.
    if not redo or (
        redo["merge"] and _stored_steps(spark, path, redo["steps"]) != redo["steps"]
    ):
        raise IncompleteGoldError(
            f"the last write to {path} cannot be finished; score all payments again"
        )
    _update(spark, path, StructType.fromJson(journal["schema"]), **redo)


def _stored_steps(spark: SparkSession, path: str, steps: Steps) -> list[int | None]:
    existing_names = set(files.child_names(spark, path))
    return [step for step in steps if _folder_name(step) in existing_names]


def _update(
    spark: SparkSession,
    path: str,
    schema: StructType,
    copy_path: str,
    steps: Steps,
    merge: bool,
) -> None:
    """Idempotently overwrite the ``steps`` partitions with the staged rows, or upsert them if ``merge`` is set."""
    df = spark.read.schema(schema).parquet(copy_path)
    if merge and steps:
        unchanged = selective_anti_join(
            _read_partitions(spark, path, schema, steps), df, "txn_id"
        )
        df = unchanged.unionByName(df, allowMissingColumns=True)
    empty_steps = (
        set(steps) - distinct_steps(spark.read.schema(schema).parquet(copy_path))
        if steps
        else set()
    )
    if empty_steps and merge:
        empty_steps -= distinct_steps(df.filter(in_steps(empty_steps)))
    with writing_gold(
        spark, path, schema, copy_path=copy_path, steps=steps, merge=merge
    ):
        write_partitions(df, path, keep_others=True)
        # Dynamic partition overwrite skips partitions that receive no rows, so clear them explicitly.
        for step in empty_steps:
            empty_df = (
                spark.read.schema(df.drop("step").schema).parquet(copy_path).limit(0)
            )
            empty_df.write.mode("overwrite").parquet(f"{path}/{_folder_name(step)}")
