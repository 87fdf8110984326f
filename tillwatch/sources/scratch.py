"""Intermediate results, written to shared cluster storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession

from tillwatch.sources import files
from tillwatch.sources.tables import replace_table

SHARED_FOLDER_KEY = "spark.checkpoint.dir"

_staged_in_block: ContextVar[list[str]] = ContextVar("staged_in_block")


def shared_folder(spark: SparkSession) -> str:
    """This application's own folder under ``spark.checkpoint.dir``.

    Only a local session may do without the setting: a temporary folder is not shared between machines.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_FOLDER_KEY, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if current_dir is None or not files.is_inside(
            spark, current_dir, configured_dir
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_KEY} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillwatch-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """Generate a unique path in the shared directory."""
    return f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a unique scratch path that is deleted on success and retained for recovery on failure."""
    path = scratch_path(spark, label)
    yield path
    _remove_app_folder(spark, path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to truncate its lineage, preserving partitioning and row order."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


@contextmanager
def rolling_checkpoints(spark: SparkSession) -> Iterator[Callable[..., None]]:
    """Yield a function that caches each iteration's state RDD. Materialize each RDD before passing the next.

    A ``durable`` state is also checkpointed. Only the last two cached RDDs and the last two checkpoints are retained,
    and all are cleaned up on exit.
    """
    shared_folder(spark)
    cached: list[RDD] = []
    checkpointed: list[RDD] = []

    def delete_checkpoint(state: RDD) -> None:
        if checkpoint_path := state.getCheckpointFile():
            _remove_app_folder(spark, checkpoint_path)

    def persist_state(state: RDD, durable: bool = True) -> None:
        if len(cached) == 2:
            cached.pop(0).unpersist()
        cached.append(state.persist(StorageLevel.MEMORY_AND_DISK))
        if durable:
            if len(checkpointed) == 2:
                delete_checkpoint(checkpointed.pop(0))
            state.checkpoint()
            checkpointed.append(state)

    try:
        yield persist_state
    finally:
        for state in cached:
            state.unpersist()
        for state in checkpointed:
            delete_checkpoint(state)


def stage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet, for results that are scanned repeatedly or benefit from column pruning."""
    path = scratch_path(df.sparkSession, "stage")
    _staged_in_block.get([]).append(path)
    return replace_table(df, path)


@contextmanager
def temporary_stages(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the directories that ``stage`` created in this context. Write final results elsewhere."""
    staged_paths: list[str] = []
    token = _staged_in_block.set(staged_paths)
    try:
        yield
    finally:
        _staged_in_block.reset(token)
        for path in staged_paths:
            _remove_app_folder(spark, path)


def _remove_app_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = files.get_fs_and_path(spark, path)
    fs.delete(hadoop_path, True)
