"""Base classes and helpers for streaming jobs that maintain tables, with support for backfilling from stored data."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tillwatch.session import preferring
from tillwatch.sources.csv_export import ALL_FILES_OPTIONS
from tillwatch.sources.scratch import temporary_stages
from tillwatch.sources.versioned import KeyedTable

MIN_STATE_STORES = 8


def read_table_stream(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read the Parquet files in a folder as a stream, regardless of file age."""
    return spark.readStream.schema(schema).options(**ALL_FILES_OPTIONS).parquet(folder)


def start_stream(
    writer: DataStreamWriter, checkpoint_path: str, every: str | None
) -> StreamingQuery:
    """Start a query with trigger interval ``every`` (e.g. ``"1 minute"``), or with ``availableNow`` if it is None."""
    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    return (
        writer.option("checkpointLocation", checkpoint_path).trigger(**trigger).start()
    )


class StreamJob(ABC):
    """Base class for a resumable streaming job that stores its tables and checkpoint under one folder."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Transform the input streams into a single stream whose micro-batches are passed to ``apply``."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, version: int) -> None:
        """Commit one micro-batch. Must depend only on commits before ``version`` so that retries are idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current result."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the job."""

        def process_batch(batch_df: DataFrame, version: int) -> None:
            with temporary_stages(self.spark):
                self.apply(batch_df, version)

        writer = (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(process_batch)
        )
        # Every batch commits one state store per shuffle partition, and Spark's default of 200 ignores cluster size.
        num_partitions = max(
            self.spark.sparkContext.defaultParallelism, MIN_STATE_STORES
        )
        with preferring(self.spark, "spark.sql.shuffle.partitions", num_partitions):
            return start_stream(writer, f"{self.folder}/checkpoint", every)

    def replay(self, *inputs: Sequence[DataFrame]) -> DataFrame:
        """Backfill the job from stored rows and return its result.

        All inputs must have the same number of chunks. Each iteration writes the next chunk of every input to its
        landing folder, then resumes the job from its checkpoint and stops once those files are processed.
        """
        for chunks in zip(*inputs, strict=True):
            streams = []
            for input_index, chunk_df in enumerate(chunks):
                landing_path = f"{self.folder}/landing/{input_index}"
                chunk_df.write.mode("append").parquet(landing_path)
                streams.append(
                    read_table_stream(self.spark, landing_path, chunk_df.schema)
                )
            self.start(*streams).awaitTermination()
        return self.read()


class AggregateJob(StreamJob):
    """A job whose stateful ``prepare`` emits changed rows, which are upserted by ``keys``."""

    def __init__(
        self, spark: SparkSession, folder: str, ddl: str, keys: tuple[str, ...]
    ) -> None:
        super().__init__(spark, folder)
        self.groups = KeyedTable(spark, f"{folder}/groups", ddl, keys)

    def apply(self, batch_df: DataFrame, version: int) -> None:
        self.groups.upsert(batch_df, version)

    def read(self) -> DataFrame:
        return self.groups.read()
