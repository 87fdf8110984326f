"""Document frequency of each line, stored as LSM-style sorted runs so that a corpus can be indexed incrementally.

A run is a Parquet table of line hashes and document counts, bucketed and sorted by the hash. Each new batch is
anti-joined with the runs (sort-merge) to drop lines already known to be frequent, then written as a level-0 run.
When a level is full, its runs are compacted into one run at the next level. All runs use the same bucketing, so
neither step shuffles a run, and a hash is rewritten once per level.
"""

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, zeroifnull

from tillwatch.session import preferring
from tillwatch.sources import files

# The two halves of a line's hash. A single 64-bit hash would have collisions in a corpus of a trillion lines.
HASH_COLUMNS = ["high", "low"]

_BUCKET_ORDERING_CONF = "spark.sql.legacy.bucketedTableScan.outputOrdering"


@dataclass(frozen=True)
class LineIndex:
    """A line frequency index stored under ``path``. Created by the first batch; supports one writer at a time.

    A line is frequent if it occurs in at least ``min_documents`` documents. Each level holds fewer than ``fanout``
    runs. A batch is committed by writing a new manifest, so an interrupted write leaves the previous state intact.
    Runs not listed in the latest manifest are no longer read.
    """

    spark: SparkSession
    path: str
    min_documents: int
    fanout: int = 2

    def add(self, lines: DataFrame, batch_id: str) -> None:
        """Index a batch of ``key, high, low`` rows, skipping a known ``batch_id``. Documents must not span batches."""
        manifest = self.manifest()
        if batch_id in manifest["batches"]:
            return
        num_buckets, levels = manifest["buckets"], manifest["levels"]
        counts = (
            lines.groupBy(*HASH_COLUMNS)
            .agg(count_distinct("key").alias("documents"))
            .repartition(num_buckets, *HASH_COLUMNS)
        )
        with preferring(self.spark, _BUCKET_ORDERING_CONF, "true"):
            for run_id in levels:
                frequent_lines = self._read(run_id, num_buckets).filter(
                    col("documents") >= self.min_documents
                )
                counts = counts.join(frequent_lines.hint("merge"), HASH_COLUMNS, "anti")
            levels[self._write(counts, num_buckets)] = level = 0
            while (
                len(
                    level_run_ids := [
                        run_id for run_id in levels if levels[run_id] == level
                    ]
                )
                >= self.fanout
            ):
                level += 1
                merged_id = self._write(
                    self._merge(level_run_ids, num_buckets), num_buckets
                )
                levels = {
                    run_id: levels[run_id]
                    for run_id in levels
                    if run_id not in level_run_ids
                } | {merged_id: level}
        batch_ids = [*manifest["batches"], batch_id]
        new_manifest = {**manifest, "levels": levels, "batches": batch_ids}
        files.write_note(
            self.spark,
            f"{self.path}/manifests/{len(batch_ids):010d}.json",
            new_manifest,
        )

    def frequent(self) -> DataFrame:
        """Return the hashes of the lines that occur in at least ``min_documents`` documents across all batches."""
        manifest = self.manifest()
        if not manifest["levels"]:
            return self.spark.range(0).select(
                *(col("id").alias(name) for name in HASH_COLUMNS)
            )
        totals = self._merge(
            sorted(manifest["levels"], key=manifest["levels"].get), manifest["buckets"]
        )
        return totals.filter(col("documents") >= self.min_documents).select(
            *HASH_COLUMNS
        )

    def manifest(self) -> dict[str, Any]:
        """Return the latest complete manifest: the number of ``buckets``, the run ``levels`` and the ``batches``."""
        for name in reversed(files.child_names(self.spark, f"{self.path}/manifests")):
            if manifest := files.read_json_metadata(
                self.spark, f"{self.path}/manifests/{name}"
            ):
                if manifest["min_documents"] != self.min_documents:
                    raise ValueError(
                        f"{self.path} stops counting at {manifest['min_documents']} documents"
                    )
                return manifest
        num_buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        num_buckets = min(
            num_buckets,
            int(self.spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
        )
        return {
            "min_documents": self.min_documents,
            "buckets": num_buckets,
            "levels": {},
            "batches": [],
        }

    def _merge(self, run_ids: Iterable[str], num_buckets: int) -> DataFrame:
        """Sum the runs' counts with sort-merge joins, because Spark 4.1 loses bucketing on a union of Parquet scans."""

        def add_counts(left: DataFrame, right: DataFrame) -> DataFrame:
            joined = left.join(
                right.withColumnRenamed("documents", "more").hint("merge"),
                HASH_COLUMNS,
                "full",
            )
            return joined.select(
                *HASH_COLUMNS,
                (zeroifnull("documents") + zeroifnull("more")).alias("documents"),
            )

        return reduce(
            add_counts, (self._read(run_id, num_buckets) for run_id in run_ids)
        )

    def _write(self, counts: DataFrame, num_buckets: int) -> str:
        run_id = uuid.uuid4().hex
        with self._catalog_entry() as table:
            writer = counts.write.bucketBy(num_buckets, *HASH_COLUMNS).sortBy(
                *HASH_COLUMNS
            )
            writer.saveAsTable(
                table, format="parquet", path=f"{self.path}/runs/{run_id}"
            )
        return run_id

    def _read(self, run_id: str, num_buckets: int) -> DataFrame:
        location = f"{self.path}/runs/{run_id}".replace("'", r"\'")
        with self._catalog_entry() as table:
            self.spark.sql(
                f"CREATE TABLE {table} (high bigint, low bigint, documents bigint) USING parquet "
                f"CLUSTERED BY (high, low) SORTED BY (high, low) INTO {num_buckets} BUCKETS LOCATION '{location}'"
            )
            return self.spark.table(table)

    @contextmanager
    def _catalog_entry(self) -> Iterator[str]:
        """Yield a name for an external table that is dropped on exit. Spark tracks bucketing only in its catalog."""
        table = f"line_run_{uuid.uuid4().hex}"
        try:
            yield table
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")
