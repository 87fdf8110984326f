"""Versioned Parquet tables with numbered commits, for merges and streaming sinks.

Each commit is a directory under ``_commits`` and becomes visible only once Spark writes its ``_SUCCESS`` marker.
Existing rows are never modified in place, so a crash at any point leaves the previous version readable. Replaying
the latest commit, as a restarted stream does, is idempotent.

Every ``fanout``-th commit compacts those since the last compaction, and likewise at ``fanout**2`` and higher levels.
Read and write amplification therefore grow only logarithmically with the number of commits.
"""

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number

from tillwatch.operators.joins import semi_join, null_safe_join
from tillwatch.sources import files
from tillwatch.sources.tables import local_table, write_partitioned

DELETED = "_deleted"
_VERSION = "_version"


@dataclass(frozen=True)
class _VersionedTable:
    spark: SparkSession
    path: str
    ddl: str
    partition_by: tuple[str, ...] = field(default=(), kw_only=True)
    fanout: int = field(default=8, kw_only=True)

    def next_version(self) -> int:
        """Return the version number of the next commit."""
        latest_version = max(
            map(int, files.child_names(self.spark, f"{self.path}/_commits")), default=0
        )
        # Commits are written sequentially, so only the latest can be incomplete.
        return latest_version + files.exists(
            self.spark, f"{self._folder(latest_version)}/_SUCCESS"
        )

    def _folder(self, version: int) -> str:
        return f"{self.path}/_commits/{version:010d}"

    def _first_in(self, version: int) -> int:
        """Return the earliest version included in this commit's directory."""
        span = 1
        while (version + 1) % (span * self.fanout) == 0:
            span *= self.fanout
        return version + 1 - span

    def _scan(
        self, start_version: int, before: int | None, ddl: str
    ) -> list[DataFrame]:
        """Read the commit directories covering ``start_version`` up to, but not including, ``before``."""
        version = (self.next_version() if before is None else before) - 1
        scans = []
        while version >= start_version:
            scans.append(self.spark.read.schema(ddl).parquet(self._folder(version)))
            version = self._first_in(version) - 1
        return scans

    def _require_turn(self, version: int) -> None:
        expected = self.next_version()
        if version not in (expected - 1, expected):
            raise ValueError(
                f"{self.path} expects commit {expected}, not {version}; is this its stream's checkpoint?"
            )

    def _write(self, df: DataFrame, version: int) -> None:
        write_partitioned(
            df,
            self._folder(version),
            *self.partition_by,
            rebalance=bool(self.partition_by),
        )

    def _empty(self) -> DataFrame:
        return local_table(self.spark, [], self.ddl)


def _union_by_name(*dfs: DataFrame) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


@dataclass(frozen=True)
class AppendTable(_VersionedTable):
    """An append-only versioned table."""

    def append(self, df: DataFrame, version: int) -> None:
        """Append ``df`` as the given commit version."""
        self._require_turn(version)
        self._write(
            _union_by_name(df, *self._scan(self._first_in(version), version, self.ddl)),
            version,
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read all rows, optionally limited to commits earlier than version ``before``."""
        return _union_by_name(self._empty(), *self._scan(0, before, self.ddl))


@dataclass(frozen=True)
class KeyedTable(_VersionedTable):
    """A merge-on-read table with one current row per value of ``keys``. Commits store only changed rows.

    The current row has the highest ``precedence`` column values, with ties resolved by the latest commit.
    """

    keys: tuple[str, ...]
    precedence: tuple[str, ...] = ()

    def base(self) -> DataFrame:
        """Return the base snapshot that precedes the first commit."""
        return self._empty()

    def upsert(self, changes: DataFrame, version: int | None = None) -> None:
        """Upsert one row per key. A row with the optional ``_deleted`` column set to true deletes its key."""
        version = self.next_version() if version is None else version
        self._require_turn(version)
        changes = changes.withColumn(_VERSION, lit(version).cast("long"))
        if commits_to_compact := self._changes(self._first_in(version), version):
            changes = self._newest(_union_by_name(changes, *commits_to_compact))
        self._write(changes, version)

    def read(
        self,
        before: int | None = None,
        for_keys: DataFrame | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding version ``before``.

        ``for_keys`` holds a subset of the key columns, and ``where`` is a predicate on keys. Both filter every scan.
        """

        def apply_filters(df: DataFrame) -> DataFrame:
            df = df if where is None else df.filter(where)
            return df if for_keys is None else semi_join(df, for_keys)

        columns = self._empty().columns
        base = apply_filters(self.base().select(columns))
        commits = self._changes(0, before)
        if not commits:
            return base
        changes = apply_filters(_union_by_name(*commits))
        latest_changes = (
            self._newest(changes) if len(commits) > 1 or self.precedence else changes
        )
        upserts = latest_changes.filter(~col(DELETED).eqNullSafe(True))
        return null_safe_join(
            base, changes.select(*self.keys), self.keys, "anti"
        ).union(upserts.select(columns))

    def _changes(self, start_version: int, before: int | None) -> list[DataFrame]:
        return self._scan(
            start_version, before, f"{self.ddl}, {DELETED} boolean, {_VERSION} bigint"
        )

    def _newest(self, changes: DataFrame) -> DataFrame:
        rank = row_number().over(
            Window.partitionBy(*self.keys).orderBy(
                *map(desc, (*self.precedence, _VERSION))
            )
        )
        return changes.withColumn("_age", rank).filter("_age = 1").drop("_age")
