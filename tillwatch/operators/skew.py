"""Skew handling: distribute hot keys across many tasks.

A single account, day or score may account for a third of all rows, and Spark sends each window partition and each
join key to a single task. These helpers detect such keys from a bounded sample and split them. The sample only
affects partitioning; it never changes a result.

The input is scanned more than once, so pass materialized or checkpointed DataFrames.
"""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, when

SLICE = "_slice"

# A slice is a subset of rows small enough for one task. A sample holds at most
# MAX_SLICES * SAMPLES_PER_SLICE rows (about four million) of a few numeric values each.
ROWS_PER_SLICE = 100_000
MAX_SLICES = 131_072
SAMPLES_PER_SLICE = 32

# Small tables are sliced too, so they follow the same code path as large ones. Keys are sliced more finely because
# the cost of a sliding window grows much faster than its row count.
MIN_ORDER_SLICES = 64
MIN_KEY_SLICES = 512


@dataclass(frozen=True)
class HotKeys:
    """Values of ``columns`` that fill at least one slice. ``slices`` maps each key hash to its slice count."""

    columns: Sequence[str]
    slices: Mapping[int, int]

    def __bool__(self) -> bool:
        return bool(self.slices)

    def contain_row(self) -> Column:
        """Return a predicate that is true for rows with a hot key."""
        return expr(self._is_one_of(self.slices) if self else "false")

    def salt(self, spread_by: str) -> Column:
        """Return a salt derived from the hash of the ``spread_by`` column for hot keys, and 0 for other keys."""
        return expr(f"pmod(hash(`{spread_by}`), {self._salt_count()})" if self else "0")

    def salts(self) -> Column:
        """Return an array of all possible salt values for the row's key."""
        return expr(f"sequence(0, {self._salt_count()} - 1)" if self else "array(0)")

    def _salt_count(self) -> str:
        """Return SQL for each key's slice count, rounded up to a power of two so a few set lookups cover all keys."""
        by_count = defaultdict(list)
        for key_hash, num_slices in self.slices.items():
            by_count[2 ** num_slices.bit_length()].append(key_hash)
        cases = (
            f"WHEN {self._is_one_of(hashes)} THEN {count}"
            for count, hashes in sorted(by_count.items())
        )
        return (
            f"CASE WHEN NOT {self._is_one_of(self.slices)} THEN 1 {' '.join(cases)} END"
        )

    def _is_one_of(self, hashes: Iterable[int]) -> str:
        return f"{_key_hash(self.columns)} IN ({', '.join(f'{value}L' for value in sorted(hashes))})"


def find_hot_keys(df: DataFrame, *keys: Sequence[str]) -> list[HotKeys]:
    """Detect the hot values of each key from one shared sample. A key has at most one hot value per slice."""
    hashes = df.selectExpr(f"array({', '.join(map(_key_hash, keys))}) AS hashes")
    sampled = _sample(hashes, MIN_KEY_SLICES).selectExpr(
        "posexplode(hashes) AS (key, hash)"
    )
    slice_counts = sampled.groupBy("key", "hash").agg(
        expr(f"count(*) div {SAMPLES_PER_SLICE} AS slices")
    )
    hot = slice_counts.where("slices > 0").collect()
    return [
        HotKeys(key, {row.hash: row.slices for row in hot if row.key == index})
        for index, key in enumerate(keys)
    ]


def with_bucket(
    df: DataFrame, name: str, value: Column, splits: Iterable[float]
) -> DataFrame:
    """Add the bucket index as column ``name``: the number of distinct, finite ``splits`` at or below ``value``."""
    edges = _normalize_splits(splits)
    if not edges:
        return df.withColumn(name, when(value.isNotNull(), 0))
    bucketizer = Bucketizer(
        splits=[-np.inf, *edges, np.inf],
        inputCol="_searched",
        outputCol=name,
        handleInvalid="keep",
    )
    bucketed = bucketizer.transform(
        df.withColumn("_searched", value.cast("double") + 0.0)
    )
    return bucketed.withColumn(name, col(name).cast("int")).drop("_searched")


def singleton_bucket_splits(values: Sequence[float]) -> list[float]:
    """Return split points that put each of ``values`` in its own bucket."""
    return [*values, *np.nextafter(values, np.inf)]


@dataclass(frozen=True)
class Slicing:
    """Range partitioning of large groups into task-sized slices, with ids that are non-decreasing in sort order.

    Small groups stay unsplit in slice 0. Large groups are split on the first sort column, and hot values of that
    column are split further on the second. All hot values share one set of split points, so the cells of the
    resulting grid are coalesced into full slices.
    """

    large_groups: HotKeys
    lead: Column
    lead_cuts: Sequence[float]
    crowded_leads: Sequence[float]
    tie: Column
    tie_cuts: Sequence[float]
    grid_cuts: Sequence[float]

    @classmethod
    def of(
        cls, df: DataFrame, order_by: Sequence[Column], by: Sequence[str] = ()
    ) -> "Slicing":
        """Compute the split points from a sample.

        The first two sort columns must be numeric and non-null. If there is a second, the first must be exactly
        representable as a double. Negate a column to sort it in descending order.
        """
        lead = order_by[0].cast("double") + 0.0
        tiebreaker = order_by[1].cast("double") if len(order_by) > 1 else lit(0.0)
        sort_keys = df.select(expr(_key_hash(by)), lead, tiebreaker).toDF(
            "group", "lead", "tie"
        )
        sample = _sample(sort_keys, MIN_ORDER_SLICES).toArrow().to_pandas()
        large_groups = HotKeys(
            by, (_hot_value_counts(sample["group"]) // SAMPLES_PER_SLICE).to_dict()
        )
        sample = sample[sample["group"].isin(list(large_groups.slices))]
        hot_values = (
            _hot_value_counts(sample["lead"]).index.tolist()
            if len(order_by) > 1
            else []
        )
        lead_splits = _quantile_splits(sample["lead"]) + singleton_bucket_splits(
            hot_values
        )
        tie_splits = _quantile_splits(sample["tie"][sample["lead"].isin(hot_values)])
        tie_buckets = _bucket_indices(sample["tie"], tie_splits) * sample["lead"].isin(
            hot_values
        )
        grid_splits = _quantile_splits(
            1
            + _bucket_indices(sample["lead"], lead_splits) * (len(tie_splits) + 1)
            + tie_buckets
        )
        return cls(
            large_groups,
            lead,
            lead_splits,
            hot_values,
            tiebreaker,
            tie_splits,
            grid_splits,
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Add each row's slice id as ``_slice``."""
        df = with_bucket(df, "_lead", self.lead, self.lead_cuts)
        slice_id = expr(f"1 + _lead * {len(self.tie_cuts) + 1}L")
        if self.tie_cuts:
            df = with_bucket(df, "_tie", self.tie, self.tie_cuts)
            slice_id += when(self.lead.isin(self.crowded_leads), col("_tie")).otherwise(
                0
            )
        if len(self.crowded_leads) > 1:
            df = with_bucket(df, "_merged", slice_id, self.grid_cuts)
            slice_id = expr("1L + _merged")
        sliced = df.withColumn(
            SLICE, when(self.large_groups.contain_row(), slice_id).otherwise(0)
        )
        return sliced.drop("_lead", "_tie", "_merged")


def with_slices(
    df: DataFrame, order_by: Sequence[Column], by: Sequence[str] = ()
) -> DataFrame:
    """Add ``_slice`` using a ``Slicing`` computed from ``df`` itself."""
    return Slicing.of(df, order_by, by).apply(df)


def _normalize_splits(splits: Iterable[float]) -> list[float]:
    # Adding zero normalizes -0.0 to 0.0; a binary search would otherwise treat them as distinct.
    return sorted({float(split) + 0.0 for split in splits if np.isfinite(split)})


def _bucket_indices(sample: pd.Series, splits: Iterable[float]) -> np.ndarray:
    return np.searchsorted(_normalize_splits(splits), sample, side="right")


def _key_hash(columns: Sequence[str]) -> str:
    return (
        f"xxhash64({', '.join(f'`{name}`' for name in columns)})" if columns else "0L"
    )


def _sample(df: DataFrame, min_slices: int) -> DataFrame:
    """Sample about ``SAMPLES_PER_SLICE`` rows per slice."""
    row_count = df.count()
    num_slices = min(max(row_count // ROWS_PER_SLICE, min_slices), MAX_SLICES)
    return df.sample(
        min(1.0, num_slices * SAMPLES_PER_SLICE / max(row_count, 1)), seed=0
    )


def _hot_value_counts(sample: pd.Series) -> pd.Series:
    """Return the sample counts of the values that fill at least one slice."""
    counts = sample.value_counts()
    return counts[counts >= SAMPLES_PER_SLICE]


def _quantile_splits(sample: pd.Series) -> list[float]:
    return np.sort(sample.to_numpy())[SAMPLES_PER_SLICE::SAMPLES_PER_SLICE].tolist()
