"""Helpers for running NumPy and Arrow kernels over DataFrame rows with bounded memory."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

# Target bytes of text per kernel call. Documents are never split, so a chunk can exceed this size.
CHUNK_BYTES = 2**21


def slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split items into contiguous slices whose total size is at most ``limit`` plus the size of their first item."""
    boundaries = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // limit)) + 1
    return [
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(sizes)])
    ]


def slice_texts(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return slices that split an array of texts into chunks of about ``max_bytes``."""
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes)


def map_text(
    text: Column,
    kernel: Callable[[pa.Array], pa.Array],
    return_type: str,
    max_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``kernel`` to a text column in chunks using an Arrow UDF.

    The kernel must return one value per text. Nulls are passed to it as empty strings.
    """

    @arrow_udf(return_type)
    def apply_kernel(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                kernel(texts[chunk].fill_null(""))
                for chunk in slice_texts(texts, max_bytes)
            ]
        )

    return apply_kernel(text)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.record_batch(fields).to_struct_array()


def to_list_array(values: pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Group consecutive ``values`` into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )


def positions_in_groups(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its group, for consecutive groups of the given lengths."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def aggregate_counts(
    df: DataFrame,
    update_counts: Callable[[np.ndarray, pa.RecordBatch], None],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Aggregate all rows into an array of counts.

    ``update_counts`` accumulates each batch in place into a per-partition array, and Spark sums those arrays.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape, np.int64)
        for batch in batches:
            update_counts(counts, batch)
        nonzero_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": nonzero_indices, "value": counts.ravel()[nonzero_indices]}
        )

    return sum_cells(df.mapInArrow(count_partition, "cell bigint, value bigint"), shape)


def sum_cells(cells_df: DataFrame, shape: tuple[int, ...]) -> np.ndarray:
    """Sum ``value`` by flat index ``cell`` into a dense array.

    Only the sums are collected to the driver, so ``shape`` bounds their size.
    """
    sums = cells_df.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    totals = np.zeros(shape, np.int64)
    totals.put(sums["cell"].to_numpy(), sums["value"].to_numpy())
    return totals
