"""Exact top-k inner-product search by distributed histogram selection.

Queries are broadcast in blocks of bounded size, and each block is scored against every candidate partition. Tasks
emit only score histograms. The merged histogram identifies the bin containing each query's k-th result, and the next
pass subdivides that bin. Ties at rank k are resolved by applying the same refinement to the ids. A final pass keeps
the rows up to each query's cutoff, so scores outside the result are never shuffled.

Rows with a null id, vector or vector component are ignored. Scores that overflow are clamped to the int64 range.
Shorter vectors are zero-padded. Rows with duplicate ids are treated separately, but a query never matches a candidate
with the same id. Only ``vec_id`` and ``vector`` are read. The result is empty if there are no queries or no
candidates.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    floor,
    lit,
    row_number,
    sqrt,
    transform,
    when,
)

from tillwatch.llm.batches import sum_cells
from tillwatch.operators.running import running_sums
from tillwatch.sources.scratch import scratch_path, stage
from tillwatch.sources.tables import local_table

# Maximum number of queries and vector components per block, which limits each broadcast to 32 MB.
BLOCK_QUERIES = 4096
BLOCK_COMPONENTS = 2**22

# Each histogram has 2**BIN_BITS bins, and each task holds about TILE_SCORES scores in memory at a time.
BIN_BITS = 10
TILE_SCORES = 2**20

_SCORE_RANGE = np.iinfo(np.int64)
_RESULT_DDL = "query_id bigint, rank int, vec_id bigint, score bigint"


def quantize(embedding: Column, scale: int) -> Column:
    """Multiply each component by ``scale`` and round down. Null, non-finite and out-of-range values become null."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return when(F.abs(scaled) < 2.0**62, floor(scaled))

    return transform(embedding, quantize_component)


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return the ``k`` candidates with the highest inner product for each query, breaking ties by ascending id.

    Both inputs need ``vec_id`` and an integer ``vector``. The output columns are ``query_id, rank, vec_id, score``.
    """
    spark = queries.sparkSession
    candidates = stage(_filter_valid_vectors(candidates))
    n_candidates, max_norm, min_id, max_id = candidates.selectExpr(
        "count(*)", "max(norm)", "min(vec_id)", "max(vec_id)"
    ).first()
    queries = stage(_filter_valid_vectors(queries).withColumn("queries", lit(1)))
    n_queries, dimensions = queries.selectExpr(
        "count(*)", "greatest(max(size(vector)), 1)"
    ).first()
    if not (n_candidates and n_queries and k > 0):
        return local_table(spark, [], _RESULT_DDL)

    indexed_queries = stage(running_sums(queries, [col("vec_id")], ["queries"]))
    block_size = max(min(block_queries, BLOCK_COMPONENTS // dimensions), 1)
    output_path = scratch_path(spark, "top-k")
    for i in range(ceil(n_queries / block_size)):
        block_df = indexed_queries.filter(
            col("queries_so_far").between(i * block_size + 1, (i + 1) * block_size)
        )
        block = spark.sparkContext.broadcast(
            _Block.of(block_df.toArrow(), dimensions, max_norm, min_id)
        )
        cutoffs = _find_cutoffs(
            block, candidates.drop("norm"), k, (max_id - min_id).bit_length()
        )
        _select_within_cutoffs(cutoffs, block, candidates.drop("norm"), k).write.mode(
            "append"
        ).parquet(output_path)
        block.unpersist()
    return spark.read.schema(_RESULT_DDL).parquet(output_path)


@dataclass(frozen=True)
class _Block:
    """A block of queries. Results are ordered by a sort key of two unsigned offsets: the score offset (the query's
    ``ceiling`` minus the score) and the id offset (the candidate id minus ``least_id``).
    """

    ids: np.ndarray
    vectors: np.ndarray
    ceiling: np.ndarray
    least_id: int

    @classmethod
    def of(
        cls, queries: pa.Table, dimensions: int, max_candidate_norm: float, min_id: int
    ) -> "_Block":
        score_bounds = queries["norm"].to_numpy() * max_candidate_norm * (1 + 1e-9)
        ceiling = np.array(
            [min(int(bound) + 1, _SCORE_RANGE.max) for bound in score_bounds], np.int64
        )
        # float64 multiplication is much faster, and is exact as long as no sum can exceed 2**53.
        dtype = np.float64 if ceiling.max() < 2**53 else np.int64
        vectors = _to_padded_matrix(
            queries["vector"].combine_chunks(), dimensions, dtype
        )
        return cls(queries["vec_id"].to_numpy(), vectors, ceiling, min_id)

    def tiles(
        self, batches: Iterator[pa.RecordBatch], query_idx: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield score offsets, id offsets and a mask excluding self-matches, per candidate tile, for ``query_idx``."""
        vectors = self.vectors[query_idx]
        dimensions = self.vectors.shape[1]
        tile_size = max(TILE_SCORES // max(len(query_idx), dimensions), 1)
        for batch in batches:
            for start in range(0, len(batch), tile_size):
                tile = batch.slice(start, tile_size)
                ids = tile["vec_id"].to_numpy()
                scores = _inner_products(
                    vectors,
                    _to_padded_matrix(tile["vector"], dimensions, vectors.dtype),
                )
                score_offset = (self.ceiling[query_idx, None] - scores).view(np.uint64)
                yield score_offset, (ids - self.least_id).view(np.uint64), self.ids[
                    query_idx, None
                ] != ids


@dataclass(frozen=True)
class _Cutoffs:
    """The search range for the sort key of each query's k-th result: row 0 is the score offset, row 1 the id offset.

    The range begins at ``start``, and ``open_bits`` is the number of low-order bits still unresolved.
    """

    start: np.ndarray
    open_bits: np.ndarray

    def next_bins(self, query_idx: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sort key part to refine next and the log2 bin width for each of the given queries."""
        key_part = (self.open_bits[0, query_idx] == 0).astype(np.intp)
        return (
            key_part,
            np.maximum(self.open_bits[key_part, query_idx], BIN_BITS) - BIN_BITS,
        )

    def end(self) -> np.ndarray:
        """Return the inclusive upper bound of the search range."""
        return self.start + ((np.uint64(1) << self.open_bits) - np.uint64(1))


def _find_cutoffs(
    block: Broadcast, candidates: DataFrame, k: int, id_bits: int
) -> _Cutoffs:
    """Refine each query's cutoff until it includes exactly ``k`` candidates or all bits are resolved."""
    score_bits = [
        (2 * ceiling).bit_length() for ceiling in block.value.ceiling.tolist()
    ]
    open_bits = np.array([score_bits, [id_bits] * len(score_bits)], np.uint64)
    cutoffs = _Cutoffs(np.zeros_like(open_bits), open_bits)
    remaining = np.full(len(score_bits), k)
    pending_idx = np.arange(len(score_bits))
    while len(pending_idx):
        counts = _compute_histograms(block, candidates, cutoffs, pending_idx, k)
        cumulative_counts = counts.cumsum(axis=1)
        # A query with too few candidates to fill its remaining results keeps them all and needs no refinement.
        hist_idx = np.flatnonzero(cumulative_counts[:, -1] >= remaining[pending_idx])
        query_idx = pending_idx[hist_idx]
        kth_bin = (cumulative_counts[hist_idx] >= remaining[query_idx, None]).argmax(
            axis=1
        )
        key_part, bin_bits = cutoffs.next_bins(query_idx)
        cutoffs.start[key_part, query_idx] += kth_bin.astype(np.uint64) << bin_bits
        cutoffs.open_bits[key_part, query_idx] = bin_bits
        remaining[query_idx] -= (
            cumulative_counts[hist_idx, kth_bin] - counts[hist_idx, kth_bin]
        )
        pending_idx = query_idx[
            (counts[hist_idx, kth_bin] > remaining[query_idx])
            & cutoffs.open_bits[:, query_idx].any(axis=0)
        ]
    return cutoffs


def _compute_histograms(
    block: Broadcast,
    candidates: DataFrame,
    cutoffs: _Cutoffs,
    query_idx: np.ndarray,
    k: int,
) -> np.ndarray:
    """Count candidates per bin of each given query's search range. Counts are complete up to the k-th result's bin."""
    key_part, bin_bits = cutoffs.next_bins(query_idx)
    start = cutoffs.start[key_part, query_idx, None]
    end = cutoffs.end()[key_part, query_idx, None]
    by_id = key_part[:, None] == 1
    tied_offset = cutoffs.start[0, query_idx, None]
    shape = (len(query_idx), 2**BIN_BITS)

    def count_bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape, np.int64)
        for score_offset, id_offset, eligible in block.value.tiles(batches, query_idx):
            offset = np.where(by_id, id_offset, score_offset)
            in_range = (
                eligible
                & (offset >= start)
                & (offset <= end)
                & (~by_id | (score_offset == tied_offset))
            )
            cells = ((offset - start) >> bin_bits[:, None]).view(np.int64) + shape[
                1
            ] * np.arange(shape[0])[:, None]
            np.add.at(counts.ravel(), cells[in_range], 1)
        # The global k-th result cannot rank after this partition's k-th result, so later bins can be pruned.
        cells = np.flatnonzero((counts > 0) & (counts.cumsum(axis=1) - counts < k))
        yield pa.record_batch({"cell": cells, "value": counts.ravel()[cells]})

    return sum_cells(
        candidates.mapInArrow(count_bins, "cell bigint, value bigint"), shape
    )


def _select_within_cutoffs(
    cutoffs: _Cutoffs, block: Broadcast, candidates: DataFrame, k: int
) -> DataFrame:
    score_cutoff, id_cutoff = cutoffs.end()[:, :, None]

    def filter_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        queries = block.value
        for score_offset, id_offset, eligible in queries.tiles(
            batches, np.arange(len(queries.ids))
        ):
            within_cutoff = (score_offset < score_cutoff) | (
                (score_offset == score_cutoff) & (id_offset <= id_cutoff)
            )
            query_idx, candidate_idx = np.nonzero(eligible & within_cutoff)
            vec_id = id_offset.view(np.int64)[candidate_idx] + queries.least_id
            score = (
                queries.ceiling[query_idx]
                - score_offset.view(np.int64)[query_idx, candidate_idx]
            )
            yield pa.record_batch(
                {
                    "query": query_idx,
                    "query_id": queries.ids[query_idx],
                    "vec_id": vec_id,
                    "score": score,
                }
            )

    selected = candidates.mapInArrow(
        filter_candidates, "query bigint, query_id bigint, vec_id bigint, score bigint"
    )
    rank = (
        row_number()
        .over(Window.partitionBy("query").orderBy(desc("score"), "vec_id"))
        .alias("rank")
    )
    return selected.select("query_id", rank, "vec_id", "score").filter(col("rank") <= k)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    vectors = df.select(col("vec_id").cast("long"), col("vector").cast("array<bigint>"))
    norm = sqrt(aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2)))
    return vectors.withColumn("norm", norm).dropna(subset=["vec_id", "norm"])


def _inner_products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    scores = queries @ candidates.T
    if scores.dtype == np.float64:
        return scores.astype(np.int64)
    # Integer overflow wraps by a multiple of 2**64, which is large enough to detect with a float64 approximation.
    approx_scores = queries.astype(np.float64) @ candidates.T.astype(np.float64)
    clamped_scores = np.where(approx_scores > 0, _SCORE_RANGE.max, _SCORE_RANGE.min)
    return np.where(np.abs(approx_scores - scores) > 2.0**63, clamped_scores, scores)


def _to_padded_matrix(
    vectors: pa.ListArray, dimensions: int, dtype: np.dtype
) -> np.ndarray:
    """Stack vectors as zero-padded rows. Components past the query dimensions cannot affect scores and are dropped."""
    vectors = pc.list_slice(vectors, 0, dimensions)
    matrix = np.zeros((len(vectors), dimensions), dtype)
    matrix[
        np.arange(dimensions) < pc.list_value_length(vectors).to_numpy()[:, None]
    ] = vectors.flatten().to_numpy()
    return matrix
