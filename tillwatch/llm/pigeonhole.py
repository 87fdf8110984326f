"""Link 64-bit fingerprints within a given Hamming distance, using the generalised pigeonhole principle.

Split the bits into partitions and give each a threshold ``t >= -1``, such that the values ``t + 1`` sum to
``max_distance + 1``. Two fingerprints within ``max_distance`` then differ in at most ``t`` bits of some partition
(Qin et al., "GPH: Similarity Search in Hamming Space", 2018). Any such allocation finds all matches, so each
fingerprint uses the one with the lowest estimated cost. The statistics affect only performance, never the result.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations
from math import ceil, comb, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_count, col, explode

from tillwatch.llm.batches import slice_by_size, positions_in_groups, aggregate_counts
from tillwatch.operators.graph import label_components
from tillwatch.operators.joins import salted_left_join
from tillwatch.sources.scratch import stage
from tillwatch.sources.tables import local_table

BITS = 64

# A partition's histogram is split into sections of at most this many bits, which limits the plan to a few megabytes.
SECTION_BITS = 16

# Each probe shuffles one row, which costs about as much as verifying this many candidates.
PROBE_COST = 64

# The row count above which a bucket is split, and the approximate number of candidates a task verifies at a time.
BUCKET_ROWS = 2048
BLOCK_CANDIDATES = 2**20

_BUCKET_KEYS = ["mask", "bits"]
_ENTRIES_DDL = (
    "mask bigint, bits bigint, fingerprint bigint, stored boolean, probing boolean"
)


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, max_bucket_rows: int = BUCKET_ROWS
) -> DataFrame:
    """Return ``source, target`` edges that form the same connected components as all pairs within ``max_distance``.

    ``fingerprints`` must be a materialised table of distinct, non-null ``fingerprint`` values. Each bucket emits a
    spanning forest of its verified pairs, so the edge count scales with the number of fingerprints rather than pairs.
    """
    plan = fingerprints.sparkSession.sparkContext.broadcast(
        ProbePlan.fit(fingerprints, max_distance)
    )

    def generate_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from plan.value.entries(batch["fingerprint"].to_numpy())

    entries = stage(
        fingerprints.select("fingerprint").mapInArrow(generate_entries, _ENTRIES_DDL)
    )
    buckets = (
        _split_oversized_buckets(entries, max_distance, max_bucket_rows)
        .repartition(*_BUCKET_KEYS)
        .sortWithinPartitions(*_BUCKET_KEYS)
    )
    return buckets.mapInArrow(
        lambda batches: (
            _verify_candidates(rows, max_distance)
            for rows in _align_batches_to_buckets(batches)
        ),
        "source bigint, target bigint",
    )


@dataclass(frozen=True)
class ProbePlan:
    """The bit partitions and the statistics used to estimate a probe's candidate count.

    ``sections[p]`` lists the bit positions of each section of partition ``p``. ``shares[p][s][v, d]`` is the fraction
    of all fingerprints whose section ``s`` differs from the value ``v`` in exactly ``d`` bits.
    """

    max_distance: int
    size: int
    sections: list[list[np.ndarray]]
    shares: list[list[np.ndarray]]

    @classmethod
    def fit(cls, fingerprints: DataFrame, max_distance: int) -> "ProbePlan":
        """Partition the bits by their correlation across all fingerprints, and build a histogram for each section."""
        fingerprints = fingerprints.select("fingerprint")
        size = fingerprints.count()

        def count_bit_pairs(cooccurrence: np.ndarray, batch: pa.RecordBatch) -> None:
            bits = to_bit_matrix(batch["fingerprint"].to_numpy()).astype(np.float64)
            cooccurrence += (bits.T @ bits).astype(np.int64)

        # Partitions of about log2(size) bits give about one row per bucket. Use enough partitions that no threshold
        # needs to exceed 1, and at most one more than the max_distance + 1 that a fingerprint can probe.
        num_partitions = int(
            np.clip(
                round(BITS / log2(size + 2)),
                ceil((max_distance + 1) / 2),
                max_distance + 2,
            )
        )
        partitions = group_correlated_bits(
            aggregate_counts(fingerprints, count_bit_pairs, (BITS, BITS))
            / max(size, 1),
            num_partitions,
        )
        num_sections = ceil(len(partitions[0]) / SECTION_BITS)
        sections = [np.array_split(partition, num_sections) for partition in partitions]

        def count_values(histograms: np.ndarray, batch: pa.RecordBatch) -> None:
            bits = to_bit_matrix(batch["fingerprint"].to_numpy())
            for partition, section in np.ndindex(num_partitions, num_sections):
                np.add.at(
                    histograms[partition, section],
                    _pack_bits(bits, sections[partition][section]),
                    1,
                )

        histograms = aggregate_counts(
            fingerprints, count_values, (num_partitions, num_sections, 2**SECTION_BITS)
        ) / max(size, 1)
        return cls(
            max_distance,
            size,
            sections,
            [
                [_sum_by_distance(h, max_distance) for h in section_hists]
                for section_hists in histograms
            ],
        )

    def candidates(self, bits: np.ndarray, partition: int) -> np.ndarray:
        """Estimate the candidate count per fingerprint and threshold (from 0), assuming independent sections."""
        distances = range(self.max_distance + 1)
        distance_pmf = np.eye(1, len(distances)).repeat(len(bits), axis=0)
        for section, fractions in zip(self.sections[partition], self.shares[partition]):
            section_pmf = fractions[_pack_bits(bits, section)]
            distance_pmf = np.stack(
                [
                    (distance_pmf[:, : d + 1] * section_pmf[:, d::-1]).sum(axis=1)
                    for d in distances
                ],
                axis=1,
            )
        return self.size * distance_pmf.cumsum(axis=1)

    def thresholds(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the probe threshold per partition and fingerprint; -1 means the partition is skipped."""
        bits = to_bit_matrix(fingerprints)
        costs = np.zeros((len(self.sections), len(bits), self.max_distance + 2))
        for partition, sections in enumerate(self.sections):
            probe_counts = np.cumsum(
                [
                    comb(sum(map(len, sections)), flips)
                    for flips in range(self.max_distance + 1)
                ]
            )
            costs[partition, :, 1:] = (
                self.candidates(bits, partition) + PROBE_COST * probe_counts
            )
        return find_min_cost_allocation(costs) - 1

    def entries(self, fingerprints: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Yield entries that index each fingerprint in every partition and route it to the buckets it probes."""
        for sections, thresholds in zip(self.sections, self.thresholds(fingerprints)):
            bit_masks = np.int64(1) << np.concatenate(sections)
            mask = bit_masks.sum()
            yield _entries(mask, 0, fingerprints, probing=thresholds >= 0)
            for distance in range(1, thresholds.max(initial=0) + 1):
                probes = fingerprints[thresholds >= distance]
                for flipped_bits in combinations(bit_masks, distance):
                    yield _entries(
                        mask,
                        sum(flipped_bits),
                        probes,
                        probing=np.ones(len(probes), bool),
                    )


def to_bit_matrix(values: np.ndarray) -> np.ndarray:
    """Unpack 64-bit integers into one row of bits each, least significant bit first."""
    return np.unpackbits(
        values.astype("<u8").view(np.uint8), bitorder="little"
    ).reshape(-1, BITS)


def group_correlated_bits(
    cooccurrence: np.ndarray, num_partitions: int
) -> list[np.ndarray]:
    """Split the bit positions into partitions, given the fraction of fingerprints that have each pair of bits set.

    Each partition greedily adds the unassigned bit most correlated with its members. This confines data skew to a
    few partitions, which the affected fingerprints can then skip.
    """
    covariance = cooccurrence - np.outer(
        cooccurrence.diagonal(), cooccurrence.diagonal()
    )
    stddev = np.sqrt(np.maximum(covariance.diagonal(), 1e-12))
    abs_correlation = np.abs(covariance) / np.outer(stddev, stddev)
    np.fill_diagonal(abs_correlation, 0)
    unassigned, partitions = list(range(BITS)), []
    for size in map(len, np.array_split(unassigned, num_partitions)):
        members: list[int] = []
        for _ in range(size):
            members.append(
                unassigned.pop(
                    abs_correlation[np.ix_(unassigned, members or unassigned)]
                    .sum(axis=1)
                    .argmax()
                )
            )
        partitions.append(np.array(members))
    return partitions


def find_min_cost_allocation(costs: np.ndarray) -> np.ndarray:
    """Allocate units to partitions at minimum cost by dynamic programming, vectorised over rows.

    ``costs[p, row, u]`` is the cost of ``u`` units in partition ``p``, and the largest ``u`` is also the total to
    allocate. Returns the number of units per partition and row.
    """
    num_partitions, num_rows, num_choices = costs.shape
    min_costs, best_units = costs[0], np.zeros(costs.shape, np.int64)
    best_units[0] = np.arange(num_choices)
    for partition in range(1, num_partitions):
        options = [
            costs[partition, :, : units + 1] + min_costs[:, units::-1]
            for units in range(num_choices)
        ]
        best_units[partition] = np.stack(
            [option.argmin(axis=1) for option in options], axis=1
        )
        min_costs = np.stack([option.min(axis=1) for option in options], axis=1)

    allocation = np.zeros((num_partitions, num_rows), np.int64)
    remaining = np.full(num_rows, num_choices - 1)
    for partition in reversed(range(num_partitions)):
        allocation[partition] = best_units[partition, np.arange(num_rows), remaining]
        remaining -= allocation[partition]
    return allocation


def _pack_bits(bits: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return bits[:, positions] @ (1 << np.arange(len(positions)))


def _sum_by_distance(histogram: np.ndarray, max_distance: int) -> np.ndarray:
    """For each value and Hamming distance, sum the histogram over the values at exactly that distance."""
    values = np.arange(len(histogram))
    sums = np.zeros((len(histogram), max_distance + 1), np.float32)
    sums[:, 0] = histogram
    for bit in range(SECTION_BITS):
        sums[:, 1:] += sums[values ^ (1 << bit), :-1]
    return sums


def _entries(
    mask: int, flip_mask: int, fingerprints: np.ndarray, probing: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "mask": np.full(len(fingerprints), mask),
            "bits": (fingerprints ^ flip_mask) & mask,
            "fingerprint": fingerprints,
            "stored": np.full(len(fingerprints), flip_mask == 0),
            "probing": probing,
        }
    )


def _split_oversized_buckets(
    entries: DataFrame, max_distance: int, max_bucket_rows: int
) -> DataFrame:
    """Split each oversized bucket so that every pair within ``max_distance`` still shares a bucket.

    The bits outside the bucket's mask are divided round-robin into ``max_distance + 1`` submasks (the ``hands``
    column), and a matching pair agrees on all bits of at least one. Fingerprints are distinct, so buckets shrink as
    their masks grow.
    """
    finished_dfs = []
    while True:
        splittable = entries.filter(bit_count("mask") < BITS - max_distance)
        oversized = stage(
            splittable.groupBy(*_BUCKET_KEYS)
            .count()
            .filter(col("count") > max_bucket_rows)
        )
        masks = [row["mask"] for row in oversized.select("mask").distinct().collect()]
        if not masks:
            return reduce(DataFrame.unionByName, finished_dfs, entries)
        submask_rows = [
            (mask, _partition_free_bits(mask, max_distance + 1)) for mask in masks
        ]
        submasks = oversized.join(
            local_table(
                entries.sparkSession, submask_rows, "mask bigint, hands array<bigint>"
            ),
            "mask",
        )
        joined = stage(
            salted_left_join(
                entries, submasks.drop("count"), _BUCKET_KEYS, spread_by="fingerprint"
            )
        )
        finished_dfs.append(joined.filter("hands IS NULL").drop("hands"))
        entries = joined.withColumn("hand", explode("hands")).selectExpr(
            "mask | hand AS mask",
            "bits | (fingerprint & hand) AS bits",
            "fingerprint",
            "stored",
            "probing",
        )


def _partition_free_bits(mask: int, num_submasks: int) -> list[int]:
    bit_masks = np.int64(1) << np.arange(BITS)
    free_bits = bit_masks[bit_masks & mask == 0]
    return [int(free_bits[index::num_submasks].sum()) for index in range(num_submasks)]


def _assign_bucket_ids(rows: pa.Table) -> np.ndarray:
    mask = rows["mask"].to_numpy()
    bits = rows["bits"].to_numpy()
    return np.concatenate(
        [[0], np.cumsum((mask[1:] != mask[:-1]) | (bits[1:] != bits[:-1]))]
    )


def _align_batches_to_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted batches so that no bucket spans a batch boundary."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.Table.from_batches([*pending, batch])
        last_bucket_start = int(_assign_bucket_ids(rows).argmax())
        pending = rows[last_bucket_start:].to_batches()
        if last_bucket_start:
            yield rows[:last_bucket_start]
    if pending:
        yield pa.Table.from_batches(pending)


def _verify_candidates(rows: pa.Table, max_distance: int) -> pa.RecordBatch:
    """Compare each probe with the fingerprints stored in its bucket, and return a spanning forest of the matches."""
    bucket_ids = _assign_bucket_ids(rows)
    fingerprints = rows["fingerprint"].to_numpy()
    stored = np.flatnonzero(rows["stored"].to_numpy())
    probes = np.flatnonzero(rows["probing"].to_numpy())
    starts = np.searchsorted(bucket_ids[stored], bucket_ids[probes])
    candidate_counts = (
        np.searchsorted(bucket_ids[stored], bucket_ids[probes], side="right") - starts
    )

    root = np.arange(len(rows))
    for block in slice_by_size(candidate_counts, BLOCK_CANDIDATES):
        left = probes[block].repeat(candidate_counts[block])
        right = stored[
            starts[block].repeat(candidate_counts[block])
            + positions_in_groups(candidate_counts[block])
        ]
        is_match = (
            np.bitwise_count((fingerprints[left] ^ fingerprints[right]).view(np.uint64))
            <= max_distance
        )
        root = label_components(len(rows), root[left[is_match]], root[right[is_match]])[
            root
        ]
    is_non_root = fingerprints != fingerprints[root]
    return pa.record_batch(
        {"source": fingerprints[is_non_root], "target": fingerprints[root[is_non_root]]}
    )
