"""Tests for SimHash fingerprints, threshold allocation and near-duplicate groups against brute-force references."""

import random
from itertools import combinations, product

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.helpers import assert_rows
from tests.llm import corpus
from tillwatch.llm import pigeonhole
from tillwatch.llm.queries import simhash_groups
from tillwatch.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tillwatch.sources.tables import local_table, read_table


def reference_simhash(text):
    words = corpus.split_words(corpus.ascii_lower(text))
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def signed(value):
    return value - (value >> 63 << 64)


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return components


def find_close_pairs(values, max_distance):
    return [
        (a, b)
        for a, b in combinations(values, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def make_clustered_fingerprints():
    """Generate chains of near-duplicate fingerprints and a dense cluster that varies in only 20 bits."""
    rng, values = random.Random(1), {0, 2**64 - 1}
    for _ in range(60):
        value = rng.getrandbits(64)
        for _ in range(8):
            values.add(
                value := value
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
            )
    cluster_center = rng.getrandbits(64)
    values |= {
        cluster_center ^ sum(1 << bit for bit in rng.sample(range(4, 64, 3), 5))
        for _ in range(300)
    }
    return sorted(map(signed, values))


@pytest.mark.parametrize(
    ("distance", "bucket_rows"), [(0, 2048), (2, 2048), (2, 60), (3, 2048)]
)
def test_hamming_edge_components_match_brute_force(spark, distance, bucket_rows):
    values = make_clustered_fingerprints()
    edges = pigeonhole.find_hamming_edges(
        local_table(spark, zip(values), "fingerprint bigint"), distance, bucket_rows
    )
    assert reference_components(values, edges.collect()) == reference_components(
        values, find_close_pairs(values, distance)
    )


def test_skips_skewed_bit_partitions_and_widens_probe_radius(spark):
    rng = random.Random(2)
    values = sorted({rng.getrandbits(16) for _ in range(5000)})
    df = local_table(spark, zip(values), "fingerprint bigint")
    thresholds = pigeonhole.ProbePlan.fit(df, 1).thresholds(np.array(values))
    assert (np.sort(thresholds, axis=0).T == [-1, -1, 1]).all()
    value_set = set(values)
    neighbours = [
        (value, value ^ 1 << bit)
        for value in values
        for bit in range(16)
        if value ^ 1 << bit in value_set
    ]
    assert reference_components(
        values, pigeonhole.find_hamming_edges(df, 1).collect()
    ) == reference_components(values, neighbours)


def test_threshold_allocation_minimizes_cost():
    costs = np.random.default_rng(0).random((4, 50, 4)).cumsum(axis=2)
    allocation = pigeonhole.find_min_cost_allocation(costs)
    candidates = [units for units in product(range(4), repeat=4) if sum(units) == 3]
    for row in range(50):
        assert tuple(allocation[:, row]) == min(
            candidates, key=lambda units: costs[range(4), row, units].sum()
        )


def test_correlated_bits_share_a_partition():
    bits = np.random.default_rng(0).integers(0, 2, (2000, 64)).astype(float)
    bits[:, [9, 30, 63]] = bits[:, [2]]
    partitions = pigeonhole.group_correlated_bits(bits.T @ bits / len(bits), 4)
    assert sorted(np.concatenate(partitions)) == list(range(64))
    assert any({2, 9, 30, 63} <= set(partition) for partition in partitions)


def expected_groups(rows):
    fingerprints = [reference_simhash(row[1]) for row in rows]
    components = reference_components(
        fingerprints, find_close_pairs(set(fingerprints), 2)
    )
    min_doc_ids = {
        value: min(
            (
                row[0]
                for row, fp in zip(rows, fingerprints)
                if fp in members and row[0] is not None
            ),
            default=None,
        )
        for value, members in components.items()
    }
    return [
        (row[0], value, min_doc_ids[value]) for row, value in zip(rows, fingerprints)
    ]


def test_sample_documents_match_brute_force(spark, small_tables):
    expected = expected_groups(
        read_table(spark, small_tables, "documents").select("doc_id", "text").collect()
    )
    assert any(doc_id != group_id for doc_id, _, group_id in expected)
    assert_rows(
        simhash_groups(spark, small_tables),
        [(doc_id, f"{value:016x}", group_id) for doc_id, value, group_id in expected],
    )


def test_edge_case_documents_match_brute_force(odd_docs):
    expected = expected_groups(corpus.make_edge_case_documents())
    assert_rows(
        near_duplicate_groups(odd_docs),
        [(doc_id, signed(value), group_id) for doc_id, value, group_id in expected],
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark, odd_docs):
    long_text = corpus.make_random_text(1, words=60_000)
    duplicates = [
        corpus.make_document(200, f"{long_text} edited"),
        *(corpus.make_document(300 + n, "ONE") for n in range(100)),
    ]
    deduped_df = drop_near_duplicates(
        odd_docs.union(corpus.with_conflicting_columns(corpus.table(spark, duplicates)))
    )
    expected = {
        row
        for row in corpus.make_edge_case_documents()
        if row[0] == 0 or corpus.split_words(row[1])
    }
    assert deduped_df.columns == odd_docs.columns
    assert_rows(
        deduped_df, [(*row, *corpus.CONFLICTING_COLUMN_NAMES) for row in expected]
    )


def test_empty_corpus_returns_no_groups(no_docs):
    assert (
        near_duplicate_groups(no_docs).isEmpty()
        and drop_near_duplicates(no_docs).isEmpty()
    )
