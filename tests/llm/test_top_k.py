"""Tests for histogram-based top-k selection against a brute-force reference."""

import math
import random

import pytest
from pyspark.sql.functions import col

from tests.helpers import assert_rows
from tests.llm import corpus
from tillwatch.llm.top_k import quantize, top_k
from tillwatch.sources.tables import local_table


def vectors(spark, rows):
    return corpus.with_conflicting_columns(
        local_table(spark, rows, "vec_id bigint, vector array<bigint>").repartition(3)
    )


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries:
        scored = [
            (-math.sumprod(query[: len(vector)], vector[: len(query)]), vec_id)
            for vec_id, vector in candidates
        ]
        top_matches = sorted(pair for pair in scored if pair[1] != query_id)[:k]
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(top_matches, 1)
        )


@pytest.mark.parametrize("spread", [1, 300, 2**29])
def test_results_are_exact_with_ties_duplicates_and_large_scores(spark, spread):
    rng = random.Random(spread)
    duplicate = [spread] * 4
    ids = [-(2**63), 2**63 - 1, *rng.sample(range(-(10**6), 10**6), 400)]
    rows = [
        (
            vec_id,
            (
                duplicate
                if rng.random() < 1 / 3
                else [rng.randint(-spread, spread) for _ in duplicate]
            ),
        )
        for vec_id in ids
    ]
    actual = top_k(vectors(spark, rows[:20]), vectors(spark, rows), k=5)
    assert_rows(actual, brute_force_top_k(rows[:20], rows, 5))


@pytest.mark.parametrize("k", [2, 50])
def test_handles_edge_case_vectors_and_skips_rows_with_nulls(spark, k):
    valid_rows = [
        (1, [0, 0]),
        (2, []),
        (3, [5]),
        (4, [1, -2, 3]),
        *[(5, [2, 2])] * 3,
        (6, [-1, -1]),
        (6, [9]),
    ]
    df = vectors(spark, [*valid_rows, (None, [7, 7]), (7, None), (8, [7, None])])
    assert_rows(
        top_k(df, df, k, block_queries=5), brute_force_top_k(valid_rows, valid_rows, k)
    )


def test_large_magnitude_vectors_have_exact_scores(spark):
    queries = [(1, [3, -1]), (2, [-2, 5]), (3, [2**22, 2**22])]
    candidates = [
        *queries,
        (4, [2**40 + 1, 0]),
        (5, [2**45 + 1, -(2**45)]),
        (6, [0, -(2**40)]),
    ]
    assert_rows(
        top_k(vectors(spark, queries), vectors(spark, candidates), k=3),
        brute_force_top_k(queries, candidates, 3),
    )


@pytest.mark.parametrize("k", [1, 3, 5, 9])
def test_overflowing_scores_are_clamped_to_int64_range(spark, k):
    rows = [
        (2, [2**23]),
        (3, [2**60]),
        (4, [2**23 - 1]),
        (5, [0]),
        (6, [-(2**50)]),
        (7, [-(2**23)]),
    ]
    scores = [2**63 - 1, 2**63 - 1, 2**63 - 2**40, 0, -(2**63), -(2**63)]
    expected = [(1, rank, rank + 1, score) for rank, score in enumerate(scores[:k], 1)]
    assert_rows(
        top_k(vectors(spark, [(1, [2**40])]), vectors(spark, rows), k), expected
    )


def test_quantize_floors_components_and_maps_invalid_values_to_null(spark):
    embedding = local_table(
        spark,
        [([0.5, -0.001, None, math.nan, -math.inf, 3e38],)],
        "embedding array<float>",
    )
    assert_rows(
        embedding.select(quantize(col("embedding"), 256)),
        [([128, -1, None, None, None, None],)],
    )


def test_result_is_empty_for_empty_inputs_or_only_self_matches(spark):
    empty_df = vectors(spark, [])
    single_df = vectors(spark, [(1, [1])])
    assert all(
        top_k(*inputs, k=5).isEmpty()
        for inputs in (
            (empty_df, single_df),
            (single_df, empty_df),
            (single_df, single_df),
        )
    )
