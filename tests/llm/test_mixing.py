"""Tests for source mixing: per-source targets, document positions and output order."""

import re
from collections import Counter

import numpy as np
import pytest

from tests.helpers import assert_rows, get_physical_plan
from tests.llm import corpus
from tillwatch.llm.mixing import Mixture, mix_sources, plan_mix
from tillwatch.llm.queries import curriculum_mix, standard_mixture
from tillwatch.sources.tables import local_table


def schedules(spark, **weights):
    return local_table(spark, weights.items(), "source string, weights array<double>")


def sources(spark, **doc_counts):
    """Build a corpus with the given number of two-word documents per source."""
    names = [name for name, count in doc_counts.items() for _ in range(count)]
    return corpus.table(
        spark,
        [
            corpus.make_document(doc_id, "two words", source=name)
            for doc_id, name in enumerate(names)
        ],
    )


def expected_targets(sizes):
    """Compute the standard mixture's targets by iteratively redistributing the excess from capped sources."""
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, targets = {name: (5, 2, 1)[i % 3] for i, name in enumerate(names)}, {}
    while True:
        remaining = sum(sizes.values()) - sum(targets.values())
        allocations = {
            name: remaining * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        capped = [name for name in allocations if allocations[name] > 3 * sizes[name]]
        if not capped:
            return targets | allocations
        targets |= {name: 3 * sizes[name] for name in capped}
        weights = {
            name: weight for name, weight in weights.items() if name not in capped
        }


def assert_meets_targets(plan):
    sizes = {
        name: sum(row.size for row in plan if row.source == name)
        for name in {row.source for row in plan}
    }
    for name, target in expected_targets(sizes).items():
        source_rows = [row for row in plan if row.source == name]
        assert all(
            row.target == pytest.approx(target) and row.source_size == sizes[name]
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        copy_counts = [len(row.positions) for row in source_rows if row.size]
        assert not copy_counts or max(copy_counts) <= min(min(copy_counts) + 1, 3)


def test_sample_sources_meet_their_targets(spark, medium_tables):
    assert_meets_targets(curriculum_mix(spark, medium_tables).collect())


def test_redistributed_excess_can_cap_another_source(spark):
    docs = sources(spark, a=2, b=15, c=200, d=30, e=20)
    assert_meets_targets(plan_mix(docs, standard_mixture(docs)).collect())


def test_edge_case_documents_meet_targets_regardless_of_partitioning(odd_docs):
    plan = plan_mix(odd_docs, standard_mixture(odd_docs)).collect()
    sizes = [
        (row[0], len(corpus.split_words(row[1])))
        for row in corpus.make_edge_case_documents()
    ]
    assert_rows([(row.doc_id, row.size) for row in plan], sizes)
    assert_meets_targets(plan)
    assert_rows(plan_mix(odd_docs.repartition(7), standard_mixture(odd_docs)), plan)

    mixed = mix_sources(odd_docs, standard_mixture(odd_docs))
    assert mixed.columns == odd_docs.columns and re.search(
        r"rangepartitioning\(position", get_physical_plan(mixed)
    )
    expected = [
        (row.doc_id, position, "size") for row in plan for position in row.positions
    ]
    assert_rows(mixed.select("doc_id", "position", "size"), expected)


def test_each_source_follows_its_weight_schedule(spark):
    weights = {"falling": [2.0, 0.0], "steady": [1.0], "late": [0.0, 0.0, 4.0]}
    docs = sources(spark, falling=100, steady=400, late=100)
    mixed_rows = mix_sources(docs, Mixture(schedules(spark, **weights))).collect()
    assert [row.position for row in mixed_rows] == sorted(
        row.position for row in mixed_rows
    )
    assert Counter(row.epoch for row in mixed_rows) == {0: 400, 1: 200}
    for progress in np.linspace(0, 1, 11):
        counts = Counter(row.source for row in mixed_rows if row.position <= progress)
        expected = {
            "falling": 2 * progress - progress**2,
            "steady": progress,
            "late": 4 * max(progress - 0.5, 0) ** 2,
        }
        assert all(
            abs(counts[name] - 200 * share) <= 0.501 for name, share in expected.items()
        )


def test_unweighted_sources_are_skipped_and_others_capped_at_max_epochs(spark):
    mixture = Mixture(
        schedules(spark, wanted=[1.0], muted=[0.0, 0.0], absent=[9.0]), max_epochs=2
    )
    plan = plan_mix(sources(spark, wanted=1, muted=5, unknown=5), mixture)
    expected = [("wanted", 4.0, 4), ("muted", 0.0, 0), ("unknown", 0.0, 0)]
    assert_rows(plan.select("source", "target", "taken").distinct(), expected)


def test_empty_corpus_returns_empty_mix(no_docs):
    assert mix_sources(no_docs, standard_mixture(no_docs)).isEmpty()
