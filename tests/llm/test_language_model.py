"""Tests for the log-bilinear network and document scoring."""

import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from tests.helpers import assert_rows
from tests.llm import corpus
from tillwatch.llm.language_model import LanguageModel, LanguageModelSettings
from tillwatch.llm.log_bilinear import NOISE_SAMPLES, LogBilinear
from tillwatch.llm.queries import language_model_scores

TINY_SETTINGS = LanguageModelSettings(
    classes=4, class_size=4, endings=4, head_tokens=20, shard_tokens=20_000
)


@pytest.fixture
def network():
    untrained = LogBilinear.untrained(
        np.arange(1, 7).reshape(2, 3) / 21, context_length=2, dimensions=3, seed=0
    )
    return replace(
        untrained,
        parameters=np.random.default_rng(1).normal(0, 0.5, len(untrained.parameters)),
    )


def test_next_token_probabilities_sum_to_one(network):
    documents = np.array([[4, 1, last_token] for last_token in range(6)])
    scores = network.log_probabilities(documents.ravel(), np.full(6, 3)).reshape(6, 3)
    assert np.exp(scores[:, 2]).sum() == pytest.approx(1, abs=1e-5)
    assert np.ptp(scores[:, :2], axis=0) == pytest.approx(0, abs=1e-6)


def test_contrastive_loss_gradient_matches_finite_differences(network):
    rng = np.random.default_rng(2)
    contexts = rng.integers(0, 7, (2, 1, 5))
    symbols = rng.integers(0, 6, (1, 5))
    noise = rng.integers(0, 6, (1, 4))
    frequencies = np.array([*range(1, 7), 6, 15]) / 21

    def loss(params):
        inputs, weights, outputs = (
            part.reshape(n_rows, -1)
            for part, n_rows in zip(np.split(params, [21, 27]), (7, 2, 8))
        )
        total = 0.0
        for position, symbol in enumerate(symbols[0]):
            predicted = np.append(
                (inputs[contexts[:, 0, position]] * weights).sum(axis=0), 1
            )
            logits = outputs @ predicted - np.log(NOISE_SAMPLES * frequencies)
            total += np.logaddexp(0, -logits[[symbol, 6 + symbol // 3]]).sum()
            total += np.logaddexp(0, logits[[*noise[0], *(6 + noise[0] // 3)]]).sum()
        return total

    deltas = 1e-5 * np.eye(len(network.parameters))
    numerical_gradient = [
        (loss(network.parameters + delta) - loss(network.parameters - delta)) / 2e-5
        for delta in deltas
    ]
    assert network.gradient(contexts, symbols, noise) == pytest.approx(
        numerical_gradient, abs=1e-4
    )


def expected_unigram_scores(train_rows, eval_rows):
    def tokenize(row):
        return [*corpus.split_words(corpus.ascii_lower(row[1])), ""]

    counts = Counter(token for row in train_rows for token in tokenize(row))
    denominator = counts.total() + len(counts) + 1
    for row in eval_rows:
        token_counts = [counts[token] for token in tokenize(row)]
        yield row[0], len(token_counts), sum(map(bool, token_counts)), math.fsum(
            math.log10((count + 1) / denominator) for count in token_counts
        )


def test_head_and_tail_token_counts_are_exact_for_edge_case_documents(odd_docs):
    scores = (
        LanguageModel.fit(odd_docs.where("source = 'books'"), TINY_SETTINGS)
        .score(odd_docs)
        .collect()
    )
    rows = corpus.make_edge_case_documents()
    assert_rows(
        [row[:4] for row in scores],
        expected_unigram_scores([row for row in rows if row[3] == "books"], rows),
    )
    assert all(-math.inf < row.score < 0 for row in scores)


def test_learns_word_order_regardless_of_partitioning(spark):
    cycle = "red green blue black white grey".split() * 10
    starts = random.Random(3).choices(range(6), k=1500)
    docs = corpus.make_documents_df(
        spark, [" ".join(cycle[start : start + 40]) for start in starts]
    )
    model, repartitioned_model = (
        LanguageModel.fit(docs.repartition(n_partitions), TINY_SETTINGS)
        for n_partitions in (1, 5)
    )
    assert np.array_equal(
        model.network.parameters, repartitioned_model.network.parameters
    )
    forward_row, reversed_row = sorted(
        model.score(
            corpus.make_documents_df(spark, [" ".join(cycle), " ".join(cycle[::-1])])
        ).collect()
    )
    assert (
        reversed_row.score
        < reversed_row.base_score
        == pytest.approx(forward_row.base_score)
    )
    assert forward_row.score > forward_row.base_score / 3


def test_network_outperforms_unigram_baseline_on_held_out_documents(
    spark, medium_tables
):
    held_out_pdf = (
        language_model_scores(spark, medium_tables).where("held_out").toPandas()
    )
    assert held_out_pdf.score.sum() > 0.97 * held_out_pdf.base_score.sum()
    assert (held_out_pdf.score > held_out_pdf.base_score).mean() > 0.85


def test_empty_training_set_leaves_all_tokens_out_of_vocabulary(spark, no_docs):
    model = LanguageModel.fit(no_docs, TINY_SETTINGS)
    assert_rows(
        model.score(corpus.make_documents_df(spark, ["new"])).drop("score"),
        [(0, 2, 0, 0.0)],
    )
    assert model.score(no_docs).isEmpty()
