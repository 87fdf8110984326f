"""Tests for importance weights and Gumbel top-k sampling."""

import math
from collections import Counter
from itertools import pairwise

import pytest

from tests.helpers import assert_rows
from tests.llm import corpus
from tillwatch.llm.importance import BUCKETS, ImportanceModel
from tillwatch.llm.queries import importance_sample
from tillwatch.sources.tables import read_table


def test_weights_are_ratios_of_smoothed_ngram_probabilities(spark):
    def extract_ngrams(text):
        tokens = text.lower().replace(",", " ,").split()
        return [*tokens, *pairwise(tokens)]

    raw = ["Good, plain words", "plain good", "odd odd odd"]
    target = ["good, plain words"] * 500
    raw_counts, target_counts = (
        Counter(ngram for text in texts for ngram in extract_ngrams(text))
        for texts in (raw, target)
    )

    def log_ratio(ngram):
        raw_prob = (raw_counts[ngram] + 1) / (raw_counts.total() + BUCKETS)
        return math.log(
            (target_counts[ngram] + BUCKETS * raw_prob)
            / (target_counts.total() + BUCKETS)
            / raw_prob
        )

    docs = corpus.make_documents_df(spark, raw)
    result_df = ImportanceModel.fit(
        corpus.make_documents_df(spark, target), docs
    ).resample(docs, k=1)
    expected = [
        (
            i,
            len(extract_ngrams(text)),
            sum(map(log_ratio, extract_ngrams(text))),
            i == 0,
        )
        for i, text in enumerate(raw)
    ]
    assert_rows(result_df.drop("draw"), expected)


def test_samples_documents_in_proportion_to_weight(spark):
    docs = corpus.make_documents_df(spark, ["heavy", "light"] * 10_000)
    model = ImportanceModel.fit(
        corpus.make_documents_df(spark, ["heavy", "heavy", "heavy", "light"] * 5000),
        docs,
        buckets=64,
    )
    selected = model.resample(docs, k=1000).where("selected").collect()
    assert sorted(row.draw for row in selected) == list(range(1, 1001))
    assert sum(row.doc_id % 2 == 0 for row in selected) == pytest.approx(750, abs=45)


def test_preserves_edge_case_rows_and_never_selects_blank_documents(odd_docs):
    model = ImportanceModel.fit(odd_docs.where("source = 'web'"), odd_docs)
    result_rows = model.resample(odd_docs, k=1000).collect()
    expected = [
        (row[0], bool(corpus.split_words(row[1])))
        for row in corpus.make_edge_case_documents()
    ]
    assert_rows([(row.doc_id, row.selected) for row in result_rows], expected)
    assert_rows(model.resample(odd_docs.repartition(5), k=1000), result_rows)


def test_sampling_favours_high_quality_held_out_documents(spark, large_tables):
    docs = read_table(spark, large_tables, "documents")
    labels = read_table(spark, large_tables, "labels")
    target_df = docs.join(
        labels.where("quality = 1 AND toxic = 0 AND doc_id % 2 = 0"), "doc_id", "semi"
    )
    held_out_df = (
        ImportanceModel.fit(target_df, docs)
        .resample(docs, k=7500)
        .join(labels, "doc_id")
        .where("doc_id % 2 = 1")
    )
    low_quality_rate, high_quality_rate = (
        held_out_df.where("toxic = 0").toPandas().groupby("quality").selected.mean()
    )
    assert low_quality_rate < 0.15 and high_quality_rate > 0.8


def test_query_selection_rate_matches_high_quality_non_toxic_fraction(
    spark, medium_tables
):
    labels = read_table(spark, medium_tables, "labels").toPandas()
    result_pdf = importance_sample(spark, medium_tables).toPandas()
    assert result_pdf.selected.sum() == round(
        len(result_pdf) * ((labels.quality == 1) & (labels.toxic == 0)).mean()
    )


def test_empty_target_gives_uniform_weights(spark, no_docs):
    docs = corpus.make_documents_df(spark, ["some words", "others"])
    model = ImportanceModel.fit(no_docs, docs)
    assert_rows(
        model.resample(docs, k=1).select("log_weight", "selected"),
        [(0.0, True), (0.0, False)],
    )
    assert ImportanceModel.fit(no_docs, no_docs).resample(no_docs, k=1).isEmpty()
