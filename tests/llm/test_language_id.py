"""Tests for Viterbi decoding, mixed-language spans and held-out accuracy."""

from itertools import pairwise, product

import numpy as np
import pytest

from tests.helpers import assert_rows
from tests.llm import corpus
from tillwatch.llm import language_id
from tillwatch.llm.language_id import LanguageIdentifier, decode_viterbi_spans
from tillwatch.llm.queries import language_spans
from tillwatch.sources.tables import read_table

# Alphabets for three synthetic languages.
ALPHABETS = {"soft": "aeilmno", "hard": "aäkrtuz", "eastern": "абвгдео"}


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        corpus.make_document(0, corpus.make_random_text(0, 2000, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
    ]
    return LanguageIdentifier.fit(corpus.table(spark, rows))


@pytest.mark.parametrize("penalty", [0.0, 0.7, 50.0])
def test_viterbi_path_matches_brute_force(penalty):
    lengths = np.array([5, 0, 1, 7, 3])
    scores = np.random.default_rng(0).normal(size=(lengths.sum(), 3))
    span_starts, span_states = decode_viterbi_spans(scores, lengths, penalty)
    paths = np.split(
        span_states.repeat(np.diff([*span_starts, len(scores)])), lengths.cumsum()[:-1]
    )
    for path, doc_scores in zip(paths, np.split(scores, lengths.cumsum()[:-1])):
        path_scores = {
            candidate: doc_scores[range(len(doc_scores)), candidate].sum()
            - penalty * sum(prev != curr for prev, curr in pairwise(candidate))
            for candidate in product(range(3), repeat=len(doc_scores))
        }
        assert tuple(path) == max(path_scores, key=path_scores.get)


def test_splits_mixed_text_at_language_boundaries(spark, identifier):
    word_counts = {"soft": 10, "hard": 30, "eastern": 1}
    segments = [
        (lang, corpus.make_random_text(7, n_words, ALPHABETS[lang]))
        for lang, n_words in word_counts.items()
    ]
    segments.append(("soft", segments[0][1].upper()))
    text = "😀 " + ", 42: ".join(segment for _, segment in segments)
    (result,) = identifier.identify(corpus.make_documents_df(spark, [text])).collect()
    assert [
        (span.lang, text[span.start : span.end]) for span in result.spans
    ] == segments
    letter_fraction = sum(map(str.isalpha, segments[1][1])) / sum(
        map(str.isalpha, text)
    )
    assert (result.lang_pred, result.score) == ("hard", pytest.approx(letter_fraction))


def test_switch_penalty_suppresses_short_foreign_span_unless_script_differs(
    spark, identifier
):
    texts = [f"lemon melon {word} lime" for word in ("uz", "да")]
    result_rows = (
        identifier.identify(corpus.make_documents_df(spark, texts))
        .orderBy("doc_id")
        .collect()
    )
    assert [[span.lang for span in row.spans] for row in result_rows] == [
        ["soft"],
        ["soft", "eastern", "soft"],
    ]


def test_unknown_script_gives_uniform_language_probabilities(spark, identifier):
    assert_rows(
        identifier.identify(corpus.make_documents_df(spark, ["中"])).select(
            "lang_pred", "score"
        ),
        [("eastern", 1 / 3)],
    )


def test_edge_case_documents_are_undetermined_iff_they_have_no_letters(odd_docs):
    result_df = (
        LanguageIdentifier.fit(odd_docs)
        .identify(odd_docs)
        .select("doc_id", "lang_pred", "score", "found")
    )
    letter_flags = [
        (row[0], any(map(str.isalpha, row[1] or "")))
        for row in corpus.make_edge_case_documents()
    ]
    assert_rows(
        result_df,
        [
            (doc_id, "en" if has_letter else "und", float(has_letter), "found")
            for doc_id, has_letter in letter_flags
        ],
    )


def test_empty_training_set_predicts_undetermined(spark, no_docs):
    untrained = LanguageIdentifier.fit(no_docs)
    result_df = untrained.identify(corpus.make_documents_df(spark, ["words"]))
    assert_rows(result_df.select("lang_pred", "score", "spans"), [("und", 0.0, [])])
    assert untrained.identify(no_docs).isEmpty()


def test_fit_rejects_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_LANGUAGES", 1)
    with pytest.raises(ValueError, match="more than 1 languages"):
        LanguageIdentifier.fit(
            corpus.table(
                spark,
                [
                    corpus.make_document(1, "a", "one"),
                    corpus.make_document(2, "b", "other"),
                ],
            )
        )


def test_identifies_language_of_held_out_documents(spark, medium_tables):
    labelled_df = language_spans(spark, medium_tables).join(
        read_table(spark, medium_tables, "documents"), "doc_id"
    )
    held_out_pdf = (
        labelled_df.where("held_out").select("lang", "lang_pred", "score").toPandas()
    )
    assert (
        held_out_pdf.lang == held_out_pdf.lang_pred
    ).mean() > 0.95 and held_out_pdf.score.between(0, 1).all()
