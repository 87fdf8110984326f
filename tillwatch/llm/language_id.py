"""Span-level language identification.

A word is a run of letters in a single script. Languages that do not use that script are excluded, and the rest are
scored by the log-likelihood of the word's character unigrams and trigrams. Viterbi decoding then labels the words to
maximize the total log-likelihood minus a penalty for each language switch.

Null texts and texts without letters are labelled ``und`` with a score of 0, as is every text if the model has no
languages. Rows with a null ``lang`` are excluded from training. Long texts are not truncated, duplicate rows are each
counted, and ties go to the language that sorts first. Empty input produces an empty result.
"""

import sys
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, make_valid_utf8

from tillwatch.llm.batches import (
    to_list_array,
    to_struct_array,
    map_text,
    positions_in_groups,
    aggregate_counts,
    slice_texts,
)
from tillwatch.llm.documents import pack_row, unpack_row

UNDETERMINED = "und"
SWITCH_PENALTY = 40.0

# The model stores one value per language and bucket, so these limits cap it at 32 MB.
MAX_LANGUAGES = 256
BUCKET_BITS = 15

# A language is a candidate for a script if that script accounts for at least this fraction of its letters.
MIN_SCRIPT_SHARE = 0.01

# The main Unicode blocks of widely used scripts. Letters from all other blocks share one fallback script.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x02AF), (0x1E00, 0x1EFF)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x137F)],
    "Kana": [(0x3040, 0x30FF)],
    "Han": [(0x3400, 0x9FFF), (0x20000, 0x323AF)],
}

_BUCKETS = 2**BUCKET_BITS
_SCRIPTS = len(SCRIPT_RANGES) + 2
_EXCLUDED_SCORE = -1e9
_RESULT_DDL = "lang_pred string, score double, spans array<struct<start bigint, end bigint, lang string>>"


@dataclass(frozen=True)
class _Words:
    """Words in a chunk of texts: text index, offset, script and length per word; unigram and trigram buckets per letter."""

    owner: np.ndarray
    start: np.ndarray
    script: np.ndarray
    size: np.ndarray
    buckets: tuple[np.ndarray, np.ndarray]

    @classmethod
    def of(cls, texts: pa.Array, script_table: np.ndarray) -> "_Words":
        lowercased = pc.utf8_lower(texts.fill_null("")).to_pylist()
        code_points = np.frombuffer(
            " ".join(["", *lowercased, ""]).encode("utf-32-le"), "<u4"
        )
        text_starts = np.cumsum([1, *(len(text) + 1 for text in lowercased)])
        script_ids = script_table[code_points]
        boundaries = np.flatnonzero(script_ids[1:] != script_ids[:-1]) + 1
        is_word_start = script_ids[boundaries[:-1]] > 0
        word_starts = boundaries[:-1][is_word_start]
        word_lengths = np.diff(boundaries)[is_word_start]
        text_idx = np.searchsorted(text_starts, word_starts, side="right") - 1

        letters = code_points * (script_ids > 0)
        # Multiplicative hashing with three arbitrary odd constants.
        unigrams = letters[1:-1] * np.uint32(0x9E3779B1)
        trigrams = (
            letters[:-2] * np.uint32(0x85EBCA77)
            + ~unigrams
            + letters[2:] * np.uint32(0xC2B2AE3D)
        )
        is_letter = script_ids[1:-1] > 0
        buckets = tuple(
            (hashes[is_letter] >> (32 - BUCKET_BITS)).astype(np.intp)
            for hashes in (unigrams, trigrams)
        )
        return cls(
            text_idx,
            word_starts - text_starts[text_idx],
            script_ids[word_starts],
            word_lengths,
            buckets,
        )


@dataclass(frozen=True)
class LanguageIdentifier:
    """Character n-gram model with each language's ``log_probability`` per bucket and ``candidate`` flag per script."""

    languages: list[str]
    log_probability: np.ndarray
    candidate: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame) -> "LanguageIdentifier":
        """Fit the model from the character unigram and trigram counts of every ``text`` with a non-null ``lang``."""
        labelled_df = docs.filter(isnotnull("lang")).select(
            "lang", make_valid_utf8("text").alias("text")
        )
        labels = sorted(
            row.lang
            for row in labelled_df.select("lang")
            .distinct()
            .limit(MAX_LANGUAGES + 1)
            .collect()
        )
        if len(labels) > MAX_LANGUAGES:
            raise ValueError(f"there are more than {MAX_LANGUAGES} languages")
        script_table_bc = docs.sparkSession.sparkContext.broadcast(
            _build_script_table()
        )

        def update_counts(counts: np.ndarray, batch: pa.RecordBatch) -> None:
            for label in batch["lang"].unique().to_pylist():
                texts = batch["text"].filter(pc.equal(batch["lang"], label))
                lang_counts = counts[labels.index(label)]
                for chunk in slice_texts(texts):
                    words = _Words.of(texts[chunk], script_table_bc.value)
                    lang_counts[:_BUCKETS] += sum(
                        np.bincount(buckets, minlength=_BUCKETS)
                        for buckets in words.buckets
                    )
                    lang_counts[_BUCKETS:] += np.bincount(
                        words.script, words.size, _SCRIPTS
                    ).astype(np.int64)

        counts = aggregate_counts(
            labelled_df, update_counts, (len(labels), _BUCKETS + _SCRIPTS)
        )
        has_counts = counts.any(axis=1)
        ngram_counts, script_counts = np.split(counts[has_counts], [_BUCKETS], axis=1)
        is_candidate = script_counts >= MIN_SCRIPT_SHARE * script_counts.sum(
            axis=1, keepdims=True
        )
        # Use the same probability floor for all languages so unseen n-grams do not favour the one with the least data.
        probs = (
            0.99 * ngram_counts / ngram_counts.sum(axis=1, keepdims=True)
            + 0.01 / _BUCKETS
        )
        languages = [
            label for label, has_letters in zip(labels, has_counts) if has_letters
        ]
        return cls(
            languages,
            np.log(probs).astype(np.float32),
            is_candidate | ~is_candidate.any(axis=0),
        )

    def identify(
        self, docs: DataFrame, switch_penalty: float = SWITCH_PENALTY
    ) -> DataFrame:
        """Add ``lang_pred``, ``score`` and ``spans`` based only on ``text``, replacing any columns with those names.

        A span's ``start`` and ``end`` are 0-based code point offsets at word boundaries. ``lang_pred`` is the language
        whose spans cover the most letters. ``score`` is the fraction of letters in those spans multiplied by the
        probability that the spans are in that language.
        """
        model_bc = docs.sparkSession.sparkContext.broadcast(
            (self, _build_script_table())
        )
        prediction = map_text(
            make_valid_utf8("text"),
            lambda texts: _identify_languages(texts, *model_bc.value, switch_penalty),
            _RESULT_DDL,
            max_bytes=2**24 // max(len(self.languages), 8),
        )
        return unpack_row(
            pack_row(docs, prediction.alias("found")).select("row", "found.*"),
            "lang_pred",
            "score",
            "spans",
        )


def decode_viterbi_spans(
    scores: np.ndarray, lengths: np.ndarray, switch_penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Run Viterbi decoding on ``scores``, whose rows are concatenated sequences of the given ``lengths``.

    Returns the start row and state of each run of identical states, in row order.
    """
    # Pack the sequences in time-major order, longest first, so the active ones form a prefix at every timestep.
    timestep = positions_in_groups(lengths)
    step_offsets = np.concatenate([[0], np.bincount(timestep).cumsum()])
    packed_idx = step_offsets[timestep] + np.argsort(
        np.argsort(-lengths, kind="stable")
    ).repeat(lengths)
    relative_scores = np.empty_like(scores)
    relative_scores[packed_idx] = scores
    previous = np.zeros((len(lengths), scores.shape[1]))
    for start, end in pairwise(step_offsets.tolist()):
        current = relative_scores[start:end]
        current += np.maximum(previous[: end - start], -switch_penalty)
        current -= np.maximum.reduce(current, axis=1, keepdims=True)
        previous = current
    relative_scores = relative_scores[packed_idx]

    # Backtrack: extend each run until its state's score is more than the switch penalty below the best score.
    is_run_start = (timestep == 0)[:, None] | (
        np.roll(relative_scores, 1, axis=0) < -switch_penalty
    )
    run_start = np.maximum.accumulate(
        np.where(is_run_start, np.arange(len(timestep))[:, None], 0), axis=0
    )
    state_at_start = np.full(len(timestep), -1)
    ends = lengths.cumsum()[lengths > 0] - 1
    while len(ends):
        states = relative_scores[ends].argmax(axis=1)
        starts = run_start[ends, states]
        state_at_start[starts] = states
        ends = starts[timestep[starts] > 0] - 1
    return np.flatnonzero(state_at_start >= 0), state_at_start[state_at_start >= 0]


def _build_script_table() -> np.ndarray:
    """Build a lookup table from code point to script id, with 0 for non-letters."""
    script_table = np.ones(sys.maxunicode + 1, np.uint8)
    for script_id, ranges in enumerate(SCRIPT_RANGES.values(), start=2):
        for first, last in ranges:
            script_table[first : last + 1] = script_id
    return script_table * np.strings.isalpha(
        np.arange(len(script_table), dtype=np.uint32).view("U1")
    )


def _identify_languages(
    texts: pa.Array,
    model: LanguageIdentifier,
    script_table: np.ndarray,
    switch_penalty: float,
) -> pa.StructArray:
    # Extract no words if the model has no languages.
    words = _Words.of(texts if model.languages else texts[:0], script_table)
    word_offsets = words.size.cumsum() - words.size
    scores = np.full((len(words.size), max(len(model.languages), 1)), _EXCLUDED_SCORE)
    for lang_idx, log_probs in enumerate(model.log_probability):
        log_likelihood = np.add.reduceat(
            log_probs[words.buckets[0]] + log_probs[words.buckets[1]], word_offsets
        )
        scores[:, lang_idx] = np.where(
            model.candidate[lang_idx, words.script], log_likelihood, _EXCLUDED_SCORE
        )

    first_word, span_lang = decode_viterbi_spans(
        scores, np.bincount(words.owner, minlength=len(texts)), switch_penalty
    )
    last_word = np.append(first_word, len(scores))[1:] - 1
    text_idx = words.owner[first_word]
    letter_counts, lang_scores = np.zeros((2, len(texts), scores.shape[1]))
    np.add.at(
        letter_counts, (text_idx, span_lang), np.add.reduceat(words.size, first_word)
    )
    dominant_lang = letter_counts.argmax(axis=1)
    is_dominant = span_lang == dominant_lang[text_idx]
    np.add.at(
        lang_scores,
        text_idx[is_dominant],
        np.add.reduceat(scores, first_word)[is_dominant],
    )
    confidence = np.exp(
        lang_scores[np.arange(len(texts)), dominant_lang]
        - np.logaddexp.reduce(lang_scores, axis=1)
    )

    labels = pa.array([*model.languages, UNDETERMINED])
    spans = to_struct_array(
        start=words.start[first_word],
        end=words.start[last_word] + words.size[last_word],
        lang=labels.take(span_lang),
    )
    return to_struct_array(
        lang_pred=labels.take(
            np.where(letter_counts.any(axis=1), dominant_lang, len(model.languages))
        ),
        score=confidence
        * letter_counts.max(axis=1)
        / np.maximum(letter_counts.sum(axis=1), 1),
        spans=to_list_array(spans, np.bincount(text_idx, minlength=len(texts))),
    )
