"""Heuristic quality rules, run as a cascade that short-circuits at the first rule to reject a document.

Each rule is profiled on a sample, and the rules run in descending order of rejections per second. The order affects
the cost and which rule a rejection is attributed to, but never which documents are kept.

A null text is treated as empty, so it has no words and is rejected. Long texts are not truncated. Each row is
evaluated on its text alone, regardless of other columns or duplicates. Empty input produces an empty result.
"""

import time
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    isnull,
    lit,
    octet_length,
    regexp_count,
    size,
    split,
    when,
)

from tillwatch.llm.batches import to_struct_array, map_text
from tillwatch.llm.documents import WORD, pack_row, text_or_empty, unpack_row

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SAMPLE_DOCUMENTS = 2000

# Timings below this are noise.
_MIN_SECONDS = 0.005


@dataclass(frozen=True)
class RuleProfile:
    """A rule's results on the sample: the fraction of documents it rejects, and the seconds it adds to a scan."""

    name: str
    selectivity: float
    seconds: float


def base_rules() -> dict[str, Column]:
    """Return the baseline rules for any text: at least ten words, with at most 20% of them in repeated passages."""
    return {
        "too_short": col("n_words") < 10,
        "repeated_passages": 100 * col("n_repeat_words") > 20 * col("n_words"),
    }


def standard_rules() -> dict[str, Column]:
    """Return rules for prose in any language with space-delimited words, based on Rae et al., "Gopher", 2021.

    Each rule is a predicate on ``text`` and the ``MEASURES`` that is true for the documents it rejects.
    """
    n_words = col("n_words")
    word_chars = col("word_chars")
    n_lines = size(_non_blank_lines())
    return base_rules() | {
        "odd_word_length": ~word_chars.between(3 * n_words, 12 * n_words),
        "symbols": col("n_symbols") > 0.1 * n_words,
        "repeated_lines": (col("n_dup_lines") > 2)
        & (col("n_dup_lines") > 0.4 * n_lines),
        "few_letters": _count_matches(r"[^\p{L}\p{M}\x20\x09-\x0D]") > 0.5 * word_chars,
        "shouting": _count_matches(r"\p{Lu}") > 0.5 * word_chars,
        "bullet_list": _count_matches(r"(?m)^[ \t]*+[-*•]") > 0.9 * n_lines,
        "cut_off_lines": _count_matches(r"(?m)(?:\.\.\.|…)[ \t]*+$") > 0.3 * n_lines,
    }


def evaluate_quality(
    docs: DataFrame,
    rules: Mapping[str, Column] | None = None,
    sample_size: int = SAMPLE_DOCUMENTS,
) -> DataFrame:
    """Add the ``MEASURES``, a ``kept`` flag and the ``rejected_by`` rule name, overwriting columns with those names.

    ``word_chars`` counts the code points in words, ``n_symbols`` the characters in ``#*$%&|<>``, ``n_dup_lines`` the
    non-blank lines that duplicate an earlier line, and ``n_repeat_words`` the words covered by repeated 5-grams.
    """
    evaluated = _with_measures(docs).withColumn(
        "rejected_by", _first_failed_rule(docs, rules, sample_size)
    )
    return unpack_row(
        evaluated.withColumn("kept", isnull("rejected_by")),
        *MEASURES,
        "kept",
        "rejected_by"
    )


def drop_low_quality(
    docs: DataFrame,
    rules: Mapping[str, Column] | None = None,
    sample_size: int = SAMPLE_DOCUMENTS,
) -> DataFrame:
    """Return the rows that pass every rule, with all columns unchanged."""
    return unpack_row(
        _with_measures(docs).filter(
            isnull(_first_failed_rule(docs, rules, sample_size))
        )
    )


def profile_rules(
    docs: DataFrame, rules: Mapping[str, Column], sample_size: int = SAMPLE_DOCUMENTS
) -> list[RuleProfile]:
    """Profile each rule separately on about ``sample_size`` documents, and sort by descending rejections per second."""
    fraction = min(1.0, sample_size / max(docs.count(), 1))
    # Use a single partition so that the elapsed time reflects a rule's full cost.
    sample = (
        _with_word_measures(docs.select("text").sample(fraction, seed=0))
        .drop("row")
        .repartition(1)
        .cache()
    )

    def profile_predicate(predicate: Column) -> tuple[float, float]:
        query = _with_line_measures(sample).select(predicate.eqNullSafe(True))
        start_time = time.perf_counter()
        is_rejected = query.toArrow()[0]
        return pc.mean(is_rejected).as_py() or 0.0, time.perf_counter() - start_time

    try:
        scan_seconds = min(
            profile_predicate(octet_length("text") == 0)[1] for _ in range(3)
        )
        results = {
            name: profile_predicate(predicate) for name, predicate in rules.items()
        }
    finally:
        sample.unpersist()
    profiles = [
        RuleProfile(name, selectivity, max(seconds - scan_seconds, _MIN_SECONDS))
        for name, (selectivity, seconds) in results.items()
    ]
    return sorted(
        profiles, key=lambda rule: (-rule.selectivity / rule.seconds, rule.seconds)
    )


def _first_failed_rule(
    docs: DataFrame, rules: Mapping[str, Column] | None, sample_size: int
) -> Column:
    """Return the name of the first rule that rejects the row. Spark short-circuits the remaining rules."""
    rules = standard_rules() if rules is None else rules
    ordered_checks = [
        when(rules[rule.name], rule.name)
        for rule in profile_rules(docs, rules, sample_size)
    ]
    return coalesce(*ordered_checks, lit(None).cast("string"))


def _with_measures(docs: DataFrame) -> DataFrame:
    return _with_line_measures(_with_word_measures(docs))


def _with_word_measures(docs: DataFrame) -> DataFrame:
    """Add the word-level measures, splitting the text into words once for all rules."""
    measures = map_text(
        col("text"),
        _measure_words,
        "n_words bigint, word_chars bigint, n_repeat_words bigint",
    )
    return pack_row(
        docs, text_or_empty().alias("text"), measures.alias("words")
    ).select("row", "text", "words.*")


def _with_line_measures(docs: DataFrame) -> DataFrame:
    n_dup_lines = size(_non_blank_lines()) - size(array_distinct(_non_blank_lines()))
    return docs.withColumns(
        {
            "n_symbols": _count_matches("[#*$%&|<>]"),
            "n_dup_lines": n_dup_lines.cast("long"),
        }
    )


def _non_blank_lines() -> Column:
    return F.filter(split("text", "\n"), lambda line: line.rlike(WORD))


def _count_matches(pattern: str) -> Column:
    return regexp_count("text", lit(pattern)).cast("long")


def _measure_words(texts: pa.Array) -> pa.StructArray:
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.not_equal(tokens.flatten(), "")
    words = tokens.flatten().filter(is_word)
    doc_indices = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
    return to_struct_array(
        n_words=np.bincount(doc_indices, minlength=len(texts)),
        word_chars=np.bincount(
            doc_indices, pc.utf8_length(words).to_numpy(), len(texts)
        ).astype(np.int64),
        n_repeat_words=np.bincount(
            doc_indices[_in_repeated_run(words, doc_indices)], minlength=len(texts)
        ),
    )


def _in_repeated_run(
    words: pa.Array, doc_indices: np.ndarray, n: int = 5
) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that occurs more than once in the same document."""
    word_ids = words.dictionary_encode().indices.to_numpy()
    starts = np.flatnonzero(doc_indices[n - 1 :] == doc_indices[: 1 - n])
    ngrams = np.stack(
        [
            doc_indices[starts].astype(np.int32),
            *(word_ids[starts + offset] for offset in range(n)),
        ],
        axis=1,
    )
    ngram_bytes = pa.Array.from_buffers(
        pa.binary(4 * (n + 1)), len(ngrams), [None, pa.py_buffer(ngrams.ravel())]
    )
    ngram_ids = ngram_bytes.dictionary_encode().indices.to_numpy()
    repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    covered = np.zeros(len(words), bool)
    for offset in range(n):
        covered[repeated_starts + offset] = True
    return covered
