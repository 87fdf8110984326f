"""Tests for the multi-level line index and frequent-line removal."""

import re
from collections import Counter

import pandas as pd
import pytest

from tests.helpers import assert_rows, get_physical_plan
from tests.llm import corpus
from tillwatch.llm.line_dedup import drop_frequent_lines, hash_lines, remove_lines
from tillwatch.llm.line_index import LineIndex
from tillwatch.sources import files


def expected_rows(rows, min_documents):
    def normalize(line):
        return line.encode().strip().lower()

    documents = {row[:2] for row in rows}
    doc_frequencies = Counter(
        key
        for _, text in documents
        for key in set(map(normalize, (text or "").split("\n")))
    )
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if not normalize(line) or doc_frequencies[normalize(line)] < min_documents
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


@pytest.mark.parametrize(("min_documents", "batches"), [(10, 4), (2, 1), (1, 2)])
def test_edge_case_documents_match_brute_force(odd_docs, min_documents, batches):
    cleaned_df = drop_frequent_lines(odd_docs, min_documents, batches)
    assert cleaned_df.columns == [*odd_docs.columns, "n_lines"]
    expected = [
        (*row, "dropped")
        for row in expected_rows(corpus.make_edge_case_documents(), min_documents)
    ]
    assert_rows(
        cleaned_df.select("doc_id", "text", "n_lines", "n_dropped", "dropped"), expected
    )
    assert not re.search(
        "Python|Arrow|Pandas|ExistingRDD", get_physical_plan(cleaned_df)
    )


def test_threshold_is_inclusive_and_case_folding_is_ascii_only(spark):
    texts = ["Menu\nÉté\nmenu", " MENU\t\nété\npair", "menu\nété\npair\npair"]
    cleaned_df = drop_frequent_lines(
        corpus.make_documents_df(spark, texts), min_documents=3, batches=2
    )
    assert_rows(
        cleaned_df.select("text"), [("Été",), ("été\npair",), ("été\npair\npair",)]
    )


def test_empty_input_returns_no_rows(no_docs):
    assert drop_frequent_lines(no_docs).isEmpty()


def make_batch(spark, batch_id):
    """Build three documents that share a banner line. The first also has a footer common to all batches."""
    texts = [
        f"banner\nown {batch_id} {i}" + ("\nfooter" if i == 0 else "") for i in range(3)
    ]
    return corpus.table(
        spark,
        [corpus.make_document(3 * batch_id + i, text) for i, text in enumerate(texts)],
    )


def test_runs_are_sorted_and_compacted_and_exclude_known_frequent_lines(
    spark, tmp_path
):
    index = LineIndex(spark, str(tmp_path), min_documents=3, fanout=2)
    levels = []
    for batch_id in range(5):
        index.add(hash_lines(make_batch(spark, batch_id)), f"day-{batch_id}")
        levels.append(sorted(index.manifest()["levels"].values()))
        assert index.frequent().count() == (1 if batch_id < 2 else 2)
    assert levels == [[0], [1], [0, 1], [2], [0, 2]]

    latest_run = min(index.manifest()["levels"].items(), key=lambda run: run[1])[0]
    assert len(pd.read_parquet(tmp_path / "runs" / latest_run)) == 3
    assert all(
        pd.read_parquet(file).high.is_monotonic_increasing
        for file in tmp_path.glob("runs/*/part-*")
    )
    assert "Exchange" not in get_physical_plan(index.frequent())
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("line_run")
    ]

    first_batch_df = make_batch(spark, 0)
    cleaned_df = remove_lines(
        first_batch_df, hash_lines(first_batch_df), index.frequent()
    )
    assert_rows(cleaned_df.select("text"), [(f"own 0 {i}",) for i in range(3)])


def test_adding_batch_is_idempotent_after_failure(spark, tmp_path, failing):
    index = LineIndex(spark, str(tmp_path), min_documents=4)
    lines_df = hash_lines(make_batch(spark, 0))
    with failing(files, "write_note"):
        index.add(lines_df, "first")
    assert index.frequent().isEmpty()
    for _ in range(2):
        index.add(lines_df, "first")
    assert index.frequent().isEmpty() and index.manifest()["batches"] == ["first"]
    with pytest.raises(ValueError, match="stops counting at 4"):
        LineIndex(spark, str(tmp_path), min_documents=5).frequent()
