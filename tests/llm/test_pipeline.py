"""Per-stage and end-to-end tests for the corpus pipeline."""

import re
from collections import Counter

import pytest

import corpus_pipeline
from tests.helpers import assert_rows, get_physical_plan
from tests.llm import corpus
from tillwatch.session import preferring
from tillwatch.sources.scratch import stage

STAGES = dict(corpus_pipeline.STAGES)


@pytest.mark.parametrize(
    ("name", "rows"),
    [("quality_rules", 17), ("line_dedup", 28), ("simhash_near_dedup", 24)],
)
def test_cleaning_stage_handles_edge_cases_and_preserves_columns(
    spark, odd_docs, name, rows
):
    result = stage(STAGES[name](spark, odd_docs, "unused"))
    assert result.dtypes == odd_docs.dtypes and result.count() == rows
    assert all(
        row[4:]
        == (corpus.make_document(0, row.text)[4], *corpus.CONFLICTING_COLUMN_NAMES)
        for row in result.collect()
    )


def test_mixing_and_packing_handle_edge_case_documents(spark, odd_docs):
    mixed = STAGES["source_mixing"](spark, odd_docs, "unused")
    assert mixed.dtypes == odd_docs.dtypes and set() < set(mixed.collect()) <= set(
        odd_docs.collect()
    )
    packed = STAGES["best_fit_packing"](spark, odd_docs, "unused")
    assert_rows(
        packed.filter("piece = 0").select("doc_id"), odd_docs.select("doc_id").collect()
    )


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [("quality_rules", 0), ("simhash_near_dedup", 1), ("source_mixing", 2)],
)
def test_stage_avoids_unnecessary_text_shuffles(spark, odd_docs, name, shuffles):
    with preferring(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        plan = get_physical_plan(STAGES[name](spark, odd_docs, "unused"))
    assert (
        len(re.findall(r"\) Exchange\nInput .*\b(row|_extract_text)#", plan))
        == shuffles
    )


def test_pipeline_handles_empty_corpus(spark, no_docs, tmp_path):
    no_docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_chained_stages_each_produce_expected_output(spark):
    texts = {doc_id: corpus.make_random_text(doc_id, words=100) for doc_id in range(42)}
    rows = [
        corpus.make_document(
            doc_id, f"{text}\nShare this page", source="ab"[doc_id >= 10]
        )
        for doc_id, text in texts.items()
    ]
    rows += [
        corpus.make_document(50, "spam " * 50, source="a"),
        corpus.make_document(51, texts[3].title(), source="a"),
    ]
    docs, results = corpus.table(spark, rows), []
    for transform in STAGES.values():
        docs = stage(transform(spark, docs, "unused"))
        results.append(docs.collect())
    filtered, line_deduped, near_deduped, mixed, packed = results

    assert {row.doc_id for row in filtered} == {*texts, 51}
    assert not any("Share this page" in row.text for row in line_deduped)
    assert {row.doc_id: row.text for row in near_deduped} == texts
    assert Counter(row.source for row in mixed) == {"a": 30, "b": 12}
    assert Counter(row.doc_id for row in packed) == Counter(row.doc_id for row in mixed)
