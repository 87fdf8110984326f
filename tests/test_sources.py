"""Tests for CSV ingestion, the gold layer, versioned tables and scratch storage."""

import re
from itertools import product
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import lit

from tests import builders
from tests.helpers import assert_rows, get_physical_plan
from tillwatch.functions.cells import parse_cell
from tillwatch.schema import PAYMENT_SCHEMA
from tillwatch.session import preferring
from tillwatch.sources import csv_export, files, gold, scratch
from tillwatch.sources.quarantine import add_to_quarantine
from tillwatch.sources.tables import local_table
from tillwatch.sources.versioned import DELETED, AppendTable, KeyedTable

PAIR_DDL = "key int, value string"


def test_csv_maps_columns_by_position_and_nulls_only_malformed_cells(spark, tmp_path):
    (tmp_path / "export.csv").write_text(
        "\n".join(["any,header", *builders.MALFORMED_LINES]), encoding="utf-8"
    )
    result_df = csv_export.read_payments_csv(spark, str(tmp_path / "export.csv"))
    assert_rows(
        result_df.select(
            "step", "type", "amount", "nameOrig", "oldbalanceOrg", "isFraud"
        ),
        [
            (None, "type", None, "nameOrig", None, None),
            *[(None,) * 6] * 4,
            (5, "DEBIT", 2.5, None, None, None),
            (None, "PAYMENT", None, "C1", None, 0),
            (7, " padded ", 1000.0, "Zoë, Ltd", 0.5, 1),
            (None, "PAYMENT", None, "C\\1", None, None),
            (8, "TRANSFER", 1.0, "C1", 1.0, 0),
        ],
    )


@pytest.mark.parametrize(
    ("column", "readable", "convert"),
    [
        ("step", r"[+-]?[0-9]+", int),
        ("amount", r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", float),
    ],
)
def test_parse_cell_accepts_only_strict_numeric_formats(
    spark, column, readable, convert
):
    # Synthetic cells: every short string over a set of edge-case characters, plus a few longer formats.
    short_cells = (
        "".join(chars)
        for size in range(5)
        for chars in product("07+-. \t\x7feEfd/٣", repeat=size)
    )
    cells = [
        *short_cells,
        "0x1p3",
        "-0X1P3",
        "NaN",
        "inf",
        "+Infinity",
        "1_000",
        " -12.50E+10 ",
    ]
    result_df = local_table(spark, zip(cells), f"{column} string").select(
        column, parse_cell(PAYMENT_SCHEMA[column])
    )
    assert dict(result_df.collect()) == {
        cell: convert(cell) if re.fullmatch(readable, cell) else None for cell in cells
    }


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    (tmp_path / "export.csv").write_text(
        "".join(f"line {line_no}\n" for line_no in range(1, 501))
    )
    with preferring(spark, "spark.sql.files.maxPartitionBytes", 500):
        result_df = csv_export.read_csv_lines(spark, str(tmp_path))
    assert_rows(
        result_df.drop("file_name"),
        [(line_no, f"line {line_no}") for line_no in range(1, 501)],
    )


def test_blank_first_line_is_treated_as_header(spark, tmp_path):
    (tmp_path / "export.csv").write_text("\n1,DEBIT\n2,DEBIT\n")
    assert_rows(
        csv_export.read_payments_csv(spark, str(tmp_path)).select("step"), [(1,), (2,)]
    )


@pytest.mark.parametrize("path", ["", "/", "/*"])
def test_file_names_are_relative_to_export_directory(spark, tmp_path, path):
    names = ["a+b 100%.csv", "month/é.csv"]
    (tmp_path / "in here" / "month").mkdir(parents=True)
    for name in names:
        (tmp_path / "in here" / name).write_text("header")
    assert csv_export.list_csv_files(spark, f"{tmp_path}/in here{path}") == names
    assert_rows(
        csv_export.read_csv_lines(spark, f"{tmp_path}/in here{path}").select(
            "file_name"
        ),
        zip(names),
    )


def test_read_csv_lines_opens_only_requested_files(spark, tmp_path):
    (tmp_path / "new.csv").write_text("header")
    # Deliberately invalid gzip file: reading it would fail.
    (tmp_path / "old.csv.gz").write_text("damaged")
    assert_rows(
        csv_export.read_csv_lines(spark, str(tmp_path), only=["new.csv"]),
        [("new.csv", 1, "header")],
    )


def test_restore_csv_files_reproduces_original_content(spark, tmp_path):
    texts = [
        "",
        "\t",
        *(f" {step},DEBIT " if step % 10 else "" for step in range(1, 35)),
    ]
    lines = [
        {"file_name": "a", "line_no": i, "line_text": text}
        for i, text in enumerate(texts, 1)
        if i != 12
    ]
    csv_export.restore_csv_files(
        builders.table(spark, "payment_lines", lines[::-1]), str(tmp_path)
    )
    assert [file.read_text() for file in tmp_path.rglob("part-*")] == [
        "".join(f"{text}\n" for text in texts)
    ]


def make_scored_payments(spark, *steps, score=0.5):
    return builders.payments(spark, *({"step": step} for step in steps)).withColumn(
        "score", lit(score)
    )


@pytest.mark.parametrize("steps", [(-3, 0, None, 7), (None,), ()])
def test_write_gold_round_trips_and_overwrites_all_partitions(spark, lake, steps):
    with preferring(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
        gold.write_gold(make_scored_payments(spark, 99), lake.gold)
        gold.write_gold(make_scored_payments(spark, *steps), lake.gold)
    result_df = gold.read_gold(spark, lake.gold)
    assert result_df.dtypes == make_scored_payments(spark).dtypes
    assert_rows(result_df, make_scored_payments(spark, *steps).collect())


def test_read_gold_lists_only_files_of_requested_steps(spark, lake):
    gold.write_gold(make_scored_payments(spark, 1, 2, 3, None), lake.gold)
    result_df = gold.read_gold(spark, lake.gold, steps=[2, 7, None])
    assert len(result_df.inputFiles()) == 2
    assert_rows(result_df.select("step"), [(2,), (None,)])
    assert gold.read_gold(spark, lake.gold, steps=[7]).isEmpty()


def test_step_filter_prunes_partitions(spark, lake):
    gold.write_gold(make_scored_payments(spark, 1, 2, 3), lake.gold)
    assert "PartitionFilters: [isnotnull(step" in get_physical_plan(
        gold.read_gold(spark, lake.gold).filter("step > 2")
    )


def test_read_latest_day_returns_latest_non_empty_day(spark, lake):
    gold.write_gold(make_scored_payments(spark, -30, -24, -1, 100, None), lake.gold)
    gold.replace_steps(make_scored_payments(spark), lake.gold, [100])
    assert_rows(gold.read_latest_day(spark, lake.gold).select("step"), [(-24,), (-1,)])


def test_read_gold_rejects_missing_score_column(spark, lake):
    builders.payments(spark, {}).write.parquet(lake.gold)
    with pytest.raises(ValueError, match="lacks the column.*score"):
        gold.read_gold(spark, lake.gold)


@pytest.mark.parametrize("read", [gold.read_gold, gold.read_latest_day])
def test_external_overwrite_without_score_column_is_rejected_despite_journal(
    spark, lake, read
):
    gold.write_gold(make_scored_payments(spark, 1), lake.gold)
    builders.payments(spark, {}).write.mode("overwrite").partitionBy("step").parquet(
        lake.gold
    )
    with pytest.raises(ValueError, match="lacks the column.*score"):
        read(spark, lake.gold)


def test_upsert_recovers_from_staged_copy_and_cleans_up_on_success(
    spark, lake, failing
):
    def list_staged_copies():
        return set(
            Path(urlparse(scratch.shared_folder(spark)).path).glob("gold-rows-*")
        )

    gold.write_gold(make_scored_payments(spark, 1, 2, 2), lake.gold)
    with failing(gold, "write_partitions"):
        gold.upsert_payments(
            make_scored_payments(spark, 2, score=0.9), lake.gold, former_steps=[1]
        )
    copies_after_failure = list_staged_copies()
    gold.upsert_payments(
        make_scored_payments(spark, 2, 5, score=0.7).filter("txn_id = 2"),
        lake.gold,
        former_steps=[2],
    )
    result_df = gold.read_gold(spark, lake.gold).select("txn_id", "step", "score")
    assert_rows(result_df, [(1, 2, 0.9), (2, 5, 0.7), (3, 2, 0.5)])
    assert list_staged_copies() == copies_after_failure


def test_replace_steps_overwrites_or_clears_only_target_partitions(spark, lake):
    gold.write_gold(make_scored_payments(spark, 1, 2, 3, None), lake.gold)
    untouched_files = set(Path(lake.gold, "step=1").iterdir())
    gold.replace_steps(
        make_scored_payments(spark, 2, score=0.9), lake.gold, [2, 3, 4, None]
    )
    assert_rows(
        gold.read_gold(spark, lake.gold).select("step", "score"), [(1, 0.5), (2, 0.9)]
    )
    assert set(Path(lake.gold, "step=1").iterdir()) == untouched_files


def test_interrupted_replace_blocks_reads_until_recovery(spark, lake, failing):
    gold.write_gold(make_scored_payments(spark, 1, 2), lake.gold)
    with failing(gold, "write_partitions"):
        gold.replace_steps(make_scored_payments(spark, 2, score=0.9), lake.gold, [2])
    with pytest.raises(gold.IncompleteGoldError):
        gold.read_gold(spark, lake.gold)
    gold.recover_pending_update(spark, lake.gold)
    assert_rows(
        gold.read_gold(spark, lake.gold).select("step", "score"), [(1, 0.5), (2, 0.9)]
    )


def test_keyed_table_applies_upserts_and_deletes_across_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), PAIR_DDL, keys=("key",), fanout=2)
    expected = {}
    for changes in (
        {1: "a", None: "b"},
        {1: "c", 2: "d"},
        {2: None},
        {None: "e"},
        {1: None, 2: "f"},
        {1: "g"},
    ):
        rows = [(key, value, value is None) for key, value in changes.items()]
        table.upsert(local_table(spark, rows, f"{PAIR_DDL}, {DELETED} boolean"))
        expected |= changes
        assert_rows(
            table.read(), [pair for pair in expected.items() if pair[1] is not None]
        )
    assert_rows(table.read(before=2), [(1, "c"), (2, "d"), (None, "b")])
    assert_rows(
        table.read(for_keys=local_table(spark, [(None,), (2,)], "key int")),
        [(None, "e"), (2, "f")],
    )


def test_append_table_reads_from_compacted_directories(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), PAIR_DDL, fanout=3)
    for version in range(13):
        table.append(local_table(spark, [(version, "row")], PAIR_DDL), version)
    assert_rows(table.read(), [(version, "row") for version in range(13)])
    assert sorted(
        {int(Path(file).parent.name) for file in table.read().inputFiles()}
    ) == [8, 11, 12]


def test_incomplete_commit_is_ignored_and_can_be_retried(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), PAIR_DDL)
    for version in (0, 1):
        table.append(local_table(spark, [(version, "first try")], PAIR_DDL), version)
    max(tmp_path.glob("_commits/*/_SUCCESS")).unlink()
    assert_rows(table.read(), [(0, "first try")])
    for _ in range(2):
        table.append(local_table(spark, [(1, "again")], PAIR_DDL), 1)
    assert_rows(table.read(), [(0, "first try"), (1, "again")])
    with pytest.raises(ValueError, match="expects commit 2"):
        table.append(local_table(spark, [], PAIR_DDL), 0)


def test_scratch_path_uses_session_config(spark, tmp_path):
    configured_dir = spark.conf.get(scratch.SHARED_FOLDER_KEY)
    spark.sparkContext.setCheckpointDir(str(tmp_path))
    assert Path(urlparse(scratch.scratch_path(spark, "any")).path).is_relative_to(
        configured_dir
    )
    assert scratch.shared_folder(spark) == scratch.shared_folder(spark)


def test_cluster_requires_shared_folder():
    cluster_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(cluster_spark)


def test_temporary_stages_removes_only_files_staged_in_context(spark):
    outer_df = scratch.stage(spark.range(3))
    with scratch.temporary_stages(spark):
        temp_files = [
            Path(urlparse(uri).path) for uri in scratch.stage(outer_df).inputFiles()
        ]
        assert temp_files and all(path.exists() for path in temp_files)
    assert not any(path.exists() for path in temp_files) and outer_df.count() == 3


def test_child_names_handles_special_characters(spark, tmp_path):
    assert (
        files.child_names(spark, str(tmp_path))
        == files.child_names(spark, str(tmp_path / "missing"))
        == []
    )
    names = ["step=-1", "_SUCCESS", "a, b", "100%", "a%20b", "#1?", "two\nlines\n"]
    for name in names:
        (tmp_path / name).mkdir()
    assert files.child_names(spark, str(tmp_path)) == sorted(names)


def test_quarantine_skips_empty_batches_and_existing_records(spark, tmp_path):
    quarantine_dir = tmp_path / "quarantine"
    add_to_quarantine(
        local_table(spark, [(1, "bad")], PAIR_DDL), str(quarantine_dir), "key"
    )
    files_before = set(quarantine_dir.iterdir())
    add_to_quarantine(local_table(spark, [], PAIR_DDL), str(quarantine_dir), "key")
    assert set(quarantine_dir.iterdir()) == files_before
    add_to_quarantine(
        local_table(spark, [(1, "bad"), (2, "worse")], PAIR_DDL),
        str(quarantine_dir),
        "key",
    )
    assert_rows(spark.read.parquet(str(quarantine_dir)), [(1, "bad"), (2, "worse")])
