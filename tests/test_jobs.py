"""Tests for batch job outputs, idempotency and failure recovery."""

import re
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from tests import builders
from tests.helpers import assert_rows, get_physical_plan
from tillwatch.models.registry import ModelRegistry
from tillwatch.models.trees import Tree, TreeModel
from tillwatch.operators.features import feature_matrix, to_silver
from tillwatch.plans import daily, incremental, ingest, publish, report, score
from tillwatch.plans.rollout import roll_out
from tillwatch.plans.verdicts import merge_verdicts, effective_verdicts_table
from tillwatch.schema import POINT_IN_TIME
from tillwatch.sources import gold
from tillwatch.sources.gold import read_gold, write_gold
from tillwatch.sources.silver import read_silver, write_silver
from tillwatch.sources.versioned import KeyedTable
from tillwatch.streaming.ingest import catch_up_layers

CONSTANT_MODEL = TreeModel((Tree(1, [], [], [], [], [], [0.0]),))


@pytest.fixture
def scored_lake(spark, lake):
    """Populate silver and gold with three payments between the same accounts and one unrelated payment."""
    unrelated = {"step": 9, "nameOrig": "C9", "nameDest": "M9"}
    write_silver(
        to_silver(
            builders.payments(spark, {"step": 1}, {"step": 2}, {"step": 3}, unrelated)
        ),
        lake.silver,
    )
    score.score_to_gold(spark, lake)
    return lake


def assert_gold_is_current(spark, lake, model):
    features_df = feature_matrix(
        read_silver(spark, lake.silver), velocity=model.velocity
    )
    assert_rows(read_gold(spark, lake.gold), model.score(features_df).collect())


def write_export_file(path, *senders):
    path.parent.mkdir(exist_ok=True)
    lines = (
        builders.csv_line({**builders.DEFAULT_PAYMENT, "nameOrig": sender})
        for sender in senders
    )
    path.write_text("\n".join([builders.HEADER, *lines]))


def verdicts(spark, *rows):
    columns = ("verdict_id", "txn_id", "isFraud")
    records = [
        {**dict(zip(columns, row)), "decided_at": builders.timestamp_at_hour(row[0])}
        for row in rows
    ]
    return builders.table(spark, "fraud_verdicts", records)


def test_missing_model_fails_before_modifying_gold(spark, scored_lake, tmp_path):
    with pytest.raises(AnalysisException):
        score.score_to_gold(spark, replace(scored_lake, model=str(tmp_path / "absent")))
    assert read_gold(spark, scored_lake.gold).count() == 4


def test_pipeline_resumes_from_silver_and_never_publishes_incomplete_gold(
    spark, lake, tmp_path, failing
):
    export_path = tmp_path / "export.csv"
    export_path.write_text(
        "\n".join(
            [
                builders.HEADER,
                *map(builders.csv_line, builders.make_learnable_payments(50, hours=5)),
            ]
        )
    )
    tasks = daily.daily_tasks(spark, str(export_path), lake, training=None)
    with failing(gold, "write_partitions"):
        daily.run_tasks(spark, tasks, lake)
    with pytest.raises(gold.IncompleteGoldError):
        tasks["publish"]()
    assert not Path(lake.published).exists()

    export_path.unlink()
    daily.run_tasks(spark, tasks, lake, resume=True)
    (totals,) = (
        daily.reconcile(spark, lake)
        .select("n", "fraud_count", "step_count")
        .distinct()
        .collect()
    )
    assert (totals.n, totals.step_count) == (50, 5)


@pytest.mark.parametrize("database", [None, "default"])
def test_republishing_overwrites_scores_and_summary(spark, lake, database):
    scored_df = builders.scored(spark, [0.2, 0.6, None], [0, 1, None])
    write_gold(scored_df, lake.gold)
    for threshold in (0.1, 0.5):
        publish.publish(spark, lake.gold, lake.published, threshold, database)

    def read_published(name):
        return (
            spark.read.parquet(f"{lake.published}/{name}")
            if database is None
            else spark.table(f"{database}.{name}")
        )

    assert_rows(read_published("scores"), scored_df.collect())
    assert_rows(read_published("summary"), [(3, 0.4, 1, 1, 0.5)])


def test_snapshot_overwrites_only_its_own_hourly_partition(spark, tmp_path):
    for overrides in ({"step": 5}, {"step": 6}, {"step": 6, "nameOrig": "C2"}):
        publish.publish_account_snapshot(
            builders.payments(spark, overrides), str(tmp_path)
        )
    snapshots_df = spark.read.parquet(str(tmp_path)).select("as_of_step", "account")
    assert_rows(snapshots_df, [(5, "C1"), (5, "M1"), (6, "C2"), (6, "M1")])


def test_report_writes_tables_and_html_page(spark, lake, tmp_path):
    scored_df = builders.scored(
        spark, [i / 100 for i in range(60)], [0] * 50 + [1] * 10
    )
    scored_df.drop("txn_id").write.partitionBy("step").parquet(lake.gold)
    report.write_report(spark, lake.gold, str(tmp_path))
    row_counts = {"metrics": 1, "roc_curve": 61, "pr_curve": 61, "top_scores": 50}
    assert {
        name: spark.read.parquet(str(tmp_path / name)).count() for name in row_counts
    } == row_counts
    page = (tmp_path / "report.html").read_text()
    assert (page.count("<dd>"), page.count("<polyline"), page.count("<tr>")) == (
        8,
        2,
        51,
    )
    assert "<dt>ROC-AUC</dt><dd>1.0000</dd>" in page and page.index(
        "<td>0.590000"
    ) < page.index("<td>0.580000")


def test_stale_delivery_does_not_overwrite_newer_record(spark, lake):
    to_silver(builders.payments(spark, {}, {})).write.parquet(lake.silver)
    newer_df = builders.feed(
        spark,
        {"delivery_id": 5, "txn_id": 1, "amount": None},
        {"delivery_id": 6, "txn_id": None},
    )
    older_df = builders.feed(spark, {"delivery_id": 4, "txn_id": 1, "amount": 4.0})
    for feed_df in (newer_df, older_df, newer_df):
        incremental.merge_feed(feed_df, lake)
        assert_rows(
            read_silver(spark, lake.silver).select("txn_id", "amount"),
            [(1, None), (2, 10.0)],
        )
    assert_rows(
        spark.read.parquet(f"{lake.quarantine}/deliveries").select("delivery_id"),
        [(6,)],
    )


def test_score_day_is_idempotent_and_matches_full_scoring(spark, scored_lake, model):
    new_df = builders.payments(
        spark,
        {"txn_id": 11, "step": 24},
        {"txn_id": 12, "step": 47},
        {"txn_id": 13, "step": 48},
    )
    for _ in range(2):
        incremental.score_day(new_df, 1, scored_lake, model)
    assert read_gold(spark, scored_lake.gold).count() == 6
    assert_gold_is_current(spark, scored_lake, model)


def test_corrections_recover_from_failure_and_skip_unrelated_partitions(
    spark, scored_lake, model, failing
):
    unrelated_files = set(Path(scored_lake.gold, "step=9").iterdir())
    correction_df = builders.feed(
        spark, {"delivery_id": 1, "txn_id": 1, "step": 40, "nameDest": "M2"}
    )
    with failing(KeyedTable, "upsert"):
        incremental.apply_corrections(correction_df, scored_lake, model)
    rescored_df = incremental.apply_corrections(correction_df, scored_lake, model)

    assert_rows(rescored_df.select("txn_id"), [(1,), (2,), (3,)])
    assert incremental.apply_corrections(correction_df, scored_lake, model).isEmpty()
    assert_gold_is_current(spark, scored_lake, model)
    assert set(Path(scored_lake.gold, "step=9").iterdir()) == unrelated_files


def test_latest_verdict_takes_precedence_across_merges(spark, lake):
    write_gold(builders.scored(spark, [0.1, 0.2], [0, None]), lake.gold)
    newer_df = verdicts(spark, (5, 1, 1), (6, 1, None), (7, 99, 1), (8, None, 1))
    older_df = verdicts(spark, (4, 1, 0))
    for batch_df in (newer_df, older_df, newer_df):
        merge_verdicts(batch_df, lake)
        assert_rows(
            read_gold(spark, lake.gold).select("txn_id", "isFraud"), [(1, 1), (2, None)]
        )
    assert_rows(
        effective_verdicts_table(spark, lake)
        .read()
        .select("verdict_id", "previous_label"),
        [(5, 0)],
    )
    assert_rows(
        spark.read.parquet(f"{lake.quarantine}/verdicts").select("verdict_id"),
        [(7,), (8,)],
    )


def test_rescoring_related_payment_preserves_verdict_label(spark, scored_lake, model):
    merge_verdicts(verdicts(spark, (1, 3, 1)), scored_lake)
    incremental.apply_corrections(
        builders.feed(spark, {"delivery_id": 1, "amount": 500.0}), scored_lake, model
    )
    related_payment = read_gold(spark, scored_lake.gold).filter("txn_id = 3").first()
    assert (related_payment.max_amount_orig_30d, related_payment.isFraud) == (500.0, 1)


def test_full_rescoring_preserves_verdict_labels(spark, scored_lake):
    merge_verdicts(verdicts(spark, (1, 3, 1)), scored_lake)
    score.score_to_gold(spark, scored_lake)
    assert_rows(
        read_gold(spark, scored_lake.gold).select("txn_id", "isFraud"),
        [(1, 0), (2, 0), (3, 1), (4, 0)],
    )


def test_resume_after_completed_run_loads_new_export(spark, lake, tmp_path):
    tasks = daily.daily_tasks(spark, str(tmp_path / "export"), lake, training=None)
    for file_name in ("monday.csv", "tuesday.csv"):
        write_export_file(tmp_path / "export" / file_name, "C1")
        daily.run_tasks(spark, tasks, lake, resume=True)
    assert spark.read.parquet(f"{lake.published}/summary").first().n == 2


@pytest.mark.parametrize("way", ["reload", "append", "stream"])
def test_adding_file_preserves_payment_ids_accounts_and_verdicts(
    spark, lake, tmp_path, way
):
    export_dir = tmp_path / "export"

    def ingest_and_get_ids():
        if way == "reload":
            ingest.load_bronze(spark, str(export_dir), lake.bronze)
            ingest.build_silver(spark, lake.bronze, lake.silver)
        elif way == "append":
            ingest.append_export(spark, str(export_dir), lake.bronze, lake.silver)
        else:
            catch_up_layers(
                spark,
                str(export_dir),
                lake.bronze,
                lake.silver,
                str(tmp_path / "checkpoint"),
            )
        return dict(
            read_silver(spark, lake.silver).select("nameOrig", "txn_id").collect()
        )

    write_export_file(export_dir / "b.csv", "B1", "B2")
    ids_before = ingest_and_get_ids()
    score.score_to_gold(spark, lake, CONSTANT_MODEL)
    merge_verdicts(verdicts(spark, (1, ids_before["B2"], 1)), lake)
    write_export_file(export_dir / "a.csv", "A1", "A2", "A3")
    ids_after = ingest_and_get_ids()
    assert ids_before.items() < ids_after.items() and len(set(ids_after.values())) == 5

    silver_df = read_silver(spark, lake.silver)
    queue_df = publish.publish_review_queue(
        read_gold(spark, lake.gold), lake.published, 1.0, silver_df
    )
    assert_rows(queue_df.select("nameOrig", "txn_id"), ids_before.items())
    score.score_to_gold(spark, lake, CONSTANT_MODEL)
    assert_rows(
        read_gold(spark, lake.gold).filter("isFraud = 1").select("txn_id"),
        [(ids_before["B2"],)],
    )


def test_append_export_recovers_from_failure_and_preserves_corrections(
    spark, lake, tmp_path, failing
):
    export_dir = tmp_path / "export"
    write_export_file(export_dir / "b.csv", "B1")
    (first_row,) = ingest.load_bronze(spark, str(export_dir), lake.bronze).collect()
    ingest.build_silver(spark, lake.bronze, lake.silver)
    incremental.merge_feed(
        builders.feed(
            spark, {"delivery_id": 1, "txn_id": first_row.txn_id, "step": 99}
        ),
        lake,
    )
    write_export_file(export_dir / "a.csv", "A1", "A1")
    with failing(ingest, "add_load"):
        ingest.append_export(spark, str(export_dir), lake.bronze, lake.silver)
    assert [
        ingest.append_export(spark, str(export_dir), lake.bronze, lake.silver)
        for _ in range(2)
    ] == [["a.csv"], []]
    assert_rows(
        read_silver(spark, lake.silver).select("nameOrig", "step"),
        [("C1", 99), ("A1", 1), ("A1", 1)],
    )
    assert_rows(
        spark.read.parquet(lake.bronze).select("load_no", "line_no"),
        [(1, 2), (2, 2), (2, 3)],
    )


def test_score_day_prunes_partitions_outside_lookback_window(spark, scored_lake, model):
    for day in (5, 40):
        late_df = builders.feed(
            spark, {"delivery_id": 1, "txn_id": -day, "step": 24 * day}
        )
        incremental.merge_feed(late_df, scored_lake)
    filters = re.findall(
        r"PartitionFilters: \[(.*)\]",
        get_physical_plan(read_silver(spark, scored_lake.silver, [39, 40])),
    )
    assert len(filters) >= 3 and all("IN (39,40)" in predicate for predicate in filters)

    # Corrupt the files in the old partitions so that reading any of them would fail.
    for file in Path(scored_lake.silver).rglob("day=[05]/part-*"):
        file.write_text("spoilt")
    incremental.score_day(
        builders.payments(spark, {"txn_id": 9, "step": 24 * 41}), 41, scored_lake, model
    )
    assert read_gold(spark, scored_lake.gold, [24 * 41]).first().tx_count_orig_7d == 2


def test_sparse_corrections_rewrite_only_changed_partitions(spark, lake, model):
    steps = (0, 100, 500, 1500, 3000, 3720, 3721)
    write_silver(
        to_silver(builders.payments(spark, *({"step": step} for step in steps))),
        lake.silver,
    )
    score.score_to_gold(spark, lake)
    files_before = set(Path(lake.gold).glob("*/part-*"))
    decrease = {"txn_id": 1, "step": 0, "amount": 1.0}
    increase = {"txn_id": 5, "step": 3000, "amount": 99.0}
    feed_df = builders.feed(
        spark, {"delivery_id": 1, **decrease}, {"delivery_id": 2, **increase}
    )
    incremental.apply_corrections(feed_df, lake, model)
    assert_gold_is_current(spark, lake, model)
    assert {file.parent.name for file in files_before if file.exists()} == {
        "step=500",
        "step=1500",
        "step=3721",
    }


def test_incremental_scoring_uses_velocity_mode_from_training(
    spark, scored_lake, model
):
    model = replace(model, velocity=POINT_IN_TIME)
    same_hour_df = builders.payments(
        spark, {"txn_id": 7, "step": 24}, {"txn_id": 8, "step": 24}
    )
    incremental.score_day(same_hour_df, 1, scored_lake, model)
    assert_rows(
        read_gold(spark, scored_lake.gold, [24]).select("txn_id", "tx_count_orig_7d"),
        [(7, 4), (8, 5)],
    )
    assert_gold_is_current(spark, scored_lake, model)


def test_rollout_is_idempotent_and_publishes_nothing_on_failure(
    spark, scored_lake, model, failing
):
    previous_scores = (
        read_gold(spark, scored_lake.gold).select("txn_id", "score").collect()
    )
    for name, version in (("old", model), ("new", CONSTANT_MODEL)):
        ModelRegistry(spark, scored_lake.registry).add(version, name)
    with failing(gold, "write_partitions"):
        roll_out(spark, scored_lake, "new")
    assert not Path(scored_lake.published).exists()
    for _ in range(2):
        roll_out(spark, scored_lake, "new")
        scores_df = spark.read.parquet(f"{scored_lake.published}/scores")
        assert_rows(
            scores_df.select("txn_id", "previous_score", "score"),
            [(*row, 0.5) for row in previous_scores],
        )
