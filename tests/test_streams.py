"""Tests that streaming results are unaffected by batch boundaries or by reprocessing a batch after a crash."""

import os
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit

from tests import builders
from tests.helpers import assert_rows, assert_tables_equal, run_sql
from tillwatch.queries import sql_for
from tillwatch.sources.tables import read_table
from tillwatch.streaming import accounts, alerts, ingest, scoring

# Job class, constructor arguments and input tables for each stream.
JOBS = {
    "stream_feed_upsert": (ingest.CurrentPayments, [], ["payment_feed"]),
    "stream_account_features": (accounts.AccountFeatures, [], ["payments"]),
    "stream_receiver_inflow": (accounts.ReceiverInflow, [], ["payments"]),
    "stream_hourly_summary": (alerts.HourlySummary, [0.5], ["scored_payments"]),
    "stream_top_scores": (alerts.DailyTopScores, [], ["scored_payments"]),
    "stream_alert_cases": (alerts.AlertCases, [0.5], ["scored_payments"]),
    "stream_alert_verdicts": (
        alerts.AlertVerdicts,
        [0.5],
        ["scored_payments", "fraud_verdicts"],
    ),
}


def replay_with_crash(job, inputs, monkeypatch):
    """Replay three micro-batches, crashing after the second is written but before Spark commits it."""
    original_apply = job.apply

    def apply_and_crash(batch_df, version):
        original_apply(batch_df, version)
        if version == 1:
            raise OSError("stopped for the test")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped for the test"
    ):
        patch.setattr(job, "apply", apply_and_crash)
        job.replay(*(batches[:2] for batches in inputs))
    return job.replay(*(batches[2:] for batches in inputs)).toArrow()


def test_arrival_scores_recover_after_crash(
    spark, awkward_tables, model, tmp_path, monkeypatch
):
    feed_df = read_table(spark, awkward_tables, "payment_feed")
    batch_index = sum(
        (col("received_at") >= builders.timestamp_at_hour(hour)).cast("int")
        for hour in (790, 810)
    )
    job = scoring.ArrivalScores(
        spark, str(tmp_path), read_table(spark, awkward_tables, "payments"), model
    )
    actual = replay_with_crash(
        job, [[feed_df.filter(batch_index == i) for i in range(3)]], monkeypatch
    )
    assert_tables_equal(
        actual, run_sql(sql_for("stream_score_payments"), awkward_tables)
    )


def corrupt_files(files):
    """Overwrite files with invalid content so that any attempt to read them fails."""
    assert [file.write_text("spoilt") for file in files]


@pytest.mark.parametrize(
    "name",
    [
        "stream_feed_upsert",
        "stream_account_features",
        "stream_alert_cases",
        "stream_alert_verdicts",
    ],
)
def test_batch_does_not_read_output_of_previous_batches(
    spark, awkward_tables, tmp_path, name
):
    job_cls, args, tables = JOBS[name]
    job = job_cls(spark, str(tmp_path), *args)
    inputs = [read_table(spark, awkward_tables, table) for table in tables]
    job.replay(*([df.filter("txn_id % 10 > 0")] for df in inputs))
    corrupt_files(list(tmp_path.rglob("part-*.parquet")))
    job.replay(*([df.filter("txn_id % 10 = 0")] for df in inputs))
    assert (
        sum(
            spark.read.parquet(str(commit)).count()
            for commit in tmp_path.glob("*/_commits/*1")
        )
        > 0
    )


def test_arrival_scoring_reads_only_matching_account_buckets_and_months(
    spark, model, tmp_path
):
    history = [
        {"step": step, "nameOrig": f"C{i}"} for step in (0, 2000) for i in range(40)
    ]
    builders.payments(spark, *history).write.parquet(str(tmp_path / "ledger"))
    job = scoring.ArrivalScores(
        spark, str(tmp_path), spark.read.parquet(str(tmp_path / "ledger")), model
    )
    job.replay([builders.feed(spark)])

    account_buckets = {
        row.bucket
        for row in job.hours.read().filter("account IN ('C1', 'M1')").collect()
    }
    required_files = {
        file
        for bucket in account_buckets
        for file in tmp_path.rglob(f"month=2/bucket={bucket}/part-*")
    }
    corrupt_files(
        set(tmp_path.rglob("part-*.parquet"))
        - required_files
        - set(tmp_path.glob("scores/**/part-*"))
    )
    existing_payment = {"delivery_id": 1, "txn_id": 1}
    new_payment = {"delivery_id": 2, "txn_id": 99, "step": 2001}
    scores_df = job.replay([builders.feed(spark, existing_payment, new_payment)])
    assert_rows(
        scores_df.select("txn_id", "tx_count_orig_1d", "tx_count_dest_1d"),
        [(99, 2, 41)],
    )


def test_late_payment_counts_within_window_without_rewinding_account_step(
    spark, tmp_path
):
    late_df = builders.payments(
        spark, {"step": 0}, {"step": 779, "amount": 99.0}, {"step": 780, "amount": 50.0}
    )
    result_df = accounts.AccountFeatures(spark, str(tmp_path)).replay(
        [builders.payments(spark, {"step": 1500}), late_df]
    )
    assert_rows(
        result_df.filter("side = 'orig'"), [("orig", "C1", 1500, 1, 1, 10.0, 50.0)]
    )


def test_late_alert_merges_two_existing_cases(spark, tmp_path):
    def make_alerts(*steps):
        return builders.payments(spark, *({"step": step} for step in steps)).withColumn(
            "score", lit(0.9)
        )

    job = alerts.AlertCases(spark, str(tmp_path), threshold=0.5)
    assert job.replay([make_alerts(0, 48)]).count() == 2
    assert_rows(job.replay([make_alerts(24)]), [("C1", 0, 48, 3, 30.0, 0.9)])


@pytest.mark.parametrize(("max_lateness", "counted"), [(None, 2), (48, 1)])
def test_late_payment_counts_unless_it_exceeds_max_lateness(
    spark, tmp_path, max_lateness, counted
):
    job = accounts.ReceiverInflow(spark, str(tmp_path), max_lateness=max_lateness)
    windows_df = job.replay(
        [
            builders.payments(spark, {"step": 1}, {"step": 500}),
            builders.payments(spark, {"step": 2}),
        ]
    )
    assert_rows(
        windows_df.filter("window_start < 6").select("window_start", "n"),
        zip((-18, -12, -6, 0), [counted] * 4),
    )


def test_delivery_with_null_txn_id_is_quarantined_once(spark, tmp_path):
    job = ingest.CurrentPayments(spark, str(tmp_path))
    assert job.replay(
        [builders.feed(spark, {"delivery_id": 1, "txn_id": None})] * 2
    ).isEmpty()
    assert job.quarantine.read().count() == 1


def test_catch_up_ingests_files_exactly_once_even_if_old_or_malformed(
    spark, lake, tmp_path
):
    landing = tmp_path / "landing"
    landing.mkdir()
    for new_steps in ([], [1], [], [2, 3]):
        for step in new_steps:
            Path(landing, f"{step}.csv").write_text(
                f"\n{step},PAYMENT\n  \n" + "\t" * (step == 2)
            )
            if step == 3:
                os.utime(landing / "3.csv", (1e9, 1e9))
        silver_df = ingest.catch_up_layers(
            spark, str(landing), lake.bronze, lake.silver, str(tmp_path / "checkpoints")
        )
    assert_rows(
        silver_df.select("step", "is_renewal"), [(1, 1), (2, 1), (None, None), (3, 1)]
    )
    assert spark.read.parquet(lake.bronze).count() == 4


def test_historical_ids_use_rocksdb_state_store_by_default(spark, model, tmp_path):
    provider_key = "spark.sql.streaming.stateStore.providerClass"
    original_provider = spark.conf.get(provider_key)
    spark.conf.unset(provider_key)
    try:
        job = scoring.ArrivalScores(
            spark, str(tmp_path), builders.payments(spark, {}), model
        )
        scores_df = job.replay(
            [
                builders.feed(
                    spark,
                    {"delivery_id": 1, "txn_id": 1},
                    {"delivery_id": 2, "txn_id": 99},
                )
            ]
        )
        assert spark.conf.get(provider_key, None) is None
    finally:
        spark.conf.set(provider_key, original_provider)
    assert_rows(scores_df.select("txn_id", "tx_count_orig_1d"), [(99, 2)])
    assert "RocksDB" in (tmp_path / "checkpoint/offsets/0").read_text()
