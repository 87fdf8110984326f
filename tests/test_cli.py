"""End-to-end tests that run CLI commands in sequence against one lakehouse, as a scheduler would."""

from pathlib import Path

import pytest

from tests import builders
from tillwatch.cli import main
from tillwatch.models.trees import TreeModel
from tillwatch.sources.gold import read_gold


@pytest.fixture
def export(tmp_path):
    """Write a synthetic CSV export with a deliberately malformed last line and return its path."""
    lines = [
        builders.HEADER,
        *map(builders.csv_line, builders.make_learnable_payments(400, hours=20)),
        "export interrupted",
    ]
    (tmp_path / "export.csv").write_text("\n".join(lines))
    return str(tmp_path / "export.csv")


def test_individual_commands_from_load_to_report(spark, export, tmp_path, capsys):
    root = str(tmp_path / "lake")
    main(["load", root, "--csv", export, "--strict", "--silver-files", "2"])
    assert spark.read.parquet(f"{root}/quarantine/lines").select(
        "line_no", "reason"
    ).collect() == [(402, "cell_count")]
    assert len(list(Path(root, "silver").rglob("part-*"))) == 2

    main(["train", root, "--trees", "2", "--max-leaves", "8"])
    assert "valid_roc_auc" in capsys.readouterr().out
    main(["score", root])
    main(["publish", root, "--threshold", "0"])
    assert spark.read.parquet(f"{root}/published/summary").select(
        "n", "alerts"
    ).first() == (400, 400)

    main(["queue", root, "--rate", "0.01"])
    main(["report", root])
    main(["browse", root, "--show", "3"])
    assert (
        spark.read.parquet(f"{root}/published/queue").select("nameDest").collect()
        == [("M1",)] * 4
    )
    assert (
        Path(root, "published/report/report.html").exists()
        and "oldbalanceOrg" in capsys.readouterr().out
    )


def test_daily_pipeline_followed_by_incremental_updates(spark, export, tmp_path):
    root, payments_path, feed_path, verdicts_path = (
        str(tmp_path / name) for name in ("lake", "day", "feed", "verdicts")
    )
    builders.payments(spark, {"txn_id": -1, "step": 30}).write.parquet(payments_path)
    builders.feed(spark, {"delivery_id": 1, "txn_id": -1, "step": 31}).write.parquet(
        feed_path
    )
    verdict = {
        "verdict_id": 1,
        "txn_id": -1,
        "decided_at": builders.timestamp_at_hour(40),
        "isFraud": 1,
    }
    builders.table(spark, "fraud_verdicts", [verdict]).write.parquet(verdicts_path)

    main(["daily", root, "--csv", export, "--trees", "2", "--max-leaves", "8"])
    main(["score-day", root, "--payments", payments_path, "--day", "1"])
    main(["correct", root, "--feed", feed_path])
    main(["relabel", root, "--verdicts", verdicts_path])
    gold = read_gold(spark, f"{root}/gold")
    assert gold.count() == 402 and gold.filter("txn_id = -1").select(
        "step", "isFraud"
    ).collect() == [(31, 1)]


def test_train_on_selected_features_after_append(spark, export, tmp_path):
    root = str(tmp_path / "lake")
    main(["append", root, "--csv", export])
    main(
        [
            "train",
            root,
            "--trees",
            "2",
            "--features",
            "type_TRANSFER",
            "amount",
            "--velocity",
            "point_in_time",
        ]
    )
    model = TreeModel.load(spark, f"{root}/model")
    assert (model.features, model.velocity) == (
        ("type_TRANSFER", "amount"),
        "point_in_time",
    )


def test_query_writes_result_to_parquet(spark, small_tables, tmp_path):
    main(["query", "top_scores", small_tables, "--out", str(tmp_path / "top")])
    assert spark.read.parquet(str(tmp_path / "top")).count() == 50
