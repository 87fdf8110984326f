"""Boundary tests for payment pattern detection and data quality checks, against hand-computed results."""

import random

from pyspark.sql.functions import spark_partition_id

from tests import builders
from tests.helpers import assert_rows
from tillwatch.operators import patterns, quality
from tillwatch.plans.ingest import load_checked_bronze
from tillwatch.schema import PAYMENT_COLUMNS
from tillwatch.session import preferring


def test_subscription_requires_three_distinct_hours(spark):
    recurring = [
        {"step": step, "amount": amount}
        for step, amount in ((0, 5.0), (10, 5.0), (10, 6.0), (31, 7.0))
    ]
    non_recurring = [{"step": step, "nameDest": "M2"} for step in (0, 0, 9)]
    result_df = patterns.detect_subscriptions(
        builders.payments(
            spark, *recurring, *non_recurring, {"step": 50, "type": "DEBIT"}
        )
    )
    assert_rows(result_df, [("C1", "M1", 4, 0, 31, 15.5, 7.0, 2)])


def test_burst_ends_when_gap_exceeds_two_hours(spark):
    burst = [
        {"step": step, "amount": 3.0, "nameDest": name}
        for step, name in ((1, "M1"), (3, "M2"), (5, None))
    ]
    excluded = [
        {"step": 6, "amount": 3.01},
        {"step": 7, "amount": 0.0},
        {"step": 8, "amount": 1.0},
    ]
    result_df = patterns.micro_payment_bursts(
        builders.payments(spark, *burst, *excluded)
    )
    assert_rows(result_df, [("C1", 1, 5, 3, 2, 0, 9.0)])


def test_balance_breaks_compare_only_consecutive_entries(spark):
    balances = [(100.0, 90.0), (91.0, None), (500.0, 40.0), (38.5, 0.0)]
    payments_df = builders.payments(
        spark, *({"oldbalanceOrg": old, "newbalanceOrig": new} for old, new in balances)
    )
    assert_rows(patterns.balance_breaks(payments_df), [(4, "orig", "C1", 1, 3, -1.5)])


def test_cash_outs_match_transfers_within_time_and_amount_tolerance(spark):
    transfer = {"type": "TRANSFER", "nameDest": "mule", "step": -1, "amount": 3.5}
    candidates = [(-1, 2.5), (23, 4.5), (24, 3.5), (-2, 3.5), (0, 4.51), (0, None)]
    cash_outs = [
        {"type": "CASH_OUT", "nameOrig": "mule", "step": step, "amount": amount}
        for step, amount in candidates
    ]
    result_df = patterns.transfer_cash_out_pairs(
        builders.payments(spark, transfer, *cash_outs)
    )
    assert_rows(result_df, [(1, 2, "mule", 0, 3.5), (1, 3, "mule", 24, 3.5)])


def make_mule_payments(spark, transfers, cash_outs):
    legs = [("TRANSFER", leg) for leg in transfers] + [
        ("CASH_OUT", leg) for leg in cash_outs
    ]
    mule = {"nameOrig": "mule", "nameDest": "mule"}
    return builders.payments(
        spark,
        *(
            {**mule, "type": txn_type, "step": leg[0], "amount": leg[1]}
            for txn_type, leg in legs
        ),
    )


def test_tiled_join_matches_brute_force_join(spark):
    rng = random.Random(0)
    amounts = [-1e-17, 1.0, 1e19, -1e300, *(i / 10 for i in range(-20, 20))]
    transfers, cash_outs = (
        [(rng.randrange(-30, 30), rng.choice(amounts)) for _ in range(300)]
        for _ in range(2)
    )
    expected = [
        (transfer_id, cash_out_id, "mule", cash_out[0] - transfer[0], transfer[1])
        for transfer_id, transfer in enumerate(transfers, 1)
        for cash_out_id, cash_out in enumerate(cash_outs, 301)
        if 0 <= cash_out[0] - transfer[0] <= 24 and abs(transfer[1] - cash_out[1]) <= 1
    ]
    assert_rows(
        patterns.transfer_cash_out_pairs(
            make_mule_payments(spark, transfers, cash_outs), tile_rows=8
        ),
        expected,
    )


def test_pairs_in_skewed_hour_are_distributed_across_partitions(spark):
    transfers = [(0, 10 + i / 1e6) for i in range(40_000)]
    cash_outs = [(0, (10.5 if i < 50 else 11.5) + i / 1e6) for i in range(40_000)]
    with preferring(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        pairs_df = patterns.transfer_cash_out_pairs(
            make_mule_payments(spark, transfers, cash_outs)
        )
        partition_sizes = [
            row["count"]
            for row in pairs_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert (
        sum(partition_sizes) == 50 * 40_000
        and max(partition_sizes) < sum(partition_sizes) / 3
    )


def test_find_duplicates_is_null_safe_and_compares_numbers_by_value(spark):
    nulls = dict.fromkeys(PAYMENT_COLUMNS)
    payments_df = builders.payments(
        spark,
        nulls,
        {"amount": 0.0},
        nulls,
        {"amount": -0.0},
        nulls,
        {},
        {"nameOrig": "c1"},
    )
    assert_rows(
        quality.find_duplicates(payments_df).select("txn_id", "first_txn_id", "copies"),
        [(3, 1, 3), (5, 1, 3), (4, 2, 2)],
    )


def test_each_line_is_either_accepted_or_quarantined(spark, lake):
    numbered_lines = enumerate(builders.MALFORMED_LINES, 2)
    records = [
        {"file_name": "a", "line_no": line_no, "line_text": text}
        for line_no, text in numbered_lines
    ]
    lines_df = builders.table(spark, "payment_lines", records)
    rejected_df = load_checked_bronze(lines_df, lake.bronze, lake.quarantine)
    assert_rows(
        spark.read.parquet(lake.bronze).select("step", "nameDest"),
        [(None, None), (7, "M,2")],
    )
    assert_rows(
        rejected_df.select("cells", "reason", "bad_column"),
        [
            *[(11, "bad_number", "step")] * 3,
            *((cell_count, "cell_count", None) for cell_count in (1, 1, 1, 3, 13)),
        ],
    )
