"""Tests that ranks, quantiles, running sums and salted joins are correct regardless of how rows are sliced."""

import random
from itertools import accumulate, groupby

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, lit, nullif

from tests.helpers import assert_rows, get_physical_plan
from tillwatch.operators import joins, ranking, running, skew
from tillwatch.operators.spans import Span
from tillwatch.sources.tables import local_table


@pytest.fixture(scope="module")
def records():
    """Return sorted ``(key, value, id)`` rows, skewed so that one key and one value each cover a third or more."""
    rng = random.Random(0)
    return sorted(
        (
            rng.choice([0, 1, rng.randrange(300)]),
            rng.choice([0.5, 0.5, 0.0, -0.0, 1 - rng.random() ** 40]),
            row_id,
        )
        for row_id in range(12_000)
    )


@pytest.fixture(scope="module")
def rows(spark, records):
    return local_table(
        spark,
        sorted(records, key=lambda row: row[2]),
        "key int, value double, id bigint",
    )


def groups(records):
    return [list(group) for _, group in groupby(records, key=lambda row: row[0])]


def sort_columns():
    return [col("value"), col("id")]


def test_slices_preserve_sort_order_and_split_hot_keys_and_values(rows, records):
    sliced_rows = sorted(skew.with_slices(rows, sort_columns(), ["key"]).collect())
    slice_keys = [(row.key, row[skew.SLICE]) for row in sliced_rows]
    assert slice_keys == sorted(slice_keys)
    assert max(len(list(group)) for _, group in groupby(slice_keys)) < len(records) / 20


def test_top_n_per_group(rows, records):
    result_df = ranking.top_n_per_group(
        rows, sort_columns(), lambda n: ceil(n / 2), ["key"]
    )
    top_halves = [group[: (len(group) + 1) // 2] for group in groups(records)]
    expected = [
        (row[2], position)
        for half in top_halves
        for position, row in enumerate(half, 1)
    ]
    assert_rows(result_df.select("id", "position"), expected)


@pytest.mark.parametrize("level", [0, 0.5, 0.81, 0.99, 1])
def test_quantiles_are_exact_and_interpolated(rows, records, level):
    expected = [
        (group[0][0], float(np.quantile([row[1] for row in group], level)))
        for group in groups(records)
    ]
    assert_rows(ranking.quantiles(rows, "value", level, ["key"]), expected)


def test_quantile_of_all_null_column_is_none(rows):
    assert (
        ranking.quantile(
            rows.withColumn("value", lit(None).cast("double")), "value", 0.5
        )
        is None
    )


def test_running_sums_accumulate_across_slices(rows, records):
    result_df = running.running_sums(rows, sort_columns(), ["id"], ["key"])
    expected = []
    for group in groups(records):
        ids = [row[2] for row in group]
        expected += [
            (row_id, running_sum, sum(ids))
            for row_id, running_sum in zip(ids, accumulate(ids))
        ]
    assert_rows(result_df.select("id", "id_so_far", "id_total"), expected)


def test_previous_row_is_found_across_slices(rows, records):
    result_df = running.with_previous_row(rows, sort_columns(), ["id"], ["key"]).select(
        "id", "previous.id"
    )
    ids_by_group = [[row[2] for row in group] for group in groups(records)]
    assert_rows(
        result_df,
        [pair for group in ids_by_group for pair in zip(group, [None, *group])],
    )


def test_salted_join_splits_hot_keys_and_is_null_safe(spark, rows, records):
    skewed_df = rows.withColumn("key", nullif("key", lit(1)))
    (hot_keys,) = skew.find_hot_keys(skewed_df, ["key"])
    assert (
        skewed_df.groupBy("key", hot_keys.salt("id"))
        .count()
        .agg(F.max("count"))
        .first()[0]
        < len(records) / 100
    )
    lookup_df = local_table(
        spark, [(0, "hot"), (None, "none"), (7, "rare")], "key int, name string"
    )
    expected = [
        (row_id, {0: "hot", 1: "none", 7: "rare"}.get(key))
        for key, _, row_id in records
    ]
    assert_rows(
        joins.salted_left_join(skewed_df, lookup_df, hot_keys, spread_by="id").select(
            "id", "name"
        ),
        expected,
    )


def test_table_above_row_limit_gets_no_broadcast_hint(rows):
    assert joins.broadcast_if_small(rows, max_rows=100) is rows


def test_semi_join_pushes_down_key_range_filter(spark, rows, tmp_path):
    rows.write.parquet(str(tmp_path / "stored"))
    result_df = joins.semi_join(
        spark.read.parquet(str(tmp_path / "stored")),
        local_table(spark, [(5,), (9,)], "id bigint"),
    )
    assert "GreaterThanOrEqual(id,5), LessThanOrEqual(id,9)" in get_physical_plan(
        result_df
    )
    assert_rows(result_df.select("id"), [(5,), (9,)])


def test_all_null_span_matches_only_nulls(spark):
    steps_df = local_table(spark, [(None,), (3,)], "step int")
    span = Span.of(steps_df.filter("step IS NULL"), "step").widened(back=10, ahead=10)
    assert_rows(steps_df.filter(span.holds_row()), [(None,)])


def test_slice_count_stays_bounded_with_many_hot_values(spark):
    hot_values_df = spark.range(20_000).selectExpr("id % 20 AS value", "id")
    sliced_rows = sorted(skew.with_slices(hot_values_df, sort_columns()).collect())
    slice_ids = [row[skew.SLICE] for row in sliced_rows]
    assert (
        slice_ids == sorted(slice_ids)
        and skew.MIN_ORDER_SLICES / 2 < len(set(slice_ids)) < 2 * skew.MIN_ORDER_SLICES
    )


@pytest.mark.parametrize("words", [1, 1000])
def test_bloom_filter_join_matches_plain_join(spark, monkeypatch, words):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(joins, "MAX_FILTER_WORDS", words)
    large_df = local_table(
        spark,
        [(key, 1) for key in (*range(-300, 300), 0, None, 2**62)],
        "id bigint, own int",
    )
    small_df = local_table(
        spark,
        [(key, 2) for key in (*range(-700, 700, 7), 7, None)],
        "id int, other int",
    )
    for how in ("inner", "left"):
        result_df = joins.selective_join(large_df, small_df, "id", how)
        assert "bit_or" in get_physical_plan(result_df)
        assert_rows(result_df, large_df.join(small_df, "id", how).collect())
    assert_rows(
        joins.selective_anti_join(large_df, small_df, "id"),
        large_df.join(small_df, "id", "anti").collect(),
    )
