"""Tests for connected components and fund tracing at any path length, including with a small per-task edge limit."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tests import builders
from tests.helpers import assert_rows
from tillwatch.operators import graph
from tillwatch.session import preferring
from tillwatch.sources.tables import local_table


@pytest.fixture(params=[16, graph.CHUNK_EDGES])
def chunk_edges(request, spark):
    with preferring(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 16):
        yield request.param


def transfer(sender, receiver, step, label=0):
    return {
        "type": "TRANSFER",
        "nameOrig": sender,
        "nameDest": receiver,
        "step": step,
        "isFraud": label,
    }


def test_connected_components_of_long_chain_star_and_self_loop(spark, chunk_edges):
    edges = [(f"chain{i}", f"chain{i + 1}") for i in range(300)]
    edges += [("star", f"star{i}") for i in range(200)] + [("loop", "loop")]
    random.Random(0).shuffle(edges)
    components = graph.connected_components(
        local_table(spark, edges, "source string, target string"), chunk_edges
    )
    actual = (
        components.groupBy("component").agg(F.min("node"), count("*")).drop("component")
    )
    assert_rows(actual, [("chain0", 301), ("loop", 1), ("star", 201)])


def test_fund_tracing_respects_time_order(spark, chunk_edges):
    ledger = builders.payments(
        spark,
        transfer("victim", "mule", 10, label=1),
        transfer("mule", "too early", 9),
        transfer("mule", "same hour", 10),
        transfer("mule", "twice", 50),
        transfer("same hour", "twice", 20),
        transfer("twice", "victim", 30),
    )
    expected = [
        ("mule", 10, True),
        ("same hour", 10, False),
        ("twice", 20, False),
        ("victim", 30, False),
    ]
    assert_rows(graph.trace_stolen_funds(ledger, chunk_edges), expected)


def test_fund_tracing_follows_all_hops_of_long_path(spark, chunk_edges):
    hops = [
        transfer(f"C{hop}", f"C{hop + 1}", hop // 3, label=int(hop == 0))
        for hop in range(100)
    ]
    actual = graph.trace_stolen_funds(
        builders.payments(spark, *reversed(hops)), chunk_edges
    )
    assert_rows(actual, [(f"C{hop + 1}", hop // 3, hop == 0) for hop in range(100)])
