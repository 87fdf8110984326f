"""Graph algorithms over payments between accounts: fraud ring detection and stolen funds tracing.

Both algorithms iterate until convergence, with no limit on path length. In each iteration a task follows paths as
far as its local edges allow, so a long path needs far fewer iterations than it has hops.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from tillwatch.functions.payments import sum_amounts, all_not_null, is_fraud
from tillwatch.operators.joins import salted_left_join
from tillwatch.operators.skew import find_hot_keys
from tillwatch.sources.scratch import stage

# Number of edges a task holds in memory at a time.
CHUNK_EDGES = 500_000


def find_fraud_rings(payments: DataFrame) -> DataFrame:
    """Assign each account involved in fraud to a ring: its connected component in the graph of fraudulent payments."""
    frauds = payments.filter(
        (col("isFraud") == 1) & all_not_null("nameOrig", "nameDest")
    )
    members = connected_components(
        frauds.select(col("nameOrig").alias("source"), col("nameDest").alias("target"))
    )
    sender_totals = frauds.groupBy(col("nameOrig").alias("node")).agg(
        F.count("*").alias("frauds"), sum_amounts().alias("amount")
    )
    rings = (
        members.join(sender_totals, "node", "left")
        .groupBy("component")
        .agg(
            F.min("node").alias("ring"),
            F.count("*").alias("ring_accounts"),
            F.sum("frauds").alias("ring_frauds"),
            sum_amounts().alias("ring_amount"),
        )
    )
    accounts = members.withColumnRenamed("node", "account")
    return salted_left_join(accounts, rings, ["component"], spread_by="account").drop(
        "component"
    )


def connected_components(edges: DataFrame, chunk_edges: int = CHUNK_EDGES) -> DataFrame:
    """Label each ``node`` of the undirected edges ``source, target`` with a representative node of its ``component``.

    Each iteration assigns new pseudo-random priorities, merges every node into the lowest-priority node that any
    task can connect it to, and continues on the contracted graph. The graph shrinks geometrically.
    """
    node_type = edges.schema["source"].dataType.simpleString()
    mappings = []
    for iteration in count():
        priorities = [
            xxhash64(end, lit(iteration)).alias(f"{end}_priority")
            for end in ("source", "target")
        ]
        candidates = edges.select("source", "target", *priorities).mapInArrow(
            lambda batches: map(
                _find_local_representatives, _coalesce_batches(batches, chunk_edges)
            ),
            f"node {node_type}, component {node_type}, priority bigint",
        )
        mappings.append(
            stage(
                candidates.groupBy("node").agg(
                    min_by("component", "priority").alias("component")
                )
            )
        )
        edges = stage(_contract_edges(edges, mappings[-1]))
        if edges.isEmpty():
            break

    labels = mappings.pop()
    for mapping in reversed(mappings):
        resolved = salted_left_join(
            mapping, labels.toDF("component", "final"), ["component"], spread_by="node"
        )
        labels = stage(
            resolved.select("node", coalesce("final", "component").alias("component"))
        )
    return labels


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Return the distinct edges between merged nodes, sorted to colocate neighbouring edges."""
    hot_sources, hot_targets = find_hot_keys(edges, ["source"], ["target"])
    relabelled = salted_left_join(
        edges, mapping.toDF("source", "one"), hot_sources, spread_by="target"
    )
    relabelled = salted_left_join(
        relabelled, mapping.toDF("target", "other"), hot_targets, spread_by="source"
    )
    cross_edges = relabelled.filter(col("one") != col("other"))
    normalized = cross_edges.select(
        least("one", "other").alias("source"), greatest("one", "other").alias("target")
    )
    return normalized.distinct().orderBy("source", "target")


def _find_local_representatives(edges: pa.Table) -> pa.RecordBatch:
    """Map each node to the lowest-priority node it is connected to within this chunk of edges."""
    names, source, target = _index_nodes(edges)
    priority = np.empty(len(names), np.int64)
    priority[source], priority[target] = (
        edges["source_priority"].to_numpy(),
        edges["target_priority"].to_numpy(),
    )
    by_priority = np.argsort(priority)
    rank = np.argsort(by_priority)
    root = by_priority[label_components(len(names), rank[source], rank[target])[rank]]
    return pa.record_batch(
        {"node": names, "component": names.take(root), "priority": priority[root]}
    )


def label_components(
    num_nodes: int, source: np.ndarray, target: np.ndarray
) -> np.ndarray:
    """Label each zero-indexed node with the smallest node index in its connected component."""
    root = np.arange(num_nodes)
    while (is_cross_edge := source != target).any():
        source = source[is_cross_edge]
        target = target[is_cross_edge]
        np.minimum.at(root, np.maximum(source, target), np.minimum(source, target))
        while not np.array_equal(root, root[root]):
            root = root[root]
        source, target = root[source], root[target]
    return root


def trace_stolen_funds(
    payments: DataFrame, chunk_edges: int = CHUNK_EDGES
) -> DataFrame:
    """Return each account that fraudulently transferred funds may have reached via transfers, with the earliest step.

    ``direct`` flags the direct recipients of a fraudulent transfer.
    """
    transfers = stage(
        payments.filter(
            (col("type") == "TRANSFER") & all_not_null("nameOrig", "nameDest", "step")
        )
        .groupBy(
            col("nameOrig").alias("source"), col("nameDest").alias("target"), "step"
        )
        .agg(bool_or(is_fraud()).alias("stolen"))
        .orderBy("step", "source", "target")
    )
    earliest = F.min("reached_step").alias("reached_step")
    seeds = transfers.filter("stolen").select(
        col("target").alias("account"), col("step").alias("reached_step")
    )
    frontier = stage(seeds.groupBy("account").agg(earliest))
    reached = frontier.withColumn("direct", lit(True))
    (hot_senders,) = find_hot_keys(transfers, ["source"])

    while (min_frontier_step := frontier.agg(earliest).first()[0]) is not None:
        eligible = transfers.filter(col("step") >= min_frontier_step)
        joined = salted_left_join(
            eligible,
            frontier.toDF("source", "reached_step"),
            hot_senders,
            spread_by="target",
        )
        candidates = joined.mapInArrow(
            lambda batches: map(
                _propagate_reachability, _coalesce_batches(batches, chunk_edges)
            ),
            "account string, offer int",
        )
        merged = stage(
            reached.unionByName(candidates, allowMissingColumns=True)
            .groupBy("account")
            .agg(
                earliest,
                F.min("offer").alias("offer"),
                bool_or(col("direct").eqNullSafe(True)).alias("direct"),
            )
        )
        updated_step = least("reached_step", "offer").alias("reached_step")
        frontier = merged.filter(~updated_step.eqNullSafe(col("reached_step"))).select(
            "account", updated_step
        )
        reached = merged.select("account", updated_step, "direct")
    return reached


def _propagate_reachability(transfers: pa.Table) -> pa.RecordBatch:
    """Propagate the senders' ``reached_step`` along transfers and return accounts whose earliest step improves."""
    names, source, target = _index_nodes(transfers)
    step = transfers["step"].to_numpy()
    initial_arrival = np.full(len(names), np.inf)
    initial_arrival[source] = (
        transfers["reached_step"].cast(pa.float64()).fill_null(np.inf).to_numpy()
    )

    arrival = initial_arrival.copy()
    while (can_relax := (arrival[source] <= step) & (step < arrival[target])).any():
        np.minimum.at(arrival, target[can_relax], step[can_relax])

    improved = arrival < initial_arrival
    return pa.record_batch(
        {"account": names.filter(improved), "offer": arrival[improved].astype(np.int32)}
    )


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], target_rows: int
) -> Iterator[pa.Table]:
    """Combine a task's record batches into tables of about ``target_rows`` rows."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= target_rows:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _index_nodes(edges: pa.Table) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Dictionary-encode the nodes, returning the distinct names and each edge's source and target indices."""
    endpoints = pa.concat_arrays(
        [*edges["source"].chunks, *edges["target"].chunks]
    ).dictionary_encode()
    source, target = np.split(endpoints.indices.to_numpy(), 2)
    return endpoints.dictionary, source, target
