"""Mix data sources according to target weights that vary over training.

Training time runs from 0 to 1. A *schedule* is a row ``source, weights``: the source's weight at evenly spaced times,
linearly interpolated, or a single constant. Its integral determines the source's share of the budget, and its shape
determines when that share is sampled. Each source's documents are shuffled once and repeated for as many epochs as
needed. A document is positioned at the time when the source's cumulative demand reaches the document's midpoint, so
documents are never split and a source deviates from its target by at most half a document.

A null source is treated as a regular source. Documents of size 0, such as null and empty texts, and sources with no
schedule or zero weight are not sampled. Duplicate rows count separately, and null ids are allowed. The result depends
only on the rows and the seed. Empty input produces an empty result.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    element_at,
    get,
    greatest,
    least,
    lit,
    posexplode,
    sqrt,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from tillwatch.llm.documents import (
    pack_row,
    document_key,
    deduplicate_by_key,
    unpack_row,
    uniform_draw,
    word_count,
)
from tillwatch.operators.joins import (
    broadcast_if_small,
    salted_left_join,
    null_safe_join,
)
from tillwatch.operators.running import running_sums
from tillwatch.operators.skew import find_hot_keys
from tillwatch.sources.scratch import stage


@dataclass(frozen=True)
class Mixture:
    """Mixing configuration: sample ``budget`` times the corpus size, using each document at most ``max_epochs`` times.

    ``schedules`` has one row per source, with non-negative weights. ``size`` measures a document, in words by default.
    """

    schedules: DataFrame
    budget: float = 1.0
    max_epochs: int = 3
    size: Column | None = None
    seed: int = 0


def plan_mix(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return one row per input row: ``doc_id, source, size``, the source's ``source_size`` and ``target``, the total
    size sampled (``taken``) and the ``positions`` of its copies in training time. Other input columns are not read.
    """
    sampled_size = (col("size") * F.size("positions")).alias("taken")
    return _assign_positions(docs, mixture).select(
        "key.doc_id",
        "source",
        "size",
        "source_size",
        "target",
        sampled_size,
        "positions",
    )


def mix_sources(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Build the training stream: one row per sampled copy of a document, range-sorted by ``position``.

    ``epoch`` numbers a document's copies from 0. Existing ``epoch`` and ``position`` columns are overwritten. Rows
    with the same ``doc_id``, ``text`` and ``source`` all take their other columns from one of those rows.
    """
    copies = _assign_positions(docs, mixture).select(
        "key", posexplode("positions").alias("epoch", "position")
    )
    stream = deduplicate_by_key(pack_row(docs, _document_source_key())).join(
        copies, "key"
    )
    return unpack_row(stream.orderBy("position", "key"), "epoch", "position")


def _document_source_key() -> Column:
    return document_key().withField("source", col("source")).alias("key")


def _assign_positions(docs: DataFrame, mixture: Mixture) -> DataFrame:
    size = (
        word_count()
        if mixture.size is None
        else greatest(mixture.size.cast("long"), lit(0))
    )
    doc_sizes = stage(docs.select(_document_source_key(), "source", size.alias("size")))
    sources = broadcast_if_small(stage(_with_targets(doc_sizes, mixture)))
    (hot_sources,) = find_hot_keys(doc_sizes, ["source"])
    sort_keys = [uniform_draw("key", mixture.seed), col("size"), col("key")]
    joined = salted_left_join(
        running_sums(doc_sizes, sort_keys, ["size"], by=["source"]),
        sources,
        hot_sources,
        spread_by="key",
    )

    midpoint = col("size_so_far") - col("size") / 2
    epoch_midpoints = array(
        *(midpoint + epoch * col("source_size") for epoch in range(mixture.max_epochs))
    )
    within_target = F.filter(
        epoch_midpoints, lambda offset: (col("size") > 0) & (offset < col("target"))
    )
    return joined.withColumn(
        "positions",
        transform(
            within_target, lambda offset: _invert_schedule(offset / col("target"))
        ),
    )


def _with_targets(doc_sizes: DataFrame, mixture: Mixture) -> DataFrame:
    """Return each source's integrated schedule and ``target``. The unpartitioned windows see only one row per source.

    Targets are allocated by water-filling: sources reach their cap in order of cap per unit weight. For each source,
    assume all preceding ones are capped and split the remaining budget by weight. The maximum of these allocations
    per unit weight is the one at which no source exceeds its cap.
    """
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = null_safe_join(
        source_sizes, _with_schedule_integrals(mixture.schedules), ["source"], "left"
    )
    weight = coalesce(element_at("integrals", -1), lit(0.0))
    cap = when(weight > 0, mixture.max_epochs * col("source_size")).otherwise(0)

    window = Window.orderBy(try_divide(cap, weight), "source")
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    all_rows = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    remaining_budget = mixture.budget * F.sum("source_size").over(
        all_rows
    ) - zeroifnull(F.sum(cap).over(preceding_rows))
    remaining_weight = F.sum(weight).over(all_rows) - zeroifnull(
        F.sum(weight).over(preceding_rows)
    )
    allocations = sources.withColumn(
        "per_weight", try_divide(remaining_budget, remaining_weight)
    )
    target = least(cap, weight * F.max("per_weight").over(all_rows))
    return allocations.withColumn("target", target).drop("per_weight")


def _with_schedule_integrals(schedules: DataFrame) -> DataFrame:
    """Add ``integrals``: the cumulative trapezoidal integral of the schedule from time 0 to each of its ``weights``."""
    raw_weights = col("weights").cast("array<double>")
    padded_weights = when(
        F.size(raw_weights) == 1, concat(raw_weights, raw_weights)
    ).otherwise(raw_weights)
    padded_schedules = schedules.select("source", padded_weights.alias("weights"))

    def integrate_up_to(weight: Column, index: Column) -> Column:
        prefix_sum = aggregate(
            F.slice("weights", 1, index + 1), lit(0.0), lambda acc, x: acc + x
        )
        return (prefix_sum - (get("weights", 0) + weight) / 2) / (F.size("weights") - 1)

    return padded_schedules.filter(F.size("weights") > 0).withColumn(
        "integrals", transform("weights", integrate_up_to)
    )


def _invert_schedule(fraction: Column) -> Column:
    """Return the time at which the schedule's integral reaches ``fraction`` of its total. Requires ``fraction > 0``."""
    num_segments = F.size("weights") - 1
    area = fraction * element_at("integrals", -1)
    segment = F.size(F.filter("integrals", lambda integral: integral < area)) - 1
    start = get("weights", segment)
    end = get("weights", segment + 1)
    remainder = (area - get("integrals", segment)) * num_segments
    # Solve start * x + (end - start) * x^2 / 2 = remainder, in a form that also holds for a constant weight.
    offset = (
        2
        * remainder
        / (
            start
            + sqrt(greatest(start * start + 2 * (end - start) * remainder, lit(0.0)))
        )
    )
    return (segment + offset) / num_segments
