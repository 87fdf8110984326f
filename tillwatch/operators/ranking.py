"""Exact ranks and quantiles without sorting a whole table or group in a single task.

Rows are counted per slice (a range of the sort order). The counts identify the slices that contain the requested
positions, and only rows in those slices are shuffled.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    ceil,
    col,
    collect_list,
    count,
    exists,
    floor,
    posexplode,
    row_number,
    struct,
)

from tillwatch.functions.budgets import decimal_literal
from tillwatch.operators.joins import broadcast_if_small, salted_left_join
from tillwatch.operators.running import running_sums
from tillwatch.operators.skew import SLICE, with_slices
from tillwatch.sources.scratch import checkpoint


def top_n_per_group(
    df: DataFrame,
    order_by: Sequence[Column],
    limit_fn: Callable[[Column], Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the first ``limit_fn(n)`` rows of each group, with their 1-based ``position`` and the group size ``n``.

    ``order_by`` must be unique within each group (see ``Slicing.of``), and the ``by`` columns must be non-null.
    """
    sliced = with_slices(df, order_by, by)
    limit = limit_fn(col("n"))
    target_slices = _slice_offsets(sliced, by).filter(col("_before") < limit)
    position = col("_before") + row_number().over(
        Window.partitionBy(*by, SLICE).orderBy(*order_by)
    )
    return (
        sliced.join(broadcast_if_small(target_slices), [*by, SLICE])
        .withColumn("position", position)
        .filter(col("position") <= limit)
        .drop(SLICE, "_before", "_size")
    )


def values_at_positions(
    df: DataFrame,
    column: str,
    positions_fn: Callable[[Column], Sequence[Column]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return each group's non-null count ``n`` and the ``values`` at ``positions_fn(n)`` in ascending sort order.

    Positions are 1-based. Nulls are ignored, and all-null groups are omitted.
    """
    sliced = with_slices(
        df.select(*by, column).filter(col(column).isNotNull()), [col(column)], by
    )
    positions = array(*positions_fn(col("n")))

    def in_range(position: Column) -> Column:
        return position.between(col("_before") + 1, col("_before") + col("_size"))

    target_slices = (
        _slice_offsets(sliced, by).filter(exists(positions, in_range)).drop("_size")
    )
    cumulative_count = F.sum("_size").over(
        Window.partitionBy(*by, SLICE).orderBy(column)
    )
    rank_ranges = (
        sliced.join(broadcast_if_small(target_slices), [*by, SLICE])
        .groupBy(*by, SLICE, "n", "_before", column)
        .agg(count("*").alias("_size"))
        .withColumn("_before", col("_before") + cumulative_count - col("_size"))
    )
    matches = rank_ranges.select(
        "*", posexplode(positions).alias("_index", "_position")
    ).filter(in_range(col("_position")))
    sorted_matches = array_sort(collect_list(struct("_index", column)))
    return matches.groupBy(*by, "n").agg(sorted_matches[column].alias("values"))


def named_quantiles(
    df: DataFrame, column: str, levels: Mapping[str, float], by: Sequence[str] = ()
) -> DataFrame:
    """Compute exact, linearly interpolated quantiles per group, one column per named level. Omits all-null groups."""

    def fractional_index(n: Column, level: float) -> Column:
        return (n - 1) * decimal_literal(level)

    def bounding_positions(n: Column) -> list[Column]:
        return [
            round_fn(fractional_index(n, level)).cast("long") + 1
            for level in levels.values()
            for round_fn in (floor, ceil)
        ]

    def interpolate(index: int, level: float) -> Column:
        low = col("values")[2 * index]
        high = col("values")[2 * index + 1]
        return low + (fractional_index(col("n"), level) % 1).cast("double") * (
            high - low
        )

    quantile_cols = [
        interpolate(index, level).alias(name)
        for index, (name, level) in enumerate(levels.items())
    ]
    return values_at_positions(df, column, bounding_positions, by).select(
        *by, *quantile_cols
    )


def quantiles(
    df: DataFrame, column: str, level: float, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the exact, linearly interpolated ``quantile`` per group. Omits all-null groups."""
    return named_quantiles(df, column, {"quantile": level}, by)


def quantile(df: DataFrame, column: str, level: float) -> float | None:
    """Return the exact, linearly interpolated quantile of a column, or ``None`` if it has no non-null values."""
    rows = quantiles(df, column, level).collect()
    return rows[0]["quantile"] if rows else None


def with_rank(
    df: DataFrame, output_col: str, desc_cols: Sequence[str], key: str
) -> DataFrame:
    """Add a descending rank by one or two numeric columns. Ties share a rank and leave a gap, as in SQL ``RANK``."""
    value_counts = checkpoint(df.groupBy(*desc_cols).agg(count("*").alias("tied")))
    cumulative = running_sums(
        value_counts, [-col(column) for column in desc_cols], ["tied"]
    )
    ranks = cumulative.select(
        *desc_cols, (col("tied_so_far") - col("tied") + 1).alias(output_col)
    )
    return salted_left_join(df, ranks, desc_cols, spread_by=key)


def _slice_offsets(sliced: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each slice's row count (``_size``), offset within its group (``_before``) and group size (``n``)."""
    cumulative_window = Window.partitionBy(*by).orderBy(SLICE)
    group_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sizes = sliced.groupBy(*by, SLICE).agg(count("*").alias("_size"))
    return sizes.withColumns(
        {
            "_before": F.sum("_size").over(cumulative_window) - col("_size"),
            "n": F.sum("_size").over(group_window),
        }
    )
