"""Running totals and lagged values over groups of any size.

Each slice of a group is an ordinary window partition. State from the preceding slices is passed in as one extra
*carry-in* row, so the data rows are shuffled once and never joined::

    slice          1  1     2    2  2     3    3
    value          4  1   (5)    2  2   (9)    7      carry-in rows in parentheses
    running sum    4  5          7  9         16
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, first, lag, lit, max_by, struct

from tillwatch.operators.skew import SLICE, with_slices

PREVIOUS = "previous"
_CARRY_IN = "_opening"


def running_sums(
    df: DataFrame,
    order_by: Sequence[Column],
    sum_cols: Sequence[str],
    by: Sequence[str] = (),
    previous: Sequence[str] = (),
) -> DataFrame:
    """Add an inclusive running sum ``<column>_so_far`` and a group total ``<column>_total`` for each of ``sum_cols``.

    Columns listed in ``previous`` are also lagged by one row into a struct, which is null for each group's first
    row. ``order_by`` must be unique within each group; see ``Slicing.of`` for the expected form.
    """
    sliced = with_slices(df, order_by, by)
    if previous:
        sliced = sliced.withColumn(PREVIOUS, struct(*previous))
    carry_in = _carry_in_rows(sliced, order_by, sum_cols, by).withColumn(
        _CARRY_IN, lit(True)
    )

    window = Window.partitionBy(*by, SLICE).orderBy(
        asc_nulls_last(_CARRY_IN), *order_by
    )
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    window_exprs = {PREVIOUS: lag(PREVIOUS).over(window)} if previous else {}
    for name in sum_cols:
        window_exprs[f"{name}_so_far"] = F.sum(name).over(cumulative_window)
        window_exprs[f"{name}_total"] = first(f"{name}_total").over(cumulative_window)
    combined = sliced.unionByName(carry_in, allowMissingColumns=True)
    return (
        combined.withColumns(window_exprs)
        .filter(col(_CARRY_IN).isNull())
        .drop(_CARRY_IN, SLICE)
    )


def with_previous_row(
    df: DataFrame, order_by: Sequence[Column], columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Add a ``previous`` struct with ``columns`` from the preceding row, or null for each group's first row."""
    return running_sums(df, order_by, [], by, previous=columns)


def _carry_in_rows(
    sliced: DataFrame,
    order_by: Sequence[Column],
    sum_cols: Sequence[str],
    by: Sequence[str],
) -> DataFrame:
    """Build each slice's carry-in row. These windows process one row per slice, regardless of group size."""
    window = Window.partitionBy(*by).orderBy(SLICE)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    group_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    agg_exprs = []
    for name in sum_cols:
        agg_exprs += [
            F.sum(F.sum(name)).over(preceding_window).alias(name),
            F.sum(F.sum(name)).over(group_window).alias(f"{name}_total"),
        ]
    if PREVIOUS in sliced.columns:
        agg_exprs.append(
            lag(max_by(PREVIOUS, struct(*order_by))).over(window).alias(PREVIOUS)
        )
    # An unsliced group needs a carry-in row only for its totals.
    source_df = sliced if sum_cols else sliced.filter(col(SLICE) > 0)
    return source_df.groupBy(*by, SLICE).agg(*agg_exprs)
