"""Data quality checks on raw lines and payments, to catch bad data before it reaches the model."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    create_map,
    explode,
    least,
    lit,
    when,
    xxhash64,
)

from tillwatch.functions.cells import cell_count
from tillwatch.functions.periods import day
from tillwatch.operators.joins import salted_left_join
from tillwatch.operators.skew import find_hot_keys
from tillwatch.schema import BALANCES, PAYMENT_COLUMNS, PAYMENT_TYPES
from tillwatch.sources.csv_export import parse_lines


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse and validate raw lines, skipping headers and blank lines.

    Adds the typed payment columns, the field count (``cells``) and a rejection ``reason``: either ``cell_count``, or
    ``bad_number`` with the first unparseable column in ``bad_column``. ``reason`` is null for valid lines.
    """
    parsed = parse_lines(lines).withColumn("cells", cell_count(col("line_text")))
    cast_failures = [
        when(col("raw")[name].isNotNull() & col(name).isNull(), name)
        for name in PAYMENT_COLUMNS
    ]
    cell_count_matches = col("cells") == len(PAYMENT_COLUMNS)
    return (
        parsed.withColumn(
            "bad_column", when(cell_count_matches, coalesce(*cast_failures))
        )
        .withColumn(
            "reason",
            when(~cell_count_matches, "cell_count").when(
                col("bad_column").isNotNull(), "bad_number"
            ),
        )
        .drop("raw")
    )


def payment_checks() -> dict[str, Column]:
    """Return a mapping from check name to failure condition."""
    return {
        **{f"null_{name}": col(name).isNull() for name in PAYMENT_COLUMNS},
        "unknown_type": ~col("type").isin(*PAYMENT_TYPES),
        "negative_amount": col("amount") < 0,
        "negative_balance": least(*BALANCES) < 0,
        "negative_step": col("step") < 0,
    }


def daily_quality_metrics(payments: DataFrame) -> DataFrame:
    """Count the payments that fail each check per day. Payments with a null step are grouped under a null day."""
    failure_counts = create_map(
        *(
            expr
            for name, condition in payment_checks().items()
            for expr in (lit(name), count_if(condition))
        )
    )
    daily = payments.groupBy(day().alias("day")).agg(
        count("*").alias("n"), failure_counts.alias("failures")
    )
    return daily.select(
        "day", "n", explode("failures").alias("check_name", "failed")
    ).select(
        "day",
        "check_name",
        "n",
        "failed",
        (col("failed") / col("n")).alias("failed_share"),
    )


def find_duplicates(payments: DataFrame) -> DataFrame:
    """Return payments that duplicate an earlier one on all payment columns, with ``first_txn_id`` and ``copies``.

    Uses a single window over the ledger. Hot keys with too many duplicates for one task are aggregated separately
    and joined back.
    """
    (hot_keys,) = find_hot_keys(payments, PAYMENT_COLUMNS)
    agg_exprs = {"first_txn_id": F.min("txn_id"), "copies": count("*")}
    # Leading with a hash keeps the sort cheap, and adding zero normalises -0.0 to 0.0.
    key_cols = [
        col(name) + 0.0 if name in ("amount", *BALANCES) else col(name)
        for name in PAYMENT_COLUMNS
    ]
    window = Window.partitionBy(xxhash64(*key_cols), *key_cols)
    with_counts = payments.filter(~hot_keys.contain_row()).withColumns(
        {name: expr.over(window) for name, expr in agg_exprs.items()}
    )
    if hot_keys:
        hot_rows = payments.filter(hot_keys.contain_row())
        hot_counts = hot_rows.groupBy(*PAYMENT_COLUMNS).agg(
            *(expr.alias(name) for name, expr in agg_exprs.items())
        )
        with_counts = with_counts.unionByName(
            salted_left_join(hot_rows, hot_counts, hot_keys, spread_by="txn_id")
        )
    return with_counts.filter(col("txn_id") > col("first_txn_id"))
