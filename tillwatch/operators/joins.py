"""Join helpers for null-safe matching, skewed keys and very large tables."""

from collections.abc import Sequence
from functools import partial, reduce
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    explode,
    expr,
    first,
    isnull,
    lit,
)
from pyspark.sql.types import IntegralType

from tillwatch.operators.skew import HotKeys, find_hot_keys
from tillwatch.operators.spans import Span

MAX_BROADCAST_ROWS = 100_000

# At this many keys per 64-bit word, the Bloom filter has a false positive rate of a few percent. Once the broadcast
# filter is capped at MAX_FILTER_WORDS, the rate rises, which costs time but never affects correctness.
FILTER_KEYS_PER_WORD = 8
MAX_FILTER_WORDS = 2_000_000


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Equi-join on ``keys``, treating nulls as equal. The key columns of ``left`` are kept."""
    aliases = {name: f"_other_{name}" for name in keys}
    join_condition = expr(
        " AND ".join(f"`{name}` <=> `{alias}`" for name, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def salted_left_join(
    left: DataFrame, right: DataFrame, key: Sequence[str] | HotKeys, spread_by: str
) -> DataFrame:
    """Left-join ``right``, which must have at most one row per key, to ``left``.

    Rows with a hot key are salted by the ``spread_by`` column, and only those keys are replicated in ``right``.
    ``key`` is either the join column names or a precomputed ``HotKeys``.
    """
    (hot_keys,) = [key] if isinstance(key, HotKeys) else find_hot_keys(left, key)
    if not hot_keys:
        return null_safe_join(left, right, hot_keys.columns, "left")
    salted = left.withColumn("_salt", hot_keys.salt(spread_by))
    replicated = right.withColumn("_salt", explode(hot_keys.salts()))
    return null_safe_join(
        salted, replicated, [*hot_keys.columns, "_salt"], "left"
    ).drop("_salt")


def semi_join(stored: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of a large stored table that match a row of ``keys`` on every column of ``keys``.

    Integer keys also add a range filter to prune the scan. Spark broadcasts ``keys`` when it is small enough, so a
    small batch does not shuffle the table.
    """
    if stored.inputFiles():
        for name in (
            field.name
            for field in keys.schema
            if isinstance(field.dataType, IntegralType)
        ):
            stored = stored.filter(Span.of(keys, name).holds_row())
    return null_safe_join(stored, keys.distinct(), keys.columns, "semi")


def anti_join(df: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` is absent from a large stored table. The key must be unique on both sides."""
    return df.join(semi_join(stored.select(key), df.select(key)), key, "anti")


def selective_join(
    stored: DataFrame, small_df: DataFrame, key: str, how: Literal["inner", "left"]
) -> DataFrame:
    """Join a large table to rows that match only a subset of it, without shuffling the rest.

    If ``small_df`` is too large to broadcast, a Bloom filter of its integer ``key`` is broadcast instead. Both inputs
    are read twice.
    """
    count = small_df.count()
    if count <= MAX_BROADCAST_ROWS:
        return stored.join(small_df, key, how)
    hash_sql = f"xxhash64(bigint(`{key}`))"
    num_words = min(count // FILTER_KEYS_PER_WORD + 1, MAX_FILTER_WORDS)
    word_index = expr(f"pmod(shiftright({hash_sql}, 24), {num_words})")
    mask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
            for shift in range(0, 24, 6)
        )
    )
    bloom = small_df.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    probed = stored.withColumn("_word", word_index).join(
        broadcast(bloom), "_word", "left"
    )
    may_match = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    candidates, unmatched = (
        probed.filter(condition).drop("_word", "_bits")
        for condition in (may_match, ~may_match)
    )
    joined = candidates.join(small_df, key, how)
    return (
        joined
        if how == "inner"
        else joined.unionByName(unmatched, allowMissingColumns=True)
    )


def selective_anti_join(stored: DataFrame, small_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of a large table whose ``key`` is not in ``small_df``, using ``selective_join``."""
    # Use a left join: Spark would push an anti-join below the Bloom filter and shuffle every row.
    flagged = selective_join(
        stored, small_df.select(key, lit(True).alias("_found")), key, "left"
    )
    return flagged.filter(isnull("_found")).select(stored.columns)


def merge_aggregates(*tables: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Merge the columns of tables that each have at most one row per group, or a single row if ``by`` is empty."""
    unioned = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tables)
    aggregates = [
        first(name, ignorenulls=True).alias(name)
        for name in unioned.columns
        if name not in by
    ]
    return unioned.groupBy(*by).agg(*aggregates)


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark a narrow table for broadcast if it has at most ``max_rows`` rows; otherwise leave it to a shuffle join."""
    head = df.limit(max_rows + 1).toArrow()
    if head.num_rows > max_rows:
        return df
    return broadcast(df.sparkSession.createDataFrame(head, df.schema))
