"""Remove boilerplate lines shared by many documents, such as menus and footers, using only built-in Spark functions.

Texts are split on line feeds. Lines are trimmed and ASCII-lowercased for comparison, and blank lines are always kept.
A null text is treated as one empty line. Each line is counted once per document, and rows with the same ``doc_id`` and
``text`` count as one document; a null id is treated like any other id. Empty input produces an empty result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    get,
    isnull,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from tillwatch.llm.documents import (
    SPACES,
    ascii_lower,
    pack_row,
    document_key,
    unpack_row,
)
from tillwatch.llm.line_index import HASH_COLUMNS, LineIndex
from tillwatch.operators.joins import salted_left_join
from tillwatch.sources.scratch import scratch_path, stage

MIN_DOCUMENTS = 10
BATCHES = 4


def hash_lines(docs: DataFrame) -> DataFrame:
    """Return the document ``key``, 0-based ``line_no`` and hash columns ``high, low`` for each non-blank line."""
    lines_df = docs.select(document_key(), "text").select(
        "key", posexplode(_split_lines("text")).alias("line_no", "line")
    )
    non_blank_df = lines_df.filter(col("line").rlike(f"[^{SPACES}]"))
    normalized_df = non_blank_df.withColumn(
        "line", ascii_lower(btrim("line", lit(SPACES)))
    )
    hash_cols = [xxhash64(lit(name), "line").alias(name) for name in HASH_COLUMNS]
    return normalized_df.select("key", "line_no", *hash_cols)


def drop_frequent_lines(
    docs: DataFrame, min_documents: int = MIN_DOCUMENTS, batches: int = BATCHES
) -> DataFrame:
    """Remove all lines that appear in at least ``min_documents`` documents; see ``remove_lines``.

    Lines are hashed once and added to a new index in ``batches`` batches. The batch count does not affect the result.
    """
    spark = docs.sparkSession
    scratch_dir = scratch_path(spark, "lines")
    batched_df = hash_lines(docs).withColumn("batch", pmod(F.hash("key"), batches))
    batched_df.write.partitionBy("batch").parquet(f"{scratch_dir}/hashed")
    lines_df = spark.read.schema(batched_df.schema).parquet(f"{scratch_dir}/hashed")
    index = LineIndex(spark, f"{scratch_dir}/index", min_documents)
    for batch in range(batches):
        index.add(lines_df.filter(col("batch") == batch), f"batch-{batch}")
    return remove_lines(docs, lines_df, index.frequent())


def remove_lines(
    docs: DataFrame, lines_df: DataFrame, blocklist_df: DataFrame
) -> DataFrame:
    """Remove lines whose hash is in ``blocklist_df``, given the ``hash_lines`` output for ``docs`` as ``lines_df``.

    Returns every row, including duplicates, and adds ``n_lines`` (before removal) and ``n_dropped``, replacing any
    columns with those names. A text with no lines removed is unchanged, even if null; one with all lines removed
    becomes an empty string.
    """
    matched_df = salted_left_join(
        lines_df,
        stage(blocklist_df.withColumn("unwanted", lit(True))),
        HASH_COLUMNS,
        spread_by="key",
    ).filter("unwanted")
    dropped_lines_df = stage(
        matched_df.groupBy("key").agg(collect_set("line_no").alias("dropped"))
    )
    joined_df = (
        pack_row(docs, document_key())
        .join(dropped_lines_df, "key", "left")
        .withColumn("lines", _split_lines("row.text"))
    )
    retained_line_nos = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    cleaned_text = array_join(
        transform(retained_line_nos, lambda line_no: get("lines", line_no)), "\n"
    )
    result_cols = {
        "text": when(isnull("dropped"), col("row.text")).otherwise(cleaned_text),
        "n_lines": size("lines").cast("long"),
        "n_dropped": coalesce(array_size("dropped"), lit(0)).cast("long"),
    }
    return unpack_row(joined_df.withColumns(result_cols), *result_cols)


def _split_lines(text_col: str) -> Column:
    return split(coalesce(text_col, lit("")), "\n")
