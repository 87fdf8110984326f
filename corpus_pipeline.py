"""Pipeline that turns raw documents into packed training sequences using the ``tillwatch.llm`` operators.

Each stage reads the previous stage's persisted output. All stages except the last preserve the document columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    crc32,
    input_file_name,
    length,
    regexp_extract,
    struct,
)

from tillwatch.llm.line_dedup import drop_frequent_lines
from tillwatch.llm.mixing import mix_sources
from tillwatch.llm.packing import split_into_pieces, pack_pieces
from tillwatch.llm.quality_rules import drop_low_quality
from tillwatch.llm.queries import standard_mixture
from tillwatch.llm.simhash import drop_near_duplicates
from tillwatch.llm.tokenizer import TextEncoder
from tillwatch.sources.scratch import stage
from tillwatch.sources.tables import read_table


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return drop_low_quality(docs)


def remove_frequent_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that appear in ten or more documents, keeping every row and recomputing ``n_chars``."""
    cleaned_df = drop_frequent_lines(_pack_passthrough_columns(docs, "doc_id", "text"))
    return _restore_document_columns(
        cleaned_df.withColumn("n_chars", length("text").cast("long")),
        docs,
        "text",
        "n_chars",
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per group."""
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents in training order, each sampled zero to three times according to the mixture weights."""
    mixed_df = mix_sources(
        _pack_passthrough_columns(docs, "doc_id", "text", "source"),
        standard_mixture(docs),
    )
    return _restore_document_columns(mixed_df, docs, "text")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise every row and pack its pieces into sequences, using windows that follow the stored row order."""
    file_number = regexp_extract(input_file_name(), r"part-(\d+)[^/]*$", 1).try_cast(
        "long"
    )
    pieces_df = split_into_pieces(
        docs.select("doc_id", "text", file_number.alias("file")),
        TextEncoder.from_file(),
    )
    return pack_pieces(
        pieces_df.withColumn("ids_crc32", crc32("ids")), order=["file"]
    ).drop("file")


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", remove_frequent_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result as Parquet to the cluster's shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs


def _pack_passthrough_columns(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Select ``input_cols`` and pack every column except ``text`` into a struct so an operator cannot overwrite them."""
    return docs.select(*input_cols, struct("*").dropFields("text").alias("others"))


def _restore_document_columns(
    result_df: DataFrame, docs: DataFrame, *updated_cols: str
) -> DataFrame:
    """Reverse ``_pack_passthrough_columns``, taking ``updated_cols`` from the operator's result."""
    return result_df.select(
        *(
            name if name in updated_cols else col("others")[name].alias(name)
            for name in docs.columns
        )
    )
