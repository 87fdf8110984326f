"""Predefined queries that run the corpus operators on a directory of Parquet tables. Each takes ``(spark, data_dir)``.

The directory contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic) and
``embeddings`` (vec_id, embedding). Tests compare results against the DuckDB reference ``.sql`` files in this package.
"""

from functools import reduce
from operator import or_
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    broadcast,
    coalesce,
    col,
    crc32,
    format_string,
    get,
    lit,
    row_number,
    sha2,
    xxhash64,
)

from tillwatch.llm.documents import text_or_empty
from tillwatch.llm.importance import ImportanceModel
from tillwatch.llm.language_id import LanguageIdentifier
from tillwatch.llm.language_model import LanguageModel
from tillwatch.llm.line_dedup import drop_frequent_lines
from tillwatch.llm.mixing import Mixture, plan_mix
from tillwatch.llm.packing import split_into_pieces, pack_pieces
from tillwatch.llm.quality_rules import MEASURES, base_rules, evaluate_quality
from tillwatch.llm.simhash import near_duplicate_groups
from tillwatch.llm.tokenizer import TextEncoder
from tillwatch.llm.top_k import quantize, top_k
from tillwatch.sources.tables import read_table

# Maximum number of high-quality documents in the resampling target set. Capped because their ids are broadcast.
MAX_TARGET_DOCUMENTS = 100_000

# Source weights at the start, middle and end of training. The schedules average 5, 2 and 1 and sum to 8 at every
# point, so the share of the low-weight sources increases over training.
SCHEDULES = ((6.0, 5.0, 4.0), (1.5, 2.0, 2.5), (0.5, 1.0, 1.5))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the minimum id in its near-duplicate connected component."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a language model and a unigram baseline fitted on 6 of 7 folds."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=7)
    model = LanguageModel.fit(docs.filter(~held_out))
    train_tokens = lit(model.train_tokens).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id", held_out, "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight and whether resampling selects it.

    The target is the documents labelled high-quality and not toxic. Their share of all labels is the sampling fraction.
    """
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    is_target = (col("quality") == 1) & ~col("toxic").eqNullSafe(1)
    target_ids = (
        labels.filter(is_target)
        .select("doc_id")
        .orderBy(xxhash64("doc_id"))
        .limit(MAX_TARGET_DOCUMENTS)
    )
    model = ImportanceModel.fit(
        docs.join(broadcast(target_ids), "doc_id", "semi"), docs
    )
    sample_fraction = labels.agg(
        coalesce(avg(is_target.cast("int")), lit(1.0))
    ).first()[0]
    return model.resample(docs, k=round(sample_fraction * docs.count()))


def frequent_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in ten or more documents; return per-document line counts and a hash of the remaining text."""
    cleaned = drop_frequent_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return cleaned.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and token checksum."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    pieces = split_into_pieces(docs, TextEncoder.from_file())
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, whether it fails a base rule and whether the filter cascade keeps it."""
    evaluated = evaluate_quality(read_table(spark, data_dir, "documents"))
    return evaluated.select(
        "doc_id",
        *MEASURES,
        reduce(or_, base_rules().values()).alias("base_failed"),
        "kept",
    )


def language_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's primary language and language spans with a model fitted on 2 of 3 folds."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    predictions = LanguageIdentifier.fit(docs.filter(~held_out)).identify(
        docs.select("doc_id", "text")
    )
    return predictions.select("doc_id", held_out, "lang_pred", "score", "spans")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five inner-product neighbours of every fiftieth embedding, after quantizing to steps of 1/256."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(col("embedding"), 256).alias("vector")
    )
    return top_k(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and positions under ``standard_mixture``, sorted by first position."""
    docs = read_table(spark, data_dir, "documents")
    plan = plan_mix(docs, standard_mixture(docs))
    sorted_plan = plan.orderBy(get("positions", 0).asc_nulls_last(), "doc_id")
    return sorted_plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "positions"
    )


def standard_mixture(docs: DataFrame) -> Mixture:
    """Build a corpus-sized mixture, assigning ``SCHEDULES`` round-robin to the sources sorted by name, nulls last."""
    schedule_index = (
        row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    ) % len(SCHEDULES)
    weights = get(
        array(*(lit(list(schedule)) for schedule in SCHEDULES)), schedule_index
    )
    return Mixture(docs.select("source").distinct().withColumn("weights", weights))


def sql_for(name: str) -> str:
    """Read the query in ``<name>.sql`` from this package."""
    return Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")


def _in_fold(fold: int, of: int) -> Column:
    """Return a ``held_out`` flag that is true if ``doc_id`` hashes to ``fold``. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold).alias("held_out")
