"""Select documents similar to a target corpus using importance resampling (Xie et al., "DSIR", 2023).

A bag-of-n-grams model over hashed unigrams and bigrams is fitted to each of the target and raw corpora. A document's
importance weight is the ratio of its probabilities under the two models. Adding Gumbel noise to the log-weights and
taking the top k samples k documents without replacement, in proportion to their weights.

Null texts and texts without tokens have no n-grams and a log-weight of 0; they rank last and are never selected. Long
texts are not truncated. Every row is counted and returned, even with a null or duplicate ``doc_id``, and rows with the
same id and text get consecutive ranks. Other columns are ignored. An empty target gives all documents equal weight, and
empty input produces an empty result.
"""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, log, when, xxhash64
from xxhash import xxh3_64_intdigest

from tillwatch.llm.batches import (
    to_struct_array,
    map_text,
    aggregate_counts,
    slice_texts,
)
from tillwatch.llm.documents import document_key, uniform_draw
from tillwatch.operators.running import running_sums
from tillwatch.sources.scratch import stage

BUCKETS = 2**16

# A token is a run of letters and digits or a run of punctuation. All non-ASCII bytes are treated as letters.
_TOKEN = re.compile(rb"[\w\x80-\xff]+|[^\w\s\x80-\xff]+")

# An odd multiplier, so that a bigram's hash depends on the order of its tokens.
_BIGRAM_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class ImportanceModel:
    """Log ratio of target probability to raw corpus probability for each n-gram hash bucket."""

    log_ratio: np.ndarray

    @classmethod
    def fit(
        cls, target_df: DataFrame, raw_df: DataFrame, buckets: int = BUCKETS
    ) -> "ImportanceModel":
        """Fit the model from the n-gram counts of all texts in both corpora.

        Target counts are smoothed towards the raw distribution so that n-grams are not penalized just for being rare.
        """
        target_counts = _count_ngrams(target_df, buckets)
        raw_counts = _count_ngrams(raw_df, buckets)
        raw_probs = (raw_counts + 1) / (raw_counts.sum() + buckets)
        target_probs = (target_counts + buckets * raw_probs) / (
            target_counts.sum() + buckets
        )
        return cls(np.log(target_probs / raw_probs))

    def resample(self, docs: DataFrame, k: int, seed: int = 0) -> DataFrame:
        """Return ``doc_id``, ``n_ngrams``, ``log_weight``, the 1-based sampling rank ``draw`` and a top-``k`` flag
        ``selected`` for each input row. Sampling is deterministic for a given input and seed.
        """
        log_ratio_bc = docs.sparkSession.sparkContext.broadcast(self.log_ratio)

        def compute_log_weights(texts: pa.Array) -> pa.StructArray:
            log_ratios = [
                log_ratio_bc.value[bucket_ids]
                for bucket_ids in _ngram_buckets(texts, len(log_ratio_bc.value))
            ]
            return to_struct_array(
                n_ngrams=list(map(len, log_ratios)),
                log_weight=list(map(np.sum, log_ratios)),
            )

        weight = map_text(
            col("text"), compute_log_weights, "n_ngrams bigint, log_weight double"
        ).alias("weight")
        weighted_df = stage(
            docs.select(document_key(), weight).select(
                "key", "weight.*", lit(1).alias("draws")
            )
        )
        gumbel_noise = -log(-log(uniform_draw("key", seed)))
        has_ngrams = col("n_ngrams") > 0
        sort_key = when(has_ngrams, -(col("log_weight") + gumbel_noise)).otherwise(
            np.finfo(np.float32).max.item()
        )
        ranked_df = running_sums(
            weighted_df, [sort_key, xxhash64("key")], ["draws"]
        ).withColumnRenamed("draws_so_far", "draw")
        is_selected = (has_ngrams & (col("draw") <= k)).alias("selected")
        return ranked_df.select(
            "key.doc_id", "n_ngrams", "log_weight", "draw", is_selected
        )


def _ngram_buckets(texts: pa.Array, buckets: int) -> list[np.ndarray]:
    """Return the hash bucket ids of each text's unigrams and bigrams, after ASCII lowercasing."""
    bucket_ids = []
    for utf8 in texts.fill_null("").cast(pa.binary()).to_pylist():
        unigrams = np.fromiter(
            map(xxh3_64_intdigest, _TOKEN.findall(utf8.lower())), np.uint64
        )
        hashes = np.concatenate(
            [unigrams, unigrams[:-1] * _BIGRAM_HASH_MULTIPLIER + unigrams[1:]]
        )
        bucket_ids.append((((hashes >> 32) * np.uint64(buckets)) >> 32).astype(np.intp))
    return bucket_ids


def _count_ngrams(docs: DataFrame, buckets: int) -> np.ndarray:
    def update_counts(counts: np.ndarray, batch: pa.RecordBatch) -> None:
        for chunk in slice_texts(batch["text"]):
            counts += np.bincount(
                np.concatenate(_ngram_buckets(batch["text"][chunk], buckets)),
                minlength=buckets,
            )

    return aggregate_counts(docs.select("text"), update_counts, (buckets,))
