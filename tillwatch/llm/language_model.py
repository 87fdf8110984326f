"""Score documents with a neural language model trained on the corpus itself.

Texts are tokenized into ASCII-lowercased words followed by an end-of-sequence (EOS) token. The most frequent tokens
each get their own network *symbol*; all others map to a shared symbol by suffix hash. The network predicts the next
symbol, whose probability is split among its tokens by add-one smoothed counts, with one count reserved for unseen
tokens. The counts cover the full vocabulary, which stays in Spark: only the head is broadcast, and the tail is joined.

A null or empty text yields only the EOS token, and long texts are not truncated. Every row is counted and scored, even
with a null or duplicate ``doc_id``; rows are deduplicated by id and text for network training. Other columns are
ignored. With no training rows every token is out of vocabulary, and empty input produces no scores.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from math import ceil, log, log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    log2,
    monotonically_increasing_id,
    octet_length,
    pmod,
    rint,
    xxhash64,
    zeroifnull,
)
from xxhash import xxh32_intdigest

from tillwatch.llm.batches import (
    to_list_array,
    to_struct_array,
    map_text,
    sum_cells,
    aggregate_counts,
    slice_texts,
)
from tillwatch.llm.log_bilinear import LogBilinear
from tillwatch.operators.joins import salted_left_join
from tillwatch.sources.scratch import stage

# Together with ``LanguageModelSettings.head_tokens``, this caps the broadcast size. Longer tokens always go to the tail.
MAX_HEAD_TOKEN_BYTES = 64

# Growth factor for the number of shards from one training wave to the next.
WAVE_GROWTH = 8

_CHUNK_BYTES = 2**22

# Parameters are summed in fixed point with this step size, so the model does not depend on summation order.
_QUANTUM = 2.0**-24


@dataclass(frozen=True)
class LanguageModelSettings:
    """Hyperparameters. There are ``classes * class_size`` symbols (under 65,000), of which ``endings`` are suffix buckets."""

    classes: int = 64
    class_size: int = 64
    endings: int = 1024
    context_length: int = 3
    dimensions: int = 15
    head_tokens: int = 2**18
    shard_tokens: int = 2**20
    learning_rate: float = 0.3
    seed: int = 0


@dataclass(frozen=True)
class HeadVocabulary:
    """The most frequent ``tokens`` and their ``counts``. The first ``words`` tokens each have a dedicated symbol."""

    tokens: pa.Array
    counts: np.ndarray
    words: int
    symbols: int

    def look_up(self, tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's symbol and count. The count is 0 for tokens outside the head vocabulary."""
        encoded = tokens.dictionary_encode()
        ranks = (
            pc.index_in(encoded.dictionary, self.tokens)
            .fill_null(len(self.tokens))
            .to_numpy()
        )
        suffixes = pc.binary_slice(
            encoded.dictionary.cast(pa.binary()), -3, 2**31 - 1
        ).dictionary_encode()
        hashes = np.fromiter(
            map(xxh32_intdigest, suffixes.dictionary.to_pylist()), np.int64
        )
        suffix_symbols = self.words + hashes[suffixes.indices.to_numpy()] % (
            self.symbols - self.words
        )
        symbols = np.where(ranks < self.words, ranks, suffix_symbols)
        counts = np.append(self.counts, 0)[ranks]
        return (
            symbols.astype(np.uint16)[encoded.indices.to_numpy()],
            counts[encoded.indices.to_numpy()],
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``counts`` covers every training ``token``; ``mass`` is the total smoothed count per symbol."""

    counts: DataFrame
    train_tokens: int
    distinct_tokens: int
    head: HeadVocabulary
    mass: np.ndarray
    network: LogBilinear

    @classmethod
    def fit(
        cls, docs: DataFrame, settings: LanguageModelSettings = LanguageModelSettings()
    ) -> "LanguageModel":
        """Count and train on all tokens in ``docs``. The model does not depend on row order or partitioning."""
        partial_counts_df = docs.select("text").mapInArrow(
            _count_tokens, "token string, count bigint"
        )
        counts_df = stage(
            partial_counts_df.groupBy("token").agg(F.sum("count").alias("count"))
        )
        total_tokens, vocab_size = counts_df.agg(
            zeroifnull(F.sum("count")), count("*")
        ).first()
        head = _build_head_vocabulary(counts_df, settings)

        def update_mass(mass: np.ndarray, batch: pa.RecordBatch) -> None:
            np.add.at(
                mass,
                symbol_vocab.look_up(batch["token"])[0],
                batch["count"].to_numpy() + 1,
            )

        symbol_vocab = replace(
            head,
            tokens=head.tokens.take(np.arange(head.words)),
            counts=head.counts[: head.words],
        )
        mass = aggregate_counts(counts_df, update_mass, (head.symbols,))
        mass[head.words :] += 1
        unigram_probs = (mass / mass.sum()).reshape(
            settings.classes, settings.class_size
        )
        network = LogBilinear.untrained(
            unigram_probs, settings.context_length, settings.dimensions, settings.seed
        )
        network = _train(
            network,
            docs,
            symbol_vocab,
            max(ceil(total_tokens / settings.shard_tokens), 1),
            settings,
        )
        return cls(counts_df, total_tokens, vocab_size, head, mass, network)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training) and two log10 probabilities for each
        input row: ``score`` from this model and ``base_score`` from an add-one smoothed unigram baseline.
        """
        model_bc = docs.sparkSession.sparkContext.broadcast(
            (self.head, np.log10(self.mass), self.network)
        )
        partial_scores = map_text(
            col("text"),
            lambda texts: _score_symbols(texts, *model_bc.value),
            "n_tokens bigint, by_symbols double, n_known bigint, by_counts double, tail array<string>",
            _CHUNK_BYTES,
        )
        scored_df = docs.select("doc_id", partial_scores.alias("measured")).select(
            "doc_id", "measured.*"
        )
        # Materialize the generated row ids so they stay stable when downstream tasks are rerun.
        scored_df = stage(scored_df.withColumn("serial", monotonically_increasing_id()))

        tail_df = scored_df.select("serial", explode("tail").alias("token"))
        known_tail_df = salted_left_join(
            tail_df, self.counts, ["token"], spread_by="serial"
        ).filter(col("count") > 0)
        quantized_log_count = rint(F.log10(col("count") + 1) * 2.0**32).cast("long")
        tail_score = (F.sum(quantized_log_count) / 2.0**32).alias("by_tail")
        tail_scores_df = known_tail_df.groupBy("serial").agg(
            count("*").alias("n_tail"), tail_score
        )
        log_normalizer = col("n_tokens") * log10(
            self.train_tokens + self.distinct_tokens + 1
        )
        count_score = col("by_counts") + zeroifnull("by_tail")
        return (
            scored_df.drop("tail")
            .join(tail_scores_df, "serial", "left")
            .select(
                "doc_id",
                "n_tokens",
                (col("n_known") + zeroifnull("n_tail")).alias("n_known"),
                (count_score - log_normalizer).alias("base_score"),
                (count_score + col("by_symbols")).alias("score"),
            )
        )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened tokens and the token count of each text. The EOS token is the empty string."""
    with_eos = pc.binary_join_element_wise(
        pc.ascii_lower(texts.cast(pa.string()).fill_null("")), "", " "
    )
    token_lists = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(with_eos))
    return token_lists.flatten(), pc.list_value_length(token_lists).to_numpy().astype(
        np.int64
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in slice_texts(batch["text"], _CHUNK_BYTES):
            yield pa.record_batch(
                _tokenize(batch["text"][chunk])[0].value_counts().flatten(),
                names=["token", "count"],
            )


def _build_head_vocabulary(
    counts_df: DataFrame, settings: LanguageModelSettings
) -> HeadVocabulary:
    eligible_df = counts_df.filter(octet_length("token") <= MAX_HEAD_TOKEN_BYTES)
    # Derive a minimum count for the head from a histogram with at most 1,000 bins. Without this cutoff, every task
    # would emit a full ``head_tokens`` candidates for the top-k.
    histogram_df = eligible_df.groupBy(floor(16 * log2("count"))).agg(
        F.min("count").alias("least"), count("*").alias("size")
    )
    min_count, n_candidates = 0, 0
    for count_bin in sorted(histogram_df.collect(), reverse=True):
        if n_candidates < settings.head_tokens:
            min_count = count_bin.least
            n_candidates = n_candidates + count_bin.size
    top_tokens = (
        eligible_df.filter(col("count") >= min_count)
        .orderBy(desc("count"), "token")
        .limit(settings.head_tokens)
        .toArrow()
    )
    n_symbols = settings.classes * settings.class_size
    n_words = min(len(top_tokens), n_symbols - settings.endings)
    return HeadVocabulary(
        top_tokens["token"].combine_chunks(),
        top_tokens["count"].to_numpy(),
        n_words,
        n_symbols,
    )


def _train(
    network: LogBilinear,
    docs: DataFrame,
    head: HeadVocabulary,
    n_shards: int,
    settings: LanguageModelSettings,
) -> LogBilinear:
    """Train for one epoch on hash-partitioned shards, in waves that each start from the previous wave's averaged model.

    The first wave uses a single shard to establish a common embedding space, so later models can be averaged.
    The learning rate decays with each wave to keep the per-shard models from diverging.
    """

    def encode(texts: pa.Array) -> pa.Array:
        tokens, lengths = _tokenize(texts)
        sequences = np.split(head.look_up(tokens)[0], lengths.cumsum()[:-1])
        return pa.array([symbols.tobytes() for symbols in sequences], pa.binary())

    doc_hash = xxhash64("doc_id", "text")
    symbols = map_text(col("text"), encode, "binary", _CHUNK_BYTES)
    encoded_df = stage(
        docs.select(pmod(doc_hash, n_shards), doc_hash, symbols).toDF(
            "shard", "identity", "symbols"
        )
    )
    first_shard, wave = 0, 0
    while first_shard < n_shards:
        last_shard = first_shard + WAVE_GROWTH**wave - 1
        learning_rate = settings.learning_rate / (1 + 2 * wave)
        network = _train_wave(
            network,
            encoded_df.filter(col("shard").between(first_shard, last_shard)),
            learning_rate,
            settings.seed,
        )
        first_shard, wave = last_shard + 1, wave + 1
    return network


def _train_wave(
    network: LogBilinear, encoded_df: DataFrame, learning_rate: float, seed: int
) -> LogBilinear:
    def train_shard(shard: pa.Table) -> pa.Table:
        sequences = [
            np.frombuffer(row, np.uint16)
            for row in shard.sort_by("identity")["symbols"].to_pylist()
        ]
        rng = np.random.default_rng([seed, shard["shard"][0].as_py()])
        lengths = np.fromiter(map(len, sequences), np.int64)
        shard_network = network.trained(
            np.concatenate(sequences), lengths, learning_rate, rng
        )
        # Append a 1 so the last cell sums to the number of shards.
        values = np.append(
            np.rint(shard_network.parameters / _QUANTUM).astype(np.int64), 1
        )
        return pa.table({"cell": np.arange(len(values)), "value": values})

    shards = encoded_df.repartition("shard").distinct().groupBy("shard")
    sums = sum_cells(
        shards.applyInArrow(train_shard, "cell bigint, value bigint"),
        (len(network.parameters) + 1,),
    )
    return (
        replace(
            network, parameters=(sums[:-1] * _QUANTUM / sums[-1]).astype(np.float32)
        )
        if sums[-1]
        else network
    )


def _score_symbols(
    texts: pa.Array, head: HeadVocabulary, log_mass: np.ndarray, network: LogBilinear
) -> pa.StructArray:
    """Return each text's partial scores, excluding tail counts, and the tail tokens that still need a count lookup."""
    tokens, lengths = _tokenize(texts)
    symbols, counts = head.look_up(tokens)
    offsets = lengths.cumsum() - lengths
    n_head_tokens = np.add.reduceat(counts > 0, offsets, dtype=np.int64)
    return to_struct_array(
        n_tokens=lengths,
        by_symbols=np.add.reduceat(
            network.log_probabilities(symbols, lengths) / log(10) - log_mass[symbols],
            offsets,
        ),
        n_known=n_head_tokens,
        by_counts=np.add.reduceat(np.log10(counts + 1), offsets),
        tail=to_list_array(tokens.filter(counts == 0), lengths - n_head_tokens),
    )
