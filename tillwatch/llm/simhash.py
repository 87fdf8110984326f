"""Near-duplicate detection with SimHash.

Fingerprints are deduplicated before the search, so any number of exact duplicates is processed as a single row.

Text that is null or has no words gets fingerprint 0 and is matched like any other. Long texts are not truncated.
``component_id`` is null only if every ``doc_id`` in the group is null. Empty input produces an empty result.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col
from xxhash import xxh64_intdigest

from tillwatch.llm.batches import map_text
from tillwatch.llm.documents import (
    pack_row,
    document_key,
    deduplicate_by_key,
    unpack_row,
)
from tillwatch.llm.pigeonhole import to_bit_matrix, find_hamming_edges
from tillwatch.operators.graph import connected_components
from tillwatch.operators.joins import salted_left_join
from tillwatch.sources.scratch import stage

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash fingerprint: a bit is set if it is set in more than half of the shingles' XXH64 hashes.

    Shingles are space-joined word n-grams with A-Z lowercased. Text shorter than ``shingle_words`` is one shingle.
    """

    def hash_text(text_bytes: bytes) -> bytes:
        words = text_bytes.lower().split()
        shingles = zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), np.uint64
        )
        bit_counts = to_bit_matrix(hashes).sum(axis=0, dtype=np.uint32)
        return np.packbits(bit_counts > len(hashes) // 2, bitorder="little").tobytes()

    def hash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.frombuffer(
                b"".join(map(hash_text, texts.cast(pa.binary()).to_pylist())), "<i8"
            )
        )

    return map_text(text, hash_batch, "bigint")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row of ``docs``, including duplicate rows.

    Fingerprints within Hamming distance ``max_distance`` share an edge, and ``component_id`` is the minimum
    ``doc_id`` in the connected component. Only ``doc_id`` and ``text`` are read from ``docs``.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    components = _with_components(fingerprints, max_distance)
    component_ids = components.groupBy("component").agg(
        F.min("key.doc_id").alias("component_id")
    )
    labelled = salted_left_join(
        components.drop("key"), component_ids, ["component"], spread_by="fingerprint"
    )
    return salted_left_join(
        fingerprints, labelled, ["fingerprint"], spread_by="key"
    ).select("key.doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row per ``near_duplicate_groups`` group: the one with the minimum id, with all columns unchanged."""
    components = _with_components(
        _compute_fingerprints(docs, shingle_words), max_distance
    )
    canonical_keys = components.groupBy("component").agg(F.min("key").alias("key"))
    return unpack_row(
        deduplicate_by_key(pack_row(docs, document_key())).join(
            canonical_keys, "key", "semi"
        )
    )


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    return stage(
        docs.select(
            document_key(), simhash(col("text"), shingle_words).alias("fingerprint")
        )
    )


def _with_components(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct ``fingerprint`` with its minimum document ``key`` and connected ``component`` label."""
    vertices = stage(fingerprints.groupBy("fingerprint").agg(F.min("key").alias("key")))
    components = connected_components(
        stage(find_hamming_edges(vertices, max_distance))
    ).toDF("fingerprint", "component")
    labelled = vertices.join(components, "fingerprint", "left")
    return stage(labelled.withColumn("component", coalesce("component", "fingerprint")))
