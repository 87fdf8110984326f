"""Pack tokenised documents into training sequences using sum-of-squares bin packing.

The algorithm counts open sequences by remaining capacity, and places each piece so as to minimise the sum of the
squared counts (Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing", 2006). This keeps gaps of every size
available for later pieces. It is sequential, so the pieces are split into fixed-size windows that are packed in
parallel. Packing uses only the lengths; the tokens are joined back afterwards.

A null or empty text yields only the end token. Each row is a separate document, even if its ``doc_id`` is null or
duplicated. Empty input produces an empty result.
"""

from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    inline_outer,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    struct,
)

from tillwatch.llm.batches import (
    to_list_array,
    to_struct_array,
    map_text,
    positions_in_groups,
)
from tillwatch.llm.documents import pack_row, unpack_row
from tillwatch.llm.tokenizer import TextEncoder
from tillwatch.operators.running import running_sums
from tillwatch.sources.scratch import stage

SEQUENCE_LENGTH = 2048
WINDOW_PIECES = 2**16

_PIECE_COLUMNS = ("piece", "start", "length", "ids")
_PIECES_DDL = "array<struct<piece int, start bigint, length bigint, ids binary>>"


def split_into_pieces(
    docs: DataFrame,
    encoder: TextEncoder,
    sequence_length: int = SEQUENCE_LENGTH,
    end_id: int = 0,
) -> DataFrame:
    """Tokenise each ``text``, append ``end_id`` and split into pieces. All but the first piece fill a whole sequence.

    Each output row has the index ``piece``, its ``start`` token offset in the document, its ``length``, and the token
    ``ids`` as little-endian unsigned 32-bit integers. Existing columns with these names are overwritten, ``text`` is
    dropped, and all other columns are preserved.
    """
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(encoder)

    def encode_and_split(texts: pa.Array) -> pa.ListArray:
        encoded_docs = [
            np.append(ids, np.uint32(end_id))
            for ids in broadcast_encoder.value.encode(texts)
        ]
        doc_lengths = np.fromiter(map(len, encoded_docs), np.int64)
        piece_counts = -(-doc_lengths // sequence_length)
        piece = positions_in_groups(piece_counts)
        end = (
            doc_lengths.repeat(piece_counts)
            - (piece_counts.repeat(piece_counts) - 1 - piece) * sequence_length
        )
        length = np.minimum(end, sequence_length)
        chunks = np.split(
            np.concatenate(encoded_docs).astype("<u4"), length.cumsum()[:-1]
        )
        ids = pa.array([chunk.tobytes() for chunk in chunks], pa.binary())
        return to_list_array(
            to_struct_array(
                piece=piece.astype(np.int32), start=end - length, length=length, ids=ids
            ),
            piece_counts,
        )

    pieces = map_text(make_valid_utf8("text"), encode_and_split, _PIECES_DDL).alias(
        "pieces"
    )
    return unpack_row(
        pack_row(docs, pieces).select("row", inline_outer("pieces")), *_PIECE_COLUMNS
    ).drop("text")


def pack_pieces(
    pieces: DataFrame,
    sequence_length: int = SEQUENCE_LENGTH,
    order: Sequence[str] = ("doc_id", "piece"),
    window_pieces: int = WINDOW_PIECES,
) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` within it. ``length`` must be from 1 to ``sequence_length``.

    Rows are assigned to windows by the numeric ``order`` columns, and sequence ids increase across windows, which
    preserves curriculum order. Ties keep input order. Existing ``sequence_id`` and ``offset`` columns are overwritten.
    """
    sort_keys = [
        coalesce(name, lit(0)).alias(f"order_{index}")
        for index, name in enumerate(order)
    ]
    # Materialise the generated row ids so that they stay stable when downstream tasks are retried or recomputed.
    staged = stage(
        pack_row(
            pieces, "length", *sort_keys, monotonically_increasing_id().alias("serial")
        )
    )
    metadata = staged.drop("row").withColumn("pieces", lit(1))
    ranked = running_sums(
        metadata, [col(name) for name in metadata.columns[1:-1]], ["pieces"]
    )
    window_expr = f"(pieces_so_far - 1) div {window_pieces} AS window"
    windows = ranked.selectExpr(
        "serial", "length", "pieces_so_far AS rank", window_expr
    )

    def pack_window(window: pa.Table) -> pa.Table:
        longest_first = window.sort_by(
            [("length", "descending"), ("rank", "ascending")]
        )
        bin_ids, offsets = pack_by_sum_of_squares(
            longest_first["length"].to_pylist(), sequence_length
        )
        first_id = window["window"][0].as_py() * window_pieces
        return pa.table(
            {
                "serial": longest_first["serial"],
                "sequence_id": first_id + bin_ids,
                "offset": offsets,
            }
        )

    assignments = windows.groupBy("window").applyInArrow(
        pack_window, "serial bigint, sequence_id bigint, offset bigint"
    )
    return unpack_row(
        staged.select("row", "serial").join(assignments.hint("shuffle_hash"), "serial"),
        "sequence_id",
        "offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``length`` and ``ids``, and its pieces' ``doc_ids`` and ``offsets``."""
    pieces = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), pieces)
        .select(
            "sequence_id",
            "length",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def pack_by_sum_of_squares(
    lengths: Sequence[int], capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack items in order and return each item's bin id and offset. Ties are broken by tightest fit."""
    if not all(0 < length <= capacity for length in lengths):
        raise ValueError(f"a piece must hold from 1 to {capacity} tokens")
    bins_by_gap: dict[int, list[int]] = defaultdict(list)
    # Change in the sum of squares from removing or adding a bin at each gap size. Full and unopened bins are excluded.
    remove_cost = np.full(capacity + 1, np.inf)
    add_cost = np.ones(capacity + 1)
    remove_cost[capacity] = add_cost[0] = 0
    bin_ids = np.zeros(len(lengths), np.int64)
    offsets = np.zeros(len(lengths), np.int64)
    num_bins = 0

    for index, length in enumerate(lengths):
        new_gap = int((remove_cost[length:] + add_cost[:-length]).argmin())
        old_gap = new_gap + length
        if old_gap == capacity:
            bin_id, num_bins = num_bins, num_bins + 1
        else:
            bin_id = bins_by_gap[old_gap].pop()
        bins_by_gap[new_gap].append(bin_id)
        bin_ids[index], offsets[index] = bin_id, capacity - old_gap
        for gap in (old_gap, new_gap):
            if 0 < gap < capacity:
                count = len(bins_by_gap[gap])
                remove_cost[gap], add_cost[gap] = (
                    1 - 2 * count if count else np.inf
                ), 1 + 2 * count
    return bin_ids, offsets
