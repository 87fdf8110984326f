"""Tests for tokenization, document splitting and sequence packing."""

import math
import os
import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.helpers import assert_rows
from tests.llm import corpus
from tillwatch.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
    pack_by_sum_of_squares,
)
from tillwatch.llm.queries import packed_pieces
from tillwatch.llm.tokenizer import TextEncoder
from tillwatch.sources.tables import local_table, read_table


def expected_pieces(rows):
    tokenizer = Tokenizer.from_str(TextEncoder.from_file().definition)
    for doc_id, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece, end in enumerate(reversed(range(len(ids), 0, -2048))):
            start = max(end - 2048, 0)
            yield doc_id, piece, start, end - start, np.array(
                ids[start:end], "<u4"
            ).tobytes()


def assert_contiguous(pieces, capacity=2048):
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return sequence_lengths


@pytest.mark.parametrize("vocabulary", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_tokenizers_library(vocabulary):
    rng = random.Random(0)
    path = str(Path(os.environ["TOKENIZER_DIR"], vocabulary))
    common = [
        " ",
        " ",
        "\n",
        "\t",
        "'s",
        "'LL",
        "a",
        "the",
        "é",
        "7",
        ".",
        "\x00",
        "\x1c",
        "\x85",
        "\xa0",
        "　",
        "😀",
    ]
    rare = [chr(code_point) for code_point in (*range(0xD800), *range(0xE000, 0x20000))]
    texts = [
        "".join(rng.choice(rng.choice([common, common, rare])) for _ in range(30))
        for _ in range(2000)
    ]
    texts += ["", "a<|endoftext|>b", " " * 5000 + "x", "ab" * 5000]
    expected = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    actual = TextEncoder.from_file(path).encode(pa.array(texts))
    assert [ids.tolist() for ids in actual] == [encoding.ids for encoding in expected]


def test_each_bin_assignment_minimizes_sum_of_squares():
    lengths = random.Random(1).choices(range(1, 13), k=300)
    gaps = []

    def sum_of_squares(bin_gaps):
        return sum(count**2 for gap, count in Counter(bin_gaps).items() if 0 < gap < 12)

    for length, bin_id, offset in zip(lengths, *pack_by_sum_of_squares(lengths, 12)):
        capacities = [*gaps, 12]
        feasible_bins = [(i, gap) for i, gap in enumerate(capacities) if gap >= length]
        costs = {
            i: sum_of_squares([*capacities[:i], gap - length, *capacities[i + 1 :]])
            for i, gap in feasible_bins
        }
        assert (
            costs[bin_id] == min(costs.values()) and offset == 12 - capacities[bin_id]
        )
        gaps[bin_id : bin_id + 1] = [capacities[bin_id] - length]


@pytest.mark.parametrize("length", [0, 13])
def test_rejects_out_of_range_item_length(length):
    with pytest.raises(ValueError, match="from 1 to 12"):
        pack_by_sum_of_squares([length], 12)


def test_sample_documents_pack_into_near_minimal_sequence_count(spark, small_tables):
    packed = packed_pieces(spark, small_tables).collect()
    expected = expected_pieces(
        read_table(spark, small_tables, "documents").select("doc_id", "text").collect()
    )
    assert_rows(
        [row[:5] for row in packed],
        [(*piece[:4], zlib.crc32(piece[4])) for piece in expected],
    )
    sequence_lengths = assert_contiguous(packed)
    assert len(sequence_lengths) <= math.ceil(sequence_lengths.total() / 2048) + 1


def test_edge_case_documents_round_trip_through_packing(odd_docs):
    packed = pack_pieces(
        split_into_pieces(odd_docs, TextEncoder.from_file()), window_pieces=20
    )
    pieces = packed.collect()
    tokens = {row.sequence_id: row.ids for row in assemble_sequences(packed).collect()}
    assert {
        sequence_id: len(ids) // 4 for sequence_id, ids in tokens.items()
    } == assert_contiguous(pieces)
    restored = [
        (
            row.doc_id,
            row.piece,
            row.start,
            row.length,
            tokens[row.sequence_id][4 * row.offset :][: 4 * row.length],
        )
        for row in pieces
    ]
    assert_rows(restored, expected_pieces(corpus.make_edge_case_documents()))
    assert {(row.serial, row.window) for row in pieces} == {("serial", "window")}


def test_windows_follow_sort_order_regardless_of_partitioning(spark):
    pieces = local_table(
        spark, [(i, 1 + i % 7) for i in range(300)], "turn int, length bigint"
    )
    baseline, repartitioned = (
        pack_pieces(pieces.repartition(n), 16, ["turn"], window_pieces=50).collect()
        for n in (1, 5)
    )
    assert_rows(baseline, repartitioned)
    assert_contiguous(baseline, 16)
    assert all(row.sequence_id // 50 == row.turn // 50 for row in baseline)


def test_empty_corpus_returns_no_pieces(no_docs):
    assert pack_pieces(split_into_pieces(no_docs, TextEncoder.from_file())).isEmpty()
