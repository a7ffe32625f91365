"""Tests for best-fit vector bin packing, using a brute-force scan of all sequences as the reference."""

import math
import struct
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hazeline.llm.packing import (
    SequenceCapacity,
    CapacityWeights,
    assemble_sequences,
    pack_best_fit,
    split_documents,
    pack_pieces,
)
from hazeline.llm.queries import packed_sequences


def get_lengths_by_sequence(rows):
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row.offset, row.length or 0)):
        sequences[row.sequence_id].append(row)
    for pieces in sequences.values():
        end_offsets = accumulate(piece.length or 0 for piece in pieces[:-1])
        assert [piece.offset for piece in pieces] == [0, *end_offsets]
    return [[piece.length or 0 for piece in pieces] for pieces in sequences.values()]


@settings(deadline=None)
@given(st.lists(st.integers(0, 16), max_size=40))
def test_best_fit_selects_feasible_sequence_with_min_residual_norm(lengths):
    capacity = SequenceCapacity(16, 4, 128)
    weights = CapacityWeights(1, 0.5, 2)
    sequences, expected = {}, []
    for piece_index, length in enumerate(lengths):
        candidates = []
        for sequence_id, packed_lengths in sequences.items():
            loads = (
                sum(packed_lengths) + length,
                len(packed_lengths) + 1,
                sum(n * n for n in [*packed_lengths, length]),
            )
            residuals = [1 - load / limit for load, limit in zip(loads, capacity)]
            if min(residuals) >= 0:
                candidates.append(
                    (
                        sum(
                            (w * residual) ** 2
                            for w, residual in zip(weights, residuals)
                        ),
                        sequence_id,
                    )
                )
        packed_lengths = sequences.setdefault(
            sequence_id := min(candidates, default=(0, piece_index))[1], []
        )
        expected.append((sequence_id, sum(packed_lengths)))
        packed_lengths.append(length)
    assert (
        list(zip(*pack_best_fit(np.array(lengths, np.int64), capacity, weights)))
        == expected
    )


def test_respects_capacity_across_tasks_with_duplicate_and_edge_case_pieces(table):
    rows = (
        200 * [(1, 0, 1)] + [(n, 0, n % 50) for n in range(300)] + [(None, None, None)]
    )
    schema = "doc_id bigint, piece int, length bigint, rank string, offset string"
    pieces_df = table(schema, [(*row, "mine", "old") for row in [*rows, (7, 1, 90)]])
    packed = pack_pieces(
        pieces_df, SequenceCapacity(100, 8, 3000), pieces_per_task=100
    ).collect()
    assert Counter(row[:4] for row in packed if row.length != 90) == Counter(
        (*row, "mine") for row in rows
    )
    for lengths in get_lengths_by_sequence(packed):
        within_capacity = (
            sum(lengths) <= 100
            and len(lengths) <= 8
            and sum(n * n for n in lengths) <= 3000
        )
        assert within_capacity or lengths == [90]


def test_assembled_sequences_contain_each_token_exactly_once(table, vocabulary):
    rows = [
        (None, None),
        (1, ""),
        (2, "a " * 7),
        (3, "a " * 8),
        *2 * [(4, "Twice, and again")],
    ]
    rows.append((5, "very long text " * 400))
    docs_df = table(
        "doc_id bigint, text string, length string", [(*row, "x") for row in rows]
    )
    packed_df = pack_pieces(
        split_documents(docs_df, vocabulary, 8, end_id=1), SequenceCapacity(8, 8, 64)
    )
    actual = Counter(
        (doc_id, tuple(ids[start:end]))
        for _, ids, doc_ids, offsets in assemble_sequences(packed_df).collect()
        for doc_id, start, end in zip(doc_ids, offsets, [*offsets[1:], 8])
    )
    tokenizer = Tokenizer.from_file(vocabulary)
    encoded = [
        (doc_id, [*tokenizer.encode(text or "").ids, 1]) for doc_id, text in rows
    ]
    assert actual == Counter(
        (doc_id, tuple(ids[start : start + 8]))
        for doc_id, ids in encoded
        for start in range(0, len(ids), 8)
    )


def test_empty_input_returns_no_rows(documents, vocabulary):
    assert (
        pack_pieces(split_documents(documents([]), vocabulary, 8, end_id=1)).collect()
        == []
    )


def test_packed_sequence_count_is_near_optimal(
    spark, corpus_dir, corpus_sql, vocabulary
):
    tokenizer = Tokenizer.from_file(vocabulary)
    expected = []
    for doc_id, text in corpus_sql(
        "SELECT doc_id, text FROM documents ORDER BY doc_id"
    ):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        for piece_index, start in enumerate(range(0, len(ids), 4096)):
            piece_tokens = ids[start : start + 4096]
            checksum = zlib.crc32(struct.pack(f"<{len(piece_tokens)}I", *piece_tokens))
            expected.append((doc_id, piece_index, start, len(piece_tokens), checksum))
    packed = packed_sequences(spark, corpus_dir).collect()
    assert sorted(row[:5] for row in packed) == expected
    token_counts = list(map(sum, get_lengths_by_sequence(packed)))
    assert (
        max(token_counts) <= 4096
        and len(token_counts) <= math.ceil(sum(token_counts) / 4096) + 1
    )
