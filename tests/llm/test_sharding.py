"""Test jump consistent hashing: parity with the published algorithm, balance and monotonicity."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from hazeline.llm.queries import document_shards
from hazeline.llm.sharding import (
    assign_shards,
    jump_hash,
    assign_slots,
    find_rows_to_move,
    write_shards,
)


def compute_reference_shard(key, num_shards):
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def slots_by_shard(rows):
    slots = defaultdict(list)
    for row in rows:
        slots[row.shard].append(row.slot)
    return [sorted(shard_slots) for shard_slots in slots.values()]


@given(st.lists(st.integers(-(2**63), 2**63 - 1)), st.integers(1, 2**31 - 1))
def test_vectorized_jump_hash_matches_scalar_reference(keys, num_shards):
    expected = [compute_reference_shard(key, num_shards) for key in keys]
    assert jump_hash(np.array(keys, np.int64), num_shards).tolist() == expected


def test_adding_shard_keeps_balance_and_moves_rows_only_to_new_shard(spark):
    df = spark.range(41_000)
    assignments = assign_shards(
        assign_shards(df, "id", 40), "id", 41, into="grown"
    ).collect()
    moved_ids = {row.id for row in assignments if row.shard != row.grown}
    assert {row.grown for row in assignments if row.id in moved_ids} == {40}
    assert all(
        880 < count < 1120
        for count in Counter(row.grown for row in assignments).values()
    )
    assert {
        row.id for row in find_rows_to_move(df, "id", 40, 41).collect()
    } == moved_ids


def test_null_and_duplicate_keys_get_contiguous_slots_and_keep_other_columns(table):
    keys = ["hot"] * 300 + [None] * 5 + [str(n) for n in range(100)]
    schema = "name string, shard string, slot string, rank string, row string"
    df = table(schema, [(key, "old", "old", "mine", "too") for key in keys])
    assignments = assign_slots(assign_shards(df, "name", 4), ["name"]).collect()
    assert Counter(row.name for row in assignments) == Counter(keys)
    assert len({(row.name, row.shard) for row in assignments}) == len(set(keys))
    assert all(
        slots == list(range(len(slots))) for slots in slots_by_shard(assignments)
    )
    assert {(row.rank, row.row) for row in assignments} == {("mine", "too")}


def test_empty_input_returns_no_rows(documents):
    assert (
        assign_slots(assign_shards(documents([]), "doc_id", 3), ["doc_id"]).collect()
        == []
    )


def test_rejects_zero_or_decreasing_shard_count(documents):
    with pytest.raises(ValueError):
        assign_shards(documents([]), "doc_id", 0)
    with pytest.raises(ValueError):
        find_rows_to_move(documents([]), "doc_id", 3, 2)


def test_written_shards_contain_their_assigned_rows(spark, documents, tmp_path):
    docs_df = documents([None, "", "é" * 1_000_000, *"abcdefg"])
    write_shards(docs_df, "doc_id", 3, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert sorted(written_df.collect()) == sorted(
        assign_shards(docs_df, "doc_id", 3).collect()
    )


def test_job_assigns_every_document_to_a_shard(spark, corpus_dir, corpus_sql):
    assignments = document_shards(spark, corpus_dir).collect()
    texts = corpus_sql("SELECT doc_id, encode(text) FROM documents")
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "key") for doc_id, text in texts
    ]
    assert sorted(row[:4] for row in assignments) == sorted(expected)
    assert {row.shard for row in assignments} == set(range(40))
    assert all(row.grown_shard in (row.shard, 40) for row in assignments)
    assert all(
        slots == list(range(len(slots))) for slots in slots_by_shard(assignments)
    )
