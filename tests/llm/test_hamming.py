"""Tests for multi-index hashing, using brute-force Hamming search as the reference."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from hazeline.llm.hamming import MultiIndex, find_nearest_neighbours, sign_code
from hazeline.llm.queries import hamming_neighbours

CODES_SCHEMA = "id bigint, code array<int>"


def as_number(segments):
    return sum(
        int(segment) << 16 * position for position, segment in enumerate(segments)
    )


def brute_force_top_k(queries, corpus, k):
    return sorted(
        (query_id, rank, row_id, distance)
        for query_id, query in queries
        for rank, (distance, row_id) in enumerate(
            sorted(((query ^ code).bit_count(), row_id) for row_id, code in corpus)[:k],
            start=1,
        )
    )


@pytest.mark.parametrize(
    ("size", "segments", "k"), [(1, 1, 3), (300, 2, 1), (300, 5, 20)]
)
def test_index_search_matches_brute_force(size, segments, k):
    codes = np.random.default_rng(size).integers(
        0, 2**16, (size + 20, segments), np.uint16
    )
    codes[::3] &= 3
    distances, indices = MultiIndex(codes[:size]).search(codes[size:], k)
    actual = [
        (q, n + 1, indices[q, n], distances[q, n]) for q, n in np.ndindex(indices.shape)
    ]
    int_codes = list(map(as_number, codes))
    assert actual == brute_force_top_k(
        enumerate(int_codes[size:]), list(enumerate(int_codes[:size])), k
    )


def test_search_stops_once_radius_covers_kth_distance(monkeypatch):
    index = MultiIndex(np.array([[1, 0, 0, 0], [1, 1, 1, 3], [255] * 4], np.uint16))
    original_probe, probe_calls = index._probe, []
    monkeypatch.setattr(
        index,
        "_probe",
        lambda *args: probe_calls.append(args[::2]) or original_probe(*args),
    )
    assert index.search(np.zeros((1, 4), np.uint16), 2)[0].tolist() == [[1, 5]]
    assert probe_calls == [(0, 0), (1, 0), (2, 0), (3, 0), (0, 1), (1, 1)]


def test_sharded_search_matches_brute_force_on_ties_and_edge_cases(table):
    codes = np.random.default_rng(0).integers(0, 64, (120, 2)).tolist()
    rows = list(enumerate([*codes, *60 * [[7, 7]], [7], [7, 7, 1]], start=-5))
    input_rows = [*rows, *rows[:10], (None, [7, 7]), (999, None)]
    corpus_df = table(
        f"{CODES_SCHEMA}, shard string, rank string",
        [(*row, "x", "x") for row in input_rows],
    )
    actual = find_nearest_neighbours(
        corpus_df, corpus_df, 4, codes_per_shard=30, queries_per_block=50
    ).collect()
    int_codes = [(row_id, as_number(code)) for row_id, code in rows]
    assert sorted(actual) == brute_force_top_k(int_codes, int_codes, 4)


def test_handles_corpus_smaller_than_k_and_empty_input(table):
    single_df = table(CODES_SCHEMA, [(1, [3])])
    empty_df = table(CODES_SCHEMA, [])
    assert find_nearest_neighbours(single_df, single_df, 5).collect() == [(1, 1, 1, 0)]
    assert (
        find_nearest_neighbours(single_df, empty_df, 5).collect()
        == find_nearest_neighbours(empty_df, single_df, 5).collect()
        == []
    )


def test_only_positive_components_set_bits(table):
    vectors = [None, [], [1.0, 0.0, float("nan"), None, -1.0, 2.0], [-1.0] * 16 + [0.5]]
    codes_df = table("v array<float>", zip(vectors)).select(sign_code(F.col("v")))
    assert [row[0] for row in codes_df.collect()] == [None, None, [33], [0, 1]]


def test_hamming_neighbours_has_full_recall(spark, corpus_dir, corpus_sql):
    corpus = [
        (row_id, sum(1 << n for n, value in enumerate(vector) if value > 0))
        for row_id, vector in corpus_sql("SELECT vec_id, embedding FROM embeddings")
    ]
    queries = [row for row in corpus if row[0] % 20 == 0]
    actual = hamming_neighbours(spark, corpus_dir).collect()
    assert sorted(actual) == brute_force_top_k(queries, corpus, 10)
