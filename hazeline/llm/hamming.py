"""Exact k-nearest-neighbour search over binary codes using incremental multi-index hashing.

Each code is split into m segments, with one hash table per segment. Any code within Hamming
distance d of a query is within about d / m of it in at least one segment. The tables are probed
round-robin at increasing radii, each step extending the search distance by one, until the kth best
verified candidate is within that distance (Norouzi, Punjani and Fleet, 2014).
"""

from functools import cache
from itertools import count, pairwise
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.llm.batches import Ragged, lengths_to_offsets, spread
from hazeline.operators.joins import join_summary, union_by_name
from hazeline.operators.ranking import get_top_n_per_key
from hazeline.session import (
    checkpoint,
    add_package_to_worker_path,
    get_shuffle_partitions,
)

SEGMENT_BITS = 16
CODES_PER_SHARD = 2**20
QUERIES_PER_BLOCK = 2**16

_PROBE_BATCH_SIZE = 2**19


def sign_code(vector: Column) -> Column:
    """Encode a vector as a binary code of 16-bit segments, setting bit i if component i is positive.

    Null and NaN components map to 0 bits. Returns null for a null or empty vector.
    """

    def encode_bit(value: Column, position: Column) -> Column:
        is_positive = (value > 0) & ~F.isnan(value)
        return F.when(
            is_positive, F.call_function("shiftleft", F.lit(1), position)
        ).otherwise(0)

    def encode_segment(start: Column) -> Column:
        bits = F.transform(F.slice(vector, start, SEGMENT_BITS), encode_bit)
        return F.aggregate(bits, F.lit(0), lambda acc, x: acc + x)

    starts = F.sequence(F.lit(1), F.size(vector), F.lit(SEGMENT_BITS))
    return F.when(F.size(vector) > 0, F.transform(starts, encode_segment))


def find_nearest_neighbours(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    codes_per_shard: int = CODES_PER_SHARD,
    queries_per_block: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return (query_id, rank, neighbour_id, distance) for each query's ``k`` nearest corpus rows.

    Both inputs need an integer ``id`` and a ``code`` of 16-bit segments; other columns are ignored.
    Ties are broken by id. A query present in the corpus matches itself. Rows with a null id or code
    are dropped, and the rest are deduplicated. Shorter codes are zero-padded. If the corpus has
    fewer than ``k`` rows, all are returned. If either input is empty, the result is empty.

    Each distinct query code is searched once, and only the ``k`` lowest ids per corpus code are
    indexed, since no others can appear in the result. Every query block is searched against every
    corpus shard, and the per-shard results are merged.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = corpus.sparkSession
    add_package_to_worker_path(spark)
    valid_queries = checkpoint(_clean_codes(queries))
    query_codes = valid_queries.select("code").distinct()
    corpus_codes = checkpoint(
        get_top_n_per_key(_clean_codes(corpus), ["code"], ["id"], k, "rank").drop(
            "rank"
        )
    )
    min_splits = ceil(sqrt(spark.sparkContext.defaultParallelism))
    num_shards = max(ceil(corpus_codes.count() / codes_per_shard), min_splits)
    num_blocks = max(ceil(valid_queries.count() / queries_per_block), min_splits)

    def assign_tiles(
        df: DataFrame,
        bucket_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ) -> DataFrame:
        bucketed = df.withColumn(
            bucket_col, F.pmod(F.xxhash64("code"), F.lit(num_buckets)).cast("int")
        )
        return bucketed.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
        )

    def search(tile: pa.Table) -> pa.Table:
        return _search_tile(tile, k)

    candidates = (
        union_by_name(
            [
                assign_tiles(corpus_codes, "shard", num_shards, "block", num_blocks),
                assign_tiles(query_codes, "block", num_blocks, "shard", num_shards),
            ]
        )
        .repartition(get_shuffle_partitions(spark), "shard", "block")
        .groupBy("shard", "block")
        .applyInArrow(search, "code array<int>, neighbour_id bigint, distance int")
    )
    top_k = get_top_n_per_key(
        candidates, ["code"], ["distance", "neighbour_id"], k, "rank"
    )
    neighbours = join_summary(valid_queries, top_k, "code")
    return neighbours.select(
        F.col("id").alias("query_id"), "rank", "neighbour_id", "distance"
    )


class MultiIndex:
    """Index over one shard's codes (rows of 16-bit segments), with a hash table per segment."""

    def __init__(self, codes: np.ndarray):
        self._words = _to_uint64_words(codes)
        self._tables = [
            Ragged(
                np.argsort(column),
                lengths_to_offsets(np.bincount(column, minlength=2**SEGMENT_BITS)),
            )
            for column in codes.T
        ]

    def search(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return distances and row indices of each query's ``k`` nearest codes, breaking ties by row."""
        num_codes = len(self._words)
        num_segments = len(self._tables)
        sentinels = (num_segments * SEGMENT_BITS + 1) * num_codes + np.arange(
            min(k, num_codes)
        )
        top_k = np.tile(sentinels, (len(queries), 1))
        query_words = _to_uint64_words(queries)
        active_queries = np.arange(len(queries))
        for search_distance in count():
            radius, segment = divmod(search_distance, num_segments)
            for query_idx, row_idx in self._probe(
                segment, queries[active_queries, segment], radius
            ):
                query_idx = active_queries[query_idx]
                distance = np.bitwise_count(
                    query_words[query_idx] ^ self._words[row_idx]
                ).sum(axis=1, dtype=int)
                _merge_top_k(top_k, query_idx, distance * num_codes + row_idx)
            active_queries = active_queries[
                top_k[active_queries, -1] // num_codes > search_distance
            ]
            if not len(active_queries):
                return np.divmod(top_k, num_codes)

    def _probe(self, segment: int, values: np.ndarray, radius: int):
        """Yield batches of (index into ``values``, row index) at exactly ``radius`` in this segment."""
        table = self._tables[segment]
        flip_masks = _get_flip_masks(radius)
        bucket_sizes = table.lengths
        batch_size = max(_PROBE_BATCH_SIZE // len(flip_masks), 1)
        for batch_start in range(0, len(values), batch_size):
            buckets = (
                values[batch_start : batch_start + batch_size, None] ^ flip_masks
            ).ravel()
            hits = np.flatnonzero(bucket_sizes[buckets])
            starts = table.offsets[buckets[hits]]
            sizes = bucket_sizes[buckets[hits]]
            split_points = (
                np.flatnonzero(np.diff(np.cumsum(sizes) // _PROBE_BATCH_SIZE)) + 1
            )
            for lo, hi in pairwise([0, *split_points, len(hits)]):
                value_idx = np.repeat(
                    batch_start + hits[lo:hi] // len(flip_masks), sizes[lo:hi]
                )
                yield value_idx, table.values[spread(starts[lo:hi], sizes[lo:hi])]


def _clean_codes(df: DataFrame) -> DataFrame:
    typed = df.select(F.col("id").cast("bigint"), F.col("code").cast("array<int>"))
    return typed.dropna().distinct()


def _search_tile(tile: pa.Table, k: int) -> pa.Table:
    tile = tile.sort_by("id")
    corpus_size = len(tile) - tile["id"].null_count
    segments = Ragged.from_arrow(tile["code"].combine_chunks())
    codes = np.zeros((len(tile), segments.lengths.max(initial=1)), np.uint16)
    codes[segments.owners, spread(0 * segments.lengths, segments.lengths)] = (
        segments.values
    )
    distances = neighbour_idx = np.zeros((len(tile), 0), int)
    if corpus_size:
        distances, neighbour_idx = MultiIndex(codes[:corpus_size]).search(
            codes[corpus_size:], k
        )
    query_idx = np.repeat(np.arange(corpus_size, len(tile)), neighbour_idx.shape[1])
    return pa.table(
        {
            "code": tile["code"].take(query_idx),
            "neighbour_id": tile["id"].take(neighbour_idx.ravel()),
            "distance": distances.ravel().astype(np.int32),
        }
    )


def _merge_top_k(top_k: np.ndarray, query_idx: np.ndarray, keys: np.ndarray) -> None:
    """Merge ``keys`` in place into each query's ascending row of ``top_k``, dropping duplicates."""
    is_better = keys < top_k[query_idx, -1]
    if is_better.any():
        stride = top_k.max() + 1
        updated_queries = np.unique(query_idx[is_better])
        existing_keys = top_k[updated_queries] + stride * updated_queries[:, None]
        merged = np.union1d(
            existing_keys, keys[is_better] + stride * query_idx[is_better]
        )
        row_starts = np.searchsorted(merged, stride * updated_queries)
        top_k[updated_queries] = (
            merged[row_starts[:, None] + np.arange(top_k.shape[1])] % stride
        )


def _to_uint64_words(codes: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(np.pad(codes, [(0, 0), (0, -codes.shape[1] % 4)])).view(
        np.uint64
    )


@cache
def _get_flip_masks(radius: int) -> np.ndarray:
    """Return all segment-width bit masks with exactly ``radius`` bits set."""
    return np.flatnonzero(np.bitwise_count(np.arange(2**SEGMENT_BITS)) == radius)
