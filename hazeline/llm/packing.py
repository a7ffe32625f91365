"""Pack documents into training sequences using best-fit vector bin packing.

A sequence has three capacities: tokens, documents, and attention cost, which is the sum of its
pieces' squared lengths. Pieces are packed longest first. Each is assigned to the sequence that
satisfies all three constraints and is left with the smallest weighted norm of residual capacity
(Panigrahy et al., 2011).
"""

import zlib
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.llm.batches import Ragged, lengths_to_offsets, spread
from hazeline.llm.bpe import Codec, map_token_ids
from hazeline.llm.bulk_bpe import BulkCodec
from hazeline.llm.frames import (
    ROW_STRUCT_COLUMN,
    nest_columns,
    add_global_row_number,
    unnest_columns,
)
from hazeline.session import add_package_to_worker_path, get_shuffle_partitions

PIECES_PER_TASK = 16_384


class SequenceCapacity(NamedTuple):
    """Per-sequence limits. The default attention cost is that of one full-length piece."""

    tokens: int = 4096
    documents: int = 1024
    attention: int = 4096**2


class CapacityWeights(NamedTuple):
    """Weights for the unused fraction of each capacity. Only unused tokens require padding."""

    tokens: float = 1.0
    documents: float = 1e-4
    attention: float = 1e-4


def split_documents(
    docs: DataFrame,
    tokenizer_file: str,
    max_tokens: int,
    end_id: int,
    keep_ids: bool = True,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split it into pieces of at most ``max_tokens``.

    Returns (doc_id, piece, start, length, ids_crc32), plus ``ids`` if ``keep_ids`` is set. All but
    the last piece of a document are full length. The checksum is over little-endian 32-bit ids. A
    null or empty text produces one piece containing only ``end_id``. Each row is treated as a
    document, including duplicates and rows with a null id. Other columns are ignored.
    """

    def split_batch(
        _: Codec, doc_ids: pa.Array, encoded: Ragged
    ) -> dict[str, pa.Array]:
        ids = np.insert(encoded.values, encoded.offsets[1:], end_id).astype(
            "<i4", copy=False
        )
        doc_lengths = encoded.lengths + 1
        piece_counts = -(-doc_lengths // max_tokens)
        doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
        piece_indices = spread(0 * piece_counts, piece_counts)
        lengths = np.minimum(
            doc_lengths[doc_indices] - piece_indices * max_tokens, max_tokens
        )
        pieces = Ragged(ids, lengths_to_offsets(lengths))
        return {
            "doc_id": doc_ids.take(doc_indices),
            "piece": pa.array(piece_indices, pa.int32()),
            "start": pa.array(piece_indices * max_tokens),
            "length": pa.array(lengths),
            "ids_crc32": pa.array(map(zlib.crc32, pieces.rows()), pa.int64()),
            **({"ids": pieces.to_arrow()} if keep_ids else {}),
        }

    schema = "piece int, start bigint, length bigint, ids_crc32 bigint"
    schema += ", ids array<int>" if keep_ids else ""
    return map_token_ids(docs, tokenizer_file, split_batch, schema, BulkCodec)


def pack_pieces(
    pieces: DataFrame,
    capacity: SequenceCapacity = SequenceCapacity(),
    weights: CapacityWeights = CapacityWeights(),
    pieces_per_task: int = PIECES_PER_TASK,
) -> DataFrame:
    """Assign each (doc_id, piece, length) row a ``sequence_id`` and a contiguous ``offset`` in it.

    Pieces are sorted by length and distributed round-robin into buckets of at most
    ``pieces_per_task``, so every bucket has the same length distribution even with many identical
    pieces. Buckets are packed independently, leaving about one partially filled sequence each.
    Equal lengths are ordered by doc_id and piece, and ties between sequences go to the earliest
    created. A piece that exceeds a capacity by itself gets its own sequence, and a null length is
    treated as 0. Empty input gives empty output. Existing ``sequence_id`` and ``offset`` columns
    are overwritten.
    """
    spark = pieces.sparkSession
    add_package_to_worker_path(spark)
    length = F.coalesce(F.col("length").cast("bigint"), F.lit(0))
    sort_keys = [
        F.desc("length"),
        f"{ROW_STRUCT_COLUMN}.doc_id",
        f"{ROW_STRUCT_COLUMN}.piece",
    ]
    ranked = add_global_row_number(
        nest_columns(pieces, length=length), sort_keys, "rank"
    )
    num_buckets = max(ceil(ranked.count() / pieces_per_task), 1)

    def pack_bucket(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by("rank")
        first_piece_indices, offsets = pack_best_fit(
            bucket["length"].to_numpy(), capacity, weights
        )
        ranks = bucket["rank"].to_numpy()
        return pa.table(
            {
                "rank": ranks,
                "sequence_id": ranks[first_piece_indices],
                "offset": offsets,
            }
        )

    assignments = (
        ranked.select("rank", "length", (F.col("rank") % num_buckets).alias("hand"))
        .repartition(get_shuffle_partitions(spark), "hand")
        .groupBy("hand")
        .applyInArrow(pack_bucket, "rank bigint, sequence_id bigint, offset bigint")
    )
    packed = ranked.join(assignments, "rank")
    return unnest_columns(
        packed, sequence_id=F.col("sequence_id"), offset=F.col("offset")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Build (sequence_id, ids, doc_ids, offsets) from packed pieces with an ``ids`` column."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.flatten("pieces.ids").alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def pack_best_fit(
    lengths: np.ndarray, capacity: SequenceCapacity, weights: CapacityWeights
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces in order. For each, return its sequence's first piece index and its offset."""
    scale = np.square(np.array(weights) / np.array(capacity))
    demands = np.column_stack([lengths, np.ones_like(lengths), lengths**2])
    residual = np.repeat(np.array(capacity)[:, None], len(lengths), axis=1)
    first_piece_by_sequence = []
    first_piece_indices = np.empty_like(lengths)
    offsets = np.empty_like(lengths)
    for piece_idx, demand in enumerate(demands):
        candidates = np.flatnonzero(
            residual[0, : len(first_piece_by_sequence)] >= demand[0]
        )
        remaining = residual[:, candidates] - demand[:, None]
        feasible = np.flatnonzero(remaining.min(axis=0) >= 0)
        if len(feasible):
            norms = scale @ np.square(remaining[:, feasible], dtype=float)
            sequence_idx = candidates[feasible[norms.argmin()]]
        else:
            sequence_idx = len(first_piece_by_sequence)
            first_piece_by_sequence.append(piece_idx)
        first_piece_indices[piece_idx], offsets[piece_idx] = (
            first_piece_by_sequence[sequence_idx],
            capacity.tokens - residual[0, sequence_idx],
        )
        residual[:, sequence_idx] -= demand
    return first_piece_indices, offsets
