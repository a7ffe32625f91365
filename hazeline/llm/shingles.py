"""Shingle sets for each distinct text, sorted by ascending document frequency.

Texts are partitioned into blocks by content hash, which also co-locates exact duplicates. Each
block sends its shingle counts to the tasks that own the corresponding hash ranges and receives
corpus-wide frequencies in return. Both are shuffled as packed arrays, about four bytes per shingle.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.llm.batches import Ragged, lengths_to_offsets, hash_words
from hazeline.llm.frames import content_hash, text_or_empty
from hazeline.session import (
    checkpoint,
    add_package_to_worker_path,
    get_shuffle_partitions,
)

BLOCK_BYTES = 4 * 2**20

_ROW_OVERHEAD_BYTES = 128
_NUM_ANCHORS = 16
_HALF_BITS = np.uint64(32)

_PACKED_SCHEMA = "address binary, first_id bigint, copies bigint, packed binary"
_COUNTS_SCHEMA = "owner int, block int, remainders binary, counts binary"
_LEVELS_SCHEMA = "owner int, asker int, levels binary"
_SETS_SCHEMA = (
    "address binary, first_id bigint, copies bigint, size bigint, shared array<bigint>, "
    "prefix_length int, anchors array<bigint>, typicality bigint, member binary"
)


def hash_shingles(texts: pa.Array, width: int) -> Ragged:
    """Return 64-bit hashes of each text's distinct ``width``-word n-grams, ASCII-lowercased.

    A text with fewer words yields a single shingle of all its words, or none if it has no words.
    """
    return hash_words(pc.ascii_lower(texts)).padded(width).ngrams(width).tally()[0]


def build_shingle_sets(
    docs: DataFrame, width: int, min_percent: int, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Build one row per distinct text with ``address``, ``first_id``, ``copies`` and ``size``.

    These are its content hash, lowest document ID, document count and shingle set size.

    Prefix filtering relies on sets with a Jaccard similarity of at least ``min_percent`` sharing a
    shingle in their prefixes (the rarest ``100 - min_percent`` percent of shingles, plus one). A
    text whose prefix contains only shingles unique to it cannot match any other text and gets a
    null ``member``. All other texts have:

    - ``shared``: the shingles that also occur in other texts, rarest first.
    - ``prefix_length``: the number of shared shingles in the prefix.
    - ``member``: a key that is equal for texts with the same size and shared shingles.
    - ``anchors``: the lowest few hashes among the shingles of near-median frequency. These mostly
      match across near-duplicates, regardless of rare edits or common boilerplate.
    - ``typicality``: the number of near-median shingles minus the number of other shingles. It is
      highest for the text that the near-duplicates were derived from.
    """
    spark = docs.sparkSession
    add_package_to_worker_path(spark)
    texts = docs.select(
        F.col("doc_id").cast("bigint"), text_or_empty("text").alias("text")
    )
    total_bytes = (
        texts.agg(F.sum(F.octet_length("text") + _ROW_OVERHEAD_BYTES)).first()[0] or 0
    )
    num_blocks = max(
        ceil(total_bytes / block_bytes), spark.sparkContext.defaultParallelism
    )
    num_partitions = get_shuffle_partitions(spark)
    blocks = (
        texts.withColumn("address", content_hash(F.col("text")))
        .mapInArrow(_deduplicate_and_compress, _PACKED_SCHEMA)
        .withColumn(
            "block", F.pmod(F.xxhash64("address"), F.lit(num_blocks)).cast("int")
        )
        .repartition(num_partitions, "block")
        .groupBy("block", "address")
        .agg(
            F.min("first_id").alias("first_id"),
            F.sum("copies").alias("copies"),
            F.max("packed").alias("packed"),
        )
        .groupBy("block")
    )

    def count_shingles(block: pa.Table) -> pa.Table:
        return _count_shingles_by_owner(block, width, owners=num_blocks)

    def order_shingles(block: pa.Table, frequencies: pa.Table) -> pa.Table:
        return _build_ordered_sets(block, frequencies, width, min_percent)

    frequencies = (
        blocks.applyInArrow(count_shingles, _COUNTS_SCHEMA)
        .repartition(num_partitions, "owner")
        .groupBy("owner")
        .applyInArrow(_compute_frequency_levels, _LEVELS_SCHEMA)
    )
    return checkpoint(
        blocks.cogroup(frequencies.groupBy("asker")).applyInArrow(
            order_shingles, _SETS_SCHEMA
        )
    )


def _deduplicate_and_compress(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count duplicates per batch and emit each compressed text only once per task."""
    compress = zstandard.ZstdCompressor(level=1).compress
    seen = set()
    for batch in batches:
        rows = pa.table(batch).append_column("place", [np.arange(len(batch))])
        aggregations = [("doc_id", "min"), ("place", "min"), ("place", "count")]
        distinct = rows.group_by("address", use_threads=False).aggregate(aggregations)
        text_hashes, texts = distinct["address"].to_pylist(), batch["text"]
        compressed = [
            None if text_hash in seen else compress(texts[row_index].as_buffer())
            for text_hash, row_index in zip(
                text_hashes, distinct["place_min"].to_pylist()
            )
        ]
        seen.update(text_hashes)
        columns = [text_hashes, distinct["doc_id_min"], distinct["place_count"]]
        names = ["address", "first_id", "copies", "packed"]
        yield from pa.table(
            [*columns, pa.array(compressed, pa.binary())], names
        ).to_batches()


def _decompress_and_shingle(block: pa.Table, width: int) -> Ragged:
    decompress = zstandard.ZstdDecompressor().decompress
    texts = pa.array(map(decompress, block["packed"].to_pylist()), pa.large_binary())
    return hash_shingles(texts.view(pa.large_string()), width)


def _count_shingles_by_owner(block: pa.Table, width: int, owners: int) -> pa.Table:
    """Count shingles, partitioning by the upper 32 hash bits and emitting only the lower 32.

    Collisions from this truncation only overestimate frequency, so they cause no false negatives.
    """
    hashes, counts = np.unique(
        _decompress_and_shingle(block, width).values, return_counts=True
    )
    hash_owners = (hashes >> _HALF_BITS) * np.uint64(owners) >> _HALF_BITS
    owner_ids, lengths = np.unique(hash_owners, return_counts=True)
    offsets = lengths_to_offsets(lengths)
    return pa.table(
        {
            "owner": owner_ids.astype(np.int32),
            "block": pa.repeat(block["block"][0], len(owner_ids)),
            "remainders": Ragged(hashes.astype(np.uint32), offsets).to_bytes(),
            "counts": Ragged((counts - 1).astype(np.uint32), offsets).to_bytes(),
        }
    )


def _compute_frequency_levels(questions: pa.Table) -> pa.Table:
    """Return ``ceil(2 * log2(frequency))`` for each requested shingle; 0 means it is unique."""
    hashes = Ragged.from_bytes(questions["remainders"], np.uint32)
    _, shingle_indices = np.unique(hashes.values, return_inverse=True)
    counts = Ragged.from_bytes(questions["counts"], np.uint32).values + 1
    levels = np.ceil(2 * np.log2(np.bincount(shingle_indices, counts))).astype(np.uint8)
    packed_levels = hashes.with_values(levels[shingle_indices]).to_bytes()
    return pa.table(
        {
            "owner": questions["owner"],
            "asker": questions["block"],
            "levels": packed_levels,
        }
    )


def _build_ordered_sets(
    block: pa.Table, frequencies: pa.Table, width: int, min_percent: int
) -> pa.Table:
    sets = _decompress_and_shingle(block, width)
    level_lookup = Ragged.from_bytes(
        frequencies.sort_by("owner")["levels"], np.uint8
    ).values
    levels = sets.with_values(
        level_lookup[np.unique(sets.values, return_inverse=True)[1]]
    )
    sizes = sets.lengths
    shared = sets.where(levels.values > 0)
    levels = levels.where(levels.values > 0)
    min_overlap = np.maximum(-(-sizes * min_percent // 100), 1)
    prefix_lengths = np.maximum(shared.lengths - min_overlap + 1, 0)

    ordered, anchors, typicality, members = ([None] * len(block) for _ in range(4))
    for i, (hashes, row_levels) in enumerate(zip(shared.rows(), levels.rows())):
        if prefix_lengths[i]:
            order = np.argsort(row_levels, kind="stable")
            is_near_median = (
                abs(row_levels.astype(int) - row_levels[order[len(order) // 2]]) <= 1
            )
            ordered[i] = hashes.view(np.int64)[order]
            anchors[i] = hashes.view(np.int64)[is_near_median][:_NUM_ANCHORS]
            typicality[i] = 2 * is_near_median.sum() - sizes[i]
            members[i] = xxhash.xxh3_128_digest(
                ordered[i].tobytes(), seed=int(sizes[i])
            )
    return pa.table(
        {
            **{name: block[name] for name in ("address", "first_id", "copies")},
            "size": sizes,
            "shared": pa.array(ordered, pa.list_(pa.int64())),
            "prefix_length": prefix_lengths.astype(np.int32),
            "anchors": pa.array(anchors, pa.list_(pa.int64())),
            "typicality": pa.array(typicality, pa.int64()),
            "member": pa.array(members, pa.binary()),
        }
    )
