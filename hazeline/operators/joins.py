"""Join helpers that handle skewed keys."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.session import checkpoint, get_shuffle_partitions

MAX_BROADCAST_BYTES = 32 * 2**20

# Caps the Bloom filter's rows, each a few 64-bit words, so it can always be broadcast.
MAX_SIEVE_BLOCKS = 2**19
_BLOOM_FILTER_WORDS = 4

_HASHES_PER_TASK = 500_000

# Per-field overhead of a broadcast row: offset, padding and a share of the index.
_FIELD_OVERHEAD_BYTES = 24
_VARIABLE_WIDTH_TYPES = ("string", "binary", "struct", "array", "map")


def union_by_name(parts: Iterable[DataFrame]) -> DataFrame:
    """Union ``parts`` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), parts)


def fits_broadcast(rows: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Scan ``rows`` and return whether their estimated broadcast size is within ``max_bytes``."""
    variable_cols = [
        name for name, dtype in rows.dtypes if dtype.startswith(_VARIABLE_WIDTH_TYPES)
    ]
    length_exprs = [f"nvl(octet_length(string({name})), 0)" for name in variable_cols]
    row_bytes = " + ".join(
        [*length_exprs, str(_FIELD_OVERHEAD_BYTES * len(rows.columns))]
    )
    return rows.selectExpr(f"nvl(sum({row_bytes}), 0)").first()[0] <= max_bytes


def broadcast_if_small(
    rows: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint if ``rows`` fit in ``max_bytes``; otherwise return them unchanged.

    Intended for checkpointed DataFrames, which have no size statistics: Spark would shuffle the
    other side of the join before learning their size.
    """
    return F.broadcast(rows) if fits_broadcast(rows, max_bytes) else rows


def can_hash(keys: DataFrame) -> bool:
    """Return whether equal keys have equal hashes, which is not true of collated strings."""
    return not any(" collate " in dtype for _, dtype in keys.dtypes)


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into candidate matches for ``keys`` and definite non-matches.

    A Bloom filter of the keys is broadcast as a table of bounded size, so ``rows`` are not
    shuffled. The candidates include every null-safe match plus some false positives: almost none
    for a million keys, and about a third for fifty million. Rows with equal keys end up in the
    same output.
    """
    if not can_hash(keys):
        return rows, rows.limit(0)
    digest = F.xxhash64(
        *[F.col(name).cast(rows.schema[name].dataType) for name in keys.columns]
    )
    block = F.shiftrightunsigned("_digest", 6 * _BLOOM_FILTER_WORDS) % MAX_SIEVE_BLOCKS
    masks = {
        f"_word_{n}": F.expr(f"shiftleft(1L, int(shiftright(_digest, {6 * n}) & 63))")
        for n in range(_BLOOM_FILTER_WORDS)
    }
    words = [F.bit_or(mask).alias(word) for word, mask in masks.items()]
    bloom_filter = (
        keys.select(digest.alias("_digest")).groupBy(block.alias("_block")).agg(*words)
    )
    probed = rows.withColumn("_digest", digest).join(
        F.broadcast(checkpoint(bloom_filter)), block == F.col("_block"), "left"
    )
    bit_checks = [
        F.col(word).bitwiseAND(mask).eqNullSafe(mask) for word, mask in masks.items()
    ]
    might_match = reduce(operator.and_, bit_checks)
    # The partition id check is always true, but it stops Spark from pushing a later semi or anti
    # join below the Bloom filter.
    candidates = probed.where(might_match).where(F.spark_partition_id() >= 0)
    return candidates.select(rows.columns), probed.where(~might_match).select(
        rows.columns
    )


def split_candidate_duplicates(
    rows: DataFrame,
    key: Sequence[Column | str],
    among: DataFrame | None = None,
    count: int | None = None,
    keep: Column | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into candidate duplicates and rows with unique keys, without shuffling them.

    Only key hashes are counted, and only after they are shuffled: with few duplicates, map-side
    aggregation would save nothing and hold a whole input partition in memory. ``rows`` are scanned
    again for the split.

    Duplicate keys are detected in ``among``, which defaults to ``rows``. Passing its row count, or
    an upper bound, as ``count`` saves a scan. Rows matching ``keep`` are always candidates.
    """
    if not can_hash(rows.select(*key)):
        return rows, rows.limit(0)
    among = rows if among is None else among
    num_partitions = (among.count() if count is None else count) // _HASHES_PER_TASK + 2
    key_hashes = among.select(F.xxhash64(*key).alias("_hash")).repartition(
        num_partitions, "_hash"
    )
    duplicate_hashes = (
        key_hashes.groupBy("_hash").count().where("count > 1").select("_hash")
    )
    hashed = rows.withColumn("_hash", F.xxhash64(*key))
    if keep is not None:
        # No key hashes to null, so null is a safe sentinel for the rows to keep.
        hashed = hashed.withColumn(
            "_hash", F.when(keep, None).otherwise(F.col("_hash"))
        )
        duplicate_hashes = duplicate_hashes.union(
            rows.sparkSession.sql("select bigint(null)")
        )
    candidates, unique_rows = split_by_bloom_filter(hashed, duplicate_hashes)
    return candidates.drop("_hash"), unique_rows.drop("_hash")


def sparse_join(
    rows: DataFrame, lookup: DataFrame, key: list[str], how: str
) -> DataFrame:
    """Run a 'left' or 'left_anti' join where most rows have no match in ``lookup``.

    ``lookup`` should be materialised. If it is too large to broadcast, a Bloom filter lets
    definite non-matches skip the shuffle.
    """
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), key, how)
    candidates, unmatched = split_by_bloom_filter(rows, lookup.select(key))
    return union_by_name([candidates.join(lookup, key, how), unmatched])


def filter_by_keys(keys: DataFrame, *tables: DataFrame) -> list[DataFrame]:
    """Filter each table with a semi join to the materialised ``keys``.

    The tables are not shuffled if the keys are small enough to broadcast. Otherwise they are
    prefiltered with a Bloom filter, and the keys are deduplicated because Spark cannot split a hot
    key on the right side of a semi join.
    """
    if fits_broadcast(keys):
        lookup = F.broadcast(keys)
    else:
        lookup, tables = keys.distinct(), [
            split_by_bloom_filter(table, keys)[0] for table in tables
        ]
    return [table.join(lookup, keys.columns, "left_semi") for table in tables]


def join_summary(
    rows: DataFrame, summary: DataFrame, key: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to an aggregate that has one row per key.

    Spark broadcasts the summary if it is small at runtime, and otherwise splits skewed partitions.
    Splitting requires both sides to come directly from a shuffle, which is not the case for a side
    just grouped by the join key. The rebalance hint adds that shuffle.
    """
    return rows.join(summary.hint("rebalance"), key, how)


def flag_matches(
    rows: DataFrame, lookup: DataFrame, key: str | list[str], flag_col: str
) -> DataFrame:
    """Add ``flag_col``, true where the row's key is in ``lookup``. Lookup keys must be unique."""
    flagged_keys = lookup.select(key).withColumn(flag_col, F.lit(True))
    return rows.join(flagged_keys, key, "left").withColumn(
        flag_col, F.col(flag_col).isNotNull()
    )


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_id: str,
    right_id: str,
    tile: int = 1000,
) -> DataFrame:
    """Run a salted inner join for keys that may be skewed on both sides.

    Such keys can produce far more output than input rows, which Spark's skew handling misses
    because it uses input size. Salting each side by a hash of its id splits a key's output into
    tiles of about ``tile`` by ``tile`` rows, distributed across all partitions. A key with few rows
    is a single tile, so only rows with hot keys are replicated. Hot keys are found first and
    broadcast if they fit, so each side is scanned twice but shuffled once.
    """
    tagged_keys = union_by_name(
        [
            left.select(key, F.lit(1).alias("_left")),
            right.select(key, F.lit(1).alias("_right")),
        ]
    )
    hot_keys = (
        tagged_keys.groupBy(key)
        .agg(
            F.ceil(F.count("_left") / tile).alias("_rows"),
            F.ceil(F.count("_right") / tile).alias("_columns"),
        )
        .where("_rows > 1 or _columns > 1")
    )
    grid_sizes = broadcast_if_small(checkpoint(hot_keys))
    salted_key = [key, "_row", "_column"]

    def salt_and_replicate(
        df: DataFrame, id_col: str, salt_col: str, replica_col: str
    ) -> DataFrame:
        return (
            df.where(F.isnotnull(key))
            .join(grid_sizes, key, "left")
            .fillna(1, ["_rows", "_columns"])
            .where("_rows > 0 and _columns > 0")
            .withColumn(salt_col, F.pmod(F.xxhash64(id_col), F.col(f"{salt_col}s")))
            .withColumn(
                replica_col,
                F.explode(F.sequence(F.lit(0), F.col(f"{replica_col}s") - 1)),
            )
            .drop("_rows", "_columns")
            .repartition(get_shuffle_partitions(df.sparkSession), *salted_key)
        )

    left_salted = salt_and_replicate(
        left, left_id, salt_col="_row", replica_col="_column"
    )
    right_salted = salt_and_replicate(
        right, right_id, salt_col="_column", replica_col="_row"
    )
    return left_salted.join(right_salted, salted_key).drop("_row", "_column")
