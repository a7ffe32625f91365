"""Sharding by jump consistent hashing (Lamping and Veach, 2014).

A row's shard depends only on its key and the shard count, so no hash ring or lookup table is
needed. Growing from n to n + 1 shards moves 1 / (n + 1) of the rows, all into the new shard.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.llm.frames import (
    ROW_STRUCT_COLUMN,
    nest_columns,
    add_global_row_number,
    unnest_columns,
)
from hazeline.operators.joins import join_summary
from hazeline.session import add_package_to_worker_path

# The multiplier of the algorithm's linear congruential generator.
_JUMP_HASH_MULTIPLIER = np.uint64(2862933555777941757)


def jump_hash(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Map each 64-bit key to a zero-based shard ID in about ln(num_shards) vectorised jumps."""
    shard_ids = np.zeros(len(keys), np.int64)
    active_indices = np.arange(len(keys))
    state = keys.astype(np.uint64)
    while len(active_indices):
        state = state * _JUMP_HASH_MULTIPLIER + np.uint64(1)
        target = (shard_ids[active_indices] + 1) * (
            2.0**31 / ((state >> np.uint64(33)) + 1.0)
        )
        in_range = target < num_shards
        active_indices = active_indices[in_range]
        state = state[in_range]
        shard_ids[active_indices] = target[in_range]
    return shard_ids


def assign_shards(
    df: DataFrame, key: str, num_shards: int, into: str = "shard"
) -> DataFrame:
    """Add each row's shard ID, from 0 to ``num_shards`` - 1, without a shuffle.

    The key can have any data type, but the type must stay stable because the hash depends on it.
    Rows with equal keys share a shard, as do all rows with a null key. An existing column named
    ``into`` is replaced. Empty input produces empty output.
    """
    if not 0 < num_shards < 2**31:
        raise ValueError("the number of shards must be a positive 32-bit integer")
    add_package_to_worker_path(df.sparkSession)

    @F.arrow_udf("int")
    def compute_shard_ids(keys: pa.Array) -> pa.Array:
        return pa.array(jump_hash(keys.to_numpy(), num_shards), pa.int32())

    return df.withColumn(into, compute_shard_ids(F.xxhash64(key)))


def assign_slots(sharded: DataFrame, order_by: list[Column | str]) -> DataFrame:
    """Add ``slot``, a contiguous zero-based row number per ``shard``, sorted by ``order_by``.

    Ties, including duplicates, get consecutive slots. To avoid loading a whole shard into one task,
    rows are numbered globally by a range sort and each shard's minimum row number is subtracted.
    """
    keys = {
        f"key{i}": F.col(c) if isinstance(c, str) else c for i, c in enumerate(order_by)
    }
    ranked = add_global_row_number(
        nest_columns(sharded, shard=F.col("shard"), **keys), ["shard", *keys], "rank"
    )
    shard_offsets = ranked.groupBy("shard").agg(F.min("rank").alias("first"))
    joined = join_summary(
        ranked.select(ROW_STRUCT_COLUMN, "shard", "rank"), shard_offsets, "shard"
    )
    return unnest_columns(joined, slot=F.col("rank") - F.col("first"))


def find_rows_to_move(
    df: DataFrame, key: str, num_shards: int, new_num_shards: int
) -> DataFrame:
    """Return the rows that move when the shard count increases, with their new ``shard``."""
    if new_num_shards < num_shards:
        raise ValueError("shards can only be appended")
    return assign_shards(df, key, new_num_shards).where(F.col("shard") >= num_shards)


def write_shards(df: DataFrame, key: str, num_shards: int, output_dir: str) -> None:
    """Write the rows as Parquet under ``output_dir/shard=N``. The directory must not exist yet.

    Large shards are split across multiple tasks and files.
    """
    sharded = assign_shards(df, key, num_shards).hint("rebalance", "shard")
    sharded.write.partitionBy("shard").parquet(output_dir)
