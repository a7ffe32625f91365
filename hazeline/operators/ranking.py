"""Top-N selection and row numbering without sending a large group or a whole table to one task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazeline.operators.joins import join_summary, split_by_bloom_filter
from hazeline.session import checkpoint

Columns = Sequence[Column | str]

# monotonically_increasing_id() stores a row's offset within its partition in this many low bits.
_ROW_OFFSET_BITS = 33

# Keys are hashed to at most this many lower bounds, so the bounds table can always be broadcast.
MAX_FLOORS = 2**20
_MAX_BUCKETS = 96


def prefilter_top_n(rows: DataFrame, key: list[str], column: str, n: int) -> DataFrame:
    """Prune most rows outside each key's top ``n`` by ``column``, keeping the top ``n`` and ties.

    Ranking sorts all rows of an input task, so pruning first makes it cheaper. A first pass hashes
    each key's rows into buckets and takes each bucket's maximum. The ``n``-th largest maximum is a
    lower bound that at least ``n`` rows meet. Keys that hash to the same slot use the lowest of
    their bounds. Each bucket needs a column, so pruning is skipped for large ``n``.

    When ``n`` is 1, the exact maximum per key is computed and applied with a Bloom filter.
    """
    if n == 1:
        return split_by_bloom_filter(
            rows, rows.groupBy(key).agg(F.max(column).alias(column))
        )[0]
    num_buckets, value = n + n // 3, F.col(column)
    if not 0 < num_buckets <= _MAX_BUCKETS:
        return rows
    bucket_maxima = F.array(
        *[
            F.max(F.when(F.col("_lane") == bucket, value))
            for bucket in range(num_buckets)
        ]
    )
    lower_bound = F.coalesce(
        F.get(F.sort_array(bucket_maxima, asc=False), n - 1), F.min(value)
    )
    slot = F.pmod(F.xxhash64(*key), F.lit(MAX_FLOORS))
    lower_bounds = checkpoint(
        rows.select(*key, column)
        .withColumn(
            "_lane",
            F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(num_buckets)),
        )
        .groupBy(key)
        .agg(lower_bound.alias("_floor"))
        .groupBy(slot.alias("_slot"))
        .agg(F.min("_floor").alias("_floor"))
    )
    with_bounds = rows.join(F.broadcast(lower_bounds), slot == F.col("_slot"), "left")
    return with_bounds.where(F.coalesce(value >= F.col("_floor"), F.lit(True))).select(
        rows.columns
    )


def get_top_n_per_key(
    rows: DataFrame, key: Columns, order: Columns, n: int, rank: str
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1 in the ``rank`` column.

    Spark applies the limit in every input task as well as after the shuffle, so a hot key shuffles
    at most ``n`` rows per task. The key's hash comes first because Spark sorts by an eight-byte
    prefix of the first column, and ids often share their first eight bytes.

    If ``n`` exceeds Spark's window group limit threshold, the per-task limit is applied explicitly.
    """
    if n > int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        local_window = Window.partitionBy(*key, "_task").orderBy(*order)
        with_partition_id = rows.withColumn("_task", F.spark_partition_id())
        locally_ranked = with_partition_id.withColumn(
            "_place", F.row_number().over(local_window)
        )
        rows = locally_ranked.where(F.col("_place") <= n).drop("_task", "_place")
    window = Window.partitionBy(F.xxhash64(*key), *key).orderBy(*order)
    return rows.withColumn(rank, F.row_number().over(window)).where(F.col(rank) <= n)


def get_first_per_key(rows: DataFrame, key: Columns, order: Columns) -> DataFrame:
    """Return the first row per key according to ``order``."""
    return get_top_n_per_key(rows, key, order, 1, "_rank").drop("_rank")


def get_max_rows_per_key(
    rows: DataFrame, key: list[str], column: str, filtered_later: bool = False
) -> DataFrame:
    """Return the rows with the maximum ``column`` value per key, including all ties.

    Ranking a key in one window would send all its ties to one task. Instead, each input partition
    selects its local maxima, which drops nearly all rows before the shuffle, and those are then
    matched against the key's global maximum. A prefilter pass over just the key and ``column``
    runs first, so each partition sorts only candidate rows.

    Spark cannot push a predicate below the per-partition step. Set ``filtered_later`` to skip that
    step when the result will be filtered downstream, as with a view.
    """
    if filtered_later:
        global_maxima = rows.groupBy(key).agg(F.max(column).alias(column))
        return join_summary(rows, global_maxima, [*key, column])
    local_key = [*key, "_partition"]
    window = Window.partitionBy(F.xxhash64(*local_key), *local_key).orderBy(
        F.desc(column)
    )
    local_maxima = (
        prefilter_top_n(rows, key, column, 1)
        .withColumn("_partition", F.spark_partition_id())
        .withColumn("_rank", F.rank().over(window))
        .where("_rank = 1")
        .select(rows.columns)
    )
    # Aggregating whole rows lets both sides of the join reuse the same shuffle and a single scan.
    max_row = F.max_by(F.struct(*rows.columns), column)
    global_maxima = local_maxima.groupBy(key).agg(max_row[column].alias(column))
    return join_summary(local_maxima, global_maxima, [*key, column], "left_semi")


def with_global_row_number(rows: DataFrame, order: Columns, rank: str) -> DataFrame:
    """Sort a whole table and number its rows from 1, in parallel.

    A range sort leaves the partitions in order, so a row's number is its position in its partition
    plus the sizes of the preceding partitions. Only those sizes are collected. The checkpoint pins
    the range boundaries, which Spark derives from a sample and which could change on a retry.
    """
    ordered = checkpoint(
        rows.orderBy(*order).withColumn("_id", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("_id", _ROW_OFFSET_BITS).cast("int")
    row_offset = F.col("_id").bitwiseAND(2**_ROW_OFFSET_BITS - 1)
    sizes = dict(ordered.groupBy(partition_id).count().collect())
    partition_starts = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=1
    )
    partition_start = F.get(
        F.lit(list(partition_starts)).cast("array<bigint>"), partition_id
    )
    return ordered.withColumn(rank, partition_start + row_offset).drop("_id")
