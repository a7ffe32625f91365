"""Normalize a flat export into entity tables and validate the decomposition.

All comparisons use exact string matching and treat null as an ordinary value. The checks derive
a join's cardinality from the row counts on each side instead of running the join under test.
"""

import itertools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.operators.joins import join_summary, sparse_join, union_by_name
from hazeline.session import checkpoint, setting, get_shuffle_partitions

# The columns of each entity in the flat export, with the id column first.
ENTITY_COLUMNS = {
    "user": ("user_id", "user_name", "user_email"),
    "location": ("location_id", "location_name"),
    "pollutant": ("pollutant_id", "pollutant_name"),
    "reading": (
        "reading_id",
        "reading_value",
        "user_id",
        "location_id",
        "pollutant_id",
    ),
    "alert": ("alert_id", "alert_sensor_id", "reading_id"),
}

# The columns each id should functionally determine. A reading may be listed for several users.
FUNCTIONAL_DEPENDENCIES = {
    "user_id": ("user_name", "user_email"),
    "location_id": ("location_name",),
    "pollutant_id": ("pollutant_name",),
    "reading_id": ("reading_value", "location_id", "pollutant_id"),
    "alert_id": ("alert_sensor_id", "reading_id"),
}
FLAT_KEY = ("user_id", "reading_id")

# Counting this many pairs of short strings uses about 150 MB per task.
COMBINATIONS_PER_TASK = 1_000_000
_BUCKETS_PER_TASK = 10

# Unlike a repartition, this setting adds shuffle partitions while preserving the map-side partial
# aggregation that hot keys need. Spark coalesces the partitions that turn out to be small.
_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def split_entities(flat_df: DataFrame) -> dict[str, DataFrame]:
    """Return one deduplicated table per entity, keeping all conflicting variants of an id."""
    return {
        entity: flat_df.select(*columns).dropna(subset=columns[0]).distinct()
        for entity, columns in ENTITY_COLUMNS.items()
    }


def union_with_variant_counts(entities: Mapping[str, DataFrame]) -> DataFrame:
    """Union the entity tables and add ``variants``, the row count per entity and id."""
    rows = union_by_name(
        table.withColumns(
            {"entity": F.lit(entity), "_id": F.col(ENTITY_COLUMNS[entity][0])}
        )
        for entity, table in entities.items()
    )
    key = ["entity", "_id"]
    conflicts = (
        rows.groupBy(key).agg(F.count("*").alias("variants")).where("variants > 1")
    )
    return (
        join_summary(rows, conflicts, key, "left").fillna({"variants": 1}).drop("_id")
    )


def dependency_violations(
    rows: DataFrame, determinant: str, dependents: Sequence[str]
) -> DataFrame:
    """Return the ``determinant`` values that map to multiple combinations of ``dependents``."""
    return (
        rows.dropna(subset=determinant)
        .groupBy(determinant, *dependents)
        .count()
        .groupBy(
            F.lit(determinant).alias("determinant"),
            F.col(determinant).alias("id_value"),
        )
        .agg(F.count("*").alias("variants"), F.sum("count").alias("row_count"))
        .where("variants > 1")
    )


def measure_redundancy(rows: DataFrame, determinant: Sequence[str]) -> DataFrame:
    """Return one row with duplicate statistics for ``determinant`` and whether it is a key."""
    all_non_null = F.expr(" and ".join(f"{name} is not null" for name in determinant))
    frequency = F.when(all_non_null, F.col("count"))
    return (
        rows.groupBy(*determinant)
        .count()
        .agg(
            F.lit("+".join(determinant)).alias("determinant"),
            _sum_or_zero(frequency).alias("row_count"),
            F.count(frequency).alias("distinct_values"),
            F.count_if(frequency == 1).alias("singletons"),
            F.zeroifnull(F.max(frequency)).alias("max_repeats"),
            (F.count(frequency) == _sum_or_zero(F.col("count"))).alias("is_key"),
        )
    )


def lossless_join_check(flat_df: DataFrame) -> DataFrame:
    """Check whether rejoining the entities yields exactly the export's complete rows.

    Returns one summary row. The join yields a reading once per combination of its user, location,
    pollutant and alert variants. Rows with an alert are always recovered. A row without one is
    lost if its reading has an alert in another row, or if it has a sensor id, which no entity can
    store without an alert.
    """
    id_cols = ["user_id", "location_id", "pollutant_id", "reading_id"]
    original = flat_df.dropna(subset=id_cols)
    entities = split_entities(original)
    variant_counts = {
        key: entities[entity].groupBy(key).agg(F.count("*").alias(f"{entity}s"))
        for key, entity in zip(id_cols, ("user", "location", "pollutant", "alert"))
    }
    readings = entities["reading"]
    for key, counts in variant_counts.items():
        readings = join_summary(readings, counts, key, "left")
    rejoined = readings.selectExpr(
        "users * locations * pollutants * nvl(alerts, 1) as rejoined"
    )

    is_lost = F.isnull("alert_id") & (
        F.isnotnull("alerts") | F.isnotnull("alert_sensor_id")
    )
    rows = join_summary(
        original.distinct(), variant_counts["reading_id"], "reading_id", "left"
    )
    missing = F.col("missing_rows")
    spurious = F.col("spurious_rows")
    return (
        union_by_name([rejoined, rows.select(is_lost.alias("is_lost"))])
        .agg(
            F.count("is_lost").alias("original_rows"),
            _sum_or_zero(F.col("rejoined")).alias("rejoined_rows"),
            F.count_if("is_lost").alias("missing_rows"),
        )
        .withColumn(
            "spurious_rows", F.col("rejoined_rows") - F.col("original_rows") + missing
        )
        .withColumn("is_lossless", (missing == 0) & (spurious == 0))
    )


def check_join_dependency(
    rows: DataFrame, shared: str, left: Sequence[str], right: Sequence[str]
) -> DataFrame:
    """Check whether (shared, left) and (shared, right) rejoin without spurious rows.

    Returns one summary row. A ``shared`` value that occurs once always rejoins to its original
    row, so only rows with duplicate join keys need the distinct counts.
    """
    column_groups = {"id": [shared], "left": left, "right": right}
    projected = rows.select(
        [F.struct(*columns).alias(name) for name, columns in column_groups.items()]
    )
    key_counts = projected.groupBy("id").count()
    unique_keys = key_counts.where("count = 1").selectExpr(
        "count as original", "count as rejoined"
    )
    duplicate_keys = (
        join_summary(projected, key_counts.where("count > 1"), "id", "left_semi")
        .groupBy("id")
        .agg(
            F.count_distinct("left", "right").alias("original"),
            (F.count_distinct("left") * F.count_distinct("right")).alias("rejoined"),
        )
    )
    per_id = union_by_name([unique_keys, duplicate_keys])
    spurious = F.col("rejoined") - F.col("original")
    return per_id.agg(
        _sum_or_zero(F.col("original")).alias("original_rows"),
        _sum_or_zero(F.col("rejoined")).alias("rejoined_rows"),
        _sum_or_zero(spurious).alias("spurious_rows"),
        F.count_if(spurious > 0).alias("offending_ids"),
        (_sum_or_zero(spurious) == 0).alias("is_lossless"),
    )


def discover_dependencies(rows: DataFrame) -> DataFrame:
    """Measure the approximate functional dependency for every ordered pair of columns.

    Value combinations are counted once per unordered column pair, and the counts are reused for
    both directions. Combinations far outnumber rows, so the rows are counted first and partitions
    are sized by the number of combinations. The result is materialised.
    """
    spark, columns = rows.sparkSession, rows.columns
    pairs = [
        f"struct({a}, {b})" for a, b in itertools.combinations(range(len(columns)), 2)
    ]
    column_pairs = f"inline(array({', '.join(pairs)})) as (a, b)"
    row_counts, num_partitions = _rebalance_rows(
        rows, COMBINATIONS_PER_TASK // len(pairs)
    )
    combinations = (
        row_counts.selectExpr("*", column_pairs)
        .selectExpr("a", "b", "cells[a] as a_value", "cells[b] as b_value", "count")
        .groupBy("a", "b", "a_value", "b_value")
        .agg(F.sum("count").alias("n"))
        .selectExpr(
            "stack(2, a, b, a_value, b, a, b_value) as (left, right, value)", "n"
        )
        .dropna(subset="value")
    )
    # A placeholder row keeps each pair in the result even if its determinant is always null.
    unordered_pairs = spark.sql(f"select {column_pairs}")
    placeholders = unordered_pairs.selectExpr("stack(2, a, b, b, a) as (left, right)")
    per_pair = (
        union_by_name(
            [_count_violations_per_value(combinations, len(columns)), placeholders]
        )
        .groupBy(
            F.get(F.lit(columns), "left").alias("determinant"),
            F.get(F.lit(columns), "right").alias("dependent"),
        )
        .agg(
            _sum_or_zero(F.col("held_by")).alias("row_count"),
            F.count_if(F.col("dissenting") > 0).alias("conflicting_values"),
            _sum_or_zero(F.col("dissenting")).alias("rows_to_remove"),
        )
        .withColumn("is_exact", F.col("rows_to_remove") == 0)
    )
    with setting(spark, _INITIAL_PARTITIONS, str(num_partitions)):
        return checkpoint(per_pair)


def _rebalance_rows(rows: DataFrame, rows_per_task: int) -> tuple[DataFrame, int]:
    """Return evenly partitioned rows as string ``cells`` with a ``count``, and the partition count.

    Rows are partitioned by their first column to improve partial aggregation before the next
    shuffle. Hot keys are salted. The salt includes the source partition id, so many copies of the
    same row are spread out as well.
    """
    cells = F.array(*[F.col(name).cast("string") for name in rows.columns]).alias(
        "cells"
    )
    key_hash = F.xxhash64(rows.columns[0]).alias("lead")
    partition_id = F.spark_partition_id().alias("source")
    key_counts = checkpoint(rows.groupBy(key_hash).count())
    count = F.col("count")
    total_rows = key_counts.agg(_sum_or_zero(count)).first()[0]
    num_partitions = max(
        total_rows // rows_per_task + 1, get_shuffle_partitions(rows.sparkSession)
    )
    salt_counts = key_counts.select(
        "lead", F.ceil(count * _BUCKETS_PER_TASK / rows_per_task).alias("lanes")
    )
    row_counts = (
        sparse_join(
            rows.select(cells, key_hash, partition_id),
            salt_counts.where("lanes > 1"),
            ["lead"],
            "left",
        )
        .withColumn("lane", F.pmod(F.xxhash64("cells", "source"), F.col("lanes")))
        .repartition(num_partitions, "lead", "lane")
        .groupBy("lead", "lane", "cells")
        .count()
    )
    return row_counts, num_partitions


def _count_violations_per_value(combinations: DataFrame, num_columns: int) -> DataFrame:
    """Count total and violating rows per column pair and determinant value.

    A row is a violation if it does not have the most frequent dependent value. A determinant
    value's combination counts with any one column sum to its row count, so the next column is used
    for the total. For other columns, only counts above one matter, as the maximum defaults to one.
    """
    count, right = F.col("n"), F.col("right")
    is_next_col = right == (F.col("left") + 1) % num_columns
    max_counts = [
        F.max(F.when(right == i, count).otherwise(1)) for i in range(num_columns)
    ]
    return (
        combinations.where(is_next_col | (count > 1))
        .groupBy("left", "value")
        .agg(
            F.sum(F.when(is_next_col, count)).alias("held_by"),
            F.array(*max_counts).alias("commonest"),
        )
        .select("left", "held_by", F.posexplode("commonest").alias("right", "n"))
        .where(F.col("left") != right)
        .select(
            "left", "right", "held_by", (F.col("held_by") - count).alias("dissenting")
        )
    )


def _sum_or_zero(count: Column) -> Column:
    return F.coalesce(F.sum(count), F.lit(0))
