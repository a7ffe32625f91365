"""Skew handling: hot key detection and balanced range boundaries.

Both only affect how work is distributed, never the result, so they are estimated from a sample,
as in range partitioning. The sample size does not grow with the table.
"""

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_ROWS_PER_PARTITION = 500


def draw_sample(rows: DataFrame, num_partitions: int) -> DataFrame:
    """Sample enough rows to estimate their distribution across ``num_partitions`` partitions."""
    return rows.sample(
        min(SAMPLE_ROWS_PER_PARTITION * num_partitions / max(rows.count(), 1), 1.0),
        seed=0,
    )


def find_hot_key_hashes(
    sample: DataFrame, key: list[str], num_partitions: int
) -> list[int]:
    """Return the ``xxhash64`` of each key with more than ``1 / num_partitions`` of the rows.

    At most ``num_partitions`` hashes are collected.
    """
    counts = sample.groupBy(F.xxhash64(*key)).count()
    return [
        row[0]
        for row in counts.where(
            F.col("count") > sample.count() / num_partitions
        ).collect()
    ]


def compute_quantile_boundaries(
    sample: DataFrame, position: Column, num_slices: int
) -> list[float]:
    """Return up to ``num_slices - 1`` ascending quantiles of a numeric column, each starting a slice."""
    if num_slices < 2:
        return []
    positions = sample.select(position.alias("position"))
    quantiles = [i / num_slices for i in range(1, num_slices)]
    boundaries = F.percentile_approx(
        F.col("position").cast("double"), quantiles, accuracy=20 * num_slices
    )
    return sorted(set(positions.agg(boundaries).first()[0] or []))


def with_slice_id(
    rows: DataFrame, position: Column, boundaries: list[float], output_column: str
) -> DataFrame:
    """Add each row's zero-based slice id. Null positions are assigned to the first slice."""
    if not boundaries:
        return rows.withColumn(output_column, F.lit(0))
    with_position = rows.withColumn(
        "_position", F.coalesce(position.cast("double"), F.lit(-math.inf))
    )
    bucketizer = Bucketizer(
        splits=[-math.inf, *boundaries, math.inf],
        inputCol="_position",
        outputCol=output_column,
    )
    return (
        bucketizer.transform(with_position)
        .withColumn(output_column, F.col(output_column).cast("int"))
        .drop("_position")
    )
