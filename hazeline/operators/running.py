"""Skew-aware processing of time series, some of which may be too large for a single task."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hazeline.functions.times import epoch_seconds
from hazeline.operators.joins import union_by_name
from hazeline.operators.slicing import (
    draw_sample,
    find_hot_key_hashes,
    compute_quantile_boundaries,
    with_slice_id,
)
from hazeline.session import checkpoint, get_shuffle_partitions

MAX_SLICES = 10_000

# A series is a hot key if fewer than this many series of its size would fill a shuffle partition.
MIN_SERIES_PER_PARTITION = 4


def apply_per_series(
    rows: DataFrame,
    series_key: list[str],
    time_column: str,
    transform: Callable[[DataFrame, DataFrame | None], DataFrame],
) -> DataFrame:
    """Apply ``transform(subset, sample)`` to regular and hot series separately and union the results.

    Regular series are repartitioned by key once, so windows and aggregates within a series need no
    further shuffle; their ``sample`` is None. Hot series are passed without repartitioning, so each
    step of the transform distributes them by its own, finer-grained key. The sample used to detect
    them is passed along for reuse in ``compute_time_boundaries``.
    """
    num_partitions = MIN_SERIES_PER_PARTITION * _get_slice_count(rows)
    sample = checkpoint(
        draw_sample(rows.select(*series_key, time_column), num_partitions)
    )
    hot_key_hashes = find_hot_key_hashes(sample, series_key, num_partitions)
    is_hot_key = F.xxhash64(*series_key).isin(hot_key_hashes)
    regular_result = transform(rows.where(~is_hot_key).repartition(*series_key), None)
    if not hot_key_hashes:
        return regular_result
    return regular_result.union(
        transform(rows.where(is_hot_key), sample.where(is_hot_key))
    )


def compute_time_boundaries(sample: DataFrame, *timestamps: Column) -> list[float]:
    """Compute boundaries for time slices of similar row counts, one per shuffle partition.

    This bounds the rows in any slice of any series, regardless of skew across series and days.
    Each row is counted once for each of its ``timestamps``.
    """
    return compute_quantile_boundaries(
        sample,
        F.explode(F.array(*map(epoch_seconds, timestamps))),
        _get_slice_count(sample),
    )


def with_running_aggregates(
    rows: DataFrame,
    series_key: list[str],
    time_column: str,
    boundaries: list[float],
    aggregates: Mapping[str, Callable[[str], Column]],
    backwards: bool = False,
) -> DataFrame:
    """Replace each column in ``aggregates`` with its running aggregate within the series.

    The aggregates must be able to merge partial results, as sum, min and max can. The window frame
    includes all rows with the same timestamp. With ``backwards``, it covers later rows instead of
    earlier ones.

    Given ``boundaries`` from ``compute_time_boundaries``, each window covers only one slice of a
    series. One extra carry-over row per slice holds the aggregate of all preceding slices. These
    rows are computed from per-slice partial aggregates.
    """
    direction = F.desc_nulls_first if backwards else F.asc_nulls_first

    def aggregate_over(window: WindowSpec) -> dict[str, Column]:
        return {
            name: aggregate(name).over(window) for name, aggregate in aggregates.items()
        }

    def build_window(*partition_key: str) -> WindowSpec:
        return Window.partitionBy(F.xxhash64(*partition_key), *partition_key).orderBy(
            direction(time_column)
        )

    if not boundaries:
        return rows.withColumns(aggregate_over(build_window(*series_key)))
    sliced = with_slice_id(
        rows, epoch_seconds(F.col(time_column)), boundaries, "_slice"
    )
    preceding_slices = (
        Window.partitionBy(series_key)
        .orderBy(direction("_slice"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_over_rows = (
        sliced.groupBy(*series_key, "_slice")
        .agg(*[aggregate(name).alias(name) for name, aggregate in aggregates.items()])
        .withColumns(aggregate_over(preceding_slices))
    )
    return (
        union_by_name([sliced, carry_over_rows])
        .withColumns(aggregate_over(build_window(*series_key, "_slice")))
        .where(F.col(time_column).isNotNull())
        .drop("_slice")
    )


def _get_slice_count(rows: DataFrame) -> int:
    return min(get_shuffle_partitions(rows.sparkSession), MAX_SLICES)
