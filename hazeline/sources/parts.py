"""Partition stored tables by day or user bucket, and find the partitions a batch affects."""

import operator
from collections.abc import Collection
from datetime import date, datetime, time, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.functions.times import timestamp_literal
from hazeline.sources.schemas import TABLES

WHOLE, NO_DAY = "all", "none"
USER_BUCKETS = 16

# A batch with more distinct days than this falls back to scanning the full history.
MAX_DAYS = 4096
MAX_RANGES = 32


def get_partition_expr(table: str, user_buckets: int) -> Column | None:
    """Return the partition expression for ``table``, or None if it is unpartitioned."""
    spec = TABLES.get(table)
    if spec and spec.time_column:
        return F.coalesce(
            F.col(spec.time_column).cast("date").cast("string"), F.lit(NO_DAY)
        )
    if spec and spec.by_user:
        return F.pmod(F.xxhash64("user_id"), F.lit(user_buckets)).cast("string")
    return None


def parts_of(table: str, df: DataFrame, user_buckets: int) -> list[str] | None:
    """Return the partitions of ``table`` affected by ``df``, or None for the whole table."""
    partition_expr = get_partition_expr(table, user_buckets)
    return (
        None
        if partition_expr is None
        else _collect_distinct_bounded(df, partition_expr)
    )


def collect_distinct_days(df: DataFrame, time_column: str) -> list[date] | None:
    """Return the distinct dates in ``time_column``, or None if there are more than ``MAX_DAYS``."""
    return _collect_distinct_bounded(df, F.col(time_column).cast("date"))


def build_day_filter(timestamp: Column, days: Collection[date]) -> Column:
    """Build a filter for timestamps on ``days``, using ranges for Parquet predicate pushdown."""
    ranges: list[list[date]] = []
    for day in sorted(days):
        if ranges and day - ranges[-1][1] <= timedelta(days=1):
            ranges[-1][1] = day
        else:
            ranges.append([day, day])

    def is_in_range(first_day: date, last_day: date) -> Column:
        start = datetime.combine(first_day, time.min)
        end = datetime.combine(last_day, time.max)
        return timestamp.between(timestamp_literal(start), timestamp_literal(end))

    if len(ranges) > MAX_RANGES:
        return is_in_range(ranges[0][0], ranges[-1][1]) & timestamp.cast("date").isin(
            list(days)
        )
    return reduce(
        operator.or_, [is_in_range(*date_range) for date_range in ranges], F.lit(False)
    )


def _collect_distinct_bounded(df: DataFrame, column: Column) -> list | None:
    rows = (
        df.select(column.alias("value"))
        .dropna()
        .distinct()
        .limit(MAX_DAYS + 1)
        .collect()
    )
    return [row.value for row in rows] if len(rows) <= MAX_DAYS else None
