"""Approximate aggregations using sketches, which stay small regardless of group size."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# A percentile's rank error is at most the group size divided by this value.
PERCENTILE_ACCURACY = 2000

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
HLL_REGISTER_BITS = 14


def compute_monthly_percentiles(
    readings: DataFrame, pollutants: DataFrame
) -> DataFrame:
    """Estimate the median and upper percentiles per pollutant and month, without interpolation."""
    quantiles = list(PERCENTILES.values())
    return (
        readings.dropna(subset="reading_time")
        .join(pollutants, "pollutant_id", "left_semi")
        .groupBy("pollutant_id", F.trunc("reading_time", "month").alias("month_start"))
        .agg(
            F.count("*").alias("total_readings"),
            F.percentile_approx("reading_value", quantiles, PERCENTILE_ACCURACY).alias(
                "levels"
            ),
        )
        .withColumns({name: F.col("levels")[i] for i, name in enumerate(PERCENTILES)})
        .drop("levels")
    )


def estimate_alerted_users(alerts: DataFrame) -> DataFrame:
    """Estimate distinct alerted users per pollutant, daily and over a trailing seven-day window.

    Alerts are scanned once to build daily sketches, which are then unioned for the weekly counts.
    """
    # Hash user ids first because the sketch ignores empty strings.
    user_sketch = F.hll_sketch_agg(F.xxhash64("user_id"), HLL_REGISTER_BITS)
    week_window = (
        Window.partitionBy("pollutant_id")
        .orderBy(F.unix_date("alert_date"))
        .rangeBetween(-6, 0)
    )
    return (
        alerts.dropna(subset=["created_at", "user_id", "pollutant_id"])
        .groupBy("pollutant_id", F.col("created_at").cast("date").alias("alert_date"))
        .agg(F.count("*").alias("alert_count"), user_sketch.alias("users"))
        .withColumn("day_users", F.hll_sketch_estimate("users"))
        .withColumn(
            "week_users",
            F.hll_sketch_estimate(F.hll_union_agg("users").over(week_window)),
        )
        .drop("users")
    )
