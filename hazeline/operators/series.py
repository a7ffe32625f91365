"""Time series analysis: history, daily reports, rolling means, breach episodes and coverage gaps.

Readings may be heavily skewed towards one location. No window processes such a series in full:
it covers either one row per day or a single time slice.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazeline.functions.air import INDEX_ID, PM25, air_quality_index, is_breach
from hazeline.functions.numbers import LEVEL_TYPE, exact_mean, mean_level
from hazeline.functions.times import DAY, timestamp_literal, seconds_between
from hazeline.operators.alerting import with_subscriber_count
from hazeline.operators.ranking import prefilter_top_n, get_top_n_per_key
from hazeline.operators.readings import (
    has_complete_key,
    get_latest_versions,
    filter_by_pollutant,
    with_safe_threshold,
)
from hazeline.operators.running import (
    apply_per_series,
    with_running_aggregates,
    compute_time_boundaries,
)
from hazeline.sources.schemas import NATURAL_KEY, SERIES_KEY

HISTORY_LENGTH = 24


def get_recent_history(readings: DataFrame, length: int = HISTORY_LENGTH) -> DataFrame:
    """Return each location's latest ``length`` readings across pollutants, numbered oldest first."""
    order = [
        F.desc_nulls_last("reading_time"),
        F.asc_nulls_last("pollutant_id"),
        "reading_id",
    ]
    valid_readings = readings.dropna(subset="location_id")
    key = ["location_id"]
    candidates = prefilter_top_n(valid_readings, key, "reading_time", length)
    latest_readings = get_top_n_per_key(candidates, key, order, length, "age")
    point_no = F.row_number().over(
        Window.partitionBy("location_id").orderBy(F.desc("age"))
    )
    return latest_readings.select(
        "location_id",
        point_no.alias("point_no"),
        "reading_id",
        "pollutant_id",
        "reading_time",
        "reading_value",
    )


def build_daily_report(
    readings: DataFrame, locations: DataFrame, pollutants: DataFrame
) -> DataFrame:
    """Compute the daily mean, min, max, breach count and day-over-day change for each series."""
    date_window = Window.partitionBy(SERIES_KEY).orderBy("report_date")
    is_consecutive_day = (
        F.datediff("report_date", F.lag("report_date").over(date_window)) == 1
    )
    change = F.col("avg_level") - F.lag("avg_level").over(date_window)

    def aggregate_daily(subset: DataFrame, _: DataFrame | None) -> DataFrame:
        return (
            _get_series_points(subset, pollutants)
            .groupBy(
                *SERIES_KEY, F.col("reading_time").cast("date").alias("report_date")
            )
            .agg(
                F.count("*").alias("total_readings"),
                mean_level("reading_value").cast(LEVEL_TYPE).alias("avg_level"),
                F.min("reading_value").alias("min_level"),
                F.max("reading_value").alias("max_level"),
                F.count_if(is_breach()).alias("breaches"),
            )
            .withColumn("day_change", F.when(is_consecutive_day, change))
        )

    report = apply_per_series(readings, SERIES_KEY, "reading_time", aggregate_daily)
    return report.join(locations.select("location_id"), "location_id")


def compute_rolling_means(
    readings: DataFrame, pollutants: DataFrame, window_size: timedelta = DAY
) -> DataFrame:
    """Compute the mean of each series over the trailing ``window_size`` at every reading.

    Each reading is added to a running total at its timestamp and subtracted ``window_size`` later.
    The cost per reading is independent of the number of rows in the window, whereas a sliding
    frame would recompute the sum for every row.
    """
    time = F.col("reading_time")
    value = F.col("reading_value")
    expiry = time + F.lit(window_size)
    is_add_event = F.col("day_readings") == 1

    def compute_rolling_totals(
        subset: DataFrame, sample: DataFrame | None
    ) -> DataFrame:
        events = (
            _get_series_points(subset, pollutants)
            .withColumn("day_readings", F.explode(F.lit([1, -1])))
            .select(
                *SERIES_KEY,
                "safe_threshold",
                F.when(is_add_event, time).otherwise(expiry).alias("reading_time"),
                F.when(is_add_event, value).alias("reading_value"),
                F.when(is_add_event, value).otherwise(-value).alias("day_sum"),
                "day_readings",
            )
        )
        boundaries = (
            [] if sample is None else compute_time_boundaries(sample, time, expiry)
        )
        aggregates = {"day_sum": F.sum, "day_readings": F.sum}
        return with_running_aggregates(
            events, SERIES_KEY, "reading_time", boundaries, aggregates
        )

    is_sustained = F.coalesce(
        F.col("day_average") > F.col("safe_threshold"), F.lit(False)
    )
    return (
        apply_per_series(readings, SERIES_KEY, "reading_time", compute_rolling_totals)
        .dropna(subset="reading_value")
        .withColumn("day_average", exact_mean(F.col("day_sum"), F.col("day_readings")))
        .withColumn("is_sustained", is_sustained)
        .select(
            *NATURAL_KEY, "reading_value", "day_readings", "day_average", "is_sustained"
        )
    )


def breach_episodes(
    readings: DataFrame, pollutants: DataFrame, subscriptions: DataFrame
) -> DataFrame:
    """Group consecutive breaches in each series into episodes and count the alerts per episode.

    Breaches belong to the same episode exactly when they share the same next safe reading.
    ``cleared_at`` is that reading's time, or null for an ongoing episode.
    """
    time = F.col("reading_time")

    def find_episodes(subset: DataFrame, sample: DataFrame | None) -> DataFrame:
        classified = _get_series_points(
            subset, pollutants.dropna(subset="safe_threshold")
        ).select(
            *NATURAL_KEY,
            F.when(is_breach(), F.col("reading_value")).alias("excess"),
            F.when(~is_breach(), time).alias("cleared_at"),
        )
        boundaries = [] if sample is None else compute_time_boundaries(sample, time)
        return (
            with_running_aggregates(
                classified,
                SERIES_KEY,
                "reading_time",
                boundaries,
                {"cleared_at": F.min},
                backwards=True,
            )
            .dropna(subset="excess")
            .groupBy(*SERIES_KEY, "cleared_at")
            .agg(
                F.min(time).alias("started_at"),
                F.max(time).alias("last_breach_at"),
                F.count("*").alias("breach_count"),
                F.max("excess").alias("peak_value"),
            )
        )

    episodes = apply_per_series(readings, SERIES_KEY, "reading_time", find_episodes)
    return with_subscriber_count(episodes, subscriptions, "subscribers").select(
        *SERIES_KEY,
        "started_at",
        "last_breach_at",
        "cleared_at",
        "breach_count",
        "peak_value",
        (F.col("breach_count") * F.col("subscribers")).alias("alert_count"),
    )


def coverage_gaps(
    readings: DataFrame, locations: DataFrame, now: datetime
) -> DataFrame:
    """Find gaps longer than a day: 'outage' (ended), 'stale' (ongoing) or 'never' (no readings).

    Such a gap cannot fit within one calendar day, so each day's first and last timestamps suffice.
    """
    time = F.col("reading_time")
    daily_bounds = (
        readings.where(time <= timestamp_literal(now))
        .groupBy("location_id", time.cast("date"))
        .agg(F.min(time).alias("first_time"), F.max(time).alias("gap_start"))
    )
    resumed_at = F.lead("first_time").over(
        Window.partitionBy("location_id").orderBy("first_time")
    )
    start = F.col("gap_start")
    end = F.coalesce("resumed_at", timestamp_literal(now))
    kind = (
        F.when(start.isNull(), "never")
        .when(F.isnull("resumed_at"), "stale")
        .otherwise("outage")
    )
    return (
        locations.join(daily_bounds, "location_id", "left")
        .withColumn("resumed_at", resumed_at)
        .where(start.isNull() | (end - start > F.lit(DAY)))
        .select(
            "location_id",
            "gap_start",
            F.when(start.isNotNull(), end).alias("gap_end"),
            seconds_between(start, end).alias("gap_seconds"),
            kind.alias("kind"),
        )
    )


def find_aqi_mismatches(readings: DataFrame, pollutants: DataFrame) -> DataFrame:
    """Find stored AQI readings whose PM2.5 at the same location and time is missing or inconsistent."""
    join_key = ["location_id", "reading_time"]
    valid_readings = readings.dropna(subset=join_key)

    def get_latest_values(rows: DataFrame, output_column: str) -> DataFrame:
        version = F.struct("received_at", "reading_id")
        return rows.groupBy(join_key).agg(
            F.max_by("reading_value", version).alias(output_column)
        )

    stored_aqi = get_latest_values(
        valid_readings.where(F.col("pollutant_id") == INDEX_ID), "stored_aqi"
    )
    measured_pm25 = get_latest_values(
        filter_by_pollutant(valid_readings, pollutants, PM25), "pm25"
    )
    pm25 = F.col("pm25")
    expected = F.col("expected_aqi")
    problem = F.when(pm25.isNull(), "no_pm25").when(
        F.col("stored_aqi") != expected, "differs"
    )
    return (
        stored_aqi.join(measured_pm25, join_key, "left")
        .withColumn("expected_aqi", F.when(pm25.isNotNull(), air_quality_index(pm25)))
        .withColumn("problem", problem)
        .dropna(subset="problem")
    )


def _get_series_points(readings: DataFrame, pollutants: DataFrame) -> DataFrame:
    """Return the latest version per location, time and known pollutant, with its safe threshold."""
    return with_safe_threshold(
        get_latest_versions(readings.where(has_complete_key())), pollutants
    )
