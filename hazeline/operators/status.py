"""Current air quality: latest readings, AQI, the dashboard and health advisories."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.functions import air
from hazeline.functions.numbers import LEVEL_TYPE
from hazeline.functions.times import is_recent
from hazeline.operators.joins import join_summary, filter_by_keys
from hazeline.operators.ranking import get_max_rows_per_key
from hazeline.operators.readings import (
    MEASUREMENT_COLUMNS,
    has_complete_key,
    get_latest_per_key,
    filter_by_pollutant,
)
from hazeline.sources.schemas import NATURAL_KEY, SERIES_KEY

_LEVEL_KEYS = [key for key in air.BAND_THRESHOLDS if key != "aqi"]


def live_status(
    readings: DataFrame,
    locations: DataFrame,
    pollutants: DataFrame,
    as_view: bool = False,
) -> DataFrame:
    """Return the latest reading per known location and pollutant, regardless of age, keeping ties."""
    pollutant_names = pollutants.select("pollutant_id", "pollutant_name")
    valid_readings = (
        readings.where(has_complete_key())
        .select(MEASUREMENT_COLUMNS)
        .join(pollutant_names, "pollutant_id")
    )
    latest_readings = get_max_rows_per_key(
        valid_readings, SERIES_KEY, "reading_time", filtered_later=as_view
    )
    return latest_readings.join(locations, "location_id").select(
        "reading_id",
        *SERIES_KEY,
        "city_name",
        "pollutant_name",
        "reading_value",
        F.col("reading_time").alias("last_updated"),
    )


def current_aqi(
    readings: DataFrame, locations: DataFrame, pollutants: DataFrame
) -> DataFrame:
    """Return each location's AQI from its latest PM2.5, with an array of its latest ``readings``.

    The array has at most one entry per pollutant. A location without PM2.5 has an AQI of 0; its
    ``pollutant_count`` indicates whether it has any data at all.
    """
    named_readings = readings.join(
        pollutants.select("pollutant_id", "pollutant_name"), "pollutant_id"
    )
    recency = F.struct("reading_time", "received_at", "reading_id", "reading_value")
    entry = F.struct("pollutant_id", "pollutant_name", "reading_value", "reading_time")
    summaries = (
        get_latest_per_key(named_readings, SERIES_KEY)
        .groupBy("location_id")
        .agg(
            F.max(F.when(air.is_pollutant(air.PM25), recency)).alias("newest"),
            F.sort_array(F.collect_list(entry)).alias("readings"),
        )
    )
    entries = F.coalesce("readings", F.array())
    return locations.join(summaries, "location_id", "left").select(
        "location_id",
        "city_name",
        air.air_quality_index(F.col("newest.reading_value")).alias("aqi"),
        F.col("newest.reading_value").alias("pm25"),
        F.col("newest.reading_time").alias("pm25_time"),
        F.size(entries).alias("pollutant_count"),
        entries.alias("readings"),
    )


def compute_latest_aqi(
    readings: DataFrame, pollutants: DataFrame, *tiebreakers: str
) -> DataFrame:
    """Return (location_id, aqi) from the latest PM2.5 reading of each location that has one."""
    latest_pm25 = get_latest_per_key(
        filter_by_pollutant(readings, pollutants, air.PM25),
        ["location_id"],
        *tiebreakers,
    )
    return latest_pm25.select(
        "location_id", air.air_quality_index(F.col("reading_value")).alias("aqi")
    )


def with_aqi_changes(
    synced_locations: DataFrame,
    before: DataFrame,
    after: DataFrame,
    sync_log: DataFrame,
    pollutants: DataFrame,
) -> DataFrame:
    """Add the AQI before and after a sync to ``synced_locations``, which must be materialised.

    Among PM2.5 readings with the same timestamp, the one whose value arrived last in ``sync_log``
    is used. Readings written by a sync take precedence over those that were not.
    """
    before, after, sync_log = filter_by_keys(
        synced_locations.select("location_id"), before, after, sync_log
    )
    synced_pm25 = filter_by_pollutant(sync_log, pollutants, air.PM25)
    arrivals = synced_pm25.groupBy(NATURAL_KEY).agg(F.max("arrival").alias("arrival"))
    aqi_before = compute_latest_aqi(before, pollutants)
    latest_pm25 = get_latest_per_key(
        filter_by_pollutant(after, pollutants, air.PM25), SERIES_KEY
    )
    aqi_after = compute_latest_aqi(
        latest_pm25.join(arrivals, NATURAL_KEY, "left"), pollutants, "arrival"
    )
    return (
        synced_locations.join(
            aqi_before.withColumnRenamed("aqi", "aqi_before"), "location_id", "left"
        )
        .join(aqi_after.withColumnRenamed("aqi", "aqi_after"), "location_id", "left")
        .fillna(0, ["aqi_before", "aqi_after"])
    )


def build_dashboard(
    readings: DataFrame, locations: DataFrame, pollutants: DataFrame
) -> DataFrame:
    """Build one row per location with its AQI, six latest pollutant levels and their health bands.

    Missing levels default to 0 and Optimal, so ``has_data`` distinguishes a location with no data
    from one with clean air. A stored AQI reading of any age overrides the AQI derived from PM2.5.
    """
    pivot_keys = pollutants.select(
        "pollutant_id", air.dashboard_key("pollutant_name").alias("key")
    )
    pivoted = _pivot_latest_levels(
        readings, locations, pivot_keys, list(air.BAND_THRESHOLDS)
    )
    levels = [
        F.coalesce(key, F.lit(0)).cast(LEVEL_TYPE).alias(key) for key in _LEVEL_KEYS
    ]
    bands = [
        air.health_band(F.col(key), air.get_band_thresholds(key)).alias(f"{key}_band")
        for key in air.BAND_THRESHOLDS
    ]
    display_values = pivoted.select(
        "location_id", _display_aqi().alias("aqi"), *levels, "has_data"
    )
    return display_values.select(
        "location_id", *air.BAND_THRESHOLDS, *bands, "has_data"
    )


def build_advisories(
    readings: DataFrame, locations: DataFrame, pollutants: DataFrame
) -> DataFrame:
    """Build two advisories per location, each with the location's AQI band and its summary."""
    key = F.when(air.is_pollutant(air.INDEX_NAME), "aqi").when(
        air.is_pollutant(air.PM25), "pm25"
    )
    pivot_keys = pollutants.select("pollutant_id", key.alias("key")).dropna()
    band = F.col("band")
    return (
        _pivot_latest_levels(readings, locations, pivot_keys, ["aqi", "pm25"])
        .select("location_id", air.index_band(_display_aqi()).alias("band"))
        .select(
            "*",
            air.band_summary(band).alias("summary"),
            F.inline(air.band_advice(band)),
        )
        .select("location_id", "advice_no", "band", "summary", "advice_label", "advice")
    )


def build_user_digests(
    users: DataFrame,
    subscriptions: DataFrame,
    locations: DataFrame,
    latest_aqi: DataFrame,
    alerts: DataFrame,
    now: datetime,
) -> DataFrame:
    """Return each user's worst AQI across subscribed locations and alert count for the last day.

    ``latest_aqi`` is the output of ``compute_latest_aqi``.
    """
    location_aqi = (
        locations.select("location_id")
        .join(latest_aqi, "location_id", "left")
        .fillna({"aqi": 0})
    )
    worst_first = F.struct((-F.col("aqi")).alias("rank"), "location_id", "aqi")
    subscription_stats = (
        join_summary(subscriptions, location_aqi, "location_id")
        .groupBy("user_id")
        .agg(F.count("*").alias("followed"), F.min(worst_first).alias("worst"))
    )
    alert_counts = (
        alerts.where(is_recent(F.col("created_at"), now)).groupBy("user_id").count()
    )
    worst_aqi = F.col("worst.aqi")
    return (
        users.join(subscription_stats, "user_id", "left")
        .join(alert_counts, "user_id", "left")
        .select(
            "user_id",
            F.coalesce("followed", F.lit(0)).alias("followed"),
            F.col("worst.location_id").alias("worst_location_id"),
            worst_aqi.alias("worst_aqi"),
            F.when(worst_aqi.isNotNull(), air.index_band(worst_aqi)).alias(
                "worst_band"
            ),
            F.coalesce("count", F.lit(0)).alias("recent_alerts"),
        )
    )


def _pivot_latest_levels(
    readings: DataFrame, locations: DataFrame, pivot_keys: DataFrame, columns: list[str]
) -> DataFrame:
    """Pivot to one row per location, with the latest value for each key in ``columns``."""
    value = F.col("reading_value")
    pivoted = (
        get_latest_per_key(
            readings.join(pivot_keys, "pollutant_id"), ["location_id", "key"]
        )
        .groupBy("location_id")
        .agg(*[F.max(F.when(F.col("key") == key, value)).alias(key) for key in columns])
        .withColumn("has_data", F.lit(True))
    )
    all_locations = locations.select("location_id").join(pivoted, "location_id", "left")
    return all_locations.fillna({"has_data": False})


def _display_aqi() -> Column:
    return F.coalesce("aqi", air.air_quality_index(F.col("pm25"))).cast("decimal(12,2)")
