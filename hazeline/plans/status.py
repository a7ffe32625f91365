"""Dashboard queries for the current air quality at each location."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hazeline.functions.air import PM25, is_pollutant
from hazeline.functions.text import loose
from hazeline.functions.times import DAY
from hazeline.operators import series, status, zones
from hazeline.plans.context import EXPORTED_AT, only
from hazeline.session import checkpoint
from hazeline.sources.merging import plan_merge
from hazeline.sources.store import TableWrite, open_store, open_tables


def live_status(
    spark: SparkSession,
    data_dir: str,
    pollutant: str | None = None,
    city: str | None = None,
) -> DataFrame:
    """Return the latest reading per location and pollutant, optionally filtered by name."""
    tables = open_tables(spark, data_dir)
    readings = tables["readings"]
    locations = tables["locations"]
    pollutants = tables["pollutants"]
    if pollutant is not None:
        pollutants = pollutants.where(is_pollutant(pollutant))
    if city is not None:
        locations = locations.where(loose("city_name") == city)
        readings = readings.join(locations, "location_id", "left_semi")
    return status.live_status(readings, locations, pollutants)


def pm25_live_status(
    spark: SparkSession,
    data_dir: str,
    pollutant: str | None = PM25,
    city: str | None = None,
) -> DataFrame:
    """Return the live status of a pollutant (PM2.5 by default), optionally filtered by city."""
    return live_status(spark, data_dir, pollutant, city).drop("pollutant_id")


def current_aqi(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    location_id: str | None = None,
) -> DataFrame:
    """Return the current AQI for one or all locations. An unknown ID returns no rows.

    Also writes ``aqi_responses``, which includes each location's latest readings. A run for a
    single location refreshes only that location's response.
    """
    store = open_store(spark, data_dir, store_dir)
    responses = status.current_aqi(
        only(store["readings"], location_id=location_id),
        only(store["locations"], location_id=location_id),
        store["pollutants"],
    )
    if location_id is None:
        store.publish(TableWrite("aqi_responses", responses))
    else:
        store.publish(plan_merge(store, "aqi_responses", checkpoint(responses)))
    return only(store["aqi_responses"], location_id=location_id).drop("readings")


def dashboard_snapshot(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Overwrite the snapshot with each location's AQI, six pollutant levels and their bands."""
    store = open_store(spark, data_dir, store_dir)
    snapshot = status.build_dashboard(
        store["readings"], store["locations"], store["pollutants"]
    )
    return store.save("dashboard_snapshot", snapshot)


def health_advisories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a summary and two recommendations for each location, based on its AQI band."""
    tables = open_tables(spark, data_dir)
    return status.build_advisories(
        tables["readings"], tables["locations"], tables["pollutants"]
    )


def reading_history(
    spark: SparkSession,
    data_dir: str,
    location_id: str | None = None,
    length: int = series.HISTORY_LENGTH,
) -> DataFrame:
    """Return the latest readings of one or all locations for the history chart, oldest first."""
    readings = open_tables(spark, data_dir)["readings"]
    return series.get_recent_history(only(readings, location_id=location_id), length)


def user_air_digest(
    spark: SparkSession, data_dir: str, now: datetime = EXPORTED_AT
) -> DataFrame:
    """Return each user's worst AQI across subscribed locations and alerts from the last day."""
    tables = open_tables(spark, data_dir)
    return status.build_user_digests(
        tables["app_users"],
        tables["subscriptions"],
        tables["locations"],
        status.compute_latest_aqi(tables["readings"], tables["pollutants"]),
        tables.read_since("alerts", now - DAY),
        now,
    )


def emergency_zones(
    spark: SparkSession, data_dir: str, now: datetime = EXPORTED_AT
) -> DataFrame:
    """Return cities that ever exceeded the danger level and cities checked in the last day."""
    tables = open_tables(spark, data_dir)
    return zones.emergency_zones(tables["readings"], tables["locations"], now)


def pm25_zones(
    spark: SparkSession, data_dir: str, now: datetime = EXPORTED_AT
) -> DataFrame:
    """Return the sorted union of cities with dangerous PM2.5 and cities checked in the last day."""
    tables = open_tables(spark, data_dir)
    return zones.pm25_zones(
        tables["readings"], tables["locations"], tables["pollutants"], now
    )


def danger_regions(
    spark: SparkSession,
    data_dir: str,
    now: datetime = EXPORTED_AT,
    neighbour_km: float = zones.NEIGHBOUR_KM,
) -> DataFrame:
    """Cluster neighbouring locations currently at danger level into emergency regions."""
    tables = open_tables(spark, data_dir)
    recent_readings = tables.read_since("readings", now - DAY)
    return zones.danger_regions(recent_readings, tables["locations"], now, neighbour_km)
