"""Identify areas with dangerous air quality: cities to monitor and contiguous emergency regions."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.functions.air import DANGER_LEVEL, PM25
from hazeline.operators.joins import join_summary, union_by_name
from hazeline.operators.names import get_canonical_city_names
from hazeline.operators.proximity import cluster_by_distance
from hazeline.operators.ranking import with_global_row_number
from hazeline.operators.readings import filter_above_level, filter_by_pollutant, recent

NEIGHBOUR_KM = 25.0


def emergency_zones(
    readings: DataFrame, locations: DataFrame, now: datetime
) -> DataFrame:
    """Return cities that ever had a dangerous level of any pollutant or have recent readings."""
    readings_by_label = {
        "DANGER_LEVEL_HIGH": filter_above_level(readings, DANGER_LEVEL),
        "RECENTLY_CHECKED": recent(readings, now),
    }
    return _get_distinct_city_labels(
        readings_by_label, locations, "monitoring_priority"
    )


def pm25_zones(
    readings: DataFrame, locations: DataFrame, pollutants: DataFrame, now: datetime
) -> DataFrame:
    """Return a numbered list of cities with dangerous PM2.5 levels or any recent readings."""
    readings_by_label = {
        "DANGER LEVEL HIGH": filter_above_level(
            filter_by_pollutant(readings, pollutants, PM25), DANGER_LEVEL
        ),
        "RECENTLY CHECKED": recent(readings, now),
    }
    city_status_df = _get_distinct_city_labels(readings_by_label, locations, "status")
    return with_global_row_number(city_status_df, ["city_name", "status"], "line_no")


def danger_regions(
    readings: DataFrame,
    locations: DataFrame,
    now: datetime,
    neighbour_km: float = NEIGHBOUR_KM,
) -> DataFrame:
    """Cluster nearby locations with a dangerous reading in the last day into connected regions."""
    peaks_df = (
        filter_above_level(recent(readings, now), DANGER_LEVEL)
        .groupBy("location_id")
        .agg(F.max("reading_value").alias("peak"))
    )
    valid_locations_df = locations.where(
        (F.abs("latitude") <= 90) & (F.abs("longitude") <= 180)
    )
    danger_locations_df = valid_locations_df.select(
        "location_id", "latitude", "longitude"
    ).join(peaks_df, "location_id")
    clustered_df = cluster_by_distance(danger_locations_df, neighbour_km)
    region_stats_df = clustered_df.groupBy("cluster").agg(
        F.min("location_id").alias("region_id"),
        F.count("*").alias("region_size"),
        F.max("peak").alias("region_peak"),
    )
    enriched_df = join_summary(clustered_df, region_stats_df, "cluster")
    return enriched_df.select("location_id", "region_id", "region_size", "region_peak")


def _get_distinct_city_labels(
    readings_by_label: dict[str, DataFrame], locations: DataFrame, label_col: str
) -> DataFrame:
    """Return the distinct (city, label) pairs that have at least one reading."""
    labelled_df = union_by_name(
        df.select("location_id", F.lit(label).alias(label_col))
        for label, df in readings_by_label.items()
    )
    city_labels_df = labelled_df.distinct().join(
        get_canonical_city_names(locations), "location_id"
    )
    return city_labels_df.select("city_name", label_col).distinct()
