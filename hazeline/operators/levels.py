"""Mean, min, max and count aggregations over the reading history.

Readings are pre-aggregated per series before the join to locations, so the only shuffle of the
history carries one row per series and task, regardless of how many readings a location has.
"""

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.functions import air
from hazeline.functions.numbers import LEVEL_TYPE, exact_mean, level_sum, mean_level
from hazeline.functions.times import hour_start
from hazeline.operators.names import (
    get_canonical_city_names,
    get_canonical_pollutant_names,
)
from hazeline.operators.ranking import with_global_row_number
from hazeline.operators.readings import with_safe_threshold
from hazeline.sources.schemas import NATURAL_KEY, SERIES_KEY


def aggregate_totals(
    readings: DataFrame, key: list[str], *extra_aggs: Column
) -> DataFrame:
    """Compute ``level_sum`` and ``total_readings``, the additive parts of a mean, per key."""
    return readings.groupBy(key).agg(
        level_sum("reading_value").alias("level_sum"),
        F.count("*").alias("total_readings"),
        *extra_aggs
    )


def roll_up_totals(totals: DataFrame, key: list[str]) -> DataFrame:
    """Roll up the output of ``aggregate_totals`` to a coarser key."""
    return totals.groupBy(key).agg(
        level_sum("level_sum").alias("level_sum"),
        F.sum("total_readings").alias("total_readings"),
    )


def compute_revision_deltas(
    existing: DataFrame, incoming: DataFrame, inserts: DataFrame
) -> DataFrame:
    """Compute the deltas to each series' totals when newer reading versions replace older ones.

    ``incoming`` has one version per reading, and ``existing`` holds the previously received
    versions. Every incoming reading is added. If a version was already counted, the older of the
    two is subtracted. ``inserts`` are additional new readings known to have no other version, so
    they skip the lookup.
    """
    version = F.struct("received_at", "reading_id", "reading_value")
    superseded = (
        incoming.select(*NATURAL_KEY, version.alias("new"))
        .join(existing.select(*NATURAL_KEY, version.alias("old")), NATURAL_KEY)
        .groupBy(NATURAL_KEY)
        .agg(
            F.least(F.max("new"), F.max("old"))["reading_value"].alias("reading_value")
        )
    )

    def to_deltas(readings: DataFrame, sign: int) -> DataFrame:
        level = (F.col("reading_value") * sign).alias("level_sum")
        return readings.select(*SERIES_KEY, level, F.lit(sign).alias("total_readings"))

    return to_deltas(incoming.unionByName(inserts), 1).union(to_deltas(superseded, -1))


def city_averages(
    series_totals: DataFrame, locations: DataFrame, pollutants: DataFrame
) -> DataFrame:
    """Roll up series totals to a mean per city and pollutant, keeping only positive means."""
    enriched = series_totals.join(
        get_canonical_pollutant_names(pollutants), "pollutant_id"
    ).join(get_canonical_city_names(locations), "location_id")
    return (
        roll_up_totals(enriched, ["city_name", "pollutant_name"])
        .select(
            "city_name",
            "pollutant_name",
            _mean_level().alias("average_level"),
            "total_readings",
        )
        .where(F.col("average_level") > 0)
    )


def build_health_report(readings: DataFrame, pollutants: DataFrame) -> DataFrame:
    """Return the all-time mean per location and pollutant, rounded to two decimal places."""
    series_totals = aggregate_totals(readings.dropna(subset="location_id"), SERIES_KEY)
    key = ["location_id", "pollutant_name"]
    totals = roll_up_totals(
        series_totals.join(get_canonical_pollutant_names(pollutants), "pollutant_id"),
        key,
    )
    return totals.select(*key, _mean_level().cast(LEVEL_TYPE).alias("city_average"))


def compute_pollutant_stats(
    readings: DataFrame, pollutants: DataFrame, name: str
) -> DataFrame:
    """Return one pollutant's overall mean, max, min and count, or no row if it has no readings."""
    matching = pollutants.where(air.is_pollutant(name))
    extrema = F.max("reading_value").alias("highest"), F.min("reading_value").alias(
        "lowest"
    )
    totals = aggregate_totals(
        readings.join(matching, "pollutant_id", "left_semi"), ["pollutant_id"], *extrema
    )
    mean = exact_mean(level_sum("level_sum"), F.sum("total_readings"))
    return (
        matching.join(totals, "pollutant_id", "left")
        .agg(
            F.min("pollutant_name").alias("pollutant_name"),
            mean.cast(LEVEL_TYPE).alias("avg_level"),
            F.max("highest").alias("max_level"),
            F.min("lowest").alias("min_level"),
            F.sum("total_readings").alias("total_readings"),
        )
        .where(F.col("total_readings") > 0)
    )


def rank_cities_above_level(
    readings: DataFrame, locations: DataFrame, threshold: Decimal
) -> DataFrame:
    """Rank cities whose mean, rounded to two decimals, exceeds ``threshold``, highest first."""
    location_totals = aggregate_totals(readings, ["location_id"]).join(
        get_canonical_city_names(locations), "location_id"
    )
    polluted_cities = (
        roll_up_totals(location_totals, ["city_name"])
        .select(
            "city_name",
            _mean_level().cast(LEVEL_TYPE).alias("avg_level"),
            "total_readings",
        )
        .where(F.col("avg_level") > F.lit(threshold))
    )
    return with_global_row_number(
        polluted_cities, [F.desc("avg_level"), "city_name"], "worst_rank"
    )


def threshold_risk(readings: DataFrame, pollutants: DataFrame) -> DataFrame:
    """Compare each pollutant's safe threshold with its maximum reading, if any."""
    peaks = readings.groupBy("pollutant_id").agg(
        F.max("reading_value").alias("reading_value")
    )
    return pollutants.join(peaks, "pollutant_id", "left").select(
        "pollutant_id",
        "pollutant_name",
        F.col("safe_threshold").alias("safe_limit"),
        F.col("reading_value").alias("max_recorded"),
        F.when(air.is_breach(), "EXCEEDED").otherwise("WITHIN LIMIT").alias("status"),
    )


def state_rollup(
    readings: DataFrame, locations: DataFrame, pollutants: DataFrame
) -> DataFrame:
    """Aggregate levels and breaches per pollutant at 'location', 'state' and 'network' grain."""
    series_totals = aggregate_totals(
        with_safe_threshold(readings, pollutants),
        SERIES_KEY,
        F.count_if(air.is_breach()).alias("breaches"),
        F.max("reading_value").alias("max_level"),
    )
    hierarchy = ["pollutant_id", "state_name", "location_id"]
    grain = (
        F.when(F.grouping("state_name") == 1, "network")
        .when(F.grouping("location_id") == 1, "state")
        .otherwise("location")
    )
    metrics = {
        "total_readings": F.sum("total_readings"),
        "location_count": F.count("*"),
        "breaches": F.sum("breaches"),
        "average_level": exact_mean(level_sum("level_sum"), F.sum("total_readings")),
        "max_level": F.max("max_level"),
    }
    return (
        series_totals.join(locations.select("location_id", "state_name"), "location_id")
        .groupingSets([hierarchy, hierarchy[:2], hierarchy[:1]], *hierarchy)
        .agg(
            grain.alias("grain"),
            *[metric.alias(name) for name, metric in metrics.items()]
        )
        .select("grain", *hierarchy, *metrics)
    )


def daily_band_counts(readings: DataFrame, pollutants: DataFrame) -> DataFrame:
    """Count readings and distinct locations per day, dashboard key and health band."""
    keys = pollutants.select(
        "pollutant_id", air.dashboard_key("pollutant_name").alias("key")
    )
    return (
        readings.dropna(subset="reading_time")
        .join(
            keys.withColumn("cuts", air.lookup_band_thresholds(F.col("key"))),
            "pollutant_id",
        )
        .groupBy(
            F.col("reading_time").cast("date").alias("report_date"),
            F.col("key").alias("pollutant_key"),
            air.health_band(F.col("reading_value"), F.col("cuts")).alias("band"),
        )
        .agg(
            F.count("*").alias("total_readings"),
            F.count_distinct("location_id").alias("location_count"),
        )
    )


def hourly_levels(
    readings: DataFrame, pollutants: DataFrame, late_after: timedelta
) -> DataFrame:
    """Aggregate reading counts, levels, breaches and late arrivals per pollutant and hour.

    Supports both batch and streaming DataFrames.
    """
    delay = F.col("received_at") - F.col("reading_time")
    return (
        with_safe_threshold(readings.dropna(subset="reading_time"), pollutants)
        .groupBy("pollutant_id", hour_start(F.col("reading_time")).alias("hour_start"))
        .agg(
            F.count("*").alias("total_readings"),
            F.count_if(air.is_breach()).alias("breaches"),
            F.count_if(delay > F.lit(late_after)).alias("late_readings"),
            mean_level("reading_value").alias("average_level"),
            F.max("reading_value").alias("max_level"),
        )
    )


def _mean_level() -> Column:
    return exact_mean(F.col("level_sum"), F.col("total_readings"))
