"""Reports on the reading history."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from hazeline.functions.air import PM25
from hazeline.operators import levels, series, sketches
from hazeline.operators.readings import filter_by_pollutant
from hazeline.plans.context import EXPORTED_AT
from hazeline.sources.schemas import SERIES_KEY
from hazeline.sources.store import open_store, open_tables


def city_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-time mean and count per city and pollutant name, for positive means only."""
    tables = open_tables(spark, data_dir)
    totals = levels.aggregate_totals(tables["readings"], SERIES_KEY)
    return levels.city_averages(totals, tables["locations"], tables["pollutants"])


def threshold_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pollutant's threshold with its maximum recorded value."""
    tables = open_tables(spark, data_dir)
    return levels.threshold_risk(tables["readings"], tables["pollutants"])


def pm25_stats(spark: SparkSession, data_dir: str, pollutant: str = PM25) -> DataFrame:
    """Return the network-wide mean, min, max and count for a pollutant (PM2.5 by default)."""
    tables = open_tables(spark, data_dir)
    return levels.compute_pollutant_stats(
        tables["readings"], tables["pollutants"], pollutant
    )


def cities_above_average(
    spark: SparkSession, data_dir: str, level: Decimal = Decimal(30)
) -> DataFrame:
    """Rank the cities whose mean PM2.5 exceeds ``level``, highest first."""
    tables = open_tables(spark, data_dir)
    pm25_df = filter_by_pollutant(tables["readings"], tables["pollutants"], PM25)
    ranked_df = levels.rank_cities_above_level(pm25_df, tables["locations"], level)
    return ranked_df.withColumnRenamed("avg_level", "avg_pm25")


def state_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up levels and breaches per pollutant by location, state and whole network."""
    tables = open_tables(spark, data_dir)
    return levels.state_rollup(
        tables["readings"], tables["locations"], tables["pollutants"]
    )


def daily_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings and locations in each health band, per pollutant and day."""
    tables = open_tables(spark, data_dir)
    return levels.daily_band_counts(tables["readings"], tables["pollutants"])


def daily_health_report(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write the daily mean, min, max, breaches and day-over-day change for each series."""
    store = open_store(spark, data_dir, store_dir)
    report = series.build_daily_report(
        store["readings"], store["locations"], store["pollutants"]
    )
    return store.save("daily_health_report", report)


def rolling_day_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reading's trailing 24-hour mean to separate sustained pollution from spikes."""
    tables = open_tables(spark, data_dir)
    return series.compute_rolling_means(tables["readings"], tables["pollutants"])


def breach_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive breaches into episodes and count the alerts each episode triggers."""
    tables = open_tables(spark, data_dir)
    return series.breach_episodes(
        tables["readings"], tables["pollutants"], tables["subscriptions"]
    )


def coverage_gaps(
    spark: SparkSession, data_dir: str, now: datetime = EXPORTED_AT
) -> DataFrame:
    """Find reporting gaps longer than a day for each location, including ongoing gaps."""
    tables = open_tables(spark, data_dir)
    return series.coverage_gaps(tables["readings"], tables["locations"], now)


def aqi_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored AQI readings that are inconsistent with PM2.5 at the same location and time."""
    tables = open_tables(spark, data_dir)
    return series.find_aqi_mismatches(tables["readings"], tables["pollutants"])


def approx_level_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median and upper percentiles per pollutant and month."""
    tables = open_tables(spark, data_dir)
    return sketches.compute_monthly_percentiles(
        tables["readings"], tables["pollutants"]
    )


def approx_alert_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users alerted per pollutant, by day and trailing week."""
    return sketches.estimate_alerted_users(open_tables(spark, data_dir)["alerts"])
