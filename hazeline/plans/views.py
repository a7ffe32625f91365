"""SQL views over the core tables and standard reports."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hazeline.functions.air import PM25
from hazeline.functions.text import CASE_ACCENT_INSENSITIVE_COLLATION
from hazeline.operators import levels, status, zones
from hazeline.plans.context import EXPORTED_AT, only
from hazeline.sources.schemas import CORE_TABLES, SERIES_KEY, TableProvider
from hazeline.sources.store import open_tables

HEALTH_REPORT_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION city_health_report(wanted_id STRING)
RETURNS TABLE (location_id STRING, pollutant_name STRING, city_average DECIMAL(10, 2))
RETURN SELECT * FROM health_reports WHERE health_reports.location_id = wanted_id
"""

DANGER_CITY_REPORT = f"""
WITH danger AS (
    SELECT city_name, bool_or(monitoring_priority = 'RECENTLY_CHECKED') AS recently_checked
    FROM emergency_zones
    GROUP BY city_name
    HAVING bool_or(monitoring_priority = 'DANGER_LEVEL_HIGH')
),
live AS (
    SELECT city_name COLLATE {CASE_ACCENT_INSENSITIVE_COLLATION} AS city, max(reading_value) AS live_pm25
    FROM live_status
    WHERE pollutant_name COLLATE {CASE_ACCENT_INSENSITIVE_COLLATION} = :pollutant
    GROUP BY city
),
average AS (
    SELECT city_name, average_level AS average_pm25, total_readings
    FROM city_averages
    WHERE pollutant_name COLLATE {CASE_ACCENT_INSENSITIVE_COLLATION} = :pollutant
)
SELECT city_name, recently_checked, live_pm25, average_pm25, total_readings
FROM danger
LEFT JOIN average USING (city_name)
LEFT JOIN live ON live.city = city_name COLLATE {CASE_ACCENT_INSENSITIVE_COLLATION}
"""


def register_views(tables: TableProvider, now: datetime) -> None:
    """Register the core tables, ``live_status``, ``city_averages`` and ``emergency_zones``.

    These are session-scoped temporary views, so nothing is computed until one is queried.
    """
    views = {name: tables[name] for name in CORE_TABLES}
    readings = views["readings"]
    locations = views["locations"]
    pollutants = views["pollutants"]
    totals = levels.aggregate_totals(readings, SERIES_KEY)
    views["live_status"] = status.live_status(
        readings, locations, pollutants, as_view=True
    )
    views["city_averages"] = levels.city_averages(totals, locations, pollutants)
    views["emergency_zones"] = zones.emergency_zones(readings, locations, now)
    for name, df in views.items():
        df.createOrReplaceTempView(name)


def sql_view_report(
    spark: SparkSession, data_dir: str, now: datetime = EXPORTED_AT
) -> DataFrame:
    """Register the views and query the current and average PM2.5 of each danger-level city."""
    register_views(open_tables(spark, data_dir), now)
    return spark.sql(DANGER_CITY_REPORT, args={"pollutant": PM25})


def city_health_report(
    spark: SparkSession, data_dir: str, location_id: str | None = None
) -> DataFrame:
    """Return the all-time mean of each pollutant for one or all locations.

    Also registers a SQL table function: ``SELECT * FROM city_health_report('loc-1')``.
    """
    tables = open_tables(spark, data_dir)
    reports = levels.build_health_report(tables["readings"], tables["pollutants"])
    reports.createOrReplaceTempView("health_reports")
    spark.sql(HEALTH_REPORT_FUNCTION)
    return only(reports, location_id=location_id)


def run_sql(
    spark: SparkSession, data_dir: str, statement: str, now: datetime = EXPORTED_AT
) -> DataFrame:
    """Run a SQL query against the core tables, the three views and ``city_health_report``."""
    register_views(open_tables(spark, data_dir), now)
    city_health_report(spark, data_dir)
    return spark.sql(statement)
