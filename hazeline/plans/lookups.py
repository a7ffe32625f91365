"""Look up and list stored rows. Filters are pushed down to the Parquet scan."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.functions.air import DANGER_LEVEL
from hazeline.functions.times import DAY
from hazeline.operators import changes, names, readings
from hazeline.operators.joins import union_by_name
from hazeline.plans.context import EXPORTED_AT
from hazeline.sources.schemas import CORE_TABLES
from hazeline.sources.store import open_tables

# The id prefix of manually entered readings.
MANUAL_ENTRY_PREFIX = "r-field"


def scan_table(
    spark: SparkSession, data_dir: str, table: str = "readings"
) -> DataFrame:
    """Return all current rows of an exported table or any table written by a job."""
    return open_tables(spark, data_dir)[table]


def list_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all monitored locations with their display labels."""
    return names.with_display_label(open_tables(spark, data_dir)["locations"])


def enrich_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each reading with its location name, pollutant name, unit and limit."""
    tables = open_tables(spark, data_dir)
    return readings.join_dimensions(
        tables["readings"], tables["locations"], tables["pollutants"]
    )


def recent_readings(
    spark: SparkSession, data_dir: str, now: datetime = EXPORTED_AT
) -> DataFrame:
    """Return readings from the last day, plus any future-dated readings."""
    recent_df = open_tables(spark, data_dir).read_since("readings", now - DAY)
    return recent_df.select(readings.MEASUREMENT_COLUMNS)


def readings_above_level(
    spark: SparkSession,
    data_dir: str,
    level: Decimal = DANGER_LEVEL,
    pollutant_id: str | None = None,
) -> DataFrame:
    """Return readings strictly above ``level``, optionally filtered by ``pollutant_id``."""
    return readings.filter_above_level(
        _read_measurements(spark, data_dir), level, pollutant_id
    )


def readings_by_prefix(
    spark: SparkSession, data_dir: str, prefix: str = MANUAL_ENTRY_PREFIX
) -> DataFrame:
    """Return readings whose id starts with the literal ``prefix``; defaults to manual entries."""
    matched_df = _read_measurements(spark, data_dir).where(
        F.col("reading_id").startswith(prefix)
    )
    return matched_df.select("reading_id", "reading_value")


def lookup_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a match flag and the stored row for each reading id in submitted inserts or deletes."""
    tables = open_tables(spark, data_dir)
    changes_df = changes.get_submitted_changes(
        tables["change_feed"], "insert_reading", "delete_reading"
    )
    stored_df = tables["readings"].select(readings.MEASUREMENT_COLUMNS)
    return changes.lookup_by_key(changes_df.select("row_id"), stored_df, "reading_id")


def first_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reading and the alert with the lowest id, as a deterministic spot check."""
    tables = open_tables(spark, data_dir)

    def get_first_row(name: str) -> DataFrame:
        (key_col,), time_col = CORE_TABLES[name].key, CORE_TABLES[name].time_column
        first_row_df = tables[name].orderBy(key_col).limit(1)
        return first_row_df.select(
            F.lit(name).alias("table_name"),
            F.col(key_col).alias("row_id"),
            F.col(time_col).alias("row_time"),
            "location_id",
            "pollutant_id",
        )

    return union_by_name(map(get_first_row, ("readings", "alerts")))


def _read_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_tables(spark, data_dir)["readings"].select(readings.MEASUREMENT_COLUMNS)
