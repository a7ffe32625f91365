"""Streaming jobs that maintain the latest status, city averages and hourly levels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hazeline.operators import levels
from hazeline.operators.alerting import SYNC_INTERVAL
from hazeline.operators.joins import union_by_name
from hazeline.operators.readings import (
    has_complete_key,
    get_latest_versions,
    split_duplicate_candidates,
)
from hazeline.session import checkpoint
from hazeline.sources.landing import LandingZone
from hazeline.sources.merging import plan_append, plan_unpartitioned_merge
from hazeline.sources.parts import collect_distinct_days
from hazeline.sources.schemas import SERIES_KEY
from hazeline.sources.store import TableWrite, Store, open_store
from hazeline.streaming.runner import BACKFILL_BATCHES, StreamJob


def newest_per_series(_: Store, readings: DataFrame) -> DataFrame:
    """Return each series' latest reading. State is one row per series, so it needs no eviction."""
    recency = F.struct("reading_time", "received_at", "reading_id", "reading_value")
    latest_df = (
        readings.where(has_complete_key())
        .groupBy(SERIES_KEY)
        .agg(F.max(recency).alias("newest"))
    )
    return latest_df.select(*SERIES_KEY, "newest.*")


def refresh_status(store: Store, newest: DataFrame) -> list[TableWrite]:
    """Plan an upsert of the series updated by a batch, with current city and pollutant names."""
    # Use left joins: Spark may skip one side of an inner join if the other is empty, which would
    # keep the aggregation state from advancing.
    enriched_df = (
        newest.join(store["locations"], "location_id", "left")
        .join(store["pollutants"], "pollutant_id", "left")
        .dropna(subset=["reading_time", "city_name", "pollutant_name"])
        .withColumnRenamed("reading_time", "last_updated")
    )
    return [plan_unpartitioned_merge(store, "latest_status", enriched_df)]


def levels_per_hour(store: Store, readings: DataFrame) -> DataFrame:
    """Aggregate readings by hour. State is one row per pollutant and hour, so it needs no eviction.

    Breaches are counted against the limits in effect when the job was last started.
    """
    return levels.hourly_levels(readings, store["pollutants"], late_after=SYNC_INTERVAL)


def refresh_hours(store: Store, hours: DataFrame) -> list[TableWrite]:
    """Plan an upsert of the hourly aggregates updated by a batch."""
    return [plan_unpartitioned_merge(store, "hourly_levels", hours)]


def refresh_averages(store: Store, readings: DataFrame) -> list[TableWrite]:
    """Add a batch to each series' running totals and derive the city averages from them.

    History is never re-aggregated: a correction adds only its delta from the value it replaces,
    which is looked up in the versions stored for the same day. Only the few readings that may have
    multiple versions are ranked and joined.
    """
    stored_df = store.read(
        "reading_versions", collect_distinct_days(readings, "reading_time")
    )
    candidates_df, unique_df = split_duplicate_candidates(
        union_by_name([readings.withColumn("is_new", F.lit(True)), stored_df])
    )
    candidates_df = checkpoint(candidates_df)
    unrevised_df = unique_df.where("is_new")
    previous_df = candidates_df.where("is_new is null")
    revised_df = get_latest_versions(candidates_df.where("is_new"))
    incoming_df = union_by_name([revised_df, unrevised_df])
    partial_totals_df = union_by_name(
        [
            store["series_totals"],
            levels.compute_revision_deltas(previous_df, revised_df, unrevised_df),
        ]
    )
    totals_df = checkpoint(levels.roll_up_totals(partial_totals_df, SERIES_KEY))
    averages_df = levels.city_averages(
        totals_df, store["locations"], store["pollutants"]
    )
    return [
        plan_append(store, "reading_versions", incoming_df.where(has_complete_key())),
        TableWrite("series_totals", totals_df),
        TableWrite("city_averages", averages_df),
    ]


LIVE_STATUS_JOB = StreamJob(
    "live_status", "readings", "60 seconds", refresh_status, newest_per_series
)
HOURLY_LEVELS_JOB = StreamJob(
    "hourly_levels", "readings", "60 seconds", refresh_hours, levels_per_hour
)
CITY_AVERAGES_JOB = StreamJob(
    "city_averages", "readings", "15 minutes", refresh_averages
)


def follow_live_status(
    spark: SparkSession,
    data_dir: str,
    landing_dir: str,
    store_dir: str,
    once: bool = False,
) -> StreamingQuery:
    """Update ``latest_status`` as readings arrive, every 60 seconds or once."""
    return LIVE_STATUS_JOB.start(
        open_store(spark, data_dir, store_dir), LandingZone(landing_dir), once
    )


def follow_hourly_levels(
    spark: SparkSession,
    data_dir: str,
    landing_dir: str,
    store_dir: str,
    once: bool = False,
) -> StreamingQuery:
    """Update ``hourly_levels`` as readings arrive, every 60 seconds or once."""
    return HOURLY_LEVELS_JOB.start(
        open_store(spark, data_dir, store_dir), LandingZone(landing_dir), once
    )


def follow_city_averages(
    spark: SparkSession,
    data_dir: str,
    landing_dir: str,
    store_dir: str,
    once: bool = False,
) -> StreamingQuery:
    """Update ``city_averages`` as readings arrive, every 15 minutes or once."""
    return CITY_AVERAGES_JOB.start(
        open_store(spark, data_dir, store_dir), LandingZone(landing_dir), once
    )


def stream_live_status(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    batches: int = BACKFILL_BATCHES,
) -> DataFrame:
    """Backfill ``latest_status`` with the latest reading per location and pollutant."""
    return LIVE_STATUS_JOB.backfill(open_store(spark, data_dir, store_dir), batches)[
        "latest_status"
    ]


def stream_hourly_levels(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    batches: int = BACKFILL_BATCHES,
) -> DataFrame:
    """Backfill hourly levels and counts of readings, breaches and late rows per pollutant."""
    return HOURLY_LEVELS_JOB.backfill(open_store(spark, data_dir, store_dir), batches)[
        "hourly_levels"
    ]


def stream_city_averages(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    batches: int = BACKFILL_BATCHES,
) -> DataFrame:
    """Backfill city averages from all readings, with corrections replacing earlier values."""
    return CITY_AVERAGES_JOB.backfill(open_store(spark, data_dir, store_dir), batches)[
        "city_averages"
    ]
