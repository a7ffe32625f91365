"""Machine learning jobs on the readings. Training jobs write their result and a quality report."""

import logging
from collections.abc import Callable
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from hazeline.models import faults, gap_fill, next_day, profiles
from hazeline.plans.context import EXPORTED_AT
from hazeline.session import checkpoint
from hazeline.sources.store import TableWrite, Store, open_store, open_tables

log = logging.getLogger(__name__)

# The period before ``now`` that is excluded from training and used for evaluation.
HOLDOUT_PERIOD = timedelta(days=7)


def pm25_gap_fill(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    now: datetime = EXPORTED_AT,
) -> DataFrame:
    """Estimate PM2.5 from the other pollutants for each location and time with a PM10 reading."""
    store = open_store(spark, data_dir, store_dir)
    estimates_df = gap_fill.estimate_pm25(
        store["readings"], store["pollutants"], now - HOLDOUT_PERIOD
    )
    return _publish_with_report(store, "pm25_estimates", estimates_df, gap_fill.quality)


def pm25_next_day_forecast(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    now: datetime = EXPORTED_AT,
) -> DataFrame:
    """Forecast each location's mean PM2.5, one day ahead, for today and the week before."""
    store = open_store(spark, data_dir, store_dir)
    features_df = next_day.build_daily_features(store["readings"], store["pollutants"])
    forecasts_df = next_day.forecast_means(features_df, *_get_holdout_range(now))
    return _publish_with_report(
        store, "pm25_forecasts", forecasts_df, next_day.forecast_quality
    )


def breach_early_warning(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    now: datetime = EXPORTED_AT,
) -> DataFrame:
    """Predict the probability that a location within its PM2.5 limit breaches it the next day."""
    store = open_store(spark, data_dir, store_dir)
    features_df = next_day.build_daily_features(store["readings"], store["pollutants"])
    risks_df = next_day.breach_risks(features_df, *_get_holdout_range(now))
    return _publish_with_report(
        store, "breach_risks", risks_df, next_day.ranking_quality
    )


def location_profiles(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    kinds: int = profiles.PROFILES,
) -> DataFrame:
    """Cluster locations into ``kinds`` profiles by their pollutant mix."""
    store = open_store(spark, data_dir, store_dir)
    dimension_dfs = store["pollutants"], store["locations"]
    profiles_df = profiles.assign_profiles(store["readings"], *dimension_dfs, kinds)
    return _publish_with_report(
        store, "location_profiles", profiles_df, profiles.describe_profiles
    )


def sensor_fault_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings that are negative, stuck, or high outliers for their series."""
    tables = open_tables(spark, data_dir)
    return faults.find_faults(
        tables["readings"], tables["pollutants"], tables["locations"]
    )


def _get_holdout_range(now: datetime) -> tuple[date, date]:
    return (now - HOLDOUT_PERIOD).date(), now.date()


def _publish_with_report(
    store: Store,
    table: str,
    result_df: DataFrame,
    build_report: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Write the result to ``table`` and a short summary to ``<table>_report``; log the summary."""
    result_df = checkpoint(result_df)
    outputs = {table: result_df, f"{table}_report": build_report(result_df)}
    store.publish(*[TableWrite(name, df) for name, df in outputs.items()])
    if log.isEnabledFor(logging.INFO):
        for row in store[f"{table}_report"].collect():
            log.info("%s: %s", table, row.asDict())
    return result_df
