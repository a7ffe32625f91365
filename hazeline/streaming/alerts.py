"""Streaming jobs that raise alerts from incoming readings and update user feeds."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hazeline.operators import alerting, feeds
from hazeline.operators.joins import filter_by_keys, sparse_join, union_by_name
from hazeline.operators.readings import has_complete_key
from hazeline.plans.context import read_matching_history
from hazeline.session import checkpoint
from hazeline.sources.landing import LandingZone
from hazeline.sources.merging import (
    plan_append,
    plan_prepartitioned_append,
    plan_merge,
    filter_new_rows,
)
from hazeline.sources.schemas import NATURAL_KEY, get_column_names
from hazeline.sources.store import TableWrite, Store, open_store
from hazeline.streaming.runner import BACKFILL_BATCHES, StreamJob

_ALERT_COLUMNS = [*get_column_names("alerts"), "reading_id"]


def raise_alerts(store: Store, readings: DataFrame) -> list[TableWrite]:
    """Plan alerts for breaches with a new natural key, using current limits and subscribers.

    Readings can arrive arbitrarily late, so a watermark cannot bound the deduplication state. Seen
    keys are stored in a table partitioned by day instead of Spark's state store, and only breaches
    are looked up in it.
    """
    return _plan_new_alerts(store, readings)[1]


def refresh_feeds(store: Store, alerts: DataFrame) -> list[TableWrite]:
    """Plan feed updates for users with new alerts. Feeds never shrink, so upserts suffice."""
    incoming_df = checkpoint(
        feeds.build_feeds(alerts, store["locations"], store["recommendations"])
    )
    merged_df = feeds.merge_feeds(
        _read_user_feeds(store, "alert_feeds", incoming_df), incoming_df
    )
    return [plan_merge(store, "alert_feeds", checkpoint(merged_df))]


def raise_and_show(store: Store, readings: DataFrame) -> list[TableWrite]:
    """Plan a batch's alerts and the feed and badge updates for the affected users."""
    alerts_df, outputs = _plan_new_alerts(store, readings)
    incoming_df = checkpoint(_build_feeds_with_source(store, alerts_df))
    buckets = store.parts_of("breach_feeds", incoming_df)
    entries_df = union_by_name([store.read_parts("breach_feeds", buckets), incoming_df])
    return [
        *outputs,
        TableWrite("breach_feeds", feeds.build_feeds_with_source(entries_df), buckets),
        plan_merge(store, "lit_badges", incoming_df.where("feed_rank = 1")),
    ]


ALERTS_JOB = StreamJob(
    "alerts", "readings", "30 seconds", raise_alerts, order="received_at"
)
ALERT_FEEDS_JOB = StreamJob("alert_feeds", "alerts", "30 seconds", refresh_feeds)
BREACH_FEEDS_JOB = StreamJob(
    "breach_feeds", "readings", "30 seconds", raise_and_show, order="received_at"
)


def follow_alerts(
    spark: SparkSession,
    data_dir: str,
    landing_dir: str,
    store_dir: str,
    once: bool = False,
) -> StreamingQuery:
    """Append to ``alerts`` and ``raised_alerts`` as readings arrive, every 30 seconds or once."""
    return ALERTS_JOB.start(
        open_store(spark, data_dir, store_dir), LandingZone(landing_dir), once
    )


def follow_alert_feed(
    spark: SparkSession,
    data_dir: str,
    landing_dir: str,
    store_dir: str,
    once: bool = False,
) -> StreamingQuery:
    """Update ``alert_feeds`` as alerts arrive, every 30 seconds or once."""
    return ALERT_FEEDS_JOB.start(
        open_store(spark, data_dir, store_dir), LandingZone(landing_dir), once
    )


def follow_breach_feed(
    spark: SparkSession,
    data_dir: str,
    landing_dir: str,
    store_dir: str,
    once: bool = False,
) -> StreamingQuery:
    """Raise alerts as readings arrive, and update ``breach_feeds`` and ``lit_badges``."""
    store = _initialize_feeds(open_store(spark, data_dir, store_dir))
    return BREACH_FEEDS_JOB.start(store, LandingZone(landing_dir), once)


def stream_alerts(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    batches: int = BACKFILL_BATCHES,
) -> DataFrame:
    """Backfill alerts from all readings. The alert rule fires at most once per natural key."""
    return ALERTS_JOB.backfill(open_store(spark, data_dir, store_dir), batches)[
        "raised_alerts"
    ]


def stream_alert_feed(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    batches: int = BACKFILL_BATCHES,
) -> DataFrame:
    """Backfill ``alert_feeds`` with each user's ten most recent alerts."""
    return ALERT_FEEDS_JOB.backfill(open_store(spark, data_dir, store_dir), batches)[
        "alert_feeds"
    ]


def stream_breach_feed(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    batches: int = BACKFILL_BATCHES,
) -> DataFrame:
    """Backfill alerts from all readings and merge them with stored alerts in each user's feed."""
    store = _initialize_feeds(open_store(spark, data_dir, store_dir))
    return BREACH_FEEDS_JOB.backfill(store, batches)["breach_feeds"]


def _plan_new_alerts(
    store: Store, readings: DataFrame
) -> tuple[DataFrame, list[TableWrite]]:
    """Return new alerts and their table writes, excluding alerts another job already raised."""
    find_breaches = partial(alerting.breaches, pollutants=store["pollutants"])
    candidates_df = alerting.find_first_version_breaches(
        readings, store["subscriptions"], find_breaches
    )
    (seen_keys_df,) = read_matching_history(store, candidates_df, "seen_reading_keys")
    breaches_df = sparse_join(
        candidates_df, checkpoint(seen_keys_df.distinct()), NATURAL_KEY, "left_anti"
    )
    (subscribers_df,) = filter_by_keys(
        breaches_df.select("location_id"), store["subscriptions"]
    )
    partitioned_df = store.lay_out(
        "alerts",
        alerting.fan_out_alerts(breaches_df, subscribers_df, store["recommendations"]),
    )
    # Both tables share one shuffle and checkpoint. Omit alert IDs, which would dominate their size.
    raised_df = checkpoint(partitioned_df.select(_ALERT_COLUMNS).drop("alert_id"))
    alerts_df = filter_new_rows(
        store, "alerts", raised_df.withColumn("alert_id", alerting.alert_id())
    )
    return alerts_df, [
        plan_prepartitioned_append(store, "alerts", alerts_df),
        plan_prepartitioned_append(store, "raised_alerts", alerts_df),
        plan_append(store, "seen_reading_keys", readings.where(has_complete_key())),
    ]


def _read_user_feeds(store: Store, table: str, users_df: DataFrame) -> DataFrame:
    """Read the stored feeds for the given users, scanning only their buckets."""
    feeds_df = store.read_parts(table, store.parts_of(table, users_df))
    return filter_by_keys(users_df.select("user_id"), feeds_df)[0]


def _build_feeds_with_source(store: Store, alerts: DataFrame) -> DataFrame:
    """Build feeds tagged by source. Alerts with a ``reading_id`` were raised by a stream."""
    origin = F.when(F.isnull("reading_id"), "stored").otherwise("raised")
    tagged_df = alerts.withColumns(
        {"origin": origin, "source_id": F.nvl("reading_id", "alert_id")}
    )
    return feeds.build_feeds_with_source(
        feeds.filter_visible_alerts(
            tagged_df, store["locations"], store["recommendations"]
        )
    )


def _initialize_feeds(store: Store) -> Store:
    """Rebuild feeds from the alerts table, which other jobs may have changed since the last run."""
    reading_ids_df = store["raised_alerts"].select("alert_id", "reading_id")
    feeds_df = checkpoint(
        _build_feeds_with_source(
            store, store["alerts"].join(reading_ids_df, "alert_id", "left")
        )
    )
    store.publish(
        TableWrite("breach_feeds", feeds_df),
        TableWrite("lit_badges", feeds_df.where("feed_rank = 1")),
    )
    return store
