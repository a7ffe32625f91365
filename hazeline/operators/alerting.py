"""The alert rule: a new reading above its limit alerts every subscriber of its location."""

from collections.abc import Callable
from datetime import timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazeline.functions.air import is_breach
from hazeline.functions.text import stable_id
from hazeline.functions.times import epoch_seconds, seconds_between
from hazeline.operators.joins import (
    join_summary,
    split_by_bloom_filter,
    union_by_name,
    tiled_join,
)
from hazeline.operators.readings import (
    get_first_versions,
    split_duplicate_candidates,
    with_safe_threshold,
)
from hazeline.session import checkpoint
from hazeline.sources.schemas import NATURAL_KEY, SERIES_KEY

SYNC_INTERVAL = timedelta(minutes=15)


def breaches(readings: DataFrame, pollutants: DataFrame) -> DataFrame:
    """Return the readings strictly above their pollutant's limit, with the limit attached."""
    return with_safe_threshold(readings, pollutants).where(is_breach())


def find_breaching_inserts(upserted: DataFrame, pollutants: DataFrame) -> DataFrame:
    """Return an upsert's breaching inserts, using ``first_value`` as the reading value."""
    inserted = upserted.where(F.col("action") == "inserted")
    return breaches(
        inserted.withColumn("reading_value", F.col("first_value")), pollutants
    )


def find_first_version_breaches(
    readings: DataFrame,
    subscriptions: DataFrame,
    filter_breaches: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the first versions of readings that pass ``filter_breaches`` at subscribed locations.

    Breaches and corrections are both rare, so only keys that may have a breaching version and a
    second version are sorted. All versions of those keys are included; otherwise a correction of
    a safe value would be mistaken for a first version. The result is materialised. Bloom filter
    false positives may leave a few breaches without subscribers, which ``fan_out_alerts`` ignores.
    """
    candidate_breaches, _ = split_by_bloom_filter(
        filter_breaches(readings), subscriptions.select("location_id")
    )
    versions, _ = split_by_bloom_filter(
        readings, candidate_breaches.select(NATURAL_KEY)
    )
    duplicate_candidates, unique_readings = split_duplicate_candidates(
        checkpoint(versions)
    )
    return checkpoint(
        filter_breaches(
            union_by_name([get_first_versions(duplicate_candidates), unique_readings])
        )
    )


def get_default_recommendations(recommendations: DataFrame) -> DataFrame:
    """Return the lowest recommendation id per pollutant, which is the one used in its alerts.

    Severity is ignored, so the recommendation may be one written for clean air.
    """
    return recommendations.groupBy("pollutant_id").agg(F.min("rec_id").alias("rec_id"))


def with_subscriber_count(
    df: DataFrame, subscriptions: DataFrame, output_col: str
) -> DataFrame:
    """Add the number of users subscribed to each row's location."""
    subscriber_counts = subscriptions.groupBy("location_id").agg(
        F.count("*").alias(output_col)
    )
    return join_summary(df, subscriber_counts, "location_id", "left").fillna(
        {output_col: 0}
    )


def alert_id() -> Column:
    """Build a deterministic alert id from the reading id and user id."""
    return stable_id("alert", "reading_id", "user_id")


def fan_out_alerts(
    breach_readings: DataFrame, subscriptions: DataFrame, recommendations: DataFrame
) -> DataFrame:
    """Create one alert per breach and subscriber, timestamped with the reading's arrival time.

    There is no cooldown. The alert id is derived from the reading and user, so reprocessing
    yields the same row. ``breach_readings`` is read twice; materialise it first if it is expensive.
    """
    enriched = breach_readings.join(
        get_default_recommendations(recommendations), "pollutant_id", "left"
    )
    return tiled_join(
        enriched, subscriptions, "location_id", "reading_id", "user_id"
    ).withColumns(
        {
            "alert_id": alert_id(),
            "sensor_id": F.lit(None).cast("string"),
            "created_at": F.col("received_at"),
        }
    )


def with_limit_as_of(readings: DataFrame, limit_history: DataFrame) -> DataFrame:
    """Evaluate each reading against the limit in effect at arrival time, as the live rule did.

    Adds that limit, its ``valid_from`` and a ``verdict``: 'breach', 'safe' or 'no_limit'.
    """
    window = Window.partitionBy("pollutant_id").orderBy("valid_from")
    validity_periods = (
        limit_history.dropna(subset="valid_from")
        .groupBy("pollutant_id", "valid_from")
        .agg(F.max_by("safe_threshold", "change_id").alias("safe_threshold"))
        .withColumn("_valid_to", F.lead("valid_from").over(window))
        .withColumnRenamed("pollutant_id", "_pollutant_id")
    )
    received_at = F.col("received_at")
    valid_to = F.col("_valid_to")
    join_conditions = [
        F.col("pollutant_id") == F.col("_pollutant_id"),
        F.col("valid_from") <= received_at,
        valid_to.isNull() | (received_at < valid_to),
    ]
    verdict = F.when(F.col("safe_threshold").isNull(), "no_limit").when(
        is_breach(), "breach"
    )
    return (
        readings.join(validity_periods, join_conditions, "left")
        .withColumn("verdict", verdict.otherwise("safe"))
        .drop("_pollutant_id", "_valid_to")
    )


def filter_subscribed_at_alert_time(alerts: DataFrame) -> DataFrame:
    """Keep ``fan_out_alerts`` rows whose subscription time is null or no later than the alert."""
    subscribed_at = F.col("subscribed_at")
    return alerts.where(subscribed_at.isNull() | (subscribed_at <= F.col("created_at")))


def limit_change_impact(
    readings: DataFrame,
    pollutants: DataFrame,
    subscriptions: DataFrame,
    new_limit: Decimal,
) -> DataFrame:
    """Count each location's historical breaches under the current limits and under ``new_limit``.

    ``pollutants`` contains the pollutants whose limit would change.
    """
    counts = (
        get_first_versions(
            with_safe_threshold(readings.dropna(subset="location_id"), pollutants)
        )
        .groupBy("location_id")
        .agg(
            F.count("*").alias("total_readings"),
            F.count_if(is_breach()).alias("breaches_now"),
            F.count_if(F.col("reading_value") > F.lit(new_limit)).alias(
                "breaches_then"
            ),
        )
    )
    extra_alerts = (F.col("breaches_then") - F.col("breaches_now")) * F.col(
        "subscribers"
    )
    counts = with_subscriber_count(counts, subscriptions, "subscribers")
    return counts.withColumn("extra_alerts", extra_alerts)


def match_to_readings(
    alerts: DataFrame, breach_readings: DataFrame, tolerance: timedelta = SYNC_INTERVAL
) -> DataFrame:
    """Match each alert to the latest breach in its series received up to ``tolerance`` earlier.

    This as-of join avoids generating alert-breach pairs. Both inputs are unioned into a timeline
    and split into time buckets of width ``tolerance``, where a window finds the latest breach as
    of each alert time. Each breach is also copied to the next bucket, the only other one it can
    match. Alerts raised by the same breach share a timestamp and are deduplicated to one row.
    """
    event_key = [*SERIES_KEY, "created_at"]
    time_bucket = F.floor(
        epoch_seconds(F.col("created_at")) / tolerance.total_seconds()
    )
    alert_events = (
        alerts.select(event_key).dropna().distinct().withColumn("stretch", time_bucket)
    )
    breach_events = breach_readings.select(
        *SERIES_KEY,
        F.col("received_at").alias("created_at"),
        F.struct("received_at", "reading_id", "reading_value").alias("breach"),
    ).withColumn("stretch", F.explode(F.array(time_bucket, time_bucket + 1)))
    timeline = (
        union_by_name([alert_events, breach_events.dropna(subset="location_id")])
        .groupBy(*event_key, "stretch")
        .agg(
            F.max("breach").alias("breach"),
            F.bool_or(F.isnull("breach")).alias("is_asked"),
        )
    )
    window = Window.partitionBy(*SERIES_KEY, "stretch").orderBy("created_at")
    received_at = F.col("breach.received_at")
    matches = (
        timeline.withColumn("breach", F.max("breach").over(window))
        .where(
            F.col("is_asked") & (F.col("created_at") - received_at <= F.lit(tolerance))
        )
        .select(*event_key, "breach")
    )
    return alerts.join(matches, event_key, "left").select(
        "alert_id",
        F.col("sensor_id").isNotNull().alias("is_manual"),
        "breach.reading_id",
        "breach.reading_value",
        seconds_between(received_at, F.col("created_at")).alias("delay_seconds"),
    )
