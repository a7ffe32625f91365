"""Per-user alert feeds and alert visibility reporting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.operators.joins import flag_matches, union_by_name
from hazeline.operators.ranking import get_top_n_per_key
from hazeline.sources.schemas import get_column_names

FEED_LENGTH = 10


def newest_first() -> list:
    """Return the feed sort order: newest first, with the id as a deterministic tie-breaker."""
    return [F.desc_nulls_last("created_at"), F.asc("alert_id")]


def filter_visible_alerts(
    alerts: DataFrame, locations: DataFrame, recommendations: DataFrame
) -> DataFrame:
    """Return the alerts eligible for a feed, enriched with their city and recommendation.

    An alert needs a user, a known location and a known recommendation, so alerts for a pollutant
    without a recommendation are stored but never shown.
    """
    return (
        alerts.dropna(subset="user_id")
        .join(recommendations.select("rec_id", "rec_name", "description"), "rec_id")
        .join(locations.select("location_id", "city_name"), "location_id")
    )


def get_latest_per_user(alerts: DataFrame, feed_length: int = FEED_LENGTH) -> DataFrame:
    """Return each user's latest alerts, numbered by ``feed_rank``."""
    return get_top_n_per_key(
        alerts, ["user_id"], newest_first(), feed_length, "feed_rank"
    )


def build_feeds(
    alerts: DataFrame,
    locations: DataFrame,
    recommendations: DataFrame,
    feed_length: int = FEED_LENGTH,
) -> DataFrame:
    """Build each user's feed, joining potentially long recommendation text after the shuffle."""
    candidates = filter_visible_alerts(alerts, locations, recommendations).drop(
        "rec_name", "description"
    )
    alert_cols = [name for name in get_column_names("alerts") if name != "user_id"]
    return (
        get_latest_per_user(candidates, feed_length)
        .join(recommendations.select("rec_id", "rec_name", "description"), "rec_id")
        .select(
            "user_id", "feed_rank", *alert_cols, "city_name", "rec_name", "description"
        )
    )


def merge_feeds(
    stored: DataFrame, incoming: DataFrame, feed_length: int = FEED_LENGTH
) -> DataFrame:
    """Merge and deduplicate stored and incoming entries, keeping each user's latest entries."""
    entries = stored.union(incoming.select(stored.columns))
    return get_latest_per_user(entries.drop("feed_rank").distinct(), feed_length)


def build_feeds_with_source(
    entries: DataFrame, feed_length: int = FEED_LENGTH
) -> DataFrame:
    """Return each user's latest entries, with sources identified by ``source_id``, ``origin``."""
    sort_order = [F.desc_nulls_last("created_at"), "source_id", "origin"]
    projected = entries.select(
        [name for name in get_column_names("breach_feeds") if name != "feed_rank"]
    )
    return get_top_n_per_key(
        projected, ["user_id"], sort_order, feed_length, "feed_rank"
    )


def compute_badges(users: DataFrame, visible_alerts: DataFrame) -> DataFrame:
    """Flag whether each user has any alerts in the output of ``filter_visible_alerts``."""
    alerted_users = visible_alerts.select("user_id").distinct()
    return flag_matches(users.select("user_id"), alerted_users, "user_id", "has_alerts")


def summarize_alert_visibility(
    alerts: DataFrame, locations: DataFrame, recommendations: DataFrame
) -> DataFrame:
    """Count alerts and users per pollutant and status: 'shown', or the reason for being hidden.

    Ranking all of a user's alerts would put them in one task. Instead, every visible alert is
    first counted as 'too_old', and the few that appear in a feed are reclassified as 'shown'.
    """
    flagged = flag_matches(alerts, locations, "location_id", "has_location")
    flagged = flag_matches(flagged, recommendations, "rec_id", "has_advice")
    status = (
        F.when(F.col("user_id").isNull(), "no_user")
        .when(~F.col("has_location"), "no_location")
        .when(~F.col("has_advice"), "no_recommendation")
        .otherwise("too_old")
    )
    base_counts = flagged.select(
        "pollutant_id", "user_id", status.alias("fate"), F.lit(1).alias("n")
    )
    count_deltas = F.create_map(F.lit("too_old"), F.lit(-1), F.lit("shown"), F.lit(1))
    adjustments = get_latest_per_user(flagged.where(status == "too_old")).select(
        "pollutant_id", "user_id", F.explode(count_deltas).alias("fate", "n")
    )
    return (
        union_by_name([base_counts, adjustments])
        .groupBy("pollutant_id", "fate", "user_id")
        .agg(F.sum("n").alias("n"))
        .where("n > 0")
        .groupBy("pollutant_id", "fate")
        .agg(F.sum("n").alias("alert_count"), F.count("user_id").alias("user_count"))
    )
