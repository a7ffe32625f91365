"""Jobs that generate alerts from historical readings, and query and audit stored alerts."""

from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.functions.air import PM25, is_pollutant
from hazeline.operators import alerting, feeds
from hazeline.operators.ranking import with_global_row_number
from hazeline.operators.readings import MEASUREMENT_COLUMNS
from hazeline.plans.context import only
from hazeline.sources.schemas import SERIES_KEY, get_column_names
from hazeline.sources.store import open_store, open_tables


def threshold_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored readings that exceed their pollutant's current limit, along with that limit."""
    tables = open_tables(spark, data_dir)
    breaches_df = alerting.breaches(tables["readings"], tables["pollutants"])
    return breaches_df.select(*MEASUREMENT_COLUMNS, "safe_threshold")


def alert_fanout(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Replay the alert rule over all readings using the current limits and subscribers.

    Overwrites ``replayed_alerts``, so reruns create no duplicates.
    """
    store = open_store(spark, data_dir, store_dir)
    find_breaches = partial(alerting.breaches, pollutants=store["pollutants"])
    breaches_df = alerting.find_first_version_breaches(
        store["readings"], store["subscriptions"], find_breaches
    )
    alerts_df = alerting.fan_out_alerts(
        breaches_df, store["subscriptions"], store["recommendations"]
    ).select(
        "alert_id",
        "reading_id",
        "user_id",
        *SERIES_KEY,
        "rec_id",
        "sensor_id",
        "created_at",
    )
    return store.save("replayed_alerts", alerts_df)


def alert_backfill_as_of(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Backfill alerts using the limit and subscribers as of each reading's arrival time.

    Overwrites ``backfilled_alerts``, so reruns create no duplicates.
    """
    store = open_store(spark, data_dir, store_dir)

    def find_breaches(readings_df: DataFrame) -> DataFrame:
        evaluated_df = alerting.with_limit_as_of(readings_df, store["limit_history"])
        return evaluated_df.where(F.col("verdict") == "breach").drop(
            "verdict", "valid_from"
        )

    breaches_df = alerting.find_first_version_breaches(
        store["readings"], store["subscriptions"], find_breaches
    )
    candidate_alerts_df = alerting.fan_out_alerts(
        breaches_df, store["subscriptions"], store["recommendations"]
    )
    alerts_df = alerting.filter_subscribed_at_alert_time(candidate_alerts_df).select(
        "reading_id", "user_id", *SERIES_KEY, "safe_threshold", "rec_id", "created_at"
    )
    return store.save("backfilled_alerts", alerts_df)


def breaches_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each reading against the limit as of its arrival; changes are not retroactive."""
    tables = open_tables(spark, data_dir)
    evaluated_df = alerting.with_limit_as_of(
        tables["readings"], tables["limit_history"]
    )
    reading_cols = ["reading_id", "pollutant_id", "reading_value", "received_at"]
    return evaluated_df.select(*reading_cols, "safe_threshold", "valid_from", "verdict")


def limit_change_impact(
    spark: SparkSession,
    data_dir: str,
    pollutant: str = PM25,
    new_limit: Decimal = Decimal(25),
) -> DataFrame:
    """Count the additional historical breaches and alerts per location under a new limit."""
    tables = open_tables(spark, data_dir)
    affected_pollutants_df = tables["pollutants"].where(is_pollutant(pollutant))
    impact_df = alerting.limit_change_impact(
        tables["readings"], affected_pollutants_df, tables["subscriptions"], new_limit
    )
    return impact_df.withColumnRenamed(
        "breaches_then", f"breaches_at_{new_limit}".replace(".", "_")
    )


def alert_reading_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each stored alert to the reading that triggered it, with nulls for unmatched alerts."""
    tables = open_tables(spark, data_dir)
    breaches_df = alerting.breaches(tables["readings"], tables["pollutants"])
    return alerting.match_to_readings(tables["alerts"], breaches_df)


def alert_feed(
    spark: SparkSession,
    data_dir: str,
    user_id: str | None = None,
    length: int = feeds.FEED_LENGTH,
) -> DataFrame:
    """Return the latest alerts, with city and recommendation, for each user or for ``user_id``."""
    tables = open_tables(spark, data_dir)
    alerts_df = only(tables["alerts"], user_id=user_id)
    return feeds.build_feeds(
        alerts_df, tables["locations"], tables["recommendations"], length
    )


def alert_badges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each user's feed contains any alerts."""
    tables = open_tables(spark, data_dir)
    visible_alerts_df = feeds.filter_visible_alerts(
        tables["alerts"], tables["locations"], tables["recommendations"]
    )
    return feeds.compute_badges(tables["app_users"], visible_alerts_df)


def hidden_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored alerts that are visible in or hidden from feeds, by pollutant and reason."""
    tables = open_tables(spark, data_dir)
    return feeds.summarize_alert_visibility(
        tables["alerts"], tables["locations"], tables["recommendations"]
    )


def alerts_by_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all alerts by recency, newest first."""
    alerts_df = open_tables(spark, data_dir)["alerts"]
    ranked_df = with_global_row_number(alerts_df, feeds.newest_first(), "recency_rank")
    return ranked_df.select("recency_rank", *get_column_names("alerts"))
