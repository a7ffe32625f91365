"""Streaming job that updates subscriptions as users follow and unfollow locations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hazeline.operators import subscriptions
from hazeline.operators.joins import filter_by_keys
from hazeline.plans.accounts import build_subscriptions_output
from hazeline.session import checkpoint
from hazeline.sources.landing import LandingZone
from hazeline.sources.merging import plan_append
from hazeline.sources.store import TableWrite, Store, open_store
from hazeline.streaming.runner import BACKFILL_BATCHES, StreamJob


def apply_requests(store: Store, requests: DataFrame) -> list[TableWrite]:
    """Apply a batch of requests and record how many subscribers each location gained and lost."""
    buckets = store.parts_of("subscriptions", requests.dropna(subset="user_id"))
    table_dfs = [
        store.read_parts(name, buckets) for name in ("subscriptions", "app_users")
    ]
    filtered_dfs = filter_by_keys(requests.select("user_id"), *table_dfs)
    changes_df = checkpoint(
        subscriptions.compute_subscription_changes(
            requests, *filtered_dfs, store["locations"]
        )
    )
    return [
        build_subscriptions_output(store, changes_df),
        plan_append(
            store, "audience_changes", subscriptions.audience_changes(changes_df)
        ),
    ]


SUBSCRIPTIONS_JOB = StreamJob(
    "subscriptions", "api_requests", "30 seconds", apply_requests, order="request_id"
)


def follow_subscriptions(
    spark: SparkSession,
    data_dir: str,
    landing_dir: str,
    store_dir: str,
    once: bool = False,
) -> StreamingQuery:
    """Update ``subscriptions`` as requests arrive in order, every 30 seconds or once."""
    return SUBSCRIPTIONS_JOB.start(
        open_store(spark, data_dir, store_dir), LandingZone(landing_dir), once
    )


def stream_subscriptions(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    batches: int = BACKFILL_BATCHES,
) -> DataFrame:
    """Backfill from the request log and return subscriber counts per location, before and after."""
    store = SUBSCRIPTIONS_JOB.backfill(open_store(spark, data_dir, store_dir), batches)
    return subscriptions.count_subscribers(
        store["locations"], store["subscriptions"], store["audience_changes"]
    )
