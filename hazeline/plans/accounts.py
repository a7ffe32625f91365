"""User and subscription jobs, driven by the API request log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.operators import accounts, subscriptions
from hazeline.plans.context import only
from hazeline.session import checkpoint
from hazeline.sources.merging import plan_append, plan_merge
from hazeline.sources.store import TableWrite, Store, open_store, open_tables


def register_users(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Validate sign-ups in order for name and email uniqueness, and insert the accepted users.

    Rejections go to ``rejected_signups`` with their reason. Reruns produce the same outcomes and
    no duplicate users. Returns every sign-up with its outcome.
    """
    store = open_store(spark, data_dir, store_dir)
    users_df = store["app_users"]
    signups_df = checkpoint(accounts.validate_signups(store["api_requests"], users_df))
    is_accepted = F.col("outcome") == "accepted"
    new_users_df = signups_df.where(is_accepted).join(users_df, "user_id", "left_anti")
    rejected_write = plan_merge(
        store, "rejected_signups", signups_df.where(~is_accepted), new_users_df
    )
    store.publish(plan_append(store, "app_users", new_users_df), rejected_write)
    return signups_df


def login_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the user and display name for each login request by email."""
    tables = open_tables(spark, data_dir)
    return accounts.login_profiles(tables["api_requests"], tables["app_users"])


def duplicate_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user to a group of accounts linked by a shared name or email."""
    return accounts.group_duplicate_accounts(open_tables(spark, data_dir)["app_users"])


def build_subscriptions_output(store: Store, changes_df: DataFrame) -> TableWrite:
    """Plan the subscriptions merge from materialised ``compute_subscription_changes`` output."""
    is_followed = F.col("is_followed")
    return plan_merge(
        store,
        "subscriptions",
        changes_df.where(is_followed),
        changes_df.where(~is_followed),
    )


def replay_subscriptions(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Apply the logged subscribe and unsubscribe requests idempotently.

    Returns the updated subscriptions table, with each row marked as 'stored' or 'added'.
    """
    store = open_store(spark, data_dir, store_dir)
    existing_df = store["subscriptions"]
    parent_dfs = store["app_users"], store["locations"]
    changes_df = checkpoint(
        subscriptions.compute_subscription_changes(
            store["api_requests"], existing_df, *parent_dfs
        )
    )
    store.publish(build_subscriptions_output(store, changes_df))
    return subscriptions.apply_subscription_changes(existing_df, changes_df)


def user_subscriptions(
    spark: SparkSession, data_dir: str, user_id: str | None = None
) -> DataFrame:
    """List each user's subscribed locations, optionally filtered by ``user_id``."""
    tables = open_tables(spark, data_dir)
    users_df = only(tables["app_users"], user_id=user_id)
    return subscriptions.collect_subscribed_locations(users_df, tables["subscriptions"])


def follow_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the follow status and button action for each user and viewed location."""
    tables = open_tables(spark, data_dir)
    return subscriptions.follow_status(tables["api_requests"], tables["subscriptions"])
