"""User subscriptions to locations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazeline.operators.joins import flag_matches, union_by_name
from hazeline.operators.requests import select_route_requests

SUBSCRIPTION_KEY = ["user_id", "location_id"]

# Request ids are unique, so this also caps the number of requests per block.
REQUEST_IDS_PER_BLOCK = 1_000_000


def compute_subscription_changes(
    requests: DataFrame,
    subscriptions: DataFrame,
    users: DataFrame,
    locations: DataFrame,
) -> DataFrame:
    """Replay subscribe and unsubscribe requests in order and return the changed user-location pairs.

    Each row has the counts of effective subscribes (``gained``) and unsubscribes (``lost``), the
    final state (``is_followed``) and the time of the last change (``subscribed_at``). A request
    takes effect exactly when it reverses the previous request or, for the first, the stored state.
    Subscribing requires a known user and location; unsubscribing does not.

    A pair can have an unbounded number of requests, so they are pre-aggregated per block of ids,
    and only the block summaries are sorted per pair.
    """
    is_subscribe = F.col("wants")
    events = select_route_requests(
        requests,
        ["subscribe", "unsubscribe"],
        "route",
        "requested_at",
        *SUBSCRIPTION_KEY,
    )
    events = flag_matches(
        events.dropna(subset=SUBSCRIPTION_KEY), users, "user_id", "is_user"
    )
    events = flag_matches(events, locations, "location_id", "is_location")
    block_window = Window.partitionBy(*SUBSCRIPTION_KEY, "block").orderBy("request_id")
    block_summaries = (
        events.withColumn("wants", F.col("route") == "subscribe")
        .where(~is_subscribe | (F.col("is_user") & F.col("is_location")))
        .withColumn("block", F.expr(f"request_id div {REQUEST_IDS_PER_BLOCK}"))
        .withColumn(
            "is_repeat", is_subscribe.eqNullSafe(F.lag(is_subscribe).over(block_window))
        )
        .where("not is_repeat")
        .groupBy(*SUBSCRIPTION_KEY, "block")
        .agg(
            F.min_by(is_subscribe, "request_id").alias("first_wants"),
            F.max_by(is_subscribe, "request_id").alias("last_wants"),
            F.max_by("requested_at", "request_id").alias("last_at"),
            F.count_if(is_subscribe).alias("gained"),
            F.count_if(~is_subscribe).alias("lost"),
        )
    )
    first_is_subscribe = F.col("first_wants")
    previous_state = F.lag("last_wants").over(
        Window.partitionBy(SUBSCRIPTION_KEY).orderBy("block")
    )
    first_is_noop = first_is_subscribe == F.coalesce(previous_state, "is_stored")
    return (
        flag_matches(block_summaries, subscriptions, SUBSCRIPTION_KEY, "is_stored")
        .withColumn(
            "gained", F.col("gained") - (first_is_noop & first_is_subscribe).cast("int")
        )
        .withColumn(
            "lost", F.col("lost") - (first_is_noop & ~first_is_subscribe).cast("int")
        )
        .where("gained + lost > 0")
        .groupBy(SUBSCRIPTION_KEY)
        .agg(
            F.max_by("last_at", "block").alias("subscribed_at"),
            F.max_by("last_wants", "block").alias("is_followed"),
            F.sum("gained").alias("gained"),
            F.sum("lost").alias("lost"),
        )
    )


def apply_subscription_changes(
    subscriptions: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return the subscriptions after ``changes``, with ``origin`` set to 'stored' or 'added'.

    ``changes`` is the output of ``compute_subscription_changes``.
    """
    unchanged = subscriptions.join(changes, SUBSCRIPTION_KEY, "left_anti")
    added = changes.where("is_followed").select(subscriptions.columns)
    rows_by_origin = {"stored": unchanged, "added": added}
    return union_by_name(
        rows.withColumn("origin", F.lit(origin))
        for origin, rows in rows_by_origin.items()
    )


def audience_changes(changes: DataFrame) -> DataFrame:
    """Sum the subscribers ``gained`` and ``lost`` per location."""
    return changes.groupBy("location_id").agg(
        F.sum("gained").alias("gained"), F.sum("lost").alias("lost")
    )


def count_subscribers(
    locations: DataFrame, subscriptions: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return each location's current subscriber count and its count before ``changes``."""
    current_counts = subscriptions.groupBy("location_id").agg(
        F.count("*").alias("subscribers")
    )
    previous_count = F.col("subscribers") - F.col("gained") + F.col("lost")
    return (
        locations.select("location_id")
        .join(current_counts, "location_id", "left")
        .join(audience_changes(changes), "location_id", "left")
        .fillna(0)
        .select(
            "location_id",
            previous_count.alias("subscribers_before"),
            "gained",
            "lost",
            "subscribers",
        )
    )


def collect_subscribed_locations(
    users: DataFrame, subscriptions: DataFrame
) -> DataFrame:
    """Collect each user's sorted location ids. Subscriptions are unique, so there are no duplicates."""
    user_locations = subscriptions.groupBy("user_id").agg(
        F.collect_list("location_id").alias("ids")
    )
    location_ids = F.sort_array(F.coalesce("ids", F.array().cast("array<string>")))
    return users.join(user_locations, "user_id", "left").select(
        "user_id",
        location_ids.alias("location_ids"),
        F.size(location_ids).alias("location_count"),
    )


def follow_status(requests: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Return the subscription status and next button action for each viewed user-location pair."""
    views = requests.where(
        (F.col("route") == "view") & F.col("location_id").isNotNull()
    )
    next_action = (
        F.when(F.col("user_id").isNull(), "login")
        .when(F.col("is_following"), "unsubscribe")
        .otherwise("subscribe")
    )
    viewed_pairs = flag_matches(
        views.select(SUBSCRIPTION_KEY).distinct(),
        subscriptions,
        SUBSCRIPTION_KEY,
        "is_following",
    )
    return viewed_pairs.withColumn("next_action", next_action)
