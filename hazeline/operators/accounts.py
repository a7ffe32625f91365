"""User account operations. Name and email comparisons are case- and accent-insensitive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.functions.text import loose, stable_id
from hazeline.operators.claims import resolve_claims
from hazeline.operators.graph import label_groups, build_star_links
from hazeline.operators.joins import flag_matches, join_summary, union_by_name
from hazeline.operators.requests import select_route_requests
from hazeline.session import checkpoint
from hazeline.sources.schemas import DEFAULT_UPDATE_RATE, MAX_NAME_LENGTH

UNIQUE_COLUMNS = ("user_name", "email")

_EXISTING_USER_ORDER = -(2**63)


def validate_signups(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Return each sign-up's ``outcome``, as if processed sequentially, and any new account fields.

    Account ids are derived from the sign-up. A sign-up whose account is already stored stays
    accepted; all others are validated against every stored user. A late-arriving sign-up
    therefore cannot take a name that is already assigned, and reprocessing a log is idempotent.
    """
    signups = select_route_requests(requests, ["signup"], *UNIQUE_COLUMNS).withColumn(
        "user_id", _account_id()
    )
    existing_users = users.join(
        signups.select("user_id", "request_id"), "user_id", "left"
    )
    signups = flag_matches(signups, users, "user_id", "is_stored")
    for column in UNIQUE_COLUMNS:
        taken_since = F.min(
            F.coalesce("request_id", F.lit(_EXISTING_USER_ORDER))
        ).alias(f"{column}_since")
        existing_keys = existing_users.groupBy(loose(column).alias("_key")).agg(
            taken_since
        )
        signups = join_summary(
            signups.withColumn("_key", loose(column)), existing_keys, "_key", "left"
        )
    signups = checkpoint(signups.drop("_key"))

    name_length_ok, email_length_ok = (
        F.length(column) <= MAX_NAME_LENGTH for column in UNIQUE_COLUMNS
    )
    is_valid = (name_length_ok & email_length_ok).eqNullSafe(True)
    candidates = signups.where(
        is_valid & F.isnull("user_name_since") & F.isnull("email_since")
    )
    granted = resolve_claims(
        candidates.select("request_id", *map(loose, UNIQUE_COLUMNS))
    )
    name_owners = candidates.join(granted.toDF("request_id"), "request_id").select(
        loose("user_name").alias("_key"), F.col("request_id").alias("holder")
    )
    request_id = F.col("request_id")
    name_taken_since = F.col("user_name_since")
    # Report the email conflict if the email was already taken and the name was only taken later.
    email_taken_first = (
        (name_taken_since > request_id) & (F.col("email_since") < request_id)
    ).eqNullSafe(True)
    outcome = (
        F.when(~is_valid, "invalid")
        .when(F.col("is_stored") | (F.col("holder") == request_id), "accepted")
        .when(
            (name_taken_since.isNotNull() & ~email_taken_first)
            | (F.col("holder") < request_id),
            "name_taken",
        )
        .otherwise("email_taken")
    )
    is_accepted = outcome == "accepted"
    return (
        signups.withColumn("_key", loose("user_name"))
        .join(name_owners, "_key", "left")
        .select(
            "request_id",
            *UNIQUE_COLUMNS,
            outcome.alias("outcome"),
            F.when(is_accepted, F.col("user_id")).alias("user_id"),
            F.when(is_accepted, F.col("user_name")).alias("full_name"),
            F.when(is_accepted, DEFAULT_UPDATE_RATE).alias("update_rate"),
        )
    )


def login_profiles(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Look up each login's user by email, choosing the lowest user id if several match."""
    display_name = F.coalesce(F.nullif("full_name", F.lit("")), "user_name").alias(
        "display_name"
    )
    profiles = users.groupBy(loose("email").alias("_key")).agg(
        F.min(F.struct("user_id", "user_name", "email", display_name)).alias("profile")
    )
    logins = select_route_requests(requests, ["login"], "email").withColumn(
        "_key", loose("email")
    )
    return join_summary(logins, profiles, "_key", "left").select(
        "request_id", F.col("profile").isNotNull().alias("is_found"), "profile.*"
    )


def group_duplicate_accounts(users: DataFrame) -> DataFrame:
    """Group accounts into connected components linked by shared names or emails."""
    edges = union_by_name(
        build_star_links(users, "user_id", loose(column)) for column in UNIQUE_COLUMNS
    )
    members = label_groups(users.select("user_id"), "user_id", edges, "group")
    groups = members.groupBy("group").agg(
        F.min("user_id").alias("group_id"), F.count("*").alias("group_size")
    )
    return join_summary(members, groups, "group").drop("group")


def _account_id() -> Column:
    return stable_id("user", "request_id", *UNIQUE_COLUMNS)
