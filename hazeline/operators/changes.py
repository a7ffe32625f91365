"""Transformations that apply the change feed of submitted writes.

The feed is ordered but is not replayed sequentially. A row's final state depends on the latest
change per operation type, which one aggregation finds regardless of the number of changes.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.functions.numbers import is_decimal_text, parse_level
from hazeline.functions.times import timestamp_literal
from hazeline.operators.joins import union_by_name
from hazeline.operators.ranking import get_first_per_key
from hazeline.operators.readings import has_complete_key
from hazeline.sources.schemas import DEFAULT_UPDATE_RATE, NATURAL_KEY


def get_submitted_changes(feed: DataFrame, *ops: str) -> DataFrame:
    """Return changes with the given operation types, regardless of transaction status."""
    return feed.where(F.col("op").isin(*ops))


def get_committed_changes(feed: DataFrame, *ops: str) -> DataFrame:
    """Return changes with the given operation types, excluding open or rolled-back transactions."""
    return get_submitted_changes(feed, *ops).where("is_committed")


def field_or_default(struct_col: str, field_name: str, default: Column) -> Column:
    """Return a submitted field, or ``default`` if it was omitted. Explicit nulls are preserved."""
    return F.when(F.array_contains("omitted", field_name), default).otherwise(
        F.col(struct_col)[field_name]
    )


def lookup_by_key(keys: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Return each distinct key with ``is_found`` and its ``table`` row, or nulls if unmatched.

    The table is semi-joined to the keys first, so it is not shuffled if they can be broadcast.
    """
    distinct_keys = keys.toDF(key).dropna().distinct()
    matched = table.join(distinct_keys, key, "left_semi").select(
        F.lit(True).alias("is_found"), "*"
    )
    return distinct_keys.join(matched, key, "left").fillna({"is_found": False})


def update_by_key(
    target: DataFrame, updates: DataFrame, key: str, order_col: str
) -> DataFrame:
    """Apply the latest update per key, by ``order_col``, to the matching rows of ``target``.

    Adds ``was_matched``, ``was_changed`` and each updated column's prior value as ``old_<column>``.
    Updates for unknown keys are ignored, and nulls overwrite existing values.
    """
    columns = [name for name in updates.columns if name not in (key, order_col)]
    latest_updates = updates.groupBy(key).agg(
        F.max_by(F.struct(*columns), order_col).alias("_new")
    )
    new_values = F.col("_new")
    merged_values = F.coalesce(new_values, F.struct(*columns))
    return (
        target.join(latest_updates, key, "left")
        .withColumns(
            {
                **{f"old_{name}": F.col(name) for name in columns},
                "was_matched": new_values.isNotNull(),
                "was_changed": ~merged_values.eqNullSafe(F.struct(*columns)),
                **{name: merged_values[name] for name in columns},
            }
        )
        .drop("_new")
    )


def get_refresh_rate_updates(feed: DataFrame) -> DataFrame:
    """Return committed user refresh rate changes in the format ``update_by_key`` expects."""
    changes = get_committed_changes(feed, "set_rate")
    return changes.select(
        F.col("row_id").alias("user_id"), "change_seq", "account.update_rate"
    )


def get_effective_limits(limit_history: DataFrame, as_of: datetime) -> DataFrame:
    """Return each pollutant's limit at ``as_of``, by latest ``valid_from``, then ``change_id``."""
    effective_changes = limit_history.where(
        F.col("valid_from") <= timestamp_literal(as_of)
    )
    return get_first_per_key(
        effective_changes, ["pollutant_id"], [F.desc("valid_from"), F.desc("change_id")]
    )


def compute_user_changes(
    feed: DataFrame, users: DataFrame, referenced_ids: DataFrame
) -> DataFrame:
    """Return the net change per user, with ``action`` 'inserted', 'updated' or 'deleted'.

    ``referenced_ids`` lists the user ids that other rows reference; those users cannot be deleted.
    A rate change applies only if it follows the user's last upsert, which replaces the whole row.
    """
    fields = [name for name in users.columns if name != "user_id"]
    rate = field_or_default("account", "update_rate", F.lit(DEFAULT_UPDATE_RATE))

    def get_latest_change(op: str, value: Column) -> Column:
        change = F.struct(F.col("change_seq").alias("seq"), value.alias("value"))
        return F.max(F.when(F.col("op") == op, change))

    def follows_upsert(change_col: str) -> Column:
        is_later = F.isnull("upsert") | (
            F.col(f"{change_col}.seq") > F.col("upsert.seq")
        )
        return F.col(change_col).isNotNull() & is_later

    has_required_fields = F.isnotnull("account.user_name") & F.isnotnull(
        "account.email"
    )
    latest_changes = (
        get_committed_changes(feed, "upsert_user", "set_rate", "delete_user")
        .where(F.col("row_id").isNotNull())
        .where((F.col("op") != "upsert_user") | has_required_fields)
        .groupBy(F.col("row_id").alias("user_id"))
        .agg(
            get_latest_change(
                "upsert_user", F.col("account").withField("update_rate", rate)
            ).alias("upsert"),
            get_latest_change("set_rate", F.col("account.update_rate")).alias(
                "new_rate"
            ),
            get_latest_change("delete_user", F.lit(True)).alias("deletion"),
        )
    )
    stored_row = F.col("stored")
    merged_row = F.coalesce("upsert.value", "stored")
    with_new_rate = merged_row.withField("update_rate", F.col("new_rate.value"))
    is_deleted = follows_upsert("deletion") & F.isnull("is_in_use")
    action = (
        F.when(is_deleted, F.when(stored_row.isNotNull(), "deleted"))
        .when(F.col("row").eqNullSafe(stored_row), None)
        .when(stored_row.isNull(), "inserted")
        .otherwise("updated")
    )
    referenced_users = referenced_ids.groupBy("user_id").agg(
        F.lit(True).alias("is_in_use")
    )
    stored_users = users.select("user_id", F.struct(*fields).alias("stored"))
    return (
        latest_changes.join(stored_users, "user_id", "left")
        .join(referenced_users, "user_id", "left")
        .withColumn(
            "row",
            F.when(follows_upsert("new_rate"), with_new_rate).otherwise(merged_row),
        )
        .select("user_id", "row.*", action.alias("action"))
        .dropna(subset="action")
    )


def users_after(users: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply ``compute_user_changes`` output to ``users``; unchanged rows get ``action`` 'kept'."""
    unchanged = users.join(changes, "user_id", "left_anti").withColumn(
        "action", F.lit("kept")
    )
    return union_by_name([unchanged, changes.where(F.col("action") != "deleted")])


def validate_corrections(feed: DataFrame) -> DataFrame:
    """Return committed reading upserts, with a rejection ``reason`` on invalid rows."""
    raw_value = F.col("reading.reading_value")
    reason = (
        F.when(F.col("row_id").isNull(), "no_id")
        .when(~is_decimal_text(raw_value).eqNullSafe(True), "not_numeric")
        .when(parse_level(raw_value).isNull(), "out_of_range")
    )
    return get_committed_changes(feed, "upsert_reading").select(
        "change_seq",
        F.col("row_id").alias("reading_id"),
        *[f"reading.{name}" for name in NATURAL_KEY],
        raw_value.alias("raw_value"),
        parse_level(raw_value).alias("reading_value"),
        F.col("changed_at").alias("received_at"),
        reason.alias("reason"),
    )


def merge_corrections(valid_corrections: DataFrame) -> DataFrame:
    """Merge corrections into one reading per natural key, with the first id and the latest value.

    Keys containing a null never match, so each such change remains a separate reading.
    """
    null_key_discriminator = F.when(~has_complete_key(), F.col("change_seq")).alias(
        "_alone"
    )
    return (
        valid_corrections.groupBy(*NATURAL_KEY, null_key_discriminator)
        .agg(
            F.min_by("reading_id", "change_seq").alias("reading_id"),
            F.min_by("received_at", "change_seq").alias("received_at"),
            F.max_by("reading_value", "change_seq").alias("reading_value"),
            F.max("change_seq").alias("change_seq"),
            F.min_by("reading_value", "change_seq").alias("first_value"),
            F.min("change_seq").alias("first_seq"),
        )
        .drop("_alone")
    )


def find_deleted_alerts(feed: DataFrame, alerts: DataFrame) -> DataFrame:
    """Return the stored alerts targeted by a committed delete."""
    deleted_ids = (
        get_committed_changes(feed, "delete_alert")
        .select(F.col("row_id").alias("alert_id"))
        .distinct()
    )
    return alerts.join(deleted_ids, "alert_id", "left_semi")


def compute_alert_count_change(feed: DataFrame, alerts: DataFrame) -> DataFrame:
    """Return one row of alert counts before and after the committed inserts, deletes and clears."""
    last_clear_seq = (
        get_committed_changes(feed, "clear_alerts").agg(F.max("change_seq")).scalar()
    )
    changes = get_committed_changes(feed, "insert_alert", "delete_alert").select(
        F.col("row_id").alias("alert_id"),
        "change_seq",
        (F.col("op") == "insert_alert").alias("adds"),
    )
    clear_seq = F.col("cleared")
    existed_before = F.col("was_stored")
    exists_after = F.col("remains")
    in_final_state = F.when(
        clear_seq.isNull(), F.coalesce("adds", existed_before)
    ).otherwise((F.col("adds") & (F.col("last_edit") > clear_seq)).eqNullSafe(True))
    return (
        union_by_name([alerts.select("alert_id"), changes.dropna(subset="alert_id")])
        .groupBy("alert_id")
        .agg(
            F.bool_or(F.isnull("change_seq")).alias("was_stored"),
            F.max_by("adds", "change_seq").alias("adds"),
            F.max("change_seq").alias("last_edit"),
        )
        .withColumn("cleared", last_clear_seq)
        .withColumn("remains", in_final_state)
        .agg(
            F.count_if(existed_before).alias("alerts_before"),
            F.count_if(exists_after & ~existed_before).alias("alerts_added"),
            F.count_if(existed_before & ~exists_after).alias("alerts_removed"),
            F.count_if(exists_after).alias("alerts_after"),
        )
    )
