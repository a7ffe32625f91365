"""Jobs that apply the change feed. Only committed changes take effect."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.functions.numbers import LEVEL_TYPE
from hazeline.functions.text import stable_id
from hazeline.functions.times import timestamp_literal
from hazeline.operators import alerting, changes, readings, validation
from hazeline.operators.joins import union_by_name
from hazeline.plans.context import EXPORTED_AT, read_matching_history
from hazeline.session import checkpoint
from hazeline.sources.merging import (
    plan_append,
    plan_merge,
    filter_new_rows,
    plan_upsert,
)
from hazeline.sources.schemas import NATURAL_KEY, SERIES_KEY, get_column_names
from hazeline.sources.store import TableWrite, Store, open_store, open_tables


def accept_batches(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Validate the committed inserts batch by batch, without applying them.

    A batch is accepted only if every row is valid. Accepted batches go to
    ``accepted_inserts``; all rows of rejected batches go to ``quarantined_inserts`` with
    their rule violations. Returns the validation summary for each batch.
    """
    store = open_store(spark, data_dir, store_dir)
    validated_df = _validate_inserts(store)
    accepted_df, rejected_df = validation.split_batches(validated_df)
    store.publish(
        TableWrite("accepted_inserts", accepted_df),
        TableWrite("quarantined_inserts", rejected_df),
    )
    return validation.summarize_batch_validation(validated_df)


def record_incidents(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Insert the valid batches of readings and manual alerts, and apply the alert rule.

    Readings and both alert types are published atomically. Reruns reject the existing ids,
    so they create no duplicates. Returns each new alert, marked as 'manual' or 'automatic'.
    """
    store = open_store(spark, data_dir, store_dir)
    accepted_df = checkpoint(validation.split_batches(_validate_inserts(store))[0])
    new_readings_df = validation.to_table_rows(accepted_df, "insert_reading")
    manual_alerts_df = validation.to_table_rows(accepted_df, "insert_alert")
    breaches_df = alerting.breaches(new_readings_df, store["pollutants"])
    auto_alerts_df = alerting.fan_out_alerts(
        breaches_df, store["subscriptions"], store["recommendations"]
    )

    def with_origin(alerts_df: DataFrame, origin: str, source_id_col: str) -> DataFrame:
        lineage_cols = F.lit(origin).alias("origin"), F.col(source_id_col).alias(
            "source_id"
        )
        return alerts_df.select(*lineage_cols, *get_column_names("alerts"))

    tagged_manual_df = with_origin(manual_alerts_df, "manual", "alert_id")
    new_alerts_df = checkpoint(
        tagged_manual_df.union(with_origin(auto_alerts_df, "automatic", "reading_id"))
    )
    store.publish(
        plan_append(store, "readings", new_readings_df),
        plan_append(store, "alerts", new_alerts_df),
    )
    output_cols = [
        "origin",
        "source_id",
        "user_id",
        *SERIES_KEY,
        "rec_id",
        "sensor_id",
        "created_at",
    ]
    return new_alerts_df.select(output_cols)


def upsert_corrections(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert corrected and late-arriving readings by natural key, preserving existing ids.

    Invalid changes go to ``rejected_corrections`` with a reason, and the alert rule applies as in
    ``correction_alerts``. Returns the full merged table, each row with its ``action`` and the
    change that set its value.
    """
    store = open_store(spark, data_dir, store_dir)
    existing_df = store["readings"]
    upserts_df, _ = _apply_corrections(store)
    merged_df = readings.merge_with_actions(existing_df, upserts_df, "change_seq")
    return merged_df.select(
        "reading_id", "change_seq", *NATURAL_KEY, "reading_value", "action"
    )


def correction_alerts(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert the corrections and return the alerts for inserted readings that breach a limit.

    Updates to existing readings neither raise nor retract alerts. Readings and alerts
    are published atomically, and reruns create no duplicates.
    """
    _, alerts_df = _apply_corrections(open_store(spark, data_dir, store_dir))
    lineage_cols = [
        F.col("first_seq").alias("change_seq"),
        "reading_id",
        "user_id",
        *NATURAL_KEY,
    ]
    return alerts_df.select(
        "alert_id", *lineage_cols, "reading_value", "rec_id", "created_at"
    )


def apply_user_changes(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Atomically apply user upserts, refresh rate changes and deletes in order.

    Users referenced by subscriptions or alerts are not deleted. Returns the updated users table,
    each row with its ``action``.
    """
    store = open_store(spark, data_dir, store_dir)
    users_df = store["app_users"]
    referenced_ids_df = union_by_name(
        store[name].select("user_id") for name in ("subscriptions", "alerts")
    )
    changes_df = checkpoint(
        changes.compute_user_changes(store["change_feed"], users_df, referenced_ids_df)
    )
    is_deleted = F.col("action") == "deleted"
    store.publish(
        plan_merge(
            store,
            "app_users",
            changes_df.where(~is_deleted),
            changes_df.where(is_deleted),
        )
    )
    return changes.users_after(users_df, changes_df)


def update_user_rates(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Set users' refresh rates by id, and return every user's old and new rate."""
    store = open_store(spark, data_dir, store_dir)
    updates_df = changes.get_refresh_rate_updates(store["change_feed"])
    users_df = checkpoint(
        changes.update_by_key(store["app_users"], updates_df, "user_id", "change_seq")
    )
    store.publish(plan_merge(store, "app_users", users_df.where("was_changed")))
    rates_df = users_df.withColumnsRenamed(
        {"old_update_rate": "old_rate", "update_rate": "new_rate"}
    )
    return rates_df.select(
        "user_id", "old_rate", "new_rate", "was_matched", "was_changed"
    )


def apply_limit_changes(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    now: datetime = EXPORTED_AT,
) -> DataFrame:
    """Apply the limits effective at ``now`` from the limit history, and return old and new values.

    A pollutant with no effective change keeps its limit. The new limits apply only to
    subsequent inserts; stored readings and alerts are unchanged.
    """
    store = open_store(spark, data_dir, store_dir)
    effective_limits_df = changes.get_effective_limits(store["limit_history"], now)
    limits_df = effective_limits_df.drop("valid_from")
    updated_df = changes.update_by_key(
        store["pollutants"], limits_df, "pollutant_id", "change_id"
    )
    store.publish(TableWrite("pollutants", updated_df))
    return updated_df.join(
        effective_limits_df.drop("safe_threshold"), "pollutant_id", "left"
    ).select(
        *["pollutant_id", "pollutant_name", "unit"],
        F.col("old_safe_threshold").alias("old_threshold"),
        F.col("safe_threshold").alias("new_threshold"),
        *["change_id", "valid_from", "was_changed"],
    )


def change_limit(
    spark: SparkSession,
    data_dir: str,
    pollutant_id: str,
    limit: Decimal | None = None,
    store_dir: str | None = None,
    now: datetime = EXPORTED_AT,
) -> DataFrame:
    """Set or clear a pollutant's alert limit, effective from ``now``, and return the pollutants.

    The change is also appended to the limit history, so backfills evaluate earlier readings
    against the previous limit. An unknown id or an unchanged limit is a no-op.
    """
    store = open_store(spark, data_dir, store_dir)
    limit_update_df = store["limit_history"].agg(
        (F.zeroifnull(F.max("change_id")) + 1).alias("change_id"),
        F.lit(pollutant_id).alias("pollutant_id"),
        F.lit(limit).cast(LEVEL_TYPE).alias("safe_threshold"),
    )
    updated_df = changes.update_by_key(
        store["pollutants"], limit_update_df, "pollutant_id", "change_id"
    )
    changed_df = updated_df.where("was_changed")
    history_entry_df = limit_update_df.join(
        changed_df, "pollutant_id", "left_semi"
    ).withColumn("valid_from", timestamp_literal(now))
    store.publish(
        TableWrite("pollutants", updated_df),
        plan_append(store, "limit_history", history_entry_df),
    )
    return store["pollutants"]


def delete_alerts(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Delete alerts by id, or truncate on ``clear_alerts``, and return the remaining alerts."""
    store = open_store(spark, data_dir, store_dir)
    feed_df = store["change_feed"]
    alerts_df = store["alerts"]
    if changes.get_committed_changes(feed_df, "clear_alerts").isEmpty():
        deleted_df = checkpoint(changes.find_deleted_alerts(feed_df, alerts_df))
        store.publish(plan_merge(store, "alerts", deletes=deleted_df))
    else:
        store.publish(TableWrite("alerts", alerts_df.limit(0)))
    return store["alerts"]


def alert_count_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerts before and after the committed changes, to reconcile a load."""
    tables = open_tables(spark, data_dir)
    return changes.compute_alert_count_change(tables["change_feed"], tables["alerts"])


def _apply_corrections(store: Store) -> tuple[DataFrame, DataFrame]:
    """Publish the corrections with their alerts. Returns the readings and alerts written."""
    validated_df = changes.validate_corrections(store["change_feed"])
    incoming_df = checkpoint(
        changes.merge_corrections(validated_df.where("reason is null"))
    )
    (stored_df,) = read_matching_history(store, incoming_df, "readings")
    upserts_df = checkpoint(readings.compute_upserts(stored_df, incoming_df))
    breaches_df = alerting.find_breaching_inserts(upserts_df, store["pollutants"])
    alerts_df = alerting.fan_out_alerts(
        breaches_df, store["subscriptions"], store["recommendations"]
    )
    # A correction may reuse another reading's id, so derive alert ids from the change sequence.
    # A correction with a null in its key is reinserted on a rerun, replacing its earlier copy.
    alerts_df = alerts_df.withColumn(
        "alert_id", stable_id("correction", "first_seq", "user_id")
    )
    new_alerts_df = checkpoint(filter_new_rows(store, "alerts", checkpoint(alerts_df)))
    store.publish(
        plan_upsert(store, "readings", upserts_df),
        plan_merge(
            store,
            "rejected_corrections",
            validated_df.dropna(subset="reason").distinct(),
        ),
        plan_append(store, "alerts", new_alerts_df),
    )
    return upserts_df, new_alerts_df


def _validate_inserts(store: Store) -> DataFrame:
    inserts_df = checkpoint(validation.get_committed_inserts(store["change_feed"]))
    return checkpoint(validation.with_rule_violations(inserts_df, store))
