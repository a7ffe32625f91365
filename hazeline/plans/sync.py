"""Sync jobs that ingest landed provider responses, raise alerts and report on the results."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.operators import alerting, payloads, readings, requests, status
from hazeline.operators.joins import fits_broadcast
from hazeline.plans.context import read_matching_history, only
from hazeline.session import checkpoint, generate_unique_name
from hazeline.sources.exports import write_files
from hazeline.sources.merging import plan_append, plan_merge, plan_upsert
from hazeline.sources.schemas import NATURAL_KEY, get_column_names
from hazeline.sources.store import TableWrite, Store, open_store, open_tables


class LoadPlan(NamedTuple):
    """Planned changes for a response batch. Nothing is written until ``outputs`` are published."""

    written: DataFrame
    breaches: DataFrame
    outputs: list[TableWrite]


def plan_load(store: Store, responses: DataFrame) -> LoadPlan:
    """Plan the reading upserts for ``responses`` and identify new breaches.

    A ledger tracks the source response of each value, so a replayed or out-of-order response
    cannot overwrite a newer revision.
    """
    incoming, rejects = _parse_readings_and_rejects(store, responses)
    existing, ledger = read_matching_history(store, incoming, "readings", "sync_ledger")
    # The ledger check is the same for updates and inserts, so one join covers both.
    upserts = checkpoint(
        payloads.filter_unloaded_readings(
            readings.compute_upserts(existing, incoming), ledger
        )
    )
    writes = [
        plan_upsert(store, "readings", upserts),
        plan_merge(store, "sync_rejects", rejects),
        plan_append(store, "sync_ledger", upserts),
        plan_append(store, "loaded_responses", responses.select("fetch_seq")),
    ]
    breaches = alerting.find_breaching_inserts(upserts, store["pollutants"])
    return LoadPlan(upserts, breaches.select(get_column_names("readings")), writes)


def plan_alerts(
    store: Store, breaches: DataFrame
) -> tuple[DataFrame, list[TableWrite]]:
    """Return the alerts for new and pending breaches, and the writes that record them."""
    pending = store["pending_breaches"]
    all_breaches = breaches.unionByName(pending)
    alerts = checkpoint(
        alerting.fan_out_alerts(
            all_breaches, store["subscriptions"], store["recommendations"]
        )
    )
    counts = alerts.groupBy(get_column_names("readings")).agg(
        F.count("*").alias("alert_count")
    )
    writes = [
        plan_append(store, "alerts", alerts),
        plan_append(store, "alerted_breaches", counts),
    ]
    if "pending_breaches" in store.written_tables():
        writes.append(TableWrite("pending_breaches", pending.limit(0)))
    return alerts, writes


def filter_unloaded_responses(store: Store, responses: DataFrame) -> DataFrame:
    """Filter out previously loaded responses before parsing or shuffling them.

    Responses can arrive late, so they are matched on ``fetch_seq`` rather than a high-water mark.
    If the new sequence numbers are too many to broadcast, all responses from the lowest new one
    onward are kept. This is safe because loading is idempotent.
    """
    if "loaded_responses" not in store.written_tables():
        return responses
    fetch_seqs = responses.select("fetch_seq").distinct()
    new_seqs = checkpoint(
        fetch_seqs.join(store["loaded_responses"].distinct(), "fetch_seq", "left_anti")
    )
    recent = responses.where(
        F.col("fetch_seq") >= F.lit(new_seqs.agg(F.min("fetch_seq")).first()[0])
    )
    if not fits_broadcast(new_seqs):
        return recent
    return recent.join(F.broadcast(new_seqs), "fetch_seq", "left_semi")


def sync_readings(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    location_id: str | None = None,
) -> DataFrame:
    """Parse the landed responses for one or all locations and upsert their readings.

    Rejected data goes to ``sync_rejects`` with a reason. New breaches are queued for
    ``sync_alerts`` in the same commit. Returns the full merged table with each row's ``action``
    and ``stored_id``, which is null for inserted rows.
    """
    store = open_store(spark, data_dir, store_dir)
    existing = store["readings"]
    upserts = _load_and_queue(store, _read_payloads(store, location_id))
    stored_id = F.when(F.col("action") != "inserted", F.col("reading_id")).alias(
        "stored_id"
    )
    merged = readings.merge_with_actions(existing, upserts)
    return merged.select(stored_id, *NATURAL_KEY, "reading_value", "action")


def sync_alerts(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    location_id: str | None = None,
) -> DataFrame:
    """Load the landed responses and alert subscribers to every new or queued breach.

    Only the initial value of a new reading can trigger an alert; revisions never do. Readings and
    alerts are published together. Returns the raised alerts with their readings.
    """
    store = open_store(spark, data_dir, store_dir)
    plan = plan_load(
        store, filter_unloaded_responses(store, _read_payloads(store, location_id))
    )
    alerts, alert_writes = plan_alerts(store, plan.breaches)
    store.publish(*plan.outputs, *alert_writes)
    output_columns = [
        "alert_id",
        "user_id",
        *NATURAL_KEY,
        "reading_value",
        "rec_id",
        "created_at",
    ]
    return alerts.select(output_columns)


def manual_sync(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    location_id: str | None = None,
) -> DataFrame:
    """Load only manually requested responses and report the resulting AQI changes.

    Returns the fetch count and the AQI before and after for each known, requested location.
    Nothing is written if no location matches, e.g. for an unknown ``location_id``.
    """
    store = open_store(spark, data_dir, store_dir)
    responses = _read_payloads(store, location_id).where(F.col("run_kind") == "manual")
    fetch_counts = checkpoint(
        responses.groupBy("location_id")
        .agg(F.count_distinct("fetch_seq").alias("fetches"))
        .join(store["locations"], "location_id", "left_semi")
    )
    before_df = store["readings"]
    if not fetch_counts.isEmpty():
        _load_and_queue(store, responses)
    after_df = store["readings"]
    ledger = store["sync_ledger"]
    return status.with_aqi_changes(
        fetch_counts, before_df, after_df, ledger, store["pollutants"]
    )


def sync_rejects(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Quarantine each invalid response and rejected value once, with its rejection reason.

    No readings are loaded, so this also previews what a sync would reject.
    """
    store = open_store(spark, data_dir, store_dir)
    _, rejects = _parse_readings_and_rejects(
        store, filter_unloaded_responses(store, store["payloads"])
    )
    store.publish(plan_merge(store, "sync_rejects", rejects))
    return store["sync_rejects"].drop("raw_value", "position")


def sync_run_report(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write the run log with each sync run's status and number of readings written."""
    store = open_store(spark, data_dir, store_dir)
    return store.save(
        "sync_runs", payloads.build_run_reports(_parse_payload_values(store))
    )


def sync_outcomes(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write the counts of loaded, empty, failed and rejected responses per location."""
    store = open_store(spark, data_dir, store_dir)
    return store.save(
        "sync_outcomes",
        payloads.count_outcomes_by_location(_parse_payload_values(store)),
    )


def sync_audit_log(
    spark: SparkSession, data_dir: str, log_dir: str | None = None
) -> DataFrame:
    """Write one JSON line per valid response, with both AQI values and all reported components.

    ``log_dir`` must not exist yet. It defaults to a new directory under the store's ``audit``.
    """
    store = open_store(spark, data_dir)
    parsed = payloads.parse_responses(store["payloads"], store["locations"])
    records = payloads.build_audit_records(parsed, store["locations"])
    return write_files(
        records, log_dir or f"{store.root}/audit/{generate_unique_name()}", "json"
    )


def parse_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct response's outcome and, if valid, its timestamp and component count."""
    tables = open_tables(spark, data_dir)
    component_count = F.array_size("components").alias("component_count")
    parsed = payloads.parse_responses(tables["payloads"], tables["locations"])
    return parsed.select(
        "fetch_seq", "location_id", "outcome", "reading_time", component_count
    )


def component_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the sync and return each response's pollutant readings before merging."""
    values = payloads.filter_valid_values(
        _parse_payload_values(open_tables(spark, data_dir))
    ).where("position > 0")
    return values.select("fetch_seq", "component_key", *NATURAL_KEY, "reading_value")


def aqi_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the sync and return each response's AQI reading before merging."""
    values = payloads.filter_valid_values(
        _parse_payload_values(open_tables(spark, data_dir))
    ).where("position = 0")
    return values.select("fetch_seq", *NATURAL_KEY, "reading_value")


def component_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the provider's component keys, which map to a pollutant, and their invalid values."""
    return payloads.component_coverage(
        _parse_payload_values(open_tables(spark, data_dir))
    )


def sync_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the locations and coordinates to fetch for pending on-demand syncs."""
    tables = open_tables(spark, data_dir)
    return requests.sync_targets(tables["api_requests"], tables["locations"])


def _read_payloads(store: Store, location_id: str | None) -> DataFrame:
    return only(store["payloads"], location_id=location_id or None)


def _parse_payload_values(tables: Store) -> DataFrame:
    parsed = payloads.parse_responses(tables["payloads"], tables["locations"])
    return payloads.values(parsed, tables["pollutants"])


def _parse_readings_and_rejects(
    store: Store, responses: DataFrame
) -> tuple[DataFrame, DataFrame]:
    parsed = payloads.parse_responses(responses, store["locations"], distinct=False)
    return payloads.split_readings_and_rejects(
        payloads.values(parsed, store["pollutants"])
    )


def _load_and_queue(store: Store, responses: DataFrame) -> DataFrame:
    plan = plan_load(store, filter_unloaded_responses(store, responses))
    store.publish(*plan.outputs, plan_append(store, "pending_breaches", plan.breaches))
    return plan.written
