"""Tests for the tables that batch jobs write to the store, including idempotency on rerun."""

import json
from collections import Counter
from decimal import Decimal

import pytest

from hazeline.operators.normalization import ENTITY_COLUMNS
from hazeline.plans import (
    accounts,
    alerts,
    changes,
    loading,
    normalization,
    quality,
    status,
    sync,
)
from hazeline.sources.schemas import NATURAL_KEY, get_column_names
from hazeline.sources.store import open_tables
from tests import builders as make
from tests.awkward import generate_edge_case_tables
from tests.builders import at, bag, collect_by_key, network, to_multiset, write_exports

READING_COLUMNS = [*NATURAL_KEY, "reading_value"]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_exports(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=3)
    )


def snapshot_store(spark, store_dir):
    store = open_tables(spark, store_dir)
    return {name: bag(store[name]) for name in store.written_tables()}


@pytest.mark.parametrize(
    "job, table, columns",
    [
        (sync.sync_readings, "readings", READING_COLUMNS),
        (changes.upsert_corrections, "readings", ["reading_id", *READING_COLUMNS]),
        (changes.apply_user_changes, "app_users", get_column_names("app_users")),
        (changes.delete_alerts, "alerts", get_column_names("alerts")),
        (
            accounts.replay_subscriptions,
            "subscriptions",
            get_column_names("subscriptions"),
        ),
        (alerts.alert_fanout, "replayed_alerts", []),
        (alerts.alert_backfill_as_of, "backfilled_alerts", []),
    ],
)
def test_job_writes_its_result_and_is_idempotent(
    spark, data_dir, store_dir, job, table, columns
):
    result = bag(job(spark, data_dir, store_dir), *columns)
    assert result
    assert bag(open_tables(spark, store_dir)[table], *columns) == result
    first_snapshot = snapshot_store(spark, store_dir)
    job(spark, data_dir, store_dir)
    assert snapshot_store(spark, store_dir) == first_snapshot


def test_setup_enforces_constraints_and_overwrites_existing_data(
    spark, data_dir, store_dir
):
    report_df = loading.database_setup(spark, data_dir, store_dir)
    rejected_counts = collect_by_key(report_df, "table_name", "rows_rejected")
    first_snapshot = snapshot_store(spark, store_dir)
    assert quality.foreign_key_violations(spark, store_dir).isEmpty()
    assert set(bag(quality.unique_violations(spark, store_dir), "rule_name")) == {
        ("flat_key",)
    }
    assert Counter(
        name for name, _, rules in first_snapshot["rejected_rows"] if rules
    ) == +Counter(rejected_counts)

    sync.sync_alerts(spark, store_dir)
    loading.database_setup(spark, data_dir, store_dir)
    second_snapshot = snapshot_store(spark, store_dir)
    assert {name: second_snapshot[name] for name in first_snapshot} == first_snapshot
    assert open_tables(spark, store_dir)["sync_ledger"].isEmpty()


def test_setup_reports_all_violated_rules_per_rejected_reading(
    spark, exports, store_dir
):
    readings = [
        make.reading("first", 1),
        *2 * [make.reading("second", 2, received=at(1))],
        *2 * [make.reading("copied", 1, at(-1))],
        *[make.reading(f"untimed {n}", 1, None) for n in (1, 2)],
        *[make.reading(f"unplaced {n}", 1, place=None) for n in (1, 2)],
        make.reading("stray", 1, place="nowhere"),
        make.reading("stray again", 1, place="nowhere", received=at(1)),
        make.reading("untimed stray", 1, None, place=None, of="nothing"),
        make.reading("swapped", 1, place="fine", of="north"),
    ]
    loading.database_setup(spark, exports(**network(readings=readings)), store_dir)
    store = open_tables(spark, store_dir)
    valid_ids = [
        "first",
        "copied",
        "copied",
        "untimed 1",
        "untimed 2",
        "unplaced 1",
        "unplaced 2",
    ]
    assert bag(store["readings"], "reading_id") == Counter(zip(valid_ids))
    rejected = bag(store["rejected_rows"], "row", "rules").elements()
    assert Counter(
        (json.loads(row)["reading_id"], *rules) for row, rules in rejected
    ) == to_multiset(
        *2 * [("second", "repeated_reading_key")],
        ("stray", "unknown_location_id"),
        ("stray again", "repeated_reading_key", "unknown_location_id"),
        ("untimed stray", "unknown_pollutant_id"),
        ("swapped", "unknown_location_id", "unknown_pollutant_id"),
    )


@pytest.mark.parametrize(
    "present, limit", [([], 100), ([make.pollutant("pol-aqi", "AQI", 7)], 7)]
)
def test_setup_inserts_aqi_pollutant_only_if_absent(
    spark, exports, store_dir, present, limit
):
    aqi_reading = make.reading("r", 1, place=None, of="pol-aqi")
    loading.database_setup(
        spark, exports(pollutants=present, readings=[aqi_reading]), store_dir
    )
    store = open_tables(spark, store_dir)
    assert collect_by_key(store["pollutants"], "pollutant_id", "safe_threshold") == {
        "pol-aqi": limit
    }
    assert store["readings"].count() == 1


def test_incident_batch_writes_are_atomic_and_idempotent(spark, exports, store_dir):
    def make_insert(seq, batch_id, value, **kwargs):
        submitted = make.submitted_reading(value, None)
        return make.change(
            seq, "insert_reading", f"r{seq}", batch_id, reading=submitted, **kwargs
        )

    change_feed = [
        make_insert(1, 1, "50", omitted=["reading_time"]),
        make_insert(2, 1, "5"),
        make.change(3, "insert_alert", "a3", 1, alert=make.alert(None, "cy")),
        make_insert(4, 2, "60"),
        make.change(5, "insert_alert", "a5", 2, alert=make.alert(None, "nobody")),
        make_insert(6, 3, "70", committed=False),
    ]
    data_dir = exports(**network(change_feed=change_feed))
    changes.accept_batches(spark, data_dir, store_dir)
    assert changes.record_incidents(spark, data_dir, store_dir).count() == 3
    assert changes.record_incidents(spark, data_dir, store_dir).count() == 0
    store = open_tables(spark, store_dir)
    reading_times = collect_by_key(store["readings"], "reading_id", "reading_time")
    assert reading_times == {"r1": at(seconds=1), "r2": None}
    assert bag(store["alerts"], "user_id") == to_multiset(("ana",), ("bo",), ("cy",))
    assert bag(store["accepted_inserts"], "row_id") == to_multiset(
        ("r1",), ("r2",), ("a3",)
    )
    quarantined = collect_by_key(store["quarantined_inserts"], "row_id", "broken_rules")
    assert quarantined == {"r4": (), "a5": ("unknown_user_id",)}


def test_rejected_corrections_are_quarantined_with_reason(spark, exports, store_dir):
    cases = {
        "no_id": (None, "1"),
        "not_numeric": ("a", "1,5"),
        "out_of_range": ("b", "1" * 9),
    }
    change_feed = [
        make.change(
            seq, "upsert_reading", row_id, reading=make.submitted_reading(value)
        )
        for seq, (row_id, value) in enumerate(cases.values())
    ]
    assert changes.upsert_corrections(
        spark, exports(change_feed=change_feed), store_dir
    ).isEmpty()
    rejected_df = open_tables(spark, store_dir)["rejected_corrections"]
    assert collect_by_key(rejected_df, "reason", "reading_id", "raw_value") == cases


def test_update_user_rates_preserves_other_columns(spark, data_dir, store_dir):
    rates_df = changes.update_user_rates(spark, data_dir, store_dir)
    before_df, after_df = (
        open_tables(spark, path)["app_users"] for path in (data_dir, store_dir)
    )
    assert bag(after_df, "user_id", "update_rate") == bag(
        rates_df, "user_id", "new_rate"
    )
    assert bag(after_df.drop("update_rate")) == bag(before_df.drop("update_rate"))
    assert bag(after_df) != bag(before_df)


def test_committed_clear_deletes_all_alerts_except_later_inserts(spark, exports):
    change_feed = [
        make.change(1, "insert_alert", "early"),
        make.change(2, "clear_alerts", None),
        make.change(3, "insert_alert", "late"),
        make.change(4, "insert_alert", "a"),
    ]
    data_dir = exports(
        alerts=[make.alert("a"), make.alert("b")], change_feed=change_feed
    )
    assert changes.delete_alerts(spark, data_dir).isEmpty()
    assert bag(changes.alert_count_change(spark, data_dir)) == to_multiset((2, 1, 1, 2))


def test_lowered_threshold_applies_only_to_readings_received_later(
    spark, exports, store_dir
):
    history = [make.reading("before", 30, at(-1)), make.reading("after", 30, at(1))]
    data_dir = exports(pollutants=[make.pollutant("fine", "PM2.5")], readings=history)
    changes.change_limit(spark, data_dir, "fine", Decimal(35), store_dir, now=at(-2))
    changes.change_limit(spark, data_dir, "unknown", Decimal(1), store_dir, now=at(-2))
    thresholds_df = changes.change_limit(
        spark, data_dir, "fine", Decimal(25), store_dir, now=at(0)
    )
    assert collect_by_key(thresholds_df, "pollutant_id", "safe_threshold") == {
        "fine": 25
    }
    verdicts = collect_by_key(
        alerts.breaches_as_of(spark, store_dir), "reading_id", "verdict"
    )
    assert verdicts == {"before": "safe", "after": "breach"}


def test_refreshing_one_aqi_response_preserves_other_locations(
    spark, exports, store_dir
):
    history = [make.reading("old", 9, at(-1)), make.reading("new", 48.2)]
    data_dir = exports(**network(readings=history))
    status.current_aqi(spark, data_dir, store_dir)
    assert status.current_aqi(spark, data_dir, store_dir, "nowhere").isEmpty()
    assert bag(
        status.current_aqi(spark, data_dir, store_dir, "north"), "aqi"
    ) == to_multiset((121,))
    responses_df = open_tables(spark, store_dir)["aqi_responses"]
    reading_values_df = responses_df.select("location_id", "readings.reading_value")
    assert bag(reading_values_df) == to_multiset(
        ("north", (Decimal("48.2"),)), ("south", ())
    )


def test_each_entity_table_has_only_its_own_columns(spark, data_dir, store_dir):
    normalization.normalize_flat(spark, data_dir, store_dir)
    store = open_tables(spark, store_dir)
    assert {
        name: tuple(store[f"flat_{name}s"].columns) for name in ENTITY_COLUMNS
    } == ENTITY_COLUMNS


def test_check_rule_passes_when_predicate_is_null(spark, exports):
    users = [make.user(str(rate), update_rate=rate) for rate in (60, 0, None)]
    data_dir = exports(app_users=users)
    violations_df = quality.check_rule(
        spark, data_dir, "app_users", "rate", "update_rate > 0"
    )
    assert bag(violations_df, "user_id", "rule_name") == to_multiset(("0", "rate"))


def test_breach_inserted_by_correction_appears_once_in_feed(spark, exports, store_dir):
    corrections = [
        make.submitted_reading("500", time, "south") for time in (at(), None)
    ]
    change_feed = [
        make.change(n, "upsert_reading", "typed", reading=row)
        for n, row in enumerate(corrections)
    ]
    data_dir = exports(**network(change_feed=change_feed))
    changes.upsert_corrections(spark, data_dir, store_dir)
    assert changes.correction_alerts(spark, data_dir, store_dir).isEmpty()
    assert open_tables(spark, store_dir)["readings"].count() == 2
    assert bag(alerts.alert_feed(spark, store_dir), "user_id") == {("cy",): 2}
    assert bag(alerts.alert_badges(spark, store_dir).where("has_alerts")) == {
        ("cy", True): 1
    }
