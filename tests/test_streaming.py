"""Tests for streaming jobs: stops, restarts, late-arriving data and threshold changes."""

import json
from decimal import Decimal
from pathlib import Path

import pytest

from hazeline.catalog import JOBS
from hazeline.definitions import load_sql_definitions
from hazeline.plans.alerts import alert_badges, alert_feed
from hazeline.plans.changes import change_limit
from hazeline.plans.loading import database_setup
from hazeline.sources.files import FileSystemClient
from hazeline.sources.store import open_store, open_tables
from hazeline.streaming import alerts, levels, subscriptions, sync
from tests import builders as make
from tests.builders import at, bag, collect_by_key, network, reading, to_multiset

BACKFILL_JOBS = sorted(name for name in JOBS if name.startswith("stream_"))


@pytest.fixture
def deliver(spark, exports, store_dir, tmp_path):
    """Provide a helper that lands rows, runs a streaming job once and returns the store."""
    data_dir = exports(**network())

    def write_and_process(start_stream, table, *rows):
        landing_dir = tmp_path / table
        make.write_table(
            landing_dir / f"{len(list(landing_dir.glob('*')))}.parquet", table, rows
        )
        start_stream(
            spark, data_dir, str(landing_dir), store_dir, once=True
        ).awaitTermination()
        return open_tables(spark, store_dir)

    return write_and_process


def test_multi_file_export_is_streamed_without_copying(spark, store_dir, tmp_path):
    make.write_table(tmp_path / "pollutants.parquet", "pollutants", make.POLLUTANTS)
    for n in range(6):
        part_file = tmp_path / "readings.parquet" / f"{n}.parquet"
        make.write_table(part_file, "readings", [reading(str(n), n)])
    hourly_df = levels.stream_hourly_levels(spark, str(tmp_path), store_dir)
    assert bag(hourly_df, "total_readings", "average_level") == to_multiset(
        (6, Decimal("2.5"))
    )
    assert open_tables(spark, store_dir).version == 3
    assert not list(Path(store_dir).glob("streams/**/*.parquet"))


def test_stream_sync_reprocesses_input_after_store_reset(spark, exports, store_dir):
    data_dir = exports(**network(payloads=[make.response(1, make.body(no2=90))]))
    for _ in range(2):
        written_df = sync.stream_sync(spark, data_dir, store_dir)
        assert collect_by_key(written_df, "pollutant_id", "alert_count") == {
            "no2": 2,
            "pol-aqi": 0,
        }
        assert open_tables(spark, store_dir)["readings"].count() == 2
        database_setup(spark, data_dir, store_dir)


def test_backfill_processes_new_rows_incrementally(spark, exports, store_dir):
    history = []
    for expected_count, hour in enumerate([0, -5], start=1):
        history.append(reading(f"r{hour}", 90, at(hour), "south"))
        data_dir = exports(**network(readings=history))
        assert (
            alerts.stream_alerts(spark, data_dir, store_dir).count() == expected_count
        )
        hourly_df = levels.stream_hourly_levels(spark, data_dir, store_dir)
        assert bag(hourly_df, "total_readings") == {(1,): expected_count}


def test_micro_batches_do_not_list_previous_markers(
    spark, exports, store_dir, monkeypatch
):
    store = open_store(
        spark, exports(readings=[reading(str(n), n) for n in range(9)]), store_dir
    )
    monkeypatch.delattr(FileSystemClient, "last_matching")
    assert levels.HOURLY_LEVELS_JOB.backfill(store).version == 3


@pytest.mark.parametrize("follow", [alerts.follow_alerts, alerts.follow_breach_feed])
def test_streamed_breach_appears_once_in_feed_and_sets_badge(
    spark, deliver, store_dir, follow
):
    for _ in range(2):
        store = deliver(follow, "readings", reading("high", 90, place="south"))
    assert bag(alert_feed(spark, store_dir), "user_id", "city_name") == to_multiset(
        ("cy", "South")
    )
    assert bag(alert_badges(spark, store_dir).where("has_alerts")) == to_multiset(
        ("cy", True)
    )
    if follow is alerts.follow_breach_feed:
        assert bag(store["breach_feeds"], "origin", "source_id") == to_multiset(
            ("raised", "high")
        )
        assert bag(store["lit_badges"]) == to_multiset(("cy",))


def test_live_status_stream_progresses_with_no_known_locations(spark, exports):
    history = [reading(str(n), n, at(n)) for n in range(3)]
    assert levels.stream_live_status(spark, exports(readings=history)).isEmpty()


def test_late_readings_raise_alerts_but_corrections_do_not(deliver):
    original_readings = reading("safe", 1), reading("high", 90, at(1), "south")
    deliver(alerts.follow_alerts, "readings", *original_readings)
    store = deliver(
        alerts.follow_alerts,
        "readings",
        reading("corrected up", 90),
        reading("corrected again", 95, at(1), "south"),
        reading("years late", 90, at(days=-900), "south"),
    )
    assert bag(store["raised_alerts"], "reading_id") == to_multiset(
        ("high",), ("years late",)
    )


def test_each_micro_batch_uses_current_thresholds_and_subscriptions(
    spark, deliver, store_dir
):
    deliver(alerts.follow_alerts, "readings", reading("first", 30, at(0), "south"))
    change_limit(spark, store_dir, "fine", Decimal(25))
    subscribe_request = make.request(1, "subscribe", user_id="bo", location_id="south")
    deliver(subscriptions.follow_subscriptions, "api_requests", subscribe_request)
    store = deliver(
        alerts.follow_alerts, "readings", reading("second", 30, at(1), "south")
    )
    assert bag(store["raised_alerts"], "reading_id", "user_id") == to_multiset(
        ("second", "bo"), ("second", "cy")
    )


def test_redelivered_response_is_ignored(deliver):
    original = make.response(1, make.body(no2=90), "south")
    deliver(
        sync.follow_sync,
        "payloads",
        original,
        make.response(2, make.body(no2=9), "south"),
    )
    store = deliver(sync.follow_sync, "payloads", original)
    assert collect_by_key(store["readings"], "pollutant_id", "reading_value") == {
        "no2": 9,
        "pol-aqi": 0,
    }
    assert bag(store["alerts"], "user_id", "pollutant_id") == to_multiset(("cy", "no2"))


def test_sync_ingests_json_lines_responses(spark, exports, store_dir, tmp_path_factory):
    landing_dir = tmp_path_factory.mktemp("landing")
    line = json.dumps(make.response(1, make.body(pm2_5=48.2)), default=str)
    (landing_dir / "poll.json").write_text(line)
    query = sync.follow_sync(
        spark, exports(**network()), landing_dir, store_dir, True, "json"
    )
    query.awaitTermination()
    stored_values = collect_by_key(
        open_tables(spark, store_dir)["readings"], "pollutant_id", "reading_value"
    )
    assert stored_values == {"fine": Decimal("48.2"), "pol-aqi": 121}


def test_city_average_uses_corrected_values_after_each_micro_batch(deliver):
    batches = {
        (15, 2): [reading("a", 10), reading("b", 20, at(1))],
        (30, 2): [reading("a corrected", 40, received=at(5))],
        (20, 3): [
            reading("a outdated", 99, received=at(2)),
            reading("untimed", 0, None),
        ],
    }
    for expected, rows in batches.items():
        averages_df = deliver(levels.follow_city_averages, "readings", *rows)[
            "city_averages"
        ]
        assert bag(averages_df, "average_level", "total_readings") == to_multiset(
            expected
        )


def test_late_alert_is_ranked_by_event_time_and_evicts_oldest(deliver):
    full_feed = [make.alert(str(n), time=at(-n)) for n in range(10)]
    deliver(alerts.follow_alert_feed, "alerts", *full_feed)
    store = deliver(
        alerts.follow_alert_feed, "alerts", make.alert("late", time=at(-2.5))
    )
    expected = dict(enumerate([*"012", "late", *"345678"], start=1))
    assert collect_by_key(store["alert_feeds"], "feed_rank", "alert_id") == expected


def test_scheduled_job_resumes_from_backfill_state(spark, exports, store_dir, tmp_path):
    data_dir = exports(**network(readings=[reading("stored", 1, at(0))]))
    levels.stream_live_status(spark, data_dir, store_dir)
    new_rows = [
        reading("older", 2, at(-1), received=at(3)),
        reading("elsewhere", 3, place="south"),
    ]
    make.write_table(tmp_path / "landing/new.parquet", "readings", new_rows)
    query = levels.follow_live_status(
        spark, data_dir, str(tmp_path / "landing"), store_dir
    )
    try:
        for _ in range(600):
            if query.lastProgress or query.awaitTermination(0.1):
                break
        assert query.isActive
    finally:
        query.stop()
    latest_ids = collect_by_key(
        open_tables(spark, store_dir)["latest_status"], "location_id", "reading_id"
    )
    assert latest_ids == {"north": "stored", "south": "elsewhere"}
