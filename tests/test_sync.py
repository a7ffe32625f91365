"""Tests for ingesting provider responses. Malformed response bodies are intentional."""

import json
import math
from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pytest

from hazeline.plans import sync
from hazeline.sources.store import open_store, open_tables
from tests.awkward import generate_edge_case_tables
from tests.builders import (
    POLLUTANTS,
    query_duckdb,
    at,
    bag,
    body,
    collect_by_key,
    to_epoch_seconds,
    network,
    pollutant,
    reading,
    response,
    to_multiset,
)


def stored(spark, store_dir, table, *columns):
    return bag(open_tables(spark, store_dir)[table], *columns)


def test_sync_stores_latest_value_and_alerts_on_first_value(spark, exports, store_dir):
    payloads = [
        response(2, body(pm10=90, no2=10, so2=20)),
        response(1, body(pm10=10, no2=90, so2=20)),
        response(1, body(pm10=10, no2=90, so2=20)),
    ]
    alerts_df = sync.sync_alerts(
        spark, exports(**network(payloads=payloads)), store_dir
    )
    assert bag(alerts_df, "user_id", "pollutant_id", "reading_value") == to_multiset(
        ("ana", "no2", 90), ("bo", "no2", 90)
    )
    assert stored(spark, store_dir, "alerts", "alert_id") == bag(alerts_df, "alert_id")
    assert stored(
        spark, store_dir, "readings", "pollutant_id", "reading_value"
    ) == to_multiset(("coarse", 90), ("no2", 10), ("so2", 20), ("pol-aqi", 0))


def test_update_preserves_reading_ids_and_raises_no_alerts(spark, exports, store_dir):
    history = [reading("one", 1, of="no2"), reading("twin", 2, of="no2")]
    data_dir = exports(
        **network(readings=history, payloads=[response(1, body(no2=99))])
    )
    assert sync.sync_alerts(spark, data_dir, store_dir).isEmpty()
    no2_df = open_tables(spark, store_dir)["readings"].where("pollutant_id = 'no2'")
    assert collect_by_key(no2_df, "reading_id", "reading_value") == {
        "one": 99,
        "twin": 99,
    }


def test_queued_breaches_alert_once_across_reading_and_alert_reruns(
    spark, exports, store_dir
):
    payloads = [response(1, body(pm2_5=36, co="n/a")), response(2, None, status=500)]
    data_dir = exports(**network(payloads=payloads))
    sync.sync_readings(spark, data_dir, store_dir)
    initial_readings = stored(spark, store_dir, "readings")
    sync.sync_readings(spark, data_dir, store_dir)
    assert not stored(spark, store_dir, "alerts")
    assert sync.sync_alerts(spark, data_dir, store_dir).count() == 2
    assert sync.sync_alerts(spark, data_dir, store_dir).count() == 0
    assert stored(spark, store_dir, "readings") == initial_readings
    assert stored(spark, store_dir, "alerts", "user_id", "rec_id") == to_multiset(
        ("ana", "rec-1"), ("bo", "rec-1")
    )
    assert stored(spark, store_dir, "sync_rejects", "fetch_seq") == to_multiset(
        (1,), (2,)
    )


def test_out_of_order_response_does_not_overwrite_newer_value(
    spark, exports, store_dir
):
    for fetch_seq, value in ((5, 50), (4, 40)):
        payloads = [response(fetch_seq, body(o3=value))]
        sync.sync_readings(spark, exports(**network(payloads=payloads)), store_dir)
    assert stored(spark, store_dir, "readings", "reading_value") == to_multiset(
        (50,), (0,)
    )


def test_late_response_loads_only_new_keys_despite_duplicates_and_nulls(
    spark, exports, store_dir
):
    null_key_rows = [
        reading("untimed", 2, None, of="o3"),
        reading("unplaced", 3, place=None, of="o3"),
    ]
    history = [*2 * [reading("twice", 1, of="o3")], *null_key_rows]
    for fetch_seq, response_body in (5, body(o3=50, co=5)), (
        4,
        body(o3=40, co=4, no2=9),
    ):
        payloads = [
            *2 * [response(fetch_seq, response_body)],
            response(10 + fetch_seq, None),
        ]
        sync.sync_readings(
            spark, exports(**network(readings=history, payloads=payloads)), store_dir
        )
    assert stored(
        spark, store_dir, "readings", "pollutant_id", "reading_value"
    ) == to_multiset(
        ("o3", 50),
        ("o3", 50),
        ("o3", 2),
        ("o3", 3),
        ("co", 5),
        ("no2", 9),
        ("pol-aqi", 0),
    )


def test_rerun_parses_only_new_responses_regardless_of_fetch_order(
    spark, exports, store_dir
):
    payloads = [response(5, body(o3=50)), response(9, None, status=500)]
    sync.sync_readings(spark, exports(**network(payloads=payloads)), store_dir)
    payloads += [response(4, body(co=1)), response(12, body(no2=2))]
    data_dir = exports(**network(payloads=payloads))
    store = open_store(spark, data_dir, store_dir)
    assert bag(
        sync.filter_unloaded_responses(store, store["payloads"]), "fetch_seq"
    ) == to_multiset((4,), (12,))
    merge_actions = collect_by_key(
        sync.sync_readings(spark, data_dir, store_dir), "pollutant_id", "action"
    )
    assert merge_actions == {
        "o3": "kept",
        "co": "inserted",
        "no2": "inserted",
        "pol-aqi": "updated",
    }


def test_rejects_are_deduplicated_before_and_after_sync(spark, exports, store_dir):
    payloads = 2 * [
        response(1, body(pm2_5=5e7, co=None, other="x")),
        response(2, "", status=401),
    ]
    data_dir = exports(**network(payloads=payloads))
    for _ in range(2):
        rejected_df = sync.sync_rejects(spark, data_dir, store_dir)
        assert bag(
            rejected_df.drop("run_id", "fetched_at", "location_id")
        ) == to_multiset(
            (1, 200, None, "pol-aqi", "out_of_range"),
            (1, 200, "co", "co", "not_numeric"),
            (2, 401, None, None, "auth_error"),
        )
        sync.sync_readings(spark, data_dir, store_dir)


def test_all_rejected_records_are_quarantined_with_reason(spark, exports, store_dir):
    payloads = [
        response(1, body(co=1), status=401),
        response(2, body(co=1), status=None),
        response(3, body(co=1), place="nowhere"),
        response(4, body(co=1)[:-1]),
        response(5, '{"list":[]}'),
        response(6, '{"list":[{"dt":99999999999999999,"components":{}}]}'),
        response(7, '{"list":[{"dt":1}]}'),
        response(8, body(co="high", unmapped="high")),
        response(9, body(co=1e8)),
        response(10, '{"list":[{"dt":1,"components":{"co":NaN}}]}'),
    ]
    sync.sync_readings(spark, exports(**network(payloads=payloads)), store_dir)
    assert collect_by_key(
        open_tables(spark, store_dir)["sync_rejects"], "fetch_seq", "reason"
    ) == {
        1: "auth_error",
        2: "http_error",
        3: "unknown_location",
        4: "bad_body",
        5: "no_data",
        6: "bad_entry",
        7: "bad_entry",
        8: "not_numeric",
        9: "out_of_range",
        10: "bad_body",
    }


def test_duplicate_json_key_uses_last_value(spark, exports):
    duplicate_key_body = (
        '{"list":[{"dt":%d,"components":{"pm2_5":90,"co":1,"pm2_5":2}}]}'
        % to_epoch_seconds(at())
    )
    data_dir = exports(**network(payloads=[response(1, duplicate_key_body)]))
    merged_values = collect_by_key(
        sync.sync_readings(spark, data_dir), "pollutant_id", "reading_value"
    )
    assert merged_values == {"fine": 2, "co": 1, "pol-aqi": 5}
    assert sync.sync_audit_log(spark, data_dir).first().component_count == 2


def test_sync_filters_by_location_id(spark, exports):
    payloads = [response(1, body(co=1), "north"), response(2, body(co=2), "south")]
    merged_df = sync.sync_readings(
        spark, exports(**network(payloads=payloads)), location_id="south"
    )
    assert bag(merged_df, "location_id") == {("south",): 2}


def test_manual_sync_supersedes_same_timestamp_but_not_newer_reading(spark, exports):
    tables = network(
        pollutants=[*POLLUTANTS, pollutant("ancient", "pm2.5")],
        readings=[
            reading("tied", 10, at(), "north", "ancient", received=at(9)),
            reading("newer", 20, at(1), "south"),
        ],
        payloads=[
            response(1, body(pm2_5=40), "north", kind="manual"),
            response(2, body(pm2_5=40), "south", kind="manual"),
            response(3, body(at(5), pm2_5=80), "south"),
        ],
    )
    refreshed_df = sync.manual_sync(spark, exports(**tables))
    assert bag(refreshed_df) == to_multiset(("north", 1, 25, 100), ("south", 1, 50, 50))


@pytest.mark.parametrize(
    ("pollutants", "components", "before", "after"),
    [
        (POLLUTANTS, {"pm25": 40}, 25, 100),
        (POLLUTANTS, {"pm2_5": 20, "pm_25": 80}, 25, 200),
        (POLLUTANTS[1:], {"pm2_5": 40}, 0, 0),
    ],
)
def test_manual_sync_reports_aqi_of_written_readings(
    spark, exports, pollutants, components, before, after
):
    payloads = [response(1, body(**components), kind="manual")]
    tables = network(
        pollutants=pollutants, readings=[reading("old", 10, at(-1))], payloads=payloads
    )
    assert bag(sync.manual_sync(spark, exports(**tables))) == to_multiset(
        ("north", 1, before, after)
    )


def test_audit_log_handles_large_aqi_and_deduplicates_keys(spark, exports):
    payloads = [
        response(1, body(pm2_5=10**17)),
        response(2, body(pm2_5=10, aqi=7, index=9, no=None)),
    ]
    large_aqi_row, key_conflict_row = sorted(
        sync.sync_audit_log(spark, exports(**network(payloads=payloads))).collect()
    )
    assert large_aqi_row.aqi == 25 * 10**16
    audit_fields = json.loads(key_conflict_row.audit_record, object_pairs_hook=sorted)
    assert audit_fields == [("aqi", 25), ("index", 2), ("no", None), ("pm2_5", 10)]


def test_manual_sync_of_unknown_location_writes_nothing(spark, exports, store_dir):
    payloads = [response(1, body(co=1), place="nowhere", kind="manual")]
    assert sync.manual_sync(
        spark, exports(**network(payloads=payloads)), store_dir, "nowhere"
    ).isEmpty()
    assert not Path(store_dir).exists()


def audit_by_hand(row):
    """Compute the expected audit log entry for a known location's response in plain Python.

    Return ``(audit_row, components)``, or None if the response is unsuccessful or malformed.
    """
    try:
        entry = json.loads(row["body"], parse_float=Decimal)["list"][0]
        epoch_seconds = entry["dt"]
        components = dict(entry["components"].items())
    except (TypeError, ValueError, LookupError, AttributeError):
        return None
    if row["http_status"] != 200 or not isinstance(epoch_seconds, int):
        return None
    provider_index = (
        entry["main"].get("aqi") if isinstance(entry.get("main"), dict) else None
    )
    try:
        aqi = math.floor(
            Decimal(str(components.get("pm2_5"))) * Decimal("2.5") + Decimal("0.5")
        )
    except ArithmeticError:
        aqi = 0
    reading_time = datetime(1970, 1, 1) + timedelta(seconds=epoch_seconds)
    metadata = row["fetch_seq"], row["location_id"], row["city_name"]
    return (
        *metadata,
        reading_time,
        str(provider_index or "N/A"),
        aqi,
        len(components),
    ), components


@pytest.mark.parametrize("source", ["sample", "awkward"])
def test_audit_log_matches_reference_implementation(
    spark, exports, sample_data, tmp_path, source
):
    data_dir = (
        str(sample_data / "sf0.01")
        if source == "sample"
        else exports(**generate_edge_case_tables(1))
    )
    payloads = query_duckdb(
        data_dir, "FROM payloads JOIN locations USING (location_id)"
    )
    expected = dict(filter(None, map(audit_by_hand, payloads.to_pylist())))
    audit_df = sync.sync_audit_log(spark, data_dir, str(tmp_path / "audit"))
    assert bag(audit_df.drop("audit_record")) == Counter(expected.keys())

    files = tmp_path.glob("audit/*.json")
    lines = [
        json.loads(line) for path in files for line in path.read_bytes().splitlines()
    ]
    records = {line["fetch_seq"]: line["audit_record"] for line in lines}
    for (fetch_seq, *_, provider_index, aqi, _), components in expected.items():
        record = json.loads(records[fetch_seq], parse_float=Decimal)
        assert (str(record.pop("index")), record.pop("aqi")) == (provider_index, aqi)
        assert record == {
            key: components[key] for key in components.keys() - {"index", "aqi"}
        }
