"""Small synthetic inputs and hand-calculated expected results for each job."""

from decimal import Decimal
from typing import NamedTuple

from tests.builders import (
    POLLUTANTS,
    advice,
    alert,
    at,
    body,
    change,
    subscription_row,
    level,
    location,
    pollutant,
    reading,
    request,
    response,
    submitted_reading,
    user,
)


class Example(NamedTuple):
    """Input tables applied on top of ``builders.network``, and expected rows for selected columns."""

    tables: dict[str, list[dict]]
    columns: str
    rows: list[tuple]


def limit(change_id, pollutant_id, threshold, valid_from):
    return {
        "change_id": change_id,
        "pollutant_id": pollutant_id,
        "safe_threshold": level(threshold),
        "valid_from": valid_from,
    }


def correction(change_seq, reading_value, reading_time):
    payload = submitted_reading(reading_value, reading_time, "south")
    return change(change_seq, "upsert_reading", "stored", reading=payload)


def subscription_request(request_id, route, user_id, location_id):
    return request(request_id, route, user_id=user_id, location_id=location_id)


def flat_record(user_id, email, reading_id):
    dimension_keys = {"location_id": "north", "pollutant_id": "fine"}
    return {
        "user_id": user_id,
        "user_email": email,
        "reading_id": reading_id,
        **dimension_keys,
    }


# Eleven feed-eligible alerts for one user (the last two share a timestamp), plus three newer
# alerts that are excluded for a missing recommendation, location or user.
ALERTS = [
    *[alert(f"a{n:02}", time=at(-min(n, 10))) for n in range(1, 12)],
    alert("no advice", rec_id=None),
    alert("no place", "bo", place="nowhere"),
    alert("no user", None),
]
EXPECTED_FEED = [("ana", n, f"a{n:02}") for n in range(1, 11)]

# Two sync runs. The second loads one response and then fails authentication (HTTP 401).
# Malformed JSON bodies are truncated intentionally.
RESPONSES = [
    *2 * [response(1, body(pm2_5=48.2, co="1.005", dust=3))],
    response(2, '{"list":[]}'),
    response(3, '{"list":', "south"),
    response(4, body(pm2_5=5e7, co=None), "south", run_id=2),
    response(5, None, "south", status=401, run_id=2),
]

# One user with two conflicting emails, plus one duplicated row.
FLAT_RECORDS = [
    flat_record("u1", "old", "r1"),
    flat_record("u1", "new", "r2"),
    *2 * [flat_record("u2", "own", "r3")],
]

# A single time series spanning two days, with the second reading corrected from 99 to 40.
SERIES_READINGS = [
    reading("first", 36, at(-24)),
    reading("wrong", 99, at(-1)),
    reading("right", 40, at(-1), received=at(5)),
    reading("on the limit", 35, at(0)),
    reading("last", 50.01, at(1)),
]

ALERT_EXAMPLES = {
    "alert_feed": Example(
        {"alerts": ALERTS}, "user_id feed_rank alert_id", EXPECTED_FEED
    ),
    "stream_alert_feed": Example(
        {"alerts": ALERTS}, "user_id feed_rank alert_id", EXPECTED_FEED
    ),
    "alert_badges": Example(
        {"alerts": ALERTS},
        "user_id has_alerts",
        [("ana", True), ("bo", False), ("cy", False)],
    ),
    "hidden_alerts": Example(
        {"alerts": ALERTS},
        "fate alert_count user_count",
        [
            *[("shown", 10, 1), ("too_old", 1, 1), ("no_user", 1, 0)],
            *[("no_location", 1, 1), ("no_recommendation", 1, 1)],
        ],
    ),
    "alerts_by_recency": Example(
        {
            "alerts": [
                alert("a", time=None),
                alert("b"),
                alert("B"),
                alert("c", time=at(1)),
            ]
        },
        "recency_rank alert_id",
        [(1, "c"), (2, "B"), (3, "b"), (4, "a")],
    ),
    "threshold_breaches": Example(
        {"readings": SERIES_READINGS},
        "reading_id",
        [("first",), ("wrong",), ("right",), ("last",)],
    ),
    "alert_fanout": Example(
        {
            "readings": [
                reading("safe", 1, place="south"),
                reading("corrected up", 90, place="south", received=at(1)),
                reading("high", 90, at(2), "south"),
                reading("corrected down", 1, at(2), "south", received=at(3)),
                *[
                    reading(reading_id, 90, None, "south")
                    for reading_id in ("untimed", "untimed too")
                ],
            ]
        },
        "reading_id user_id rec_id",
        [
            (reading_id, "cy", "rec-1")
            for reading_id in ("high", "untimed", "untimed too")
        ],
    ),
    "alert_reading_match": Example(
        {
            "readings": [reading("cause", 36), reading("safe", 35, at(minutes=1))],
            "alerts": [
                alert("just", time=at(minutes=15)),
                alert("late", time=at(seconds=901)),
            ],
        },
        "alert_id reading_id delay_seconds",
        [("just", "cause", 900), ("late", None, None)],
    ),
    "limit_change_impact": Example(
        {"readings": SERIES_READINGS},
        "location_id total_readings breaches_now breaches_at_25 subscribers extra_alerts",
        [("north", 4, 3, 4, 2, 2)],
    ),
    "stream_breach_feed": Example(
        {
            "alerts": [alert(alert_id, "cy") for alert_id in ("a", "m", "z")],
            "readings": [
                reading("m", 90, place="south"),
                reading("n", 90, at(1), "south", "co"),
            ],
        },
        "feed_rank origin source_id",
        [
            (1, "stored", "a"),
            (2, "raised", "m"),
            (3, "stored", "m"),
            (4, "stored", "z"),
        ],
    ),
}

LOADING_EXAMPLES = {
    "parse_payloads": Example(
        {"payloads": RESPONSES},
        "fetch_seq outcome component_count",
        [
            *[(1, "ok", 3), (2, "no_data", None), (3, "error", None)],
            *[(4, "ok", 2), (5, "auth_error", None)],
        ],
    ),
    "component_readings": Example(
        {"payloads": RESPONSES},
        "fetch_seq pollutant_id reading_value",
        [
            (1, "fine", Decimal("48.2")),
            (1, "co", Decimal("1.01")),
            (4, "fine", 50_000_000),
        ],
    ),
    "aqi_readings": Example(
        {"payloads": RESPONSES}, "fetch_seq reading_value", [(1, 121)]
    ),
    "component_coverage": Example(
        {"payloads": RESPONSES},
        "component_key pollutant_id payload_count location_count bad_values",
        [("pm2_5", "fine", 2, 2, 0), ("co", "co", 2, 2, 1), ("dust", None, 1, 1, 0)],
    ),
    "sync_outcomes": Example(
        {"payloads": RESPONSES},
        "location_id outcome fetches rows_written",
        [
            *[("north", "ok", 1, 3), ("north", "no_data", 1, 0)],
            *[
                ("south", "ok", 1, 2),
                ("south", "error", 1, 0),
                ("south", "auth_error", 1, 0),
            ],
        ],
    ),
    "sync_run_report": Example(
        {"payloads": RESPONSES},
        "run_id fetches usable rows_written success reported_count",
        [(1, 3, 1, 3, True, 3), (2, 2, 1, 1, False, 0)],
    ),
    "sync_targets": Example(
        {
            "api_requests": [
                request(n, "sync_now", location_id=location_id)
                for n, location_id in enumerate([None, "", "south", "nowhere"])
            ]
        },
        "location_id named_requests total_requests",
        [("north", 0, 2), ("south", 1, 3)],
    ),
    "startup_sync": Example(
        {
            "pollutants": POLLUTANTS[:-1],
            "app_users": [user("ana"), user("bo", "ÁNA"), user("cy")],
            "readings": [reading("kept", 1, of="co"), reading("twin", 2, of="co")],
            "alerts": [alert("kept"), alert("of a dropped user", "bo")],
            "payloads": RESPONSES[:3],
        },
        "location_id total_readings total_alerts latest_aqi",
        [("north", 3, 3, 121), ("south", 0, 0, None)],
    ),
    "correction_alerts": Example(
        {
            "readings": [reading("stored", 1, place="south")],
            "change_feed": [
                correction(0, "90", at()),
                *[correction(1, "35.005", at(1)), correction(2, "1", at(1))],
                *[correction(3, "35.004", at(2)), correction(4, "90", at(2))],
            ],
        },
        "change_seq user_id reading_value created_at",
        [(1, "cy", Decimal("35.01"), at(seconds=1))],
    ),
    "apply_limit_changes": Example(
        {
            "pollutants": POLLUTANTS[:3],
            "limit_history": [
                limit(9, "fine", 1, at(-1)),
                *[limit(1, "fine", 2, at()), limit(2, "fine", 25, at())],
                *[limit(3, "coarse", None, at(-1)), limit(4, "unknown", 1, at(-1))],
                *[limit(5, "no2", 1, None), limit(6, "no2", 1, at(seconds=1))],
            ],
        },
        "pollutant_id old_threshold new_threshold change_id was_changed",
        [
            ("fine", 35, 25, 2, True),
            ("coarse", 75, None, 3, True),
            ("no2", 40, 40, None, False),
        ],
    ),
}

ACCOUNT_EXAMPLES = {
    "follow_status": Example(
        {
            "api_requests": [
                subscription_request(n, "view", user_id, "south")
                for n, user_id in enumerate(["cy", "cy", "bo", None])
            ]
        },
        "user_id is_following next_action",
        [
            ("cy", True, "unsubscribe"),
            ("bo", False, "subscribe"),
            (None, False, "login"),
        ],
    ),
    "login_profiles": Example(
        {
            "app_users": [user("b", email="e@x"), user("a", email="É@x", full_name="")],
            "api_requests": [
                request(1, "login", email="E@X"),
                request(2, "login", email="e@x "),
            ],
        },
        "request_id is_found email display_name",
        [(1, True, "É@x", "a"), (2, False, None, None)],
    ),
    "user_subscriptions": Example(
        {
            "subscriptions": [
                subscription_row("ana", "south"),
                subscription_row("ana", "Zed"),
                subscription_row("x", "south"),
            ]
        },
        "user_id location_ids location_count",
        [("ana", ("Zed", "south"), 2), ("bo", (), 0), ("cy", (), 0)],
    ),
    "stream_subscriptions": Example(
        {
            "api_requests": [
                *[
                    subscription_request(1, "subscribe", "cy", "south"),
                    subscription_request(2, "unsubscribe", "cy", "south"),
                ],
                *[
                    subscription_request(3, "subscribe", "cy", "south"),
                    subscription_request(4, "subscribe", "ana", "south"),
                ],
                *[
                    subscription_request(5, "subscribe", "ghost", "north"),
                    subscription_request(6, "unsubscribe", "cy", "north"),
                ],
            ]
        },
        "location_id subscribers_before gained lost subscribers",
        [("north", 2, 0, 0, 2), ("south", 1, 2, 1, 2)],
    ),
    "user_air_digest": Example(
        {
            "subscriptions": [
                *[subscription_row("ana", "north"), subscription_row("ana", "south")],
                subscription_row("bo", "north"),
            ],
            "readings": [reading("r", 20.2, place="south")],
            "alerts": [alert("in", time=at(-23)), alert("out", time=at(-24))],
        },
        "user_id followed worst_location_id worst_aqi worst_band recent_alerts",
        [
            ("ana", 2, "south", 51, "Moderate", 1),
            ("bo", 1, "north", 0, "Optimal", 0),
            ("cy", 0, None, None, None, 0),
        ],
    ),
}

LOOKUP_EXAMPLES = {
    "enrich_readings": Example(
        {
            "readings": [
                reading("a", -1, None),
                *[reading("b", 1, place="North"), reading("c", 1, of=None)],
            ]
        },
        "reading_id city_name pollutant_name safe_threshold",
        [("a", "North", "PM2.5", 35)],
    ),
    "first_rows": Example(
        {"readings": [reading("a", 1), reading("Z", 1, None)]},
        "table_name row_id row_time",
        [("readings", "Z", None)],
    ),
    "list_locations": Example(
        {
            "locations": [
                location("a"),
                location("b", state=""),
                location("c", state=" "),
            ]
        },
        "display_label",
        [("A, Upland",), ("B",), ("C,  ",)],
    ),
    "lookup_readings": Example(
        {
            "readings": SERIES_READINGS,
            "change_feed": [
                change(1, "delete_reading", "first", committed=False),
                *[
                    change(2, "insert_reading", "FIRST"),
                    change(3, "upsert_reading", "last"),
                ],
            ],
        },
        "reading_id is_found reading_value",
        [("first", True, 36), ("FIRST", False, None)],
    ),
    "readings_by_prefix": Example(
        {
            "readings": [
                reading(reading_id, 1)
                for reading_id in ("r-field-1", "R-field-2", "xr-field")
            ]
        },
        "reading_id",
        [("r-field-1",)],
    ),
}

QUALITY_EXAMPLES = {
    "negative_readings": Example(
        {"readings": [reading("zero", 0), reading("below", -0.01, None, None, None)]},
        "reading_id rule_name",
        [("below", "chk_positive_value")],
    ),
    "column_violations": Example(
        {
            "change_feed": [
                change(
                    1,
                    "insert_reading",
                    "é" * 36,
                    reading=submitted_reading("99999999.994"),
                ),
                change(
                    2,
                    "insert_reading",
                    "é" * 37,
                    reading=submitted_reading("99999999.995"),
                ),
                change(3, "upsert_reading", None, reading=submitted_reading("1e3")),
                change(
                    4, "upsert_user", "u", committed=None, account={"user_name": ""}
                ),
            ]
        },
        "change_seq column_name rule_name",
        [
            *[(2, "row_id", "too_long"), (2, "reading_value", "out_of_range")],
            *[(3, "row_id", "required"), (3, "reading_value", "not_numeric")],
            (4, "email", "required"),
        ],
    ),
    "restricted_deletes": Example(
        {
            "readings": [reading("r", 1)],
            "alerts": [alert("a", "ghost")],
            "change_feed": [
                *[
                    change(1, "delete_location", "north"),
                    change(2, "delete_user", "ghost"),
                ],
                *[
                    change(3, "delete_reading", "r"),
                    change(4, "delete_recommendation", "rec-2"),
                ],
            ],
        },
        "row_id is_found child_rows is_blocked",
        [
            *[("north", True, 4, True), ("ghost", False, 1, False)],
            *[("r", True, 0, False), ("rec-2", True, 0, False)],
        ],
    ),
    "dependency_violations": Example(
        {"flat_records": FLAT_RECORDS},
        "determinant id_value variants row_count",
        [("user_id", "u1", 2, 2)],
    ),
    "redundancy_profile": Example(
        {"flat_records": FLAT_RECORDS},
        "determinant row_count distinct_values singletons max_repeats",
        [
            *[
                ("user_id", 4, 2, 0, 2),
                ("location_id", 4, 1, 0, 4),
                ("pollutant_id", 4, 1, 0, 4),
            ],
            *[("reading_id", 4, 3, 2, 2), ("user_id+reading_id", 4, 3, 2, 2)],
            ("alert_id", 0, 0, 0, 0),
        ],
    ),
    "lossless_join_check": Example(
        {"flat_records": FLAT_RECORDS},
        "original_rows rejoined_rows missing_rows spurious_rows is_lossless",
        [(3, 5, 0, 2, False)],
    ),
    "join_dependency_check": Example(
        {
            "subscriptions": [
                subscription_row("ana", "north"),
                subscription_row("ana", "south", at()),
            ],
            "alerts": ALERTS,
        },
        "table_name original_rows rejoined_rows spurious_rows offending_ids",
        [("subscriptions", 2, 4, 2, 1), ("alerts", 14, 14, 0, 0)],
    ),
}

REPORT_EXAMPLES = {
    "reading_history": Example(
        {
            "readings": [
                *[reading(f"r{n}", 1, at(n)) for n in range(2, 25)],
                *[
                    reading("tied, kept", 1, of="co"),
                    reading("tied, cut", 1, of="fine"),
                ],
            ]
        },
        "point_no reading_id",
        [(1, "tied, kept"), *[(n, f"r{n}") for n in range(2, 25)]],
    ),
    "health_advisories": Example(
        {
            "locations": [
                location(location_id)
                for location_id in ("20.19", "20.2", "40.19", "40.2")
            ],
            "readings": [
                reading(v, v, place=v) for v in ("20.19", "20.2", "40.19", "40.2")
            ],
        },
        "location_id band advice_label",
        [
            *[
                ("20.19", "Optimal", "Outdoor Activities"),
                ("20.19", "Optimal", "General Advice"),
            ],
            *[("20.2", "Moderate", "Health Alert"), ("20.2", "Moderate", "Advice")],
            *[("40.19", "Moderate", "Health Alert"), ("40.19", "Moderate", "Advice")],
            *[("40.2", "Fair", "Health Alert"), ("40.2", "Fair", "Advice")],
        ],
    ),
    "pm25_zones": Example(
        {
            "readings": [
                reading("a", 100.01, at(-24), "south"),
                reading("b", 500, at(-23), of="co"),
            ]
        },
        "line_no city_name status",
        [(1, "North", "RECENTLY CHECKED"), (2, "South", "DANGER LEVEL HIGH")],
    ),
    "sql_view_report": Example(
        {
            "pollutants": [*POLLUTANTS, pollutant("small", "PM₂.₅")],
            "readings": [
                *[reading("a", 10), reading("b", 200, of="small")],
                reading("c", 100, place="south"),
            ],
        },
        "city_name recently_checked live_pm25 average_pm25 total_readings",
        [("North", True, 200, 105, 2)],
    ),
    # Adjacent locations are 0.2 degrees (22 km) apart on the equator, so they form one connected region.
    "danger_regions": Example(
        {
            "locations": [
                location(f"p{n * 7 % 900:03}", longitude=n / 5) for n in range(900)
            ],
            "readings": [
                reading(str(n), 101 + n, place=f"p{n:03}") for n in range(900)
            ],
        },
        "region_id region_size region_peak",
        900 * [("p000", 900, 1000)],
    ),
    "aqi_consistency": Example(
        {
            "readings": [
                *[
                    reading("a", 48.2),
                    reading("b", 121, of="pol-aqi"),
                    reading("c", 48.2, at(1)),
                ],
                *[
                    reading("d", 120, at(1), of="pol-aqi"),
                    reading("e", 0, at(2), of="pol-aqi"),
                ],
            ]
        },
        "reading_time expected_aqi problem",
        [(at(1), 121, "differs"), (at(2), None, "no_pm25")],
    ),
    "breach_episodes": Example(
        {"readings": SERIES_READINGS},
        "started_at last_breach_at cleared_at breach_count peak_value alert_count",
        [
            (at(-24), at(-1), at(0), 2, 40, 4),
            (at(1), at(1), None, 1, Decimal("50.01"), 2),
        ],
    ),
    "rolling_day_average": Example(
        {"readings": SERIES_READINGS},
        "reading_time day_readings day_average",
        [
            (at(-24), 1, 36),
            (at(-1), 2, 38),
            (at(0), 2, 37.5),
            (at(1), 3, Decimal("41.67")),
        ],
    ),
    "daily_health_report": Example(
        {"readings": SERIES_READINGS},
        "report_date avg_level breaches day_change",
        [
            (at(-1).date(), 38, 2, None),
            (at().date(), Decimal("42.51"), 1, Decimal("4.51")),
        ],
    ),
    "daily_band_counts": Example(
        {"readings": [reading(str(value), value) for value in (12, 12.01, 35, 35.01)]},
        "pollutant_key band total_readings",
        [("pm25", "Optimal", 1), ("pm25", "Moderate", 2), ("pm25", "Fair", 1)],
    ),
    "coverage_gaps": Example(
        {"readings": [reading(str(hour), 1, at(hour)) for hour in (-79, -55, -25, 1)]},
        "location_id kind gap_start gap_seconds",
        [
            *[
                ("north", "outage", at(-55), 30 * 3600),
                ("north", "stale", at(-25), 25 * 3600),
            ],
            ("south", "never", None, None),
        ],
    ),
    "state_rollup": Example(
        {
            "readings": [
                reading("a", 10),
                reading("b", 10),
                reading("c", 40, place="south"),
            ]
        },
        "grain state_name location_id location_count breaches average_level",
        [
            *[
                ("location", "Upland", "north", 1, 0, 10),
                ("location", "Upland", "south", 1, 1, 40),
            ],
            *[("state", "Upland", None, 2, 1, 20), ("network", None, None, 2, 1, 20)],
        ],
    ),
    "stream_city_averages": Example(
        {"readings": SERIES_READINGS},
        "city_name average_level total_readings",
        [("North", Decimal("40.2525"), 4)],
    ),
}

EXAMPLES = (
    ALERT_EXAMPLES
    | LOADING_EXAMPLES
    | ACCOUNT_EXAMPLES
    | LOOKUP_EXAMPLES
    | QUALITY_EXAMPLES
    | REPORT_EXAMPLES
)

# Examples for jobs with large outputs, keyed by (job name, filter predicate).
# Only output rows that match the predicate are compared.
FILTERED_EXAMPLES = {
    ("dependency_discovery", "determinant = 'user_id' and not is_exact"): Example(
        {"flat_records": FLAT_RECORDS},
        "dependent row_count conflicting_values rows_to_remove",
        [("user_email", 4, 1, 1), ("reading_id", 4, 1, 1)],
    ),
    ("stored_table_audit", "duplicate_keys + missing_required + too_long > 0"): Example(
        {
            "subscriptions": [
                *2 * [subscription_row("ana", "north")],
                *2 * [subscription_row("ana", None)],
            ],
            "app_users": [user("ana", "é" * 100), user("bo", "é" * 101)],
            "recommendations": [advice("rec-1", None) | {"description": "é" * 32_768}],
        },
        "table_name column_name row_count duplicate_keys missing_required max_length too_long",
        [
            ("subscriptions", "user_id", 4, 2, 0, 3, 0),
            ("subscriptions", "location_id", 4, 2, 2, 5, 0),
            ("app_users", "user_name", 2, 0, 0, 101, 1),
            ("recommendations", "description", 1, 0, 0, 65_536, 1),
        ],
    ),
}
