"""End-to-end tests on a hand-checkable dataset: six cities, six pollutants, one timestamp."""

import pytest

from hazeline.plans import accounts, alerts, changes, reports, status, views
from tests import builders as make
from tests.builders import NOW, at, bag, collect_by_key, level, to_multiset

# Example levels of PM2.5, PM10, NO2, CO, O3 and SO2.
LEVELS = {
    "Chennai": (12.50, 28.10, 15.20, 0.45, 22.10, 8.30),
    "Mumbai": (48.20, 85.00, 38.40, 1.80, 45.30, 12.50),
    "Delhi": (185.50, 210.30, 75.80, 5.20, 95.00, 42.10),
    "Kolkata": (38.12, 62.40, 28.50, 1.10, 35.20, 15.60),
    "Hyderabad": (18.00, 35.20, 12.40, 0.35, 32.50, 6.20),
    "Ahmedabad": (58.08, 92.40, 42.10, 2.40, 55.30, 22.80),
}
SUBSCRIBER_BY_CITY = dict(zip(LEVELS, ["u1", "u2", "u1", "u3", "u4", "u5"]))


@pytest.fixture
def cities(exports):
    def write_tables(**extra_tables):
        return exports(
            pollutants=make.POLLUTANTS,
            locations=[make.location(city) for city in LEVELS],
            app_users=[make.user(f"u{number}") for number in range(1, 7)],
            subscriptions=[
                make.subscription_row(user, city)
                for city, user in SUBSCRIBER_BY_CITY.items()
            ],
            recommendations=[
                make.advice("rec-1", "fine"),
                make.advice("rec-2", "fine"),
                make.advice("rec-4", "coarse"),
            ],
            readings=[
                make.reading(
                    f"{city} {value}", value, NOW, city, pollutant["pollutant_id"]
                )
                for city, values in LEVELS.items()
                for pollutant, value in zip(make.POLLUTANTS, values)
            ],
            **extra_tables,
        )

    return write_tables


def test_dashboard_aqi_and_health_bands(spark, cities):
    band_cols = [
        f"{key}_band" for key in ("aqi", "pm25", "pm10", "no2", "co", "o3", "so2")
    ]
    actual = collect_by_key(
        status.dashboard_snapshot(spark, cities()), "location_id", "aqi", *band_cols
    )
    initials = {
        city: (aqi, "".join(b[0] for b in bands))
        for city, (aqi, *bands) in actual.items()
    }
    assert initials == {
        "Chennai": (31, "OMOOOOO"),
        "Mumbai": (121, "FFMOOOO"),
        "Delhi": (464, "FFFMMFM"),
        "Kolkata": (95, "MFMOOOO"),
        "Hyderabad": (45, "OMOOOOO"),
        "Ahmedabad": (145, "FFMOOMO"),
    }


def test_pm25_statistics(spark, cities):
    expected = ("PM2.5", level(60.07), level(185.5), level(12.5), 6)
    assert bag(reports.pm25_stats(spark, cities())) == to_multiset(expected)


def test_ranks_cities_with_average_above_thirty(spark, cities):
    ranked = collect_by_key(
        reports.cities_above_average(spark, cities()), "worst_rank", "city_name"
    )
    assert ranked == {1: "Delhi", 2: "Ahmedabad", 3: "Mumbai", 4: "Kolkata"}


def test_only_ozone_and_unmeasured_aqi_are_within_limit(spark, cities):
    within_limit_df = reports.threshold_risk(spark, cities()).where(
        "status = 'WITHIN LIMIT'"
    )
    assert collect_by_key(within_limit_df, "pollutant_name", "max_recorded") == {
        "O3": 95,
        "AQI": None,
    }


def test_recently_checked_status_expires_after_exactly_one_day(spark, cities):
    data_dir = cities()
    danger_row = ("Delhi", "DANGER_LEVEL_HIGH")
    checked_rows = [(city, "RECENTLY_CHECKED") for city in LEVELS]
    assert bag(status.emergency_zones(spark, data_dir, NOW)) == to_multiset(
        danger_row, *checked_rows
    )
    assert bag(status.emergency_zones(spark, data_dir, at(24))) == to_multiset(
        danger_row
    )


def test_replaying_all_readings_raises_twelve_alerts(spark, cities):
    alert_counts = bag(alerts.alert_fanout(spark, cities()), "rec_id")
    assert alert_counts == {("rec-1",): 4, ("rec-4",): 3, (None,): 5}


def test_health_report_can_be_called_from_sql(spark, cities):
    report_df = views.run_sql(
        spark, cities(), "SELECT * FROM city_health_report('Delhi')"
    )
    names = [pollutant["pollutant_name"] for pollutant in make.POLLUTANTS]
    expected = dict(zip(names, map(level, LEVELS["Delhi"])))
    assert collect_by_key(report_df, "pollutant_name", "city_average") == expected
    assert spark.sql("SELECT * FROM city_health_report('Atlantis')").isEmpty()
    assert (
        spark.table("live_status").count() == spark.table("city_averages").count() == 36
    )


def test_live_status_filters_by_city_and_pollutant(spark, cities):
    data_dir = cities()
    filtered_df = status.pm25_live_status(
        spark, data_dir, pollutant="so2", city="DÉLHI"
    )
    assert bag(filtered_df, "city_name", "reading_value") == to_multiset(
        ("Delhi", level(42.1))
    )
    assert (
        status.pm25_live_status(spark, data_dir, pollutant=None, city="Delhi").count()
        == 6
    )


def test_incident_creates_manual_and_automatic_alerts(spark, cities):
    high_reading = make.submitted_reading("150", at(1), "Chennai")
    manual_alert = make.alert(
        None, "u1", at(1), "Chennai", rec_id="rec-2", sensor="S-9"
    )
    feed = [
        make.change(1, "insert_reading", "r-new", reading=high_reading),
        make.change(2, "insert_alert", "a-new", alert=manual_alert),
    ]
    new_alerts_df = changes.record_incidents(spark, cities(change_feed=feed))
    assert bag(new_alerts_df, "origin", "user_id", "rec_id") == to_multiset(
        ("manual", "u1", "rec-2"), ("automatic", "u1", "rec-1")
    )


def test_duplicate_subscribe_requests_add_one_subscription(spark, cities):
    requests = [
        make.request(n, "subscribe", user_id="u6", location_id="Chennai")
        for n in (1, 2)
    ]
    subscriptions_df = accounts.replay_subscriptions(
        spark, cities(api_requests=requests)
    )
    assert bag(subscriptions_df, "origin") == {("stored",): 6, ("added",): 1}
