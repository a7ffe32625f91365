"""Tests that the approximate reports stay within their error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from hazeline.definitions import exact_parts
from hazeline.operators.sketches import PERCENTILES, estimate_alerted_users
from hazeline.plans import reports
from tests.awkward import generate_edge_case_tables
from tests.builders import query_duckdb, bag


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, sample_data, exports):
    if request.param == "sample":
        return str(sample_data / "sf0.1")
    return exports(**generate_edge_case_tables(seed=1))


def collect_by_group(rows):
    return {row[:2]: row[2:] for row in bag(rows)}


def test_approx_percentiles_are_within_rank_error_bound(spark, data_dir):
    estimated = collect_by_group(reports.approx_level_percentiles(spark, data_dir))
    exact = collect_by_group(
        query_duckdb(data_dir, exact_parts()["approx_level_percentiles"])
    )
    assert estimated.keys() == exact.keys()
    for group, (count, *levels) in estimated.items():
        (values,) = exact[group]
        assert count == len(values)
        assert levels == sorted(levels)
        for level, quantile in zip(levels, PERCENTILES.values()):
            ranks = range(
                bisect_left(values, level) + 1, bisect_right(values, level) + 1
            )
            assert any(
                abs(rank - quantile * count) <= 0.002 * count + 1 for rank in ranks
            )


def test_approx_reach_is_within_five_percent(spark, data_dir):
    estimated = collect_by_group(reports.approx_alert_reach(spark, data_dir))
    exact = collect_by_group(
        query_duckdb(data_dir, exact_parts()["approx_alert_reach"])
    )
    assert estimated.keys() == exact.keys()
    for group, (alert_count, *user_counts) in estimated.items():
        assert alert_count == exact[group][0]
        assert min(user_counts) >= 1
        assert user_counts == pytest.approx(list(exact[group][1:]), rel=0.05, abs=2)


def test_approx_reach_is_accurate_for_large_overlapping_user_sets(spark):
    alerts_df = spark.range(1_000_000).selectExpr(
        "'fine' as pollutant_id",
        "timestamp_ntz '2025-01-01' + make_dt_interval(int(id div 100000)) as created_at",
        "string(id % 100000 + id div 100000 * 20000) as user_id",
    )
    for row in estimate_alerted_users(alerts_df).collect():
        preceding_days = min(row.alert_date.day - 1, 6)
        assert row.day_users == pytest.approx(100_000, rel=0.05)
        assert row.week_users == pytest.approx(
            100_000 + 20_000 * preceding_days, rel=0.05
        )
