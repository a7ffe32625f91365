"""Tests for the physical plan properties that jobs need to run at scale."""

import re

import pytest
from pyspark.sql import functions as F

from hazeline.catalog import JOBS
from hazeline.operators import payloads
from hazeline.operators.joins import broadcast_if_small, join_summary
from hazeline.session import checkpoint
from hazeline.sources.store import open_tables
from tests.builders import get_executed_plan

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def find_reading_scans(plan):
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "readings.parquet" in line
    ]


@pytest.fixture
def plan(spark, sample_data, settings):
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    data_dir = str(sample_data / "sf0.001")
    return lambda name, **options: get_executed_plan(
        JOBS[name](spark, data_dir, **options)
    )


@pytest.mark.parametrize(
    "name, options, pushed",
    [
        ("recent_readings", {}, "GreaterThan(reading_time,"),
        ("readings_above_level", {}, "GreaterThan(reading_value,100.00)"),
        ("readings_above_level", {"pollutant_id": "x"}, "EqualTo(pollutant_id,x)"),
        ("readings_by_prefix", {}, "StringStartsWith(reading_id,r-field)"),
        ("negative_readings", {}, "LessThan(reading_value,0.00)"),
        ("reading_history", {"location_id": "x"}, "EqualTo(location_id,x)"),
        ("city_health_report", {"location_id": "x"}, "EqualTo(location_id,x)"),
        (
            "run_sql",
            {"statement": "FROM city_health_report('x')"},
            "EqualTo(location_id,x)",
        ),
    ],
)
def test_predicates_are_pushed_down_to_scan(plan, name, options, pushed):
    (scan,) = find_reading_scans(plan(name, **options))
    assert pushed in scan


@pytest.mark.parametrize(
    "name, columns",
    [
        ("threshold_risk", {"pollutant_id", "reading_value"}),
        ("coverage_gaps", {"location_id", "reading_time"}),
        ("city_averages", {"location_id", "pollutant_id", "reading_value"}),
        ("state_rollup", {"location_id", "pollutant_id", "reading_value"}),
    ],
)
def test_aggregations_scan_readings_once_with_column_pruning(plan, name, columns):
    (scan,) = find_reading_scans(plan(name))
    assert set(re.findall(r"(\w+):", scan.partition("ReadSchema: ")[2])) == columns


@pytest.mark.parametrize(
    "name", ["live_status", "reading_history", "alert_feed", "hidden_alerts"]
)
def test_window_group_limit_is_applied_before_shuffle(plan, name):
    assert re.search(r"WindowGroupLimit .*Partial", plan(name))


def test_live_status_scans_readings_once(spark, sample_data, settings):
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    df = JOBS["live_status"](spark, str(sample_data / "sf0.001"))
    df.collect()
    assert (
        len(
            find_reading_scans(get_executed_plan(df).partition("== Initial Plan ==")[0])
        )
        == 1
    )


@pytest.mark.parametrize("name", ["rolling_day_average", "breach_episodes"])
def test_unskewed_series_are_shuffled_once(spark, sample_data, name):
    plan = get_executed_plan(JOBS[name](spark, str(sample_data / "sf0.01")))
    assert len(re.findall(r"Exchange hashpartitioning\(.*pollutant_id", plan)) == 1


@pytest.mark.parametrize(
    "name", ["alerts_by_recency", "rolling_day_average", "breach_episodes"]
)
def test_ordering_avoids_single_partition_exchange(plan, name):
    assert "SinglePartition" not in plan(name)


@pytest.mark.parametrize(
    "name",
    ["enrich_readings", "alert_feed", "user_air_digest", "foreign_key_violations"],
)
def test_jobs_do_not_force_broadcast_joins(plan, settings, name):
    settings(NO_BROADCASTS)
    assert "Broadcast" not in plan(name)


def test_broadcast_if_small_respects_size_limit(spark, settings):
    settings(NO_BROADCASTS)
    keys_df = checkpoint(spark.range(1000))

    def is_broadcast(max_bytes):
        joined_df = spark.range(9).join(broadcast_if_small(keys_df, max_bytes), "id")
        return "Broadcast" in get_executed_plan(joined_df)

    assert is_broadcast(1_000_000)
    assert not is_broadcast(1000)


def test_join_summary_uses_skew_join_for_hot_key(spark, settings):
    skew_settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.shuffle.partitions": "64",
    }
    settings(NO_BROADCASTS | skew_settings)
    df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) as k"
    )
    totals_df = (
        join_summary(df, df.groupBy("k").count(), "k").groupBy("k").agg(F.sum("id"))
    )
    assert len(totals_df.collect()) == 40_001
    assert "skew=true" in get_executed_plan(totals_df)


def get_shuffled_columns(node):
    """Return the names of the columns that pass through any exchange in a physical plan."""
    if node.nodeName() == "AdaptiveSparkPlan":
        return get_shuffled_columns(node.executedPlan())
    columns = (
        set(node.schema().fieldNames()) if "Exchange" in node.nodeName() else set()
    )
    children = node.children()
    return columns.union(
        *(get_shuffled_columns(children.apply(n)) for n in range(children.size()))
    )


def test_response_body_is_not_shuffled(spark, sample_data, settings):
    settings(NO_BROADCASTS)
    tables = open_tables(spark, str(sample_data / "sf0.001"))
    parsed_df = payloads.parse_responses(tables["payloads"], tables["locations"])
    shuffled_columns = get_shuffled_columns(
        parsed_df._jdf.queryExecution().executedPlan()
    )
    assert "fetch_seq" in shuffled_columns and "body" not in shuffled_columns
