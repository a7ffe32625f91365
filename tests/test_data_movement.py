"""Test that jobs shuffle and sort only the rows they need when keys are too large to broadcast."""

import pytest

from hazeline.catalog import JOBS
from hazeline.definitions import load_sql_definitions
from hazeline.operators import joins, normalization, ranking
from hazeline.session import checkpoint, setting
from hazeline.sources.schemas import get_column_names
from hazeline.sources.store import MAX_OPEN_WRITERS_CONF, Store, open_store
from tests import builders
from tests.builders import query_duckdb, at, bag, body, network, reading, response

HISTORY, FEW = 3000, 300


def nodes(node):
    """Yield every node of an executed physical plan, unwrapping AQE plans and query stages."""
    name = node.nodeName()
    if name == "AdaptiveSparkPlan":
        yield from nodes(node.executedPlan())
    elif name.endswith("QueryStage"):
        yield from nodes(node.plan())
    else:
        yield node
        children = node.children()
        for n in range(children.size()):
            yield from nodes(children.apply(n))


def find_plan_nodes(plans, node_name, column):
    matching_nodes = [
        node for plan in plans for node in nodes(plan) if node.nodeName() == node_name
    ]
    return [
        node for node in matching_nodes if column in list(node.schema().fieldNames())
    ]


def count_shuffled_rows(plans, column):
    """Count the shuffle records written by exchanges whose schema includes ``column``."""
    exchanges = find_plan_nodes(plans, "Exchange", column)
    return sum(
        node.metrics().apply("shuffleRecordsWritten").value() for node in exchanges
    )


def get_max_sort_rows(plans, column):
    """Return the largest input row count among sorts whose schema includes ``column``."""

    def count_input_rows(sort_node):
        for node in nodes(sort_node):
            for metric in "numOutputRows", "shuffleRecordsWritten":
                if node.metrics().contains(metric):
                    return node.metrics().apply(metric).value()
        return 0

    return max(map(count_input_rows, find_plan_nodes(plans, "Sort", column)))


def get_scanned_paths(plans):
    """Return the first root path of each Parquet scan."""
    scans = [
        node
        for plan in plans
        for node in nodes(plan)
        if "Scan parquet" in node.nodeName()
    ]
    return [node.relation().location().rootPaths().head().toString() for node in scans]


def count_table_scans(plans, table_name):
    """Count the file scans of ``table_name``, whether from an export or from the store."""
    paths = get_scanned_paths(plans)
    return sum(
        f"/tables/{table_name}/" in path or path.endswith(f"/{table_name}.parquet")
        for path in paths
    )


@pytest.fixture
def history():
    """Return two days of safe readings and one breach that is later corrected."""
    safe_readings = [reading(f"r{n}", 1, at(minutes=-n)) for n in range(1, HISTORY)]
    return [
        *safe_readings,
        reading("breach", 999),
        reading("corrected", 2, received=at(1)),
    ]


@pytest.fixture
def revisions():
    """Return responses that update stored readings, plus one that inserts a new breach."""
    return [response(n, body(at(minutes=2 - n), pm2_5=500)) for n in (1, 3, 4, 5)]


@pytest.fixture
def run(spark, exports, settings, monkeypatch):
    """Provide a function that runs a job, validates its result and returns its executed plans.

    The plans exclude the shuffle the store uses to repartition rows for writing.
    """
    settings({"spark.sql.autoBroadcastJoinThreshold": "4k"})
    for broadcast_fn in joins.fits_broadcast, joins.broadcast_if_small:
        monkeypatch.setattr(broadcast_fn, "__defaults__", (0,))
    dataframe_cls = type(spark.range(0))
    checkpointed_dfs = []
    original_checkpoint = dataframe_cls.checkpoint
    original_write = Store._write

    def checkpoint_spy(df):
        checkpointed_dfs.append(df)
        return original_checkpoint(df)

    def write_spy(store, output, name):
        return original_write(
            store, output._replace(rows=checkpoint(output.rows)), name
        )

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_spy)
    monkeypatch.setattr(Store, "_write", write_spy)

    def run_job(name, tables, **options):
        data_dir = exports(**network(**tables))
        result_df = checkpoint(JOBS[name](spark, data_dir, **options))
        assert bag(result_df) == bag(
            query_duckdb(data_dir, load_sql_definitions()[name])
        )
        assert not result_df.isEmpty()
        return [df._jdf.queryExecution().executedPlan() for df in checkpointed_dfs]

    return run_job


@pytest.mark.parametrize("blocks", [1, 1000])
def test_bloom_filter_split_preserves_rows_even_when_saturated(
    spark, monkeypatch, blocks
):
    monkeypatch.setattr(joins, "MAX_SIEVE_BLOCKS", blocks)
    df = builders.create_df(
        spark, "k bigint", [{"k": k} for k in 2 * [None, *range(2000)]]
    )
    keys_df = builders.create_df(
        spark, "k int", [{"k": k} for k in [None, 7, *range(100)]]
    )
    candidates, unmatched = map(bag, joins.split_by_bloom_filter(df, keys_df))
    assert candidates + unmatched == bag(df)
    assert all(candidates[key] == 2 for key in bag(keys_df))
    assert blocks == 1 or len(candidates) < 110


def test_stream_sync_upserts_without_shuffling_history(run, history, revisions):
    plans = run("stream_sync", {"readings": history, "payloads": revisions}, batches=2)
    assert count_shuffled_rows(plans, "reading_id") < FEW


def test_stream_sync_looks_up_readings_and_ledger_once_per_batch(
    run, history, revisions
):
    second_revision = response(6, body(at(minutes=-1), pm2_5=7))
    plans = run(
        "stream_sync",
        {"readings": history, "payloads": [*revisions, second_revision]},
        batches=2,
    )
    # Besides its lookup, each batch scans both sides of a Bloom filter split to rewrite readings.
    # The plans omit the side of the second batch's rewrite that is copied without a shuffle.
    assert count_table_scans(plans, "readings") == (1 + 2) + (1 + 1)
    # The ledger is scanned once by the second batch and once for the final result.
    assert count_table_scans(plans, "sync_ledger") == 2


def test_feed_refresh_does_not_shuffle_all_new_alerts(run):
    breaches = [reading(f"r{n}", 999, at(minutes=-n)) for n in range(HISTORY)]
    plans = run("stream_breach_feed", {"readings": breaches}, batches=2)
    assert count_shuffled_rows(plans, "alert_id") < FEW


def test_startup_sync_validates_without_shuffling_history(run, history, revisions):
    plans = run("startup_sync", {"readings": history, "payloads": revisions})
    assert count_shuffled_rows(plans, "reading_id") < FEW


def test_startup_sync_shares_table_scans_across_constraint_checks(
    run, history, monkeypatch
):
    monkeypatch.setattr(
        joins.fits_broadcast, "__defaults__", (joins.MAX_BROADCAST_BYTES,)
    )
    readings = [*history, reading("stray", 1, place="nowhere", of="nothing")]
    orphan_alert = builders.alert(
        "stray", "nobody", place="nowhere", of="nothing", rec_id="none"
    )
    alerts = [builders.alert("sound"), orphan_alert]
    paths = get_scanned_paths(
        run("startup_sync", {"readings": readings, "alerts": alerts})
    )
    # Each export is scanned to check foreign keys, to fetch invalid rows and to be written. The
    # readings are scanned once more to hash their keys.
    assert sum(path.endswith("/alerts.parquet") for path in paths) == 3
    assert sum(path.endswith("/readings.parquet") for path in paths) == 4


def test_sync_readings_returns_unchanged_rows_without_shuffling_them(
    run, history, revisions
):
    plans = run("sync_readings", {"readings": history, "payloads": revisions})
    assert count_shuffled_rows(plans, "reading_id") < FEW


def test_alert_fanout_does_not_shuffle_safe_readings(run, history):
    plans = run("alert_fanout", {"readings": history})
    assert count_shuffled_rows(plans, "reading_id") < FEW


def test_sync_alerts_detects_new_breaches_without_shuffling_history(
    run, history, revisions
):
    plans = run("sync_alerts", {"readings": history, "payloads": revisions})
    assert count_shuffled_rows(plans, "reading_id") < FEW


def test_backfill_does_not_shuffle_safe_readings(run, history):
    limit = {
        "pollutant_id": "fine",
        "safe_threshold": builders.level(35),
        "valid_from": at(-999),
    }
    tables = {"readings": history, "limit_history": [{"change_id": 1, **limit}]}
    assert count_shuffled_rows(run("alert_backfill_as_of", tables), "reading_id") < FEW


def test_reading_history_sorts_only_recent_readings(run, history):
    plans = run("reading_history", {"readings": history})
    assert get_max_sort_rows(plans, "reading_id") < FEW


@pytest.mark.parametrize("floors", [2, 1000])
def test_prefilter_preserves_top_n_with_ties_nulls_and_small_groups(
    spark, monkeypatch, floors
):
    monkeypatch.setattr(ranking, "MAX_FLOORS", floors)
    values = {
        0: range(500),
        1: [7] * 50,
        2: [3, *[None] * 50],
        3: [None],
        None: range(-90, 0),
    }
    df = builders.create_df(
        spark, "k int, v int", [{"k": k, "v": v} for k in values for v in values[k]]
    )

    def collect_top_n(candidates_df):
        return bag(
            ranking.get_top_n_per_key(
                candidates_df, ["k"], [candidates_df.v.desc()], 6, "rank"
            )
        )

    assert collect_top_n(ranking.prefilter_top_n(df, ["k"], "v", 6)) == collect_top_n(
        df
    )


def test_running_averages_rank_only_readings_with_multiple_versions(run, history):
    plans = run("stream_city_averages", {"readings": history}, batches=2)
    assert count_shuffled_rows(plans, "reading_id") < FEW


def test_dashboard_sorts_only_latest_readings(run, history):
    plans = run("dashboard_snapshot", {"readings": history})
    assert get_max_sort_rows(plans, "reading_id") < FEW


def test_database_setup_shuffles_only_candidate_duplicates(run, history):
    plans = run("database_setup", {"readings": history})
    assert count_shuffled_rows(plans, "reading_id") < FEW


def test_audit_groups_only_candidate_duplicate_ids(run, history):
    plans = run("stored_table_audit", {"readings": [*history, history[0]]})
    assert count_shuffled_rows(plans, "reading_id") < FEW


def test_current_aqi_sorts_only_latest_readings(run, history):
    plans = run("current_aqi", {"readings": history})
    assert get_max_sort_rows(plans, "reading_id") < FEW


def test_live_status_sorts_only_latest_readings(run, history):
    plans = run("live_status", {"readings": history})
    assert get_max_sort_rows(plans, "reading_id") < FEW


def test_conf_override_persists_until_last_overlapping_job_exits(spark):
    name, value = MAX_OPEN_WRITERS_CONF
    first = setting(spark, name, value)
    second = setting(spark, name, value)
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(name, None) == value
    assert spark.conf.get(name, None) is None


def test_stream_alerts_checkpoints_each_alert_once(spark, exports, monkeypatch):
    dataframe_cls = type(spark.range(0))
    checkpointed_dfs = []
    original_checkpoint = dataframe_cls.checkpoint

    def checkpoint_spy(df):
        checkpointed_dfs.append(original_checkpoint(df))
        return checkpointed_dfs[-1]

    def count_checkpointed_rows(column):
        return sum(df.count() for df in checkpointed_dfs if column in df.columns)

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_spy)
    breaches = [reading(f"r{n}", 999, at(-n)) for n in range(50)]
    alerts_df = JOBS["stream_alerts"](
        spark, exports(**network(readings=breaches)), batches=2
    )
    assert (
        alerts_df.count(),
        count_checkpointed_rows("created_at"),
        count_checkpointed_rows("alert_id"),
    ) == (100, 100, 0)


def test_only_tables_with_sort_order_are_sorted_on_write(spark, exports, history):
    store = open_store(spark, exports(readings=history))
    assert "Sort" in builders.get_executed_plan(
        store.lay_out("readings", store["readings"])
    )
    assert "Sort" not in builders.get_executed_plan(
        store.lay_out("seen_reading_keys", store["readings"])
    )


def test_alert_fanout_ranks_only_breaches_with_multiple_versions(run):
    breaches = [reading(f"r{n}", 999, at(minutes=-n)) for n in range(HISTORY)]
    versions = [
        reading("corrected", 998, received=at(1)),
        reading("safe", 1, at(2)),
        reading("corrected up", 999, at(2), received=at(3)),
        reading("untimed", 999, None),
        reading("untimed too", 999, None),
    ]
    plans = run("alert_fanout", {"readings": [*breaches, *versions]})
    assert get_max_sort_rows(plans, "reading_value") < FEW


def build_full_responses(count):
    """Build responses that each contain a new, safe reading for every pollutant."""
    levels = dict.fromkeys(("pm2_5", "pm10", "no2", "co", "o3", "so2"), 1)
    return [response(10 + n, body(at(1, minutes=n), **levels)) for n in range(count)]


def test_batch_that_saturates_bloom_filter_does_not_shuffle_history(
    run, history, revisions, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_SIEVE_BLOCKS", 1)
    plans = run(
        "sync_alerts",
        {"readings": history, "payloads": revisions + build_full_responses(20)},
    )
    assert count_shuffled_rows(plans, "reading_id") < FEW


def test_sync_alerts_joins_only_incoming_readings_that_may_already_exist(
    run, history, revisions
):
    plans = run(
        "sync_alerts",
        {"readings": history, "payloads": revisions + build_full_responses(200)},
    )
    assert count_shuffled_rows(plans, "first_value") < FEW


def test_backfill_shuffles_each_breach_and_subscription_once(run):
    location_ids = [f"place{n}" for n in range(HISTORY)]
    limit = {
        "pollutant_id": "fine",
        "safe_threshold": builders.level(35),
        "valid_from": at(-999),
    }
    tables = {
        "readings": [
            reading(f"r-{location_id}", 999, place=location_id)
            for location_id in location_ids
        ],
        "subscriptions": [
            builders.subscription_row("ana", location_id, at(-1))
            for location_id in location_ids
        ],
        "limit_history": [{"change_id": 1, **limit}],
    }
    plans = run("alert_backfill_as_of", tables)
    assert (
        count_shuffled_rows(plans, "reading_id")
        == count_shuffled_rows(plans, "user_id")
        == HISTORY
    )


def test_tiled_join_matches_inner_join_with_one_sided_skew(spark):
    counts = {
        "left": (30, 2),
        "right": (2, 30),
        "a": (30, 0),
        "b": (0, 30),
        None: (30, 30),
    }
    left_df, right_df = (
        builders.create_df(
            spark, ddl, [(k, n) for k in counts for n in range(counts[k][side])]
        )
        for side, ddl in enumerate(["k string, a int", "k string, b int"])
    )
    assert bag(joins.tiled_join(left_df, right_df, "k", "a", "b", tile=10)) == bag(
        left_df.join(right_df, "k")
    )


def test_database_setup_checks_foreign_keys_without_shuffling_rows(run):
    names = [f"name{n}" for n in range(HISTORY)]
    tables = {
        "locations": [builders.location(name) for name in names[2:]],
        "app_users": [builders.user(name) for name in names[:-2]],
        "readings": [reading(name, 1, place=name) for name in names],
        "alerts": [
            builders.alert(str(name), name, place=name) for name in [*names, None]
        ],
    }
    plans = run("database_setup", tables)
    assert count_shuffled_rows(plans, "reading_id") < FEW
    assert count_shuffled_rows(plans, "alert_id") < FEW


def build_distinct_records(count):
    """Build flat records whose values are unique within each column."""
    columns = get_column_names("flat_records")
    return [
        {**dict.fromkeys(columns, f"v{n}"), "reading_value": n} for n in range(count)
    ]


@pytest.mark.parametrize("count, tasks", [(100, 11), (300, 31)])
def test_dependency_discovery_scales_partitions_with_combination_count(
    run, monkeypatch, count, tasks
):
    monkeypatch.setattr(normalization, "COMBINATIONS_PER_TASK", 10 * 55)
    plans = run("dependency_discovery", {"flat_records": build_distinct_records(count)})
    for column in "cells", "a_value":
        assert [
            node.numPartitions() for node in find_plan_nodes(plans, "Exchange", column)
        ] == [tasks]


def test_dependency_discovery_shuffles_unique_values_once(run):
    plans = run("dependency_discovery", {"flat_records": build_distinct_records(FEW)})
    assert count_shuffled_rows(plans, "value") == FEW * len(
        get_column_names("flat_records")
    )


@pytest.mark.parametrize("frequent", ["'ana'", "string(null)"])
def test_dependency_discovery_rebalances_skewed_values(spark, frequent):
    df = spark.range(HISTORY).selectExpr(
        f"if(id % 2 = 0, {frequent}, string(id)) as name", "id"
    )
    rebalanced_df, _ = normalization._rebalance_rows(df, rows_per_task=100)
    partition_sizes = bag(
        rebalanced_df.selectExpr("spark_partition_id() as task")
    ).values()
    assert sum(partition_sizes) == HISTORY
    assert max(partition_sizes) < FEW
