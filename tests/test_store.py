"""Tests for the Parquet table store, including atomic commits and concurrent writers."""

import random
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from threading import Barrier
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from hazeline import session
from hazeline.operators.readings import compute_upserts
from hazeline.plans.loading import rewrite_table
from hazeline.sources import parts
from hazeline.sources.merging import plan_append, plan_merge, plan_upsert
from hazeline.sources.store import (
    STORE_DIR_SETTING,
    USER_BUCKETS_SETTING,
    TableWrite,
    open_store,
    open_tables,
)
from tests.builders import (
    at,
    bag,
    collect_by_key,
    subscription_row,
    reading,
    table,
    user,
)


def values(df):
    return collect_by_key(df, "reading_id", "reading_value")


def test_published_folders_contain_full_table_after_each_write(
    spark, exports, store_dir
):
    rng = random.Random(3)
    timestamps = {
        f"r{n}": rng.choice([None, at(0), at(-30), at(-90)]) for n in range(12)
    }
    expected = {"r0": 0, "r1": 0}

    def make_rows(ids, value):
        return [reading(key, value, timestamps[key]) for key in ids]

    store = open_store(spark, exports(readings=make_rows(expected, 0)), store_dir)
    for step in range(1, 9):
        write_ids, extra_ids, delete_ids = (
            [key] for key in rng.sample(sorted(timestamps), 3)
        )
        if step % 2:
            write_ids = [key for key in write_ids + extra_ids if key not in expected]
            store.publish(
                plan_append(
                    store,
                    "readings",
                    table(spark, "readings", make_rows(write_ids, step)),
                )
            )
        else:
            changes = [
                table(spark, "readings", make_rows(ids, step))
                for ids in (write_ids, delete_ids)
            ]
            store.publish(plan_merge(store, "readings", *changes))
            expected.pop(*delete_ids, None)
        expected |= dict.fromkeys(write_ids, step)
        folders = open_tables(spark, store_dir).folders("readings")
        assert all(store_dir in folder for folder in folders)
        assert values(spark.read.parquet(*folders)) == expected


def test_publish_is_atomic_on_partial_failure(spark, exports, store_dir):
    data_dir = exports(readings=[reading("old", 1)], app_users=[user("ana")])
    store = open_store(spark, data_dir, store_dir)
    failing_df = store["app_users"].withColumn(
        "email", F.raise_error("disk full").cast("string")
    )
    with pytest.raises(PySparkException, match="disk full"):
        store.publish(
            plan_append(
                store, "readings", table(spark, "readings", [reading("new", 2)])
            ),
            TableWrite("app_users", failing_df),
        )
    reopened = open_store(spark, data_dir, store_dir)
    assert reopened.version == 0
    assert values(reopened["readings"]) == {"old": 1}


def test_exactly_one_concurrent_publish_succeeds(spark, exports, store_dir):
    data_dir, barrier = exports(), Barrier(3)

    def try_publish(name):
        store = open_store(spark, data_dir, store_dir)
        barrier.wait()
        try:
            store.publish(batch=(name, 0))
        except FileExistsError:
            return False
        return True

    with ThreadPoolExecutor(3) as pool:
        for trial in range(40):
            names = [f"{trial}-{job}" for job in range(3)]
            succeeded, snapshot = list(pool.map(try_publish, names)), open_tables(
                spark, store_dir
            )
            assert sum(succeeded) == 1
            assert [snapshot.has_batch(name, 0) for name in names] == succeeded


def test_retry_after_write_conflict_loses_no_data(spark, exports, store_dir):
    def append_reading(store, key):
        store.publish(
            plan_append(store, "readings", table(spark, "readings", [reading(key, 1)]))
        )

    data_dir = exports()
    first_writer, second_writer = (
        open_store(spark, data_dir, store_dir) for _ in range(2)
    )
    append_reading(first_writer, "a")
    with pytest.raises(FileExistsError, match="run again"):
        append_reading(second_writer, "b")
    append_reading(second_writer.reopened(), "b")
    assert values(open_tables(spark, store_dir)["readings"]) == {"a": 1, "b": 1}


def test_reads_and_merges_prune_date_partitions(spark, exports, store_dir):
    history = [
        reading("old", 1, at(-72)),
        reading("new", 2, at(-1)),
        reading("untimed", 3, None),
    ]
    store = open_store(spark, exports(readings=history), store_dir)
    files_before = set(store.save("readings", store["readings"]).inputFiles())
    old_df = store.read("readings", [at(-72).date()])
    recent_df = store.read_since("readings", at(-2))
    assert (values(old_df), len(old_df.inputFiles())) == ({"old": 1}, 1)
    assert (values(recent_df), len(recent_df.inputFiles())) == ({"new": 2}, 1)

    store.publish(
        plan_merge(
            store, "readings", table(spark, "readings", [reading("new", 9, at(-1))])
        )
    )
    assert values(store["readings"]) == {"old": 1, "new": 9, "untimed": 3}
    assert files_before - set(store["readings"].inputFiles()) == set(
        recent_df.inputFiles()
    )


def test_upsert_appends_to_insert_only_partitions(spark, exports, store_dir):
    history = [reading("old", 1, at(-72)), reading("new", 2, at(-1))]
    store = open_store(spark, exports(readings=history), store_dir)
    store.save("readings", store["readings"])

    def files_replaced_by(*incoming):
        files_before = set(store["readings"].inputFiles())
        upserts_df = compute_upserts(
            store["readings"], table(spark, "readings", incoming)
        )
        store.publish(plan_upsert(store, "readings", upserts_df))
        return files_before - set(store["readings"].inputFiles())

    last_day_files = set(store.read("readings", [at(-1).date()]).inputFiles())
    assert not files_replaced_by(reading("late", 3, at(-71)))
    assert (
        files_replaced_by(reading("later", 4, at(-70)), reading("again", 9, at(-1)))
        == last_day_files
    )
    assert bag(store["readings"], "reading_id", "reading_value") == Counter(
        [("old", 1), ("late", 3), ("later", 4), ("new", 9)]
    )


def test_upsert_is_idempotent_with_null_key_columns(spark, exports, store_dir):
    rows = [
        reading("untimed", 1, None),
        reading("unplaced", 2, place=None),
        reading("whole", 3),
    ]
    store = open_store(spark, exports(), store_dir)
    incoming_df = table(spark, "readings", rows)
    for _ in range(2):
        store.publish(
            plan_upsert(
                store, "readings", compute_upserts(store["readings"], incoming_df)
            )
        )
        assert bag(store["readings"]) == bag(incoming_df)


def test_merge_replaces_one_user_bucket_and_rewrite_compacts_appends(
    spark, exports, store_dir
):
    rows = [subscription_row(f"user{n}", "north") for n in range(200)]
    store = open_store(spark, exports(subscriptions=rows), store_dir)
    files_before = set(store.save("subscriptions", store["subscriptions"]).inputFiles())
    first_row_df = table(spark, "subscriptions", rows[:1])
    store.publish(plan_merge(store, "subscriptions", deletes=first_row_df))
    store.publish(plan_append(store, "subscriptions", first_row_df))
    assert len(files_before - set(store["subscriptions"].inputFiles())) == 1
    compacted_df = rewrite_table(spark, store_dir, "subscriptions")
    assert len(compacted_df.inputFiles()) == parts.USER_BUCKETS
    assert bag(compacted_df) == bag(table(spark, "subscriptions", rows))


def test_bucket_count_is_fixed_at_first_write(spark, exports, store_dir, settings):
    rows = [subscription_row(f"user{n}", "north") for n in range(200)]
    store = open_store(spark, exports(subscriptions=rows), store_dir)
    settings({USER_BUCKETS_SETTING: "0"})
    with pytest.raises(ValueError, match="at least 1"):
        store.save("subscriptions", store["subscriptions"])
    settings({USER_BUCKETS_SETTING: "5"})
    assert len(store.save("subscriptions", store["subscriptions"]).inputFiles()) == 5

    settings({USER_BUCKETS_SETTING: "23"})
    reopened = open_store(spark, store_dir)
    reopened.publish(
        plan_merge(
            reopened, "subscriptions", deletes=table(spark, "subscriptions", rows[:3])
        )
    )
    assert len(reopened["subscriptions"].inputFiles()) == 5
    assert bag(reopened["subscriptions"]) == bag(
        table(spark, "subscriptions", rows[3:])
    )


def test_default_store_dir_is_read_from_config(spark, exports, store_dir, settings):
    settings({STORE_DIR_SETTING: store_dir})
    assert open_store(spark, exports()).root.endswith(store_dir)


@pytest.mark.parametrize("count", [0, 3, parts.MAX_RANGES + 5])
def test_read_by_dates_returns_exactly_the_matching_rows(spark, exports, count):
    history = [
        reading(str(n), n, at(-12 * n, microseconds=-(n % 3))) for n in range(200)
    ]
    dates = [at(-48 * n).date() for n in range(count)]
    actual_df = open_tables(spark, exports(readings=history)).read("readings", dates)
    expected = {
        row["reading_id"] for row in history if row["reading_time"].date() in dates
    }
    assert set(values(actual_df)) == expected


def test_writes_do_not_modify_exports_or_earlier_versions(spark, exports):
    data_dir = exports(readings=[reading("a", 1)])
    original_contents = {path: path.read_bytes() for path in Path(data_dir).iterdir()}
    store = open_store(spark, data_dir)
    snapshot_df = store.save(
        "readings", store["readings"].withColumn("reading_value", F.lit(2))
    )
    store.save("readings", snapshot_df.limit(0))
    assert values(snapshot_df) == {"a": 2}
    assert store["readings"].isEmpty()
    assert {
        path: path.read_bytes() for path in Path(data_dir).iterdir()
    } == original_contents
    assert session.get_shared_dir(spark) in store.root


def test_store_cannot_be_used_as_source_of_another_store(
    spark, exports, store_dir, tmp_path
):
    store = open_store(spark, exports(), store_dir)
    store.save("notes", spark.range(1))
    assert open_store(spark, store_dir).root == store.root
    with pytest.raises(ValueError, match="store already"):
        open_store(spark, store_dir, str(tmp_path / "other"))


def session_without_shared_folder(master):
    dirs = [None]
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: dirs[-1], setCheckpointDir=dirs.append
    )
    return SimpleNamespace(conf={}, sparkContext=context)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_dir(session_without_shared_folder(master))


def test_local_session_creates_and_reuses_temp_shared_dir():
    local_session = session_without_shared_folder("local[2]")
    shared_dir = session.get_shared_dir(local_session)
    assert Path(shared_dir).is_dir()
    assert session.get_shared_dir(local_session) == shared_dir
