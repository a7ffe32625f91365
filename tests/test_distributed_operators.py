"""Test skew-handling operators against Python references by forcing them to split small groups."""

import itertools
import math
import random
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hazeline.operators import normalization
from hazeline.operators.graph import LINKS_PER_BATCH, connected_components
from hazeline.operators.joins import tiled_join
from hazeline.operators.proximity import (
    EARTH_RADIUS_KM,
    SAMPLE_POINTS_PER_CELL,
    cluster_by_distance,
)
from hazeline.operators.ranking import (
    get_max_rows_per_key,
    with_global_row_number,
    get_top_n_per_key,
)
from hazeline.operators.running import (
    apply_per_series,
    with_running_aggregates,
    compute_time_boundaries,
)
from tests.builders import at, bag, collect_by_key, to_epoch_seconds, create_df


def collect_groups(labels):
    groups = defaultdict(set)
    for member, label in labels.items():
        groups[label].add(member)
    return {frozenset(group) for group in groups.values()}


def compute_reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return set(components.values())


@pytest.mark.parametrize("per_task", [1, 100, LINKS_PER_BATCH])
def test_connected_components_on_chain_star_and_random_graphs(
    spark, settings, per_task
):
    rng = random.Random(1)
    edges = [(f"chain{n:04d}", f"chain{n + 1:04d}") for n in range(1500)]
    edges += [("", f"ray{n}") for n in range(800)]
    edges += [tuple(map(str, rng.sample(range(300), 2))) for _ in range(160)] * 2
    edges_df = create_df(
        spark, "one string, other string", rng.sample(edges, len(edges))
    )
    settings(
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": str(
                min(10 * per_task, 10_000)
            )
        }
    )
    components_df = connected_components(edges_df, per_task)
    expected = compute_reference_components(itertools.chain(*edges), edges)
    assert (
        collect_groups(collect_by_key(components_df, "node", "component")) == expected
    )


def haversine_km(point_a, point_b):
    lat_a, lon_a, lat_b, lon_b = map(math.radians, [*point_a, *point_b])
    lat_term = math.sin((lat_a - lat_b) / 2) ** 2
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_a - lon_b) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * math.asin(min(1, math.sqrt(lat_term + lon_term)))


@pytest.mark.parametrize("witnesses", [1, SAMPLE_POINTS_PER_CELL])
def test_clusters_match_all_pairs_reference(spark, witnesses):
    rng = random.Random(2)

    def generate_points_near(latitude, longitude, spread, count):
        for _ in range(count):
            lon = longitude + rng.uniform(-spread, spread)
            yield latitude + rng.uniform(-spread, spread), (lon + 180) % 360 - 180

    points = [
        *generate_points_near(10, 180, 1.2, 150),
        *[(rng.uniform(89.3, 90), rng.uniform(-180, 180)) for _ in range(30)],
        *[(-90.0, 0.0), (-90.0, 120.0), (5.0, 5.0), (5.0, 5.0)],
        # Three dense groups in a line: the first gap is just within 25 km, the second just over.
        *[
            point
            for lon in (40, 40.24, 40.487)
            for point in generate_points_near(0, lon, 0.01, 90)
        ],
    ]
    rows = [(point_id, *point) for point_id, point in enumerate(points)]
    points_df = create_df(spark, "place int, latitude double, longitude double", rows)
    pairs = itertools.combinations(range(len(points)), 2)
    edges = [(a, b) for a, b in pairs if haversine_km(points[a], points[b]) <= 25]
    clusters = collect_by_key(
        cluster_by_distance(points_df, 25, witnesses), "place", "cluster"
    )
    assert collect_groups(clusters) == compute_reference_components(
        range(len(points)), edges
    )


def test_tiled_join_returns_all_matches_and_spreads_hot_key(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    left = [("hot", n) for n in range(200)] + [
        ("cold", 200),
        ("alone", 201),
        (None, 202),
    ]
    right = [("hot", n) for n in range(150)] + [("cold", 0), ("cold", 1), (None, 2)]
    input_dfs = create_df(spark, "k string, a int", left), create_df(
        spark, "k string, b int", right
    )
    joined_df = tiled_join(*input_dfs, "k", "a", "b", tile=10)
    expected = [
        (k, a, b)
        for k, a in left
        for right_key, b in right
        if k is not None and k == right_key
    ]
    assert bag(joined_df, "k", "a", "b") == Counter(expected)
    assert (
        max(bag(joined_df.select(F.spark_partition_id())).values()) < len(expected) / 4
    )


def test_max_rows_per_key_keeps_all_ties_without_partition_skew(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(0, 6000, numPartitions=24).selectExpr("id", "id % 2 as k")
    scored_df = df.selectExpr("*", "if(k = 0, id % 3, id) as score")
    max_rows_df = get_max_rows_per_key(scored_df, ["k"], "score")
    assert bag(max_rows_df, "id") == Counter((n,) for n in [*range(2, 6000, 6), 5999])
    assert max(bag(max_rows_df.select(F.spark_partition_id())).values()) < 400


def test_global_row_numbers_span_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [(None if n % 3 == 0 else n % 17, n) for n in range(999)]
    order_by = [F.desc_nulls_last("k"), "n"]
    numbered_df = with_global_row_number(
        create_df(spark, "k int, n int", rows), order_by, "place"
    )
    sorted_rows = sorted(
        rows, key=lambda row: (1 if row[0] is None else -row[0], row[1])
    )
    assert collect_by_key(numbered_df, "place", "k", "n") == dict(
        enumerate(sorted_rows, start=1)
    )
    assert numbered_df.rdd.getNumPartitions() == 8


@hypothesis_settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(
    rows=st.lists(
        st.tuples(st.sampled_from("ab"), st.integers(0, 9), st.integers(-5, 5))
    ),
    cuts=st.sets(st.integers(-1, 10)),
    backwards=st.booleans(),
)
def test_running_totals_are_independent_of_time_boundaries(
    spark, rows, cuts, backwards
):
    events = [(series, at(hour), amount) for series, hour, amount in rows]
    events_df = create_df(
        spark, "series string, moment timestamp_ntz, amount bigint", events
    )
    boundaries = [float(to_epoch_seconds(at(hour))) for hour in sorted(cuts)]
    totals_df = with_running_aggregates(
        events_df, ["series"], "moment", boundaries, {"amount": F.sum}, backwards
    )

    def compute_running_total(series, timestamp):
        window_rows = [
            row
            for row in events
            if (row[1] >= timestamp if backwards else row[1] <= timestamp)
        ]
        return sum(
            amount for row_series, _, amount in window_rows if row_series == series
        )

    assert bag(totals_df) == Counter(
        (*row[:2], compute_running_total(*row[:2])) for row in events
    )


def test_apply_per_series_isolates_only_long_series_and_preserves_rows(spark):
    df = spark.range(90_000).selectExpr("if(id % 3 = 0, -1, id % 1000) as series")

    def flag_long_series(series_df, sample):
        return series_df.withColumn("long", F.lit(sample is not None))

    flagged_df = apply_per_series(
        df.withColumn("time", F.lit(0)), ["series"], "time", flag_long_series
    )
    counts_df = flagged_df.groupBy(F.col("series") == -1, "long").count()
    assert set(bag(counts_df)) == {(True, True, 30_000), (False, False, 60_000)}


def test_time_boundaries_balance_skewed_timestamps(spark):
    timestamps = [at(-24 * n) for n in range(400)] + [at(seconds=n) for n in range(400)]
    boundaries = compute_time_boundaries(
        create_df(spark, "moment timestamp_ntz", zip(timestamps)), F.col("moment")
    )
    bucket_sizes = Counter(
        sum(boundary <= to_epoch_seconds(ts) for boundary in boundaries)
        for ts in timestamps
    )
    assert max(bucket_sizes.values()) < 1.3 * len(timestamps) / 8


def test_large_top_n_for_hot_key_is_ranked_in_two_stages(spark):
    df = spark.range(0, 9000, numPartitions=4).selectExpr("id", "id < 5 as k")
    top_n_df = get_top_n_per_key(df, ["k"], [F.desc("id")], 1500, "place")
    expected = {9000 - n: n for n in range(1, 1501)} | {5 - n: n for n in range(1, 6)}
    assert collect_by_key(top_n_df, "id", "place") == expected


@pytest.mark.parametrize("count", [0, 60])
def test_dependency_discovery_handles_nulls_blanks_and_duplicates(
    spark, monkeypatch, count
):
    monkeypatch.setattr(normalization, "COMBINATIONS_PER_TASK", 50)
    rng = random.Random(5)
    columns = ["id", "text", "group_no", "unset"]
    texts = [None, "", " ", "a", "A", "á", "null"]
    rows = [(str(n), rng.choice(texts), rng.randrange(25), None) for n in range(count)]
    rows += rows[:20] + rows[:1] * 30 + [(None,) * 4] * (count // 10)
    expected = Counter()
    for left, right in itertools.permutations(range(4), 2):
        value_counts = defaultdict(Counter)
        for row in rows:
            if row[left] is not None:
                value_counts[row[left]][row[right]] += 1
        row_count = sum(dependents.total() for dependents in value_counts.values())
        conflicts = sum(len(dependents) > 1 for dependents in value_counts.values())
        violations = row_count - sum(
            max(dependents.values()) for dependents in value_counts.values()
        )
        expected[
            columns[left],
            columns[right],
            row_count,
            conflicts,
            violations,
            violations == 0,
        ] = 1
    df = create_df(spark, "id string, text string, group_no int, unset string", rows)
    assert bag(normalization.discover_dependencies(df)) == expected
