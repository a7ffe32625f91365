"""Tests that each job with a SQL definition returns exactly the same rows and column types."""

import random
from concurrent.futures import ThreadPoolExecutor

import pytest

from hazeline.catalog import JOBS, get_table_jobs
from hazeline.definitions import load_sql_definitions
from tests.awkward import generate_edge_case_tables
from tests.builders import (
    query_duckdb,
    at,
    bag,
    get_executed_plan,
    reading,
    write_exports,
)

DEFINITIONS = load_sql_definitions()

# Physical operators that compare every pair of rows or run row-at-a-time Python UDFs.
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)

# A job on small tables leaves most cores idle, so run several concurrently.
MAX_CONCURRENT_JOBS = 6


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def data_dir(request, tmp_path_factory):
    if request.param == "sample":
        return str(request.getfixturevalue("sample_data") / "sf0.01")
    tables = generate_edge_case_tables(seed=1) if request.param == "awkward" else {}
    return write_exports(tmp_path_factory.mktemp(request.param), tables)


@pytest.fixture(scope="module")
def runs(request, spark, data_dir):
    """Submit the jobs selected for testing and yield their (plan, rows) futures by job name."""

    def run_job(name):
        result_df = JOBS[name](spark, data_dir)
        return get_executed_plan(result_df), result_df.toArrow()

    selected_tests = [
        item for item in request.session.items if "runs" in item.fixturenames
    ]
    job_names = dict.fromkeys(item.callspec.params["name"] for item in selected_tests)
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        yield {name: pool.submit(run_job, name) for name in job_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", DEFINITIONS)
def test_job_matches_sql_definition(runs, data_dir, name):
    (plan, actual), expected = runs[name].result(), query_duckdb(
        data_dir, DEFINITIONS[name]
    )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert bag(actual) == bag(expected)
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


@pytest.mark.parametrize(
    "name", ["rolling_day_average", "breach_episodes", "daily_health_report"]
)
def test_split_skewed_series_matches_sql_definition(spark, exports, name):
    tables = generate_edge_case_tables(seed=1)
    rng = random.Random(7)
    for number in range(2000):
        minute = rng.randrange(-4000, 0, 2)
        value = rng.randint(36, 99) if -3000 < minute < -1200 else rng.randint(0, 60)
        tables["readings"].append(
            reading(f"dense{number}", value, at(minutes=minute), "a", "p1")
        )
    data_dir = exports(**tables)
    result_df = JOBS[name](spark, data_dir)
    assert bag(result_df) == bag(query_duckdb(data_dir, DEFINITIONS[name]))


@pytest.mark.parametrize("name", sorted(set(get_table_jobs()) - set(DEFINITIONS)))
def test_job_without_definition_accepts_empty_tables(spark, exports, name):
    assert JOBS[name](spark, exports()).collect() == []
