"""Check job output against results computed by hand, independently of the jobs' SQL."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest

from hazeline.catalog import JOBS
from tests.builders import bag, network, write_exports
from tests.worked_examples import EXAMPLES, FILTERED_EXAMPLES

CASES = {
    (name, "true"): example for name, example in EXAMPLES.items()
} | FILTERED_EXAMPLES

# A job on small tables leaves most cores idle, so run several concurrently.
MAX_CONCURRENT_JOBS = 6


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Yield a mapping from each selected test case to a future of its result rows."""

    def run_case(case, export_dir):
        (job_name, condition), example = case, CASES[case]
        result_df = JOBS[job_name](
            spark, write_exports(export_dir, network(**example.tables))
        )
        return bag(result_df.where(condition), *example.columns.split())

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [item.callspec.params["case"] for item in selected_tests]
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        yield {
            case: pool.submit(run_case, case, tmp_path_factory.mktemp("exports"))
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids=lambda case: case[0])
def test_job_output_matches_expected_rows(results, case):
    assert results[case].result() == Counter(CASES[case].rows)
