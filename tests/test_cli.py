"""Test the command-line interface."""

from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from hazeline import cli
from hazeline.catalog import JOBS
from hazeline.sources.store import STORE_DIR_SETTING
from tests.builders import at, bag, network, reading, to_multiset, write_table


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch, settings, store_dir):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    settings({STORE_DIR_SETTING: store_dir})


def test_help_lists_all_jobs():
    assert set(JOBS) <= set(cli.build_parser().format_help().split())


def test_options_are_parsed_as_declared_types():
    args = cli.build_parser().parse_args(
        ["readings_above_level", "data", "--level", "7.5"]
    )
    assert (args.level, args.pollutant_id) == (Decimal("7.5"), None)


def test_result_is_written_to_output_path(exports, tmp_path):
    data_dir = exports(readings=[reading("old", 1, at(-30)), reading("new", 2, at(-3))])
    output = tmp_path / "recent"
    cli.main(
        [
            "recent_readings",
            data_dir,
            "--now",
            at().isoformat(),
            "--output",
            str(output),
        ]
    )
    assert bag(pq.read_table(output), "reading_id") == to_multiset(("new",))


def test_streaming_job_can_run_once(exports, store_dir, tmp_path, capsys):
    write_table(tmp_path / "landing/first.parquet", "readings", [reading("r", 12.34)])
    dir_args = ["--landing-dir", str(tmp_path / "landing"), "--store-dir", store_dir]
    cli.main(["follow_hourly_levels", exports(**network()), *dir_args, "--once"])
    cli.main(["scan_table", store_dir, "--table", "hourly_levels"])
    assert "12.340000" in capsys.readouterr().out
