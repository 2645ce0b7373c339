"""End-to-end tests for the command-line interface."""

import pyarrow.parquet as pq
import pytest

from adgauge.cli import main
from tests.rows import make_arrow_table, timestamp_at, values


def run_cli(command: str) -> None:
    main(command.split())


def test_stream_processes_available_data_and_stops(spark, tmp_path):
    (tmp_path / "ad_stats").mkdir()
    pq.write_table(
        make_arrow_table("ad_stats", [{}]), tmp_path / "ad_stats" / "load.parquet"
    )
    run_cli(f"stream latest_ad_loads --landing {tmp_path} --output {tmp_path}/job")
    run_cli(f"export {tmp_path}/job/result --output {tmp_path}/plain")
    assert values(spark.read.parquet(f"{tmp_path}/plain"), "pressure") == [10]


def test_query_parameters_are_parsed_and_validated(spark, awkward_dir, tmp_path):
    run_cli(
        f"query custom_pressure_grid --data {awkward_dir} --set pressures=7,-3 --output {tmp_path}"
    )
    assert set(
        values(spark.read.parquet(str(tmp_path)), "slot", "candidate_pressure")
    ) == {(1, 7), (2, -3)}
    with pytest.raises(SystemExit, match="cutoff"):
        run_cli(f"query as_of_run --data {awkward_dir} --set when=2026-01-01")


def test_list_prints_query_descriptions(capsys):
    run_cli("list")
    assert (
        "price_periods                  The raw price observations"
        in capsys.readouterr().out
    )
