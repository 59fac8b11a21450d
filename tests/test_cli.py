"""End-to-end CLI tests using synthetic CSV data."""

import pytest

from shoppulse import cli
from shoppulse.plans.catalog import all_plans
from shoppulse.sinks.tables import read_output
from shoppulse.sources.feeds import BEHAVIOR
from tests.support import add_file, rows_of


def run(command: str) -> None:
    cli.main(command.split())


def test_every_job_and_query_supports_help(capsys):
    parser = cli.build_parser()
    commands = {
        "stream": cli.STREAM_JOBS,
        "batch": cli.BATCH_JOBS,
        "query": all_plans(),
    }
    for command, jobs in commands.items():
        for args in [[], *([job.__name__] for job in jobs)]:
            with pytest.raises(SystemExit, match="0"):
                parser.parse_args([command, *args, "--help"])
    assert "--slide-s" in capsys.readouterr().out


def test_streaming_job_accepts_csv_input_and_parameters(spark, tmp_path):
    (tmp_path / "clicks.csv").write_text(
        "1,2,north,a,1\n1,2,north,a,2\n1,2,north,a,3\n"
    )
    run(
        f"stream province_ad_clicks --clicks {tmp_path}/clicks.csv --format text"
        f" --output {tmp_path}/out --limit 3 --size-s 10 --slide-s 5"
    )
    counts = read_output(spark, f"{tmp_path}/out/counts")
    assert rows_of(counts) == [("north", 5, 2), ("north", 10, 2)]
    blacklist = read_output(spark, f"{tmp_path}/out/blacklist")
    assert rows_of(blacklist.select("ad_id", "ts")) == [(2, 3)]


def test_raw_files_are_received_loaded_and_streamed(spark, tmp_path):
    (tmp_path / "views.csv").write_text("1,2,3,pv,4\nbroken\n1,2,3,pv,5\n")
    delivery_dir = tmp_path / "delivery"
    typed_dir = tmp_path / "typed"
    run(
        f"batch receive_files --path {tmp_path}/views.csv --target {delivery_dir} --feed-name behavior"
    )
    run(
        f"batch load_csv_feed --delivery {delivery_dir} --target {typed_dir} --feed-name behavior"
    )
    run(
        f"stream page_views --behavior {typed_dir}/user_behavior.parquet --output {tmp_path}/out"
    )
    assert rows_of(read_output(spark, f"{tmp_path}/out/counts")) == [(3600, 2)]
    run(f"query page_views --data-dir {typed_dir} --output {tmp_path}/result")
    assert rows_of(read_output(spark, f"{tmp_path}/result")) == [(3600, 2)]


def test_query_prints_results_when_no_output_is_given(spark, tmp_path, capsys):
    add_file(tmp_path, BEHAVIOR, [(1, 1, 1, 1, "pv", 5)])
    run(f"query unique_visitors --data-dir {tmp_path}")
    assert "3600" in capsys.readouterr().out
    run(f"show {BEHAVIOR.path(str(tmp_path))}")
    assert "category_id" in capsys.readouterr().out
