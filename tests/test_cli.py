"""Test the command-line interface."""

import json
from pathlib import Path

import pytest

from lineloom import cli
from lineloom.jobs import all_jobs, file_jobs
from lineloom.plans import quality
from lineloom.streaming import scheduler_tail
from tests.compare import collect_sorted_rows


def parsed(line: str) -> dict:
    return vars(cli.build_parser().parse_args(line.split()))


def test_readme_lists_every_job():
    readme = (Path(__file__).parent.parent / "README.md").read_text(encoding="utf-8")
    assert [
        name for name in file_jobs() | all_jobs() if f"| `{name}` |" not in readme
    ] == []


def test_option_types_match_job_parameter_types():
    assert parsed(
        "stream_scheduler_tail --data-dir in --page-records 30 --stop-at-bad"
    ) == {
        "job": scheduler_tail.stream_scheduler_tail,
        "data_dir": "in",
        "page_records": 30,
        "stop_at_bad": True,
    }
    assert parsed("describe_tables --data-dir in --tables a b") == {
        "job": quality.describe_tables,
        "data_dir": "in",
        "tables": ["a", "b"],
    }


@pytest.mark.parametrize(
    "line",
    ["", "no_such_job", "run_state", "scheduler_log_events --data-dir in --after x"],
)
def test_rejects_invalid_commands(line):
    with pytest.raises(SystemExit, match="2"):
        parsed(line)


def test_job_prints_or_writes_result(tables, tmp_path, capsys):
    tables.add("sizes", [(1,), (None,)], "k int")
    (tmp_path / "suite").write_text(
        json.dumps([{"expectation_type": "not_null", "kwargs": {"column": "k"}}])
    )
    command = [
        "quality_suite_run",
        "--data-dir",
        tables.data_dir,
        "--table",
        "sizes",
        "--suite",
        f"{tmp_path}/suite",
    ]
    cli.main(command, tables.spark)
    assert "observed" in capsys.readouterr().out
    cli.main([*command, "--result", f"{tables.output_dir}/result"], tables.spark)
    assert collect_sorted_rows(tables.stored("result")) == [(1, "k", 1.0, False)]
