"""Tests for the command-line interface."""

from datetime import date
from pathlib import Path

import pytest

from landfall.cli import build_parser, main
from landfall.jobs import JOBS
from tests.fleet import TARGET_URL, SOURCE_URL, make_user


@pytest.mark.parametrize("name", JOBS)
def test_every_job_prints_help(name, capsys):
    with pytest.raises(SystemExit) as exit_info:
        build_parser().parse_args([name, "--help"])
    assert exit_info.value.code == 0 and "--data-dir" in capsys.readouterr().out


def test_readme_lists_every_job():
    readme = (Path(__file__).parent.parent / "README.md").read_text()
    assert [name for name in JOBS if f"| `{name}` |" not in readme] == []


def test_flags_are_parsed_as_job_parameter_types():
    parser = build_parser()
    stale_args = parser.parse_args(
        "stale_tables --data-dir d --as-of 2024-05-06 --days 7".split()
    )
    assert (stale_args.as_of, stale_args.days) == (date(2024, 5, 6), 7)
    scan_args = parser.parse_args(
        "scan_commit_logs --data-dir d --log-dirs a b".split()
    )
    assert scan_args.log_dirs == ["a", "b"] and "time_source" not in scan_args


def test_job_saves_result_and_overwrites_report_only_with_replace_flag(
    spark, fleet, tmp_path, capsys
):
    fleet.listing(SOURCE_URL, "users", [make_user("ann")])
    command = [
        "validate_users",
        "--data-dir",
        fleet.write(),
        "--source",
        SOURCE_URL,
        "--target",
        TARGET_URL,
    ]
    command += ["--output-dir", str(tmp_path / "out")]
    assert main([*command, "--save", str(tmp_path / "csv"), "--format", "csv"]) == 0
    assert spark.read.csv(str(tmp_path / "csv"), header=True).first().userName == "ann"
    assert main(command) == 1
    captured = capsys.readouterr()
    assert "ann" in captured.out and "holds a finished report" in captured.err
    assert main([*command, "--replace"]) == 0
