"""Tests for the command-line interface."""

import json
from datetime import date
from pathlib import Path

import pytest

from hailstone import cli
from hailstone.catalog import JOBS


def parse_command(command):
    return cli.build_parser().parse_args(command.split())


def test_help_describes_every_job(capsys):
    parser = cli.build_parser()
    top_level_help = "".join(parser.format_help().split())
    for name, job in JOBS.items():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert "".join(job.__doc__.split()) in "".join(capsys.readouterr().out.split())
        assert "".join(job.__doc__.splitlines()[0].split()) in top_level_help


def test_option_types_and_defaults_match_job_signature():
    args = parse_command(
        "land_all_sources data --first-day 2025-02-03 --lat 1.5 --no-pois"
    )
    assert (args.first_day, args.lat, args.pois) == (date(2025, 2, 3), 1.5, False)
    assert (args.last_month, args.permits, args.warehouse_dir) == (
        "2024-01",
        True,
        None,
    )


@pytest.mark.parametrize(
    "command",
    ["daily_run data", "daily_run data --run-date tomorrow", "weekly_run data"],
)
def test_requires_valid_job_name_and_run_date(command):
    with pytest.raises(SystemExit, match="2"):
        parse_command(command)


def test_job_runs_with_rules_file_and_does_not_overwrite_output(
    spark, awkward_dir, tmp_path
):
    rules_path = tmp_path / "rules.json"
    output_dir = tmp_path / "rejects"
    rules_path.write_text(json.dumps({"Withdrawn": "event_id = 7"}))
    args = parse_command(
        f"validate_permits {awkward_dir} --rules {rules_path} --output {output_dir} --format json"
    )
    cli.run(spark, args)
    [line] = [
        line
        for part_file in output_dir.glob("part-*")
        for line in part_file.read_text().splitlines()
    ]
    assert json.loads(line)["failure_reason"] == "Withdrawn"
    with pytest.raises(FileExistsError):
        cli.run(spark, args)


def test_readme_lists_every_job():
    readme = Path(__file__).parents[1].joinpath("README.md").read_text("utf-8")
    assert [name for name in JOBS if f"`{name}`" not in readme] == []
