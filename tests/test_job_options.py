"""Tests for the CLI, job parameters and output row ordering."""

from datetime import datetime
from pathlib import Path

import pytest

from sharetrack.catalog import JOBS
from sharetrack.cli import main
from sharetrack.sources.warehouse import Warehouse
from tests.builders import make_cube_json, make_member, write_inputs, write_table
from tests.comparison import assert_matches_sql, connect


def test_list_command_shows_every_job_with_summary(capsys):
    main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(JOBS)
    assert all(summary.endswith(".") for _, summary in lines)


def test_readme_lists_every_job():
    readme = Path(__file__).parents[1].joinpath("README.md").read_text("utf-8")
    assert [name for name in JOBS if f"`{name}`" not in readme] == []


def test_describe_command_shows_description_and_parameters(capsys):
    main(["describe", "label_review_sample"])
    description = capsys.readouterr().out
    assert (
        "checking their labels by hand" in description
        and "sample_size = 5" in description
    )


def test_run_command_applies_parameters_and_writes_result(spark, tmp_path):
    body = "company;n_total;n_women\na;4;1\nb;2;1"
    input_dir = write_inputs(tmp_path, company_files=[(1, datetime(2025, 1, 1), body)])
    params = '{"excluded": ["a"], "placements": [["top", ["b"]]]}'
    result_path = str(tmp_path / "result")
    arguments = ["--input", input_dir, "--params", params, "--result", result_path]
    main(["run", "company_comparison", *arguments])
    assert spark.read.parquet(result_path).collect() == [(1, 3, "b", 2, 1, 50.0, "top")]


def test_stream_command_writes_output_table(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "output")
    write_table(landing_dir / "rows.parquet", "member_snapshots", [make_member("a")])
    arguments = [
        "--landing",
        str(landing_dir),
        "--output",
        output_dir,
        "--input",
        write_inputs(tmp_path),
    ]
    main(["stream", "area_stats", *arguments])
    assert Warehouse(spark, output_dir).table("area_stats").read().first().n_female == 1


@pytest.mark.parametrize(
    "arguments, message",
    [
        (["run", "area_stats", "--input", "x"], "needs --output"),
        (["run", "area_moves", "--input", "x", "--output", "y"], "use --result"),
        (
            ["run", "area_moves", "--input", "x", "--params", '{"seed": 1}'],
            "no parameters",
        ),
        (["stream", "area_stats", "--landing", "x", "--output", "y"], "needs --input"),
    ],
)
def test_invalid_arguments_exit_with_error_message(capsys, arguments, message):
    with pytest.raises(SystemExit):
        main(arguments)
    assert message in capsys.readouterr().err


def test_team_populations_accept_sql_predicates(spark, tmp_path):
    rows = [make_member("a", role_list="Tech lead"), make_member("b", given_names="Bo")]
    input_dir = write_inputs(tmp_path, member_snapshots=rows)
    result_df = JOBS["team_composition"](
        spark, input_dir, {"leads": "role_list LIKE '%lead'"}
    )
    assert result_df.collect() == [("leads", "Owls", 1, 0, 0, 1)]


def test_occupation_and_age_filters_are_configurable(spark, tmp_path):
    body = make_cube_json(
        [1, 1, 8, 1], Alder=["0-24"], Yrke=["251", "7"], Kjonn=["0", "2"]
    )
    input_dir = write_inputs(tmp_path, labour_cubes=[(1, datetime(2025, 1, 1), body)])
    result_df = JOBS["labour_market_by_age"](
        spark, input_dir, ages=["0-24"], occupation="7"
    )
    assert result_df.collect() == [("2024K1", "0-24", 1, 8.0, 0.0, 1.0, 12.5)]


@pytest.mark.parametrize("name", ["team_label_report", "role_trend_chart"])
def test_output_is_sorted_by_first_column(spark, medium_dir, name):
    sort_keys = [
        row[0] for row in JOBS[name](spark, medium_dir).collect() if row[0] is not None
    ]
    assert sort_keys and sort_keys == sorted(sort_keys)


def test_snapshot_changes_handle_more_months_than_bitmask_width(spark, tmp_path):
    rows = [make_member("steady", n) for n in range(130)]
    rows += [
        make_member("restless", n, role_list=str(n // 2)) for n in range(130) if n % 5
    ]
    rows += [make_member(f"brief{n}", n) for n in (61, 62, 63, 64, 124, 125)]
    input_dir = write_inputs(tmp_path, member_snapshots=rows)
    changes_df = JOBS["snapshot_changes"](spark, input_dir)
    assert_matches_sql(changes_df, connect(input_dir), "snapshot_changes")
