"""Tests for running individual stages and SQL files using only the stored tables."""

from datetime import datetime

import pytest

from sharetrack.catalog import JOBS
from sharetrack.cli import main
from sharetrack.plans.publishing.stages import run_stage
from tests.builders import make_member, month, write_inputs


@pytest.fixture
def input_dir(tmp_path):
    """Write a January snapshot of 10 developers and a February export of 12, one with no area."""
    january = [make_member(f"p{n}") for n in range(10)]
    export = [make_member(f"p{n}", fetched_at=datetime(2024, 2, 1)) for n in range(12)]
    export[0]["area"] = None
    return write_inputs(
        tmp_path / "input", member_snapshots=january, member_exports=export
    )


def test_each_stage_updates_only_its_own_tables(spark, input_dir, tmp_path):
    output_dir = str(tmp_path / "output")
    log_df = JOBS["run_stages_separately"](
        spark, input_dir, output_dir, ["load", "charts", "clean"]
    )
    stats = {(row.task_no, row.table_name): row[3:] for row in log_df.collect()}
    assert len(stats) == 21 and stats[1, "raw_history"] == (22, month(2), None)
    assert [stats[task, "people"] for task in (2, 3)] == [
        (10, month(1), None),
        (22, month(2), None),
    ]
    assert stats[3, "area_stats"] == stats[3, "role_trend_chart"] == (1, month(1), 10)

    main(["stage", "aggregate", "--input", "nowhere", "--output", output_dir])
    log_df = run_stage(spark, "nowhere", output_dir, "charts")
    stats = {row.table_name: row for row in log_df.collect()}
    assert stats["role_trend_chart"] == (
        5,
        "charts",
        "role_trend_chart",
        2,
        month(2),
        21,
    )
    assert stats["latest_area_chart"][3:] == (2, month(2), 22)


def test_stage_with_missing_input_fails_without_writing(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="people"):
        run_stage(spark, "nowhere", str(tmp_path), "aggregate")
    assert not list(tmp_path.iterdir())


def test_sql_files_query_stored_tables_by_name(spark, input_dir, tmp_path):
    output_dir, query_path, result_path = (
        str(tmp_path / name) for name in ("output", "query.sql", "result")
    )
    assert sorted(
        JOBS["sql_over_stored_tables"](spark, input_dir, output_dir).collect()
    ) == [
        (month(1), 10, 10, 0, 1, 1, 10, 10, 10),
        (month(2), 12, 12, 1, 1, 1, 11, 11, 11),
    ]
    (tmp_path / "query.sql").write_text(
        "SELECT ident FROM people WHERE area IS NULL -- {any text}"
    )
    main(["sql", query_path, "--output", output_dir, "--result", result_path])
    assert spark.read.parquet(result_path).collect() == [("P0",)]
