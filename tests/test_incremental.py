"""Incremental runs reprocess only changed data, and reports read previously loaded data."""

from datetime import datetime

import pytest

from sharetrack.catalog import JOBS
from sharetrack.sources.warehouse import Warehouse
from tests.builders import (
    NAME_DICTIONARY,
    make_member,
    month,
    make_sheet,
    write_inputs,
    write_table,
)
from tests.comparison import assert_matches_sql, connect

MEMBER_SNAPSHOTS = [
    make_member("a", 1, role_list="Senior Los"),
    make_member("b", 2, given_names="Kim"),
]


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "output"))


@pytest.fixture
def refresh(spark, warehouse):
    """Run the incremental job, check it against a full recompute, and return the updated months."""

    def run(input_dir):
        before = warehouse.table("list_counts").month_versions()
        result = JOBS["incremental_statistics"](spark, input_dir, warehouse.path)
        assert_matches_sql(result, connect(input_dir), "monthly_update")
        after = warehouse.table("list_counts").month_versions()
        return sorted(
            month_start.month
            for month_start in after
            if after[month_start] != before.get(month_start)
        )

    return run


def test_reports_read_history_built_only_from_exports(spark, tmp_path):
    exports = [make_member(person, fetched_at=datetime(2024, 5, 1)) for person in "ab"]
    tables = {
        "member_exports": exports,
        "name_dictionary": NAME_DICTIONARY,
        "name_list_lines": [],
    }
    for name, rows in tables.items():
        write_table(tmp_path / f"{name}.parquet", name, rows)
    data_dir = str(tmp_path)
    JOBS["load_monthly_snapshot"](spark, data_dir, data_dir)
    assert JOBS["area_stats"](spark, data_dir, data_dir).collect() == [
        (month(5), "North", 2, 2, 0)
    ]
    assert JOBS["team_label_report"](spark, data_dir).count() == 2


def test_incremental_monthly_release_matches_sql(spark, odd_dir):
    release_df = JOBS["monthly_release"](spark, odd_dir, incremental=True)
    assert_matches_sql(release_df, connect(odd_dir), "monthly_release")


def test_reports_read_sheets_upserted_into_input_dir(spark, tmp_path):
    body = make_sheet("vacancy_id;published_until_text;n_total;n_women", "1;;4;3")
    data_dir = write_inputs(
        tmp_path,
        vacancy_applicants=[(1, "Los", None, 10, 5)],
        vacancy_hires=[(1, None, 4, 1)],
        recruitment_sheets=[(1, "hires", datetime(2025, 1, 1), body)],
    )
    JOBS["upsert_recruitment_merge"](spark, data_dir, data_dir)
    assert JOBS["vacancy_shares"](spark, data_dir).collect() == [
        (1, "Los", None, 50.0, 75.0)
    ]


def test_new_month_does_not_rewrite_closed_version_files(spark, warehouse, tmp_path):
    rows = [make_member("a", n, team=f"Team {n}") for n in range(1, 5)]

    def build_history_files(n_months):
        input_dir = write_inputs(
            tmp_path / str(n_months), member_snapshots=rows[:n_months]
        )
        return set(
            JOBS["person_history"](spark, input_dir, warehouse.path).inputFiles()
        )

    unchanged_files = build_history_files(3) & build_history_files(4)
    assert {path.split("/")[-2] for path in unchanged_files} == {
        f"last_month={month(n)}" for n in (1, 2)
    }


def test_standalone_jobs_preserve_months_loaded_into_output(spark, warehouse, tmp_path):
    export = [make_member("c", fetched_at=datetime(2024, 3, 1))]
    input_dir = write_inputs(
        tmp_path / "a", member_snapshots=MEMBER_SNAPSHOTS, member_exports=export
    )
    JOBS["monthly_update"](spark, input_dir, warehouse.path)
    extended_dir = write_inputs(
        tmp_path / "b", member_snapshots=[*MEMBER_SNAPSHOTS, make_member("d", 4)]
    )
    for name in ("area_stats", "role_stats", "clean_and_label"):
        rows = JOBS[name](spark, extended_dir, warehouse.path).collect()
        assert sorted(row.snapshot_month.month for row in rows) == [1, 2, 3, 4]


def test_reports_preserve_sheets_upserted_into_output(spark, warehouse, tmp_path):
    body = make_sheet(
        "vacancy_id;job_title;deadline_text;n_total;n_women", "2;Los;1.1.2020;4;3"
    )
    input_dir = write_inputs(
        tmp_path,
        vacancy_applicants=[(1, "Los", "1.1.2020", 10, 5)],
        recruitment_sheets=[(1, "applicants", datetime(2025, 1, 1), body)],
    )
    JOBS["upsert_recruitment_merge"](spark, input_dir, warehouse.path)
    upserted_version = warehouse.folder("recruitment_file").current()
    assert JOBS["yearly_recruitment"](spark, input_dir, warehouse.path).first()[:3] == (
        2020,
        14,
        8,
    )
    assert warehouse.folder("recruitment_file").current() == upserted_version
    assert JOBS["merge_applicants_hires"](spark, input_dir, warehouse.path).count() == 2
