"""Tests for jobs that persist tables: output, failure recovery, idempotency and backfills."""

from datetime import datetime
from pathlib import Path

import pytest

from sharetrack.catalog import JOBS
from sharetrack.plans.benchmarks.labour_cells import merge_responses
from sharetrack.plans.publishing.dashboard import publish_panels
from sharetrack.sources.inputs import INPUT_SCHEMAS
from sharetrack.sources.warehouse import Warehouse
from tests.builders import make_cube_json, make_member, month, make_sheet, write_inputs
from tests.comparison import assert_matches_sql, connect
from tests.stops import Stopped, fail_before_commit


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "output"))


@pytest.fixture
def run(spark, warehouse):
    """Run a job against the test warehouse and compare its result with the reference SQL."""

    def run_and_check(name, input_dir, **options):
        result_df = JOBS[name](spark, input_dir, warehouse.path, **options)
        assert_matches_sql(result_df, connect(input_dir), name)

    return run_and_check


def test_clean_and_label_drops_pii_and_quarantines_unparseable_dates(
    run, warehouse, tmp_path
):
    rows = [
        make_member("a", area="North"),
        make_member("a", area="South", given_names="Bo-Ada"),
        make_member("b", start_text="2024-01-01"),
        make_member("c", end_text="soon"),
    ]
    run("clean_and_label", write_inputs(tmp_path, member_snapshots=rows))
    people_df = warehouse.load("people")
    assert people_df.select("area", "first_name", "label").collect() == [
        ("South", "Bo", "male")
    ]
    assert not {"email", "surname", "given_names"} & set(people_df.columns)
    quarantined_df = warehouse.load("quarantine/unreadable_dates").select(
        "ident", "reason"
    )
    assert quarantined_df.collect() == [("C", "unreadable end")]


@pytest.mark.parametrize(
    "name, table, earlier_writes",
    [
        ("restate_exported_months", "area_stats", 1),
        ("upsert_recruitment_merge", "hires", 0),
        ("upsert_person_roster", "person_roster", 1),
        ("person_history", "person_versions", 1),
        ("snapshot_delimited_export", "history_export", 0),
    ],
)
def test_rerun_after_failure_is_idempotent(run, odd_dir, name, table, earlier_writes):
    with fail_before_commit(table, earlier_writes), pytest.raises(Stopped):
        run(name, odd_dir)
    run(name, odd_dir)
    run(name, odd_dir)


@pytest.mark.parametrize("name", ["upsert_person_roster", "person_history"])
def test_person_tables_load_new_and_late_arriving_months(run, tmp_path, name):
    rows = [
        make_member("a", n, team="Larks" if n == 4 else "Owls") for n in range(1, 6)
    ]
    rows += [
        make_member("b", 1),
        make_member("b", 4),
        make_member("c", 2),
        make_member("d", 5),
    ]

    def write_months(*month_numbers):
        snapshots = [row for row in rows if row["loaded_month"].month in month_numbers]
        return write_inputs(
            tmp_path / str(len(month_numbers)), member_snapshots=snapshots
        )

    run(name, write_months(1))
    run(name, write_months(1, 3, 4, 5))
    run(name, write_months(1, 2, 3, 4, 5))


def test_person_history_handles_restated_and_deleted_months(run, tmp_path):
    rows = [make_member(person, n) for n in range(1, 5) for person in "ab"]
    restated = [make_member("a", 2, team="Larks"), *rows[:2], *rows[4:]]
    for index, snapshots in enumerate([rows, restated, restated[:-2], rows]):
        run(
            "person_history",
            write_inputs(tmp_path / str(index), member_snapshots=snapshots),
        )


def test_relabelling_is_idempotent_and_does_not_require_history(
    spark, warehouse, tmp_path
):
    people = [make_member("a", given_names="Kim"), make_member("b")]
    history_dir = write_inputs(tmp_path / "a", member_snapshots=people)
    JOBS["clean_and_label"](spark, history_dir, warehouse.path)
    name_lists_dir = write_inputs(tmp_path / "b", name_list_lines=[("male", 1, "Kim")])

    def relabel():
        return JOBS["relabel_after_list_change"](
            spark, name_lists_dir, warehouse.path
        ).collect()

    assert relabel() == [(month(1), "Kim", "unknown", "male", 1)]
    paths_before = warehouse.table("people").live_paths()
    assert relabel() == [] and warehouse.table("people").live_paths() == paths_before


def test_late_arriving_sheet_does_not_overwrite_newer_rows(spark, warehouse, tmp_path):
    header = "vacancy_id;job_title;deadline_text;n_total;n_women"
    for day, lines in [
        (9, ["1;new;;5;1"]),
        (2, ["1;old;;9;1", "2;other;;3;1", ";lost;;1;1"]),
    ]:
        batch = [
            (day, "applicants", datetime(2025, 1, day), make_sheet(header, *lines))
        ]
        input_dir = write_inputs(tmp_path / str(day), recruitment_sheets=batch)
        merged_df = JOBS["upsert_recruitment_merge"](spark, input_dir, warehouse.path)
    assert dict(merged_df.select("vacancy_id", "job_title").collect()) == {
        1: "new",
        2: "other",
    }
    assert (
        warehouse.load("quarantine/recruitment_sheets").first().reason
        == "no vacancy_id"
    )


def test_newer_null_cell_is_preserved_after_late_and_replayed_batches(spark, warehouse):
    newer = [
        (1, datetime(2025, 1, 2), make_cube_json([None])),
        (3, datetime(2025, 1, 2), "{"),
    ]
    older = [(2, datetime(2025, 1, 1), make_cube_json([5]))]
    for batch in (newer, newer, older):
        merge_responses(
            warehouse, spark.createDataFrame(batch, INPUT_SCHEMAS["labour_cubes"])
        )
    cells_df = warehouse.table("labour_cells").read()
    assert cells_df.select("response_id", "cell_value").collect() == [(1, None)]
    assert warehouse.table("quarantine/labour_responses").read().count() == 1


def test_yearly_report_writes_charts_and_quarantines_undated_rows(
    run, warehouse, tmp_path
):
    applicants = [
        (1, "a", "1.1.2020", 8, 2),
        (2, "b", None, 4, 1),
        (3, "c", "soon", 1, 1),
    ]
    hires = [(2, "1.1.2022", 3, 1), (3, "1.1.2022", 1, 1)]
    input_dir = write_inputs(
        tmp_path, vacancy_applicants=applicants, vacancy_hires=hires
    )
    run("yearly_recruitment", input_dir)
    male_hires_df = (
        warehouse.load("charts/hires").where("series = 'hires_men'").drop("series")
    )
    assert dict(male_hires_df.collect()) == {2020: 0, 2021: 0, 2022: 2}
    assert warehouse.load("charts/recruitment_shares").count() == 6
    undated_df = warehouse.load("quarantine/undated_vacancies")
    assert [row.vacancy_id for row in undated_df.collect()] == [3]


def test_conformed_rows_can_be_appended(spark, warehouse, tmp_path):
    input_dir = write_inputs(
        tmp_path, study_admissions=[(1, 2020, 1.0, 2.0), (1, 2020, 0.5, 2.0)]
    )
    for append, expected_count in [(False, 1), (True, 2), (False, 1)]:
        result_df = JOBS["conform_to_registry"](
            spark, input_dir, warehouse.path, append
        )
        assert result_df.count() == expected_count
    assert (
        warehouse.load("quarantine/admissions")
        .first()
        .reason.startswith("offers_women")
    )


def test_failed_panel_leaves_previous_dashboard_intact(spark, warehouse):
    def make_panel(y_expr):
        return spark.range(1).selectExpr("'s'", "id", y_expr)

    publish_panels(
        warehouse, {"areas": make_panel("1"), "roles": make_panel("1").limit(0)}
    )
    with pytest.raises(Exception, match="stopped"):
        publish_panels(
            warehouse,
            {"areas": make_panel("2"), "roles": make_panel("raise_error('stopped')")},
        )
    assert [row.y_value for row in warehouse.load("dashboard").collect()] == [1.0]
    published_dir = Path(warehouse.folder("dashboard").current())
    assert {partition.name for partition in published_dir.glob("panel=*")} == {
        "panel=areas",
        "panel=roles",
    }
