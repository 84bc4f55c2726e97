"""Tests for physical plan properties that let jobs scale to large, skewed data."""

import re

import pytest

from sharetrack.catalog import JOBS
from sharetrack.plans.benchmarks.labour_cells import read_cells
from sharetrack.plans.benchmarks.labour_market import SHARE_CELL_FILTER
from sharetrack.plans.people.cleaning import read_latest_people, read_unlabelled_people
from sharetrack.plans.teams.members import query_open_memberships


@pytest.fixture
def plan(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_cleaning_partially_deduplicates_emails_before_single_shuffle(
    spark, small_dir, plan
):
    post_shuffle, pre_shuffle = plan(read_unlabelled_people(spark, small_dir)).split(
        "Exchange"
    )
    assert re.search(r"WindowGroupLimit.*Partial", pre_shuffle)


def test_cleaning_prunes_columns_and_pushes_down_month_filter(spark, small_dir, plan):
    plan_text = plan(read_latest_people(spark, small_dir), "formatted")
    assert re.search(r"PushedFilters:.*EqualTo\(loaded_month,", plan_text)
    assert "remark" not in plan_text and "surname" not in plan_text


def test_cubes_are_parsed_once_and_repartitioned_before_explode(spark, small_dir, plan):
    post_shuffle, pre_shuffle = plan(
        read_cells(spark, small_dir, SHARE_CELL_FILTER)
    ).split("Exchange")
    assert (
        pre_shuffle.count("from_json(StructField(items") == 1
        and "from_json" not in post_shuffle
    )
    assert "posexplode" in post_shuffle and re.match(
        r" hashpartitioning\(response_id.*first", pre_shuffle
    )


def test_cell_selection_filters_cubes_before_parsing(spark, small_dir, plan):
    plan_text = plan(read_cells(spark, small_dir, {"occupation": ["251"]}))
    assert re.search(
        r"Filter .*Contains\(body#\d+, 251\)", plan_text.rpartition("from_json")[2]
    )


@pytest.mark.parametrize(
    "name",
    ["team_label_report", "role_match_audit", "area_share_change", "vacancy_shares"],
)
def test_plan_avoids_nested_loop_joins_cross_joins_and_python_udfs(
    spark, small_dir, plan, name
):
    assert not re.search(
        "NestedLoop|Cartesian|EvalPython", plan(JOBS[name](spark, small_dir))
    )


def test_membership_join_salts_skewed_placeholder_ident(spark, as_if_large, plan):
    snapshots_df = spark.range(900).selectExpr(
        "if(id < 300, 'X', string(id)) AS ident",
        "string(id) AS team",
        "'Los' AS role_list",
        "string(NULL) AS end_text",
        "DATE '2024-01-01' AS loaded_month",
    )
    people_df = spark.createDataFrame(
        [("X", "female"), ("X", "female")], "ident string, label string"
    )
    report_df = query_open_memberships(snapshots_df, people_df)
    assert re.search(r"Join \[ident#\d+, salt#\d+L\], .* LeftOuter", plan(report_df))
    assert dict(report_df.groupBy("label").sum("copies").collect()) == {
        "female": 600,
        None: 600,
    }
