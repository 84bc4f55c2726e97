"""Test that full-history jobs avoid unnecessary shuffles and sorts. All people are synthetic."""

import random
from collections import Counter
from datetime import datetime, time

import pytest

from sharetrack.catalog import JOBS
from sharetrack.operators.joins import BROADCAST_LIMIT_SETTING
from tests.builders import make_member, month, write_inputs
from tests.comparison import assert_matches_sql, connect
from tests.traffic import record_traffic

N_PEOPLE, FILLER_BYTES = 300, 2000

# Shuffling even one month of rows exceeds this threshold.
HALF_MONTH_BYTES = N_PEOPLE * FILLER_BYTES // 2


@pytest.fixture(scope="module")
def wide_dir(tmp_path_factory):
    """Write member rows padded with incompressible random data to make shuffles detectable."""
    rng = random.Random(0)

    def make_padded_members(month_no, **fields):
        fillers = (rng.randbytes(FILLER_BYTES // 2).hex() for _ in range(N_PEOPLE))
        return [
            make_member(f"p{n}", month_no, member_type=f, **fields)
            for n, f in enumerate(fillers)
        ]

    edge_case_rows = [
        make_member("p0", area="South", given_names="Bo"),
        make_member("p1", team="Larks"),
        make_member("p2", email=None),
        make_member("p3", email="former@org.example"),
        make_member("gone"),
        make_member("gone", email=None, area="South"),
        make_member("gone", 13, ident="", email=""),
        make_member("gone", 1, ident="", email=""),
    ]
    return write_inputs(
        tmp_path_factory.mktemp("wide"),
        member_snapshots=[
            *make_padded_members(1),
            *make_padded_members(13),
            *edge_case_rows,
        ],
        member_exports=make_padded_members(14, fetched_at=datetime(2025, 2, 3)),
    )


@pytest.fixture
def traffic_of(spark, wide_dir, tmp_path):
    """Run a job, check its result against the reference SQL, and return its execution metrics."""

    def run_job(job_name):
        with record_traffic(spark, tmp_path / "log") as metrics:
            assert_matches_sql(
                JOBS[job_name](spark, wide_dir), connect(wide_dir), job_name
            )
        return metrics

    return run_job


def test_expiry_shuffles_only_candidate_rows(traffic_of):
    assert 0 < traffic_of("expire_personal_data").shuffled_bytes < HALF_MONTH_BYTES


def test_stages_shuffle_only_people_with_multiple_memberships(traffic_of):
    assert 0 < traffic_of("run_stages_separately").shuffled_bytes < HALF_MONTH_BYTES


def test_area_stream_shuffles_only_rows_with_duplicate_keys(traffic_of):
    assert 0 < traffic_of("stream_area_stats").shuffled_bytes < HALF_MONTH_BYTES


def test_rollup_does_not_shuffle_people_with_one_membership(traffic_of):
    assert 0 < traffic_of("org_rollup").shuffled_bytes < HALF_MONTH_BYTES


def test_release_does_not_shuffle_history(traffic_of):
    assert 0 < traffic_of("monthly_release").shuffled_bytes < HALF_MONTH_BYTES


@pytest.mark.parametrize("incremental", [False, True])
def test_release_does_not_shuffle_history_that_would_saturate_one_prefilter(
    spark, configure, tmp_path, incremental
):
    configure({BROADCAST_LIMIT_SETTING: "480"})
    rng, history = random.Random(0), []
    for month_no in range(1, 7):
        # Pad only people with one membership, since their rows should not be shuffled.
        fillers = (rng.randbytes(FILLER_BYTES // 2).hex() for _ in range(N_PEOPLE))
        history += [
            make_member(f"p{n}", month_no, member_type=f) for n, f in enumerate(fillers)
        ]
        history += [
            make_member(f"q{n}", month_no, team=team)
            for n in range(100)
            for team in "AB"
        ]
    input_dir = write_inputs(tmp_path / "input", member_snapshots=history)
    with record_traffic(spark, tmp_path / "log") as metrics:
        release_df = JOBS["monthly_release"](spark, input_dir, incremental=incremental)
        assert_matches_sql(release_df, connect(input_dir), "monthly_release")
    assert 0 < metrics.shuffled_bytes < 2 * HALF_MONTH_BYTES


def test_restated_months_are_written_and_aggregated_without_a_full_shuffle(traffic_of):
    assert 0 < traffic_of("restate_exported_months").shuffled_bytes < HALF_MONTH_BYTES


def test_export_is_written_without_a_sort(traffic_of):
    operators = traffic_of("snapshot_delimited_export").operators
    assert "WriteFiles" in operators and "Sort" not in operators


def test_history_load_does_not_sort_or_leak_session_config(spark, traffic_of):
    operators = traffic_of("load_monthly_snapshot").operators
    assert "WriteFiles" in operators and "Sort" not in operators
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None


@pytest.mark.parametrize("table", ["member_snapshots", "member_exports"])
def test_loading_many_interleaved_months_avoids_sort_fallback(spark, tmp_path, table):
    rows = [
        make_member(
            f"p{n}", month_no, fetched_at=datetime.combine(month(month_no), time(9))
        )
        for n in range(10)
        for month_no in range(1, 71)
    ]
    input_dir = write_inputs(tmp_path / "input", **{table: rows})
    with record_traffic(spark, tmp_path / "log") as metrics:
        history_df = JOBS["load_monthly_snapshot"](spark, input_dir)
    assert_matches_sql(history_df, connect(input_dir), "load_monthly_snapshot")
    # A task's files share a base name. At 32 open files, it falls back to a sort not shown in the plan.
    files_per_task = Counter(
        path.rpartition("/")[2].split(".")[0] for path in history_df.inputFiles()
    )
    assert max(files_per_task.values()) < 32 and "Sort" not in metrics.operators


def test_record_linkage_shuffles_distinct_records_instead_of_monthly_rows(
    spark, tmp_path
):
    stable_rows = [
        make_member(f"p{n}", month_no) for n in range(40) for month_no in range(1, 131)
    ]
    # ID p0 has two first names in the same month; ID q has two first names 64 months apart.
    conflicting_rows = [
        make_member("p0", 130, given_names="Bo", email="bo@org.example")
    ]
    renamed_rows = [make_member("q", 1), make_member("q", 65, given_names="Kim")]
    input_dir = write_inputs(
        tmp_path / "input",
        member_snapshots=stable_rows + conflicting_rows + renamed_rows,
    )
    with record_traffic(spark, tmp_path / "log") as metrics:
        linked_rows = JOBS["link_people_without_keys"](spark, input_dir).collect()
    actual = sorted((row.ident, row.ident_state, row.n_rows) for row in linked_rows)
    assert actual == [("P0", "shared", 1), ("P0", "shared", 130)]
    assert 0 < metrics.shuffled_rows < len(stable_rows)
    assert "ObjectHashAggregate" not in metrics.operators
