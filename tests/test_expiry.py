"""Test that expiry erases personal data but preserves aggregate counts. All people are synthetic."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest

from sharetrack.catalog import JOBS
from sharetrack.operators.joins import BROADCAST_LIMIT_SETTING
from sharetrack.sources.warehouse import Warehouse
from tests.builders import make_member, month, write_inputs
from tests.comparison import assert_same_rows
from tests.stops import Stopped, fail_before_commit

SNAPSHOT_ROWS = [
    make_member("gone", 1, given_names="Ada Gone", surname="Gone"),
    make_member("gone", 1, start_text="unreadable"),
    make_member("stays", 1, given_names="Bo"),
    make_member("stays", 13, given_names="Bo", email="renamed@org.example"),
    make_member("lately", 2),
    # These deduplicate to one person: the selected row expires, but the lower-ranked row does not.
    make_member("gone", 1, email=None, area="South"),
    make_member("lately", 1, email=None, area="East"),
]
EXPECTED_PEOPLE = [
    (month(1), None, "North", None, "female", True),
    (month(1), None, "South", None, "female", True),
    (month(1), "STAYS", "North", "Bo", "male", False),
    (month(2), "LATELY", "North", "Ada", "female", False),
    (month(13), "STAYS", "North", "Bo", "male", False),
]


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job_name, rows=SNAPSHOT_ROWS, **tables):
        input_dir = write_inputs(
            tmp_path / f"{job_name}-{len(rows)}", member_snapshots=rows, **tables
        )
        result_df = JOBS[job_name](spark, input_dir, str(tmp_path / "output"))
        return result_df.drop("team", "role_list", "member_type").collect()

    return run_job


def read_stored_text(folder, unused=()):
    files = (
        f for f in folder.rglob("*.parquet") if not any(map(f.is_relative_to, unused))
    )
    return str([pq.ParquetFile(file).read().to_pylist() for file in files]).lower()


@pytest.mark.parametrize("stopped_at", ["raw_history", "people"])
def test_expired_data_is_purged_on_retry_after_failure(run, tmp_path, stopped_at):
    with fail_before_commit(stopped_at), pytest.raises(Stopped):
        run("expire_personal_data")
    assert_same_rows(run("expire_personal_data"), EXPECTED_PEOPLE)
    text = read_stored_text(tmp_path / "output")
    assert "stays" in text and "gone" not in text


def test_subsequent_rebuilds_and_expiries_preserve_counts(spark, run, tmp_path):
    baseline = run("monthly_update")
    assert_same_rows(run("expire_personal_data"), EXPECTED_PEOPLE)
    assert run("relabel_after_list_change") == []
    assert_same_rows(run("monthly_update"), baseline)
    assert_same_rows(run("incremental_statistics"), baseline)

    extended_rows = [*SNAPSHOT_ROWS, make_member("stays", 14)]
    people = run("expire_personal_data", extended_rows)
    assert len(people) == 6 and sum(row.is_erased for row in people) == 3
    assert sum(row.n_total for row in run("area_stats", extended_rows)) == 6
    output_dir = tmp_path / "output"
    text = read_stored_text(
        output_dir, unused=list(Warehouse(spark, str(output_dir)).unused_paths())
    )
    assert "stays" in text and "gone" not in text and "lately" not in text


def test_multi_pass_cleaning_preserves_months_with_only_erased_people(run, configure):
    configure({BROADCAST_LIMIT_SETTING: "24"})
    active_rows = [
        make_member(f"p{n}", month_no) for n in range(40) for month_no in (2, 20)
    ]
    expired_rows = [make_member("gone", month_no) for month_no in (1, 2, 3)]
    people = run("expire_personal_data", active_rows + expired_rows)
    erased_months = sorted(row.snapshot_month for row in people if row.is_erased)
    assert len(people) == 83 and erased_months == [month(1), month(2), month(3)]


def test_restated_month_does_not_double_count_erased_people(run):
    run("expire_personal_data")
    export_rows = [make_member("gone", fetched_at=datetime(2024, 1, 5))]
    counts = run("restate_exported_months", member_exports=export_rows)
    assert [row[1:3] for row in counts if row.restated] == [("North", 1)]
