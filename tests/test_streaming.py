"""Tests that streaming results are consistent across restarts, late data and arrival order."""

import random
from datetime import date, datetime
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from sharetrack.catalog import JOBS
from sharetrack.plans.people.labels import read_name_labels
from sharetrack.sources.inputs import INPUT_SCHEMAS, input_path
from sharetrack.sources.warehouse import Warehouse
from sharetrack.streaming.directory import (
    ingest_exports,
    track_area_stats,
    track_presence_spells,
)
from sharetrack.streaming.labour import track_labour_shares
from sharetrack.streaming.landing import Landing
from sharetrack.streaming.recruitment import track_applicant_totals
from tests.builders import (
    make_cube_json,
    make_member,
    month,
    make_sheet,
    write_inputs,
    write_table,
)
from tests.comparison import assert_matches_sql, assert_same_rows, connect
from tests.stops import fail_before_commit

HIRES_HEADER = "vacancy_id;published_until_text;n_total;n_women"


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "output"))


@pytest.fixture
def deliver(warehouse, tmp_path):
    """Stream two batches, failing once before the second commits and then restarting."""

    def process_two_batches(
        start_query, source_table, target_table, first_batch, second_batch
    ):
        landing_dir = tmp_path / "landing"
        table = warehouse.table(target_table)

        def run_query():
            start_query(Landing(str(landing_dir)), warehouse).awaitTermination()

        write_table(landing_dir / "first.parquet", source_table, first_batch)
        run_query()
        rows_before = table.read().collect()
        write_table(landing_dir / "second.parquet", source_table, second_batch)
        with fail_before_commit(target_table), pytest.raises(
            StreamingQueryException, match="Stopped"
        ):
            run_query()
        assert_same_rows(table.read().collect(), rows_before)
        run_query()
        return table.read()

    return process_two_batches


def test_retried_download_is_deduplicated_within_month(deliver):
    def make_row(person, month_no, day, remark=None):
        return make_member(
            person, remark=remark, fetched_at=datetime(2024, month_no, day)
        )

    first = [make_row("a", 5, 1), make_row("a", 5, 1)]
    second = [make_row("a", 5, 9), make_row("a", 5, 9, remark=""), make_row("a", 1, 1)]
    result_df = deliver(
        ingest_exports, "member_exports", "ingested_rows", first, second
    )
    expected = [(month(5), None), (month(5), ""), (month(1), None)]
    assert_same_rows(result_df.select("loaded_month", "remark").collect(), expected)


def test_later_row_reassigns_person_to_another_area(spark, deliver, tmp_path):
    start_query = partial(
        track_area_stats, labels=read_name_labels(spark, write_inputs(tmp_path))
    )
    first = [make_member("a", 1, area="North"), make_member("a", 2, area="North")]
    second = [
        make_member("a", 1, area="South", given_names="Kim"),
        make_member("a", 2, area="East"),
    ]
    result_df = deliver(start_query, "member_snapshots", "area_stats", first, second)
    assert_same_rows(
        result_df.collect(),
        [(month(1), "South", 1, 0, 1), (month(2), "North", 1, 1, 0)],
    )


def test_late_arriving_month_merges_two_presence_spells(deliver):
    first = [
        make_member("a", 1),
        make_member("a", 5),
        make_member("b", 1),
        make_member("b", 4),
    ]
    second = [make_member("a", 3), make_member("a", 1), make_member("c", ident=None)]
    result_df = deliver(
        track_presence_spells, "member_snapshots", "presence_spells", first, second
    )
    expected = [
        ("A", month(1), month(5), 3),
        *(("B", month(n), month(n), 1) for n in (1, 4)),
    ]
    assert_same_rows(result_df.collect(), expected)


def test_row_with_higher_applicant_count_updates_vacancy_quarter(deliver):
    first = [(1, "a", "1.2.2024", 5, 1), (2, "b", "soon", 7, None)]
    second = [(1, "a", "1.5.2024", 6, 2), (2, "b", "1.5.2024", 3, 1)]
    tables = "vacancy_applicants", "applicant_totals"
    result_df = deliver(track_applicant_totals, *tables, first, second)
    assert_same_rows(
        result_df.collect(), [(date(2024, 4, 1), 1, 6, 2), (None, 1, 7, 0)]
    )


def test_latest_quarter_takes_precedence_over_latest_response(deliver, warehouse):
    def make_response(number, quarter, values):
        return (
            number,
            datetime(2025, 1, number),
            make_cube_json(values, Tid=[quarter], Kjonn=["0", "2"]),
        )

    first = [make_response(2, "2024K2", [10, 1])]
    second = [make_response(3, "2024K2", [10, 2]), make_response(4, "2024K1", [10, 3])]
    second += [make_response(5, "2024K3", [10, None]), (6, datetime(2025, 1, 6), None)]
    result_df = deliver(
        track_labour_shares, "labour_cubes", "labour_shares", first, second * 2
    )
    assert result_df.select("response_id", "pct_women").collect() == [(3, 20.0)]
    assert warehouse.table("quarantine/labour_responses").read().count() == 1


@pytest.fixture(scope="module")
def scattered_dir(odd_dir, tmp_path_factory):
    """Write each edge-case table as a directory, with rows split randomly across part files."""
    input_dir = tmp_path_factory.mktemp("scattered")
    for table in INPUT_SCHEMAS:
        rows = pq.read_table(input_path(odd_dir, table)).to_pylist()
        random.Random(0).shuffle(rows)
        for part in range(3):
            write_table(
                input_dir / f"{table}.parquet" / f"{part}.parquet", table, rows[part::3]
            )
    return str(input_dir)


@pytest.mark.parametrize("name", [name for name in JOBS if name.startswith("stream_")])
def test_directory_is_streamed_in_place_regardless_of_row_order(
    spark, scattered_dir, tmp_path, name
):
    for _ in range(2):
        result_df = JOBS[name](spark, scattered_dir, str(tmp_path))
        assert_matches_sql(result_df, connect(scattered_dir), name)
        assert len(list(tmp_path.glob("progress/*/commits/[0-9]*"))) == 2
    assert not (tmp_path / "landing").exists()


@pytest.mark.parametrize(
    "name, source, result",
    [
        ("stream_export_ingest", "member_exports", "ingested_rows"),
        ("stream_area_stats", "member_snapshots", "area_stats"),
        ("stream_presence_spells", "member_snapshots", "presence_spells"),
        ("stream_applicant_totals", "vacancy_applicants", "applicant_totals"),
        ("stream_labour_shares", "labour_cubes", "labour_shares"),
    ],
)
def test_single_file_table_is_ingested_exactly_once_despite_two_failures(
    spark, odd_dir, tmp_path, name, source, result
):
    for earlier_writes in (0, 1):
        injected_failure = fail_before_commit(result, earlier_writes)
        with injected_failure, pytest.raises(StreamingQueryException, match="Stopped"):
            JOBS[name](spark, odd_dir, str(tmp_path))
    assert_matches_sql(
        JOBS[name](spark, odd_dir, str(tmp_path)), connect(odd_dir), name
    )
    landing_row_count = spark.read.parquet(f"{tmp_path}/landing/{source}").count()
    assert landing_row_count == pq.read_metadata(input_path(odd_dir, source)).num_rows


def _make_member_row(number):
    return make_member(f"p{number}", fetched_at=datetime(2024, 1, 1))


def _make_response_row(number):
    return (
        number,
        datetime(2025, 1, 1),
        make_cube_json([9, 1], Yrke=[str(number)], Kjonn=["0", "2"]),
    )


@pytest.mark.parametrize(
    "name, source, stored, row",
    [
        ("stream_export_ingest", "member_exports", "ingested_rows", _make_member_row),
        ("stream_area_stats", "member_snapshots", "kept_rows", _make_member_row),
        (
            "stream_presence_spells",
            "member_snapshots",
            "presence_spells",
            _make_member_row,
        ),
        (
            "stream_applicant_totals",
            "vacancy_applicants",
            "fullest_counts",
            lambda n: (n, "a"),
        ),
        ("stream_labour_shares", "labour_cubes", "labour_shares", _make_response_row),
        ("upsert_labour_cells", "labour_cubes", "labour_cells", _make_response_row),
        (
            "upsert_recruitment_merge",
            "recruitment_sheets",
            "hires",
            lambda n: (
                n,
                "hires",
                datetime(2025, 1, 1),
                make_sheet(HIRES_HEADER, f"{n};;1;1"),
            ),
        ),
    ],
)
def test_incremental_batch_does_not_rewrite_existing_files(
    spark, warehouse, tmp_path, name, source, stored, row
):
    def run_and_list_files(n_rows):
        input_dir = write_inputs(
            tmp_path / str(n_rows), **{source: map(row, range(n_rows))}
        )
        options = {} if name == "upsert_recruitment_merge" else {"batches": 1}
        JOBS[name](spark, input_dir, warehouse.path, **options)
        return set(warehouse.table(stored).read().inputFiles())

    before = run_and_list_files(30)
    after = run_and_list_files(31)
    assert before < after and spark.read.parquet(*after - before).count() <= 2
