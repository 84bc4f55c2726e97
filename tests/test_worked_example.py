"""Test jobs against results calculated by hand, independently of the jobs and their SQL."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from typing import NamedTuple

import pytest

from sharetrack.catalog import JOBS
from tests.builders import write_inputs
from tests.comparison import assert_same_rows
from tests.worked_example import (
    APR,
    FEB,
    FETCHED_AT,
    JAN,
    JUN,
    MAR,
    MAY,
    ORGANISATION_TABLES,
    THREE_AREA_TABLES,
)


class ExpectedResult(NamedTuple):
    """Expected output rows for a job run on `tables` and filtered by `where`."""

    rows: list[tuple]
    where: str = "true"
    tables: dict = ORGANISATION_TABLES


def expect_for_month(
    month: date, rows: list[tuple], tables: dict = ORGANISATION_TABLES
) -> ExpectedResult:
    return ExpectedResult(
        [(month, *row) for row in rows], f"snapshot_month = DATE '{month}'", tables
    )


CHART_TITLE = "uttrekk per 2024-04-01 00:00:00"
SENIOR = "Senior Utvikler"
LEAD = "Tech lead"
OFFERS = "Tilbud studieplass"
CUBE_CELL = ("251", "Lonsstakere", "2024K1", "999D")

EXPECTED_STATISTICS = {
    "area_stats": expect_for_month(APR, [("North", 10, 6, 1), ("South", 5, 0, 0)]),
    "area_role_stats": expect_for_month(
        APR,
        [
            ("North", "Utvikler", 7, 4, 0),
            ("North", SENIOR, 3, 0, 0),
            ("North", LEAD, 2, 2, 0),
            ("North", "Los", 1, 0, 1),
            ("South", "Utvikler", 1, 0, 0),
            ("South", SENIOR, 1, 0, 0),
            ("South", "Los", 4, 0, 0),
        ],
    ),
    "role_stats": expect_for_month(
        APR,
        [("Utvikler", 8, 4, 0), (SENIOR, 4, 0, 0), (LEAD, 2, 2, 0), ("Los", 5, 0, 1)],
    ),
    **dict.fromkeys(
        ("monthly_update", "incremental_statistics"),
        ExpectedResult(
            [
                ("area", MAY, "North", None, 2, 2, 0),
                ("role", MAY, None, "Utvikler", 2, 2, 0),
                ("area_role", MAY, "North", "Utvikler", 2, 2, 0),
            ],
            f"snapshot_month > DATE '{APR}'",
        ),
    ),
    "area_label_shares": ExpectedResult(
        [
            (FEB, "North", "female", 7, 11, 63.6),
            (FEB, "North", "male", 4, 11, 36.4),
            (FEB, "North", "unknown", 0, 11, 0.0),
        ],
        "n_total = 11",
    ),
    "fractional_area_stats": expect_for_month(
        APR,
        [
            ("North", 9.5, 5.5, 1.0, 10),
            ("East", 0.5, 0.5, 0.0, 0),
            ("South", 5.0, 0.0, 0.0, 5),
        ],
    ),
    "org_rollup": expect_for_month(
        APR,
        [
            ("all", None, None, None, 15, 6, 1),
            *((level, "North", None, None, 10, 6, 1) for level in ("area", "cluster")),
            *((level, "South", None, None, 5, 0, 0) for level in ("area", "cluster")),
            *((level, "East", None, None, 1, 1, 0) for level in ("area", "cluster")),
            ("team", "North", None, "Owls", 10, 6, 1),
            ("team", "South", None, "Swifts", 5, 0, 0),
            ("team", "East", None, "Swifts", 1, 1, 0),
        ],
    ),
    "segregation_index": expect_for_month(
        APR,
        [("area", 2, 6, 8, 5 / 8), ("team", 2, 6, 8, 5 / 8), ("role", 4, 6, 8, 1.0)],
    ),
    "area_share_bounds": expect_for_month(
        APR, [("North", 10, 60.0, 70.0, 600 / 9, 600 / 14, "above")]
    ),
    "area_share_change": ExpectedResult(
        [
            (JAN, "North", 10, 60.0, None, None, 1),
            (FEB, "North", 11, 700 / 11, 40 / 11, None, 1),
            (APR, "North", 10, 60.0, None, None, 1),
        ]
    ),
    "area_share_trend": ExpectedResult(
        [("North", 6, 60.0, 120.0, 180.0), ("South", 6, 20.0, 0.0, 20.0)],
        tables=THREE_AREA_TABLES,
    ),
    "share_change_decomposition": expect_for_month(
        FEB, [("North", 40 / 11 * 65 / 96, 100 / 48 * 34 / 55), ("South", 0.0, 0.0)]
    ),
}

EXPECTED_CHARTS = {
    "latest_area_chart": ExpectedResult(
        [
            ("North", "pct_female", 60.0, 10, 1, CHART_TITLE),
            ("North", "pct_unknown", 10.0, 10, 1, CHART_TITLE),
        ]
    ),
    "role_trend_chart": ExpectedResult(
        [(JAN, "Utvikler", 5, 60.0, 10), (FEB, "Utvikler", 5, 64.0, 11)]
    ),
    "population_share_pies": ExpectedResult(
        [
            ("everyone", "K", 6, 6 / 14),
            ("internal", "K", 6, 6 / 14),
            ("Utvikler", "K", 4, 1.0),
            ("Junior Utvikler", "K", 0, None),
            (SENIOR, "K", 0, 0.0),
            (LEAD, "K", 2, 1.0),
        ],
        "slice_name = 'K'",
    ),
    "dashboard_headlines": ExpectedResult(
        [
            ("staff", "2024-04", 40.0),
            ("labour_market", "2024K1", 25.0),
            ("admissions", "2024", 37.5),
        ]
    ),
    "dashboard_refresh": ExpectedResult(
        [
            ("areas", "pct_female", "North", 60.0),
            ("areas", "pct_unknown", "North", 10.0),
            ("roles", "Utvikler", "2024-02-01", 64.0),
            ("labour", "999D", "2024K1", 25.0),
            ("admissions", OFFERS, "2024", 37.5),
            ("headlines", "labour_market", "2024K1", 25.0),
            ("headlines", "admissions", "2024", 37.5),
            ("hires", "hires_women", "2024", 2.0),
            ("hires", "hires_men", "2024", 1.0),
            ("recruitment_shares", "pct_women_hires", "2024", 200 / 3),
            ("recruitment_shares", "pct_women_applicants", "2024", 40.0),
        ],
        "x_text IN ('North', '2024-02-01', '2024K1', '2024')",
    ),
    "monthly_release": ExpectedResult(
        [("headlines", "staff", "2024-05", 100.0)], "series = 'staff'"
    ),
    "talent_funnel": ExpectedResult(
        [
            (2024, "offers", 1, 3.0, 8.0, 37.5, None),
            (2024, "labour_market", 2, 25.0, 100.0, 25.0, -12.5),
            (2024, "applicants", 3, 8.0, 20.0, 40.0, 15.0),
            (2024, "hires", 4, 2.0, 3.0, 200 / 3, 80 / 3),
            (2024, "developers", 5, 4.0, 8.0, 50.0, -50 / 3),
        ],
        "calendar_year = 2024",
    ),
    "suppressed_area_role_release": expect_for_month(
        JUN,
        [
            ("North", "Utvikler", "cover", None, None, None),
            ("South", "Utvikler", "shown", 10, 2, 0),
            ("West", "Utvikler", "small", None, None, None),
        ],
        THREE_AREA_TABLES,
    ),
}

EXPECTED_DIRECTORY = {
    "loaded_months_calendar": ExpectedResult(
        [
            (JAN, 16, 0, "loaded"),
            (FEB, 16, 0, "loaded"),
            (MAR, 0, 0, "missing"),
            (APR, 17, 0, "loaded"),
            (MAY, 0, 1, "waiting"),
        ]
    ),
    "load_monthly_snapshot": ExpectedResult(
        [
            (
                "W2",
                None,
                "North",
                None,
                "Owls",
                "Ada",
                "Berg",
                "internal",
                "Utvikler",
                None,
            )
            + ("w2@org.example", "2020-01-01", None, month)
            for month in (JAN, FEB, APR, MAY)
        ],
        "ident = 'W2'",
    ),
    "approx_distinct_people": ExpectedResult(
        [("North", None, 32, 13), ("South", None, 16, 7), (None, None, 49, 18)],
        "calendar_year IS NULL AND n_rows > 1",
    ),
    "check_waiting_exports": ExpectedResult([(FETCHED_AT, MAY, 2, 17, True, True)]),
    "snapshot_delimited_export": ExpectedResult(
        [
            (
                "ODD",
                None,
                "North",
                None,
                None,
                "Ada",
                "Berg",
                "internal",
                "Utvikler",
                None,
            )
            + ("W0@org.example", "soon", None, JAN)
        ],
        "ident = 'ODD'",
    ),
    "snapshot_quality_report": ExpectedResult(
        [
            (JAN, 16, 1, 0, 0, 0, 0, 15, 0, 0),
            (FEB, 16, 0, 0, 0, 0, 0, 16, 0, 0),
            (APR, 17, 0, 0, 0, 1, 1, 15, 0, 1),
        ]
    ),
    "current_rule_gap": ExpectedResult(
        [(JAN, "North", 10, 0, 1, 0), (APR, "South", 5, 0, 0, 1)],
        "n_date_only + n_open_only + n_neither > 0",
    ),
    "snapshot_changes": ExpectedResult(
        [
            (FEB, "IDA", "North", "Owls", JAN, "added"),
            (APR, "IDA", "North", "Owls", FEB, "removed"),
            (APR, "W0", "North", "Owls", FEB, "changed"),
            (APR, "W0", "East", "Swifts", FEB, "added"),
        ],
        "ident IN ('IDA', 'W0', 'W5')",
    ),
    "late_registrations": ExpectedResult([(FEB, 0, 1), (FEB, 1, 1)]),
    "daily_memberships": ExpectedResult(
        [
            (area, date(2024, *day), n_memberships)
            for day, counts in {
                (2, 14): (11, 6),
                (2, 15): (11, 5),
                (3, 1): (10, 5),
            }.items()
            for area, n_memberships in zip(("North", "South"), counts)
        ],
        "string(calendar_day) IN ('2024-02-14', '2024-02-15', '2024-03-01', '2024-04-02')",
    ),
    "resolve_identities": ExpectedResult(
        [("ODD", "ODD", 2, 1), ("W0", "ODD", 2, 1), ("K", "K", 1, 1)],
        "n_idents > 1 OR ident = 'K'",
    ),
    "label_source_coverage": expect_for_month(
        FEB,
        [
            ("male_list", 8, 1, 8 / 16),
            ("dictionary", 6, 1, 6 / 16),
            ("female_list", 1, 1, 1 / 16),
            ("ambiguous", 1, 1, 1 / 16),
        ],
    ),
    "frequent_first_names": ExpectedResult(
        [
            ("Ada", "female", 21),
            ("Bo", "male", 24),
            ("Kim", "unknown", 3),
            ("Ida", "female", 1),
        ]
    ),
    "unknown_name_worklist": ExpectedResult([("Kim", 3, 1, "Tim", "male", 1)]),
    "name_list_audit": ExpectedResult(
        [
            ("female", "Ida", 1, 1, "fills_gap"),
            ("female", "Bo", 1, 24, "overruled_by_male_list"),
            ("male", "Bo", 1, 24, "repeats_dictionary"),
        ]
    ),
}

EXPECTED_PEOPLE = {
    "upsert_person_roster": ExpectedResult(
        [
            (
                "ida@org.example",
                "IDA",
                "North",
                "Owls",
                "Utvikler",
                "female",
                FEB,
                FEB,
                1,
                False,
            )
        ],
        "NOT is_active OR n_months != 3",
    ),
    "person_history": ExpectedResult(
        [
            ("k@org.example", JAN, APR, "South", "Larks", "Los", "internal", 2),
            ("k@org.example", APR, None, "North", "Owls", "Los", "internal", 1),
            ("m0@org.example", JAN, None, "North", "Owls", SENIOR, "internal", 3),
        ],
        "email IN ('k@org.example', 'm0@org.example')",
    ),
    "joiners_and_leavers": ExpectedResult(
        [
            (FEB, "North", "female", 6, 1, 0, 0, 0, 7),
            (FEB, "North", "male", 4, 0, 0, 0, 0, 4),
            (FEB, "South", "male", 4, 0, 0, 0, 0, 4),
            (FEB, "South", "unknown", 1, 0, 0, 0, 0, 1),
            (APR, "North", "female", 7, 0, 1, 0, 0, 6),
            (APR, "North", "male", 4, 0, 0, 0, 1, 3),
            (APR, "North", "unknown", 0, 0, 0, 1, 0, 1),
            (APR, "South", "male", 4, 0, 0, 1, 0, 5),
            (APR, "South", "unknown", 1, 0, 0, 0, 1, 0),
        ]
    ),
    "area_moves": ExpectedResult(
        [("North", "South", 1, 0, 0), ("South", "North", 1, 0, 0)]
    ),
    "role_transitions": ExpectedResult([("Utvikler", LEAD, 2, 2)]),
    "project_area_mix": ExpectedResult(
        [
            # Women have a retention rate of 12/13 and an average of 0.5 joiners per step.
            ("North", "female", 2, (6 * 12 / 13 + 0.5) * 12 / 13 + 0.5),
            # Men have a North-to-South transition rate of 1/8.
            ("North", "male", 2, 3 * 49 / 64),
            ("South", "male", 2, 8 - 3 * 49 / 64),
            ("North", "unknown", 2, 0.0),
            ("South", "unknown", 2, 0.0),
        ],
        "step_no = 2",
    ),
    "approx_tenure_percentiles": expect_for_month(
        JAN, [("internal", "male", 18, 1461, 1461, 1461)], THREE_AREA_TABLES
    ),
    "cohort_retention": ExpectedResult(
        [(FEB, "female", 0, 1, 1, 1.0), (FEB, "female", 2, 1, 0, 0.0)]
    ),
    "time_to_tech_lead": ExpectedResult(
        [("female", 0, 7, 0, 1, 1.0), ("female", 3, 6, 2, 4, 2 / 3)]
    ),
}

EXPECTED_ROLES = {
    "role_vocabulary": ExpectedResult(
        [
            ("Los", 1, 15, 1, JAN, APR),
            (SENIOR, 2, 12, 1, JAN, APR),
            (LEAD, 3, 2, 1, APR, APR),
            ("Utvikler", 4, 17, 1, JAN, APR),
        ]
    ),
    "role_match_audit": ExpectedResult(
        [("Utvikler", True, 17, 29, 29)], "n_pattern != n_exact"
    ),
    "area_role_stats_exact": expect_for_month(
        JAN,
        [
            ("North", "Utvikler", 6, 6, 0),
            ("North", SENIOR, 4, 0, 0),
            ("South", "Los", 5, 0, 1),
        ],
    ),
    "role_share_rolling": expect_for_month(
        APR,
        [
            ("Utvikler", "internal", 4, 3, 16, 100.0),
            (SENIOR, "internal", 4, 3, 12, 0.0),
            (LEAD, "internal", 2, 1, 2, 100.0),
            ("Los", "internal", 5, 3, 15, 0.0),
        ],
    ),
    "leadership_gap": expect_for_month(
        APR, [("North", 2, 2, 8, 4, None), ("South", 0, 0, 5, 0, None)]
    ),
    "role_adjusted_area_shares": expect_for_month(
        JUN,
        [("North", 10, 6, 80 / 21, 460 / 21), ("South", 10, 2, 80 / 21, -380 / 21)],
        THREE_AREA_TABLES,
    ),
}

EXPECTED_TEAMS = {
    "team_label_report": ExpectedResult(
        [
            *[("Swifts", "male", "Los")] * 4,
            ("Swifts", "male", SENIOR),
            ("Swifts", "female", "Los"),
        ],
        "NOT team <=> 'Owls'",
    ),
    "team_women_histogram": ExpectedResult(
        [("all", 6, 1), ("all", 1, 1), ("developers", 4, 1)]
    ),
    "teams_without_women_streaks": ExpectedResult(
        [("Larks", JAN, FEB, 2, 5, False), ("Swifts", APR, APR, 1, 5, True)]
    ),
    "team_mix_against_chance": expect_for_month(
        JAN,
        [
            (0, 1, 0.6**10 + 0.6**5),
            (1, 0, 10 * 0.4 * 0.6**9 + 5 * 0.4 * 0.6**4),
            (2, 0, 45 * 0.4**2 * 0.6**8 + 10 * 0.4**2 * 0.6**3),
        ],
    ),
    "leaving_by_team_mix": ExpectedResult(
        [
            ("female", 3, 13, 0, 1, 100 / 13),
            ("male", 3, 8, 1, 0, 0.0),
            ("male", 0, 8, 4, 0, 0.0),
            ("unknown", 0, 2, 1, 0, 0.0),
        ]
    ),
    "team_network_components": ExpectedResult(
        [("Owls", 1, "Owls", 2, 15, 6), ("Swifts", 1, "Owls", 2, 15, 6)]
    ),
    "distance_to_female_lead": ExpectedResult(
        [("Owls", 0, "Owls"), ("Swifts", 1, "Owls")]
    ),
    "team_lineage": ExpectedResult(
        [
            ("Larks", JAN, FEB, "Swifts", "Swifts", 1),
            ("Swifts", APR, APR, None, "Swifts", 0),
            ("Owls", JAN, APR, None, "Owls", 0),
        ]
    ),
    "team_history": ExpectedResult(
        [("Swifts", month, 1, 5, 0) for month in (JAN, FEB, APR)],
        "final_team != 'Owls'",
    ),
}

EXPECTED_RECRUITMENT = {
    "read_recruitment_sheets": ExpectedResult([(7, 9, "hires", 1, None, "x", 2, 1)]),
    "merge_applicants_hires": ExpectedResult(
        [
            (1, "Los", "05.01.2024", 10, 4, "1.3.2024", 2, 1),
            (1, "Los", "05.01.2024", 10, 4, None, 1, 1),
            (2, None, None, None, 1, None, None, None),
            (None, "Los", "1.2.2022", 3, 1, "1.2.2022", 4, 0),
        ]
    ),
    "upsert_recruitment_merge": ExpectedResult(
        [(1, "Los", "05.01.2024", 10, 4, "x", 2, 1)], "vacancy_id = 1"
    ),
    "yearly_recruitment": ExpectedResult(
        [
            (2022, 3, 1, 4, 0, 4, 100 / 3, 0.0),
            (2023, 0, 0, 0, 0, 0, None, None),
            (2024, 20, 8, 3, 2, 1, 40.0, 200 / 3),
        ]
    ),
    "hiring_selection_ratio": ExpectedResult([(2024, "Los", 1, 4, 6, 2, 1, 3.0)]),
    "recruitment_consistency_check": ExpectedResult(
        [
            (1, "applicants_multiplied", 2, 2),
            (2, "null_total_wins", 2, 0),
            (None, "more_hires_than_applicants", 1, 1),
            (9, "women_exceed_total", 0, 1),
            (9, "hires_without_applicants", 0, 1),
        ]
    ),
}

EXPECTED_BENCHMARKS = {
    "flatten_labour_cubes": ExpectedResult(
        [
            (1, 1, *CUBE_CELL, "1", "251", "999D", "1", 70.0),
            (2, 1, *CUBE_CELL, "2", "251", "999D", "2", 25.0),
        ],
        "cell_no = 1",
    ),
    "cube_cell_conflicts": ExpectedResult(
        [(*CUBE_CELL, "2", 2, 2, 20.0, 25.0, 20.0, 25.0)]
    ),
    "cube_total_check": ExpectedResult([(1, "sex", *CUBE_CELL, "0", 100.0, 90.0)]),
    "upsert_labour_cells": ExpectedResult(
        [
            (*CUBE_CELL, "1", 70.0, 1, FETCHED_AT),
            (*CUBE_CELL, "2", 25.0, 2, FETCHED_AT),
        ],
        "occupation_code = '251' AND sex_code != '0'",
    ),
    "labour_market_by_age": ExpectedResult(
        [("2024K1", "999D", 4, 100.0, 70.0, 25.0, 25.0)]
    ),
    "labour_market_yearly": ExpectedResult([(2024, 100.0, 25.0)]),
    "occupation_ranking": ExpectedResult(
        [
            ("2024K1", "251", 100.0, 25.0, 25.0, 2, 2),
            ("2024K1", "311", 40.0, 30.0, 75.0, 1, 2),
        ]
    ),
    "admissions_against_typed_series": ExpectedResult(
        [(2022, 32.2, None, None), (2023, 33.4, 33.3, -0.1), (2024, 34.6, 37.5, 2.9)],
        "admission_year >= 2022",
    ),
    "admissions_vs_labour_chart": ExpectedResult(
        [
            (2023, OFFERS, 33.3, 2023, None),
            (2023, "IT ansatte", None, 2023, None),
            (2024, OFFERS, 37.5, 2024, 2024),
            (2024, "IT ansatte", 25.0, 2024, 2024),
        ]
    ),
    "read_company_files": ExpectedResult(
        [
            (1, 2, "A", 10, 1),
            (1, 3, "B;C", 20, 6),
            (1, 4, "A", 40, 8),
            (1, 5, "Kvesto", 5, 0),
        ]
    ),
    "company_comparison": ExpectedResult(
        [
            (1, 4, "A", 40, 8, 20.0, "middle right"),
            (1, 5, "Kvesto", 5, 0, 0.0, "top left"),
        ],
        "line_no > 3",
    ),
    "company_size_benchmark": ExpectedResult(
        [("1-9", 1, 0.0, 0.0, 0.0, 0.0), ("10-99", 2, 1400 / 60, 22.5, 25.0, 27.5)]
    ),
}

EXPECTED_RESULTS = (
    EXPECTED_STATISTICS
    | EXPECTED_CHARTS
    | EXPECTED_DIRECTORY
    | EXPECTED_PEOPLE
    | EXPECTED_ROLES
    | EXPECTED_TEAMS
    | EXPECTED_RECRUITMENT
    | EXPECTED_BENCHMARKS
)


@pytest.fixture(scope="module")
def results(spark, request, tmp_path_factory):
    """Run the job for each selected test case and return the futures by job name.

    Small jobs spend most of their time on query planning, so several run concurrently.
    """

    def run_job(name, tmp_dir):
        input_dir = write_inputs(tmp_dir, **EXPECTED_RESULTS[name].tables)
        return (
            JOBS[name](spark, input_dir).where(EXPECTED_RESULTS[name].where).collect()
        )

    selected_items = (
        item
        for item in request.session.items
        if item.function is test_job_gives_these_rows
    )
    job_names = [item.callspec.params["name"] for item in selected_items]
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {
            name: pool.submit(run_job, name, tmp_path_factory.mktemp(name))
            for name in job_names
        }


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_job_gives_these_rows(results, name):
    assert_same_rows(results[name].result(), EXPECTED_RESULTS[name].rows)
