"""Tests for the ML jobs, covering holdout accuracy and data leakage."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from sharetrack.catalog import JOBS
from sharetrack.models import labour_forecast, leavers, name_labels
from sharetrack.plans.directory.history import read_snapshots
from sharetrack.sources.warehouse import Warehouse
from tests.builders import make_member, write_inputs
from tests.comparison import assert_same_rows, query_expected_rows

NAME_LABEL_SCHEMA = "first_name string, known_label string"


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "output"))


def test_suffix_model_beats_majority_class_baseline(spark, medium_dir, warehouse):
    scored_rows = JOBS["learn_name_labels"](spark, medium_dir, warehouse.path).collect()
    labelled_rows = [row for row in scored_rows if row.known_label]
    accuracy = np.mean([row.proposed_label == row.known_label for row in labelled_rows])
    baseline_accuracy = max(
        Counter(row.known_label for row in labelled_rows).values()
    ) / len(labelled_rows)
    assert accuracy >= baseline_accuracy + 0.25
    report = warehouse.load("reports/name_label_accuracy").collect()
    assert_same_rows(report, [(len(labelled_rows), float(accuracy), baseline_accuracy)])

    unlabelled_names = {
        row[0] for row in query_expected_rows(medium_dir, "unknown_name_worklist")
    }
    predictions = [row for row in scored_rows if not row.known_label]
    assert {row.first_name for row in predictions} == unlabelled_names
    unlabelled_df = spark.createDataFrame(
        [row[:2] for row in predictions], NAME_LABEL_SCHEMA
    )
    saved_model = warehouse.load(name_labels.MODEL)
    assert_same_rows(
        name_labels.score_names(unlabelled_df, saved_model).collect(), predictions
    )


def test_name_scoring_is_leave_one_out(spark):
    def predict_p_female(label):
        rows = [("Ada", label), ("Ida", "female"), ("A", "male"), ("😀", "male")]
        names_df = spark.createDataFrame(rows, NAME_LABEL_SCHEMA)
        scored_df = name_labels.score_names(
            names_df, name_labels.fit_suffix_model(names_df)
        )
        return dict(scored_df.select("first_name", "p_female").collect())

    as_female = predict_p_female("female")
    as_male = predict_p_female("male")
    assert as_female["Ada"] == as_male["Ada"] and as_female["Ida"] > as_male["Ida"]


def test_forecast_beats_naive_baseline(spark, large_dir, warehouse):
    forecast_pdf = JOBS["forecast_labour_share"](
        spark, large_dir, warehouse.path
    ).toPandas()
    mae, naive_mae = (
        (forecast_pdf[c] - forecast_pdf.actual_pct).abs().mean()
        for c in ("forecast_pct", "naive_pct")
    )
    assert len(forecast_pdf) >= 400 and mae <= 0.9 * naive_mae
    report = warehouse.load("reports/labour_forecast_error").first()
    assert report == pytest.approx((len(forecast_pdf), mae, naive_mae))


def test_forecast_extrapolates_linear_trend_without_holdout_leakage(spark):
    def make_series(occupation, shares):
        quarters = [f"{year}K{n}" for year in range(2020, 2024) for n in range(1, 5)]
        return [
            (occupation, q, float(s))
            for q, s in zip(reversed(quarters), reversed(shares))
        ]

    rows = make_series("rising", [*range(87, 99), 0, 0, 0, 0]) + make_series(
        "short", [5] * 15
    )
    shares_df = spark.createDataFrame(
        [*rows, ("rising", "2024K9", 1.0)],
        ["occupation_code", "quarter_code", "pct_women"],
    )
    expected = [
        ("rising", f"2023K{n}", 0.0, 98.0, min(98.0 + n, 100.0)) for n in range(1, 5)
    ]
    assert_same_rows(labour_forecast.backtest(shares_df).collect(), expected)


def test_expected_leavers_beat_overall_rate_baseline(spark, large_dir, warehouse):
    teams_pdf = JOBS["expected_leavers"](spark, large_dir, warehouse.path).toPandas()
    sse, baseline_sse = (
        ((teams_pdf[column] - teams_pdf.n_left) ** 2).sum()
        for column in ("expected_left", "baseline_left")
    )
    assert len(teams_pdf) >= 1000 and sse <= 0.85 * baseline_sse
    assert teams_pdf.expected_left.between(0, teams_pdf.n_people).all()
    report = warehouse.load("reports/leaver_error").first()
    assert report == pytest.approx((len(teams_pdf), sse, baseline_sse))


def test_expected_leavers_do_not_depend_on_latest_month(spark, warehouse, tmp_path):
    history_rows = [make_member(p, 1) for p in "abcd"] + [
        make_member(p, 2) for p in "abc"
    ]
    history_rows += [make_member("x", 2, email=""), make_member("y", 2, team=None)]

    def run_job(subdir, latest_rows):
        input_dir = write_inputs(
            tmp_path / subdir, member_snapshots=history_rows + latest_rows
        )
        return JOBS["expected_leavers"](spark, input_dir, warehouse.path).collect()

    assert run_job("untrained", []) == []
    (low_churn,), (high_churn,) = run_job(
        "few", [make_member(p, 3) for p in "abc"]
    ), run_job("many", [make_member("a", 3)])
    assert low_churn[:4] == ("Owls", 3, 0, 0.75) and high_churn[:4] == (
        "Owls",
        3,
        2,
        0.75,
    )
    assert low_churn.expected_left == high_churn.expected_left

    people_df = leavers.segment_people(read_snapshots(spark, str(tmp_path / "many")))
    scored_df = leavers.score_people(people_df, warehouse.load(leavers.MODEL_TABLE))
    assert {row.p_leave for row in scored_df.collect()} == {0.25}


def compute_team_role_profiles(input_dir):
    people = query_expected_rows(input_dir, "clean_and_label")
    latest_month = max(row[0] for row in people)
    teams = defaultdict(list)
    for month, _, _, team, role_list, *_ in people:
        if month == latest_month and team is not None:
            teams[team].append(set((role_list or "").split(", ")) - {""})
    roles = sorted(
        {
            role
            for members in teams.values()
            for member_roles in members
            for role in member_roles
        }
    )
    return {
        team: np.mean(
            [[role in member_roles for role in roles] for member_roles in members],
            axis=0,
        )
        for team, members in teams.items()
        if len(members) > 4
    }


def test_team_clusters_are_compact_and_deterministic(
    spark, medium_dir, warehouse, configure
):
    assignments = JOBS["cluster_teams_by_roles"](
        spark, medium_dir, warehouse.path
    ).collect()
    profiles = compute_team_role_profiles(medium_dir)
    assert sorted(row.team for row in assignments) == sorted(profiles)
    for row in assignments:
        centroid = np.mean(
            [profiles[r.team] for r in assignments if r.team_kind == row.team_kind],
            axis=0,
        )
        assert row.distance == pytest.approx(
            np.linalg.norm(profiles[row.team] - centroid)
        )
    total_sum_of_squares = np.var(list(profiles.values()), axis=0).sum() * len(profiles)
    assert sum(row.distance**2 for row in assignments) <= 0.82 * total_sum_of_squares
    sizes = dict(
        warehouse.load("reports/team_kinds").select("team_kind", "n_teams").collect()
    )
    assert sizes == Counter(row.team_kind for row in assignments) and sorted(sizes) == [
        1,
        2,
        3,
        4,
    ]

    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert_same_rows(
        JOBS["cluster_teams_by_roles"](spark, medium_dir).collect(), assignments
    )


def test_identical_profiles_share_cluster_even_without_roles(spark, tmp_path):
    teams = {
        "a": (None, 5),
        "b": ("", 6),
        "c": ("x, y", 5),
        "d": ("y, x, x", 7),
        "small": ("z", 4),
    }
    rows = [
        make_member(f"{team}{n}", team=team, role_list=roles)
        for team, (roles, size) in teams.items()
        for n in range(size)
    ]
    result_df = JOBS["cluster_teams_by_roles"](
        spark, write_inputs(tmp_path, member_snapshots=rows)
    )
    a, b, c, d = sorted(result_df.collect())
    assert a.team_kind == b.team_kind != c.team_kind == d.team_kind
    assert [row.distance for row in (a, b, c, d)] == [0.0] * 4


def test_clustering_handles_fewer_teams_than_clusters(spark, tmp_path):
    def make_role_list(start):
        return ", ".join(f"role {n}" for n in range(start, start + 20))

    rows = [
        make_member(f"{team}{n}", team=team, role_list=make_role_list(start))
        for start, team in enumerate("abc")
        for n in range(5)
    ]
    result_df = JOBS["cluster_teams_by_roles"](
        spark, write_inputs(tmp_path, member_snapshots=rows)
    )
    assert sorted(result_df.select("team_kind", "distance").collect()) == [
        (1, 0),
        (2, 0),
        (3, 0),
    ]


def test_clustering_separates_teams_differing_only_in_rare_roles(spark, tmp_path):
    def make_role_list(team):
        return ", ".join(
            f"{prefix} {n}" for prefix in ("common", team) for n in range(256)
        )

    rows = [
        make_member(f"{team}{n}", team=team, role_list=make_role_list(team))
        for team in "abcd"
        for n in range(5)
    ]
    result_df = JOBS["cluster_teams_by_roles"](
        spark, write_inputs(tmp_path, member_snapshots=rows)
    )
    assert sorted(result_df.select("team_kind", "distance").collect()) == [
        (n, 0) for n in (1, 2, 3, 4)
    ]
