"""Test sketches, samples and confidence intervals against exact results."""

import math
from collections import Counter
from datetime import datetime

import numpy as np
import pytest

from sharetrack.catalog import JOBS
from sharetrack.plans.people.name_upkeep import draw_stratified_sample
from sharetrack.plans.recruitment.uncertainty import (
    bootstrap_shares,
    compute_resampled_sums,
)
from sharetrack.sources.inputs import read_input
from tests.builders import make_member, write_inputs
from tests.comparison import assert_same_rows, query_expected_rows


@pytest.fixture(params=["medium_dir", "odd_dir"])
def input_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_people_is_within_tolerance_at_every_level(spark, input_dir):
    exact = {
        row[:2]: row[2:] for row in query_expected_rows(input_dir, "distinct_people")
    }
    actual = {
        row[:2]: row[2:]
        for row in JOBS["approx_distinct_people"](spark, input_dir).collect()
    }
    assert actual.keys() == exact.keys()
    for group, (n_rows, n_people) in exact.items():
        assert actual[group] == (n_rows, pytest.approx(n_people, rel=0.03))


def test_tenure_percentiles_are_observed_values_within_rank_tolerance(spark, input_dir):
    exact = {
        row[:3]: sorted(row[3])
        for row in query_expected_rows(input_dir, "sorted_tenures")
    }
    actual = JOBS["approx_tenure_percentiles"](spark, input_dir).collect()
    assert actual and {row[:3] for row in actual} == exact.keys()
    for row in actual:
        tenures = exact[row[:3]]
        assert row.n_people == len(tenures)
        for quantile, days in zip((0.25, 0.5, 0.9), row[4:]):
            ranks = [rank for rank, tenure in enumerate(tenures, 1) if tenure == days]
            rank_error = min(abs(rank - quantile * len(tenures)) for rank in ranks)
            assert rank_error <= 0.01 * len(tenures) + 1


def test_sample_is_a_population_subset_with_weights_summing_to_stratum_sizes(
    spark, input_dir
):
    people = query_expected_rows(input_dir, "clean_and_label")
    latest_month = max(row[0] for row in people)
    population = Counter(
        (area, label, ident, team, name)
        for month, ident, area, team, _, _, name, label in people
        if month == latest_month and area is not None
    )
    stratum_sizes = Counter(person[:2] for person in population.elements())
    sample = JOBS["label_review_sample"](spark, input_dir).collect()
    assert Counter(row[:2] + row[3:6] for row in sample) <= population
    expected = [
        (*s, i + 1, n, n / min(n, 5))
        for s, n in stratum_sizes.items()
        for i in range(min(n, 5))
    ]
    assert_same_rows([row[:3] + row[6:] for row in sample], expected)


def test_sample_depends_on_seed_but_not_partitioning(spark):
    columns = ["string(id) AS email", "id AS ident", "'x' AS area", "'x' AS label"]
    people_df = spark.range(200).selectExpr(
        *columns, "'x' AS team", "'x' AS first_name"
    )

    def collect_sample(df, seed):
        return sorted(
            draw_stratified_sample(df, 7, seed).select("draw_no", "ident").collect()
        )

    assert (
        collect_sample(people_df, 1)
        == collect_sample(people_df.repartition(5), 1)
        != collect_sample(people_df, 2)
    )


def test_confidence_interval_matches_standard_bootstrap(spark, tmp_path):
    rng = np.random.default_rng(0)
    totals = {2020: rng.integers(1, 4, 2000), 2021: rng.integers(1, 40, 300)}
    women = {year: rng.binomial(total, 0.3) for year, total in totals.items()}
    rows = [
        (None, f"1.1.{y}", int(n), int(w))
        for y in totals
        for n, w in zip(totals[y], women[y])
    ]
    invalid_rows = [
        (1, "1.1.2020", 0, 0),
        (1, "1.1.2020", 1, 2),
        (1, "1.1.2020", 1, None),
    ]
    invalid_rows.append((1, "x", 1, 1))
    input_dir = write_inputs(
        tmp_path, vacancy_hires=[*rows, *invalid_rows, (1, "1.1.2022", 4, 1)]
    )
    hires_df = read_input(spark, input_dir, "vacancy_hires")

    result = JOBS["bootstrap_hire_share"](spark, input_dir).collect()
    assert_same_rows(
        bootstrap_shares(hires_df.repartition(4), 1000, 0).collect(), result
    )
    actual = {row.calendar_year: row[1:] for row in result}
    assert actual[2022] == (1, 25.0, 25.0, 25.0)
    for year, total in totals.items():
        indices = rng.integers(0, len(total), (2000, len(total)))
        shares = 100 * women[year][indices].sum(axis=1) / total[indices].sum(axis=1)
        assert actual[year][:2] == (
            len(total),
            pytest.approx(100 * women[year].sum() / total.sum()),
        )
        interval = np.percentile(shares, [2.5, 97.5])
        assert actual[year][2:] == pytest.approx(interval, abs=0.4 * shares.std())


@pytest.mark.parametrize("n_rounds", [1, 19, 20, 10**9])
def test_identical_rows_get_a_poisson_weight_for_any_row_count(spark, n_rounds):
    schema = "calendar_year int, n_total long, n_women long, n_rounds long"
    sums_df = compute_resampled_sums(
        spark.createDataFrame([(2020, 1, 0, n_rounds)], schema), 200_000, seed=0
    )
    weights = sums_df.toArrow()["n_total"].to_numpy()
    z_scores = (weights - n_rounds) / n_rounds**0.5
    moments = [np.mean(z_scores**power) for power in (1, 2, 3)]
    assert moments == pytest.approx([0, 1, n_rounds**-0.5], abs=0.03)
    pmf_at_mean = math.exp(
        n_rounds * (math.log(n_rounds) - 1) - math.lgamma(n_rounds + 1)
    )
    assert np.mean(weights == n_rounds) == pytest.approx(pmf_at_mean, abs=0.003)


def test_rejections_are_counted_per_input_and_reason(spark, tmp_path):
    timestamp = datetime(2025, 1, 1)
    input_dir = write_inputs(
        tmp_path,
        member_snapshots=[
            make_member("a"),
            make_member("b", start_text="x"),
            make_member("c", start_text="2019"),
        ],
        vacancy_applicants=[(1, "a", "soon", 1, 1), (2, "a", "1.1.2020", 1, 1)],
        recruitment_sheets=[(1, "hires", timestamp, None)],
        company_files=[(1, timestamp, "company;n_total;n_women\na;1;1\nb;x;1")],
        labour_cubes=[(1, timestamp, "{")],
    )
    expected = [
        ("member_snapshots", "unreadable start", 2),
        ("recruitment_file", "no readable closing date", 1),
        ("recruitment_sheets", "no body", 1),
        ("company_files", "a count is not a whole number", 1),
        ("labour_cubes", "not well-formed JSON", 1),
    ]
    assert_same_rows(
        JOBS["rejected_inputs_summary"](spark, input_dir).collect(), expected
    )
