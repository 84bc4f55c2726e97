"""Test disclosure control with a linear reconstruction attack that knows which counts are unchanged."""

from collections import defaultdict
from functools import cache
from itertools import permutations

import numpy as np
import pytest

from sharetrack.catalog import JOBS
from sharetrack.plans.publishing.disclosure import apply_disclosure_control
from tests.builders import month
from tests.comparison import query_expected_rows

SCHEMA = """stats_table string, snapshot_month date, area string, role_name string,
    n_total long, n_female long, n_unknown long"""


def find_inferable_cells(cell_counts, suppressed):
    """Return suppressed cells that can be derived from role totals and counts known to be unchanged."""
    months = sorted({key[0] for key in cell_counts})
    previous_month = dict(zip(months[1:], months))
    inferable = []
    for role in {key[2] for key in suppressed} - {None}:
        unknowns = [key for key in suppressed if key[2] == role]
        equations = [
            [(m == period) * (-1 if area is None else 1) for m, area, _ in unknowns]
            for period in months
        ]
        for cell, counts in cell_counts.items():
            previous_cell = (previous_month.get(cell[0]), *cell[1:])
            if cell[2] == role and cell_counts.get(previous_cell) == counts:
                equations.append(
                    [(key == cell) - (key == previous_cell) for key in unknowns]
                )
        matrix = np.array(equations, dtype=float)
        determined = np.isclose(np.diag(np.linalg.pinv(matrix, rtol=1e-9) @ matrix), 1)
        inferable += [
            key for key, is_determined in zip(unknowns, determined) if is_determined
        ]
    return inferable


@cache
def true_counts(input_dir):
    return {
        row[1:4]: row[4:]
        for row in query_expected_rows(input_dir, "stacked_statistics")
    }


def find_small_cells(cell_counts):
    return {key for key, counts in cell_counts.items() if counts[0] <= 9}


def find_cells_with_small_remainder(cell_counts):
    area_cells = (key for key in cell_counts if key[1] is not None)
    return {
        key
        for key in area_cells
        if 0 < cell_counts[*key[:2], None][0] - cell_counts[key][0] <= 9
    }


def find_nested_role_disclosures(cell_counts):
    roles = {key[2] for key in cell_counts} - {None}
    nested_roles = [
        (subrole, parent)
        for subrole, parent in permutations(roles, 2)
        if parent in subrole
    ]
    return {
        key
        for subrole, parent in nested_roles
        for key, counts in cell_counts.items()
        if key[2] == subrole
        and 0 < cell_counts.get((*key[:2], parent), (0,))[0] - counts[0] <= 9
    }


def test_attack_succeeds_with_primary_suppression_only(medium_dir):
    cell_counts = true_counts(medium_dir)
    assert find_inferable_cells(cell_counts, find_small_cells(cell_counts))
    assert find_nested_role_disclosures(cell_counts) - find_small_cells(cell_counts)


@pytest.mark.parametrize(
    "inputs, options",
    [
        ("medium_dir", {}),
        ("odd_dir", {}),
        ("medium_dir", {"hide_small_changes": False}),
    ],
)
def test_small_groups_cannot_be_inferred(spark, request, inputs, options):
    input_dir = request.getfixturevalue(inputs)
    cell_counts = true_counts(input_dir)
    release = JOBS["protect_published_tables"](spark, input_dir, **options).collect()
    suppressed = {row[1:4] for row in release if row.is_hidden}
    expected = {
        key: (None,) * 3 if key in suppressed else counts
        for key, counts in cell_counts.items()
    }
    assert {row[1:4]: row[5:] for row in release} == expected and len(release) == len(
        cell_counts
    )

    small_cells = find_small_cells(cell_counts)
    sensitive = (
        small_cells
        | find_cells_with_small_remainder(cell_counts)
        | find_nested_role_disclosures(cell_counts)
    )
    assert sensitive <= suppressed and not sensitive & set(
        find_inferable_cells(cell_counts, suppressed)
    )
    if options:
        assert len(suppressed) <= 1.3 * len(small_cells)
    for period, area, role in cell_counts.keys() - suppressed:
        if area is None:
            remainder = sum(
                cell_counts[key][0]
                for key in suppressed
                if (key[0], key[2]) == (period, role)
            )
        else:
            remainder = (
                cell_counts[period, area, None][0] - cell_counts[period, area, role][0]
            )
        assert not 0 < remainder <= 9


def test_no_two_published_months_differ_by_a_small_group(spark, medium_dir):
    cell_counts = true_counts(medium_dir)
    release = JOBS["protect_published_tables"](spark, medium_dir).collect()
    published = defaultdict(set)
    for row in release:
        if not row.is_hidden:
            published[row.area, row.role_name].add(row[5:])
    deltas = [
        delta
        for series in published.values()
        for delta in np.diff(sorted(n for n, *_ in series))
    ]
    assert deltas and min(deltas) > 9
    suppressed = {row[1:4] for row in release if row.is_hidden}
    assert not find_small_cells(cell_counts) & set(
        find_inferable_cells(cell_counts, suppressed)
    )


def get_hidden_areas(spark, monthly_totals):
    """Return the suppressed cells given one role's monthly totals by area. Each area has 100 people."""
    rows = []
    for month_no, area_totals in enumerate(monthly_totals, 1):
        rows.append(
            (
                "role",
                month(month_no),
                None,
                "r",
                sum(area_totals.values()),
                len(area_totals),
                0,
            )
        )
        for area, total in area_totals.items():
            rows.append(("area_role", month(month_no), area, "r", total, 1, 0))
            rows.append(("area", month(month_no), area, None, 100, 50, 0))
    stats_df = spark.createDataFrame(rows, SCHEMA)
    suppressed_rows = (
        apply_disclosure_control(stats_df, hide_small_changes=False)
        .where("is_hidden")
        .collect()
    )
    return {
        (row.snapshot_month.month, row.area, row.role_name) for row in suppressed_rows
    }


def test_new_cell_among_unchanged_suppressed_cells_gets_cheapest_secondary_suppression(
    spark,
):
    unchanged = {"a": 6, "b": 7}
    monthly_totals = [
        {**unchanged, "c": 20, "d": 30},
        {**unchanged, "c": 21, "d": 31, "e": 1},
    ]
    suppressed = get_hidden_areas(spark, monthly_totals)
    small_cells = {
        (month_no, area, "r") for month_no in (1, 2) for area in unchanged
    } | {(2, "e", "r")}
    assert suppressed == small_cells | {(1, "c", "r")}


def test_prevents_disclosure_between_area_and_role_totals(spark):
    assert get_hidden_areas(spark, [{"a": 95, "b": 20}]) == {
        (1, "a", "r"),
        (1, "b", "r"),
    }
    suppressed = get_hidden_areas(spark, [{"a": 3, "b": 100}])
    assert suppressed == {(1, "a", "r"), (1, "b", "r"), (1, "b", None)}
