"""Statistical disclosure control: suppress small groups and the cells that would reveal them.

`protect_published_tables` assumes an attacker who has all three tables for all months and

* subtracts a role's visible areas from its total,
* subtracts a role in an area from the area total,
* subtracts a role from a broader one, such as 'Senior Utvikler' from 'Utvikler',
* subtracts one month of a group from another, to infer the labels of its net joiners,
* knows when a role makes up an entire area, and
* knows when a group is unchanged from one month to the next.

Because of the last point, cells are suppressed per spell: a run of months with unchanged counts.

Most groups change by only a few people a month, so protecting against differencing between months
leaves few points in each series. `hide_small_changes=False` disables that protection.
"""

import heapq
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sharetrack.operators.calendar import Months
from sharetrack.operators.composition import COUNT_COLUMNS, SMALL_GROUP_THRESHOLD
from sharetrack.operators.joins import equi_join, lookup_join
from sharetrack.operators.patterns import find_patterns, find_substrings
from sharetrack.operators.reshape import with_run_number
from sharetrack.plans.areas.statistics import AREA_MONTH_KEYS
from sharetrack.plans.publishing.statistics import compute_statistics
from sharetrack.plans.roles.statistics import (
    AREA_ROLE_MONTH_KEY,
    ROLE_MONTH_KEY,
    count_area_roles,
    read_role_list_counts,
)
from sharetrack.session import checkpoint
from sharetrack.sources.warehouse import Warehouse

# Pickle this module's pandas function by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SERIES_KEY = ["area", "role_name"]
_SPELL_KEY = [*_SERIES_KEY, "start"]


def _mask_counts_sql(condition: str) -> list[str]:
    return [f"if({condition}, NULL, {name}) AS {name}" for name in COUNT_COLUMNS]


def apply_complementary_suppression(area_roles: DataFrame) -> DataFrame:
    """Suppress small cells, plus the next smallest where a month and role have only one."""
    is_small = f"n_total <= {SMALL_GROUP_THRESHOLD}"
    complementary_cells = checkpoint(
        area_roles.groupBy(*ROLE_MONTH_KEY)
        .agg(
            F.expr(f"count_if({is_small}) AS n_small"),
            F.expr(
                f"min_by(area, struct(n_total, area)) FILTER (WHERE NOT {is_small}) AS area"
            ),
        )
        .where("n_small = 1")
    )
    state_sql = f"CASE WHEN {is_small} THEN 'small' WHEN n_small = 1 THEN 'cover' ELSE 'shown' END"
    return (
        area_roles.join(complementary_cells, AREA_ROLE_MONTH_KEY, "left")
        .withColumn("cell_state", F.expr(state_sql))
        .selectExpr(
            *AREA_ROLE_MONTH_KEY,
            "cell_state",
            *_mask_counts_sql("cell_state != 'shown'"),
        )
    )


def suppressed_area_role_release(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Release the area-role table so that no lone small cell can be derived from its role total.

    `cell_state` is 'small', 'cover' (suppressed to protect a small cell) or 'shown'. Counts are
    null for all but 'shown' cells, both in the result and in the stored `releases/area_roles`.
    """
    list_counts = read_role_list_counts(spark, input_dir, output_dir)
    area_roles = checkpoint(count_area_roles(list_counts).accepted)
    return Warehouse(spark, output_dir).save(
        "releases/area_roles", apply_complementary_suppression(area_roles)
    )


def apply_disclosure_control(
    statistics: DataFrame, hide_small_changes: bool = True
) -> DataFrame:
    """Add `is_hidden` to the unioned statistics and set the suppressed counts to null.

    The suppression reason is omitted, since knowing that a cell is small narrows down the others.
    """
    cells = _mark_sensitive_spells(statistics)
    if hide_small_changes:
        cells = _mark_small_changes(cells)
    cells = checkpoint(cells.withColumn("is_hidden", F.col("is_sensitive")))
    for rule in (
        _find_within_month_suppressions,
        _find_cross_month_suppressions,
        _find_areas_matching_hidden_cells,
    ):
        to_suppress = (
            rule(cells).select(_SPELL_KEY).distinct().withColumn("chosen", F.lit(True))
        )
        flagged = equi_join(cells, to_suppress, _SPELL_KEY, "left", nulls_match=True)
        cells = checkpoint(
            flagged.withColumn(
                "is_hidden", F.expr("is_hidden OR chosen IS NOT NULL")
            ).drop("chosen")
        )
    return cells.selectExpr(
        "stats_table", *AREA_ROLE_MONTH_KEY, "is_hidden", *_mask_counts_sql("is_hidden")
    )


def _mark_sensitive_spells(statistics: DataFrame) -> DataFrame:
    """Assign each cell to a spell covering months [`start`, `end`) and flag the sensitive spells.

    A spell is sensitive if it is small, or if in any month subtracting it from its area or from a
    broader role leaves a small remainder.
    """
    month_index = Months.of(statistics, "snapshot_month").position("snapshot_month")
    area_totals = statistics.where("role_name IS NULL").selectExpr(
        *AREA_MONTH_KEYS, "n_total AS n_area"
    )
    nested_cells = _find_nested_role_disclosures(statistics).withColumn(
        "is_nested", F.lit(True)
    )
    cells = lookup_join(statistics, area_totals, AREA_MONTH_KEYS, "left")
    cells = equi_join(
        cells, checkpoint(nested_cells), AREA_ROLE_MONTH_KEY, "left", nulls_match=True
    )
    has_small_remainder = (
        f"(n_area - n_total BETWEEN 1 AND {SMALL_GROUP_THRESHOLD}) IS TRUE"
    )
    is_sensitive = f"n_total <= {SMALL_GROUP_THRESHOLD} OR {has_small_remainder} OR is_nested IS TRUE"
    spell_window = Window.partitionBy(*_SERIES_KEY, "run_no")
    return with_run_number(
        cells, _SERIES_KEY, month_index, same=COUNT_COLUMNS
    ).withColumns(
        {
            "start": F.min(month_index).over(spell_window),
            "end": F.max(month_index).over(spell_window) + 1,
            "is_sensitive": F.max(F.expr(is_sensitive)).over(spell_window),
        }
    )


def _find_nested_role_disclosures(statistics: DataFrame) -> DataFrame:
    """Find cells that differ by a small group from a broader role in the same month and area.

    Roles are matched as patterns, so a role that matches another's name includes all its people.
    """
    cells = statistics.where(
        f"role_name IS NOT NULL AND n_total > {SMALL_GROUP_THRESHOLD}"
    )
    roles = checkpoint(cells.select("role_name").distinct())
    wider_roles = roles.toDF("wider_role")
    role_pairs = (
        find_patterns(roles, wider_roles)
        .unionByName(find_substrings(roles, wider_roles))
        .distinct()
    )
    nested_cells = lookup_join(
        cells, checkpoint(role_pairs.where("role_name != wider_role")), ["role_name"]
    )
    wider_cells = cells.selectExpr(
        *AREA_MONTH_KEYS, "role_name AS wider_role", "n_total AS n_wider"
    )
    return (
        equi_join(
            nested_cells,
            wider_cells,
            [*AREA_MONTH_KEYS, "wider_role"],
            "inner",
            nulls_match=True,
        )
        .where(f"n_wider - n_total BETWEEN 1 AND {SMALL_GROUP_THRESHOLD}")
        .select(AREA_ROLE_MONTH_KEY)
        .distinct()
    )


def _mark_small_changes(cells: DataFrame) -> DataFrame:
    """Flag counts that differ by only a small group from any visible in an earlier month."""
    cumulative_window = Window.partitionBy(*_SERIES_KEY).orderBy("snapshot_month")
    counts = F.struct(*COUNT_COLUMNS)
    is_sensitive = F.col("is_sensitive")

    def append_if_safe(acc: Column, candidate: Column) -> Column:
        is_close = F.exists(
            acc,
            lambda prev: F.abs(candidate.n_total - prev.n_total)
            <= SMALL_GROUP_THRESHOLD,
        )
        return F.when(is_close, acc).otherwise(F.array_append(acc, candidate))

    visible_counts = F.aggregate(
        "candidates", F.array_repeat(counts, 0), append_if_safe
    )
    return (
        cells.withColumn(
            "candidates",
            F.collect_list(F.when(~is_sensitive, counts)).over(cumulative_window),
        )
        .withColumn(
            "is_sensitive", is_sensitive | ~F.array_contains(visible_counts, counts)
        )
        .drop("candidates")
    )


def _cheapest_visible_spell_sql(condition: str = "true") -> str:
    """Return SQL to pick a visible spell to suppress: areas before totals, shortest, then smallest."""
    cost = "struct(area IS NULL, end - start, n_total, area)"
    return f"min_by(struct(area, start), {cost}) FILTER (WHERE NOT is_hidden AND ({condition}))"


def _find_within_month_suppressions(cells: DataFrame) -> DataFrame:
    """Pick one more spell to suppress wherever the remainder of a visible role total is a small
    group, or reveals that each suppressed cell is one person or that none contains a woman.
    """
    return (
        cells.where("role_name IS NOT NULL")
        .groupBy(*ROLE_MONTH_KEY)
        .agg(
            F.expr("bool_or(area IS NULL AND is_hidden) AS total_is_hidden"),
            F.expr("count_if(is_hidden) AS n_cells"),
            F.expr("sum(n_total) FILTER (WHERE is_hidden) AS rest"),
            F.expr("sum(n_female) FILTER (WHERE is_hidden) AS women"),
            F.expr(_cheapest_visible_spell_sql()).alias("any_cover"),
            F.expr(_cheapest_visible_spell_sql("n_female > 0 OR area IS NULL")).alias(
                "cover_with_women"
            ),
        )
        .where(
            f"NOT total_is_hidden AND (rest <= {SMALL_GROUP_THRESHOLD} OR rest = n_cells OR women = 0)"
        )
        .withColumn("cover", F.expr("if(women = 0, cover_with_women, any_cover)"))
        .select("role_name", "cover.*")
    )


def _find_cross_month_suppressions(cells: DataFrame) -> DataFrame:
    """Find spells to suppress so no sensitive one can be derived from role totals across months.

    Model month boundaries as graph nodes and each suppressed spell as an edge from its start to its
    end. A spell can be derived if and only if its edge is a bridge (lies on no cycle). Spells with
    the same endpoints are aggregated first, so each role's task receives at most one row per pair
    of months, regardless of the number of areas.
    """
    span_keys = ["role_name", "start", "end"]
    spans = checkpoint(
        cells.where("role_name IS NOT NULL")
        .groupBy(*span_keys)
        .agg(
            F.expr("count_if(is_hidden) div (end - start) AS n_hidden"),
            F.expr("bool_or(is_sensitive) AS has_sensitive"),
            F.expr(_cheapest_visible_spell_sql()).alias("cover"),
        )
        .withColumn("has_shown", F.isnotnull("cover"))
    )
    spans_by_role = spans.drop("cover").groupBy("role_name")
    selected_spans = spans_by_role.applyInPandas(
        _close_cycles, spans.select(span_keys).schema
    )
    return spans.join(selected_spans, span_keys).select("role_name", "cover.*")


def _close_cycles(spans: pd.DataFrame) -> pd.DataFrame:
    """Return the spans of a single role in which an additional spell must be suppressed.

    For each sensitive spell alone in its span, Dijkstra's algorithm finds the alternative path
    between its endpoints that suppresses the fewest cells.
    """
    spans = spans.set_index(["start", "end"]).sort_index()
    n_hidden = spans["n_hidden"].to_dict()
    has_shown = spans["has_shown"].to_dict()
    incident_spans = {}
    for span in spans.index:
        for node in span:
            incident_spans.setdefault(node, []).append(span)

    def find_cheapest_path(sensitive_span: tuple[int, int]) -> list[tuple[int, int]]:
        queue = [(0, sensitive_span[0], [])]
        visited = set()
        while queue:
            cost, node, to_suppress = heapq.heappop(queue)
            if node == sensitive_span[1]:
                return to_suppress
            if node in visited:
                continue
            visited.add(node)
            for start, end in incident_spans[node]:
                neighbour = start + end - node
                if n_hidden[start, end] > ((start, end) == sensitive_span):
                    heapq.heappush(queue, (cost, neighbour, to_suppress))
                elif has_shown[start, end]:
                    heapq.heappush(
                        queue,
                        (cost + end - start, neighbour, [*to_suppress, (start, end)]),
                    )
        raise ValueError("The role totals are not the sums of their areas.")

    selected_spans = []
    for sensitive_span in spans.index[spans["has_sensitive"]]:
        for span in find_cheapest_path(sensitive_span):
            n_hidden[span] += 1
            selected_spans.append(span)
    return spans[spans.index.isin(selected_spans)].reset_index()[
        ["role_name", "start", "end"]
    ]


def _find_areas_matching_hidden_cells(cells: DataFrame) -> DataFrame:
    """Find the spells of area totals where a suppressed cell makes up the entire area."""
    matching_areas = (
        cells.where("is_hidden AND n_total = n_area").select(AREA_MONTH_KEYS).distinct()
    )
    return cells.where("role_name IS NULL").join(matching_areas, AREA_MONTH_KEYS)


def protect_published_tables(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    hide_small_changes: bool = True,
) -> DataFrame:
    """Release all three statistics tables so that no small group can be derived from them.

    Returns the unioned tables with `is_hidden` and with suppressed counts set to null, as stored in
    `releases/statistics`. See the module docstring for the threat model.
    """
    list_counts = read_role_list_counts(spark, input_dir, output_dir)
    statistics = checkpoint(compute_statistics(list_counts).stacked())
    release = apply_disclosure_control(statistics, hide_small_changes)
    return Warehouse(spark, output_dir).save("releases/statistics", release)
