"""Headcounts by label for areas and other organisational units."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sharetrack.functions.shares import percent, round_half_even
from sharetrack.functions.text import non_empty_roles
from sharetrack.operators.calendar import Months, with_period_totals
from sharetrack.operators.composition import (
    COUNT_COLUMNS,
    LABELS,
    sum_counts,
    count_by_class,
)
from sharetrack.operators.joins import lookup_join
from sharetrack.plans.directory.history import (
    filter_current_memberships,
    read_snapshots,
)
from sharetrack.plans.directory.loading import (
    select_largest_exports,
    with_loaded_month,
    backfill_history,
)
from sharetrack.plans.people.cleaning import (
    PERSON_MONTH_KEY,
    build_people,
    one_row_per_person,
    read_latest_people,
    read_people,
    split_duplicate_candidates,
)
from sharetrack.plans.people.erased import get_erasure_ids_by_month, union_erased_people
from sharetrack.plans.people.labels import read_name_labels, with_labels
from sharetrack.session import checkpoint
from sharetrack.sources.inputs import read_input
from sharetrack.sources.warehouse import Warehouse

AREA_MONTH_KEYS = ["snapshot_month", "area"]

_UNIT_COLUMNS = ["area", "cluster_name", "team"]
_UNIT_MONTH_KEYS = ["snapshot_month", "unit_level", *_UNIT_COLUMNS]
_UNIT_LEVEL_SQL = """CASE
    WHEN grouping(area) = 1 THEN 'all'
    WHEN grouping(cluster_name) = 1 THEN 'area'
    WHEN grouping(team) = 1 THEN 'cluster'
    ELSE 'team' END AS unit_level"""


def count_areas(people: DataFrame) -> DataFrame:
    """Count people, women and unlabelled people per month and area, excluding null areas."""
    return count_by_class(people.where("area IS NOT NULL"), AREA_MONTH_KEYS)


def read_area_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute `count_areas` for an input directory and checkpoint the result for reuse."""
    return checkpoint(count_areas(read_people(spark, input_dir)))


def read_latest_area_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the latest month of `read_area_counts`, without cleaning the other months."""
    return checkpoint(
        count_areas(read_latest_people(spark, input_dir, having="area IS NOT NULL"))
    )


def area_stats(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish monthly counts of people, women and unlabelled people per area.

    People without an area are excluded, and different spellings of an area are not merged. Small
    areas are kept here and suppressed downstream in charts and releases.
    """
    counts = count_areas(read_people(spark, input_dir, output_dir))
    return Warehouse(spark, output_dir).replace("area_stats", counts)


def restate_exported_months(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite each exported month with its largest export and recompute only those months.

    Returns the stored area statistics, with `restated` set for those months. Files for other
    months are not rewritten once their counts exist.
    """
    warehouse = Warehouse(spark, output_dir)
    labels = read_name_labels(spark, input_dir)
    history = backfill_history(warehouse, input_dir)
    stats_table = warehouse.table("area_stats")

    def recompute_stats(months: Collection[date]) -> None:
        history_people = build_people(
            history.read_months(months), labels, in_place=True
        )
        people = union_erased_people(history_people, warehouse, months)
        stats_table.replace_months(count_areas(people), months)

    if missing_months := set(history.months()) - set(stats_table.months()):
        recompute_stats(missing_months)
    exports = read_input(spark, input_dir, "member_exports")
    months = Months.of(with_loaded_month(exports), "loaded_month").dates
    # Restating a month restores all its people, including those previously erased from it.
    restated_months = set(map(str, months))
    prior_erasures = get_erasure_ids_by_month(warehouse)
    erasures = {
        month: erasure_id
        for month, erasure_id in prior_erasures.items()
        if month not in restated_months
    }
    history.replace_months(
        select_largest_exports(exports), months, in_place=True, erasures=erasures
    )
    recompute_stats(months)
    return stats_table.read().withColumn(
        "restated", F.col("snapshot_month").isin(list(months))
    )


def label_shares(people: DataFrame) -> DataFrame:
    """Return the count, area total and percentage for all three labels per month and area."""
    return (
        count_by_class(people.where("area IS NOT NULL"), AREA_MONTH_KEYS, LABELS)
        .withColumnsRenamed({f"n_{label}": label for label in LABELS})
        .unpivot([*AREA_MONTH_KEYS, "n_total"], list(LABELS), "label", "n_people")
        .select(*AREA_MONTH_KEYS, "label", "n_people", "n_total")
        .withColumn("pct", round_half_even(percent("n_people", "n_total"), 1))
    )


def area_label_shares(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each label's monthly count and percentage of its area, in long format.

    Every area has a row for all three labels. Percentages are each rounded to one decimal, so they
    may not sum to 100.
    """
    return label_shares(read_people(spark, input_dir))


def apportion_across_areas(memberships: DataFrame, labels: DataFrame) -> DataFrame:
    """Weight a person in k areas by 1/k in each, alongside the published single-area headcount.

    Most people are in one area and need no lookup. The rest are looked up for their weight and for
    the label of their row with the maximum `area`, which is the published row.
    """
    deduplicated = one_row_per_person(
        memberships.where("area IS NOT NULL"), per=["area"]
    )
    person_areas = checkpoint(
        with_labels(deduplicated, labels).select(*PERSON_MONTH_KEY, "area", "label")
    )
    multi_area_people = checkpoint(
        person_areas.groupBy(*PERSON_MONTH_KEY)
        .agg(
            F.count("*").alias("n_areas"),
            F.max(F.struct("area", "label")).alias("published"),
        )
        .where("n_areas > 1")
    )
    return (
        lookup_join(
            person_areas, multi_area_people, PERSON_MONTH_KEY, "left", nulls_match=True
        )
        .withColumns(
            {
                "weight": F.expr("1 / coalesce(n_areas, 1)"),
                "published": F.coalesce("published", F.struct("area", "label")),
            }
        )
        .groupBy(*AREA_MONTH_KEYS)
        .agg(
            F.expr("sum(weight) AS weight_total"),
            F.expr("sum(if(published.label = 'female', weight, 0)) AS weight_female"),
            F.expr("sum(if(published.label = 'unknown', weight, 0)) AS weight_unknown"),
            F.expr("count_if(area = published.area) AS n_published"),
        )
    )


def fractional_area_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute area composition, splitting people in multiple areas evenly between them.

    Within a month, `weight_total` and the published count `n_published` have the same sum.
    """
    memberships = filter_current_memberships(read_snapshots(spark, input_dir))
    return apportion_across_areas(memberships, read_name_labels(spark, input_dir))


def roll_up_units(people: DataFrame, memberships: DataFrame) -> DataFrame:
    """Compute the composition of every team, cluster and area, and of the whole organisation.

    Counts are not additive across levels, since a person may be in two teams of one cluster, so
    memberships are first deduplicated to one row per person and unit at each level.
    """
    person_cols = ["person_no", "snapshot_month", "label"]
    grouping_sets = [person_cols + _UNIT_COLUMNS[:depth] for depth in (1, 2, 3)]
    # A surrogate key is much cheaper to shuffle than the email. The checkpoint keeps it stable.
    person_no = F.monotonically_increasing_id().alias("person_no")
    people = checkpoint(people.select(*PERSON_MONTH_KEY, "label", person_no))
    people_in_units = (
        lookup_join(
            memberships.select(*PERSON_MONTH_KEY, *_UNIT_COLUMNS),
            people,
            PERSON_MONTH_KEY,
            nulls_match=True,
        )
        .groupingSets(grouping_sets, *person_cols, *_UNIT_COLUMNS)
        .agg(F.expr(_UNIT_LEVEL_SQL))
        .unionByName(
            people.withColumn("unit_level", F.lit("all")), allowMissingColumns=True
        )
    )
    return count_by_class(people_in_units, _UNIT_MONTH_KEYS)


def roll_up_additive_units(people: DataFrame) -> DataFrame:
    """Like `roll_up_units`, but for people with a single membership, whose counts are additive."""
    team_month_keys = ["snapshot_month", *_UNIT_COLUMNS]
    return (
        count_by_class(people, team_month_keys)
        .groupingSets(
            [team_month_keys[:depth] for depth in (1, 2, 3, 4)], *team_month_keys
        )
        .agg(
            F.expr(_UNIT_LEVEL_SQL),
            *(F.sum(name).alias(name) for name in COUNT_COLUMNS),
        )
    )


def org_rollup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the monthly composition at every level, counting each person once per unit.

    `unit_level` is 'team', 'cluster', 'area' or 'all'; unit columns below that level are null.
    """
    labels = read_name_labels(spark, input_dir)
    duplicate_candidates, unique_rows = split_duplicate_candidates(
        filter_current_memberships(read_snapshots(spark, input_dir))
    )
    # Shuffle only people with multiple memberships, deduplicated to one row per person and team.
    duplicate_candidates = checkpoint(
        one_row_per_person(duplicate_candidates, per=_UNIT_COLUMNS)
    )
    counts = roll_up_units(
        with_labels(one_row_per_person(duplicate_candidates), labels),
        duplicate_candidates,
    )
    return sum_counts(
        counts.unionByName(roll_up_additive_units(with_labels(unique_rows, labels))),
        _UNIT_MONTH_KEYS,
    )


def dissimilarity_index(people: DataFrame) -> DataFrame:
    """Compute the index of dissimilarity per month and dimension (area, team or role).

    The index is the share of women who would have to change group to match the distribution of men.
    """
    count_cols = ["n_female", "n_male"]
    keys = ["snapshot_month", "grouped_by"]
    dimensions_sql = "map('area', array(area), 'team', array(team), 'role', roles)"
    memberships = (
        people.where("label IN ('female', 'male')")
        .withColumn("roles", non_empty_roles("role_list"))
        .selectExpr("*", f"explode({dimensions_sql}) AS (grouped_by, names)")
        .withColumn("name", F.explode("names"))
        .where("name IS NOT NULL")
    )
    group_counts = checkpoint(
        count_by_class(memberships, [*keys, "name"], ["female", "male"])
    )
    share_diff = F.expr(
        "abs(try_divide(n_female, all_female) - try_divide(n_male, all_male))"
    )
    return (
        with_period_totals(
            group_counts, keys, all_female=F.sum("n_female"), all_male=F.sum("n_male")
        )
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n_groups"),
            *(F.sum(name).alias(name) for name in count_cols),
            F.when(F.sum(share_diff) > 2, 1.0)
            .otherwise(F.sum(share_diff) / 2)
            .alias("dissimilarity"),
        )
    )


def segregation_index(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure how unevenly women and men are distributed across areas, teams and roles each month.

    The index is 0 if every group has the same mix and 1 if no group is mixed. Unlabelled people are
    excluded, and a person is counted in each of their roles.
    """
    return dissimilarity_index(read_people(spark, input_dir))
