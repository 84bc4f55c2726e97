"""Share of women by role: rolling shares, leadership gaps and role-adjusted area shares."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sharetrack.functions.dates import month_index
from sharetrack.functions.shares import percent
from sharetrack.functions.text import is_lead, non_empty_roles
from sharetrack.operators.composition import (
    SMALL_GROUP_THRESHOLD,
    sum_counts,
    suppress_small_groups,
)
from sharetrack.operators.joins import lookup_join
from sharetrack.plans.people.cleaning import read_people
from sharetrack.plans.roles.statistics import (
    AREA_ROLE_MONTH_KEY,
    ROLE_MONTH_KEY,
    count_role_lists,
    count_exact_roles,
)
from sharetrack.session import checkpoint


def compute_rolling_shares(people: DataFrame) -> DataFrame:
    """Compute the trailing 12-month share of women per role and member type."""
    rolling_window = (
        Window.partitionBy("role_name", "member_type")
        .orderBy(month_index("snapshot_month"))
        .rangeBetween(-11, Window.currentRow)
    )
    person_months = F.sum("n_total").over(rolling_window)
    return count_exact_roles(people, "member_type").select(
        "snapshot_month",
        "role_name",
        "member_type",
        F.col("n_total").alias("n_people"),
        F.count("*").over(rolling_window).alias("n_months"),
        person_months.alias("n_person_months"),
        percent(F.sum("n_female").over(rolling_window), person_months).alias(
            "pct_female_12m"
        ),
    )


def role_share_rolling(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the rolling 12-month share of women per role and member type.

    Roles are matched by exact name. The window covers 12 calendar months, and `n_months` is the
    number of those months in which anyone held the role.
    """
    return compute_rolling_shares(read_people(spark, input_dir))


def compare_leads(people: DataFrame) -> DataFrame:
    """Count women among leads and non-leads per month and area, and compute the gap in shares.

    The gap is suppressed if either group is small.
    """
    gap = percent("n_female_leads", "n_leads") - percent("n_female_others", "n_others")
    return (
        people.where("area IS NOT NULL")
        .withColumn("leads", is_lead("role_list"))
        .groupBy("snapshot_month", "area")
        .agg(
            F.expr("count_if(leads) AS n_leads"),
            F.expr("count_if(leads AND label = 'female') AS n_female_leads"),
            F.expr("count_if(NOT leads) AS n_others"),
            F.expr("count_if(NOT leads AND label = 'female') AS n_female_others"),
        )
        .withColumn(
            "gap_points",
            F.when(F.least("n_leads", "n_others") > SMALL_GROUP_THRESHOLD, gap),
        )
    )


def leadership_gap(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare the share of women between leads and non-leads.

    A lead has the word 'lead' in their role list. `gap_points` is positive when the share of women
    is higher among leads.
    """
    return compare_leads(read_people(spark, input_dir))


def adjust_for_roles(role_list_counts: DataFrame) -> DataFrame:
    """Compute the expected number of women per month and area from each role's overall share.

    A person with k roles has weight 1/k in each. People with no role are grouped as a separate role.
    """
    weighted_counts = (
        role_list_counts.where("area IS NOT NULL")
        .withColumn("roles", non_empty_roles("role_list"))
        .withColumn("role_name", F.explode_outer("roles"))
        .fillna("", ["role_name"])
        .selectExpr(
            *AREA_ROLE_MONTH_KEY,
            "n_total / greatest(size(roles), 1) AS people",
            "n_female / greatest(size(roles), 1) AS women",
        )
    )
    area_role_counts = checkpoint(
        sum_counts(weighted_counts, AREA_ROLE_MONTH_KEY, ["people", "women"])
    )
    role_shares = area_role_counts.groupBy(*ROLE_MONTH_KEY).agg(
        F.expr("sum(women) / sum(people) AS share")
    )
    area_counts = (
        lookup_join(area_role_counts, role_shares, ROLE_MONTH_KEY)
        .groupBy("snapshot_month", "area")
        .agg(
            F.expr("bigint(round(sum(people))) AS n_total"),
            F.expr("bigint(round(sum(women))) AS n_female"),
            F.expr("sum(people * share) AS expected_female"),
        )
    )
    gap = percent(F.expr("n_female - expected_female"), "n_total")
    return suppress_small_groups(area_counts).withColumn("gap_points", gap)


def role_adjusted_area_shares(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare each area's actual number of women with the number expected from its role mix.

    For example, if few developers are women, a developer-heavy area is expected to have few women.
    `gap_points` is the part of an area's share not explained by its role mix. Small areas are
    suppressed.
    """
    return adjust_for_roles(count_role_lists(read_people(spark, input_dir)))
