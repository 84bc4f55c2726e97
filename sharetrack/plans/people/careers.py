"""Retention, tenure and time-to-promotion metrics per label."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sharetrack.functions.dates import month_index
from sharetrack.functions.text import has_role
from sharetrack.operators.calendar import Months
from sharetrack.operators.composition import SMALL_GROUP_THRESHOLD
from sharetrack.plans.directory.history import (
    filter_current_memberships,
    read_loaded_months,
    read_snapshots,
)
from sharetrack.plans.people.cleaning import (
    build_people_with_totals,
    read_people,
    filter_has_email,
)
from sharetrack.plans.people.labels import read_name_labels, with_labels

# Approximate quantiles have a relative rank error of at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def compute_cohort_retention(people: DataFrame, months: Months) -> DataFrame:
    """Compute retention per monthly cohort and label, for each loaded month from the cohort's start.

    People present in the first loaded month are excluded because their join month is unknown.
    """
    cohort_key = ["cohort_month", "label"]
    first_appearance = F.min(
        F.struct(F.col("snapshot_month").alias("cohort_month"), "label")
    )
    counts_by_month = F.map_from_entries(
        F.collect_list(F.struct("snapshot_month", "count"))
    )
    return (
        filter_has_email(people)
        .withColumn("start", first_appearance.over(Window.partitionBy("email")))
        .select("start.*", "snapshot_month")
        .where(F.col("cohort_month") > months.first)
        .groupBy(*cohort_key, "snapshot_month")
        .count()
        .groupBy(*cohort_key)
        .agg(counts_by_month.alias("present_by_month"))
        .withColumn("month", F.explode(months.array))
        .where("month >= cohort_month")
        .select(
            *cohort_key,
            (month_index("month") - month_index("cohort_month")).alias("months_since"),
            F.expr("present_by_month[cohort_month] AS n_cohort"),
            F.expr("coalesce(present_by_month[month], 0) AS n_present"),
        )
        .withColumn("retention", F.expr("n_present / n_cohort"))
    )


def cohort_retention(spark: SparkSession, input_dir: str) -> DataFrame:
    """Track monthly cohorts of joiners per label, to compare the retention of women and men.

    A person keeps the label from their first month, and counts as present again if they return.
    """
    return compute_cohort_retention(
        read_people(spark, input_dir), read_loaded_months(spark, input_dir)
    )


def compute_survival_curve(
    people: DataFrame, from_role: str, to_role: str
) -> DataFrame:
    """Compute a Kaplan-Meier curve per label of months from first holding `from_role` to `to_role`.

    People who never reach `to_role` are censored at their last observed month; those who reach it
    no later than `from_role` are excluded. Each label's window partition has one row per duration.
    """
    month = month_index("snapshot_month")
    entry = F.struct(month.alias("month"), "label")
    duration_window = Window.partitionBy("label").orderBy("duration_months")
    at_risk_window = duration_window.rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    conditional_survival = F.expr("1 - n_promoted / n_at_risk")
    return (
        filter_has_email(people)
        .groupBy("email")
        .agg(
            F.min(F.when(has_role("role_list", from_role), entry)).alias("entry"),
            F.min(F.when(has_role("role_list", to_role), month)).alias("promoted"),
            F.max(month).alias("last_seen"),
        )
        .where("entry IS NOT NULL AND (promoted IS NULL OR promoted > entry.month)")
        .groupBy(
            F.col("entry.label").alias("label"),
            F.expr("coalesce(promoted, last_seen) - entry.month").alias(
                "duration_months"
            ),
        )
        .agg(F.count("*").alias("n"), F.count("promoted").alias("n_promoted"))
        .withColumn("n_at_risk", F.sum("n").over(at_risk_window))
        .select(
            "label",
            "duration_months",
            "n_at_risk",
            "n_promoted",
            F.expr("n - n_promoted AS n_censored"),
            F.product(conditional_survival)
            .over(duration_window)
            .alias("still_waiting"),
        )
    )


def time_to_tech_lead(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate how long developers take to become tech lead, per label.

    `still_waiting` is a Kaplan-Meier estimate, so people who leave or are still developers
    contribute for as long as they were observed.
    """
    return compute_survival_curve(
        read_people(spark, input_dir), "Utvikler", "Tech lead"
    )


def compute_tenure_percentiles(memberships: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute percentiles of the days since each person's earliest current membership started."""
    people = build_people_with_totals(memberships, since=F.min("start_date"))
    tenure_days = F.datediff("snapshot_month", "since")
    group_columns = ["snapshot_month", "member_type", "label"]
    return (
        with_labels(people.where("member_type IS NOT NULL"), labels)
        .groupBy(*group_columns)
        .agg(
            F.count("*").alias("n_people"),
            F.percentile_approx(
                tenure_days, [0.25, 0.5, 0.9], _QUANTILE_ACCURACY
            ).alias("days"),
        )
        .where(F.col("n_people") > SMALL_GROUP_THRESHOLD)
        .selectExpr(
            *group_columns,
            "n_people",
            "days[0] AS p25_days",
            "days[1] AS p50_days",
            "days[2] AS p90_days",
        )
    )


def approx_tenure_percentiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate membership tenure percentiles per month, member type and label.

    Each percentile is a tenure observed in the group, with a rank error of at most 0.1%. Small
    groups are suppressed.
    """
    memberships = filter_current_memberships(read_snapshots(spark, input_dir))
    return compute_tenure_percentiles(memberships, read_name_labels(spark, input_dir))
