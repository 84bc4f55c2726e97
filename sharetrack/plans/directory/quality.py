"""Measure how data quality issues in the raw history affect the statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sharetrack.functions.dates import parse_iso_date, month_start
from sharetrack.functions.shares import sum_or_zero
from sharetrack.operators.calendar import Months
from sharetrack.operators.composition import sum_counts
from sharetrack.plans.directory.history import (
    is_current,
    read_loaded_months,
    read_snapshots,
    with_dates,
)

_DROP_REASONS = ("bad_date", "no_start", "not_started", "ended")
_HAS_BAD_DATE = "(start_text != '' AND start_date IS NULL) OR end_date IS NULL"


def with_status(snapshots: DataFrame) -> DataFrame:
    """Add `status`: the first matching drop reason, or 'current' if none applies."""
    status_sql = f"""CASE
        WHEN {_HAS_BAD_DATE} THEN 'bad_date'
        WHEN start_date IS NULL THEN 'no_start'
        WHEN start_date >= loaded_month THEN 'not_started'
        WHEN end_date <= loaded_month THEN 'ended'
        ELSE 'current' END"""
    return with_dates(snapshots).withColumn("status", F.expr(status_sql))


def find_unparseable_dates(snapshots: DataFrame) -> DataFrame:
    """Return rows with an unparseable date, including their keys but no name or email."""
    return (
        with_dates(snapshots)
        .where(_HAS_BAD_DATE)
        .withColumn(
            "reason",
            F.expr("if(end_date IS NULL, 'unreadable end', 'unreadable start')"),
        )
        .select(
            "loaded_month", "ident", "area", "team", "start_text", "end_text", "reason"
        )
    )


def reconcile_row_counts(snapshots: DataFrame) -> DataFrame:
    """Count the rows dropped for each reason, dropped as duplicates, and kept, per month."""
    is_current_row = F.col("status") == "current"
    person_counts = (
        with_status(snapshots)
        .groupBy(
            F.when(is_current_row, F.col("email")).alias("email"),
            "loaded_month",
            "status",
        )
        .agg(
            F.count("*").alias("n"),
            (F.min("area") != F.max("area")).alias("multi_area"),
        )
    )
    row_count = F.col("n")
    return person_counts.groupBy("loaded_month").agg(
        F.sum(row_count).alias("n_rows"),
        *(
            sum_or_zero(F.when(F.col("status") == reason, row_count)).alias(
                f"n_{reason}"
            )
            for reason in _DROP_REASONS
        ),
        sum_or_zero(F.when(is_current_row, row_count - 1)).alias("n_duplicate"),
        F.count_if(is_current_row).alias("n_kept"),
        sum_or_zero(F.when(is_current_row & F.isnull("email"), row_count)).alias(
            "n_null_email"
        ),
        F.count_if(F.isnotnull("email") & F.col("multi_area")).alias("n_multi_area"),
    )


def snapshot_quality_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reconcile each month's raw row count with the rows dropped and kept during cleaning.

    Each row counts toward the first matching reason, so the dropped, duplicate and kept counts sum
    to `n_rows`. The last two columns count what deduplicating by email hides: rows with a null
    email, and people in multiple areas.
    """
    return reconcile_row_counts(read_snapshots(spark, input_dir))


def compare_current_rules(snapshots: DataFrame) -> DataFrame:
    """Count rows that are within their date range, open-ended, both or neither, per month and area."""
    rules = {
        "by_date": F.coalesce(is_current(), F.lit(False)),
        "by_open": F.isnull("end_text"),
    }
    return (
        with_dates(snapshots)
        .withColumns(rules)
        .groupBy("loaded_month", "area")
        .agg(
            F.expr("count_if(by_date AND by_open) AS n_both"),
            F.expr("count_if(by_date AND NOT by_open) AS n_date_only"),
            F.expr("count_if(NOT by_date AND by_open) AS n_open_only"),
            F.expr("count_if(NOT by_date AND NOT by_open) AS n_neither"),
        )
    )


def current_rule_gap(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure how much the team report and the monthly statistics disagree on who is current.

    The report uses memberships with no end date; the statistics use those within their date range.
    """
    return compare_current_rules(read_snapshots(spark, input_dir))


def count_late_entries(snapshots: DataFrame, months: Months) -> DataFrame:
    """Count entries (distinct ident and start date) by due month and number of snapshots missed.

    An entry is due in the first loaded month after its start date. Start dates outside the
    history's range are excluded because their lateness cannot be determined.
    """
    start_date = F.col("start_date")
    entry_counts = (
        snapshots.where("ident IS NOT NULL")
        .groupBy("ident", parse_iso_date("start_text").alias("start_date"))
        .agg(F.min("loaded_month").alias("first_seen"))
        .where((start_date >= months.first) & (start_date < months.last))
        .groupBy(month_start(start_date).alias("start_month"), "first_seen")
        .agg(F.count("*").alias("n_entries"))
    )
    due_position = (
        F.size(F.filter(months.array, lambda month: month <= F.col("start_month"))) + 1
    )
    snapshots_missed = F.greatest(
        months.position("first_seen") - due_position, F.lit(0)
    )
    group_columns = [
        months.at(due_position).alias("due_month"),
        snapshots_missed.alias("snapshots_missed"),
    ]
    return sum_counts(entry_counts, group_columns, ["n_entries"])


def late_registrations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure how many snapshots missed a new membership because it was registered late.

    Late-arriving entries cause the most recent months to be undercounted. `snapshots_missed` is 0
    for an entry that arrived on time or early.
    """
    months = read_loaded_months(spark, input_dir)
    return count_late_entries(read_snapshots(spark, input_dir), months)
