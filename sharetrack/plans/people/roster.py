"""The person roster and person history (SCD Type 2) tables, updated incrementally by month."""

from datetime import date
from itertools import pairwise, takewhile
from operator import eq

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sharetrack.functions.text import has_text
from sharetrack.operators.calendar import Months, date_literal, latest_date
from sharetrack.operators.reshape import with_run_number
from sharetrack.plans.directory.history import (
    is_current,
    read_month_fingerprints,
    read_snapshots,
    with_dates,
)
from sharetrack.plans.people.cleaning import (
    read_people,
    read_unlabelled_people,
    filter_has_email,
)
from sharetrack.sources.warehouse import Warehouse

_DETAIL_COLUMNS = ["ident", "area", "team", "role_list", "label"]
_VERSIONED_COLUMNS = ["area", "team", "role_list", "member_type"]


def merge_into_roster(
    roster: DataFrame, people: DataFrame, latest_month: date
) -> DataFrame:
    """Upsert people into the roster and mark those absent from `latest_month` as inactive.

    The roster stores each person's set of months rather than a count, so the merge is idempotent
    and months can be merged in any order.
    """
    updates = people.select(
        "email", *_DETAIL_COLUMNS, F.array("snapshot_month").alias("months")
    )
    return (
        roster.drop("is_active")
        .unionByName(updates)
        .groupBy("email")
        .agg(
            F.max_by(F.struct(*_DETAIL_COLUMNS), F.array_max("months")).alias("latest"),
            F.sort_array(F.array_distinct(F.flatten(F.collect_list("months")))).alias(
                "months"
            ),
        )
        .select("email", "latest.*", "months")
        .withColumn("is_active", F.array_max("months") == date_literal(latest_month))
    )


def upsert_person_roster(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a roster of everyone ever seen, with their latest details and active status.

    Earlier months missing from the stored roster are backfilled before the latest month is merged.
    """
    table = Warehouse(spark, output_dir).table("person_roster")
    people = filter_has_email(read_people(spark, input_dir, output_dir))
    snapshots = with_dates(read_snapshots(spark, input_dir, output_dir))
    latest_month = (
        latest_date(snapshots, "loaded_month", is_current() & has_text("email"))
        or date.min
    )
    months = [
        month
        for month in Months.of(snapshots, "loaded_month").dates
        if month <= latest_month
    ]
    merged_months = set(
        Months.of(
            table.read().select(F.explode("months").alias("month")), "month"
        ).dates
    )
    for batch in (set(months[:-1]) - merged_months, set(months[-1:])):
        if batch:
            merged_months |= batch
            updates = people.where(F.col("snapshot_month").isin(sorted(batch)))
            table.replace(merge_into_roster(table.read(), updates, max(merged_months)))
    return table.read().selectExpr(
        "email",
        *_DETAIL_COLUMNS,
        "array_min(months) AS first_month",
        "array_max(months) AS last_month",
        "bigint(size(months)) AS n_months",
        "is_active",
    )


def build_versions(people: DataFrame, months: Months) -> DataFrame:
    """Build one version per person and run of consecutive loaded months with unchanged details."""
    return (
        with_run_number(
            people,
            ["email"],
            months.position("snapshot_month"),
            same=_VERSIONED_COLUMNS,
        )
        .groupBy("email", "run_no", *_VERSIONED_COLUMNS)
        .agg(
            F.min("snapshot_month").alias("valid_from"),
            F.max("snapshot_month").alias("last_month"),
            F.count("*").alias("n_months"),
        )
        .withColumn("valid_to", months.after("last_month"))
        .drop("run_no")
    )


def get_versions_as_of(versions: DataFrame, months: Months) -> DataFrame:
    """Roll the versions back to their state after `months`, a prefix of the loaded months."""
    last_month = F.least("last_month", months.last)
    return versions.where(F.col("valid_from") <= months.last).withColumns(
        {
            "last_month": last_month,
            "valid_to": months.after(last_month),
            "n_months": months.position(last_month) - months.position("valid_from") + 1,
        }
    )


def add_months_to_versions(
    open_versions: DataFrame, people: DataFrame, months: Months
) -> DataFrame:
    """Apply the next loaded months by extending or closing open versions and inserting new ones."""
    new_versions = build_versions(
        people.where(F.col("snapshot_month").isin(*months.dates)), months
    )
    # A version starting in the first month is merged with the open version if their details match.
    merged = (
        open_versions.withColumn("valid_to", months.first)
        .unionByName(new_versions)
        .groupBy("email", *_VERSIONED_COLUMNS, F.greatest("valid_from", months.first))
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max_by("valid_to", "last_month").alias("valid_to"),
            F.max("last_month").alias("last_month"),
            F.sum("n_months").alias("n_months"),
        )
    )
    return merged.select(open_versions.columns)


def person_history(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain an SCD Type 2 history of each person's area, team, roles and member type.

    The table records which months have been applied. It is rolled back to just before the earliest
    new, late-arriving or restated month and replayed from there, with the latest month applied last.
    It is partitioned by each version's last month, so versions closed earlier are not rewritten.
    """
    table = Warehouse(spark, output_dir).table("person_versions")
    people = filter_has_email(read_unlabelled_people(spark, input_dir, output_dir))
    fingerprints = read_month_fingerprints(spark, input_dir, output_dir)
    months = tuple(fingerprints)
    loaded = [f"{month} {fingerprint}" for month, fingerprint in fingerprints.items()]
    applied = table.notes().get("applied", [])
    if applied != loaded:
        n_unchanged = sum(takewhile(bool, map(eq, applied, loaded)))
        backfill_boundary = [len(months) - 1] if len(months) - 1 > n_unchanged else []
        for start, end in pairwise([n_unchanged, *backfill_boundary, len(months)]):
            prior_months = Months(months[:start])
            affected_months = [
                month
                for month in table.months()
                if not start or month >= months[start - 1]
            ]
            versions = get_versions_as_of(
                table.read_months(affected_months), prior_months
            )
            if months[start:end]:
                versions = add_months_to_versions(
                    versions, people, Months(months[start:end])
                )
            table.replace_months(versions, affected_months, applied=loaded[:end])
    return table.read().drop("last_month")
