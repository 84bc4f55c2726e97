"""Detect membership changes between snapshots and reconstruct daily membership counts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sharetrack.operators.calendar import Months
from sharetrack.operators.dedup import keep_greatest
from sharetrack.plans.directory.history import (
    read_loaded_months,
    read_snapshots,
    with_dates,
)

_MEMBERSHIP_KEY = ["ident", "area", "team"]
_TRACKED_COLUMNS = ["role_list", "member_type", "start_text", "end_text"]

# Months are encoded as bits in a 64-bit mask. Consecutive masks overlap by one month.
_MONTHS_PER_BITMASK = 62


def detect_membership_changes(snapshots: DataFrame, months: Months) -> DataFrame:
    """Return the memberships added, removed or changed since the previous loaded month.

    A membership changes when any of its distinct rows appears or disappears. Each distinct row is
    reduced to a bitmask of the months it occurs in. This avoids collecting or comparing a
    membership's rows, whose number is unbounded.
    """
    months_per_mask = _MONTHS_PER_BITMASK
    mask_index_sql = f"explode(sequence(greatest(step - 1, 0) div {months_per_mask}, step div {months_per_mask}))"
    change_kind_sql = """CASE
        WHEN getbit(listed, bit - 1) = 0 THEN 'added'
        WHEN getbit(listed, bit) = 0 THEN 'removed'
        ELSE 'changed' END"""
    previous_position = F.expr(f"int(word * {months_per_mask} + bit)")
    return (
        snapshots.where("ident IS NOT NULL")
        .withColumn("step", months.position("loaded_month") - 1)
        .withColumn("word", F.expr(mask_index_sql))
        .groupBy(*_MEMBERSHIP_KEY, "word", *_TRACKED_COLUMNS)
        .agg(
            F.expr(
                f"bit_or(shiftleft(1L, int(step - word * {months_per_mask}))) AS listed"
            )
        )
        .groupBy(*_MEMBERSHIP_KEY, "word")
        .agg(
            F.expr("bit_or(listed ^ shiftleft(listed, 1)) AS differs"),
            F.expr("bit_or(listed) AS listed"),
        )
        .withColumn("bit", F.expr(f"explode(sequence(1, {months_per_mask}))"))
        .where(F.expr("getbit(differs, bit) = 1") & (previous_position < len(months)))
        .select(
            months.at(previous_position + 1).alias("loaded_month"),
            *_MEMBERSHIP_KEY,
            months.at(previous_position).alias("previous_month"),
            F.expr(change_kind_sql).alias("change_kind"),
        )
    )


def snapshot_changes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Derive a membership change feed from consecutive raw snapshots.

    Memberships, current or not, are keyed by ident, area and team. Relative to the previous loaded
    month, one is 'added', 'removed', or 'changed' if its set of roles, member types and dates differs.
    """
    months = read_loaded_months(spark, input_dir)
    return detect_membership_changes(read_snapshots(spark, input_dir), months)


def count_daily_memberships(snapshots: DataFrame, months: Months) -> DataFrame:
    """Count active memberships per area and day, using each membership's latest record.

    A membership is active between its start and end dates (both exclusive), but not beyond the last
    month it appears in. Counts are a running sum of +1/-1 deltas, so only the result is exploded to
    daily rows, and each area's window partition has at most one row per day.
    """
    key_columns = ["ident", "start_date"]
    order_columns = ["loaded_month", "end_date", "area"]
    records = with_dates(snapshots).select(*key_columns, *order_columns).dropna()
    latest_records = keep_greatest(records, key_columns, order_columns)
    first_day = F.greatest(F.date_add("start_date", 1), months.first)
    last_day = F.least(
        F.date_sub("end_date", 1), F.last_day("loaded_month"), months.last
    )
    area_window = Window.partitionBy("area").orderBy("day")
    return (
        latest_records.select(
            "area", first_day.alias("first_day"), last_day.alias("last_day")
        )
        .where("first_day <= last_day")
        .selectExpr("area", "stack(2, first_day, 1, last_day + 1, -1) AS (day, change)")
        .groupBy("area", "day")
        .agg(F.sum("change").alias("change"))
        .withColumns(
            {
                "n_memberships": F.sum("change").over(area_window),
                "next_day": F.lead("day").over(area_window),
            }
        )
        .where("n_memberships > 0")
        .selectExpr(
            "area",
            "explode(sequence(day, next_day - 1)) AS calendar_day",
            "n_memberships",
        )
    )


def daily_memberships(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reconstruct the membership count per area for every day between snapshots.

    Uses the most recently reported dates, so later corrections are applied. Days with no active
    memberships are omitted.
    """
    months = read_loaded_months(spark, input_dir)
    return count_daily_memberships(read_snapshots(spark, input_dir), months)
