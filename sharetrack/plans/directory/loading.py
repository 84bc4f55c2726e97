"""Load directory exports into the raw history, and export the history as delimited files.

An export consists of all rows from one download, identified by their shared `fetched_at`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sharetrack.functions.dates import month_start
from sharetrack.operators.calendar import fill_missing_periods, with_period_totals
from sharetrack.plans.directory.history import read_snapshots
from sharetrack.sources.filesystem import Location
from sharetrack.sources.inputs import input_path, read_input
from sharetrack.sources.tables import MonthlyTable
from sharetrack.sources.warehouse import Warehouse


def with_loaded_month(exports: DataFrame) -> DataFrame:
    """Add `loaded_month`, derived from `fetched_at` so that a delayed run assigns the same month."""
    return exports.withColumn("loaded_month", month_start("fetched_at"))


def _count_export_rows(exports: DataFrame) -> DataFrame:
    return with_loaded_month(
        exports.groupBy("fetched_at").agg(F.count("*").alias("n_rows"))
    )


def _select_export_per_month(exports: DataFrame, fetched_at_agg: Column) -> DataFrame:
    selected_exports = (
        _count_export_rows(exports)
        .groupBy("loaded_month")
        .agg(fetched_at_agg.alias("fetched_at"))
    )
    return exports.join(F.broadcast(selected_exports), "fetched_at").drop("fetched_at")


def select_earliest_exports(exports: DataFrame) -> DataFrame:
    """Return the rows of each month's earliest export, with `loaded_month`."""
    return _select_export_per_month(exports, F.min("fetched_at"))


def select_largest_exports(exports: DataFrame) -> DataFrame:
    """Return the rows of each month's largest export (the latest on a tie), with `loaded_month`."""
    return _select_export_per_month(
        exports, F.max_by("fetched_at", F.struct("n_rows", "fetched_at"))
    )


def backfill_history(warehouse: Warehouse, input_dir: str) -> MonthlyTable:
    """Backfill missing months from `member_snapshots` and return the raw history table.

    `member_snapshots` is optional here, so the history can also be built from exports alone.
    """
    spark = warehouse.spark
    history = warehouse.table("raw_history")
    if Location(spark, input_path(input_dir, "member_snapshots")).exists():
        history.append_missing_months(read_input(spark, input_dir, "member_snapshots"))
    return history


def load_monthly_snapshot(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the earliest export of each missing month to the raw history, and return the history.

    Existing months are never modified, so the load is idempotent.
    """
    history = backfill_history(Warehouse(spark, output_dir), input_dir)
    history.append_missing_months(
        select_earliest_exports(read_input(spark, input_dir, "member_exports"))
    )
    return history.read()


def build_load_calendar(snapshots: DataFrame, exports: DataFrame) -> DataFrame:
    """Return the row count, export count and `load_state` for every month the two inputs span."""
    row_counts = snapshots.groupBy("loaded_month").agg(F.count("*").alias("n_rows"))
    export_counts = (
        _count_export_rows(exports)
        .groupBy("loaded_month")
        .agg(F.count("*").alias("n_exports"))
    )
    monthly_counts = row_counts.join(export_counts, "loaded_month", "full")
    return fill_missing_periods(
        monthly_counts, "loaded_month", F.expr("INTERVAL 1 MONTH")
    ).selectExpr(
        "loaded_month AS calendar_month",
        "n_rows",
        "n_exports",
        """CASE WHEN n_rows > 0 THEN 'loaded' WHEN n_exports > 0 THEN 'waiting' ELSE 'missing' END
           AS load_state""",
    )


def loaded_months_calendar(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report which months are loaded, which have a pending export, and which are missing.

    Returns one row per calendar month, from the earliest to the latest month in the history or the
    exports.
    """
    exports = read_input(spark, input_dir, "member_exports")
    return build_load_calendar(read_snapshots(spark, input_dir), exports)


def check_export_sizes(
    snapshots: DataFrame, exports: DataFrame, min_fraction: float
) -> DataFrame:
    """Compare each export's row count with the nearest loaded month's (the earlier on a tie)."""
    row_counts = snapshots.groupBy("loaded_month").agg(F.count("*").alias("n_rows"))
    # The array stays small: it has one element per loaded month.
    loads = row_counts.agg(F.collect_list(F.struct("*"))).scalar()
    distance_key_sql = (
        "load -> struct(abs(datediff(load.loaded_month, loaded_month)), load AS load)"
    )
    return (
        with_period_totals(
            _count_export_rows(exports), ["loaded_month"], earliest=F.min("fetched_at")
        )
        .withColumn("loads", loads)
        .withColumn(
            "is_loaded", F.array_contains("loads.loaded_month", F.col("loaded_month"))
        )
        .selectExpr(
            "fetched_at",
            "loaded_month",
            "n_rows",
            f"array_min(transform(loads, {distance_key_sql})).load.n_rows AS usual_rows",
            "fetched_at = earliest AND NOT is_loaded AS will_load",
        )
        .withColumn(
            "is_short", F.col("n_rows") < min_fraction * F.zeroifnull("usual_rows")
        )
    )


def check_waiting_exports(
    spark: SparkSession, input_dir: str, min_fraction: float = 0.8
) -> DataFrame:
    """Report which exports the next load will ingest, and which appear truncated.

    Each month is loaded only once, so incomplete downloads should be caught beforehand. An export
    is flagged `is_short` if it has less than `min_fraction` of the nearest loaded month's rows.
    """
    exports = read_input(spark, input_dir, "member_exports")
    return check_export_sizes(read_snapshots(spark, input_dir), exports, min_fraction)


def snapshot_delimited_export(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the raw history as ';'-delimited files partitioned by month, and read it back.

    The previous export is fully overwritten. Empty strings are read back as null; all other values
    round-trip unchanged.
    """
    return Warehouse(spark, output_dir).save_delimited(
        "history_export",
        read_snapshots(spark, input_dir, output_dir),
        folder_per="loaded_month",
    )
