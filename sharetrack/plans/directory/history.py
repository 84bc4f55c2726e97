"""Read the raw history and identify the memberships that were current at load time."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sharetrack.functions.dates import parse_iso_date
from sharetrack.functions.text import has_text
from sharetrack.operators.calendar import Months, date_literal
from sharetrack.sources.inputs import find_input, read_input
from sharetrack.sources.warehouse import Warehouse

# Sentinel end date for open-ended memberships.
OPEN_END_DATE = date(2099, 1, 1)


def find_history_warehouse(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> Warehouse | None:
    """Return the warehouse with a stored history, if any, trying `output_dir` then `input_dir`."""
    warehouses = (Warehouse(spark, path) for path in (output_dir, input_dir) if path)
    return next(
        (
            warehouse
            for warehouse in warehouses
            if warehouse.table("raw_history").months()
        ),
        None,
    )


def read_snapshots(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the raw history as loaded, with one row per membership and month.

    The stored history takes precedence, so every job sees subsequent loads, restatements and
    expirations. Months missing from it are read from `member_snapshots`.
    """
    warehouse = find_history_warehouse(spark, input_dir, output_dir)
    if warehouse is None:
        return read_input(spark, input_dir, "member_snapshots")
    history_table = warehouse.table("raw_history")
    if find_input(spark, input_dir, "member_snapshots") is None:
        return history_table.read()
    input_snapshots = read_input(spark, input_dir, "member_snapshots")
    return history_table.read().unionByName(
        input_snapshots.where(~F.col("loaded_month").isin(history_table.months()))
    )


def read_loaded_months(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> Months:
    """Return the months present in the raw history."""
    return Months.of(read_snapshots(spark, input_dir, output_dir), "loaded_month")


def read_month_fingerprints(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> dict[date, str]:
    """Return a change-detection fingerprint for each loaded month, in chronological order.

    Stored months are fingerprinted by version, so only the other months are scanned for a checksum.
    """
    warehouse = find_history_warehouse(spark, input_dir, output_dir)
    snapshots = read_snapshots(spark, input_dir, output_dir)
    versions = warehouse.table("raw_history").month_versions() if warehouse else {}
    is_stored = F.col("loaded_month").isin(list(versions))
    row_hash = F.xxhash64(F.to_json(F.struct(*snapshots.drop("remark").columns)))
    checksum = F.sum(row_hash.cast("decimal(38, 0)")).cast("string")
    fingerprints = dict(
        snapshots.where(~is_stored).groupBy("loaded_month").agg(checksum).collect()
    )
    for month in Months.of(snapshots.where(is_stored), "loaded_month").dates:
        fingerprints[month] = f"{warehouse.path} {versions[month]}"
    return dict(sorted(fingerprints.items()))


def with_dates(snapshots: DataFrame) -> DataFrame:
    """Add `start_date` and `end_date`. Unparseable dates and missing start dates become null."""
    end_date = F.when(has_text("end_text"), parse_iso_date("end_text")).otherwise(
        date_literal(OPEN_END_DATE)
    )
    return snapshots.withColumns(
        {"start_date": parse_iso_date("start_text"), "end_date": end_date}
    )


def is_current() -> Column:
    """Check if `loaded_month` is strictly between the dates from `with_dates`; null if unknown."""
    return F.expr("start_date < loaded_month AND loaded_month < end_date")


def filter_current_memberships(snapshots: DataFrame) -> DataFrame:
    """Return current memberships with parsed dates, renaming `loaded_month` to `snapshot_month`."""
    current = with_dates(snapshots).where(is_current())
    return current.withColumnRenamed("loaded_month", "snapshot_month")
