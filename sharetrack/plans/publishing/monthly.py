"""The monthly pipeline, intended to be triggered by a scheduler.

Each stage reads the stored output of the previous stage, and every write is atomic. A failure
therefore leaves the earlier tables readable, and rerunning the pipeline resumes it.
"""

import logging
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sharetrack.plans.directory.loading import load_monthly_snapshot
from sharetrack.plans.people.cleaning import build_people_in_batches
from sharetrack.plans.people.labels import read_name_labels
from sharetrack.plans.publishing.context import read_context_reports
from sharetrack.plans.publishing.dashboard import build_panels, publish_panels
from sharetrack.plans.publishing.stages import (
    aggregate_people,
    clean_history,
    load_exports,
    initialize_tables,
)
from sharetrack.plans.publishing.statistics import store_statistics
from sharetrack.plans.roles.statistics import count_role_lists
from sharetrack.sources.filesystem import Location
from sharetrack.sources.warehouse import Warehouse

_log = logging.getLogger(__name__)

TABLES = ("raw_history", "people", "area_stats", "area_role_stats", "role_stats")


def monthly_update(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load pending exports, rebuild the people table, and overwrite the three statistics tables.

    Returns the union of the three stored tables, with `stats_table` identifying each row's source.
    """
    warehouse = Warehouse(spark, output_dir)
    for name in TABLES:
        warehouse.table(name).create()
    load_exports(warehouse, input_dir)
    clean_history(warehouse, input_dir)
    return aggregate_people(warehouse).stacked()


def sql_over_stored_tables(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    sql_file: str | None = None,
) -> DataFrame:
    """Run the monthly update, then execute a SQL file that queries its five tables by name.

    Missing tables are first initialised from `member_snapshots`. The default query reconciles
    the tables month by month: `n_people` should equal `n_without_area` plus `area_total`, and
    `role_total` should equal `area_role_total`. `sharetrack sql` runs a file without the update.
    """
    warehouse = Warehouse(spark, output_dir)
    initialize_tables(warehouse, input_dir)
    monthly_update(spark, input_dir, warehouse.path)
    default_sql_file = resources.files(__package__).joinpath(
        "reconcile_months.spark.sql"
    )
    query = (
        Location(spark, sql_file).read_file()
        if sql_file
        else default_sql_file.read_bytes()
    )
    return warehouse.sql(query.decode(), TABLES)


def recount_stale_months(warehouse: Warehouse, labels: DataFrame) -> DataFrame:
    """Incrementally refresh the `list_counts` table from the raw history and return it.

    Each row records the labels digest and history version it was computed from. A month is
    reprocessed only if it has been written since that version, or if the labels have changed.
    """
    history_table = warehouse.table("raw_history")
    counts_table = warehouse.table("list_counts")
    digest = labels.agg(F.bit_xor(F.xxhash64("first_name", "label"))).first()[0] or 0
    with_same_labels = counts_table.read().where(F.col("labels_digest") == digest)
    processed_versions = dict(
        with_same_labels.groupBy("snapshot_month").min("history_version").collect()
    )
    source_versions = history_table.month_versions()
    stale_months = [
        month
        for month, version in source_versions.items()
        if version > processed_versions.get(month, 0)
    ]
    _log.info("Recounting %d of %d months", len(stale_months), len(source_versions))
    if stale_months:
        lineage_cols = {
            "labels_digest": F.lit(digest),
            "history_version": F.lit(max(source_versions.values())),
        }
        batches = build_people_in_batches(
            history_table.read_months(stale_months), labels, warehouse, stale_months
        )
        counts_table.replace_months(
            (count_role_lists(people).withColumns(lineage_cols) for people in batches),
            stale_months,
        )
    return counts_table.read()


def incremental_statistics(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load pending exports and refresh the statistics, reprocessing only the months that changed.

    Returns the same result as `monthly_update` while processing one month's raw rows instead of
    the full history. New roles are still matched across all months. No people table is written.
    """
    warehouse = Warehouse(spark, output_dir)
    load_monthly_snapshot(spark, input_dir, warehouse.path)
    list_counts = recount_stale_months(warehouse, read_name_labels(spark, input_dir))
    return store_statistics(warehouse, list_counts).stacked()


def monthly_release(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    incremental: bool = False,
) -> DataFrame:
    """Run the monthly update, then publish the dashboard from the stored tables.

    If `incremental` is set, the update uses `incremental_statistics`.
    """
    warehouse = Warehouse(spark, output_dir)
    run_update = incremental_statistics if incremental else monthly_update
    run_update(spark, input_dir, warehouse.path)
    area_stats = warehouse.table("area_stats").read()
    role_stats = warehouse.table("role_stats").read()
    context = read_context_reports(spark, input_dir, warehouse.path)
    return publish_panels(warehouse, build_panels(area_stats, role_stats, context))
