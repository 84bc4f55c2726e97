"""Stages of the monthly pipeline, for a scheduler that runs each one as a separate task.

Each stage reads the stored output of its upstream stage, even if stale, and writes only its own
tables.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sharetrack.plans.directory.loading import load_monthly_snapshot, backfill_history
from sharetrack.plans.people.cleaning import store_people
from sharetrack.plans.people.labels import read_name_labels
from sharetrack.plans.publishing.charts import build_area_bars, build_role_lines
from sharetrack.plans.publishing.statistics import Statistics, store_statistics
from sharetrack.plans.roles.statistics import materialize_role_list_counts
from sharetrack.sources.warehouse import Warehouse

_STATISTICS_TABLES = ("area_stats", "role_stats", "area_role_stats")
_CHART_TABLES = ("latest_area_chart", "role_trend_chart")

# Tables summarized in the task log, mapped to SQL expressions for a row's month and total.
_LOGGED_TABLES = {
    "raw_history": ("loaded_month", "NULL"),
    "people": ("snapshot_month", "NULL"),
    **dict.fromkeys(
        (*_STATISTICS_TABLES, "role_trend_chart"), ("snapshot_month", "n_total")
    ),
    "latest_area_chart": ("date(regexp_extract(title, '[0-9-]{10}', 0))", "n_total"),
}


def load_exports(warehouse: Warehouse, input_dir: str) -> None:
    """Load pending exports into the history table."""
    load_monthly_snapshot(warehouse.spark, input_dir, warehouse.path)


def clean_history(warehouse: Warehouse, input_dir: str) -> None:
    """Rebuild the people table from the history table and the name labels in `input_dir`."""
    labels = read_name_labels(warehouse.spark, input_dir)
    store_people(
        warehouse,
        _read_required_table(warehouse, "raw_history"),
        labels,
        home=warehouse,
    )


def aggregate_people(warehouse: Warehouse) -> Statistics:
    """Rebuild the three statistics tables from the people table."""
    return store_statistics(
        warehouse,
        materialize_role_list_counts(_read_required_table(warehouse, "people")),
    )


def store_charts(warehouse: Warehouse) -> None:
    """Rebuild the area and role charts from the statistics tables."""
    area_stats = _read_required_table(warehouse, "area_stats")
    role_stats = _read_required_table(warehouse, "role_stats")
    warehouse.save("latest_area_chart", build_area_bars(area_stats))
    warehouse.save(
        "role_trend_chart",
        build_role_lines(role_stats).orderBy("snapshot_month", "role_order"),
    )


def _read_required_table(warehouse: Warehouse, name: str) -> DataFrame:
    """Read an input table, or raise if it is missing, so the stage does not wipe its output."""
    if not warehouse.table(name).exists():
        raise FileNotFoundError(f"No stage has stored {name} in {warehouse.path} yet.")
    return warehouse.table(name).read()


def initialize_tables(warehouse: Warehouse, input_dir: str) -> None:
    """Create any missing history, people and statistics tables from `member_snapshots`."""
    if not warehouse.table("raw_history").exists():
        backfill_history(warehouse, input_dir).create()
    if not warehouse.table("people").exists():
        clean_history(warehouse, input_dir)
    if not all(warehouse.table(name).exists() for name in _STATISTICS_TABLES):
        aggregate_people(warehouse)


def describe_tables(warehouse: Warehouse) -> DataFrame:
    """Return the row count, latest month and sum of totals for each existing pipeline table."""

    def describe_table(name: str, month_expr: str, total_expr: str) -> DataFrame:
        df = (
            warehouse.load(name)
            if name in _CHART_TABLES
            else warehouse.table(name).read()
        )
        return df.selectExpr(
            f"'{name}' AS table_name",
            "count(*) AS n_rows",
            f"max({month_expr}) AS latest_month",
            f"sum(bigint({total_expr})) AS sum_total",
        )

    existing_tables = (
        name for name in _LOGGED_TABLES if warehouse.folder(name).current()
    )
    return reduce(
        DataFrame.union,
        (describe_table(name, *_LOGGED_TABLES[name]) for name in existing_tables),
    )


def run_stage(
    spark: SparkSession, input_dir: str, output_dir: str, stage: str
) -> DataFrame:
    """Run one stage ('load', 'clean', 'aggregate' or 'charts') and return its new `task_log` rows."""
    warehouse = Warehouse(spark, output_dir)
    match stage:
        case "load":
            load_exports(warehouse, input_dir)
        case "clean":
            clean_history(warehouse, input_dir)
        case "aggregate":
            aggregate_people(warehouse)
        case "charts":
            store_charts(warehouse)
        case _:
            raise ValueError(
                f"The stages are load, clean, aggregate and charts, not {stage!r}."
            )
    task_log = warehouse.table("task_log")
    task_no = task_log.notes().get("n_tasks", 0) + 1
    task_columns = {"task_no": F.lit(task_no), "stage": F.lit(stage)}
    task_log.append(
        describe_tables(warehouse).withColumns(task_columns).coalesce(1),
        n_tasks=task_no,
    )
    return task_log.read().where(F.col("task_no") == task_no)


def run_stages_separately(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    tasks: Sequence[str] = (
        "load",
        "aggregate",
        "clean",
        "charts",
        "aggregate",
        "charts",
    ),
) -> DataFrame:
    """Run stages of the monthly pipeline one at a time, logging a table summary after each.

    Missing tables are first initialized from `member_snapshots`. The default order demonstrates
    that a stage never refreshes its input: the second and fourth tasks change nothing.
    """
    warehouse = Warehouse(spark, output_dir)
    initialize_tables(warehouse, input_dir)
    if not all(warehouse.folder(name).current() for name in _CHART_TABLES):
        store_charts(warehouse)
    logs = (run_stage(spark, input_dir, warehouse.path, stage) for stage in tasks)
    numbered_logs = (
        log.withColumn("task_no", F.lit(task_no)) for task_no, log in enumerate(logs, 1)
    )
    return reduce(DataFrame.union, numbered_logs)
