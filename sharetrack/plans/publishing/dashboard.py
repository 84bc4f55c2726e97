"""Publish all dashboard panels atomically, so readers never see data from a mix of runs."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sharetrack.plans.publishing.charts import (
    TREND_ROLES,
    build_area_bars,
    build_headline_metrics,
    build_role_lines,
)
from sharetrack.plans.publishing.context import ContextReports, read_context_reports
from sharetrack.plans.publishing.statistics import compute_area_totals
from sharetrack.plans.recruitment.reports import build_recruitment_charts
from sharetrack.plans.roles.statistics import (
    count_area_roles,
    count_roles,
    read_role_list_counts,
)
from sharetrack.session import checkpoint, run_concurrently
from sharetrack.sources.filesystem import Location
from sharetrack.sources.warehouse import Warehouse


def build_panels(
    area_counts: DataFrame, role_counts: DataFrame, context: ContextReports
) -> dict[str, DataFrame]:
    """Return each panel's data points as (series, x, y) rows, keyed by panel name."""
    return {
        "areas": build_area_bars(area_counts).select("series", "area", "pct"),
        "roles": build_role_lines(role_counts).select(
            "role_name", "snapshot_month", "pct_female"
        ),
        "labour": context.labour.select("age_code", "quarter_code", "pct_women"),
        "admissions": context.offers.select("series", "admission_year", "pct_women"),
        "headlines": build_headline_metrics(
            area_counts, context.labour, context.offers
        ),
        **build_recruitment_charts(context.hiring),
    }


def publish_panels(warehouse: Warehouse, panels: dict[str, DataFrame]) -> DataFrame:
    """Atomically publish a new dashboard version, partitioned by panel, and read it back."""
    points = reduce(
        DataFrame.union,
        (
            df.toDF("series", "x_text", "y_value").select(
                F.lit(panel).alias("panel"),
                "series",
                F.col("x_text").cast("string"),
                F.col("y_value").cast("double"),
            )
            for panel, df in panels.items()
        ),
    )
    with warehouse.folder("dashboard").new_version() as (_, path, _):
        points.write.partitionBy("panel").parquet(path)
        for panel in panels:
            Location(warehouse.spark, f"{path}/panel={panel}").make_folder()
    return (
        warehouse.spark.read.schema(points.schema).parquet(path).select(points.columns)
    )


def dashboard_refresh(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the data for all dashboard panels in one run and publish it atomically.

    Returns one row per chart point. A failed run leaves the previous version in place.
    """

    def count_staff() -> tuple[DataFrame, DataFrame]:
        list_counts = read_role_list_counts(spark, input_dir, output_dir)
        role_counts = count_roles(
            count_area_roles(list_counts, only=TREND_ROLES).accepted
        )
        return checkpoint(compute_area_totals(list_counts)), role_counts

    staff_counts, context = run_concurrently(
        spark, count_staff, lambda: read_context_reports(spark, input_dir, output_dir)
    )
    return publish_panels(
        Warehouse(spark, output_dir), build_panels(*staff_counts, context)
    )
