"""Compute and store the three published statistics tables."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sharetrack.operators.composition import COUNT_COLUMNS, sum_counts
from sharetrack.plans.areas.statistics import AREA_MONTH_KEYS
from sharetrack.plans.roles.statistics import (
    AREA_ROLE_MONTH_KEY,
    count_area_roles,
    count_roles,
    store_area_roles,
)
from sharetrack.session import checkpoint, run_concurrently
from sharetrack.sources.warehouse import Warehouse


class Statistics(NamedTuple):
    """The monthly counts per area, per role, and per area and role."""

    area: DataFrame
    role: DataFrame
    area_role: DataFrame

    def stacked(self) -> DataFrame:
        """Union the tables, with each row's source in `stats_table`. Missing columns are null."""
        area, role, area_role = (
            df.withColumn("stats_table", F.lit(name))
            for name, df in self._asdict().items()
        )
        return (
            area.unionByName(role, allowMissingColumns=True)
            .unionByName(area_role)
            .select("stats_table", *AREA_ROLE_MONTH_KEY, *COUNT_COLUMNS)
        )


def compute_area_totals(role_list_counts: DataFrame) -> DataFrame:
    """Aggregate the output of `count_role_lists` by month and area."""
    return sum_counts(role_list_counts.where("area IS NOT NULL"), AREA_MONTH_KEYS)


def compute_statistics(role_list_counts: DataFrame) -> Statistics:
    """Compute all three tables from the output of `count_role_lists`."""
    area_role_counts = checkpoint(count_area_roles(role_list_counts).accepted)
    return Statistics(
        compute_area_totals(role_list_counts),
        count_roles(area_role_counts),
        area_role_counts,
    )


def store_statistics(warehouse: Warehouse, role_list_counts: DataFrame) -> Statistics:
    """Overwrite all three tables from the output of `count_role_lists` and return them as stored."""
    area_counts, area_role_counts = run_concurrently(
        warehouse.spark,
        lambda: warehouse.replace("area_stats", compute_area_totals(role_list_counts)),
        lambda: store_area_roles(warehouse, role_list_counts),
    )
    return Statistics(
        area_counts,
        warehouse.replace("role_stats", count_roles(area_role_counts)),
        area_role_counts,
    )
