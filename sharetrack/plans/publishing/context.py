"""Benchmark and recruitment reports that the staff statistics are compared against."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from sharetrack.plans.benchmarks.admissions import admissions_share
from sharetrack.plans.benchmarks.labour_market import labour_market_by_age
from sharetrack.plans.recruitment.merging import read_merged_sheets
from sharetrack.plans.recruitment.reports import sum_by_year
from sharetrack.session import checkpoint, run_concurrently


class ContextReports(NamedTuple):
    """Labour market figures by age, plus yearly admission offers and recruitment totals."""

    labour: DataFrame
    offers: DataFrame
    hiring: DataFrame


def read_context_reports(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> ContextReports:
    """Compute the three reports for an input directory and checkpoint them for reuse."""
    reports = run_concurrently(
        spark,
        lambda: checkpoint(labour_market_by_age(spark, input_dir)),
        lambda: checkpoint(admissions_share(spark, input_dir)),
        lambda: checkpoint(
            sum_by_year(read_merged_sheets(spark, input_dir, output_dir))
        ),
    )
    return ContextReports(*reports)
