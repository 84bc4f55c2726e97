"""A summary of the input records rejected by all jobs, for review before a release."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sharetrack.plans.benchmarks.labour_cells import flatten_responses
from sharetrack.plans.directory.history import read_snapshots
from sharetrack.plans.directory.quality import find_unparseable_dates
from sharetrack.plans.recruitment.merging import read_merged_sheets
from sharetrack.plans.recruitment.reports import find_undated_rows
from sharetrack.sources.company_files import parse_company_files
from sharetrack.sources.inputs import read_input
from sharetrack.sources.sheets import parse_sheets

_PARSERS = {
    "recruitment_sheets": parse_sheets,
    "company_files": parse_company_files,
    "labour_cubes": flatten_responses,
}


def count_rejections(rejected_by_source: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rejected rows per source and `reason`."""
    reasons = (
        df.select(F.lit(source).alias("source"), "reason")
        for source, df in rejected_by_source.items()
    )
    counts = reduce(DataFrame.union, reasons).groupBy("source", "reason").count()
    return counts.withColumnRenamed("count", "n_rejected")


def rejected_inputs_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the invalid rows, lines and documents per input and rejection reason.

    Reads the inputs directly, so it also covers records that no job has quarantined yet.
    """
    rejected_by_source = {
        "member_snapshots": find_unparseable_dates(read_snapshots(spark, input_dir)),
        "recruitment_file": find_undated_rows(read_merged_sheets(spark, input_dir)),
    }
    for table, parse in _PARSERS.items():
        rejected_by_source[table] = parse(read_input(spark, input_dir, table)).rejected
    return count_rejections(rejected_by_source)
