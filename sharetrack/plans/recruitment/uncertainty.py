"""Bootstrap confidence intervals for the yearly share of women among hires."""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sharetrack.functions.dates import parse_dotted_date
from sharetrack.functions.shares import ratio_as_percent
from sharetrack.plans.recruitment.merging import read_sheet
from sharetrack.session import checkpoint, get_shuffle_partitions

_GROUP_KEY = ["calendar_year", "n_total", "n_women"]


def compute_resampled_sums(
    grouped_hires: DataFrame, resamples: int, seed: int
) -> DataFrame:
    """Compute partial sums of `n_total` and `n_women` for each year and `resample`.

    The weights of n identical rows sum to a single Poisson variable with mean n, which is sampled
    exactly for any n. Each group has its own seed, so reruns and task retries are deterministic.
    """

    def resample_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums_by_year = defaultdict(lambda: np.zeros((2, resamples)))
        for batch in batches:
            for year, n_total, n_women, n_rounds in zip(*batch.to_pydict().values()):
                rng = np.random.default_rng([seed % 2**64, year, n_total, n_women])
                weights = rng.poisson(n_rounds, resamples)
                sums_by_year[year] += np.outer(
                    [float(n_total), float(n_women)], weights
                )
        for year, (total_sums, women_sums) in sums_by_year.items():
            columns = [
                np.full(resamples, year, np.int32),
                total_sums,
                women_sums,
                np.arange(resamples),
            ]
            yield pa.record_batch(columns, [*_GROUP_KEY, "resample"])

    repartitioned = grouped_hires.repartition(
        get_shuffle_partitions(grouped_hires.sparkSession), *_GROUP_KEY
    )
    return repartitioned.select(*_GROUP_KEY, "n_rounds").mapInArrow(
        resample_partition,
        "calendar_year int, n_total double, n_women double, resample long",
    )


def bootstrap_shares(hires: DataFrame, resamples: int, seed: int) -> DataFrame:
    """Compute the yearly share of women among hires with a 95% Poisson bootstrap interval.

    Each row gets an independent Poisson weight in each resample, so a year's rows need not be in
    one partition. Identical rows are weighted as a group, so the cost after the initial aggregation
    scales with the number of distinct hiring round sizes rather than the row count.
    """
    grouped_hires = checkpoint(
        hires.withColumn(
            "calendar_year", F.year(parse_dotted_date("published_until_text"))
        )
        .where(
            "calendar_year IS NOT NULL AND n_total > 0 AND n_women BETWEEN 0 AND n_total"
        )
        .groupBy(*_GROUP_KEY)
        .agg(F.count("*").alias("n_rounds"))
    )

    def weighted_share(weight: Column) -> Column:
        return ratio_as_percent(
            F.sum(weight * F.col("n_women")), F.sum(weight * F.col("n_total"))
        )

    n_rounds = F.col("n_rounds")
    intervals = (
        compute_resampled_sums(grouped_hires, resamples, seed)
        .groupBy("calendar_year", "resample")
        .agg(weighted_share(F.lit(1)).alias("pct"))
        .groupBy("calendar_year")
        .agg(
            F.percentile("pct", 0.025).alias("pct_low"),
            F.percentile("pct", 0.975).alias("pct_high"),
        )
    )
    observed = grouped_hires.groupBy("calendar_year").agg(
        F.sum(n_rounds).alias("n_rounds"),
        weighted_share(n_rounds.cast("double")).alias("pct_women"),
    )
    return observed.join(intervals, "calendar_year")


def bootstrap_hire_share(
    spark: SparkSession, input_dir: str, resamples: int = 1000, seed: int = 0
) -> DataFrame:
    """Bootstrap a 95% confidence interval for each year's share of women among hires.

    Whole rows of the hires sheet are resampled, since hires for the same vacancy are not
    independent. Results are deterministic for a given `seed`.
    """
    return bootstrap_shares(read_sheet(spark, input_dir, "hires"), resamples, seed)
