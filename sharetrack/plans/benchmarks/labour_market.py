"""The share of women in software jobs and in other occupations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sharetrack.functions.dates import first_quarter_year
from sharetrack.functions.shares import percent, ratio_as_percent
from sharetrack.operators.composition import SMALL_GROUP_THRESHOLD
from sharetrack.operators.joins import lookup_join
from sharetrack.operators.ranking import rank_descending
from sharetrack.operators.reshape import pivot_unique
from sharetrack.plans.benchmarks.labour_cells import (
    AGE_GROUPS,
    ALL_AGES,
    BOTH_SEXES,
    MEN,
    EMPLOYEES_MEASURE_CODE,
    SOFTWARE_OCCUPATION_CODE,
    WOMEN,
    get_latest_cells,
    read_cells,
)
from sharetrack.session import checkpoint

SEX_COLUMNS = {BOTH_SEXES: "n_both", MEN: "n_men", WOMEN: "n_women"}

# Selects the cells needed to compute an occupation's share of women.
SHARE_CELL_FILTER = {
    "measure": [EMPLOYEES_MEASURE_CODE],
    "age": [ALL_AGES],
    "sex": [BOTH_SEXES, WOMEN],
}


def pivot_counts_by_sex(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pivot cell values into count columns for both sexes, men and women."""
    return pivot_unique(cells, keys, "sex_code", SEX_COLUMNS, "cell_value")


def compute_first_quarter_shares(cells: DataFrame, ages: Sequence[str]) -> DataFrame:
    """Compute the latest counts and share of women per first quarter and age group.

    `cells` must cover a single occupation and measure.
    """
    keys = ["quarter_code", "age_code"]
    age_order = F.array_position(F.lit(list(ages)), F.col("age_code")).cast("int")
    return (
        pivot_counts_by_sex(
            get_latest_cells(cells.where(F.col("quarter_code").endswith("K1"))), keys
        )
        .fillna(0.0)
        .select(*keys, age_order.alias("age_order"), *SEX_COLUMNS.values())
        .withColumn("pct_women", ratio_as_percent("n_women", "n_both", 2))
    )


def labour_market_by_age(
    spark: SparkSession,
    input_dir: str,
    ages: Sequence[str] = (*AGE_GROUPS, ALL_AGES),
    sexes: Sequence[str] = tuple(SEX_COLUMNS),
    occupation: str = SOFTWARE_OCCUPATION_CODE,
    measure: str = EMPLOYEES_MEASURE_CODE,
) -> DataFrame:
    """Report the share of women in software jobs per age group for each first quarter.

    Each cell comes from the latest response that contains it, and missing values default to 0.
    Invalid responses are skipped. `age_order` follows the order of `ages`.
    """
    selection = {
        "occupation": [occupation],
        "measure": [measure],
        "age": ages,
        "sex": sexes,
    }
    return compute_first_quarter_shares(read_cells(spark, input_dir, selection), ages)


def get_all_ages_by_year(shares_by_age: DataFrame) -> DataFrame:
    """Return the all-ages rows, with `calendar_year` parsed from the first-quarter code."""
    all_ages = shares_by_age.where(F.col("age_code") == ALL_AGES)
    with_year = all_ages.withColumn("calendar_year", first_quarter_year("quarter_code"))
    return with_year.where("calendar_year IS NOT NULL")


def labour_market_yearly(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the yearly share of women in software jobs across all ages, as the external benchmark.

    Each year is represented by its first quarter.
    """
    yearly_shares = get_all_ages_by_year(labour_market_by_age(spark, input_dir))
    return yearly_shares.select("calendar_year", "n_both", "pct_women")


def compute_occupation_shares(cells: DataFrame) -> DataFrame:
    """Compute the latest share of women per quarter and occupation, suppressing small groups.

    `cells` must already be filtered by `SHARE_CELL_FILTER`.
    """
    return (
        pivot_counts_by_sex(
            get_latest_cells(cells), ["quarter_code", "occupation_code"]
        )
        .drop("n_men")
        .where((F.col("n_both") > SMALL_GROUP_THRESHOLD) & F.isnotnull("n_women"))
        .withColumn("pct_women", percent("n_women", "n_both"))
    )


def occupation_ranking(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank occupations by their share of women within each quarter.

    Uses the latest value of each cell. Small occupations and those with a missing count are
    excluded, and equal shares get the same rank.
    """
    shares = checkpoint(
        compute_occupation_shares(read_cells(spark, input_dir, SHARE_CELL_FILTER))
    )
    ranked = rank_descending(shares, ["quarter_code"], "pct_women", "occupation_rank")
    occupation_counts = shares.groupBy("quarter_code").agg(
        F.count("*").alias("n_occupations")
    )
    return lookup_join(ranked, occupation_counts, ["quarter_code"]).select(
        *shares.columns, "occupation_rank", "n_occupations"
    )
