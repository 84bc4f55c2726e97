"""Build the role vocabulary and compare role matching methods."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sharetrack.functions.text import split_roles
from sharetrack.operators.composition import sum_counts
from sharetrack.operators.patterns import (
    find_patterns,
    find_substrings,
    is_valid_pattern,
)
from sharetrack.operators.ranking import with_row_number
from sharetrack.plans.people.cleaning import read_unlabelled_people
from sharetrack.plans.roles.statistics import get_distinct_roles
from sharetrack.session import checkpoint


def _aggregate_role_list_usage(people: DataFrame) -> DataFrame:
    return (
        people.where("role_list IS NOT NULL")
        .groupBy("role_list")
        .agg(
            F.count("*").alias("n_person_months"),
            F.min("snapshot_month").alias("first_month"),
            F.max("snapshot_month").alias("last_month"),
        )
    )


def build_role_vocabulary(people: DataFrame) -> DataFrame:
    """Return usage statistics for each distinct role token, numbered in code point order."""
    roles = (
        _aggregate_role_list_usage(people)
        .withColumn("role_name", F.explode(split_roles("role_list")))
        .groupBy("role_name")
        .agg(
            F.sum("n_person_months").alias("n_person_months"),
            F.count("*").alias("n_lists"),
            F.min("first_month").alias("first_month"),
            F.max("last_month").alias("last_month"),
        )
    )
    return with_row_number(roles, ["role_name"], "role_order").select(
        "role_name", F.col("role_order").cast("int"), *roles.columns[1:]
    )


def role_vocabulary(spark: SparkSession, input_dir: str) -> DataFrame:
    """List every role that current staff have held, with its date range and frequency.

    A role is any token in a role list, untrimmed and possibly empty, so spelling variants show up.
    """
    return build_role_vocabulary(read_unlabelled_people(spark, input_dir))


def compare_match_methods(people: DataFrame) -> DataFrame:
    """Count the rows each role matches under exact, substring and regex matching."""
    usage = checkpoint(
        _aggregate_role_list_usage(people).select("role_list", "n_person_months")
    )
    role_lists = usage.select("role_list")
    roles = checkpoint(get_distinct_roles(usage))
    matches_by_method = {
        "n_exact": usage.withColumn("role_name", F.explode(split_roles("role_list"))),
        "n_substring": find_substrings(role_lists, roles).join(usage, "role_list"),
        "n_pattern": find_patterns(role_lists, roles).join(usage, "role_list"),
    }
    audit = roles.withColumn("valid_pattern", is_valid_pattern("role_name"))
    for count_column, matches in matches_by_method.items():
        counts = sum_counts(
            matches.withColumnRenamed("n_person_months", count_column),
            ["role_name"],
            [count_column],
        )
        audit = audit.join(counts, "role_name", "left")
    return audit.fillna(0)


def role_match_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare the regex matching used in the published tables with substring and exact matching.

    A role is overcounted when `n_pattern` exceeds `n_exact` and undercounted when it is lower, as
    happens for roles containing brackets.
    """
    return compare_match_methods(read_unlabelled_people(spark, input_dir))
