"""Count people by role.

The published tables treat each role as a regex and match it against the role lists, so 'Utvikler'
also matches 'Senior Utvikler', and 'Utvikler (mobil)' does not match itself. This keeps them
comparable with historical figures. Exact name matching is also available.

People are pre-aggregated by distinct role list, so matching never runs on person-level rows.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sharetrack.functions.text import non_empty_roles, split_roles
from sharetrack.operators.composition import sum_counts, count_by_class
from sharetrack.operators.joins import lookup_join
from sharetrack.operators.patterns import find_patterns, is_valid_pattern
from sharetrack.plans.people.cleaning import read_people
from sharetrack.session import checkpoint, run_concurrently
from sharetrack.sources.screening import ValidationResult
from sharetrack.sources.warehouse import Warehouse

AREA_ROLE_MONTH_KEY = ["snapshot_month", "area", "role_name"]
ROLE_MONTH_KEY = ["snapshot_month", "role_name"]


def count_role_lists(people: DataFrame) -> DataFrame:
    """Compute gender counts per month, area and role list, including null keys.

    All three statistics tables are derived from these counts.
    """
    return count_by_class(people, ["snapshot_month", "area", "role_list"])


def materialize_role_list_counts(people: DataFrame) -> DataFrame:
    """Checkpoint the output of `count_role_lists`, rebalanced by month and area.

    Co-locating these rows lets map-side aggregation by area and role do most of the work before the
    shuffle. Otherwise every partition would emit its own partial sums for an area, and shuffle
    volume would grow with the partition count.
    """
    return checkpoint(
        count_role_lists(people).hint("rebalance", "snapshot_month", "area")
    )


def read_role_list_counts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute `count_role_lists` for an input directory and materialize the result for reuse."""
    return materialize_role_list_counts(read_people(spark, input_dir, output_dir))


def get_distinct_roles(df: DataFrame) -> DataFrame:
    """Explode the role lists into distinct `role_name` values."""
    return df.select(F.explode(split_roles("role_list")).alias("role_name")).distinct()


def count_area_roles(
    role_list_counts: DataFrame, only: Collection[str] | None = None
) -> ValidationResult:
    """Return gender counts per month, area and regex-matched role, along with invalid patterns.

    People with a null area contribute role names but are not counted. `only` restricts matching to
    the given roles.
    """
    role_lists = checkpoint(role_list_counts.select("role_list").dropna().distinct())
    roles = get_distinct_roles(role_lists)
    if only is not None:
        roles = roles.where(F.col("role_name").isin(list(only)))
    matches = checkpoint(find_patterns(role_lists, roles))
    matched_counts = lookup_join(
        role_list_counts.dropna(subset=["area", "role_list"]), matches, ["role_list"]
    )
    invalid_roles = roles.where(~is_valid_pattern("role_name"))
    return ValidationResult(
        sum_counts(matched_counts, AREA_ROLE_MONTH_KEY),
        invalid_roles.withColumn("reason", F.lit("not a valid pattern")),
    )


def count_roles(area_role_counts: DataFrame) -> DataFrame:
    """Sum the counts across areas for each month and role."""
    return sum_counts(area_role_counts, ROLE_MONTH_KEY)


def read_role_counts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    only: Collection[str] | None = None,
) -> DataFrame:
    """Compute `count_roles` for an input directory, collapsing areas first to reduce cardinality."""
    collapsed_area = F.when(F.isnotnull("area"), "any")
    people = read_people(spark, input_dir, output_dir).withColumn(
        "area", collapsed_area
    )
    return count_roles(
        count_area_roles(checkpoint(count_role_lists(people)), only).accepted
    )


def store_area_roles(warehouse: Warehouse, role_list_counts: DataFrame) -> DataFrame:
    """Overwrite `area_role_stats` and the quarantine report of invalid role patterns."""
    counts, invalid_roles = count_area_roles(role_list_counts)
    return run_concurrently(
        warehouse.spark,
        lambda: warehouse.replace("area_role_stats", counts),
        lambda: warehouse.save("quarantine/invalid_roles", invalid_roles),
    )[0]


def area_role_stats(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish monthly gender counts per area and role. A person counts in every matching role.

    Roles that are not valid regexes match nothing and are listed in `quarantine/invalid_roles`.
    """
    role_list_counts = read_role_list_counts(spark, input_dir, output_dir)
    return store_area_roles(Warehouse(spark, output_dir), role_list_counts)


def role_stats(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish monthly gender counts per role across all areas.

    The counts are a rollup of `area_role_stats`, so people with a null area are excluded.
    """
    counts = read_role_counts(spark, input_dir, output_dir)
    return Warehouse(spark, output_dir).replace("role_stats", counts)


def count_exact_roles(people: DataFrame, group_column: str) -> DataFrame:
    """Compute gender counts per month, non-null `group_column` value and exact role name."""
    role = F.explode(non_empty_roles("role_list"))
    person_roles = people.dropna(subset=[group_column]).withColumn("role_name", role)
    return count_by_class(person_roles, ["snapshot_month", group_column, "role_name"])


def area_role_stats_exact(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute gender counts per area and role by exact match, avoiding regex overcounting.

    'Utvikler' does not match 'Senior Utvikler', brackets are literal, and empty tokens are ignored.
    """
    return count_exact_roles(read_people(spark, input_dir), "area")
