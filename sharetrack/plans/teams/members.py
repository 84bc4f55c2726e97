"""Current team membership reports. Unlike the monthly statistics, these treat a membership with no
end date as current, and count a person in every team they belong to.
"""

from collections.abc import Mapping
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sharetrack.operators.calendar import latest_date
from sharetrack.operators.composition import LABELS, tag_rows
from sharetrack.operators.reshape import repeat_in_order
from sharetrack.plans.directory.history import read_snapshots
from sharetrack.plans.people.cleaning import read_latest_people
from sharetrack.session import get_shuffle_partitions

# Maps each population to a SQL predicate on team, label and role_list.
POPULATIONS = {"all": "true", "developers": "role_list = 'Utvikler'"}

_SALTS_PER_PARTITION = 8


def query_open_memberships(snapshots: DataFrame, latest_people: DataFrame) -> DataFrame:
    """Run the packaged SQL query, which counts `copies` of each distinct team, label and role list."""
    query = (
        resources.files(__package__)
        .joinpath("open_memberships.spark.sql")
        .read_text("utf-8")
    )
    return snapshots.sparkSession.sql(
        query,
        args={
            "latest_load": latest_date(snapshots, "loaded_month"),
            "n_salts": _SALTS_PER_PARTITION
            * get_shuffle_partitions(snapshots.sparkSession),
        },
        snapshots=snapshots,
        latest_people=latest_people,
    )


def _read_open_memberships(spark: SparkSession, input_dir: str) -> DataFrame:
    return query_open_memberships(
        read_snapshots(spark, input_dir), read_latest_people(spark, input_dir)
    )


def team_label_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """List team, label and roles of every open-ended membership in the latest month, sorted by team.

    Labels are joined on staff ID from the latest people snapshot. A membership matching several
    people appears once per match, and an unmatched membership gets a null label.
    """
    memberships = _read_open_memberships(spark, input_dir)
    return repeat_in_order(memberships, "copies", ["team", "label", "role_list"])


def count_team_members(
    memberships: DataFrame, populations: Mapping[str, str]
) -> DataFrame:
    """Count members by label for each population and team, excluding unmatched memberships."""
    conditions = {name: F.expr(condition) for name, condition in populations.items()}
    return (
        tag_rows(memberships.dropna(subset=["team", "label"]), "population", conditions)
        .groupBy("population", "team")
        .agg(
            *(
                F.expr(f"sum(if(label = '{label}', copies, 0)) AS n_{label}")
                for label in LABELS
            ),
            F.sum("copies").alias("n_total"),
        )
    )


def team_composition(
    spark: SparkSession, input_dir: str, populations: Mapping[str, str] = POPULATIONS
) -> DataFrame:
    """Count women, men and unlabelled members per team and population.

    `populations` maps a name to a SQL predicate on team, label and role_list. The defaults are all
    members and members whose only role is developer.
    """
    return count_team_members(_read_open_memberships(spark, input_dir), populations)


def team_women_histogram(
    spark: SparkSession, input_dir: str, populations: Mapping[str, str] = POPULATIONS
) -> DataFrame:
    """Compute a histogram of teams by number of women.

    A team with no members in a population is excluded from it rather than counted as zero women.
    """
    team_counts = team_composition(spark, input_dir, populations)
    return team_counts.groupBy("population", "n_female").agg(
        F.count("*").alias("n_teams")
    )
