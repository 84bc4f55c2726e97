"""The team graph, in which two teams are connected if they share a member in the latest month."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sharetrack.functions.text import is_lead
from sharetrack.operators.calendar import filter_latest_month
from sharetrack.operators.composition import sum_counts, count_by_class
from sharetrack.operators.graph import connected_components, find_nearest_sources
from sharetrack.operators.joins import lookup_join
from sharetrack.operators.overlap import summarise_overlaps
from sharetrack.plans.directory.history import (
    filter_current_memberships,
    read_snapshots,
)
from sharetrack.plans.people.cleaning import build_people, filter_has_email
from sharetrack.plans.people.labels import read_name_labels
from sharetrack.session import checkpoint


def build_team_memberships(snapshots: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one row per team and email in the latest load, with the label and a lead role flag."""
    latest = filter_has_email(filter_latest_month(snapshots, "loaded_month"))
    memberships = (
        filter_current_memberships(latest)
        .where("team IS NOT NULL")
        .groupBy("team", "email")
        .agg(F.bool_or(is_lead("role_list")).alias("leads"))
    )
    people = checkpoint(build_people(latest, labels).select("email", "label"))
    return checkpoint(lookup_join(memberships, people, ["email"]))


def _read_memberships(spark: SparkSession, input_dir: str) -> DataFrame:
    return build_team_memberships(
        read_snapshots(spark, input_dir), read_name_labels(spark, input_dir)
    )


def describe_networks(memberships: DataFrame) -> DataFrame:
    """Return each team's degree and the size and composition of its connected component."""
    edges = memberships.select("team", "email")
    overlaps = summarise_overlaps(
        edges.toDF("group", "member"), edges.toDF("partner", "member")
    )
    components = checkpoint(connected_components(edges, "team", "email", "network_id"))
    # All of a person's teams are in the same component, so count each person in only one team.
    people = memberships.groupBy("email", "label").agg(F.min("team").alias("team"))
    team_counts = (
        components.join(count_by_class(people, ["team"], ["female"]), "team", "left")
        .fillna(0)
        .selectExpr("network_id", "1 AS n_teams", "n_total AS n_people", "n_female")
    )
    sizes = checkpoint(
        sum_counts(team_counts, ["network_id"], ["n_teams", "n_people", "n_female"])
    )
    return (
        lookup_join(components, sizes, ["network_id"])
        .join(
            overlaps.selectExpr("`group` AS team", "n_partners - 1 AS n_links"), "team"
        )
        .select("team", "n_links", *sizes.columns)
    )


def team_network_components(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the connected components of teams that share members, with their composition.

    Returns one row per team in the latest month. A component is identified by its minimum team
    name and counts each person once.
    """
    return describe_networks(_read_memberships(spark, input_dir))


def compute_hops_to_female_lead(memberships: DataFrame) -> DataFrame:
    """For each team, find the nearest team with a female lead and the hop count, if reachable."""
    sources = memberships.where("leads AND label = 'female'")
    nearest = find_nearest_sources(memberships, sources, "team", "email")
    teams = memberships.select("team").distinct()
    distances = teams.join(nearest, "team", "left")
    return distances.selectExpr("team", "n_hops", "source AS nearest_team")


def distance_to_female_lead(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each team's distance, in hops through shared members, to a woman in a lead role.

    The distance is 0 for a team that has one. A team with no path to one gets nulls.
    """
    return compute_hops_to_female_lead(_read_memberships(spark, input_dir))
