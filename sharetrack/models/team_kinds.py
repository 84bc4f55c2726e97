"""Cluster teams by role composition using k-means.

A team's profile is the fraction of its members in each role. Profiles are stored in long format,
one row per team and role, so centroids and distances are exact for any number of roles.
"""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sharetrack.functions.shares import percent
from sharetrack.functions.text import non_empty_roles
from sharetrack.operators.composition import (
    sum_counts,
    count_by_class,
    suppress_small_groups,
)
from sharetrack.operators.joins import lookup_join
from sharetrack.operators.ranking import with_row_number
from sharetrack.plans.people.cleaning import read_latest_people
from sharetrack.plans.teams.mix import SMALL_TEAM_THRESHOLD
from sharetrack.session import checkpoint
from sharetrack.sources.warehouse import Warehouse

_TEAMS_PER_PARTITION = 100_000
_N_KMEANS_RUNS = 2


def role_profiles(people: DataFrame, teams: DataFrame) -> DataFrame:
    """Return `n_holders` and their `fraction` of the team, per role for each team in `teams`."""
    role_counts = (
        people.select(
            "team", F.explode(non_empty_roles("role_list")).alias("role_name")
        )
        .groupBy("team", "role_name")
        .agg(F.count("*").alias("n_holders"))
    )
    with_team_size = lookup_join(
        role_counts, teams.select("team", "n_people"), ["team"]
    )
    return with_team_size.withColumn("fraction", F.expr("n_holders / n_people")).drop(
        "n_people"
    )


def _with_feature_vectors(teams: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add each team's profile as a sparse `features` vector, with a unique index per role."""
    roles = profiles.select("role_name").distinct()
    role_indices = checkpoint(with_row_number(roles, ["role_name"], "place"))
    entries = (
        lookup_join(profiles, role_indices, ["role_name"])
        .groupBy("team")
        .agg(F.expr("sort_array(collect_list(struct(place, fraction))) AS entries"))
    )
    # No built-in function creates a sparse vector, so parse one from its serialised form.
    vector_json_expr = f"""to_json(named_struct('features', named_struct(
        'type', 0, 'size', {role_indices.count() + 1},
        'indices', coalesce(entries.place, array()),
        'values', coalesce(entries.fraction, array()))))"""
    parsed = F.from_json(
        F.expr(vector_json_expr), StructType().add("features", VectorUDT())
    )
    features = parsed["features"].alias("features")
    return teams.join(entries, "team", "left").select(*teams.columns, features)


def cluster_teams(
    teams: DataFrame, profiles: DataFrame, n_kinds: int, seed: int
) -> DataFrame:
    """Add the 1-based cluster id `team_kind`, using the k-means run with the lowest cost.

    Seeded initialisation depends on partitioning and row order, so rows are first repartitioned
    and sorted by team to make the result deterministic.
    """
    n_teams = teams.count()
    if n_teams == 0:
        return teams.withColumn("team_kind", F.lit(1))
    n_partitions = n_teams // _TEAMS_PER_PARTITION + 1
    vectors = checkpoint(
        _with_feature_vectors(teams, profiles)
        .repartition(n_partitions, "team")
        .sortWithinPartitions("team")
    )
    # The block solver fails if there are fewer distinct profiles than clusters.
    models = [
        KMeans(k=n_kinds, seed=seed + run, solver="row").fit(vectors)
        for run in range(_N_KMEANS_RUNS)
    ]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(vectors).selectExpr(
        *teams.columns, "prediction + 1 AS team_kind"
    )


def summarise_clusters(
    teams: DataFrame, profiles: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return each cluster's size and share of women, and its centroid (`mean_fraction` by role)."""
    count_cols = ["n_teams", "n_people", "n_female"]
    clusters = sum_counts(
        teams.withColumn("n_teams", F.lit(1)), ["team_kind"], count_cols
    )
    centroids = (
        sum_counts(profiles, ["team_kind", "role_name"], ["fraction"])
        .join(F.broadcast(clusters), "team_kind")
        .selectExpr("team_kind", "role_name", "fraction / n_teams AS mean_fraction")
    )
    return clusters.withColumn("pct_female", percent("n_female", "n_people")), centroids


def with_centroid_distance(
    teams: DataFrame, profiles: DataFrame, centroids: DataFrame
) -> DataFrame:
    """Add the Euclidean `distance` from each team's profile to its cluster centroid.

    The contribution of roles missing from a team is the centroid's squared norm minus the squared
    centroid components for the roles that the team has.
    """
    centroid_norms = centroids.groupBy("team_kind").agg(
        F.expr("sum(pow(mean_fraction, 2)) AS whole"),
        F.count("*").alias("n_kind_roles"),
    )
    team_sums = (
        lookup_join(profiles, centroids, ["team_kind", "role_name"])
        .groupBy("team")
        .agg(
            F.expr("sum(pow(fraction - mean_fraction, 2)) AS own"),
            F.expr("sum(pow(mean_fraction, 2)) AS covered"),
            F.count("*").alias("n_roles"),
        )
    )
    missing_roles_expr = "if(n_roles = n_kind_roles, 0, greatest(whole - covered, 0))"
    return (
        teams.join(team_sums, "team", "left")
        .join(F.broadcast(centroid_norms), "team_kind", "left")
        .fillna(0)
        .selectExpr(*teams.columns, f"sqrt(own + {missing_roles_expr}) AS distance")
    )


def cluster_teams_by_roles(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    n_kinds: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Cluster teams by their roles to compare the share of women across similar teams.

    Uses the latest month and excludes small teams. Each cluster's share of women is written to
    `reports/team_kinds`, and its centroid to `models/team_kind_profiles`.
    """
    warehouse = Warehouse(spark, output_dir)
    people = read_latest_people(spark, input_dir, output_dir).where("team IS NOT NULL")
    people = checkpoint(people.select("team", "role_list", "label"))
    teams = suppress_small_groups(
        count_by_class(people, ["team"], ["female"]), SMALL_TEAM_THRESHOLD
    )
    teams = checkpoint(teams.withColumnRenamed("n_total", "n_people"))
    profiles = checkpoint(role_profiles(people, teams))

    teams = checkpoint(cluster_teams(teams, profiles, n_kinds, seed))
    profiles = lookup_join(profiles, teams.select("team", "team_kind"), ["team"])
    clusters, centroids = summarise_clusters(teams, profiles)
    warehouse.save("reports/team_kinds", clusters)
    return with_centroid_distance(
        teams, profiles, warehouse.save("models/team_kind_profiles", centroids)
    )
