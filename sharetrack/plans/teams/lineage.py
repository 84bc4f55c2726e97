"""Track team lineage across renames and mergers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sharetrack.operators.calendar import Months
from sharetrack.operators.composition import sum_counts
from sharetrack.operators.graph import resolve_chains
from sharetrack.operators.joins import lookup_join
from sharetrack.operators.overlap import summarise_overlaps
from sharetrack.plans.directory.history import read_loaded_months, read_snapshots
from sharetrack.plans.people.cleaning import read_people
from sharetrack.plans.teams.mix import count_teams
from sharetrack.session import checkpoint


def build_team_lineage(snapshots: DataFrame, months: Months) -> DataFrame:
    """Return each team's active period, its successor, and the final team in its successor chain.

    A successor first appears in the next loaded month after a team ends and contains more than half
    of that team's final members, so only members of ending and starting teams are compared.
    """
    membership_spans = checkpoint(
        snapshots.dropna(subset=["team", "ident"])
        .groupBy("team", "ident")
        .agg(F.min("loaded_month").alias("came"), F.max("loaded_month").alias("went"))
    )
    team_spans = checkpoint(
        membership_spans.groupBy("team").agg(
            F.min("came").alias("first_month"), F.max("went").alias("last_month")
        )
    )
    membership_spans = lookup_join(membership_spans, team_spans, ["team"])

    def build_member_keys(
        df: DataFrame, team_alias: str, transition_month: Column
    ) -> DataFrame:
        member_key = F.struct("ident", transition_month.alias("month")).alias("member")
        return checkpoint(df.select(F.col("team").alias(team_alias), member_key))

    final_members = membership_spans.where("went = last_month").where(
        F.col("went") < months.last
    )
    initial_members = membership_spans.where("came = first_month").where(
        F.col("came") > months.first
    )
    final_member_keys = build_member_keys(final_members, "group", months.after("went"))
    successors = checkpoint(
        summarise_overlaps(
            final_member_keys,
            build_member_keys(initial_members, "partner", F.col("came")),
        )
        .join(final_member_keys.groupBy("group").count(), "group")
        .where("2 * n_shared > count")
        .selectExpr("`group` AS team", "partner AS successor")
    )
    return (
        team_spans.join(successors, "team", "left")
        .join(resolve_chains(successors, "team", "successor"), "team", "left")
        .selectExpr(
            *team_spans.columns,
            "successor",
            "coalesce(chain_end, team) AS final_team",
            "int(coalesce(n_steps, 0)) AS n_steps",
        )
    )


def team_lineage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Map renamed and merged teams to their latest name, so their history can be queried under it.

    `final_team` is the last team in the successor chain, reached after `n_steps` hops.
    """
    return build_team_lineage(
        read_snapshots(spark, input_dir), read_loaded_months(spark, input_dir)
    )


def team_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report monthly headcount and number of women by latest team name, including predecessors.

    `n_teams` is the number of teams, as named in that month, that are aggregated into the row.
    """
    latest_names = checkpoint(
        team_lineage(spark, input_dir).select("team", "final_team")
    )
    team_counts = count_teams(read_people(spark, input_dir)).withColumn(
        "n_teams", F.lit(1)
    )
    mapped_counts = lookup_join(team_counts, latest_names, ["team"])
    return sum_counts(
        mapped_counts,
        ["final_team", "snapshot_month"],
        ["n_teams", "n_total", "n_female"],
    )
