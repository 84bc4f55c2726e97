"""Teams with few women: streak lengths, comparison with a binomial baseline, and attrition."""

from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sharetrack.functions.shares import percent
from sharetrack.operators.calendar import Months, with_period_totals
from sharetrack.operators.composition import (
    sum_counts,
    count_by_class,
    suppress_small_groups,
)
from sharetrack.operators.joins import lookup_join
from sharetrack.operators.reshape import with_run_number
from sharetrack.plans.directory.history import read_loaded_months
from sharetrack.plans.people.cleaning import read_people
from sharetrack.plans.people.movement import with_adjacent_months
from sharetrack.session import checkpoint

# Teams of this size or smaller are too small for their composition to be meaningful.
SMALL_TEAM_THRESHOLD = 4

# People with at least this many women colleagues are grouped into one bucket.
MANY_COLLEAGUES_THRESHOLD = 3

_WOMEN_PER_TEAM = (0, 1, 2)


def count_teams(people: DataFrame) -> DataFrame:
    """Count people and women per month and team."""
    return count_by_class(
        people.where("team IS NOT NULL"), ["snapshot_month", "team"], ["female"]
    )


def find_streaks_without_women(teams: DataFrame, months: Months) -> DataFrame:
    """Find maximal runs of consecutive loaded months with no women, excluding small teams."""
    without_women = suppress_small_groups(teams, SMALL_TEAM_THRESHOLD).where(
        "n_female = 0"
    )
    return (
        with_run_number(without_women, ["team"], months.position("snapshot_month"))
        .groupBy("team", "run_no")
        .agg(
            F.min("snapshot_month").alias("first_month"),
            F.max("snapshot_month").alias("last_month"),
            F.count("*").alias("n_months"),
            F.max("n_total").alias("max_size"),
        )
        .withColumn("is_ongoing", F.col("last_month") == months.last)
        .drop("run_no")
    )


def teams_without_women_streaks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find streaks of months in which a team had no member labelled as a woman.

    A month that was never loaded does not end a streak, but one in which the team is absent or
    no larger than `SMALL_TEAM_THRESHOLD` does.
    """
    teams = count_teams(read_people(spark, input_dir))
    return find_streaks_without_women(teams, read_loaded_months(spark, input_dir))


def _binomial_pmf(successes: int, trials: Column, p: Column) -> Column:
    coefficient = F.lit(1 / factorial(successes))
    for i in range(successes):
        coefficient *= trials - i
    probability = coefficient * F.pow(p, successes) * F.pow(1 - p, trials - successes)
    return F.when(trials >= successes, probability).otherwise(0.0)


def compare_with_binomial(teams: DataFrame) -> DataFrame:
    """Return observed and binomial expected counts of teams with 0, 1 and 2 women per month."""
    histogram = checkpoint(
        teams.groupBy("snapshot_month", "n_total", "n_female").count()
    )
    n_teams = F.col("count")
    female_share = F.sum(n_teams * F.col("n_female")) / F.sum(
        n_teams * F.col("n_total")
    )
    outcomes = (
        F.struct(
            F.lit(n_women).alias("n_female"),
            F.when(F.col("n_female") == n_women, n_teams)
            .otherwise(0)
            .alias("observed_teams"),
            (n_teams * _binomial_pmf(n_women, F.col("n_total"), F.col("chance"))).alias(
                "expected_teams"
            ),
        )
        for n_women in _WOMEN_PER_TEAM
    )
    outcome_counts = with_period_totals(
        histogram, ["snapshot_month"], chance=female_share
    ).select("snapshot_month", F.inline(F.array(*outcomes)))
    return sum_counts(
        outcome_counts,
        ["snapshot_month", "n_female"],
        ["observed_teams", "expected_teams"],
    )


def team_mix_against_chance(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare the number of teams with 0, 1 or 2 women with that expected under random staffing.

    Small teams often have no women by chance alone. More such teams than expected means that women
    are clustered.
    """
    return compare_with_binomial(count_teams(read_people(spark, input_dir)))


def count_departures(people: DataFrame, months: Months) -> DataFrame:
    """Count team changes and exits by the next loaded month, per label and women colleague count.

    Members of small teams are excluded. People without an email still count as colleagues.
    """
    people = checkpoint(people.select("email", "snapshot_month", "team", "label"))
    teams = checkpoint(suppress_small_groups(count_teams(people), SMALL_TEAM_THRESHOLD))
    transitions = with_adjacent_months(people, months, ["team"]).where(
        F.isnotnull("team") & (F.col("snapshot_month") < months.last)
    )
    women_colleagues = F.least(
        F.expr("n_female - int(label = 'female')"), F.lit(MANY_COLLEAGUES_THRESHOLD)
    )
    return (
        lookup_join(transitions, teams, ["snapshot_month", "team"])
        .groupBy("label", women_colleagues.cast("int").alias("women_colleagues"))
        .agg(
            F.count("*").alias("n_person_months"),
            F.expr("count_if(after != now) AS n_changed_team"),
            F.expr("count_if(after IS NULL) AS n_left"),
        )
        .withColumn("pct_left", percent("n_left", "n_person_months"))
    )


def leaving_by_team_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report whether attrition is higher among women with few or no women colleagues.

    Men and unlabelled people in the same teams are included for comparison. A `women_colleagues`
    value of 3 means three or more, and a team rename counts as a team change.
    """
    return count_departures(
        read_people(spark, input_dir), read_loaded_months(spark, input_dir)
    )
