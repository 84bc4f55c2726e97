"""Track joiners, leavers, and area and role transitions between consecutive loaded months.

Windows over people are partitioned by email, so each partition has at most one row per month.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sharetrack.functions.text import non_empty_roles
from sharetrack.operators.calendar import Months
from sharetrack.operators.composition import sum_counts, count_by_class
from sharetrack.operators.joins import fits_broadcast, lookup_join
from sharetrack.plans.directory.history import read_loaded_months
from sharetrack.plans.people.cleaning import read_people, filter_has_email
from sharetrack.session import checkpoint

_GROUP_KEY = ["area", "label"]
_ORIGIN_KEY = ["from_area", "label"]
_FLOW_COLUMNS = [
    "n_before",
    "n_joined",
    "n_left",
    "n_moved_in",
    "n_moved_out",
    "n_after",
]


def with_adjacent_months(
    people: DataFrame, months: Months, columns: Sequence[str]
) -> DataFrame:
    """Add structs of `columns` for this (`now`), the previous (`before`) and next (`after`) loaded month.

    `before` and `after` are null if the person was absent. People without an email are excluded.
    """
    person_window = Window.partitionBy("email").orderBy("_step")
    month_position = F.col("_step")
    in_previous_month = F.lag(month_position).over(person_window) == month_position - 1
    in_next_month = F.lead(month_position).over(person_window) == month_position + 1
    return (
        filter_has_email(people)
        .withColumns(
            {"_step": months.position("snapshot_month"), "now": F.struct(*columns)}
        )
        .withColumns(
            {
                "before": F.when(in_previous_month, F.lag("now").over(person_window)),
                "after": F.when(in_next_month, F.lead("now").over(person_window)),
            }
        )
        .drop("_step")
    )


def count_flows(people: DataFrame, months: Months) -> DataFrame:
    """Return opening and closing headcounts, joiners, leavers and moves per month, area and label."""
    counts = (
        with_adjacent_months(people, months, _GROUP_KEY)
        .groupBy("snapshot_month", *_GROUP_KEY)
        .agg(
            F.count("*").alias("n"),
            F.expr("count_if(before IS NULL) AS joined"),
            F.expr("count_if(after IS NULL) AS gone"),
            F.expr("count_if(before != now) AS moved_in"),
            F.expr("count_if(after != now) AS moved_out"),
        )
        .withColumn("next_month", months.after("snapshot_month"))
    )
    # Attribute inflows to the group's own month, and outflows to the next loaded month.
    flows = counts.selectExpr(
        *_GROUP_KEY,
        f"""stack(2,
            snapshot_month, 0L, joined, 0L, moved_in, 0L, n,
            next_month, n, 0L, gone, 0L, moved_out, 0L
        ) AS (snapshot_month, {", ".join(_FLOW_COLUMNS)})""",
    )
    flows_after_first_month = flows.where(F.col("snapshot_month") > months.first)
    return sum_counts(
        flows_after_first_month, ["snapshot_month", *_GROUP_KEY], _FLOW_COLUMNS
    )


def joiners_and_leavers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Break down the headcount change per area and label into joiners, leavers and moves.

    Each loaded month is compared with the previous one, matching people by email. A label change
    counts as a move. `n_after` equals `n_before` plus inflows minus outflows.
    """
    return count_flows(
        read_people(spark, input_dir), read_loaded_months(spark, input_dir)
    )


def count_area_moves(people: DataFrame, months: Months) -> DataFrame:
    """Count moves from one area to another, including the gross and net number of women."""
    area_pair_window = Window.partitionBy(F.sort_array(F.array("from_area", "to_area")))
    moves = (
        with_adjacent_months(people, months, ["area"])
        .selectExpr("before.area AS from_area", "area AS to_area", "label")
        .where("from_area != to_area")
    )
    return (
        count_by_class(moves, ["from_area", "to_area"], ["female"])
        .withColumnRenamed("n_total", "n_moves")
        .withColumn(
            "net_female",
            2 * F.col("n_female") - F.sum("n_female").over(area_pair_window),
        )
    )


def area_moves(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report moves between areas and the net flow of women.

    A move is an email appearing in different areas in consecutive loaded months. `net_female` is
    `n_female` minus the number of women who moved in the opposite direction.
    """
    return count_area_moves(
        read_people(spark, input_dir), read_loaded_months(spark, input_dir)
    )


def count_role_transitions(people: DataFrame, months: Months) -> DataFrame:
    """Count transitions per (removed role, added role) pair, using null where a side has no roles.

    Identical role list changes are aggregated before the lists are exploded.
    """
    role_changes = (
        with_adjacent_months(people, months, ["role_list"])
        .where("before != now")
        .selectExpr("before.role_list AS old_list", "role_list AS new_list", "label")
    )
    old_roles = non_empty_roles("old_list")
    new_roles = non_empty_roles("new_list")
    role_pairs = (
        count_by_class(role_changes, ["old_list", "new_list"], ["female"])
        .withColumnRenamed("n_total", "n_transitions")
        .withColumn("from_role", F.explode_outer(F.array_except(old_roles, new_roles)))
        .withColumn("to_role", F.explode_outer(F.array_except(new_roles, old_roles)))
        .where("from_role IS NOT NULL OR to_role IS NOT NULL")
    )
    return sum_counts(
        role_pairs, ["from_role", "to_role"], ["n_transitions", "n_female"]
    )


def role_transitions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report transitions between roles, and how many of them are made by women.

    Roles are matched by their full name. `from_role` is null for someone who only gains roles, and
    `to_role` is null for someone who only loses them.
    """
    months = read_loaded_months(spark, input_dir)
    return count_role_transitions(read_people(spark, input_dir), months)


def fit_transition_model(
    people: DataFrame, months: Months
) -> tuple[DataFrame, DataFrame]:
    """Fit a transition model on all pairs of consecutive months, and return it as two DataFrames.

    The first has the latest `headcount` and mean `inflow` per area and label. The second has the
    observed transition `rate` into each of them from each `from_area`, including self-transitions.
    A label change counts as leaving under the old label and joining under the new one.
    """
    month = F.col("snapshot_month")
    transition_counts = checkpoint(
        with_adjacent_months(people.where("area IS NOT NULL"), months, _GROUP_KEY)
        .groupBy(
            *_GROUP_KEY,
            F.expr("if(before.label = label, before.area, NULL) AS from_area"),
        )
        .agg(
            F.count_if(month > months.first).alias("n_arrived"),
            F.count_if(month < months.last).alias("n_exposed"),
            F.count_if(month == months.last).alias("n_last"),
        )
    )
    n_joined = F.expr("sum(if(from_area IS NULL, n_arrived, 0))")
    area_stats = checkpoint(
        transition_counts.groupBy(*_GROUP_KEY).agg(
            F.sum("n_exposed").alias("n_exposed"),
            F.sum("n_last").alias("headcount"),
            (n_joined / max(len(months) - 1, 1)).alias("inflow"),
        )
    )
    transitions = transition_counts.where("from_area IS NOT NULL").drop("n_exposed")
    exposure = area_stats.selectExpr("area AS from_area", "label", "n_exposed")
    rates = lookup_join(transitions, exposure, _ORIGIN_KEY).withColumn(
        "rate", F.expr("n_arrived / n_exposed")
    )
    return area_stats, checkpoint(rates.select("from_area", *_GROUP_KEY, "rate"))


def project_headcounts(
    area_stats: DataFrame, rates: DataFrame, steps: int
) -> DataFrame:
    """Project headcounts from `fit_transition_model`, applying the rates and inflow at each step."""
    inflow = area_stats.selectExpr(*_GROUP_KEY, "inflow AS expected_people")
    state = area_stats.selectExpr(*_GROUP_KEY, "double(headcount) AS expected_people")
    # Every step has the same areas and labels, so the broadcast size check only needs to run once.
    can_broadcast = fits_broadcast(state)
    projection = state.withColumn("step_no", F.lit(0))
    for step in range(1, steps + 1):
        joined = lookup_join(
            rates,
            state.withColumnRenamed("area", "from_area"),
            _ORIGIN_KEY,
            fits=can_broadcast,
        )
        contributions = joined.selectExpr(
            *_GROUP_KEY, "expected_people * rate AS expected_people"
        )
        state = checkpoint(
            sum_counts(contributions.union(inflow), _GROUP_KEY, ["expected_people"])
        )
        projection = projection.union(state.withColumn("step_no", F.lit(step)))
    return projection.where("step_no > 0").select(
        *_GROUP_KEY, "step_no", "expected_people"
    )


def project_area_mix(spark: SparkSession, input_dir: str, steps: int = 12) -> DataFrame:
    """Project headcount per area and label, assuming historical transition rates and inflows hold.

    Returns the `expected_people` for each of the next `steps` snapshots.
    """
    area_stats, rates = fit_transition_model(
        read_people(spark, input_dir), read_loaded_months(spark, input_dir)
    )
    return project_headcounts(area_stats, rates, steps)
