"""Predict how many people will leave by the next snapshot.

People are grouped into at most 18 segments by when their last membership ends, their member type
and whether they have multiple memberships. The model is each segment's historical attrition rate,
smoothed towards a coarser rate for small segments. It does not use names or gender labels.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sharetrack.functions.text import has_text
from sharetrack.operators.calendar import Months
from sharetrack.plans.directory.history import (
    filter_current_memberships,
    read_loaded_months,
    read_snapshots,
)
from sharetrack.plans.people.cleaning import PERSON_MONTH_KEY, build_people_with_totals
from sharetrack.session import checkpoint
from sharetrack.sources.warehouse import Warehouse

MODEL_TABLE = "models/leaving_rates"

_SEGMENT_COLUMNS = ["ending", "employment", "has_several"]

# Weight of the coarser rate when smoothing a segment, as a pseudo-count of people.
_PRIOR_WEIGHT = 20


def segment_people(snapshots: DataFrame) -> DataFrame:
    """Return each traceable person's team and segment per month, using only that month's rows."""
    people = build_people_with_totals(
        filter_current_memberships(snapshots),
        last_end=F.max("end_date"),
        is_open=F.bool_or(~has_text("end_text")),
        has_several=F.count("*") > 1,
    )
    return people.selectExpr(
        *PERSON_MONTH_KEY,
        "team",
        """CASE WHEN is_open THEN 'open'
                WHEN last_end <= add_months(snapshot_month, 1) THEN 'due'
                ELSE 'later' END AS ending""",
        """if(lower(member_type) IN ('internal', 'external'), lower(member_type), 'other')
           AS employment""",
        "has_several",
    )


def with_outcome(people: DataFrame, months: Months) -> DataFrame:
    """Add the `leaves` target column and drop the last month, whose outcome is unknown."""
    month_position = months.position("snapshot_month")
    next_position = F.lead(month_position).over(
        Window.partitionBy("email").orderBy("snapshot_month")
    )
    outcomes = people.withColumn(
        "leaves", ~next_position.eqNullSafe(month_position + 1)
    )
    return outcomes.where(F.col("snapshot_month") < months.last)


def fit_leaving_rates(train_df: DataFrame) -> DataFrame:
    """Fit a smoothed attrition `rate` per segment, with `overall_rate` on every row."""

    def smooth_rate(prior: Column, n_left: Column, n_people: Column) -> Column:
        return (n_left + _PRIOR_WEIGHT * prior) / (n_people + _PRIOR_WEIGHT)

    segments = checkpoint(
        train_df.groupBy(*_SEGMENT_COLUMNS).agg(
            F.count("*").alias("n_people"), F.count_if("leaves").alias("n_left")
        )
    )
    n_left = F.col("n_left")
    n_people = F.col("n_people")
    ending_window = Window.partitionBy("ending")
    overall_rate = F.lit(segments.agg(F.sum(n_left) / F.sum(n_people)).first()[0]).cast(
        "double"
    )
    rate_by_ending = smooth_rate(
        overall_rate,
        F.sum(n_left).over(ending_window),
        F.sum(n_people).over(ending_window),
    )
    return segments.withColumns(
        {
            "rate": smooth_rate(rate_by_ending, n_left, n_people),
            "overall_rate": overall_rate,
        }
    )


def score_people(people: DataFrame, model: DataFrame) -> DataFrame:
    """Add `p_leave` and `p_baseline`. Unseen segments fall back to the overall rate."""
    overall_rate = F.lit(model.agg(F.max("overall_rate")).first()[0]).cast("double")
    return (
        people.join(
            F.broadcast(model.select(*_SEGMENT_COLUMNS, "rate")),
            _SEGMENT_COLUMNS,
            "left",
        )
        .withColumns(
            {"p_leave": F.coalesce("rate", overall_rate), "p_baseline": overall_rate}
        )
        .drop("rate")
    )


def expected_leavers(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict next-month leavers per team and evaluate against the latest month.

    The model is trained on all but the last two loaded months, scored on the second-to-last and
    saved to `models/leaving_rates`. `reports/leaver_error` compares its error with that of a
    constant-rate baseline.
    """
    warehouse = Warehouse(spark, output_dir)
    months = read_loaded_months(spark, input_dir, output_dir)
    people = with_outcome(
        segment_people(read_snapshots(spark, input_dir, output_dir)), months
    )
    people = checkpoint(people.drop("email"))
    is_test = F.col("snapshot_month") == months.before(months.last)
    model = warehouse.save(MODEL_TABLE, fit_leaving_rates(people.where(~is_test)))
    team_predictions = checkpoint(
        score_people(people.where(is_test), model)
        .dropna(subset=["team", "p_leave"])
        .groupBy("team")
        .agg(
            F.count("*").alias("n_people"),
            F.count_if("leaves").alias("n_left"),
            (F.count("*") * F.max("p_baseline")).alias("baseline_left"),
            F.sum("p_leave").alias("expected_left"),
        )
    )
    metrics = team_predictions.selectExpr(
        "count(*) AS n_teams",
        "sum(pow(expected_left - n_left, 2)) AS squared_error",
        "sum(pow(baseline_left - n_left, 2)) AS baseline_squared_error",
    )
    warehouse.save("reports/leaver_error", metrics)
    return team_predictions
