"""Chart datasets for the organisation's staff and its talent funnel."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sharetrack.functions.shares import percent, ratio_as_percent
from sharetrack.functions.text import has_role
from sharetrack.operators.calendar import filter_latest_month
from sharetrack.operators.composition import sum_counts, suppress_small_groups
from sharetrack.operators.dedup import keep_greatest
from sharetrack.operators.ranking import with_row_number
from sharetrack.plans.areas.statistics import read_latest_area_counts
from sharetrack.plans.benchmarks.admissions import admissions_share
from sharetrack.plans.benchmarks.labour_cells import ALL_AGES
from sharetrack.plans.benchmarks.labour_market import (
    get_all_ages_by_year,
    labour_market_by_age,
)
from sharetrack.plans.people.cleaning import read_latest_people
from sharetrack.plans.publishing.context import read_context_reports
from sharetrack.plans.roles.statistics import read_role_counts
from sharetrack.session import run_concurrently

# Roles shown in the trend chart, in legend order.
TREND_ROLES = (
    "Jurist",
    "Designer",
    "Data scientist",
    "Data engineer",
    "Utvikler",
    "Tech lead",
)

# Roles that have their own pie chart.
PIE_ROLES = ("Utvikler", "Junior Utvikler", "Senior Utvikler", "Tech lead")


def build_area_bars(area_counts: DataFrame) -> DataFrame:
    """Return the latest month's rounded female and unlabelled percentages, ranked by their sum."""
    series = {"pct_female": "n_female", "pct_unknown": "n_unknown"}
    areas = suppress_small_groups(
        filter_latest_month(area_counts, "snapshot_month")
    ).withColumns(
        {
            name: ratio_as_percent(count_col, "n_total", decimals=0)
            for name, count_col in series.items()
        }
    )
    return (
        with_row_number(
            areas, [F.expr("pct_female + pct_unknown"), "area"], "area_order"
        )
        .unpivot(
            ["snapshot_month", "area", "n_total", "area_order"],
            list(series),
            "series",
            "pct",
        )
        .selectExpr(
            "area",
            "series",
            "pct",
            "n_total",
            "int(area_order) AS area_order",
            "concat('uttrekk per ', string(snapshot_month), ' 00:00:00') AS title",
        )
    )


def latest_area_chart(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build bar chart data for women and unlabelled people per area in the latest month.

    Small areas are suppressed and percentages are rounded to whole numbers. `area_order` sorts by
    the sum of the two, so areas with the lowest upper bound on the share of women come first.
    """
    return build_area_bars(read_latest_area_counts(spark, input_dir))


def build_role_lines(
    role_counts: DataFrame, roles: Sequence[str] = TREND_ROLES
) -> DataFrame:
    """Return the rounded monthly percentage of women in each of `roles`, omitting small groups."""
    role = F.col("role_name")
    return suppress_small_groups(role_counts.where(role.isin(list(roles)))).select(
        "snapshot_month",
        role,
        F.array_position(F.lit(list(roles)), role).cast("int").alias("role_order"),
        ratio_as_percent("n_female", "n_total", decimals=0).alias("pct_female"),
        "n_total",
    )


def role_trend_chart(
    spark: SparkSession, input_dir: str, roles: Sequence[str] = TREND_ROLES
) -> DataFrame:
    """Build line chart data for the monthly share of women in the given roles, ordered by month.

    Percentages are rounded to whole numbers. Months in which a role is small are suppressed.
    """
    lines = build_role_lines(read_role_counts(spark, input_dir, only=roles), roles)
    return lines.orderBy("snapshot_month", "role_order")


def build_pie_slices(people: DataFrame, populations: Mapping[str, Column]) -> DataFrame:
    """Count the women ('K') and men ('M') matching each named condition, including zero counts."""
    slices = []
    for name, condition in populations.items():
        n_women, n_men = (
            F.count_if(condition & (F.col("label") == sex))
            for sex in ("female", "male")
        )
        for slice_name, count in (("K", n_women), ("M", n_men)):
            slices.append(
                F.struct(
                    F.lit(name).alias("population"),
                    F.lit(slice_name).alias("slice_name"),
                    count.alias("n_people"),
                    F.try_divide(count, n_women + n_men).alias("share"),
                )
            )
    return people.agg(F.array(*slices).alias("slices")).select(F.inline("slices"))


def population_share_pies(
    spark: SparkSession, input_dir: str, roles: Sequence[str] = PIE_ROLES
) -> DataFrame:
    """Build pie chart data of women versus men for all staff, internal employees and each role.

    The charts cover the latest month and exclude unlabelled people. A role must match a complete
    entry in the role list.
    """
    populations = {
        "everyone": F.lit(True),
        "internal": F.col("member_type") == "internal",
        **{role: has_role("role_list", role) for role in roles},
    }
    return build_pie_slices(read_latest_people(spark, input_dir), populations)


def build_headline_metrics(
    area_counts: DataFrame, labour_by_age: DataFrame, offers: DataFrame
) -> DataFrame:
    """Return the share of women in the latest period with a positive total for each series."""
    staff = sum_counts(area_counts, ["snapshot_month"])
    labour = labour_by_age.where(F.col("age_code") == ALL_AGES)
    series = {
        "staff": staff.selectExpr(
            "left(string(snapshot_month), 7)", "n_female", "n_total"
        ),
        "labour_market": labour.select("quarter_code", "n_women", "n_both"),
        "admissions": offers.select("admission_year", "offers_women", "offers_total"),
    }

    def get_latest_share(name: str, periods: DataFrame) -> DataFrame:
        valid_periods = periods.toDF("period", "women", "total").where("total > 0")
        with_series = valid_periods.withColumn("series", F.lit(name))
        return keep_greatest(with_series, ["series"], ["period"]).select(
            "series",
            F.col("period").cast("string").alias("period_text"),
            ratio_as_percent("women", "total", decimals=1).alias("pct_women"),
        )

    return reduce(
        DataFrame.union,
        (get_latest_share(name, periods) for name, periods in series.items()),
    )


def dashboard_headlines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the latest share of women for staff, the software labour market and admission offers.

    Each series uses its latest period with a positive total. Percentages have one decimal place.
    """
    return build_headline_metrics(
        read_latest_area_counts(spark, input_dir),
        labour_market_by_age(spark, input_dir),
        admissions_share(spark, input_dir),
    )


def build_funnel(stages: Mapping[str, DataFrame]) -> DataFrame:
    """Union (year, women, total) stages and add the change in share from the previous stage."""
    all_stages = reduce(
        DataFrame.union,
        (
            yearly_counts.toDF("calendar_year", "n_women", "n_total").select(
                "calendar_year",
                F.lit(stage).alias("stage"),
                F.lit(order).alias("stage_order"),
                F.col("n_women").cast("double"),
                F.col("n_total").cast("double"),
            )
            for order, (stage, yearly_counts) in enumerate(stages.items(), start=1)
        ),
    )
    prev_stage_window = (
        Window.partitionBy("calendar_year").orderBy("stage_order").rangeBetween(-1, -1)
    )
    return (
        all_stages.where("n_total > 0")
        .withColumn("pct_women", percent("n_women", "n_total"))
        .withColumn(
            "step_points",
            F.col("pct_women") - F.max("pct_women").over(prev_stage_window),
        )
    )


def talent_funnel(
    spark: SparkSession, input_dir: str, role: str = "Utvikler"
) -> DataFrame:
    """Compare the yearly share of women at each stage from admission offers to in-house developers.

    The stages are offers, labour market, applicants, hires, and people with `role` in the year's
    last month. `step_points` is the percentage-point change, which shows where the share drops.
    """
    monthly_counts, (labour, offers, hiring) = run_concurrently(
        spark,
        lambda: read_role_counts(spark, input_dir, only=[role]),
        lambda: read_context_reports(spark, input_dir),
    )
    developers = keep_greatest(
        monthly_counts.withColumn("year", F.year("snapshot_month")),
        ["year"],
        ["snapshot_month"],
    )
    return build_funnel(
        {
            "offers": offers.select("admission_year", "offers_women", "offers_total"),
            "labour_market": get_all_ages_by_year(labour).select(
                "calendar_year", "n_women", "n_both"
            ),
            "applicants": hiring.select(
                "calendar_year", "applicants_women", "applicants_total"
            ),
            "hires": hiring.select("calendar_year", "hires_women", "hires_total"),
            "developers": developers.select("year", "n_female", "n_total"),
        }
    )
