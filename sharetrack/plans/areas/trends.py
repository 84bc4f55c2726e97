"""Time series analysis of area statistics: share bounds, changes, decomposition and trends.

The functions take the output of `count_areas` and scan it more than once.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sharetrack.functions.dates import month_index
from sharetrack.functions.shares import percent
from sharetrack.operators.calendar import Months, latest_month, with_period_totals
from sharetrack.operators.composition import suppress_small_groups
from sharetrack.operators.ranking import rank_descending
from sharetrack.plans.areas.statistics import AREA_MONTH_KEYS, read_area_counts

MIN_TREND_MONTHS = 6

# Fitted values this close to zero are treated as floating-point error.
_EPSILON = 1e-9


def share_bounds(counts: DataFrame) -> DataFrame:
    """Compute bounds on each area's share of women and compare them with the overall share.

    The lower bound assumes no unlabelled people are women; the upper bound assumes all are.
    """
    n_labelled = F.col("n_total") - F.col("n_unknown")
    overall_pct = percent(F.sum("n_female"), F.sum(n_labelled))
    verdict_sql = """CASE
        WHEN pct_low > pct_overall THEN 'above'
        WHEN pct_high < pct_overall THEN 'below'
        ELSE 'unclear' END"""
    return (
        suppress_small_groups(
            with_period_totals(counts, ["snapshot_month"], pct_overall=overall_pct)
        )
        .select(
            *AREA_MONTH_KEYS,
            "n_total",
            percent("n_female", "n_total").alias("pct_low"),
            percent(F.expr("n_female + n_unknown"), "n_total").alias("pct_high"),
            percent("n_female", n_labelled).alias("pct_labelled"),
            "pct_overall",
        )
        .withColumn("verdict", F.expr(verdict_sql))
    )


def area_share_bounds(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the possible range of each area's share of women, given its unlabelled people.

    `verdict` is 'above' or 'below' only if the entire range is above or below the overall share.
    Small areas are suppressed, but still count towards the overall share.
    """
    return share_bounds(read_area_counts(spark, input_dir))


def _reportable_shares(counts: DataFrame) -> DataFrame:
    return suppress_small_groups(counts).withColumn(
        "pct_female", percent("n_female", "n_total")
    )


def share_changes(counts: DataFrame) -> DataFrame:
    """Compute each area's 1-month and 12-month change in share, and its rank within the month."""
    area_window = Window.partitionBy("area").orderBy(month_index("snapshot_month"))

    def change_over(months: int) -> Column:
        previous_pct = F.max("pct_female").over(
            area_window.rangeBetween(-months, -months)
        )
        return (F.col("pct_female") - previous_pct).alias(f"change_{months}m")

    ranked = rank_descending(
        _reportable_shares(counts), ["snapshot_month"], "pct_female", "area_rank"
    )
    return ranked.select(
        *AREA_MONTH_KEYS,
        "n_total",
        "pct_female",
        change_over(1),
        change_over(12),
        "area_rank",
    )


def area_share_change(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each area's share of women, its rank, and month-over-month and year-over-year changes.

    A change is null if the exact comparison month is missing or the area was suppressed in that
    month. Equal shares get the same rank.
    """
    return share_changes(read_area_counts(spark, input_dir))


def decompose_change(counts: DataFrame) -> DataFrame:
    """Split each area's contribution to the overall share change into within-area and mix effects.

    An area missing from one of the two months gets zero weight for that month and its share from
    the other, so it contributes only a mix effect.
    """
    months = Months.of(counts, "snapshot_month")
    area_shares = with_period_totals(
        counts, ["snapshot_month"], n_month=F.sum("n_total")
    ).selectExpr(
        *AREA_MONTH_KEYS, "n_total / n_month AS weight", "n_female / n_total AS share"
    )
    previous_shares = area_shares.withColumn(
        "snapshot_month", months.after("snapshot_month")
    )
    return (
        previous_shares.toDF(*AREA_MONTH_KEYS, "w0", "s0")
        .join(area_shares.toDF(*AREA_MONTH_KEYS, "w1", "s1"), AREA_MONTH_KEYS, "full")
        .where(F.col("snapshot_month") > months.first)
        .fillna(0.0, ["w0", "w1"])
        .withColumns({"s0": F.coalesce("s0", "s1"), "s1": F.coalesce("s1", "s0")})
        .selectExpr(
            *AREA_MONTH_KEYS,
            "100 * (s1 - s0) * (w0 + w1) / 2 AS within_points",
            "100 * (w1 - w0) * (s0 + s1) / 2 AS mix_points",
        )
    )


def share_change_decomposition(spark: SparkSession, input_dir: str) -> DataFrame:
    """Decompose each monthly change in the share of women into within-area and mix effects.

    The overall share can fall while every area improves, if areas with few women grow. Summed over
    a month's areas, `within_points` and `mix_points` add up to the overall change.
    """
    return decompose_change(read_area_counts(spark, input_dir))


def fit_trends(counts: DataFrame) -> DataFrame:
    """Fit a least-squares line to each area's monthly shares.

    The line is evaluated at the latest month and one year later.
    """
    share = F.col("pct_female")
    month_offset = month_index("snapshot_month") - month_index(
        latest_month(counts, "snapshot_month")
    )
    intercept = F.regr_intercept(share, month_offset)
    annual_slope = 12 * F.regr_slope(share, month_offset)
    metrics = {
        "fitted_pct": intercept,
        "points_per_year": annual_slope,
        "pct_in_a_year": intercept + annual_slope,
    }
    return (
        _reportable_shares(counts)
        .groupBy("area")
        .agg(
            F.count("*").alias("n_months"),
            *(
                F.when(F.abs(expr) < _EPSILON, 0.0).otherwise(expr).alias(name)
                for name, expr in metrics.items()
            ),
        )
        .where(F.col("n_months") >= MIN_TREND_MONTHS)
    )


def area_share_trend(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit a linear trend to each area's share of women and project it one year ahead.

    An area needs at least six unsuppressed months. The projection is not clamped, so it may fall
    outside 0 to 100.
    """
    return fit_trends(read_area_counts(spark, input_dir))
