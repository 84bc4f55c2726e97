"""Forecast each occupation's share of women as a linear trend plus a seasonal offset.

The fit uses closed-form weighted least squares, so all occupations are fitted at once by
aggregation. Each occupation's window partition holds one row per calendar quarter.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sharetrack.plans.benchmarks.labour_cells import read_cells
from sharetrack.plans.benchmarks.labour_market import (
    SHARE_CELL_FILTER,
    compute_occupation_shares,
)
from sharetrack.session import checkpoint
from sharetrack.sources.warehouse import Warehouse

TEST_QUARTERS = 4
MIN_TRAINING_QUARTERS = 12

# Half-life of the exponentially decaying sample weights, in quarters.
_HALF_LIFE = 12

# Shrinks seasonal offsets towards zero, like adding this many recent quarters with no offset.
_SEASON_PRIOR = 0.5


def with_quarter_index(shares: DataFrame) -> DataFrame:
    """Filter to valid quarter codes (e.g. '2024K3') and add a sequential quarter index `t`."""
    quarters = shares.where(F.col("quarter_code").rlike(r"\A[0-9]{4}K[1-4]\z"))
    year, quarter = (
        F.substring("quarter_code", *pos_len).try_cast("int")
        for pos_len in ((1, 4), (6, 1))
    )
    return quarters.withColumn("t", 4 * year + quarter - 1)


def fit_occupations(train_df: DataFrame) -> DataFrame:
    """Return the trend, seasonal offsets and latest share per occupation with enough quarters."""
    occupation_window = Window.partitionBy("occupation_code")
    t = F.col("t")
    share = F.col("pct_women")
    weight = F.col("weight")

    def weighted_mean(value: Column) -> Column:
        return F.sum(weight * value).over(occupation_window) / F.sum(weight).over(
            occupation_window
        )

    def seasonal_offset(quarter: int) -> Column:
        season_weight = F.when(t % 4 == quarter, weight).otherwise(0.0)
        return F.sum(season_weight * F.col("residual")) / (
            F.sum(season_weight) + _SEASON_PRIOR
        )

    dt = t - F.col("mean_t")
    dy = share - F.col("mean_pct")
    return (
        train_df.withColumn(
            "weight", F.pow(0.5, (F.max(t).over(occupation_window) - t) / _HALF_LIFE)
        )
        .withColumns({"mean_t": weighted_mean(t), "mean_pct": weighted_mean(share)})
        .withColumn(
            "slope",
            F.coalesce(
                F.try_divide(weighted_mean(dt * dy), weighted_mean(dt * dt)), F.lit(0.0)
            ),
        )
        .withColumn("residual", dy - F.col("slope") * dt)
        .groupBy("occupation_code")
        .agg(
            *(F.first(name).alias(name) for name in ("mean_t", "mean_pct", "slope")),
            F.array(*map(seasonal_offset, range(4))).alias("seasons"),
            F.max_by(share, t).alias("naive_pct"),
            F.count("*").alias("n_quarters"),
        )
        .where(F.col("n_quarters") >= MIN_TRAINING_QUARTERS)
    )


def backtest(shares: DataFrame) -> DataFrame:
    """Fit on earlier quarters and return actual, naive and forecast shares for the latest ones."""
    quarters = checkpoint(with_quarter_index(shares))
    test_quarters = (
        quarters.select("t").distinct().orderBy(F.desc("t")).limit(TEST_QUARTERS)
    )
    is_test = F.col("t") >= F.lit(test_quarters.agg(F.min("t")).first()[0])
    forecast_expr = "mean_pct + slope * (t - mean_t) + seasons[t % 4]"
    return (
        quarters.where(is_test)
        .join(fit_occupations(quarters.where(~is_test)), "occupation_code")
        .selectExpr(
            "occupation_code",
            "quarter_code",
            "pct_women AS actual_pct",
            "naive_pct",
            f"least(greatest({forecast_expr}, 0), 100) AS forecast_pct",
        )
    )


def forecast_labour_share(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backtest a four-quarter forecast of each occupation's share of women.

    The latest four quarters are held out. `reports/labour_forecast_error` compares the error with
    that of a naive baseline that repeats the last known share.
    """
    forecasts = checkpoint(
        backtest(
            compute_occupation_shares(read_cells(spark, input_dir, SHARE_CELL_FILTER))
        )
    )
    metrics = forecasts.selectExpr(
        "count(*) AS n_forecasts",
        "avg(abs(forecast_pct - actual_pct)) AS mean_absolute_error",
        "avg(abs(naive_pct - actual_pct)) AS naive_mean_absolute_error",
    )
    Warehouse(spark, output_dir).save("reports/labour_forecast_error", metrics)
    return forecasts
