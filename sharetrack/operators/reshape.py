"""Reshape DataFrames: pivot long to wide, expand counts into rows, and number consecutive runs."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sharetrack.session import get_shuffle_partitions

_COPIES_PER_BLOCK = 10_000


def pivot_unique(
    df: DataFrame,
    keys: Sequence[str],
    pivot_col: str,
    aliases: Mapping[str, str],
    value_col: str,
) -> DataFrame:
    """Pivot `value_col` into one column per entry of `aliases`, which maps codes to column names.

    A code that never occurs still gets a column. Multiple rows for one cell fail the job, because
    silently picking one would publish an arbitrary value.
    """

    def aggregate_cell(code: str) -> Column:
        is_match = F.col(pivot_col) == code
        duplicate_error = F.raise_error(
            F.lit(f"Several rows for one cell with {pivot_col} = {code}")
        )
        return F.when(F.count_if(is_match) > 1, duplicate_error).otherwise(
            F.max(F.when(is_match, F.col(value_col)))
        )

    return df.groupBy(*keys).agg(
        *(aggregate_cell(code).alias(name) for code, name in aliases.items())
    )


def repeat_in_order(
    df: DataFrame, count_col: str, order_by: Sequence[str]
) -> DataFrame:
    """Repeat each row `count_col` times (at least once), sorted by `order_by`.

    Sorts one row per block of copies and explodes the blocks afterwards, which keeps the shuffle
    small and spreads a row with a very large count across many tasks.
    """
    block_starts = F.expr(f"explode(sequence(1L, `{count_col}`, {_COPIES_PER_BLOCK}L))")
    block_end = F.least(F.col("_start") + (_COPIES_PER_BLOCK - 1), count_col)
    return (
        df.withColumn("_start", block_starts)
        .repartitionByRange(
            get_shuffle_partitions(df.sparkSession), *order_by, "_start"
        )
        .orderBy(*order_by, "_start")
        .withColumn("_copy", F.explode(F.sequence("_start", block_end)))
        .drop(count_col, "_start", "_copy")
    )


def with_run_number(
    df: DataFrame,
    keys: Sequence[str],
    step: Column,
    same: Sequence[str] = (),
    max_gap: int = 1,
) -> DataFrame:
    """Add `run_no`, incremented when a gap in `step` exceeds `max_gap` or a `same` column changes.

    Expects one row per key and month, so the number of months bounds each window partition.
    """
    window = Window.partitionBy(*keys).orderBy("_step")
    continues_run = F.col("_step") - F.lag("_step").over(window) <= max_gap
    if same:
        continues_run &= F.struct(*same).eqNullSafe(F.lag(F.struct(*same)).over(window))
    return (
        df.withColumn("_step", step)
        .withColumn("_starts_run", F.when(continues_run, 0).otherwise(1))
        .withColumn("run_no", F.sum("_starts_run").over(window))
        .drop("_step", "_starts_run")
    )
