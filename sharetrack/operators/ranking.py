"""Exact ranks and quantiles for groups of any size, without sorting a group in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sharetrack.functions import ColumnOrName
from sharetrack.operators.joins import lookup_join
from sharetrack.session import checkpoint


def exclusive_cumulative_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    weight: Column,
    output_col: str,
) -> DataFrame:
    """Add the sum of `weight` over the preceding rows in each group. `order_by` must have no ties.

    Rows are range-partitioned, and each partition is offset by the group's total in earlier ones.
    Only a partition's first group can have started earlier, so at most one offset per partition is
    broadcast. The checkpoint freezes the partition boundaries, which come from sampling.
    """
    partitioned = checkpoint(
        df.repartitionByRange(*keys, *order_by).withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_group": F.struct(*keys) if keys else F.lit(0),
                "_weight": weight,
            }
        )
    )
    preceding = Window.rowsBetween(Window.unboundedPreceding, -1)
    preceding_partitions = preceding.partitionBy("_group").orderBy("_slice")
    preceding_rows = preceding.partitionBy("_group", "_slice").orderBy(*order_by)
    offsets = (
        partitioned.groupBy("_group", "_slice")
        .agg(F.sum("_weight").alias("_weight"))
        .select(
            "_group",
            "_slice",
            F.sum("_weight").over(preceding_partitions).alias("_offset"),
        )
        .where("_offset IS NOT NULL")
    )
    return (
        partitioned.withColumn("_within", F.sum("_weight").over(preceding_rows))
        .join(F.broadcast(offsets), ["_group", "_slice"], "left")
        .select(
            *df.columns,
            F.expr("coalesce(_offset, 0) + coalesce(_within, 0)").alias(output_col)
        )
    )


def with_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Add a global row number starting at 1. `order_by` must have no ties."""
    return exclusive_cumulative_sum(df, [], order_by, F.lit(1), output_col).withColumn(
        output_col, F.col(output_col) + 1
    )


def rank_descending(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Rank each group's rows by a non-null `value_col`, descending, with ties as in SQL `RANK`."""
    value_counts = df.groupBy(*keys, value_col).agg(F.count("*").alias("_ties"))
    ranks = exclusive_cumulative_sum(
        value_counts, keys, [F.desc(value_col)], F.col("_ties"), output_col
    ).select(*keys, value_col, (F.col(output_col) + 1).cast("int").alias(output_col))
    return lookup_join(df, checkpoint(ranks), [*keys, value_col])


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute the named quantiles of a non-null `value_col` per group, with linear interpolation.

    Spark's `percentile` gives the same results but holds a group's distinct values in one task.
    """
    value_counts = checkpoint(
        df.groupBy(*keys, value_col).agg(F.count("*").alias("_ties"))
    )
    last_positions = value_counts.groupBy(*keys).agg(
        (F.sum("_ties") - 1).alias("_last")
    )
    ranked = lookup_join(
        exclusive_cumulative_sum(
            value_counts, keys, [value_col], F.col("_ties"), "_first"
        ),
        last_positions,
        keys,
    )

    def value_at(position: Column) -> Column:
        return F.max(F.when(F.col("_first") <= position, F.col(value_col)))

    def quantile(fraction: float) -> Column:
        position = F.col("_last") * fraction
        lower = value_at(F.floor(position))
        upper = value_at(F.ceil(position))
        return lower + (upper - lower) * F.max(position - F.floor(position))

    return ranked.groupBy(*keys).agg(
        *(quantile(q).alias(name) for name, q in quantiles.items())
    )
