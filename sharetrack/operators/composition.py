"""Compute the composition of groups by label."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sharetrack.functions import ColumnOrName

LABELS = ("female", "male", "unknown")
COUNT_COLUMNS = ("n_total", "n_female", "n_unknown")

# Groups of this size or smaller are suppressed because their figures could identify individuals.
SMALL_GROUP_THRESHOLD = 9


def count_by_class(
    df: DataFrame,
    group_cols: Sequence[ColumnOrName],
    classes: Sequence[str] = ("female", "unknown"),
    label: str = "label",
) -> DataFrame:
    """Compute `n_total` and an `n_<class>` count for each class per group, in one aggregation."""
    class_counts = (
        F.count_if(F.col(label) == name).alias(f"n_{name}") for name in classes
    )
    return df.groupBy(*group_cols).agg(F.count("*").alias("n_total"), *class_counts)


def sum_counts(
    counts: DataFrame,
    group_cols: Sequence[ColumnOrName],
    count_cols: Sequence[str] = COUNT_COLUMNS,
) -> DataFrame:
    """Roll up counts to coarser groups, keeping the column names."""
    return counts.groupBy(*group_cols).agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )


def suppress_small_groups(
    counts: DataFrame, threshold: int = SMALL_GROUP_THRESHOLD
) -> DataFrame:
    """Keep only groups large enough to report, with `n_total` above `threshold`."""
    return counts.where(F.col("n_total") > threshold)


def tag_rows(
    df: DataFrame, tag_col: str, conditions: Mapping[str, Column]
) -> DataFrame:
    """Emit one copy of each row per matching condition, tagged with the condition's name, so that
    overlapping subsets can be counted in one pass.
    """
    tags = F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    return df.withColumn(tag_col, F.explode(tags)).where(F.col(tag_col).isNotNull())
