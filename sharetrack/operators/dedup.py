"""Deduplicate rows and select the top rows per key. Null is treated as a regular key value.

Both the window and aggregate variants reduce each partition before the shuffle, so even a heavily
skewed key sends only a few rows per map task to its reducer.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sharetrack.functions import ColumnOrName


def key_hash(keys: Sequence[str]) -> Column:
    """Return a hash to prepend to `keys` to speed up sort-based aggregation.

    Sorting is fast when the eight-byte prefix of the first sort key determines the order. Emails
    and codes often share a prefix, while their hashes do not.
    """
    return F.xxhash64(*keys)


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows per key, with a 1-based row number in `rank_col`.

    Spark plans a filter on `row_number` as a partial WindowGroupLimit before the exchange, provided
    `n` is at most `spark.sql.optimizer.windowGroupLimitThreshold`.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(F.col(rank_col) <= n)


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Keep the first row per key. `order_by` may mix sort directions and should break all ties."""
    return top_n_per_key(df, keys, order_by, 1, "_position").drop("_position")


def keep_greatest(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Keep the row with the greatest `order_by` per key (nulls sort lowest). Supports streaming."""
    value_cols = [name for name in df.columns if name not in keys]
    return (
        df.groupBy(key_hash(keys).alias("_hash"), *keys)
        .agg(F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_best"))
        .select(*keys, "_best.*")
        .select(df.columns)
    )


def nulls_greatest(*col_names: str) -> list[Column]:
    """Build an ordering for `keep_greatest` that ranks nulls above all other values."""
    return [expr for name in col_names for expr in (F.isnull(name), F.col(name))]
