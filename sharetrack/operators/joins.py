"""Joins that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampNTZType

from sharetrack.session import checkpoint, get_shuffle_partitions

BROADCAST_LIMIT_SETTING = "spark.sharetrack.broadcastLimitBytes"
_DEFAULT_BROADCAST_LIMIT = 32 * 1024 * 1024
_FIXED_WIDTH = (BooleanType, DateType, NumericType, TimestampNTZType)

# Number of hash buckets per shuffle partition used to detect key skew.
_BUCKETS_PER_PARTITION = 16

# Skewed buckets get extra salts, since several salts may hash to the same partition.
_SALTS_PER_PARTITION = 4


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate a row's size in memory: 8 bytes per row and per field, plus variable-length data."""
    terms = [f"{8 * (len(df.columns) + 1)}L"] + [
        f"coalesce(octet_length(string(`{field.name}`)), 0)"
        for field in df.schema
        if not isinstance(field.dataType, _FIXED_WIDTH)
    ]
    return F.expr(" + ".join(terms))


def fits_broadcast(df: DataFrame, size: Column | None = None) -> bool:
    """Evaluate `df` and check whether its estimated size is within the session's broadcast limit.

    `size` is an aggregate that replaces the sum of `estimate_row_bytes`, such as an upper bound
    that also covers the DataFrames derived from this one in later iterations.
    """
    return _estimate_table_bytes(df, size) <= broadcast_limit(df.sparkSession)


def _estimate_table_bytes(df: DataFrame, size: Column | None = None) -> int:
    return (
        df.agg(F.sum(estimate_row_bytes(df)) if size is None else size).first()[0] or 0
    )


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size of a broadcast table, in bytes."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_LIMIT)))


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
    fits: bool = False,
    cheap_key: str | None = None,
) -> DataFrame:
    """Join a possibly skewed `df` to a `lookup_df` that has few rows per key.

    Broadcasts `lookup_df` if it is small enough. Otherwise shuffles both sides, salting any hot
    keys in `df`. The size and skew checks each evaluate their input again, so checkpoint expensive
    inputs. `how` is inner, left, left_semi or left_anti. Iterative callers can set `fits` to the
    result of a `fits_broadcast` check that covers all iterations.

    A shuffle hash join avoids sorting `df` as long as the lookup size per partition is within the
    broadcast limit. `cheap_key` is a join key that is nearly unique on its own. It is checked for
    skew first, and the other keys are read only if it is skewed.
    """
    limit = broadcast_limit(df.sparkSession)
    n_partitions = get_shuffle_partitions(df.sparkSession)
    if fits or (n_bytes := _estimate_table_bytes(lookup_df)) <= limit:
        return equi_join(df, F.broadcast(lookup_df), keys, how, nulls_match)
    strategy = "shuffle_hash" if n_bytes <= limit * n_partitions else "merge"
    for bucket_keys in ([cheap_key], keys) if cheap_key else (keys,):
        bucket = F.pmod(
            F.xxhash64(*bucket_keys), F.lit(n_partitions * _BUCKETS_PER_PARTITION)
        )
        skewed_buckets = _find_skewed_buckets(df, bucket, n_partitions)
        if skewed_buckets.isEmpty():
            return equi_join(df, lookup_df.hint(strategy), keys, how, nulls_match)
    df, lookup_df = _salt(df, lookup_df, bucket, skewed_buckets)
    return equi_join(
        df, lookup_df.hint(strategy), [*keys, "_salt"], how, nulls_match
    ).drop("_salt")


def equi_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    nulls_match: bool = False,
) -> DataFrame:
    """Join on `keys`, keeping the left key columns. `nulls_match` makes the join null-safe."""
    if not nulls_match:
        return left.join(right, list(keys), how)
    aliases = {key: f"_right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def _find_skewed_buckets(df: DataFrame, bucket: Column, n_partitions: int) -> DataFrame:
    """Return the buckets larger than an average partition, with the `_n_salts` each needs.

    There are fewer such buckets than partitions, which bounds the broadcast size.
    """
    bucket_counts = checkpoint(df.groupBy(bucket.alias("_bucket")).count())
    skew_ratio = (
        F.col("count") / bucket_counts.agg(F.sum("count") / n_partitions).scalar()
    )
    n_salts = F.ceil(skew_ratio * _SALTS_PER_PARTITION).alias("_n_salts")
    return checkpoint(bucket_counts.where(skew_ratio > 1).select("_bucket", n_salts))


def _salt(
    df: DataFrame, lookup_df: DataFrame, bucket: Column, skewed_buckets: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Assign a `_salt` to each `df` row and replicate `lookup_df` rows per salt in their bucket.

    Salts are derived from row IDs, so duplicate rows are spread out too. Rows are sorted by content
    before IDs are assigned, which keeps the salts deterministic across task retries.
    """

    def with_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        return (
            side_df.withColumn("_bucket", bucket)
            .join(F.broadcast(skewed_buckets), "_bucket", "left")
            .withColumn("_salt", salt)
            .drop("_bucket", "_n_salts", "_row_no")
        )

    # Maps and variants cannot be hashed or sorted, so cast them to strings.
    sort_cols = [
        (
            F.col(name).cast("string")
            if "map<" in dtype or "variant" in dtype
            else F.col(name)
        )
        for name, dtype in df.dtypes
    ]
    sorted_df = df.sortWithinPartitions(F.xxhash64(*sort_cols), *sort_cols)
    numbered_df = sorted_df.withColumn("_row_no", F.monotonically_increasing_id())
    n_salts = F.coalesce("_n_salts", F.lit(1))
    return (
        with_salt(numbered_df, F.pmod(F.xxhash64("_row_no"), n_salts)),
        with_salt(lookup_df, F.explode(F.sequence(F.lit(0), n_salts - 1))),
    )
