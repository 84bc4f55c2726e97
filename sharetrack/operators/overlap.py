"""Summarise membership overlap between groups, even if one member is in nearly all of them.

Cold members, which belong to few groups, are joined pairwise. A hot member, such as a shared
mailbox, would produce a quadratic number of pairs. Groups with the same set of hot members are
therefore merged (the `crowd` columns identify this hot set), and overlaps between hot sets are
counted recursively. The combined result is exact; the threshold only affects how work is split.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sharetrack.operators.joins import lookup_join
from sharetrack.session import checkpoint

HOT_MEMBER_THRESHOLD = 64

# The threshold grows by this factor at each recursion level, which guarantees termination.
_THRESHOLD_GROWTH = 4

_HOT_SET_PAIR_KEYS = ["group_crowd", "partner_crowd"]


def summarise_overlaps(
    groups: DataFrame, partners: DataFrame, busy_above: int = HOT_MEMBER_THRESHOLD
) -> DataFrame:
    """Compare distinct `(group, member)` rows with distinct `(partner, member)` rows.

    Returns one row per group that overlaps any partner. `n_partners` counts those partners, and
    `partner` is the one with the largest overlap (`n_shared` members), ties going to the smallest.
    Both inputs are read several times, so checkpoint them first.
    """
    return _weighted_overlaps(
        groups, partners.withColumn("n_partners", F.lit(1)), busy_above
    )


def _weighted_overlaps(
    groups: DataFrame, partners: DataFrame, busy_above: int
) -> DataFrame:
    """Compute `summarise_overlaps` with each partner weighted by `n_partners`."""
    member_counts = (
        groups.groupBy("member").count().union(partners.groupBy("member").count())
    )
    hot_members = checkpoint(
        member_counts.where(F.col("count") > busy_above).select("member").distinct()
    )
    if hot_members.isEmpty():
        return _summarise_pairs(_count_shared_members(groups, partners))

    group_sets, group_set_members = _build_hot_member_sets(
        groups, hot_members, "group_crowd"
    )
    partner_sets, partner_set_members = _build_hot_member_sets(
        partners, hot_members, "partner_crowd"
    )
    merged_partners = partner_sets.groupBy("partner_crowd").agg(
        F.min("partner").alias("partner"), F.sum("n_partners").alias("n_partners")
    )
    set_overlaps = _weighted_overlaps(
        group_set_members.withColumnRenamed("group_crowd", "group"),
        checkpoint(
            lookup_join(partner_set_members, merged_partners, ["partner_crowd"]).drop(
                "partner_crowd"
            )
        ),
        _THRESHOLD_GROWTH * (busy_above + 1),
    ).withColumnRenamed("group", "group_crowd")
    hot_overlaps = lookup_join(
        group_sets, checkpoint(set_overlaps), ["group_crowd"]
    ).drop("group_crowd")

    cold_group_members = lookup_join(groups, hot_members, ["member"], "left_anti")
    cold_partner_members = lookup_join(partners, hot_members, ["member"], "left_anti")
    pairs = _count_shared_members(
        lookup_join(cold_group_members, group_sets, ["group"], "left"),
        lookup_join(
            cold_partner_members, partner_sets.drop("n_partners"), ["partner"], "left"
        ),
    )
    pairwise_overlaps = _add_hot_member_counts(
        pairs, group_set_members.union(partner_set_members)
    )
    return _summarise_pairs(pairwise_overlaps.unionByName(hot_overlaps))


def _count_shared_members(groups: DataFrame, partners: DataFrame) -> DataFrame:
    """Count the shared members (`n_shared`) of each overlapping group and partner pair."""
    joined = groups.join(partners, "member").drop("member")
    return joined.groupBy(joined.columns).agg(F.count("*").alias("n_shared"))


def _summarise_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("group").agg(
        F.sum("n_partners").alias("n_partners"),
        F.expr("min_by(partner, struct(-n_shared, partner))").alias("partner"),
        F.max("n_shared").alias("n_shared"),
    )


def _build_hot_member_sets(
    df: DataFrame, hot_members: DataFrame, set_id_col: str
) -> tuple[DataFrame, DataFrame]:
    """Return the hot set ID of each group or partner with hot members, and each set's members.

    The ID consists of the set's size and a 128-bit digest of its members, both computed without
    collecting the set.
    """
    keys = [name for name in df.columns if name != "member"]
    hot_rows = checkpoint(lookup_join(df, hot_members, ["member"], "left_semi"))
    digest = F.expr(
        "struct(count(*), bit_xor(xxhash64(1, member)), bit_xor(xxhash64(2, member)))"
    )
    set_ids = checkpoint(hot_rows.groupBy(keys).agg(digest.alias(set_id_col)))
    return set_ids, checkpoint(
        lookup_join(hot_rows, set_ids, keys).select(set_id_col, "member").distinct()
    )


def _add_hot_member_counts(pairs: DataFrame, set_members: DataFrame) -> DataFrame:
    """Add shared hot members to the counts of pairs linked by cold members.

    Scans the smaller hot set of each pair. A pair that shares a hot member is already counted in
    the hot set overlaps, but is kept because it may still have the largest overlap.
    """
    pairs = checkpoint(pairs)
    members = checkpoint(set_members.toDF("crowd", "member").distinct())
    set_pairs = pairs.select(_HOT_SET_PAIR_KEYS).dropna().distinct()
    smaller_set_members = lookup_join(
        set_pairs.withColumn("crowd", F.least(*_HOT_SET_PAIR_KEYS)), members, ["crowd"]
    )
    candidates = smaller_set_members.withColumn(
        "crowd", F.greatest(*_HOT_SET_PAIR_KEYS)
    )
    intersection = lookup_join(candidates, members, ["crowd", "member"], "left_semi")
    hot_counts = checkpoint(
        intersection.groupBy(_HOT_SET_PAIR_KEYS).agg(F.count("*").alias("n_busy"))
    )
    return lookup_join(pairs, hot_counts, _HOT_SET_PAIR_KEYS, "left").selectExpr(
        "`group`",
        "partner",
        "n_shared + coalesce(n_busy, 0) AS n_shared",
        "if(n_busy IS NULL, n_partners, 0) AS n_partners",
    )
