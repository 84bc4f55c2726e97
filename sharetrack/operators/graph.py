"""Graph algorithms built on iterative joins. Each runs to convergence, with no path length limit.

Every iteration is checkpointed to shared storage, so losing an executor costs at most one
iteration. Joins use `lookup_join`, so high-degree nodes are spread across tasks.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sharetrack.operators.joins import fits_broadcast, lookup_join, estimate_row_bytes
from sharetrack.session import checkpoint, checkpoint_to_parquet


def connected_components(
    memberships: DataFrame, group_col: str, member_col: str, output_col: str
) -> DataFrame:
    """Label each group with the smallest group ID reachable through shared members.

    A shared member links each of its groups to the smallest of them, which needs one edge per group
    rather than one per pair.
    """
    node_members = memberships.select(F.col(group_col).alias("high"), member_col)
    min_groups = checkpoint(
        node_members.groupBy(member_col)
        .agg(F.min("high").alias("low"), F.count("*").alias("n_groups"))
        .where("n_groups > 1")
    )
    edges = (
        lookup_join(node_members, min_groups, [member_col])
        .where("high > low")
        .select("high", "low")
    )
    return (
        node_members.select("high")
        .distinct()
        .join(contract_to_stars(edges), "high", "left")
        .select(
            F.col("high").alias(group_col), F.coalesce("low", "high").alias(output_col)
        )
    )


def contract_to_stars(edges: DataFrame) -> DataFrame:
    """Contract `(high, low)` edges so that each node points to its component's minimum node.

    Alternates large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce
    and Beyond", 2014), so the iteration count grows with the logarithm of a component's size rather
    than with its diameter. The minimum node has no row of its own.
    """
    edges = checkpoint_to_parquet(edges.distinct())
    can_broadcast = _pairs_fit_broadcast(edges)
    while not _is_star_forest(edges):
        edges = checkpoint_to_parquet(
            _small_star(checkpoint(_large_star(edges, can_broadcast)), can_broadcast)
        )
    return edges


def _pairs_fit_broadcast(pairs: DataFrame) -> bool:
    """Check whether this many pairs fit the broadcast limit, however their nodes are paired."""
    return fits_broadcast(
        pairs, size=F.count("*") * 2 * F.max(estimate_row_bytes(pairs))
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame, can_broadcast: bool) -> DataFrame:
    """Replace the `low` endpoint of each edge with that node's minimum neighbour."""
    parents = _min_neighbours(edges).withColumnRenamed("high", "low")
    joined = lookup_join(edges, parents, ["low"], "left", fits=can_broadcast)
    return joined.selectExpr("high", "coalesce(lowest, low) AS low")


def _small_star(edges: DataFrame, can_broadcast: bool) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    joined = lookup_join(edges, _min_neighbours(edges), ["high"], fits=can_broadcast)
    return joined.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    not_converged = F.expr("bool_or(is_high) AND count(*) > 1").alias("unsettled")
    return endpoints.groupBy("node").agg(not_converged).where("unsettled").isEmpty()


def resolve_chains(edges: DataFrame, node_col: str, successor_col: str) -> DataFrame:
    """Return the terminal node (`chain_end`) and distance (`n_steps`) for nodes with a successor.

    Uses pointer jumping, which doubles the distance per iteration. Raises ValueError on a cycle.
    """
    paths = checkpoint_to_parquet(
        edges.where(F.col(successor_col).isNotNull()).select(
            node_col,
            F.col(successor_col).alias("chain_end"),
            F.lit(1).cast("long").alias("n_steps"),
        )
    )
    for _ in range(paths.count().bit_length() + 1):
        next_hops = paths.toDF("chain_end", "further", "more_steps")
        joined = checkpoint_to_parquet(
            lookup_join(paths, next_hops, ["chain_end"], "left")
        )
        if joined.where("further IS NOT NULL").isEmpty():
            return paths
        paths = joined.select(
            node_col,
            F.coalesce("further", "chain_end").alias("chain_end"),
            F.expr("n_steps + coalesce(more_steps, 0)").alias("n_steps"),
        )
    raise ValueError(f"The links from {node_col} to {successor_col} form a cycle.")


def find_nearest_sources(
    memberships: DataFrame, sources: DataFrame, group_col: str, member_col: str
) -> DataFrame:
    """Return the nearest `source` and its distance `n_hops` per group reachable from `sources`.

    Groups are linked by shared members, and ties go to the smallest source. Runs a multi-source
    breadth-first search on the bipartite graph of groups and members, so group pairs are never
    materialised. Each iteration drops the memberships it has visited.
    """
    frontier = checkpoint(
        sources.select(group_col, F.col(group_col).alias("source")).distinct()
    )
    edges = memberships.select(group_col, member_col)
    can_broadcast = _pairs_fit_broadcast(edges) and fits_broadcast(frontier)
    # Skip members of a single group, since they cannot connect two groups.
    shared_members = (
        edges.groupBy(member_col).count().where("count > 1").select(member_col)
    )
    unvisited = lookup_join(
        edges, shared_members, [member_col], "left_semi", fits=can_broadcast
    )
    layers = [frontier.withColumn("n_hops", F.lit(0))]
    while not frontier.isEmpty():
        marked = checkpoint_to_parquet(
            lookup_join(unvisited, frontier, [group_col], "left", fits=can_broadcast)
        )
        unvisited = marked.where("source IS NULL").drop("source")
        frontier_members = _min_source(marked.where("source IS NOT NULL"), member_col)
        reached = lookup_join(
            unvisited, frontier_members, [member_col], fits=can_broadcast
        )
        frontier = checkpoint(_min_source(reached, group_col))
        layers.append(frontier.withColumn("n_hops", F.lit(len(layers))))
    return reduce(DataFrame.unionByName, layers)


def _min_source(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(F.min("source").alias("source"))
