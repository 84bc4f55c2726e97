"""Partition documents into equal-sized shards, co-locating linked documents where possible.

Uses balanced label propagation (Ugander and Backstrom, 2013), starting from a round-robin assignment.
In each pass, a linked document proposes a move to the shard with most of its neighbours. The moves
that remove the most cut edges are accepted, subject to quotas that keep every shard within capacity.
Unlinked documents do not affect the edge cut, so they are assigned last to fill each shard exactly.
"""

from collections import Counter, deque
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sharetrack.llm.rows import materialise_rows, with_results
from sharetrack.operators.joins import fits_broadcast, lookup_join
from sharetrack.operators.ranking import with_row_number, exclusive_cumulative_sum
from sharetrack.session import checkpoint_to_parquet, get_shuffle_partitions

# The (source shard, target shard) of a move.
Route = tuple[int, int]

# A node is a supernode if its degree exceeds this fraction of a shard's capacity.
_CROWD_SHARE = 0.25

# Upper bound on the memory per linked document for any table in the propagation loop.
_BYTES_PER_NODE = 96


def assign_shards(
    docs: DataFrame, link_keys: Column, n_shards: int = 16, max_passes: int = 10
) -> DataFrame:
    """Add each document's `shard` and its consecutive `slot` within that shard, both zero-based.

    `link_keys` is an array of co-location keys per document, such as the text digest, a duplicate
    group, or the ids of its inbound and outbound hyperlinks. Documents that share a key are linked
    to a single hub document, which needs one edge per document rather than one per pair.
    Shard sizes differ by at most one row, so a group too large for one shard is split. Slot order is
    pseudo-random. Shards and slots depend only on the ids and keys, not on the input partitioning.

    Null keys create no links. Duplicate rows and rows with a null id each get their own slot.
    """
    materialised = materialise_rows(
        docs, doc_id=F.col("doc_id"), keys=F.array_distinct(link_keys)
    )
    keys_hash = F.xxhash64("keys")
    sort_keys = [F.xxhash64("doc_id", keys_hash), "doc_id", keys_hash, "row_id"]
    nodes = checkpoint_to_parquet(
        with_row_number(materialised.drop("row"), sort_keys, "node").drop("doc_id")
    )
    n_nodes = nodes.count()
    capacities = [
        n_nodes // n_shards + (shard < n_nodes % n_shards) for shard in range(n_shards)
    ]
    labels, free_slots = _propagate_labels(_build_edges(nodes), capacities, max_passes)

    block_size = n_nodes // get_shuffle_partitions(docs.sparkSession) + 1
    linked = labels.select("node", "shard")
    labelled = checkpoint_to_parquet(nodes.drop("keys").join(linked, "node", "left"))
    unlinked = _rank_in_shard(labelled.where("shard IS NULL").fillna(-1), block_size)
    end_offsets = F.lit(list(accumulate(free_slots))).cast("array<long>")
    backfilled = unlinked.withColumn(
        "shard", F.size(F.filter(end_offsets, lambda end: end <= F.col("slot")))
    )
    assignments = checkpoint_to_parquet(
        labelled.where("shard IS NOT NULL").unionByName(backfilled.drop("slot"))
    )
    slots = _rank_in_shard(assignments, block_size)
    return with_results(
        materialised.select("row_id", "row").join(slots, "row_id"), "shard", "slot"
    )


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write Parquet to a new directory, partitioned by shard and sorted by slot."""
    sorted_docs = sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(path)


def allocate_quotas(
    demand: Mapping[Route, int], free_slots: Sequence[int]
) -> tuple[Counter, list[int]]:
    """Return the number of moves allowed on each route and each shard's remaining capacity.

    All requested moves are accepted initially. Each over-capacity shard then reverts incoming moves
    along the shortest path to a shard with free slots, so swaps and longer cycles need no spare capacity.
    """
    quotas = Counter(demand)
    free_slots = list(free_slots)
    for (source, target), n_moves in demand.items():
        free_slots[source] += n_moves
        free_slots[target] -= n_moves
    for shard in range(len(free_slots)):
        while free_slots[shard] < 0:
            path = _find_rebalancing_path(quotas, free_slots, shard)
            origin = path[0][0]
            n_moves = min(
                -free_slots[shard],
                free_slots[origin],
                *(quotas[route] for route in path),
            )
            quotas.subtract(dict.fromkeys(path, n_moves))
            free_slots[origin] -= n_moves
            free_slots[shard] += n_moves
    return quotas, free_slots


def _find_rebalancing_path(
    quotas: Counter, free_slots: Sequence[int], overloaded_shard: int
) -> list[Route]:
    """Find the shortest path of active routes from a shard with free slots to `overloaded_shard`, using BFS."""
    paths = {overloaded_shard: []}
    frontier = deque([overloaded_shard])
    while free_slots[frontier[0]] <= 0:
        target = frontier.popleft()
        for source in range(len(free_slots)):
            if source not in paths and quotas[source, target]:
                paths[source] = [(source, target), *paths[target]]
                frontier.append(source)
    return paths[frontier[0]]


def _build_edges(nodes: DataFrame) -> DataFrame:
    """Build a symmetric (`node`, `neighbour`) edge list with one row per direction of each link."""
    node_keys = nodes.select("node", F.explode("keys").alias("key")).where(
        "key IS NOT NULL"
    )
    hubs = checkpoint_to_parquet(
        node_keys.groupBy("key")
        .agg(F.min("node").alias("hub"), F.count("*").alias("n_holders"))
        .where("n_holders > 1")
        .drop("n_holders")
    )
    spokes = lookup_join(node_keys, hubs, ["key"]).where("node != hub")
    return checkpoint_to_parquet(
        spokes.selectExpr("stack(2, node, hub, hub, node) AS (node, neighbour)")
    )


def _propagate_labels(
    edges: DataFrame, capacities: Sequence[int], max_passes: int
) -> tuple[DataFrame, list[int]]:
    """Return the `shard` of each linked node and the remaining capacity of each shard."""
    labels = checkpoint_to_parquet(
        edges.groupBy("node")
        .agg(F.count("*").alias("degree"))
        .withColumn("shard", ((F.col("node") - 1) % len(capacities)).cast("int"))
        .withColumn("n_refusals", F.lit(0))
    )
    shard_sizes = dict(labels.groupBy("shard").count().collect())
    free_slots = [
        capacity - shard_sizes.get(shard, 0)
        for shard, capacity in enumerate(capacities)
    ]
    can_broadcast = fits_broadcast(labels, size=F.count("*") * _BYTES_PER_NODE)
    was_stalled = False
    for pass_no in range(max_passes):
        proposals = checkpoint_to_parquet(
            _propose_moves(edges, labels, pass_no, can_broadcast)
        )
        if proposals.where("gain > 0").isEmpty():
            break
        moves = checkpoint_to_parquet(
            _resolve_move_conflicts(edges, proposals, can_broadcast)
        )
        # A supernode's neighbours would fill its shard, so they only get the capacity left by other moves.
        moves = moves.withColumn(
            "is_crowd", F.col("company") > _CROWD_SHARE * capacities[0]
        )
        move_counts = moves.groupBy("shard", "target", "is_crowd").count().collect()
        demand, quotas = Counter(), Counter()
        for targets_supernode in (False, True):
            demand.update(
                {
                    row[:2]: row["count"]
                    for row in move_counts
                    if row.is_crowd == targets_supernode
                }
            )
            new_quotas, free_slots = allocate_quotas(demand - quotas, free_slots)
            quotas += new_quotas
        # Allow one stalled pass so that the neighbours of rejected nodes get a chance to move.
        if was_stalled and not quotas.total():
            break
        was_stalled = not quotas.total()
        outcomes = lookup_join(
            labels,
            _apply_quotas(moves, demand, quotas),
            ["node"],
            "left",
            fits=can_broadcast,
        )
        labels = checkpoint_to_parquet(
            outcomes.selectExpr(
                "node",
                "degree",
                "if(granted, target, shard) AS shard",
                "n_refusals + if(NOT granted, 1, 0) AS n_refusals",
            )
        )
    return labels, free_slots


def _propose_moves(
    edges: DataFrame, labels: DataFrame, pass_no: int, can_broadcast: bool
) -> DataFrame:
    """Propose moving nodes to a `target` shard where they have `gain` more neighbours than in their own.

    Ties, including with the current shard, are broken by a hash that changes each pass, so a community
    split evenly across two shards can merge. `company` is the minimum degree of the neighbours in the
    target. `turn` is the priority order: fewest previous rejections first, then lowest degree.
    """
    neighbours = labels.selectExpr(
        "node AS neighbour", "shard AS target", "degree AS company"
    )
    labelled_edges = lookup_join(edges, neighbours, ["neighbour"], fits=can_broadcast)
    tiebreaker = F.xxhash64("node", "target", F.lit(pass_no))
    return (
        lookup_join(labelled_edges, labels, ["node"], fits=can_broadcast)
        .groupBy(*labels.columns, "target")
        .agg(F.count("*").alias("count"), F.min("company").alias("company"))
        .groupBy(*labels.columns)
        .agg(
            F.max(F.struct("count", tiebreaker, "target", "company")).alias("best"),
            F.sum(F.expr("if(target = shard, count, 0)")).alias("at_home"),
        )
        .where("best.target != shard")
        .selectExpr(
            "node",
            "shard",
            "best.target",
            "best.company",
            "best.count - at_home AS gain",
            "struct(n_refusals, degree, node) AS turn",
        )
    )


def _resolve_move_conflicts(
    edges: DataFrame, proposals: DataFrame, can_broadcast: bool
) -> DataFrame:
    """Keep proposals whose gain stays non-negative assuming higher-priority neighbours move first.

    Without this, two linked nodes would swap shards indefinitely.
    """
    neighbour_moves = proposals.selectExpr(
        "node AS neighbour", "shard AS leaves", "target AS enters", "turn AS other_turn"
    )
    pairs = lookup_join(
        lookup_join(edges, proposals, ["node"], fits=can_broadcast),
        neighbour_moves,
        ["neighbour"],
        fits=can_broadcast,
    )
    gain_deltas = pairs.where("other_turn < turn").selectExpr(
        "node",
        "shard",
        "target",
        "company",
        "int(enters = target) - int(leaves = target) - int(enters = shard) + int(leaves = shard)",
    )
    return (
        proposals.drop("turn")
        .union(gain_deltas)
        .groupBy("node", "shard", "target", "company")
        .agg(F.sum("gain").alias("gain"))
        .where("gain >= 0")
    )


def _apply_quotas(
    moves: DataFrame, demand: Mapping[Route, int], quotas: Counter
) -> DataFrame:
    """Flag whether each move is `granted`, accepting the top-ranked moves where demand exceeds quota."""
    capped_routes = [
        (*route, quotas[route]) for route in demand if quotas[route] < demand[route]
    ]
    if not capped_routes:
        return moves.select("node", "target", F.lit(True).alias("granted"))
    # An inline table with at most one row per pair of shards.
    limits = moves.sparkSession.sql(
        f"VALUES {', '.join(map(str, capped_routes))} AS limits(shard, target, quota)"
    )
    if any(quota for _, _, quota in capped_routes):
        priority_order = ["is_crowd", F.desc("gain"), "node"]
        ranked_moves = exclusive_cumulative_sum(
            moves, ["shard", "target"], priority_order, F.lit(1), "n_ahead"
        )
    else:
        ranked_moves = moves.withColumn("n_ahead", F.lit(0))
    return checkpoint_to_parquet(
        ranked_moves.join(F.broadcast(limits), ["shard", "target"], "left").selectExpr(
            "node", "target", "coalesce(n_ahead < quota, true) AS granted"
        )
    )


def _rank_in_shard(nodes: DataFrame, block_size: int) -> DataFrame:
    """Add each node's `slot` within its shard, without sorting a whole shard in a single task.

    Node ids are consecutive, so fixed-size id ranges form evenly sized blocks, one per partition.
    """
    blocked = nodes.withColumn("block", F.expr(f"node div {block_size}"))
    running_total = F.sum("count").over(Window.partitionBy("shard").orderBy("block"))
    block_counts = blocked.groupBy("shard", "block").count()
    offsets = block_counts.withColumn("before", running_total - F.col("count"))
    rank_in_block = (
        F.row_number().over(Window.partitionBy("shard", "block").orderBy("node")) - 1
    )
    return blocked.join(F.broadcast(offsets), ["shard", "block"]).select(
        *nodes.columns, (F.col("before") + rank_in_block).alias("slot")
    )
