"""Cluster near-duplicates by SimHash fingerprint, using exact search in vantage-point trees.

The top levels of a tree partition the distinct fingerprints into shards. Each fingerprint is a
primary point (resident) in one shard, and may be a replica (guest) in others if it lies near a
boundary. Within each shard a local tree finds the matching pairs, and the task emits only the
edges needed to keep the groups connected.

Over all 64 bits, distances between unrelated fingerprints are so uniform that the triangle
inequality prunes little. The search therefore uses several trees, each on a disjoint subset of the
bits. Two fingerprints 4 bits apart differ by at most 1 bit in one of three subsets, and a radius
of 1 prunes well.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby, islice, repeat
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from sharetrack.llm.rows import (
    DOCUMENT_KEY,
    join_findings,
    document_key,
    text_or_empty,
    with_results,
)
from sharetrack.llm.vantage_tree import Metric, VantageTree
from sharetrack.llm.workers import apply_text_udf, prepare_workers
from sharetrack.operators.graph import contract_to_stars
from sharetrack.operators.joins import lookup_join
from sharetrack.session import checkpoint_to_parquet, get_shuffle_partitions

_SEED = 42

# The top-level trees are built from this many sampled fingerprints per shard, capped at 16 MB.
_SAMPLE_PER_SHARD = 32
_MAX_SAMPLE = 2_000_000

# A shard is sized to fill one partition, within these limits.
_SHARD_SIZES = (1_024, 1_000_000)

# A leaf's fingerprints are compared with a block of query points in one vectorised operation.
_LEAF_SIZE = 128
_BLOCK_SIZE = 4096


def fingerprint(text: bytes, shingle_words: int = 4) -> int:
    """Return the SimHash of a UTF-8 text: the bits set in over half of its XXH64 shingle hashes.

    Words are split on ASCII whitespace, with A to Z lowercased. A text with fewer than
    `shingle_words` words is a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = zip(
        *(islice(words, start, None) for start in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), ">u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(np.packbits(2 * bit_counts > len(hashes)).tobytes())


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4, **search_options
) -> DataFrame:
    """Return `doc_id`, `text_hash`, `fingerprint`, `group` and `component_id` for each input row.

    Fingerprints within Hamming distance `max_distance` are linked, and each connected component is
    a group. `group` is one of its fingerprints and `component_id` is its smallest `doc_id`.
    Fingerprints are signed 64-bit integers. `search_options` is passed to `find_spanning_edges`.

    Null and empty texts have fingerprint 0 and are linked like any other. Each row is grouped by
    its own text, regardless of its id. A group whose ids are all null has a null `component_id`.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        values = [
            fingerprint(t, shingle_words)
            for t in texts.cast(pa.large_binary()).to_pylist()
        ]
        return pa.array(np.array(values, np.uint64).view(np.int64))

    fingerprint_col = apply_text_udf(
        docs.sparkSession, text_or_empty("text"), compute_fingerprints, "long"
    )
    fingerprints = checkpoint_to_parquet(
        docs.select(*document_key(), fingerprint_col.alias("fingerprint"))
    )
    star_edges = contract_to_stars(
        find_spanning_edges(
            fingerprints.select("fingerprint"), max_distance, **search_options
        )
    )
    grouped = lookup_join(
        fingerprints, star_edges.toDF("fingerprint", "group"), ["fingerprint"], "left"
    )
    grouped = grouped.withColumn("group", F.coalesce("group", "fingerprint"))
    component_ids = checkpoint_to_parquet(
        grouped.groupBy("group")
        .agg(F.min("doc_id").alias("smallest_id"), F.count("*").alias("n_rows"))
        .where("n_rows > 1")
        .drop("n_rows")
    )
    component_id = F.coalesce("smallest_id", "doc_id").alias("component_id")
    return lookup_join(grouped, component_ids, ["group"], "left").select(
        *DOCUMENT_KEY, "fingerprint", "group", component_id
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep exactly one row, the one with the smallest id, from each of the `near_duplicate_groups`.

    Null ids sort last. Ties are broken by text hash and then by the remaining columns. Only the
    duplicates are joined back to the texts, so a corpus with few duplicates is filtered without a
    shuffle, regardless of its size.
    """
    groups = near_duplicate_groups(docs, **options)
    members = checkpoint_to_parquet(groups.groupBy("group", *DOCUMENT_KEY).count())
    sort_key = F.struct(F.isnull("doc_id").alias("has_no_id"), *DOCUMENT_KEY)
    canonical_keys = checkpoint_to_parquet(
        members.groupBy("group")
        .agg(F.min(sort_key).alias("keeper"), F.sum("count").alias("n_rows"))
        .where("n_rows > 1")
        .drop("n_rows")
    )
    duplicates = checkpoint_to_parquet(
        lookup_join(members, canonical_keys, ["group"])
        .withColumn("is_keeper", sort_key == F.col("keeper"))
        .where("NOT is_keeper OR count > 1")
        .select(*DOCUMENT_KEY, "is_keeper")
    )
    deduplicated = join_findings(docs, duplicates, "left_anti").select("row")
    tied_keys = duplicates.where("is_keeper")
    if not tied_keys.isEmpty():
        tied_rows = join_findings(docs, tied_keys, "left_semi").groupBy(*DOCUMENT_KEY)
        canonical_rows = tied_rows.agg(
            F.min_by("row", F.col("row").cast("string")).alias("row")
        )
        deduplicated = deduplicated.unionByName(canonical_rows.select("row"))
    return with_results(deduplicated)


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int,
    n_trees: int | None = None,
    shard_size: int | None = None,
) -> DataFrame:
    """Return (`high`, `low`) edges with the same connected components as all near-duplicate pairs.

    `n_trees` defaults to enough trees to reduce the search radius to 1; a single tree uses all
    bits. The sample used to build the trees affects the sharding but not the result.
    """
    spark = fingerprints.sparkSession
    distinct = checkpoint_to_parquet(fingerprints.distinct())
    n_points, (min_size, max_size) = distinct.count(), _SHARD_SIZES
    shard_size = shard_size or min(
        max(n_points // get_shuffle_partitions(spark), min_size), max_size
    )
    sample_interval = max(
        shard_size // _SAMPLE_PER_SHARD, math.ceil(n_points / _MAX_SAMPLE), 1
    )
    sample_df = distinct.where(
        F.pmod(F.xxhash64("fingerprint"), F.lit(sample_interval)) == 0
    )
    sample = np.sort(sample_df.toArrow()["fingerprint"].to_numpy()).view(np.uint64)

    metrics = _forest_metrics(max_distance, n_trees or max_distance // 2 + 1)
    trees = [
        VantageTree(sample, tree_metrics, _SAMPLE_PER_SHARD) for tree_metrics in metrics
    ]
    broadcast_trees = spark.sparkContext.broadcast(trees)
    prepare_workers(spark)
    return (
        distinct.mapInArrow(
            partial(_route_to_shards, tops=broadcast_trees),
            "shard long, is_guest boolean, point long",
        )
        .repartition("shard")
        .sortWithinPartitions("shard", "is_guest", "point")
        .mapInArrow(partial(_search_shards, metrics=metrics), "high long, low long")
    )


def _forest_metrics(max_distance: int, n_trees: int) -> list[list[Metric]]:
    """Return each tree's metric on its bit subset, plus an all-bits fallback for poor splits."""
    masks = [
        sum(1 << bit for bit in range(tree_id, 64, n_trees))
        for tree_id in range(n_trees)
    ]
    full_metric = Metric(sum(masks), max_distance)
    return [[Metric(mask, max_distance // n_trees), full_metric] for mask in masks]


def _route_to_shards(
    batches: Iterable[pa.RecordBatch], tops: Broadcast
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        points = batch["fingerprint"].to_numpy()
        for tree_id, tree in enumerate(tops.value if len(points) else ()):
            leaves, indices, is_primary = zip(*tree.route(points.view(np.uint64)))
            shards = (
                np.repeat(leaves, list(map(len, indices))) * len(tops.value) + tree_id
            )
            columns = [
                shards,
                ~np.concatenate(is_primary),
                points[np.concatenate(indices)],
            ]
            yield pa.record_batch(columns, ["shard", "is_guest", "point"])


def _iter_runs(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, int], np.ndarray]]:
    """Split sorted batches into runs of points, keyed by (`shard`, `is_guest`)."""
    for batch in batches:
        keys = 2 * batch["shard"].to_numpy() + batch["is_guest"].to_numpy(False)
        unique_keys, starts = np.unique(keys, return_index=True)
        runs = np.split(batch["point"].to_numpy().view(np.uint64), starts[1:])
        yield from zip((divmod(key, 2) for key in unique_keys.tolist()), runs)


def _rebatch_points(
    runs: Iterable[np.ndarray], batch_size: int
) -> Iterator[np.ndarray]:
    """Concatenate runs into arrays of roughly `batch_size` points."""
    buffer, n_buffered = [], 0
    for run in runs:
        buffer.append(run)
        n_buffered += len(run)
        if n_buffered >= batch_size:
            yield np.concatenate(buffer)
            buffer, n_buffered = [], 0
    if buffer:
        yield np.concatenate(buffer)


def _search_shards(
    batches: Iterable[pa.RecordBatch], metrics: Sequence[Sequence[Metric]]
) -> Iterator[pa.RecordBatch]:
    """Index each shard's primary points in memory, then stream its replicas to probe the index."""
    index, indexed_shard_id = None, None
    for (shard_id, is_replica), keyed_runs in groupby(
        _iter_runs(batches), itemgetter(0)
    ):
        runs = map(itemgetter(1), keyed_runs)
        if not is_replica:
            index = _ShardIndex(
                np.concatenate(list(runs)), metrics[shard_id % len(metrics)]
            )
            indexed_shard_id = shard_id
            yield index.link_residents()
        elif shard_id == indexed_shard_id:
            yield from map(index.link_guests, _rebatch_points(runs, _SHARD_SIZES[1]))


class _ShardIndex:
    """A vantage-point tree and union-find structure over a shard's primary points."""

    def __init__(self, primary_points: np.ndarray, metrics: Sequence[Metric]):
        self._residents = primary_points
        self._radius = metrics[-1].radius
        self._tree = VantageTree(primary_points, metrics, _LEAF_SIZE)
        self._leaves: dict[int, np.ndarray] = {}
        self._parents = np.arange(len(primary_points))

    def link_residents(self) -> pa.RecordBatch:
        """Return spanning edges for matches among primary points. Must run before `link_guests`."""
        parents = self._parents.copy()
        for leaf, query_indices, is_primary in self._tree.route(self._residents):
            self._leaves[leaf] = query_indices[is_primary]
            self._compare(self._residents, query_indices, leaf, parents)
        return self._new_edges(self._residents, self._parents, parents)

    def link_guests(self, replicas: np.ndarray) -> pa.RecordBatch:
        """Return spanning edges for matches between replicas and primary points."""
        points = np.concatenate([self._residents, replicas])
        n_primary = len(self._residents)
        old_parents = np.concatenate([self._parents, np.arange(n_primary, len(points))])
        parents = old_parents.copy()
        for leaf, query_indices, _ in self._tree.route(replicas, at_home=False):
            self._compare(points, query_indices + n_primary, leaf, parents)
        return self._new_edges(points, old_parents, parents)

    def _compare(
        self,
        points: np.ndarray,
        query_indices: np.ndarray,
        leaf: int,
        parents: np.ndarray,
    ) -> None:
        leaf_indices = self._leaves[leaf]
        for start in range(0, len(query_indices), _BLOCK_SIZE):
            block = query_indices[start : start + _BLOCK_SIZE]
            is_match = (
                np.bitwise_count(points[leaf_indices, None] ^ points[block])
                <= self._radius
            )
            leaf_matches, query_matches = np.divmod(
                np.flatnonzero(is_match), len(block)
            )
            _union_groups(parents, leaf_indices[leaf_matches], block[query_matches])

    def _new_edges(
        self, points: np.ndarray, old_parents: np.ndarray, parents: np.ndarray
    ) -> pa.RecordBatch:
        """Return one edge for each group that was merged into another."""
        nodes = np.arange(len(points))
        roots = _find_roots(parents, nodes)
        is_merged = (old_parents == nodes) & (roots != nodes)
        self._parents = roots[: len(self._residents)]
        endpoints = points[is_merged].view(np.int64), points[roots[is_merged]].view(
            np.int64
        )
        return pa.record_batch(
            [np.maximum(*endpoints), np.minimum(*endpoints)], ["high", "low"]
        )


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Return the union-find root of each node, applying path halving to `parents` in place."""
    while not np.array_equal(parent_nodes := parents[nodes], nodes):
        parents[nodes] = parents[parent_nodes]
        nodes = parents[nodes]
    return nodes


def _union_groups(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the groups of each pair of nodes, keeping the smallest root."""
    while (is_unmerged := left != right).any():
        left = _find_roots(parents, left[is_unmerged])
        right = _find_roots(parents, right[is_unmerged])
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
