"""Test SimHash near-duplicate groups against a brute-force pairwise comparison."""

import re
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from sharetrack.llm.queries import near_duplicate_components, read_table
from sharetrack.llm.simhash import (
    drop_near_duplicates,
    near_duplicate_groups,
    find_spanning_edges,
)
from sharetrack.llm.vantage_tree import Metric, VantageTree
from sharetrack.operators.joins import BROADCAST_LIMIT_SETTING
from tests.llm.corpus import (
    make_documents,
    make_edge_case_texts,
    make_text,
    with_conflicting_columns,
)


def compute_reference_fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array([xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_reference_components(n_nodes, edges):
    component_ids = np.arange(n_nodes)
    for a, b in edges:
        low, high = sorted(component_ids[[a, b]])
        component_ids[component_ids == high] = low
    return component_ids.tolist()


def find_reference_near_pairs(points, max_distance=4):
    return np.argwhere(
        np.triu(np.bitwise_count(points[:, None] ^ points) <= max_distance, 1)
    )


def make_edge_case_points():
    """Generate random points, chains with steps near the search radius, and one dense cluster."""
    rng = np.random.default_rng(0)

    def flip_random_bits(point, n_bits):
        return point ^ sum(
            1 << int(bit) for bit in rng.choice(64, n_bits, replace=False)
        )

    points = rng.integers(0, 1 << 64, 600, dtype=np.uint64).tolist()
    for _ in range(1400):
        points.append(
            flip_random_bits(points[rng.integers(len(points))], rng.integers(3, 7))
        )
    points += [flip_random_bits(points[0], rng.integers(1, 6)) for _ in range(1000)]
    return np.unique(np.array([*points, 0, (1 << 64) - 1], np.uint64))


@pytest.mark.parametrize(
    "max_distance, n_trees, shard_size", [(4, None, 100), (4, 1, 400), (3, 4, 64)]
)
def test_spanning_edge_components_match_brute_force(
    spark, configure, max_distance, n_trees, shard_size
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "170"})
    points = make_edge_case_points()
    signed_points = points.view(np.int64).tolist()
    fingerprints_df = spark.createDataFrame(
        [(point,) for point in signed_points * 2], "fingerprint long"
    )
    index_by_point = {point: index for index, point in enumerate(signed_points)}
    edges = find_spanning_edges(
        fingerprints_df, max_distance, n_trees, shard_size
    ).collect()
    assert all(high > low for high, low in edges)
    actual = find_reference_components(
        len(points),
        {(index_by_point[high], index_by_point[low]) for high, low in edges},
    )
    assert actual == find_reference_components(
        len(points), find_reference_near_pairs(points, max_distance)
    )


def test_triangle_inequality_prunes_most_comparisons():
    points = np.unique(
        np.random.default_rng(1).integers(0, 1 << 64, 100_000, dtype=np.uint64)
    )
    tree = VantageTree(points, [Metric((1 << 22) - 1, 1), Metric((1 << 64) - 1, 4)], 64)
    leaf_sizes = [
        (len(indices), is_primary.sum())
        for _, indices, is_primary in tree.route(points)
    ]
    assert sum(n_primary for _, n_primary in leaf_sizes) == len(points)
    assert (
        sum(n_total * n_primary for n_total, n_primary in leaf_sizes)
        < 0.015 * len(points) ** 2
    )


def test_leaf_fan_out_is_bounded_by_bit_count_regardless_of_tree_depth():
    points = np.unique(
        np.random.default_rng(2).integers(0, 1 << 64, 40_000, dtype=np.uint64)
    )
    tree = VantageTree(points, [Metric((1 << 21) - 1, 1), Metric((1 << 64) - 1, 4)], 8)
    n_leaves = np.bincount(
        np.concatenate([indices for _, indices, _ in tree.route(points)])
    )
    assert n_leaves.max() <= 1 + 21 and n_leaves.mean() < 10


@pytest.mark.parametrize("at_home", [True, False])
def test_neighbours_share_a_leaf_when_tree_splits_on_both_metrics(at_home):
    points = make_edge_case_points()
    partial_metric = Metric(0b1001001001001001001, 1)
    tree = VantageTree(points, [partial_metric, Metric((1 << 64) - 1, 4)], 3)
    primary_leaf = {
        n: leaf
        for leaf, indices, is_primary in tree.route(points)
        for n in indices[is_primary]
    }
    routes = {
        (n, leaf) for leaf, indices, _ in tree.route(points, at_home) for n in indices
    }
    for a, b in find_reference_near_pairs(points):
        if partial_metric.distances(points[a], points[b]) <= partial_metric.radius:
            assert (any if at_home else all)(
                [(a, primary_leaf[b]) in routes, (b, primary_leaf[a]) in routes]
            )


def test_sample_components_match_brute_force(spark, medium_dir):
    docs = read_table(spark, medium_dir, "documents").orderBy("doc_id").collect()
    fingerprints = np.array(
        [compute_reference_fingerprint(doc.text) for doc in docs], np.uint64
    )
    component_ids = find_reference_components(
        len(docs), find_reference_near_pairs(fingerprints)
    )
    assert near_duplicate_components(spark, medium_dir).orderBy("doc_id").collect() == [
        (doc.doc_id, f"{fingerprint:016x}", docs[root_index].doc_id)
        for doc, fingerprint, root_index in zip(docs, fingerprints, component_ids)
    ]


def test_edge_case_rows_are_grouped_by_their_own_text(spark):
    groups = near_duplicate_groups(
        with_conflicting_columns(make_documents(spark, make_edge_case_texts()))
    ).collect()
    actual = Counter(
        (row.doc_id, row.fingerprint % (1 << 64), row.component_id) for row in groups
    )
    assert actual == Counter(
        (
            doc_id,
            compute_reference_fingerprint(text),
            doc_id if (text or "").strip() else 1,
        )
        for doc_id, text in make_edge_case_texts()
    )


def test_keeps_one_row_per_near_duplicate_group(spark, as_if_large):
    original = make_text(3000, 50)
    duplicates = [(n, original) for n in range(30, 80)] + [
        (29, original.upper() + " more")
    ]
    docs_df = with_conflicting_columns(
        make_documents(spark, make_edge_case_texts() + duplicates)
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected = {pair for pair in make_edge_case_texts() if (pair[1] or "").strip()} | {
        (1, None),
        duplicates[-1],
    }
    assert Counter(deduped_df.select("doc_id", "text").collect()) == Counter(expected)


def test_avoids_shuffling_texts_when_duplicates_fit_broadcast_limit(
    spark, as_if_large, configure, capsys
):
    configure({BROADCAST_LIMIT_SETTING: "1000"})
    deduped_df = drop_near_duplicates(
        make_documents(spark, [make_text(60, n % 197) for n in range(200)])
    )
    deduped_df.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
    assert sorted(row.doc_id for row in deduped_df.collect()) == list(range(197))


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents(spark, [])).collect() == []
