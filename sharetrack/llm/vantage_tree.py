"""A vantage-point tree over 64-bit fingerprints, with vectorised routing.

A node partitions fingerprints by Hamming distance to a vantage point: those within a threshold go
to the inner child. By the triangle inequality, two fingerprints at most r apart differ by at most r
in that distance, so only those within r of the threshold can have a neighbour on the other side.

Applied to each node independently, that bound replicates a fingerprint to more and more leaves as
the tree deepens. At radius 1 the bounds along a path are therefore combined: a neighbour differs in
one bit, which must account for every threshold crossed. Each bit leads to one leaf at any depth.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

_N_VANTAGE_CANDIDATES = 4


class Metric(NamedTuple):
    """Hamming distance over the bits in `mask`, with the neighbour search `radius`."""

    mask: int
    radius: int

    def distances(self, points: np.ndarray, vantage: int) -> np.ndarray:
        """Return the masked Hamming distance from each point to `vantage`."""
        return np.bitwise_count((points ^ np.uint64(vantage)) & np.uint64(self.mask))


class _Split(NamedTuple):
    metric: Metric
    vantage: int
    threshold: int

    def beyond(self, points: np.ndarray) -> np.ndarray:
        return (
            self.metric.distances(points, self.vantage).astype(np.int8) - self.threshold
        )


class _Visits(NamedTuple):
    """The points routed to a node, with constraints on their possible neighbours in its subtree.

    Under the tree's first metric, a neighbour either equals the point (if `may_agree`) or differs
    from it in a bit of `flips`.
    """

    indices: np.ndarray
    is_home: np.ndarray
    may_agree: np.ndarray
    flips: np.ndarray

    def where(self, mask: np.ndarray) -> "_Visits":
        return _Visits(*(values[mask] for values in self))


class VantageTree:
    """A vantage-point tree built from distinct `points`, with at most `leaf_size` per leaf.

    Each node uses the first of `metrics` that gives a reasonably balanced split. The last metric
    must cover all bits so that it can split any set of points. Only pairs within the radius of
    every metric are guaranteed to share a leaf.
    """

    def __init__(self, points: np.ndarray, metrics: Sequence[Metric], leaf_size: int):
        rng = np.random.default_rng(0)
        self._first_metric = metrics[0]
        # Maps each internal node to its split and inner child id; the outer child has the next id.
        self._nodes: dict[int, tuple[_Split, int]] = {}
        stack = [(0, points)]
        while stack:
            node, node_points = stack.pop()
            if len(node_points) > leaf_size:
                split = _choose_split(node_points, metrics, rng)
                child = 2 * len(self._nodes) + 1
                self._nodes[node] = split, child
                is_inner = split.beyond(node_points) <= 0
                stack += [
                    (child, node_points[is_inner]),
                    (child + 1, node_points[~is_inner]),
                ]

    def route(
        self, points: np.ndarray, at_home: bool = True
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield the leaf id, point indices and `is_home` mask for each leaf that receives points.

        Each point has one primary (home) leaf and is replicated to any others that the triangle
        inequality cannot prune. Where the primary paths of two neighbours diverge, only the outer
        point is replicated, so each pair shares the primary leaf of one of them. With
        `at_home=False`, all points are replicas and reach the leaves of all their neighbours.
        """
        n_points = len(points)
        root_visits = _Visits(
            indices=np.arange(n_points),
            is_home=np.full(n_points, at_home),
            may_agree=np.ones(n_points, bool),
            flips=np.full(n_points, self._first_metric.mask, np.uint64),
        )
        stack = [(0, root_visits)]
        while stack:
            node, visits = stack.pop()
            if not len(visits.indices):
                continue
            if node not in self._nodes:
                yield node, visits.indices, visits.is_home
                continue
            split, child = self._nodes[node]
            use_bit_pruning = (
                split.metric == self._first_metric and split.metric.radius == 1
            )
            partition_fn = (
                _partition_by_bit if use_bit_pruning else _partition_by_radius
            )
            stack += zip(
                (child, child + 1), partition_fn(split, points[visits.indices], visits)
            )


def _partition_by_radius(
    split: _Split, points: np.ndarray, visits: _Visits
) -> tuple[_Visits, _Visits]:
    """Route visits to the inner and outer child using only this node's triangle inequality bound."""
    margin = split.beyond(points)
    radius = split.metric.radius
    inner = visits._replace(is_home=visits.is_home & (margin <= 0)).where(
        margin <= radius
    )
    return inner, visits.where(margin > np.where(visits.is_home, 0, -radius))


def _partition_by_bit(
    split: _Split, points: np.ndarray, visits: _Visits
) -> tuple[_Visits, _Visits]:
    """Route visits at radius 1, where a bit flip changes the vantage point distance by exactly 1."""
    indices, is_primary, may_agree, flips = visits
    margin = split.beyond(points)
    differing_bits = points ^ np.uint64(split.vantage)
    is_inner = margin <= 0
    inner_flips = flips & (
        differing_bits * (margin <= 1) | ~differing_bits * (margin < 0)
    )
    inner = _Visits(indices, is_primary & is_inner, may_agree & is_inner, inner_flips)
    outer_flips = (flips ^ inner_flips) * ~inner.is_home
    outer = _Visits(indices, is_primary & ~is_inner, may_agree & ~is_inner, outer_flips)
    return inner.where(inner.may_agree | (inner_flips > 0)), outer.where(
        outer.may_agree | (outer_flips > 0)
    )


def _choose_split(points: np.ndarray, metrics: Sequence[Metric], rng) -> _Split:
    """Return the most balanced median-distance split among a few random vantage points."""
    best_split, best_size = None, 0
    for metric in metrics:
        for vantage in rng.choice(points, _N_VANTAGE_CANDIDATES).tolist():
            n_inner = np.cumsum(np.bincount(metric.distances(points, vantage)))
            min_child_sizes = np.minimum(n_inner, len(points) - n_inner)
            threshold = int(min_child_sizes.argmax())
            if min_child_sizes[threshold] > best_size:
                best_split = _Split(metric, vantage, threshold)
                best_size = min_child_sizes[threshold]
        if 8 * best_size >= len(points):
            break
    return best_split
