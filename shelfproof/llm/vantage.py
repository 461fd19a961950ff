"""Vantage-point trees over 64-bit fingerprints, for exact searches within a Hamming radius.

A node splits its points by their distance to a vantage point. By the triangle inequality, two
points within ``reach`` of each other differ by at most ``reach`` in that distance. So if the inner
side overlaps the boundary by ``reach``, both points of every close pair fall on the same side, and
no comparisons across sides are needed.

Random fingerprints all lie about 32 bits from any vantage point, so a three-bit overlap contains
almost a third of them. However, a pair within three bits is within one bit on one half of the
fingerprint. One tree per half therefore finds every pair, with a much smaller overlap.
"""

from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

HALF_MASKS = (0x00000000FFFFFFFF, 0xFFFFFFFF00000000)
LEAF_SIZE = 384

_FULL_MASK = 0xFFFFFFFFFFFFFFFF
_VANTAGE_CANDIDATES = 4
_SPLIT_SAMPLE_SIZE = 512
_COMPARISON_BATCH_SIZE = 1 << 20
_SPLIT_TYPES = (np.uint64, np.uint64, np.uint8, np.uint8)


class Split(NamedTuple):
    """A boundary at distance ``median`` from ``vantage``, measured on the bits of ``mask``.

    The fields may also be arrays, giving one boundary per point.
    """

    vantage: int
    mask: int
    reach: int
    median: int

    def sides(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return boolean masks for the points on the inner and outer sides."""
        distance = np.bitwise_count((points ^ self.vantage) & self.mask)
        return distance <= self.median + self.reach, distance > self.median


def choose_split(points: np.ndarray, half_mask: int, radius: int) -> Split | None:
    """Return the candidate split that minimises comparisons, or None if none prunes enough.

    Points that are identical under ``half_mask`` can still be split on all bits at the full radius.
    """
    sample = points[:: -(-len(points) // _SPLIT_SAMPLE_SIZE)]
    best_cost = 0.95 * len(sample) ** 2
    best_split = None
    for mask, overlap in ((half_mask, radius // len(HALF_MASKS)), (_FULL_MASK, radius)):
        for vantage in sample[:: -(-len(sample) // _VANTAGE_CANDIDATES)].tolist():
            distances = np.bitwise_count((sample ^ vantage) & mask)
            cumulative_counts = np.bincount(distances, minlength=65 + overlap).cumsum()
            costs = (
                cumulative_counts[overlap:] ** 2
                + (len(sample) - cumulative_counts[:65]) ** 2
            )
            if costs[threshold := int(costs.argmin())] < best_cost:
                best_cost = costs[threshold]
                best_split = Split(vantage, mask, overlap, threshold)
    return best_split


class ShardTree(NamedTuple):
    """The upper levels of a tree, stored in flat arrays at 22 bytes per node. Each leaf is a shard.

    ``inner`` holds the index of each node's inner child, or 0 for a leaf. The outer child is at the
    next index.
    """

    inner: np.ndarray
    splits: tuple[np.ndarray, ...]

    @classmethod
    def fit(
        cls, sample: np.ndarray, half_mask: int, radius: int, leaf_size: int
    ) -> "ShardTree":
        """Split breadth-first until each leaf has at most ``leaf_size`` points or no good split."""
        inner, splits, queue = [], [], deque([sample])
        while queue:
            points = queue.popleft()
            split = (
                choose_split(points, half_mask, radius)
                if len(points) > leaf_size
                else None
            )
            inner.append(len(inner) + len(queue) + 1 if split else 0)
            splits.append(split or Split(0, 0, 0, 0))
            queue += [points[side] for side in split.sides(points)] if split else []
        return cls(
            np.array(inner, np.int32), tuple(map(np.array, zip(*splits), _SPLIT_TYPES))
        )

    def route(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of shard IDs and points. A point can belong to several shards.

        All points descend one level at a time, so the iteration count is independent of tree width.
        """
        nodes, assignments = np.zeros(len(points), np.int32), []
        while True:
            is_internal = (children := self.inner.take(nodes)) > 0
            assignments.append((nodes[~is_internal], points[~is_internal]))
            if not is_internal.any():
                return tuple(map(np.concatenate, zip(*assignments)))
            sides = Split(*(field.take(nodes) for field in self.splits)).sides(points)
            inner_idx, outer_idx = (
                np.flatnonzero(side & is_internal) for side in sides
            )
            nodes = np.concatenate([children[inner_idx], children[outer_idx] + 1])
            points = np.concatenate([points[inner_idx], points[outer_idx]])


def find_close_pairs(
    points: np.ndarray, half_mask: int, radius: int
) -> Iterator[tuple]:
    """Yield batches of index pairs within Hamming distance ``radius``.

    A pair is only guaranteed to be found if it is also within ``radius // 2`` under ``half_mask``.
    """
    stack = [np.arange(len(points))]
    while stack:
        indices = stack.pop()
        subset = points[indices]
        if len(subset) > LEAF_SIZE and (
            split := choose_split(subset, half_mask, radius)
        ):
            stack += [indices[side] for side in split.sides(subset)]
            continue
        batch_size = 1 + _COMPARISON_BATCH_SIZE // len(subset)
        for start in range(0, len(subset), batch_size):
            distances = np.bitwise_count(
                subset[start : start + batch_size, None] ^ subset[start:]
            )
            a, b = np.divmod(np.flatnonzero(distances <= radius), len(subset) - start)
            if (is_ordered := a < b).any():
                yield indices[start + a[is_ordered]], indices[start + b[is_ordered]]


def find_component_roots(points: np.ndarray, half_mask: int, radius: int) -> np.ndarray:
    """Return the lowest index in each point's connected component, using close pairs as edges."""
    parent = np.arange(len(points))
    for a, b in find_close_pairs(points, half_mask, radius):
        while len(a):
            a, b = _find(parent, a), _find(parent, b)
            a, b = np.minimum(a, b)[a != b], np.maximum(a, b)[a != b]
            np.minimum.at(parent, b, a)
    return _find(parent, np.arange(len(points)))


def _find(parent: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    roots = parent[nodes]
    while not np.array_equal(ancestors := parent[roots], roots):
        parent[nodes] = roots = ancestors
    return roots
