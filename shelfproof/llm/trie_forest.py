"""Build the partial prefix trie for one sorted partition of paths, using union-find.

Adjacent paths are connected by an edge weighted by the length of their longest common prefix (LCP).
Edges are processed in descending LCP order, and each merges two components under a branching node
at that depth.

A node that spans several partitions gets partial counts, which sum to its totals across partitions.
Only the partition where a node first appears counts it as a child and stores its text.
"""

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import attrgetter
from typing import NamedTuple

# A path encodes one step per turn: a hash of the role and text, followed by the text length.
HASH_BYTES, LENGTH_BYTES = 12, 4
STEP_BYTES = HASH_BYTES + LENGTH_BYTES
NODE_ID_BYTES = 16


class TriePath(NamedTuple):
    """A distinct path with its conversation count and the subtree totals from later turns."""

    path: bytes
    conv_id: int
    n_convs: int
    n_children: int
    more_leaves: int
    saved_chars: int


@dataclass(slots=True)
class Node:
    """A trie node for a ``depth``-step prefix. ``first`` indexes the first path containing it."""

    first: int
    depth: int
    conv_id: int
    n_convs: int = 0
    n_leaves: int = 0
    n_children: int = 0
    saved_chars: int = 0
    parent: "Node | None" = None
    name: bytes = b""
    is_open: bool = False


def common_prefix_length(a: bytes | None, b: bytes | None) -> int:
    """Return the number of leading steps two paths share, or -1 if either is None."""
    if a is None or b is None:
        return -1
    offset, limit = 0, min(len(a), len(b))
    while (
        offset < limit
        and a[offset : offset + STEP_BYTES] == b[offset : offset + STEP_BYTES]
    ):
        offset += STEP_BYTES
    return offset // STEP_BYTES


class Forest:
    """A partial trie of sorted ``trie_paths``, rooted at node ID ``stem`` at depth ``start``.

    ``before`` and ``after`` are the paths adjacent to this partition, or None if no further path on
    that side shares the stem.
    """

    def __init__(
        self,
        stem: bytes,
        start: int,
        trie_paths: Sequence[TriePath],
        before: bytes | None,
        after: bytes | None,
    ):
        self._paths = paths = [trie_path.path for trie_path in trie_paths]
        self._shared = [
            common_prefix_length(a, b) for a, b in pairwise([before, *paths, after])
        ]
        self._leaders = list(range(len(paths)))
        self._tops = []
        for i, (path, conv_id, n_convs, n_children, n_leaves, saved_chars) in enumerate(
            trie_paths
        ):
            depth = len(path) // STEP_BYTES
            n_leaves += self._shared[i + 1] < depth
            self._tops.append(
                Node(i, depth, conv_id, n_convs, n_leaves, n_children, saved_chars)
            )
        self._nodes = list(self._tops)
        for edge in sorted(range(1, len(paths)), key=lambda edge: -self._shared[edge]):
            self._unite(self._find(edge - 1), self._find(edge), self._shared[edge])
        self._raised(self._tops[0], 0)
        self._mark_open(self._nodes[0], self._shared[0])
        self._mark_open(self._nodes[len(paths) - 1], self._shared[-1])
        self._name_nodes(int.from_bytes(stem), start)

    def __iter__(self) -> Iterator[Node]:
        return iter(self._nodes)

    def _find(self, index: int) -> int:
        while (parent := self._leaders[index]) != index:
            self._leaders[index] = self._leaders[parent]
            index = parent
        return index

    def _unite(self, left: int, right: int, depth: int) -> None:
        """Merge two components under a branching node at ``depth``.

        Edges of equal depth are processed left to right, so only ``left`` can already be that high.
        """
        branch = self._tops[left] = self._raised(self._tops[left], depth)
        self._adopt(branch, self._raised(self._tops[right], depth + 1))
        self._leaders[right] = left

    def _raised(self, root: Node, depth: int) -> Node:
        """Add single-child ancestors above ``root`` up to ``depth`` and return the new root."""
        while root.depth > depth:
            self._nodes.append(parent := Node(root.first, root.depth - 1, root.conv_id))
            self._adopt(parent, root)
            root = parent
        return root

    def _adopt(self, parent: Node, child: Node) -> None:
        """Attach ``child``, whose subtree is complete, to ``parent`` and roll up its counts."""
        end = child.depth * STEP_BYTES
        text_length = int.from_bytes(self._paths[child.first][end - LENGTH_BYTES : end])
        starts_in_partition = child.depth > self._shared[child.first]
        child.saved_chars += (child.n_convs - starts_in_partition) * text_length
        child.parent = parent
        parent.conv_id = min(parent.conv_id, child.conv_id)
        parent.n_convs += child.n_convs
        parent.n_leaves += child.n_leaves
        parent.n_children += starts_in_partition
        parent.saved_chars += child.saved_chars

    def _mark_open(self, node: Node | None, shared_depth: int) -> None:
        while node:
            node.is_open |= node.depth <= shared_depth
            node = node.parent

    def _name_nodes(self, stem: int, start: int) -> None:
        """Assign node IDs (``stem`` XOR the SHA-256 of the node's steps) and make depths absolute.

        Hashes are computed incrementally, in one pass over each path.
        """
        self._nodes.sort(key=attrgetter("first", "depth"))
        for index, nodes in groupby(self._nodes, attrgetter("first")):
            hasher = hashlib.sha256(start.to_bytes(8))
            n_hashed = 0
            for node in nodes:
                hasher.update(
                    self._paths[index][n_hashed * STEP_BYTES : node.depth * STEP_BYTES]
                )
                prefix_hash = (
                    int.from_bytes(hasher.digest()[:NODE_ID_BYTES]) if node.depth else 0
                )
                node.name, n_hashed = (stem ^ prefix_hash).to_bytes(
                    NODE_ID_BYTES
                ), node.depth
                node.depth += start
