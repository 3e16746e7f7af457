"""Set similarity joins using dual-tree traversal of signature trees."""

from collections import Counter
from collections.abc import Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa


class _Node:
    """A tree node storing the OR of its sets' bitmaps, their size range and maximum popcount.

    ``member`` is a representative label if all its sets are known to be connected, otherwise None.
    """

    __slots__ = (
        "bitmap",
        "smallest",
        "largest",
        "most_bits",
        "count",
        "children",
        "member",
    )

    def __init__(
        self, bitmap, smallest, largest, most_bits, count, children=(), member=None
    ):
        self.bitmap = bitmap
        self.smallest = smallest
        self.largest = largest
        self.most_bits = most_bits
        self.count = count
        self.children = children
        self.member = member


def _build_tree(leaves: Sequence[_Node]) -> _Node:
    if len(leaves) == 1:
        return leaves[0]
    left = _build_tree(leaves[: len(leaves) // 2])
    right = _build_tree(leaves[len(leaves) // 2 :])
    return _Node(
        left.bitmap | right.bitmap,
        min(left.smallest, right.smallest),
        max(left.largest, right.largest),
        max(left.most_bits, right.most_bits),
        len(leaves),
        (left, right),
    )


def _build_bitmaps(sets: Sequence[np.ndarray]) -> list[int]:
    """Build bitmaps with a bit per token shared by two or more sets, so leaf overlaps are exact."""
    tokens = np.sort(np.concatenate(sets))
    duplicates = tokens[1:][tokens[1:] == tokens[:-1]]
    if not len(duplicates):
        return [0] * len(sets)
    shared_tokens = duplicates[
        np.concatenate([[True], duplicates[1:] != duplicates[:-1]])
    ]
    bitmaps = []
    for token_set in sets:
        positions = np.minimum(
            np.searchsorted(shared_tokens, token_set), len(shared_tokens) - 1
        )
        bits = np.zeros(len(shared_tokens), bool)
        bits[positions[shared_tokens[positions] == token_set]] = True
        bitmaps.append(int.from_bytes(np.packbits(bits).tobytes(), "big"))
    return bitmaps


class SignatureJoin:
    """Finds connected components of sets whose Jaccard similarity meets a threshold.

    Sets with the same value in ``labels`` start out connected. A pair of nodes is pruned if the
    upper bound on its overlap is too small or all its sets are already connected, so a large
    cluster of duplicates takes about one comparison per set.
    """

    LINK = pa.struct([("node", pa.int64()), ("parent", pa.int64())])

    def __init__(
        self, sets: Sequence[np.ndarray], labels: Sequence[int], threshold: Fraction
    ):
        self._part = threshold.numerator
        self._whole = threshold.denominator
        self._parent = {label: label for label in labels}
        self._class_sizes = Counter(labels)
        self._leaves = [
            _Node(
                bitmap,
                len(token_set),
                len(token_set),
                bitmap.bit_count(),
                1,
                member=label,
            )
            for token_set, bitmap, label in zip(sets, _build_bitmaps(sets), labels)
        ]
        self.pairs_visited = 0

    def link_within(self, indices: Sequence[int]) -> None:
        """Link similar sets among those at ``indices`` (a self-join)."""
        if root := self._tree_of(indices):
            self._within(root)

    def link_between(
        self, left_indices: Sequence[int], right_indices: Sequence[int]
    ) -> None:
        """Link the sets at ``left_indices`` to similar sets at ``right_indices``."""
        if (left := self._tree_of(left_indices)) and (
            right := self._tree_of(right_indices)
        ):
            self._between(left, right)

    def links(self) -> list[tuple[int, int]]:
        """Return each non-root label paired with the smallest label in its component."""
        return [
            (label, root)
            for label in self._parent
            if (root := self._root(label)) != label
        ]

    def _tree_of(self, indices: Sequence[int]) -> _Node | None:
        """Build a tree with leaves grouped by initial component, then by size bucket and bitmap."""
        leaves = [
            leaf
            for leaf in map(self._leaves.__getitem__, indices)
            if leaf.most_bits
            and leaf.most_bits * self._whole >= leaf.smallest * self._part
        ]
        leaves.sort(
            key=lambda leaf: (
                (0, leaf.member) if self._class_sizes[leaf.member] > 1 else (1, 0),
                (leaf.smallest**4).bit_length(),
                leaf.bitmap,
            )
        )
        return _build_tree(leaves) if leaves else None

    def _root(self, label: int) -> int:
        parent = self._parent
        while parent[label] != label:
            parent[label] = label = parent[parent[label]]
        return label

    def _class_of(self, node: _Node) -> int | None:
        if node.member is None:
            left, right = node.children
            label = self._class_of(left)
            if label is None or label != self._class_of(right):
                return None
            node.member = label
        return self._root(node.member)

    def _within(self, node: _Node) -> None:
        if self._class_of(node) is None:
            for child in node.children:
                self._within(child)
            self._between(*node.children)

    def _between(self, left: _Node, right: _Node) -> None:
        self.pairs_visited += 1
        if not self._may_link(left, right):
            return
        label = self._class_of(left)
        if label is not None and label == self._class_of(right):
            return
        if left.count < right.count:
            left, right = right, left
        if left.children:
            for child in left.children:
                self._between(child, right)
        else:
            self._link(left, right)

    def _link(self, left: _Node, right: _Node) -> None:
        smaller, larger = sorted([self._root(left.member), self._root(right.member)])
        self._parent[larger] = smaller

    def _may_link(self, left: _Node, right: _Node) -> bool:
        """Return whether two nodes could contain a similar pair. The check is exact for leaves.

        Sets of sizes a and b meet threshold t if overlap * (1 + t) >= t * (a + b).
        """
        num, denom = self._part, self._whole
        if (
            min(left.largest, right.largest) * denom
            < max(left.smallest, right.smallest) * num
        ):
            return False
        required = num * (left.smallest + right.smallest)
        return (
            min(left.most_bits, right.most_bits) * (num + denom) >= required
            and (left.bitmap & right.bitmap).bit_count() * (num + denom) >= required
        )


class PairJoin(SignatureJoin):
    """A ``SignatureJoin`` that lists pairs instead of merging components, so none is skipped."""

    LINK = pa.struct([*SignatureJoin.LINK, ("similarity", pa.float64())])

    def __init__(
        self, sets: Sequence[np.ndarray], labels: Sequence[int], threshold: Fraction
    ):
        super().__init__(sets, labels, threshold)
        self._pairs: list[tuple[int, int, float]] = []

    def links(self) -> list[tuple[int, int, float]]:
        """Return (larger label, smaller label, Jaccard similarity) for each similar pair."""
        return self._pairs

    def _link(self, left: _Node, right: _Node) -> None:
        overlap = (left.bitmap & right.bitmap).bit_count()
        smaller, larger = sorted([left.member, right.member])
        self._pairs.append(
            (larger, smaller, overlap / (left.smallest + right.smallest - overlap))
        )
