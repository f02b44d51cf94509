"""A compressed radix (Patricia) trie that tracks the canonical id of each distinct byte string."""

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Approximate Python memory overhead of the nodes for one key, excluding the key's bytes.
_NODE_BYTES = 400


class Claim(NamedTuple):
    """Per-key aggregate: the minimum id, the row count for that id, and the total row count."""

    owner: int | None
    owner_rows: int
    rows: int

    def joined(self, other: "Claim") -> "Claim":
        """Merge two aggregates, keeping the smaller id. Null ids sort last."""
        if self.owner == other.owner:
            return Claim(
                self.owner, self.owner_rows + other.owner_rows, self.rows + other.rows
            )
        canonical = min(
            self, other, key=lambda claim: (claim.owner is None, claim.owner)
        )
        return canonical._replace(rows=self.rows + other.rows)


class _Node:
    __slots__ = ("label", "children", "claim")

    def __init__(
        self, label: bytes, children: dict[int, "_Node"], claim: Claim | None
    ) -> None:
        self.label = label
        self.children = children
        self.claim = claim


class RadixTrie:
    """Prefix-compressed map of full byte-string keys, with a ``Claim`` on each terminal node.

    Keys are partitioned into subtrees by their first byte, and each subtree is spilled as a unit.
    """

    def __init__(self) -> None:
        self.size = 0
        self._subtrees: dict[bytes, _Node] = {}
        self._sizes: Counter[bytes] = Counter()

    def insert(self, key: bytes, claim: Claim) -> None:
        first_byte = key[:1]
        if first_byte not in self._subtrees:
            self._subtrees[first_byte] = _Node(first_byte, {}, None)
        node = self._subtrees[first_byte]
        depth = len(first_byte)
        while depth < len(key):
            child = node.children.get(key[depth])
            if child is None:
                child = node.children[key[depth]] = _Node(key[depth:], {}, None)
                self._sizes[first_byte] += len(child.label) + _NODE_BYTES
                self.size += len(child.label) + _NODE_BYTES
            elif not key.startswith(child.label, depth):
                _split_node(
                    child, _common_prefix_length(child.label, memoryview(key)[depth:])
                )
            node, depth = child, depth + len(child.label)
        node.claim = claim if node.claim is None else node.claim.joined(claim)

    def spill(self, down_to: int | None = None) -> Iterator[tuple[bytes, Claim]]:
        """Evict subtrees, largest first, and yield their entries.

        Stops once at most ``down_to`` bytes remain, or evicts everything if ``down_to`` is None.
        """
        for first_byte in sorted(
            self._subtrees, key=self._sizes.__getitem__, reverse=True
        ):
            if down_to is not None and self.size <= down_to:
                return
            self.size -= self._sizes.pop(first_byte, 0)
            yield from _iter_entries(self._subtrees.pop(first_byte))


def _split_node(node: _Node, length: int) -> None:
    """Split a node's label after ``length`` bytes, moving its children and claim to a new child."""
    child = _Node(node.label[length:], node.children, node.claim)
    node.label, node.children, node.claim = (
        node.label[:length],
        {child.label[0]: child},
        None,
    )


def _common_prefix_length(left: bytes, right: memoryview) -> int:
    length = min(len(left), len(right))
    mismatches = np.frombuffer(left, np.uint8, length) != np.frombuffer(
        right, np.uint8, length
    )
    first_mismatch = int(mismatches.argmax())
    return first_mismatch if mismatches[first_mismatch] else length


def _iter_entries(root: _Node) -> Iterator[tuple[bytes, Claim]]:
    stack = [(b"", root)]
    while stack:
        prefix, node = stack.pop()
        key = prefix + node.label
        if node.claim is not None:
            yield key, node.claim
        stack += [(key, child) for child in node.children.values()]
