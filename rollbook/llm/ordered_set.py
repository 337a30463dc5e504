"""A balanced binary search tree for finding the smallest key at or above a lower bound."""

from dataclasses import dataclass
from random import Random


@dataclass(slots=True)
class _Node:
    key: tuple
    priority: float
    left: "_Node | None" = None
    right: "_Node | None" = None


class OrderedSet:
    """A treap of distinct tuples. Random priorities give logarithmic expected depth for any insertion order."""

    def __init__(self):
        self._root: _Node | None = None
        self._chance = Random(0)

    def add(self, key: tuple) -> None:
        """Insert `key`, which must not already be present."""
        left, right = _split(self._root, key)
        self._root = _merge_treaps(
            _merge_treaps(left, _Node(key, self._chance.random())), right
        )

    def pop_at_least(self, lower_bound: tuple) -> tuple | None:
        """Remove and return the smallest key >= `lower_bound`, or return None if there is no such key."""
        left, right = _split(self._root, lower_bound)
        key, right = _pop_min(right) if right else (None, None)
        self._root = _merge_treaps(left, right)
        return key


def _split(node: _Node | None, pivot: tuple) -> tuple[_Node | None, _Node | None]:
    """Split a treap into one with keys < `pivot` and one with keys >= `pivot`."""
    if node is None:
        return None, None
    if node.key < pivot:
        node.right, right = _split(node.right, pivot)
        return node, right
    left, node.left = _split(node.left, pivot)
    return left, node


def _merge_treaps(left: _Node | None, right: _Node | None) -> _Node | None:
    if left is None or right is None:
        return left or right
    if left.priority > right.priority:
        left.right = _merge_treaps(left.right, right)
        return left
    right.left = _merge_treaps(left, right.left)
    return right


def _pop_min(node: _Node) -> tuple[tuple, _Node | None]:
    if node.left is None:
        return node.key, node.right
    key, node.left = _pop_min(node.left)
    return key, node
