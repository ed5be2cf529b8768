"""Best-fit-decreasing bin packing for a bounded list of item sizes within a single task."""

from collections.abc import Sequence
from typing import NamedTuple

Key = tuple[int, int]


class _Node(NamedTuple):
    """A node of an AVL tree; an empty tree is None."""

    left: "_Node | None"
    key: Key
    right: "_Node | None"
    height: int


def _height(tree: _Node | None) -> int:
    return tree.height if tree else 0


def _make_node(left: _Node | None, key: Key, right: _Node | None) -> _Node:
    return _Node(left, key, right, max(_height(left), _height(right)) + 1)


def _rebalance(left: _Node | None, key: Key, right: _Node | None) -> _Node:
    """Join two subtrees whose heights differ by at most two, applying a single or double rotation if needed."""
    balance_factor = _height(left) - _height(right)
    if balance_factor > 1:
        inner = left.right
        if _height(inner) <= _height(left.left):
            return _make_node(left.left, left.key, _make_node(inner, key, right))
        return _make_node(
            _make_node(left.left, left.key, inner.left),
            inner.key,
            _make_node(inner.right, key, right),
        )
    if balance_factor < -1:
        inner = right.left
        if _height(inner) <= _height(right.right):
            return _make_node(_make_node(left, key, inner), right.key, right.right)
        return _make_node(
            _make_node(left, key, inner.left),
            inner.key,
            _make_node(inner.right, right.key, right.right),
        )
    return _make_node(left, key, right)


def _insert(tree: _Node | None, key: Key) -> _Node:
    if tree is None:
        return _Node(None, key, None, 1)
    if key < tree.key:
        return _rebalance(_insert(tree.left, key), tree.key, tree.right)
    return _rebalance(tree.left, tree.key, _insert(tree.right, key))


def _pop_ceiling(
    tree: _Node | None, lower_bound: Key
) -> tuple[Key | None, _Node | None]:
    """Return the smallest key >= ``lower_bound`` (or None) and the tree with that key removed."""
    if tree is None:
        return None, None
    if tree.key < lower_bound:
        ceiling, right = _pop_ceiling(tree.right, lower_bound)
        return ceiling, _rebalance(tree.left, tree.key, right) if ceiling else tree
    ceiling, left = _pop_ceiling(tree.left, lower_bound)
    if ceiling:
        return ceiling, _rebalance(left, tree.key, tree.right)
    successor, right = _pop_ceiling(tree.right, lower_bound)
    return tree.key, _rebalance(tree.left, successor, right) if successor else tree.left


def best_fit(sizes: Sequence[int], capacity: int) -> list[int]:
    """Return the bin ID of each item, given ``sizes`` in descending order. Bins are numbered in creation order.

    Each item goes into the bin with the least free space that fits it, with ties broken by lowest bin ID. If none
    fits, a new bin is opened. An item larger than ``capacity`` gets its own bin.
    """
    free_space_tree, num_bins, bin_ids = None, 0, []
    for size in sizes:
        best_bin, free_space_tree = _pop_ceiling(free_space_tree, (size, 0))
        free_space, bin_id = best_bin or (capacity, num_bins)
        num_bins += best_bin is None
        bin_ids.append(bin_id)
        if free_space - size >= sizes[-1]:
            free_space_tree = _insert(free_space_tree, (free_space - size, bin_id))
    return bin_ids


def fit_into(sizes: Sequence[int], count: int) -> list[int]:
    """Balance items across at most ``count`` bins by running :func:`best_fit` with a near-minimal capacity.

    Items larger than an even share get their own bins first, so they do not inflate the capacity of the others.
    """
    num_oversized, remaining_size = 0, sum(sizes)
    while (
        num_oversized < min(count - 1, len(sizes))
        and sizes[num_oversized] * (count - num_oversized) > remaining_size
    ):
        remaining_size -= sizes[num_oversized]
        num_oversized += 1
    capacity = -(-remaining_size // (count - num_oversized))
    step = capacity // 4096 + 1
    while (
        max(bin_ids := best_fit(sizes[num_oversized:], capacity), default=0)
        >= count - num_oversized
    ):
        capacity = capacity + step
        step = step + step // 2 + 1
    return [*range(num_oversized), *(num_oversized + bin_id for bin_id in bin_ids)]
