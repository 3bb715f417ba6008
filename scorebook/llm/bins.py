"""Best-fit-decreasing bin packing (Johnson, 1973) over a histogram of item sizes.

The best-fit bin for an item remains the best fit for other items of the same size for as long as they fit. These
items are placed in one step, which either exhausts that size or at least halves the bin's free space. The running
time therefore depends on the number of distinct sizes and bins, not on the number of items.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

# (free space, bin id)
Bin = tuple[int, int]


class _Node(NamedTuple):
    left: _Node | None
    key: Bin
    right: _Node | None
    height: int


def _height(tree: _Node | None) -> int:
    return tree.height if tree else 0


def _make_node(left: _Node | None, key: Bin, right: _Node | None) -> _Node:
    return _Node(left, key, right, 1 + max(_height(left), _height(right)))


def _rebalance(left: _Node | None, key: Bin, right: _Node | None) -> _Node:
    """Join two subtrees whose heights differ by at most two, applying a single or double rotation if unbalanced."""
    balance_factor = _height(left) - _height(right)
    if balance_factor > 1:
        outer, inner = left.left, left.right
        if _height(outer) >= _height(inner):
            return _make_node(outer, left.key, _make_node(inner, key, right))
        return _make_node(
            _make_node(outer, left.key, inner.left),
            inner.key,
            _make_node(inner.right, key, right),
        )
    if balance_factor < -1:
        inner, outer = right.left, right.right
        if _height(outer) >= _height(inner):
            return _make_node(_make_node(left, key, inner), right.key, outer)
        return _make_node(
            _make_node(left, key, inner.left),
            inner.key,
            _make_node(inner.right, right.key, outer),
        )
    return _make_node(left, key, right)


def _insert(tree: _Node | None, key: Bin) -> _Node:
    if not tree:
        return _make_node(None, key, None)
    if key < tree.key:
        return _rebalance(_insert(tree.left, key), tree.key, tree.right)
    return _rebalance(tree.left, tree.key, _insert(tree.right, key))


def _pop_best_fit(
    tree: _Node | None, required_space: int
) -> tuple[_Node | None, Bin | None]:
    if not tree:
        return None, None
    if tree.key[0] < required_space:
        right, best_fit = _pop_best_fit(tree.right, required_space)
        return _rebalance(tree.left, tree.key, right), best_fit
    left, best_fit = _pop_best_fit(tree.left, required_space)
    if best_fit:
        return _rebalance(left, tree.key, tree.right), best_fit
    right, successor = _pop_best_fit(tree.right, required_space)
    return _rebalance(left, successor, right) if successor else left, tree.key


class BinTree:
    """An AVL tree of bins, ordered by free space and then by bin id."""

    def __init__(self):
        self._root = None

    @property
    def height(self) -> int:
        return _height(self._root)

    def add(self, free_space: int, bin_id: int) -> None:
        self._root = _insert(self._root, (free_space, bin_id))

    def take_tightest(self, required_space: int) -> Bin | None:
        """Remove and return the first bin with at least ``required_space`` free, or None if there is no such bin."""
        self._root, best_fit = _pop_best_fit(self._root, required_space)
        return best_fit

    def take_emptiest(self) -> Bin:
        node = self._root
        while node.right:
            node = node.right
        return self.take_tightest(node.key[0])


def best_fit_decreasing(
    size_counts: Iterable[tuple[int, int]], capacity: int, max_bins: int | None = None
) -> Iterator[tuple[int, int]]:
    """Pack items given as (size, count) in descending size order, and yield (bin id, count) in the same order.

    Each item goes into the fullest bin that fits it, with ties broken by lowest id. A new bin opens only if none fits.
    An oversized item gets its own bin. Once ``max_bins`` are open, items that do not fit go into the emptiest bin.
    """
    bins, num_bins = BinTree(), 0
    for size, remaining in size_counts:
        while remaining:
            best_fit = bins.take_tightest(size)
            if not best_fit and num_bins != max_bins:
                best_fit = (capacity, num_bins)
                num_bins = num_bins + 1
            free_space, bin_id = best_fit or bins.take_emptiest()
            num_placed = min(max(free_space // size, 1), remaining)
            bins.add(free_space - num_placed * size, bin_id)
            remaining -= num_placed
            yield bin_id, num_placed


def balanced_capacity(
    size_counts: Iterable[tuple[int, int]], total_size: int, num_bins: int
) -> int:
    """Return the average load per bin, after assigning each item larger than that average to its own bin."""
    for size, count in size_counts:
        if size * num_bins <= total_size:
            break
        total_size = total_size - size * count
        num_bins = num_bins - count
    return total_size // num_bins
