"""Best-fit-decreasing bin packing over a size histogram, with bins indexed in an AVL tree."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple


class Bin(NamedTuple):
    """A bin, ordered by remaining capacity (``room``) and then by index (``number``)."""

    room: int
    number: int


@dataclass(slots=True)
class _Node:
    bin: Bin
    left: "_Node | None" = None
    right: "_Node | None" = None
    height: int = 1


class BinTree:
    """An AVL tree of bins. All operations are O(log n) in the number of bins."""

    def __init__(self) -> None:
        self._root: _Node | None = None

    @property
    def height(self) -> int:
        """The number of nodes on the longest path from the root."""
        return _height(self._root)

    def add(self, bin_: Bin) -> None:
        """Insert a bin into the tree."""
        self._root = _insert(self._root, bin_)

    def remove(self, bin_: Bin) -> None:
        """Remove a bin, which must be present in the tree."""
        self._root = _delete(self._root, bin_)

    def tightest(self, size: int) -> Bin | None:
        """Return the bin with the least remaining capacity that fits ``size``, or None."""
        node, best_fit = self._root, None
        while node:
            if node.bin.room >= size:
                best_fit, node = node.bin, node.left
            else:
                node = node.right
        return best_fit

    def roomiest(self) -> Bin:
        """Return the bin with the most remaining capacity. The tree must not be empty."""
        node = self._root
        while node.right:
            node = node.right
        return node.bin


def best_fit_decreasing(
    histogram: Iterable[tuple[int, int]], capacity: int, max_bins: int | None = None
) -> Iterator[tuple[int, int, int]]:
    """Pack ``(size, count)`` entries into bins numbered from 0.

    Sizes must be positive and in descending order. Yields ``(entry_index, count, bin_number)`` in
    item order. Each item goes to its best-fit bin, or to a new bin if none fits; an oversized item
    gets a bin of its own. Once ``max_bins`` is reached, an item that does not fit overfills the
    least-loaded bin.

    A bin remains the best fit for items of the same size until it is full, so equal-sized items
    are placed in bulk rather than with one iteration per item.
    """
    bins, n_bins = BinTree(), 0
    for entry_index, (size, count) in enumerate(histogram):
        while count:
            target_bin = bins.tightest(size)
            if target_bin is None and n_bins != max_bins:
                target_bin = Bin(capacity, n_bins)
                n_bins = n_bins + 1
            else:
                target_bin = target_bin or bins.roomiest()
                bins.remove(target_bin)
            n_placed = min(count, max(target_bin.room // size, 1))
            bins.add(Bin(target_bin.room - n_placed * size, target_bin.number))
            count -= n_placed
            yield entry_index, n_placed, target_bin.number


def compute_balanced_capacity(
    histogram: list[tuple[int, int]], n_bins: int, total: int | None = None
) -> int:
    """Return the mean load of the remaining bins after giving each item above that mean its own bin.

    If the ``total`` size of all items is given, only the first ``n_bins`` entries are needed.
    """
    remaining_size = (
        sum(size * count for size, count in histogram) if total is None else total
    )
    for size, count in histogram:
        if size * n_bins <= remaining_size:
            break
        remaining_size = remaining_size - size * count
        n_bins = n_bins - count
    return -(-remaining_size // n_bins)


def _height(node: _Node | None) -> int:
    return node.height if node else 0


def _insert(node: _Node | None, key: Bin) -> _Node:
    if node is None:
        return _Node(key)
    if key < node.bin:
        return _rebalance(node.bin, _insert(node.left, key), node.right)
    return _rebalance(node.bin, node.left, _insert(node.right, key))


def _delete(node: _Node, key: Bin) -> _Node | None:
    if key < node.bin:
        return _rebalance(node.bin, _delete(node.left, key), node.right)
    if key > node.bin:
        return _rebalance(node.bin, node.left, _delete(node.right, key))
    if node.right is None:
        return node.left
    successor = node.right
    while successor.left:
        successor = successor.left
    return _rebalance(successor.bin, node.left, _delete(node.right, successor.bin))


def _rebalance(key: Bin, left: _Node | None, right: _Node | None) -> _Node:
    """Build a node from subtrees whose heights differ by at most two, rotating if unbalanced."""
    if _height(left) > _height(right) + 1:
        if _height(left.left) >= _height(left.right):
            return _make_node(left.bin, left.left, _make_node(key, left.right, right))
        pivot = left.right
        return _make_node(
            pivot.bin,
            _make_node(left.bin, left.left, pivot.left),
            _make_node(key, pivot.right, right),
        )
    if _height(right) > _height(left) + 1:
        if _height(right.right) >= _height(right.left):
            return _make_node(right.bin, _make_node(key, left, right.left), right.right)
        pivot = right.left
        new_right = _make_node(right.bin, pivot.right, right.right)
        return _make_node(pivot.bin, _make_node(key, left, pivot.left), new_right)
    return _make_node(key, left, right)


def _make_node(key: Bin, left: _Node | None, right: _Node | None) -> _Node:
    return _Node(key, left, right, max(_height(left), _height(right)) + 1)
