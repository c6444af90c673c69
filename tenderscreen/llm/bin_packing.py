"""Best-fit-decreasing bin packing on a histogram of sizes, with the bins stored in an AVL tree.

Once chosen, a bin remains the best fit for further items of the same size until they no longer fit.
Equal-sized items are therefore assigned in bulk, with exactly the same result as assigning them one
by one. Runtime scales with the number of distinct sizes and bins, not the number of items.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple


class Bin(NamedTuple):
    """A bin, ordered by remaining capacity (``room``) and then by ``number``."""

    room: int
    number: int


class BinAssignment(NamedTuple):
    """An assignment of the next ``items`` items, in decreasing size order, to one ``bin``."""

    bin: int
    items: int


def best_fit_decreasing(
    histogram: Mapping[int, int],
    capacity: int,
    max_bins: int | None = None,
    loads: Sequence[int] = (),
) -> Iterator[BinAssignment]:
    """Assign each item, largest first, to the bin with the least remaining capacity that fits it.

    If no bin fits, a new one is opened; an item that exceeds the capacity gets its own bin. Once
    ``max_bins`` is reached, the least-loaded bin is overfilled instead. ``loads`` gives the initial
    loads of any bins that are already open.
    """
    tree, num_bins = None, len(loads)
    for index, load in enumerate(loads):
        tree = insert(tree, Bin(capacity - load, index))
    for size, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            target_bin = find_best_fit(tree, size)
            if target_bin is None and (max_bins is None or num_bins < max_bins):
                target_bin = Bin(capacity, num_bins)
                num_bins = num_bins + 1
            else:
                target_bin = target_bin or find_max_bin(tree)
                tree = remove(tree, target_bin)
            count = min(max(target_bin.room // size, 1), remaining)
            tree = insert(tree, Bin(target_bin.room - count * size, target_bin.number))
            remaining -= count
            yield BinAssignment(target_bin.number, count)


def compute_balanced_capacity(histogram: Mapping[int, int], num_bins: int) -> int:
    """Return the average load per bin, after giving each item above that average its own bin."""
    total = sum(size * count for size, count in histogram.items())
    for size, count in sorted(histogram.items(), reverse=True):
        if size * num_bins <= total:
            break
        total = total - size * count
        num_bins = num_bins - count
    return total // num_bins


class AvlNode(NamedTuple):
    """A node of an AVL tree of bins. None represents the empty tree."""

    left: AvlNode | None
    bin: Bin
    right: AvlNode | None
    height: int


def find_best_fit(tree: AvlNode | None, size: int) -> Bin | None:
    """Return the bin with the least remaining capacity that fits ``size``, or None."""
    best = None
    while tree:
        best, tree = (
            (tree.bin, tree.left) if tree.bin.room >= size else (best, tree.right)
        )
    return best


def find_max_bin(tree: AvlNode) -> Bin:
    """Return the bin with the most remaining capacity."""
    return find_max_bin(tree.right) if tree.right else tree.bin


def insert(tree: AvlNode | None, new_bin: Bin) -> AvlNode:
    """Return a new tree with ``new_bin`` inserted."""
    if tree is None:
        return _make_node(None, new_bin, None)
    if new_bin < tree.bin:
        return _rebalance(insert(tree.left, new_bin), tree.bin, tree.right)
    return _rebalance(tree.left, tree.bin, insert(tree.right, new_bin))


def remove(tree: AvlNode, target_bin: Bin) -> AvlNode | None:
    """Return a new tree without ``target_bin``, which must be present."""
    if target_bin < tree.bin:
        return _rebalance(remove(tree.left, target_bin), tree.bin, tree.right)
    if target_bin > tree.bin:
        return _rebalance(tree.left, tree.bin, remove(tree.right, target_bin))
    if tree.left is None:
        return tree.right
    predecessor = find_max_bin(tree.left)
    return _rebalance(remove(tree.left, predecessor), predecessor, tree.right)


def _height(tree: AvlNode | None) -> int:
    return tree.height if tree else 0


def _make_node(left: AvlNode | None, root_bin: Bin, right: AvlNode | None) -> AvlNode:
    return AvlNode(left, root_bin, right, max(_height(left), _height(right)) + 1)


def _rebalance(left: AvlNode | None, root_bin: Bin, right: AvlNode | None) -> AvlNode:
    """Join subtrees whose heights differ by at most two, rotating once or twice if unbalanced."""
    if _height(left) > _height(right) + 1:
        if _height(left.right) > _height(left.left):
            left = _rotate_left(left)
        return _rotate_right(_make_node(left, root_bin, right))
    if _height(right) > _height(left) + 1:
        if _height(right.left) > _height(right.right):
            right = _rotate_right(right)
        return _rotate_left(_make_node(left, root_bin, right))
    return _make_node(left, root_bin, right)


def _rotate_left(tree: AvlNode) -> AvlNode:
    return _make_node(
        _make_node(tree.left, tree.bin, tree.right.left),
        tree.right.bin,
        tree.right.right,
    )


def _rotate_right(tree: AvlNode) -> AvlNode:
    return _make_node(
        tree.left.left, tree.left.bin, _make_node(tree.left.right, tree.bin, tree.right)
    )
