"""Jaccard similarity join between two tiles of sets, using dual-tree traversal of signature trees.

Each leaf represents one set as a bitmap over the shingles common to both tiles. An internal node
stores the OR of its children's bitmaps and bounds on their sizes. The AND of two nodes' bitmaps
gives an upper bound on the overlap of any two sets in their subtrees, so node pairs whose bound is
too low are pruned. For two leaves, the bound is the exact overlap.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from fevertrace.llm.arrays import (
    from_list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)

FAN_OUT = 4
# Node pairs are tested in batches whose bitmaps hold about this many 64-bit words.
WORDS_PER_BATCH = 2**17
CHILD_PAIRS = np.indices((FAN_OUT, FAN_OUT)).reshape(2, -1)


@dataclass(frozen=True)
class Level:
    """The nodes at one level of a signature tree, with bounds on the sets in each node's subtree.

    ``min_size`` is the smallest set size, and ``max_shared`` is the largest size excluding shingles
    unique to one set. ``met_in`` is a bitmap of the earlier blocks that contain all of those sets.
    """

    bitmaps: np.ndarray
    min_size: np.ndarray
    max_shared: np.ndarray
    met_in: np.ndarray

    def __len__(self) -> int:
        return len(self.min_size)

    def take(self, indices: np.ndarray) -> "Level":
        """Select the nodes at the given indices, in that order."""
        return Level(
            self.bitmaps[indices],
            self.min_size[indices],
            self.max_shared[indices],
            self.met_in[indices],
        )

    def parents(self) -> "Level":
        """Build the parent level by merging each group of ``FAN_OUT`` consecutive nodes."""
        child_starts = np.arange(0, len(self), FAN_OUT)
        return Level(
            np.bitwise_or.reduceat(self.bitmaps, child_starts),
            np.minimum.reduceat(self.min_size, child_starts),
            np.maximum.reduceat(self.max_shared, child_starts),
            np.bitwise_and.reduceat(self.met_in, child_starts),
        )


def link_tiles(
    sets: pa.RecordBatch, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of the left and right set pairs that meet the Jaccard threshold.

    If there are no right sets, self-join the left sets and return each pair once. Pairs that share
    an earlier block are skipped, since that block handles them. A set has ``size`` shingles, of
    which ``shared`` are encoded as ``tokens``; ``weights`` gives the shingle count of each token.
    """
    is_right = sets["is_right"].to_numpy(zero_copy_only=False)
    leaves, leaf_order = _build_leaves(sets, is_right)
    left = leaf_order[~is_right[leaf_order]]
    right = leaf_order[is_right[leaf_order]]
    if len(right) == 0:
        right = left
    height = 0
    while FAN_OUT**height < max(len(left), len(right)):
        height += 1
    left_tree = _build_tree(leaves.take(left), height)
    right_tree = left_tree if right is left else _build_tree(leaves.take(right), height)
    matches = [np.empty((2, 0), np.int64), *_traverse(left_tree, right_tree, threshold)]
    left_indices, right_indices = np.concatenate(matches, axis=1)
    return left[left_indices], right[right_indices]


def _build_leaves(
    sets: pa.RecordBatch, is_right: np.ndarray
) -> tuple[Level, np.ndarray]:
    """Return one leaf per set and a sort order that clusters similar sets together."""
    tokens, offsets = from_list_array(sets["tokens"])
    weights, _ = from_list_array(sets["weights"])
    set_indices = lengths_to_parent_indices(np.diff(offsets))
    _, first_indices, token_ids, n_sets = np.unique(
        tokens, return_index=True, return_inverse=True, return_counts=True
    )
    n_right = np.bincount(token_ids, is_right[set_indices])
    can_overlap = (0 < n_right) & (n_right < n_sets) if is_right.any() else n_sets > 1
    bit_widths = weights[first_indices] * can_overlap
    bits = concat_ranges(
        lengths_to_offsets(bit_widths)[token_ids], bit_widths[token_ids]
    )
    bitmaps = _build_bitmaps(
        len(sets), np.repeat(set_indices, bit_widths[token_ids]), bits
    )

    earlier_blocks, block_offsets = from_list_array(sets["earlier_blocks"])
    block_bits = np.unique(earlier_blocks, return_inverse=True)[1]
    block_bitmaps = _build_bitmaps(
        len(sets), lengths_to_parent_indices(np.diff(block_offsets)), block_bits
    )

    sizes, n_shared = (
        sets[name].to_numpy().astype(np.int64) for name in ("size", "shared")
    )
    min_hashes = np.minimum.reduceat(tokens, offsets[:-1])
    leaf_order = np.lexsort((n_shared, sizes, block_bitmaps[:, 0], min_hashes))
    return Level(bitmaps, sizes, n_shared, block_bitmaps), leaf_order


def _build_bitmaps(n_rows: int, rows: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Build one bitmap per row with the given bits set. Each (row, bit) pair must be unique."""
    n_words = bits.max(initial=0) // 64 + 1
    words = np.zeros(n_rows * n_words, np.uint64)
    np.add.at(
        words,
        rows * n_words + (bits >> 6),
        np.uint64(1) << (bits & 63).astype(np.uint64),
    )
    return words.reshape(n_rows, n_words)


def _build_tree(leaves: Level, height: int) -> list[Level]:
    levels = [leaves]
    for _ in range(height):
        levels.append(levels[-1].parents())
    return levels


def _traverse(
    left: list[Level], right: list[Level], threshold: Fraction
) -> Iterator[np.ndarray]:
    """Yield batches of matching leaf pairs, going depth-first to bound the pending node pairs."""
    batch_size = max(WORDS_PER_BATCH // left[0].bitmaps.shape[1], 1)
    stack = [(len(left) - 1, np.zeros((2, 1), np.int64))]
    while stack:
        height, pairs = stack.pop()
        pairs = pairs[:, may_link(left[height], right[height], pairs, threshold)]
        if height == 0:
            yield pairs
            continue
        height -= 1
        children = (pairs[:, :, None] * FAN_OUT + CHILD_PAIRS[:, None, :]).reshape(
            2, -1
        )
        left_indices, right_indices = children
        is_valid = (left_indices < len(left[height])) & (
            right_indices < len(right[height])
        )
        if left is right:
            is_valid &= (
                left_indices <= right_indices
                if height
                else left_indices < right_indices
            )
        children = children[:, is_valid]
        batch_starts = range(0, children.shape[1], batch_size)
        stack += [
            (height, children[:, start : start + batch_size]) for start in batch_starts
        ]


def may_link(
    left: Level, right: Level, pairs: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return a mask of the node pairs whose Jaccard upper bound meets the threshold.

    Pairs already covered by an earlier block are excluded.
    """
    left_nodes = left.take(pairs[0])
    right_nodes = right.take(pairs[1])
    n_common_bits = np.bitwise_count(left_nodes.bitmaps & right_nodes.bitmaps).sum(
        axis=1, dtype=np.int64
    )
    max_overlap = np.minimum(
        n_common_bits, np.minimum(left_nodes.max_shared, right_nodes.max_shared)
    )
    union_size = (
        np.maximum(left_nodes.min_size, max_overlap)
        + np.maximum(right_nodes.min_size, max_overlap)
        - max_overlap
    )
    meets_threshold = (
        max_overlap * threshold.denominator >= union_size * threshold.numerator
    )
    return meets_threshold & ~(left_nodes.met_in & right_nodes.met_in).any(axis=1)
