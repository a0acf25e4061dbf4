"""An R-tree over count vectors that generates candidate pairs for a set similarity join.

Each set's tokens are hashed into buckets and counted. Two sets share at most the smaller count in each bucket, so
the sum of element-wise minima bounds their overlap. The same sum over the upper corners of two bounding boxes
bounds it for all sets inside (Zhang et al., "A Transformation-Based Framework for KNN Set Similarity Search", 2020).
"""

from fractions import Fraction
from typing import NamedTuple

import numpy as np

FAN_OUT = 8
_PAIR_BATCH_SIZE = 1 << 13


class Boxes(NamedTuple):
    """Bounding boxes for one tree level: each node's upper corner and the min and max set size in its subtree."""

    corners: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray

    def parents(self) -> "Boxes":
        starts = np.arange(0, len(self.corners), FAN_OUT)
        corners, largest = (
            np.maximum.reduceat(values, starts)
            for values in (self.corners, self.largest)
        )
        return Boxes(corners, np.minimum.reduceat(self.smallest, starts), largest)


def meets_jaccard_threshold(
    overlap: np.ndarray, summed_sizes: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return whether the Jaccard similarity is at least `threshold`, using integer arithmetic."""
    return (
        overlap * threshold.denominator
        >= (summed_sizes - overlap) * threshold.numerator
    )


def candidate_pairs(
    left: np.ndarray, right: np.ndarray | None, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of count vector pairs whose Jaccard upper bound is at least `threshold`.

    If `right` is None, self-join `left` and return each pair once. Both trees are traversed together, level by
    level, pruning node pairs that cannot meet the threshold.
    """
    other = left if right is None else right
    height = 1
    while FAN_OUT**height < max(len(left), len(other)):
        height += 1
    left_order, left_levels = _bulk_load(left, height)
    right_order, right_levels = (
        (left_order, left_levels) if right is None else _bulk_load(right, height)
    )
    left_nodes = right_nodes = np.zeros(1, np.int64)
    left_offsets, right_offsets = np.divmod(np.arange(FAN_OUT**2), FAN_OUT)
    for depth, (left_boxes, right_boxes) in enumerate(
        zip(left_levels, right_levels, strict=True), start=1
    ):
        left_nodes = (left_nodes[:, None] * FAN_OUT + left_offsets).ravel()
        right_nodes = (right_nodes[:, None] * FAN_OUT + right_offsets).ravel()
        is_valid = (left_nodes < len(left_boxes.corners)) & (
            right_nodes < len(right_boxes.corners)
        )
        if right is None:
            is_valid &= (
                left_nodes < right_nodes
                if depth == height
                else left_nodes <= right_nodes
            )
        left_nodes = left_nodes[is_valid]
        right_nodes = right_nodes[is_valid]
        min_summed_sizes = (
            left_boxes.smallest[left_nodes] + right_boxes.smallest[right_nodes]
        )
        is_candidate = meets_jaccard_threshold(
            _overlap_bound(left_boxes, left_nodes, right_boxes, right_nodes),
            min_summed_sizes,
            threshold,
        )
        left_nodes = left_nodes[is_candidate]
        right_nodes = right_nodes[is_candidate]
    return left_order[left_nodes], right_order[right_nodes]


def _overlap_bound(
    left_boxes: Boxes,
    left_nodes: np.ndarray,
    right_boxes: Boxes,
    right_nodes: np.ndarray,
) -> np.ndarray:
    bound = np.minimum(left_boxes.largest[left_nodes], right_boxes.largest[right_nodes])
    for start in range(0, len(left_nodes), _PAIR_BATCH_SIZE):
        batch = slice(start, start + _PAIR_BATCH_SIZE)
        minima = np.minimum(
            left_boxes.corners[left_nodes[batch]],
            right_boxes.corners[right_nodes[batch]],
        )
        np.minimum(bound[batch], minima.sum(axis=1, dtype=np.int64), out=bound[batch])
    return bound


def _bulk_load(points: np.ndarray, height: int) -> tuple[np.ndarray, list[Boxes]]:
    """Build a tree and return the points' leaf order and the levels from the root's children down to the points."""
    sizes = points.sum(axis=1, dtype=np.int64)
    order = _tile(
        np.column_stack([sizes, points]),
        np.arange(len(points)),
        FAN_OUT ** (height - 1),
    )
    levels = [Boxes(points[order], sizes[order], sizes[order])]
    while len(levels) < height:
        levels.insert(0, levels[0].parents())
    return order, levels


def _tile(coordinates: np.ndarray, rows: np.ndarray, rows_per_child: int) -> np.ndarray:
    """Sort `rows` along the highest-variance dimension, split them into one slab per child, and recurse."""
    if rows_per_child == 1:
        return rows
    rows = rows[
        np.argsort(
            coordinates[rows, coordinates[rows].var(axis=0).argmax()], kind="stable"
        )
    ]
    slabs = (
        rows[start : start + rows_per_child]
        for start in range(0, len(rows), rows_per_child)
    )
    return np.concatenate(
        [_tile(coordinates, slab, rows_per_child // FAN_OUT) for slab in slabs]
    )
