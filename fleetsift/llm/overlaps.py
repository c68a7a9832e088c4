"""Exact, vectorized comparison of two blocks of shingle sets within a task."""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np

from fleetsift.llm.arrays import lengths_to_offsets, expand_segments

# Shingles in more than 1/N of a block's sets are counted by matrix multiplication, the rest with an inverted index.
_DENSE_ONE_IN = 32
_STRIPE_ROWS = 128


def cluster_similar_sets(
    set_ids: np.ndarray,
    shingles: np.ndarray,
    sizes: np.ndarray,
    left: range,
    right: range,
    threshold: Fraction,
) -> np.ndarray:
    """Connect similar `left` and `right` sets, and return the smallest index in each set's component.

    `set_ids` and `shingles` are parallel arrays of set memberships, sorted by set id. The two ranges may be the same.
    """
    roots, (numerator, denominator) = (
        np.arange(len(sizes)),
        threshold.as_integer_ratio(),
    )
    for rows, overlaps in _count_overlaps(set_ids, shingles, left, right):
        totals = sizes[rows, None] + sizes[right]
        row, col = np.nonzero(
            overlaps + 1 >= totals * float(threshold / (1 + threshold))
        )
        dtype = np.int64 if numerator + denominator < 1 << 30 else object
        is_match = (
            overlaps[row, col].astype(dtype) * (numerator + denominator)
            >= totals[row, col].astype(dtype) * numerator
        )
        _union_components(
            roots, rows.start + row[is_match], right.start + col[is_match]
        )
    return roots


def _count_overlaps(
    set_ids: np.ndarray, shingles: np.ndarray, left: range, right: range
) -> Iterator[tuple[range, np.ndarray]]:
    """Yield each stripe of left sets along with its matrix of intersection sizes against all right sets."""

    def get_entries(block: range) -> tuple[np.ndarray, np.ndarray]:
        start, end = np.searchsorted(set_ids, [block.start, block.stop])
        return set_ids[start:end] - block.start, shingles[start:end]

    def to_dense_matrix(block: range) -> np.ndarray:
        (rows, shingle_ids), matrix = get_entries(block), np.zeros(
            (len(block), is_dense.sum()), np.float32
        )
        matrix[
            rows[is_dense[shingle_ids]],
            dense_columns[shingle_ids[is_dense[shingle_ids]]],
        ] = 1
        return matrix

    right_rows, right_shingles = get_entries(right)
    counts = np.bincount(right_shingles, minlength=shingles.max() + 1)
    is_dense = counts * _DENSE_ONE_IN > max(len(right), _DENSE_ONE_IN)
    dense_columns = is_dense.cumsum() - 1
    offsets = lengths_to_offsets(counts)
    right_rows = right_rows[np.argsort(right_shingles)]
    right_matrix = to_dense_matrix(right)
    counts = np.where(is_dense, 0, counts)
    for start in range(0, len(left), _STRIPE_ROWS):
        rows, shingle_ids = get_entries(stripe := left[start : start + _STRIPE_ROWS])
        entry, position = expand_segments(counts[shingle_ids])
        cells = (
            rows[entry] * len(right)
            + right_rows[offsets[shingle_ids[entry]] + position]
        )
        sparse_overlaps = np.bincount(
            cells, minlength=len(stripe) * len(right)
        ).reshape(len(stripe), -1)
        yield stripe, sparse_overlaps + (
            to_dense_matrix(stripe) @ right_matrix.T
        ).astype(np.int64)


def _union_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Add edges in place to a fully path-compressed union-find forest rooted at each component's smallest index."""
    while (is_disjoint := roots[src] != roots[dst]).any():
        src = roots[src[is_disjoint]]
        dst = roots[dst[is_disjoint]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]
