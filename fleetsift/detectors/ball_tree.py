"""Kernel sums with guaranteed bounds, using a ball tree over the support vectors (Gray and Moore, SDM 2003).

The kernel of a row `x` and a vector `v` is `exp(-gamma |x|^2) exp(-gamma |v|^2) exp(2 gamma x.v)`. With the middle
factor absorbed into the weights, a ball's sum is the contribution of its total weight at its centroid, times the mean
of `exp(2 gamma x.(v - centroid))`. That mean is at least 1 (Jensen's inequality), and the ball's radius and maximum
variance give an upper bound (Bennett, JASA 1962). Standardized rows lie near the origin, so these bounds stay useful
in dozens of dimensions, unlike bounds based on a ball's nearest and furthest points.

Leaves that can't be pruned are summed in float32 where that is safe, and rounding counts against the error budget.
"""

import math
from collections.abc import Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from fleetsift.detectors.arrays import to_feature_matrix
from fleetsift.detectors.svm_solver import exponent_factors, kernel_sums, tile_slices

# Sums expand many leaves, so large leaves are faster. Lower bounds expand none, and small leaves make them tighter.
_SUM_LEAF_VECTORS, _FLOOR_LEAF_VECTORS = 128, 16
# Number of binary splits between consecutive tree levels.
_SPLITS_PER_LEVEL = 3
# Maximum rows that traverse the tree as one tile, and maximum (row, ball) pairs per tile.
_TILE_ROWS, _TILE_PAIRS = 2048, 1 << 20
# If more than this fraction of a tile's rows expand a leaf, selecting them costs more than computing all rows.
_CROWDED_SHARE = 0.8
# Fraction of a row's remaining error budget that may be spent on one non-leaf level.
_EARLY_SHARE = 1 / 8
# Row norms are rounded up to this many steps per doubling, so that rows can share bound computations.
_LENGTH_STEPS = 16
# Maximum row and vector norms, in kernel widths, for which the exponentials can't underflow in float32.
_SAFE_ROW, _SAFE_VECTOR = 2, 7


class KernelSumBounds(NamedTuple):
    """Lower and upper bounds on each row's kernel sum, and the number of balls and vectors evaluated for it."""

    low: np.ndarray
    high: np.ndarray
    comparisons: np.ndarray


def approximate_kernel_sums(model: pa.Table, x: np.ndarray, rtol: float) -> np.ndarray:
    """Return each row's kernel sum with a relative error of at most `rtol`. The result is exact if `rtol` is 0."""
    if not rtol or not _supports_ball_tree(model):
        return kernel_sums(model, x)
    return sum(
        np.mean(tree.bounds(x, rtol)[:2], axis=0)
        for tree in _build_trees(model, _SUM_LEAF_VECTORS)
    )


def kernel_floors(model: pa.Table, x: np.ndarray) -> np.ndarray:
    """Return a lower bound on each row's kernel sum, using one comparison per leaf instead of one per vector."""
    if not _supports_ball_tree(model):
        return kernel_sums(model, x)
    return sum(tree.floors(x) for tree in _build_trees(model, _FLOOR_LEAF_VECTORS))


def _supports_ball_tree(model: pa.Table) -> bool:
    """Check that `alpha` and `gamma` are positive. Mixed-sign terms can cancel, making the relative error unbounded."""
    return all((model[name].to_numpy() > 0).all() for name in ("alpha", "gamma"))


def _build_trees(model: pa.Table, leaf_vectors: int) -> Iterator["BallTree"]:
    vectors = to_feature_matrix(model["coords"])
    alpha = model["alpha"].to_numpy()
    gammas = model["gamma"].to_numpy()
    for gamma in np.unique(gammas):
        yield BallTree(
            vectors[gammas == gamma], alpha[gammas == gamma], gamma, leaf_vectors
        )


class BallTree:
    """A ball tree of positively weighted support vectors. A row's bounds don't depend on vector order or other rows."""

    def __init__(
        self, vectors: np.ndarray, weights: np.ndarray, gamma: float, leaf_vectors: int
    ) -> None:
        depth = max(0, math.ceil(math.log2(len(vectors) / leaf_vectors)))
        num_leaves, self._gamma = 1 << depth, gamma
        # Pad by duplicating some vectors at half weight, so that all balls on a level have the same size.
        canonical_order = np.lexsort(
            (weights, (vectors * np.sqrt(2 + np.arange(vectors.shape[1]))).sum(axis=1))
        )
        indices = np.resize(
            canonical_order, num_leaves * math.ceil(len(vectors) / num_leaves)
        )
        indices = indices[_tree_order(vectors[indices], depth)]
        vectors, weights = vectors[indices], (weights / np.bincount(indices))[indices]
        level_depths = range(depth % _SPLITS_PER_LEVEL, depth + 1, _SPLITS_PER_LEVEL)
        self._levels = [
            _TreeLevel(vectors, weights, gamma, balls=1 << level_depth)
            for level_depth in level_depths
        ]
        _, factors = exponent_factors(vectors[:0], vectors, gamma)
        is_safe = (
            gamma * np.vecdot(vectors, vectors) + np.abs(np.log(weights))
            <= _SAFE_VECTOR**2
        )
        self._is_safe = is_safe.reshape(num_leaves, -1).all(axis=1)
        self._leaf_factors = np.ascontiguousarray(
            factors.reshape(num_leaves, -1, factors.shape[1]).mT
        )
        self._leaf_weights = weights.reshape(num_leaves, -1)
        # Relative error of a float32 leaf sum, covering rounding in both the exponents and the summation.
        self._rounding = (
            (_SAFE_ROW + _SAFE_VECTOR) ** 2 * (factors.shape[1] + 3) + leaf_vectors
        ) / 2**24
        self._tile_rows = max(1, min(_TILE_ROWS, _TILE_PAIRS // num_leaves))

    def floors(self, x: np.ndarray) -> np.ndarray:
        """Return the sum of the leaves' lower bounds for each row."""
        factors = self._factors(x)
        lower_bounds = np.zeros(len(x))
        for rows in tile_slices(len(x), self._tile_rows):
            lower_bounds[rows] = np.exp(factors[rows] @ self._levels[-1].factors.T).sum(
                axis=1
            )
        return lower_bounds

    def bounds(self, x: np.ndarray, rtol: float) -> KernelSumBounds:
        """Return bounds on each row's kernel sum whose midpoint has a relative error of at most `rtol`."""
        result = np.zeros((len(KernelSumBounds._fields), len(x)))
        is_safe = (self._gamma * np.vecdot(x, x) <= _SAFE_ROW**2) & (
            rtol > 3 * self._rounding
        )
        for mask, dtype, rounding_error in (
            (is_safe, np.float32, self._rounding),
            (~is_safe, np.float64, 0),
        ):
            indices = np.flatnonzero(mask)
            for rows in (
                indices[tile] for tile in tile_slices(len(indices), self._tile_rows)
            ):
                low, high, comparisons = self._descend(
                    x[rows], rtol - 3 * rounding_error, dtype
                )
                result[:, rows] = (
                    low / (1 + rounding_error),
                    high / (1 - rounding_error),
                    comparisons,
                )
        return KernelSumBounds(*result)

    def _factors(self, x: np.ndarray) -> np.ndarray:
        return exponent_factors(x, x[:0], self._gamma)[0]

    def _descend(self, x: np.ndarray, rtol: float, dtype: type) -> KernelSumBounds:
        """At each level, prune the most tightly bounded balls that fit each row's error budget and expand the rest."""
        factors = self._factors(x)
        norms = _rounded_lengths(x)
        low, width, comparisons = np.zeros((3, len(x)))
        balls, is_open, num_parents = np.zeros(1, int), np.ones((len(x), 1), bool), 1
        for level in self._levels:
            fanout = level.balls // num_parents
            num_parents = level.balls
            balls, is_open = (
                balls[:, None] * fanout + np.arange(fanout)
            ).ravel(), is_open.repeat(fanout, axis=1)
            comparisons += is_open.sum(axis=1)
            lows, widths = (
                values * is_open for values in level.bounds(factors, norms, balls)
            )
            budget = np.maximum(2 * rtol * (low + lows.sum(axis=1)) - width, 0)
            if level is not self._levels[-1]:
                budget *= np.where(widths.sum(axis=1) <= budget, 1, _EARLY_SHARE)
            is_open &= widths >= _first_width_over_budget(widths, budget)
            low = low + np.vecdot(lows, ~is_open)
            width = width + np.vecdot(widths, ~is_open)
            balls, is_open = (
                balls[any_open := is_open.any(axis=0)],
                is_open[:, any_open],
            )
        sums, leaf_comparisons = self._sum_leaves(factors, balls, is_open, dtype)
        return KernelSumBounds(
            low + sums, low + sums + width, comparisons + leaf_comparisons
        )

    def _sum_leaves(
        self, factors: np.ndarray, leaves: np.ndarray, is_open: np.ndarray, dtype: type
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's kernel sum over its expanded leaves, and the number of vectors evaluated for it."""
        (sums, comparisons), cast_factors = np.zeros((2, len(factors))), factors.astype(
            dtype
        )
        for leaf, row_mask in zip(leaves, np.ascontiguousarray(is_open.T)):
            rows = np.flatnonzero(row_mask)
            rows = slice(None) if len(rows) > _CROWDED_SHARE * len(factors) else rows
            row_factors = (cast_factors if self._is_safe[leaf] else factors)[rows]
            exponent = row_factors @ self._leaf_factors[leaf].astype(row_factors.dtype)
            weights = self._leaf_weights[leaf].astype(row_factors.dtype)
            sums[rows] += (np.exp(exponent, out=exponent) @ weights) * row_mask[rows]
            comparisons[rows] += len(weights)
        return sums, comparisons


class _TreeLevel:
    """Centroids, radii and maximum variances of one level's balls, each an equal-sized slice of the vectors."""

    def __init__(
        self, vectors: np.ndarray, weights: np.ndarray, gamma: float, balls: int
    ) -> None:
        self.balls = balls
        vectors = vectors.reshape(balls, -1, vectors.shape[1])
        log_weights = np.log(weights.reshape(balls, -1)) - gamma * np.vecdot(
            vectors, vectors
        )
        log_masses = np.logaddexp.reduce(log_weights, axis=1)
        self._vectors, self._gamma = vectors, gamma
        self._shares = np.exp(log_weights - log_masses[:, None])[:, None, :]
        self._centres = self._shares @ vectors
        # Multiplying these by a row's `exponent_factors` gives the logarithms of its lower bounds.
        self.factors = np.column_stack(
            (self._centres[:, 0], np.ones(balls), log_masses)
        )
        self._log_ceilings = np.log(weights.reshape(balls, -1).sum(axis=1))

    @cached_property
    def _extents(self) -> np.ndarray:
        """Each ball's radius times `2 gamma`, and its maximum variance as a fraction of the squared radius."""
        offsets = self._vectors - self._centres
        variances = np.linalg.eigvalsh((self._shares * offsets.mT) @ offsets)[:, -1]
        squared_radii = np.vecdot(offsets, offsets).max(axis=1)
        # Overestimating a variance only widens the bounds, and covers vectors whose weight is lost to rounding.
        variance_ratio = np.clip(
            variances / np.maximum(squared_radii, 1e-300), 1e-12, 1
        )
        return np.array([2 * self._gamma * np.sqrt(squared_radii), variance_ratio])

    def bounds(
        self, factors: np.ndarray, norms: np.ndarray, balls: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the kernel sum's lower bound and the gap to its upper bound for each (row, ball) pair."""
        unique_norms, inverse = np.unique(norms, return_inverse=True)
        radius, variance_ratio = self._extents[:, balls]
        max_exponent = unique_norms[:, None] * radius
        log_ratios = np.logaddexp(
            -variance_ratio * max_exponent, np.log(variance_ratio) + max_exponent
        ) - np.log1p(variance_ratio)
        log_lows = factors @ self.factors[balls].T
        lows = np.exp(log_lows)
        highs = np.exp(
            np.minimum(log_lows + log_ratios[inverse], self._log_ceilings[balls])
        )
        return lows, np.maximum(highs - lows, 0)


def _tree_order(vectors: np.ndarray, depth: int) -> np.ndarray:
    """Return a permutation that makes each ball a contiguous slice, bisecting each ball along its principal axis.

    The squared norm is an extra coordinate, as in the kernel's exponent, so outlying vectors are grouped separately.
    """
    points = np.column_stack((2 * vectors, np.vecdot(vectors, vectors)))
    order = np.arange(len(vectors))
    for level in range(depth):
        order = order.reshape(1 << level, -1)
        offsets = points[order]
        offsets -= offsets.mean(axis=1, keepdims=True)
        axes = np.take_along_axis(
            offsets, np.vecdot(offsets, offsets).argmax(axis=1)[:, None, None], axis=1
        ).mT
        # Approximate the principal axis with one step of power iteration, starting from the furthest point.
        projections = offsets @ (offsets.mT @ (offsets @ axes))
        order = np.take_along_axis(order, projections[:, :, 0].argsort(axis=1), axis=1)
    return order.ravel()


def _rounded_lengths(x: np.ndarray) -> np.ndarray:
    norms = np.maximum(np.linalg.norm(x, axis=1), 1e-6)
    return np.exp2(np.ceil(np.log2(norms) * _LENGTH_STEPS) / _LENGTH_STEPS)


def _first_width_over_budget(widths: np.ndarray, budget: np.ndarray) -> np.ndarray:
    """Return each row's first width, in ascending order, at which the cumulative sum exceeds the budget."""
    sorted_widths = np.sort(widths, axis=1)
    over_budget = np.where(
        sorted_widths.cumsum(axis=1) > budget[:, None], sorted_widths, np.inf
    )
    return over_budget.min(axis=1, keepdims=True, initial=np.inf)
