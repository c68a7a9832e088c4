"""Numerical routines for solving the one-class SVM within a single task.

The solver is a decomposition method (Joachims, 1999): select a small working set, optimize its weights, update all
kernel sums, and repeat until no weight can be transferred from a row with a higher sum to one with a lower sum.
"""

from itertools import count, product

import numpy as np
import pyarrow as pa

from fleetsift.detectors.arrays import to_feature_matrix

# Convergence tolerance: the maximum relative difference between kernel sums on the decision boundary.
TOLERANCE = 1e-4

# A working set has up to this many rows whose weight can increase, and as many whose weight can decrease.
_WORKING_ROWS = 1000
_PRECISE_STEPS = 10_000
_NEGLIGIBLE_WEIGHT = 1e-7
# Rows and support vectors per kernel tile, sized to fit in the CPU cache.
_TILE_ROWS, _TILE_CENTRES = 128, 512


def kernel_sums(model: pa.Table, x: np.ndarray) -> np.ndarray:
    """Compute each vector's weighted kernel sum over the model's support vectors."""
    centres = to_feature_matrix(model["coords"])
    alpha = model["alpha"].to_numpy()
    gammas = model["gamma"].to_numpy()
    return sum(
        _kernel_sums(centres, alpha * (gammas == gamma), gamma, x)
        for gamma in np.unique(gammas)
    )


def rbf_kernel(a: np.ndarray, b: np.ndarray, gamma: float) -> np.ndarray:
    """Compute the pairwise `exp(-gamma * squared distance)` between the rows of two small matrices."""
    left, right = exponent_factors(a, b, gamma)
    exponent = left @ right.T
    return np.exp(exponent, out=exponent)


def exponent_factors(
    a: np.ndarray, b: np.ndarray, gamma: float
) -> tuple[np.ndarray, np.ndarray]:
    """Augment both matrices with two columns so that the dot product of two rows is `-gamma * squared distance`."""
    left = np.column_stack(
        (2 * gamma * a, -gamma * np.square(a).sum(axis=1), np.ones(len(a)))
    )
    right = np.column_stack((b, np.ones(len(b)), -gamma * np.square(b).sum(axis=1)))
    return left, right


def _kernel_sums(
    centres: np.ndarray, weights: np.ndarray, gamma: float, x: np.ndarray
) -> np.ndarray:
    """Compute exact kernel sums in tiles, so the cost per vector pair is independent of model size."""
    left, right = exponent_factors(x, centres[weights != 0], gamma)
    weights = weights[weights != 0]
    sums = np.zeros(len(x))
    for centre_slice, row_slice in product(
        tile_slices(len(weights), _TILE_CENTRES), tile_slices(len(x), _TILE_ROWS)
    ):
        exponent = left[row_slice] @ right[centre_slice].T
        sums[row_slice] += np.exp(exponent, out=exponent) @ weights[centre_slice]
    return sums


def tile_slices(length: int, size: int) -> list[slice]:
    return [slice(start, start + size) for start in range(0, length, size)]


def solve_weights(
    x: np.ndarray, gamma: float, nu: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the optimal weights and kernel sums for the given vectors."""
    # Assign weight first to the rows furthest from the centre, as they are most likely to be support vectors.
    order = np.argsort(-np.square(x).sum(axis=1), kind="stable")
    alpha, sums = np.zeros((2, len(x)))
    alpha[order], sums[order] = refine_weights(
        x[order], alpha, sums, gamma, added=nu * len(x)
    )
    return alpha, sums


def compute_boundary_range(alpha: np.ndarray, sums: np.ndarray) -> tuple[float, float]:
    """Return the maximum kernel sum where the weight can decrease, and the minimum where it can increase."""
    return sums[alpha > 0].max(), sums[alpha < 1].min()


def refine_weights(
    x: np.ndarray,
    alpha: np.ndarray,
    sums: np.ndarray,
    gamma: float,
    added: float = 0,
    tolerance: float = TOLERANCE,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the optimal weights and kernel sums of a task's rows after increasing their total weight by `added`."""
    alpha, sums, target_total = alpha.copy(), sums.copy(), alpha.sum() + added
    while True:
        order = np.argsort(sums, kind="stable")
        working_set = np.union1d(
            order[alpha[order] < 1][:_WORKING_ROWS],
            order[alpha[order] > 0][-_WORKING_ROWS:],
        )
        new_alpha = _optimize_working_set(
            x[working_set],
            alpha[working_set],
            sums[working_set],
            gamma,
            target_total - alpha.sum(),
        )
        sums += _kernel_sums(x[working_set], new_alpha - alpha[working_set], gamma, x)
        has_changed, alpha[working_set] = (
            new_alpha != alpha[working_set]
        ).any(), new_alpha
        high, low = compute_boundary_range(alpha, sums)
        if (
            target_total - alpha.sum() < _NEGLIGIBLE_WEIGHT
            and high - low <= tolerance * high
        ):
            return alpha, sums
        require_progress(has_changed)


def require_progress(has_changed: bool) -> None:
    if not has_changed:
        raise ArithmeticError(
            "The one-class SVM has stalled short of its optimum. Are all features finite?"
        )


def _cap_added_weight(unassigned_weight: float, alpha: np.ndarray) -> float:
    """Limit the weight added in one step, leaving spare capacity so the optimizer can redistribute it."""
    return (
        min(unassigned_weight, (1 - alpha).sum() * 0.8)
        if unassigned_weight >= _NEGLIGIBLE_WEIGHT
        else 0
    )


def _optimize_working_set(
    x: np.ndarray,
    alpha: np.ndarray,
    sums: np.ndarray,
    gamma: float,
    unassigned_weight: float,
) -> np.ndarray:
    """Add unassigned weight to a working set, then optimize its weights while holding all other rows fixed.

    Each step transfers weight between the pair of rows that most improves the objective (Fan, Chen and Lin, JMLR 2005).
    """
    kernel_matrix = rbf_kernel(x, x, gamma)
    capacity = 1 - alpha
    added = np.clip(
        _cap_added_weight(unassigned_weight, alpha) - (np.cumsum(capacity) - capacity),
        0,
        capacity,
    )
    alpha = alpha + added
    sums = sums + kernel_matrix @ added
    for step in count():
        eligible_sums = np.where(alpha < 1, sums, np.inf)
        up_idx = eligible_sums.argmin()
        violation = np.where(alpha > 0, sums - eligible_sums[up_idx], 0)
        # Scores are later rescaled to a unit range, so a narrow range warrants extra iterations for precision.
        scale = 2 * violation.max() / TOLERANCE
        if scale <= sums[up_idx] and (
            scale <= np.ptp(sums) + 1e-8 or step >= _PRECISE_STEPS
        ):
            return alpha
        curvature = np.maximum(2 - 2 * kernel_matrix[up_idx], 1e-12)
        down_idx = (violation * np.abs(violation) / curvature).argmax()
        delta = min(
            violation[down_idx] / curvature[down_idx],
            1 - alpha[up_idx],
            alpha[down_idx],
        )
        require_progress(alpha[down_idx] - delta < alpha[down_idx])
        alpha[up_idx] += delta
        alpha[down_idx] -= delta
        sums += delta * (kernel_matrix[up_idx] - kernel_matrix[down_idx])
