"""Gibbs sampling of table counts in a Chinese restaurant process.

Predictions depend on the seating arrangement only through the table count of each dish, so all customers of a dish are
resampled in one step. The conditional probability that c customers occupy t tables is proportional to
S(c, t) * table_weight ** t, where S is the generalised Stirling number and `table_weight` is the weight of a new table.
"""

from itertools import count, pairwise

import numpy as np

from fleetsift.llm.arrays import is_run_start
from fleetsift.llm.draws import Draws
from fleetsift.llm.stirling import log_stirling, log_stirling_at

_MAX_TABULATED_CUSTOMERS = 256
_BISECTION_STEPS = 40
_NUDGE = 0.01


def sample_table_counts(
    customers: np.ndarray, table_weight: np.ndarray, discount: float, rng: Draws
) -> np.ndarray:
    """Sample each dish's table count from its exact distribution, using a separate random stream per dish.

    For small customer counts, enumerating all probabilities is fastest. For large ones, rejection sampling needs few.
    """
    tables = np.minimum(customers, 1)
    uniforms = rng.uniform()
    small_indices = np.flatnonzero(
        (customers > 1) & (customers <= _MAX_TABULATED_CUSTOMERS)
    )
    small_indices = small_indices[
        np.argsort(customers[small_indices].astype(np.uint16), kind="stable")
    ]
    stirling = log_stirling(int(customers[small_indices].max(initial=1)), discount)
    for start, end in pairwise(
        [*np.flatnonzero(is_run_start(customers[small_indices])), len(small_indices)]
    ):
        dishes = small_indices[start:end]
        num_customers = customers[small_indices[start]]
        log_weights = stirling[num_customers, 1 : num_customers + 1, None] + np.arange(
            num_customers
        )[:, None] * np.log(table_weight[dishes])
        cumulative = np.exp(log_weights - log_weights.max(axis=0)).cumsum(axis=0)
        tables[dishes] += (cumulative < uniforms[dishes] * cumulative[-1]).sum(axis=0)

    if len(large_indices := np.flatnonzero(customers > _MAX_TABULATED_CUSTOMERS)):
        tables[large_indices] = _rejection_sample(
            customers[large_indices],
            table_weight[large_indices],
            discount,
            rng[large_indices],
        )
    return tables


def _rejection_sample(
    customers: np.ndarray, table_weight: np.ndarray, discount: float, rng: Draws
) -> np.ndarray:
    """Run adaptive rejection sampling (Gilks and Wild, 1992). Log weights are concave in t, so two tangents bound them."""

    def compute_tangent(dishes: np.ndarray, tables: np.ndarray) -> np.ndarray:
        """Return the position, height and slope of the line through the log weights at `tables` and `tables + 1`."""
        tables = np.clip(np.floor(tables), 1, customers[dishes] - 1)
        (height, slope), log_table_weight = log_stirling_at(
            customers[dishes], tables, discount
        ), np.log(table_weight[dishes])
        return np.stack(
            (tables, height + tables * log_table_weight, slope + log_table_weight)
        )

    samples, pending = np.zeros_like(customers), np.arange(len(customers))
    mode, perturbed_mode = (
        _estimate_mode(customers, table_weight * np.exp(step), discount)
        for step in (0, _NUDGE)
    )
    stddev = np.sqrt(np.maximum((perturbed_mode - mode) / _NUDGE, 1))
    lower, upper = np.hsplit(
        compute_tangent(np.tile(pending, 2), np.append(mode - stddev, mode + stddev)), 2
    )
    for attempt in count():
        u_segment, u_position, u_accept = (
            rng[pending].fork(attempt, stream).uniform() for stream in range(3)
        )
        samples[pending], log_envelope, log_mass = _sample_proposal(
            lower, upper, customers[pending], u_segment, u_position
        )
        new_tangent = compute_tangent(pending, samples[pending])
        is_rejected = (
            np.log(u_accept)
            > _evaluate_tangent(new_tangent, samples[pending]) - log_envelope
        )
        if not is_rejected.any():
            return samples
        retained_tangent = np.where(new_tangent[2] > 0, upper, lower)
        candidate_tangents = np.where(
            new_tangent[0] < retained_tangent[0],
            (new_tangent, retained_tangent),
            (retained_tangent, new_tangent),
        )
        is_tighter = (
            _sample_proposal(
                *candidate_tangents, customers[pending], u_segment, u_position
            )[2]
            < log_mass
        )
        pending, (lower, upper) = (
            pending[is_rejected],
            np.where(is_tighter, candidate_tangents, (lower, upper))[..., is_rejected],
        )


def _evaluate_tangent(line: np.ndarray, tables: np.ndarray | float) -> np.ndarray:
    return line[1] + line[2] * (tables - line[0])


def _sample_proposal(
    lower: np.ndarray,
    upper: np.ndarray,
    customers: np.ndarray,
    u_segment: np.ndarray,
    u_position: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sample the two tangents' piecewise geometric envelope, returning the proposal, log height and total log mass."""
    intersection = lower[0] + (
        _evaluate_tangent(upper, lower[0]) - lower[1]
    ) / np.maximum(lower[2] - upper[2], 1e-200)
    split = np.floor(np.clip(intersection, lower[0], upper[0]))
    proposals = []
    log_heights = []
    log_masses = []
    for line, first, last in ((lower, 1, split), (upper, split + 1, customers)):
        is_increasing = line[2] > 0
        decay = np.maximum(np.abs(line[2]), 1e-200)
        peak = np.where(is_increasing, last, first)
        truncation_factor = np.expm1(-decay * (last - first + 1))
        offset = np.minimum(
            np.floor(-np.log1p(u_position * truncation_factor) / decay), last - first
        )
        proposals.append(peak + np.where(is_increasing, -offset, offset))
        log_heights.append(_evaluate_tangent(line, proposals[-1]))
        log_masses.append(
            _evaluate_tangent(line, peak) + np.log(truncation_factor / np.expm1(-decay))
        )
    is_lower = np.log(u_segment) < log_masses[0] - np.logaddexp(*log_masses)
    return (
        np.where(is_lower, *proposals),
        np.where(is_lower, *log_heights),
        np.logaddexp(*log_masses),
    )


def _estimate_mode(
    customers: np.ndarray, table_weight: np.ndarray, discount: float
) -> np.ndarray:
    """Estimate the modal table count. This positions the initial tangents, so it only affects the rejection rate.

    Solve z * (1 - z) ** (discount - 1) = customers / table_weight for z in (0, 1), by bisection on the logit of z.
    The estimate is then table_weight * (1 - (1 - z) ** discount) / discount.
    """
    low = np.full(len(customers), -100.0)
    high = np.full(len(customers), 10_000.0)
    for _ in range(_BISECTION_STEPS):
        logit = (low + high) / 2
        too_high = logit - discount * np.logaddexp(0, logit) > np.log(
            customers / table_weight
        )
        low = np.where(too_high, low, logit)
        high = np.where(too_high, logit, high)
    return -np.expm1(-discount * np.logaddexp(0, high)) / discount * table_weight
