"""Generalised Stirling numbers for the Chinese restaurant process (Teh, 2006).

S(c, t) is the total weight of all seating arrangements of c customers at t tables.
"""

import math
from collections.abc import Callable

import numpy as np

# Direction of the integration ray from the saddle point, and the drop in the log integrand at which it is truncated.
_DIRECTION = np.exp(0.33j * np.pi)
_NEGLIGIBLE = 32
_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(80)


def log_stirling(max_customers: int, discount: float) -> np.ndarray:
    """Tabulate log S(c, t) for all c and t up to `max_customers`.

    Uses the recurrence in which each new customer either starts a new table or joins an existing one.
    """
    log_s = np.full((max_customers + 1, max_customers + 1), -np.inf)
    log_s[0, 0] = 0
    for c in range(max_customers):
        log_s[c + 1, 1:] = log_s[c, :-1]
        t = np.arange(1, c + 1)
        existing_table_term = log_s[c, t] + np.log(c - discount * t)
        log_s[c + 1, t] = np.logaddexp(log_s[c + 1, t], existing_table_term)
    return log_s


def log_stirling_at(
    customers: np.ndarray, tables: np.ndarray, discount: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return log S(c, t) and log S(c, t + 1) - log S(c, t) for any counts with 0 < t < c, exact up to rounding.

    With g(z) = 1 - (1 - z) ** d, S(c, t) is c! / (t! d ** t) times the coefficient of z ** c in g(z) ** t. Cauchy's
    formula gives that as an integral over v = log z. The integrand decays smoothly along a ray from the saddle point,
    so a few dozen quadrature nodes are enough for arbitrarily large counts.
    """
    c = customers.astype(float)
    t = tables.astype(float)

    def log_g(v: np.ndarray) -> np.ndarray:
        return _log1mexp(discount * _log1mexp(v))

    def is_past_saddle(log_neg_v: np.ndarray) -> np.ndarray:
        v = -np.exp(log_neg_v)
        return v + (discount - 1) * _log1mexp(v) - log_g(v) < np.log(c / t / discount)

    def is_negligible(log_distance: np.ndarray) -> np.ndarray:
        v = saddle + _DIRECTION * np.exp(log_distance)
        return (t * log_g(v) - c * v).real < log_peak - _NEGLIGIBLE

    saddle = -np.exp(_first(is_past_saddle, np.full(len(c), -60.0), 4.0, steps=32))
    log_peak = t * log_g(saddle) - c * saddle
    # The ray extends at most to the negative real axis of z, where it meets its complex conjugate.
    ray_end = _DIRECTION * np.exp(
        _first(is_negligible, -np.log(c), np.log(np.pi / _DIRECTION.imag), steps=8)
    )
    unit_nodes = (1 + _NODES[:, None]) / 2
    v = saddle + ray_end * unit_nodes**3
    weights = ray_end * 1.5 * unit_nodes**2 * _WEIGHTS[:, None]
    log_g_values, log_integrals = log_g(v), []
    for power in (t, t + 1):
        terms = np.exp(power * log_g_values - c * v - log_peak)
        # When nearly all customers share one table, g ** t is close to 1. Subtracting 1 preserves the coefficient.
        near_one = t * log_g(saddle) > -1
        terms[:, near_one] *= -np.expm1(-(power * log_g_values)[:, near_one])
        log_integrals.append(np.log((terms * weights).sum(axis=0).imag / np.pi))
    log_factorial_ratio = np.array(
        [math.lgamma(c_i + 1) - math.lgamma(t_i + 1) for c_i, t_i in zip(c, t)]
    )
    log_coef, next_log_coef = log_integrals
    return log_factorial_ratio - t * np.log(
        discount
    ) + log_peak + log_coef, next_log_coef - log_coef - np.log((t + 1) * discount)


def _log1mexp(v: np.ndarray) -> np.ndarray:
    """Compute log(1 - exp(v)) without loss of precision for real or complex v of any magnitude."""
    z = np.exp(v)
    with np.errstate(divide="ignore"):
        return np.where(v.real < -1, 2 * np.arctanh(z / (z - 2)), np.log(-np.expm1(v)))


def _first(
    predicate: Callable[[np.ndarray], np.ndarray],
    low: np.ndarray,
    high: float,
    steps: int,
) -> np.ndarray:
    """Use bisection to find where `predicate` first becomes true. Return `high` if it never does."""
    for _ in range(steps):
        middle = (low + high) / 2
        low, high = np.where(is_satisfied := predicate(middle), low, middle), np.where(
            is_satisfied, middle, high
        )
    return high
