"""Stateless, key-based random number generation that is independent of partitioning and batching."""

from dataclasses import dataclass
from itertools import count

import numpy as np

from fleetsift.llm.arrays import mix_hash64


@dataclass(frozen=True)
class Draws:
    """One stateless random generator per key. A generator always returns the same value; `fork` it to get new ones."""

    keys: np.ndarray

    @classmethod
    def seeded(cls, seed: int) -> "Draws":
        """Create a single generator from a seed."""
        return cls(np.zeros(1, np.uint64)).fork(seed)

    def fork(self, *labels: int | np.ndarray) -> "Draws":
        """Derive independent generators from a label sequence. An array expands one generator into one per element."""
        keys = self.keys
        for label in labels:
            keys = mix_hash64(
                mix_hash64(keys + 1) ^ np.asarray(label, np.int64).view(np.uint64)
            )
        return Draws(keys)

    def __getitem__(self, rows: np.ndarray) -> "Draws":
        return Draws(self.keys[rows])

    def uniform(self) -> np.ndarray:
        """Sample uniformly from the open interval (0, 1)."""
        return ((self.keys >> 12) + 0.5) / 2**52

    def gamma(self, shape: float | np.ndarray) -> np.ndarray:
        """Draw gamma variates by rejection sampling at `shape + 1` and rescaling (Marsaglia and Tsang, 2000)."""
        samples = np.broadcast_to(shape, self.keys.shape) + 2 / 3
        pending = np.arange(len(samples))
        for attempt in count():
            u_radius, u_angle, u_accept = (
                self[pending].fork(3 * attempt + i).uniform() for i in range(3)
            )
            normal = np.sqrt(-2 * np.log(u_radius)) * np.cos(2 * np.pi * u_angle)
            mode = samples[pending]
            factor = np.maximum(1 + normal / np.sqrt(9 * mode), 1e-100) ** 3
            is_accepted = np.log(u_accept) < normal**2 / 2 + mode * (
                1 - factor + np.log(factor)
            )
            samples[pending[is_accepted]] *= factor[is_accepted]
            if not len(pending := pending[~is_accepted]):
                return samples * self.uniform() ** (1 / shape)
