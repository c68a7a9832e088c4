"""NumPy implementation of a dense autoencoder for a single task: layers, gradients and resumable Adam training."""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np

# Adam's decay rates and epsilon (Kingma and Ba, ICLR 2015).
_BETA_1, _BETA_2, _EPSILON = 0.9, 0.999, 1e-7


def layer_widths(features: int) -> tuple[int, ...]:
    """Return the layer widths from input to output. The bottleneck is half the input width, and at least 2."""
    latent_dim = max(2, features // 2)
    return features, 2 * latent_dim, latent_dim, 2 * latent_dim, features


def split_layers(
    flat: np.ndarray, features: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Split a flat parameter vector, or a stack of them, into views of each layer's weights and bias."""
    layers = []
    for fan_in, fan_out in pairwise(layer_widths(features)):
        weights, bias, flat = np.split(
            flat, [fan_in * fan_out, (fan_in + 1) * fan_out], axis=-1
        )
        layers.append((weights.reshape(*flat.shape[:-1], fan_in, fan_out), bias))
    return layers


def backpropagate(layers: list, batch: np.ndarray, layer_gradients: list) -> None:
    """Write the gradient of the batch's mean squared error into `layer_gradients`, which is shaped like `layers`.

    For stacked networks, pass a stack of batches with one batch per network.
    """
    activations = [batch]
    for depth, (weights, bias) in enumerate(layers, 1):
        output = activations[-1] @ weights
        output += bias[..., None, :]
        # NumPy compares against an array of zeros several times faster than against a scalar.
        is_hidden = depth < len(layers)
        activations.append(
            np.maximum(output, np.zeros(output.shape, output.dtype), out=output)
            if is_hidden
            else output
        )
    error, (n_rows, n_features) = activations.pop(), batch.shape[-2:]
    error -= batch
    error *= 2 / (n_rows * n_features)
    ones = np.ones(n_rows, batch.dtype)
    for depth in reversed(range(len(layers))):
        np.matmul(activations[depth].mT, error, out=layer_gradients[depth][0])
        np.matmul(ones, error, out=layer_gradients[depth][1])
        if depth:
            error = error @ layers[depth][0].mT
            error *= activations[depth] > 0


def initial_weights(features: int, seed: int) -> np.ndarray:
    """Return Glorot-uniform weights and zero biases as one flat vector."""
    rng, parts = np.random.default_rng(seed), []
    for fan_in, fan_out in pairwise(layer_widths(features)):
        parts += [
            rng.uniform(-1, 1, fan_in * fan_out) * np.sqrt(6 / (fan_in + fan_out)),
            np.zeros(fan_out),
        ]
    return np.concatenate(parts)


def train_stacked_networks(
    timelines: Sequence[np.ndarray],
    epochs: int,
    seed: int,
    batch_rows: int,
    rate: float,
) -> np.ndarray:
    """Train one network per timeline and return the same weights as separate single-shard `TrainingRun`s would.

    Timelines must be sorted longest first. Call overhead dominates for one small network, so each training step is
    vectorized across all networks.
    """
    n_features = timelines[0].shape[1]
    lengths = np.array([len(x) for x in timelines])
    weights = np.tile(
        initial_weights(n_features, seed).astype(np.float32), (len(timelines), 1)
    )
    first_moment, second_moment, gradient = np.zeros((3, *weights.shape), np.float32)
    batch_counts = -(-lengths // batch_rows)
    step_size_schedule = np.float32(
        [
            _step_size(rate, float(step))
            for step in range(1, epochs * batch_counts[0] + 1)
        ]
    )

    rows = np.concatenate(timelines)
    offsets = np.cumsum(lengths) - lengths
    shuffle_keys = np.random.Generator(np.random.PCG64([seed, 1])).random(
        epochs * lengths[0]
    )
    order = np.zeros((len(timelines), lengths[0]), np.intp)
    length_groups = _find_equal_runs(lengths)
    steps = []
    for start in range(0, lengths[0], batch_rows):
        ends = np.minimum(lengths[lengths > start], start + batch_rows)
        stacks = [
            (
                split_layers(weights[group], n_features),
                order[group, start:end],
                split_layers(gradient[group], n_features),
            )
            for group, end in _find_equal_runs(ends)
        ]
        steps.append((slice(len(ends)), stacks))

    for epoch in range(epochs):
        for group, length in length_groups:
            order[group, :length] = (
                offsets[group, None]
                + shuffle_keys[epoch * length : (epoch + 1) * length].argsort()
            )
        for step, (active, stacks) in enumerate(steps):
            for layers, batch_indices, layer_gradients in stacks:
                backpropagate(layers, rows.take(batch_indices, axis=0), layer_gradients)
            step_sizes = step_size_schedule[epoch * batch_counts[active] + step, None]
            _apply_adam_step(
                weights[active],
                first_moment[active],
                second_moment[active],
                gradient[active],
                step_sizes,
            )
    return weights


def _find_equal_runs(values: np.ndarray) -> list[tuple[slice, int]]:
    """Return the slice and value of each run of consecutive equal values."""
    boundaries = [0, *(np.flatnonzero(np.diff(values)) + 1).tolist(), len(values)]
    return [
        (slice(start, stop), int(values[start])) for start, stop in pairwise(boundaries)
    ]


def _step_size(rate: float, step: float) -> float:
    return rate * (1 - _BETA_2**step) ** 0.5 / (1 - _BETA_1**step)


def _apply_adam_step(
    weights: np.ndarray,
    first_moment: np.ndarray,
    second_moment: np.ndarray,
    gradient: np.ndarray,
    step_size: float | np.ndarray,
) -> None:
    """Apply one Adam update in place. `gradient` is overwritten as scratch space."""
    update = gradient - first_moment
    update *= 1 - _BETA_1
    first_moment += update
    scale = np.square(gradient, out=gradient)
    scale -= second_moment
    scale *= 1 - _BETA_2
    second_moment += scale
    np.sqrt(second_moment, out=scale)
    scale += _EPSILON
    np.multiply(step_size, first_moment, out=update)
    update /= scale
    weights -= update


class TrainingRun:
    """An Adam run that can be checkpointed after any shard and resumed in another task with identical results.

    `state` is one flat vector: the epoch, step count and number of rows seen, the weights, Adam's first and second
    moments, and the buffered rows that don't yet fill a batch.
    """

    def __init__(
        self,
        features: int,
        seed: int,
        batch_rows: int,
        rate: float,
        state: np.ndarray | None = None,
    ):
        self.features = features
        self._batch_rows = batch_rows
        self._rate = rate
        init_weights = initial_weights(features, seed)
        if state is None:
            state = np.concatenate(
                [np.zeros(3), init_weights, np.zeros(2 * len(init_weights))]
            )
        counters, parameters, buffered_rows = np.split(
            state, [3, 3 + 3 * len(init_weights)]
        )
        self._epoch, self.steps, self._rows_seen = counters.tolist()
        self._weights, self._momentum, self._energy = parameters.astype(
            np.float32
        ).reshape(3, -1)
        self._waiting = buffered_rows.astype(np.float32).reshape(-1, features)
        self._gradient = np.zeros_like(self._weights)
        self.layers, self._slopes = split_layers(self._weights, features), split_layers(
            self._gradient, features
        )
        # Shuffling consumes one random number per row, so advancing by the rows seen restores the RNG state.
        self._random = np.random.Generator(
            np.random.PCG64([seed, 1]).advance(int(self._rows_seen))
        )

    @property
    def state(self) -> np.ndarray:
        counters = np.array([self._epoch, self.steps, self._rows_seen], np.float64)
        return np.concatenate(
            [
                counters,
                self._weights,
                self._momentum,
                self._energy,
                self._waiting.ravel(),
            ]
        )

    def learn(self, shard: np.ndarray, epoch: int) -> None:
        """Shuffle a shard and train on its full batches. Leftover rows carry over to the next shard's first batch."""
        if epoch != self._epoch:
            self.finish_epoch()
        self._epoch, self._rows_seen = epoch, self._rows_seen + len(shard)
        rows = np.concatenate(
            [self._waiting, shard[self._random.random(len(shard)).argsort()]]
        )
        full_batches_end = len(rows) - len(rows) % self._batch_rows
        for start in range(0, full_batches_end, self._batch_rows):
            self._step(rows[start : start + self._batch_rows])
        self._waiting = rows[full_batches_end:]

    def finish_epoch(self) -> None:
        """Train on the epoch's final partial batch, if any."""
        if len(self._waiting):
            self._step(self._waiting)
            self._waiting = self._waiting[:0]

    def _step(self, batch: np.ndarray) -> None:
        backpropagate(self.layers, batch, self._slopes)
        self.steps += 1
        _apply_adam_step(
            self._weights,
            self._momentum,
            self._energy,
            self._gradient,
            _step_size(self._rate, self.steps),
        )
