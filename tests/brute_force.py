"""Brute-force reference implementations of the three detectors, used to verify the production versions."""

import math

import numpy as np


def _average_path_length(k):
    return (
        0
        if k <= 1
        else 1 if k == 2 else 2 * (math.log(k - 1) + 0.5772156649) - 2 * (k - 1) / k
    )


def forest_scores(x, trees=100):
    rng = np.random.default_rng(7)
    sample_size = min(256, len(x))
    path_lengths = np.zeros(len(x))

    def accumulate_paths(sample, rows, depth):
        varying_features = np.flatnonzero(np.ptp(sample, axis=0) > 1e-9)
        if depth == math.ceil(math.log2(sample_size)) or not len(varying_features):
            path_lengths[rows] += depth + _average_path_length(len(sample))
            return
        feature = varying_features[rng.integers(len(varying_features))]
        threshold = rng.uniform(sample[:, feature].min(), sample[:, feature].max())
        accumulate_paths(
            sample[sample[:, feature] <= threshold],
            rows[x[rows, feature] <= threshold],
            depth + 1,
        )
        accumulate_paths(
            sample[sample[:, feature] > threshold],
            rows[x[rows, feature] > threshold],
            depth + 1,
        )

    for _ in range(trees):
        accumulate_paths(x[rng.permutation(len(x))[:sample_size]], np.arange(len(x)), 0)
    return 2 ** (-path_lengths / trees / _average_path_length(sample_size)) - 0.5


def solve_svm(x, nu=0.01):
    """Return one-class SVM kernel sums and offset, using accelerated projected gradient descent on the full kernel."""
    gamma = 1 / (x.shape[1] * x.var())
    kernel = np.exp(-gamma * ((x[:, None] - x) ** 2).sum(axis=2))

    def project(weights):
        low, high = weights.min() - 1, weights.max()
        for _ in range(40):
            mid = (low + high) / 2
            low, high = (
                (mid, high)
                if np.clip(weights - mid, 0, 1).sum() > nu * len(x)
                else (low, mid)
            )
        return np.clip(weights - low, 0, 1)

    step_size = 1 / np.linalg.norm(kernel - kernel.mean(axis=0), 2)
    alpha = prev_alpha = np.full(len(x), nu)
    for step in range(1500):
        lookahead = alpha + step / (step + 3) * (alpha - prev_alpha)
        alpha, prev_alpha = project(lookahead - step_size * kernel @ lookahead), alpha
    kernel_sums = kernel @ alpha
    return kernel_sums, np.median(kernel_sums[(alpha > 1e-4) & (alpha < 1 - 1e-4)])


def autoencoder_scores(x):
    rng = np.random.default_rng(7)
    latent_dim = max(2, x.shape[1] // 2)
    widths = [x.shape[1], 2 * latent_dim, latent_dim, 2 * latent_dim, x.shape[1]]
    weights = [
        rng.uniform(-1, 1, shape) * math.sqrt(6 / sum(shape))
        for shape in zip(widths, widths[1:])
    ]
    layers = [np.vstack([w, np.zeros(w.shape[1])]) for w in weights]
    adam_m, adam_v = ([np.zeros_like(layer) for layer in layers] for _ in range(2))

    def forward(activations):
        inputs = []
        for depth, layer in enumerate(layers):
            inputs.append(
                np.column_stack(
                    [
                        activations.clip(0) if depth else activations,
                        np.ones(len(activations)),
                    ]
                )
            )
            activations = inputs[-1] @ layer
        return inputs, activations

    step = 0
    for _ in range(100):
        train_rows = rng.permutation(x[: int(0.8 * len(x))])
        for batch in np.split(train_rows, range(64, len(train_rows), 64)):
            step += 1
            inputs, output = forward(batch)
            error = 2 * (output - batch) / batch.size
            for i in (3, 2, 1, 0):
                grad = inputs[i].T @ error
                error = (error @ layers[i].T * (inputs[i] > 0))[:, :-1]
                adam_m[i], adam_v[i] = (
                    0.9 * adam_m[i] + 0.1 * grad,
                    0.999 * adam_v[i] + 0.001 * grad**2,
                )
                layers[i] -= (
                    0.001
                    * adam_m[i]
                    / (1 - 0.9**step)
                    / (np.sqrt(adam_v[i] / (1 - 0.999**step)) + 1e-7)
                )
    return ((forward(x)[1] - x) ** 2).mean(axis=1)


def ensemble_scores(x):
    detector_scores = forest_scores(x), autoencoder_scores(x), -solve_svm(x)[0]
    return np.mean(
        [(scores - scores.min()) / np.ptp(scores) for scores in detector_scores], axis=0
    )
