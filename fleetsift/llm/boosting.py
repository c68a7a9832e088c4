"""A small gradient-boosted classifier that is fitted to a bounded sample and applied as a SQL expression."""

from dataclasses import dataclass

import numpy as np

_RIDGE = 1.0
_NEWTON_STEPS = 25
_MAX_SPLIT_CANDIDATES = 32
_MIN_GAIN = 1e-9


@dataclass(frozen=True)
class Split:
    """An internal tree node. Each child is another split or a leaf value to add to the log-odds."""

    feature: int
    at_most: float
    low: "Split | float"
    high: "Split | float"


@dataclass(frozen=True)
class BoostedTrees:
    """Regression trees whose sum, scaled and shifted, is the log-odds of the positive class (Friedman, 2001)."""

    trees: tuple[Split | float, ...]
    scale: float = 1.0
    shift: float = 0.0

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        num_trees: int,
        max_depth: int,
        rate: float,
    ) -> "BoostedTrees":
        """Fit each tree as a Newton step on the logistic loss of the preceding trees."""
        candidates = [
            (index, threshold)
            for index, values in enumerate(features.T)
            for threshold in _find_split_candidates(values)
        ]
        left_masks = (
            features[:, [index for index, _ in candidates]]
            <= [threshold for _, threshold in candidates]
        ).astype(float)
        trees, margins = [], np.zeros(len(labels))
        for _ in range(num_trees):
            predicted = _sigmoid(margins)
            trees.append(
                _grow_tree(
                    candidates,
                    left_masks,
                    labels - predicted,
                    predicted * (1 - predicted),
                    max_depth,
                    rate,
                )
            )
            margins += _predict(trees[-1], features)
        return cls(tuple(trees))

    @classmethod
    def cross_fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        folds: np.ndarray,
        num_trees: int,
        max_depth: int,
        rate: float,
    ) -> tuple["BoostedTrees", np.ndarray]:
        """Fit on all rows, calibrate on out-of-fold margins, and return the model and out-of-fold probabilities."""
        margins = np.zeros(len(labels))
        for held_out in (folds == fold for fold in np.unique(folds)):
            fold_model = cls.fit(
                features[~held_out], labels[~held_out], num_trees, max_depth, rate
            )
            margins[held_out] = fold_model._margins(features[held_out])
        scale, shift = _fit_platt_scaling(margins, labels)
        return cls(
            cls.fit(features, labels, num_trees, max_depth, rate).trees, scale, shift
        ), _sigmoid(scale * margins + shift)

    def calibrated(self, features: np.ndarray, labels: np.ndarray) -> "BoostedTrees":
        """Return a copy of the model calibrated on held-out rows with Platt scaling."""
        return BoostedTrees(
            self.trees, *_fit_platt_scaling(self._margins(features), labels)
        )

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.scale * self._margins(features) + self.shift)

    def sql(self, features: str) -> str:
        """Build a SQL expression for the predicted probability that evaluates the feature array only once."""
        trees = ", ".join(_tree_to_sql(tree) for tree in self.trees)
        margin = f"transform(array({features}), x -> aggregate(array({trees}), 0D, (a, b) -> a + b))[0]"
        return f"1 / (1 + exp(-({self.scale!r}D * {margin} + {self.shift!r}D)))"

    def _margins(self, features: np.ndarray) -> np.ndarray:
        return sum(
            (_predict(tree, features) for tree in self.trees), np.zeros(len(features))
        )


def threshold_for_precision(
    probabilities: np.ndarray, labels: np.ndarray, min_precision: float
) -> float:
    """Return the lowest decision threshold of at least 0.5 that achieves `min_precision`.

    If no threshold achieves it with at least one positive prediction, return the one with the fewest errors.
    """
    thresholds = np.linspace(0.5, 0.99, 50)
    predictions = probabilities >= thresholds[:, None]
    predicted_pos = predictions.sum(axis=1)
    true_pos = predictions @ labels
    meets_target = (predicted_pos > 0) & (true_pos >= min_precision * predicted_pos)
    return float(
        thresholds[
            (
                meets_target.argmax()
                if meets_target.any()
                else (2 * true_pos - predicted_pos).argmax()
            )
        ]
    )


def _fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> list[float]:
    """Fit the scale and shift that map margins to calibrated log-odds (Platt, 1999)."""
    design = np.column_stack((margins, np.ones(len(labels))))
    weights = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        predicted = _sigmoid(design @ weights)
        hessian = design.T * (predicted * (1 - predicted)) @ design + _RIDGE * np.eye(2)
        weights += np.linalg.solve(
            hessian, design.T @ (labels - predicted) - _RIDGE * weights
        )
    return weights.tolist()


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def _find_split_candidates(values: np.ndarray) -> list[float]:
    """Return a bounded number of midpoints between a feature's distinct values."""
    distinct = np.unique(values)
    return ((distinct[:-1] + distinct[1:]) / 2)[
        :: 1 + len(distinct) // _MAX_SPLIT_CANDIDATES
    ].tolist()


def _grow_tree(
    candidates: list[tuple[int, float]],
    left_masks: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    max_depth: int,
    rate: float,
) -> Split | float:
    """Grow a tree recursively. `left_masks` has a column per candidate split, set to 1 for the rows that go left."""
    residual_sum = residuals.sum()
    hessian_sum = hessians.sum()
    leaf = float(rate * residual_sum / (hessian_sum + _RIDGE))
    if not max_depth or not candidates:
        return leaf
    left_residual = residuals @ left_masks
    left_hessian = hessians @ left_masks
    gains = left_residual**2 / (left_hessian + _RIDGE) + (
        residual_sum - left_residual
    ) ** 2 / (hessian_sum - left_hessian + _RIDGE)
    if gains.max() <= residual_sum**2 / (hessian_sum + _RIDGE) + _MIN_GAIN:
        return leaf
    # Pick the first of any equivalent splits, regardless of floating-point error in their sums.
    best = (gains >= gains.max() - _MIN_GAIN).argmax()
    is_left = left_masks[:, best] > 0
    children = (
        _grow_tree(
            candidates,
            left_masks[mask],
            residuals[mask],
            hessians[mask],
            max_depth - 1,
            rate,
        )
        for mask in (is_left, ~is_left)
    )
    return Split(*candidates[best], *children)


def _predict(tree: Split | float, features: np.ndarray) -> np.ndarray | float:
    if not isinstance(tree, Split):
        return tree
    is_left = features[:, tree.feature] <= tree.at_most
    return np.where(
        is_left, _predict(tree.low, features), _predict(tree.high, features)
    )


def _tree_to_sql(tree: Split | float) -> str:
    if not isinstance(tree, Split):
        return f"{tree!r}D"
    return f"if(x[{tree.feature}] <= {tree.at_most!r}D, {_tree_to_sql(tree.low)}, {_tree_to_sql(tree.high)})"
