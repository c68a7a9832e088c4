"""Forests that are not persisted must score identically to stored ones, and a sweep must shuffle their scores only once."""

import numpy as np
import pytest

from fleetsift.detectors import forest
from fleetsift.detectors.forest import IsolationForest
from tests.test_detector_arithmetic import vectors

FOREST = IsolationForest()


@pytest.mark.parametrize("scale", [1, 1e-5, 0])
def test_unsaved_forest_scores_match_stored_forest(scale):
    timelines = [
        np.ones((1, 6)),
        *(scale * vectors(n_rows) for n_rows in (700, 2, 129, 256, 257)),
    ]
    for x, scores in zip(timelines, FOREST.score_each(timelines), strict=True):
        np.testing.assert_array_equal(scores, FOREST.score(FOREST.fit(x), x))


def test_skips_traversal_for_rows_used_to_fit_every_tree(monkeypatch):
    monkeypatch.setattr(
        forest._Routes,
        "path_sums",
        lambda *_: pytest.fail("The rows walked down the trees again."),
    )
    assert FOREST.score_each([1000 * vectors(20)])[0][0].shape == (20,)
