"""Tests for the detector's hyperparameter configurations."""

import numpy as np
import pandas as pd
import pytest
from fleetsift.detectors.ensemble import Tuning
from fleetsift.sources.stored_table import StoredTable
from tests.helpers import at


@pytest.fixture(scope="module")
def output_dir(tmp_path_factory):
    return str(tmp_path_factory.mktemp("sweep"))


def test_hyperparameters_reject_zero_window_size():
    with pytest.raises(ValueError, match="need a row"):
        Tuning(frame_rows=0)
