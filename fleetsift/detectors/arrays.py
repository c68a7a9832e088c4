"""Conversions between Spark rows, Arrow tables and NumPy matrices."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def to_feature_matrix(features: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert feature vectors to a matrix with one row per vector, dropping features that are null in every row."""
    if isinstance(features, pa.ChunkedArray):
        features = features.combine_chunks()
    return features.flatten().drop_null().to_numpy().reshape(len(features), -1)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def round_features(x: np.ndarray) -> np.ndarray:
    """Round off floating-point noise, which depends on upstream summation order and could change a randomized fit."""
    return np.round(x, 6)


def to_training_matrix(x: np.ndarray) -> np.ndarray:
    """Apply `round_features` and cast to float32, the precision used to train networks."""
    return round_features(x).astype(np.float32)


def prepend_key_columns(
    table: pa.Table, keys: Sequence[str], group: pa.Table
) -> pa.Table:
    """Prepend a group's key columns to its output table."""
    for position, key in enumerate(keys):
        table = table.add_column(position, key, pa.repeat(group[key][0], len(table)))
    return table


def extend_schema(df: DataFrame, columns: Sequence[str], extra_ddl: str) -> StructType:
    """Build a schema from the given columns of `df`, followed by the fields in `extra_ddl`."""
    return StructType(
        [*(df.schema[name] for name in columns), *StructType.fromDDL(extra_ddl)]
    )
