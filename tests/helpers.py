"""Helpers for building test tables and comparing results."""

import io
import re
from contextlib import redirect_stdout
from datetime import datetime, timedelta
from functools import lru_cache
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetsift.plans.models_sql import NODE_VECTORS
from fleetsift.schemas import TABLE_SCHEMAS

# Ten minutes before daylight saving time skips an hour in the test session's time zone.
START = datetime(2026, 3, 8, 1, 50)
INF, NAN = float("inf"), float("nan")


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def add_file(data_dir, table_name: str, rows) -> str:
    """Append tuples or an Arrow table to an input table as a new Parquet file, and return the data directory."""
    if not isinstance(rows, pa.Table):
        schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table_name]))
        rows = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(rows, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")
    return str(data_dir)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL over the input tables in `data_dir`."""
    with duckdb.connect(
        config={"memory_limit": "8GB", "temp_directory": ""}
    ) as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
                )
        return pa.table(connection.sql(sql))


cached_sql = lru_cache(maxsize=None)(run_sql)


def node_matrices(data_dir: str) -> dict[str, np.ndarray]:
    """Return each node's standardized feature vectors in time order, computed without Spark."""
    vectors = cached_sql(NODE_VECTORS, data_dir).to_pandas().sort_values("ts")
    return {node: np.stack(rows.x) for node, rows in vectors.groupby("node")}


def assert_same_rows(actual, expected, atol: float = 1e-9) -> None:
    """Assert equal schemas and rows, ignoring row order. Floats use a tolerance; the other columns must form a key."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert len(actual) == len(expected)
    key_columns = [
        field.name for field in actual.schema if not pa.types.is_floating(field.type)
    ]
    actual, expected = (
        table.sort_by([(name, "ascending") for name in key_columns])
        for table in (actual, expected)
    )
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        if name in key_columns:
            assert left.to_pylist() == right.to_pylist(), name
        else:
            assert left.is_null().equals(right.is_null()), name
            np.testing.assert_allclose(
                left.to_numpy(), right.to_numpy(), rtol=1e-7, atol=atol, err_msg=name
            )


def rank_correlation(a, b) -> float:
    return np.corrcoef(
        pd.Series(np.asarray(a)).rank(), pd.Series(np.asarray(b)).rank()
    )[0, 1]


def to_sorted_pandas(df: DataFrame, *order_by: str) -> pd.DataFrame:
    """Convert to a sorted pandas DataFrame, ordered by node and timestamp by default."""
    return (
        df.toArrow()
        .to_pandas()
        .sort_values(list(order_by or ("node", "ts")), ignore_index=True)
    )


def read_file_texts(root_dir) -> dict[str, str]:
    """Return the contents of the single part file in each subdirectory."""
    files = sorted(Path(root_dir).rglob("part-*"))
    assert len({file.parent for file in files}) == len(files)
    return {str(file.parent.relative_to(root_dir)): file.read_text() for file in files}


def column(df: DataFrame, name: str, order_by: str = "ts") -> list:
    return [row[name] for row in df.orderBy(order_by).collect()]


def shuffled_columns(df: DataFrame) -> set[str]:
    """Return the input columns of all shuffles in the query plan. The query must not have been executed yet."""
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    exchange_inputs = re.findall(
        r"^\(\d+\) Exchange\nInput .*", plan.getvalue(), re.MULTILINE
    )
    return set(re.findall(r"(\w+)#\d", " ".join(exchange_inputs)))
