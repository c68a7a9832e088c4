"""Build columns in bulk from SQL expression strings.

Feature tables have dozens of columns, and building each from `Column` objects costs hundreds of calls into the JVM.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_sql(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Add or replace columns from a mapping of column names to SQL expressions."""
    return df.withColumns({name: F.expr(sql) for name, sql in columns.items()})


def build_agg_exprs(columns: Mapping[str, str]) -> list[Column]:
    """Build aliased expressions to pass to `agg`."""
    return [F.expr(f"{sql} AS {name}") for name, sql in columns.items()]
