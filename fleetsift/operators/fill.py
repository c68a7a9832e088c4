"""Fill null values in a timeline by interpolation or forward fill."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from fleetsift.functions.points import interpolate_sql
from fleetsift.functions.sql_text import with_sql
from fleetsift.operators.timelines import Timelines


def interpolate(
    df: DataFrame,
    timelines: Timelines,
    columns: Sequence[str],
    extend_back: bool = False,
) -> DataFrame:
    """Add `sample_index` and interpolate nulls by row position rather than by time.

    Trailing nulls are forward-filled. Leading nulls are backfilled only if `extend_back` is set.
    """
    before_columns, after_columns = (
        {f"_{column}_{side}": column for column in columns}
        for side in ("before", "after")
    )
    fill_exprs = {}
    for column, before, after in zip(columns, before_columns, after_columns):
        edge_values = (
            f"{before}.value, {after}.value" if extend_back else f"{before}.value"
        )
        fill_exprs[column] = (
            f"coalesce({column}, {interpolate_sql(before, after, 'sample_index')}, {edge_values})"
        )
    return with_sql(
        timelines.with_gap_ends(df, before_columns, after_columns), fill_exprs
    ).drop(*before_columns, *after_columns)


def fill_missing(
    df: DataFrame, timelines: Timelines, columns: Sequence[str]
) -> DataFrame:
    """Add `sample_index` and fill all nulls: interpolate, extend to both ends, and use 0 for all-null timelines."""
    return interpolate(df, timelines, columns, extend_back=True).fillna(
        0.0, list(columns)
    )


def fill_forward(
    df: DataFrame, timelines: Timelines, columns: Sequence[str]
) -> DataFrame:
    """Replace each null with the most recent non-null value, without look-ahead."""
    before_columns = {f"_{column}_before": column for column in columns}
    fill_exprs = {
        column: f"coalesce({column}, {before})"
        for before, column in before_columns.items()
    }
    return with_sql(timelines.with_neighbours(df, before_columns), fill_exprs).drop(
        *before_columns
    )
