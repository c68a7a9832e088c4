"""Rolling means and standard deviations with a per-row cost that is independent of the window frame length.

Spark re-aggregates a sliding frame for every row. This module splits each timeline into frame-sized blocks, so a frame
is a suffix (tail) of one block plus a prefix (head) of the next (van Herk, 1992). Running aggregates compute all prefix
and suffix moments in one pass each, and a numerically stable merge combines them (Chan, Golub and LeVeque, 1979).
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from fleetsift.functions.sql_text import with_sql
from fleetsift.operators.timelines import Timelines


def with_rolling_moments(
    df: DataFrame, timelines: Timelines, metrics: Sequence[str], length_sql: str
) -> DataFrame:
    """Add each metric's `_rolling_mean` and sample `_rolling_std` over the last `length_sql` rows, ignoring nulls.

    `df` must have `sample_index`. `length_sql` is a SQL expression whose value may differ between timelines. Constant
    values have a standard deviation of exactly 0.
    """

    def build_block_moment_exprs(partition: str) -> dict[str, str]:
        block_window = (
            f"{partition}, sample_index div {length_sql} ORDER BY sample_index"
        )
        frames = {
            "head": "ROWS UNBOUNDED PRECEDING",
            "tail": "DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING",
        }
        return {
            f"_{m}_{side}": _moments_sql(m, f"OVER ({block_window} {frames[side]})")
            for m in metrics
            for side in frames
        }

    def build_previous_tail_exprs(partition: str) -> dict[str, str]:
        same_offset_window = (
            f"OVER ({partition}, sample_index % {length_sql} ORDER BY sample_index)"
        )
        return {f"_{m}_tail": f"lag(_{m}_tail) {same_offset_window}" for m in metrics}

    rows = timelines.with_trailing(
        df, f"{length_sql} + 1", build_block_moment_exprs, build_previous_tail_exprs
    )
    rolling_exprs = {}
    for m in metrics:
        rolling_exprs[f"{m}_rolling_mean"], rolling_exprs[f"{m}_rolling_std"] = (
            _merge_moments(f"_{m}_tail", f"_{m}_head")
        )
    return with_sql(rows, rolling_exprs).select(*df.columns, *rolling_exprs)


def _moments_sql(metric: str, over: str) -> str:
    """Build SQL for the count, mean and sum of squared deviations of non-null values; null if there are none."""
    n = f"count({metric}) {over}"
    variance = f"var_pop({metric}) {over}"
    # Use max for constant values: rounding error in avg would show up as a nonzero standard deviation.
    mean = f"if({variance} = 0, max({metric}) {over}, avg({metric}) {over})"
    return f"if({n} = 0, NULL, struct({n} AS n, {mean} AS mean, {variance} * {n} AS squares))"


def _merge_moments(a: str, b: str) -> tuple[str, str]:
    """Build SQL for the combined mean and sample standard deviation of two partial aggregates. Either may be null."""
    delta = f"({b}.mean - {a}.mean)"
    weight = f"({b}.n / ({a}.n + {b}.n))"
    sum_squares = f"coalesce({a}.squares + {b}.squares + {delta} * {delta} * {a}.n * {weight}, {a}.squares, {b}.squares)"
    degrees_of_freedom = f"coalesce({a}.n + {b}.n, {a}.n, {b}.n) - 1"
    return (
        f"coalesce({a}.mean + {delta} * {weight}, {a}.mean, {b}.mean)",
        f"sqrt(try_divide({sum_squares}, {degrees_of_freedom}))",
    )
