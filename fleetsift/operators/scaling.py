"""Standardize features, min-max scale scores, and flag scores above a percentile threshold.

MLlib's scalers are unsuitable here: they fit one model per table rather than per timeline, use the sample standard
deviation, and map a constant column to 0.5.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from fleetsift.functions.sql_text import with_sql
from fleetsift.operators.timelines import Timelines

PERCENTILE = 95
# Score differences below this tolerance are treated as floating-point error.
TIE_TOLERANCE = 1e-9
# A standard deviation this small relative to the mean is floating-point noise and must not be scaled to unit variance.
_CONSTANT_TOLERANCE = 1e-12


def is_constant(mean: str, stddev: str) -> str:
    """Return a SQL predicate for whether a column with this mean and population standard deviation counts as constant."""
    return f"{stddev} <= {_CONSTANT_TOLERANCE} * greatest(1, abs({mean}))"


def moment_aggregates(columns: Sequence[str]) -> dict[str, str]:
    """Return the mean and population standard deviation aggregates required by `z_scores`."""
    return {f"{c}__mean": f"avg({c})" for c in columns} | {
        f"{c}__sigma": f"stddev_pop({c})" for c in columns
    }


def z_score(value: str, mean: str, stddev: str) -> str:
    """Return SQL for a value's z-score, which is 0 if the column is constant or its moments overflow."""
    return f"if({value} IS NOT NULL AND {is_constant(mean, stddev)}, 0, nanvl(({value} - {mean}) / {stddev}, 0))"


def z_scores(columns: Sequence[str]) -> dict[str, str]:
    """Return the `z_score` SQL expression for each column."""
    return {c: z_score(c, f"{c}__mean", f"{c}__sigma") for c in columns}


def min_max_aggregates(columns: Sequence[str]) -> dict[str, str]:
    """Return the min and max aggregates required by `blend`."""
    return {f"{c}__min": f"min({c})" for c in columns} | {
        f"{c}__max": f"max({c})" for c in columns
    }


def exceeds(score: str, threshold: str, tie: float = TIE_TOLERANCE) -> str:
    """Return a SQL predicate for whether a score is strictly above a threshold, by at least the tolerance `tie`."""
    return f"({score} > {threshold} AND {score} - {threshold} >= {tie}D)"


def standardize(
    df: DataFrame, timelines: Timelines, columns: Sequence[str]
) -> DataFrame:
    """Scale each column to mean 0 and population standard deviation 1 within each timeline."""
    z_exprs = z_scores(columns)
    return timelines.with_totals(df, moment_aggregates(columns)).selectExpr(
        *(f"{z_exprs.get(c, c)} AS {c}" for c in df.columns)
    )


def blend(df: DataFrame, score_columns: Sequence[str]) -> DataFrame:
    """Min-max scale each score to [0, 1] and add their mean as `score`. `df` must contain their `min_max_aggregates`."""
    scaled = {
        c: f"if({c}__max - {c}__min < {TIE_TOLERANCE}, 0, ({c} - {c}__min) / ({c}__max - {c}__min))"
        for c in score_columns
    }
    return with_sql(
        with_sql(df, scaled),
        {"score": f"({' + '.join(score_columns)}) / {len(score_columns)}"},
    )


def blend_and_flag(
    df: DataFrame,
    timelines: Timelines,
    score_columns: Sequence[str],
    percentile: float = PERCENTILE,
    tie: float = 0.0,
) -> DataFrame:
    """Apply `blend` within each timeline, then add the blended score's percentile `threshold` and an `is_anomaly` flag."""
    blended = blend(
        timelines.with_totals(df, min_max_aggregates(score_columns)), score_columns
    )
    with_threshold = timelines.with_percentiles(
        blended, {"threshold": ("score", percentile)}, is_stored=True
    )
    return with_sql(with_threshold, {"is_anomaly": exceeds("score", "threshold", tie)})
