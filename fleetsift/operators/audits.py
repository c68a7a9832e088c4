"""Model-free checks for faults that percentile-based scoring misses or that distort its input."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetsift.cluster import broadcast_or_salted_join, materialize
from fleetsift.functions.sql_text import with_sql
from fleetsift.functions.times import (
    floor_to,
    from_micros,
    duration_to_micros,
    period_number,
    period_start,
    to_micros,
)
from fleetsift.operators.moments import with_rolling_moments
from fleetsift.operators.fill import fill_forward
from fleetsift.operators.reshape import stack_metrics
from fleetsift.operators.scaling import is_constant, moment_aggregates
from fleetsift.operators.timelines import Timelines
from fleetsift.schemas import CONTAINER_KEYS, NODE_KEYS, NODE_METRICS, POD_USAGE

# Relative differences below the tolerance are rounding noise. The magnitude limit prevents overflow when squaring.
_ROUNDING_TOLERANCE = 1e-6
_MAX_MAGNITUDE = 1e140
# Converts the median absolute deviation (MAD) of a normal distribution to its standard deviation.
_MAD_TO_SIGMA = 1.4826
# Readings within this many standard deviations of the fitted line are inliers.
_AGREEING = 3
# Noise floor as a fraction of the metric's level. It applies even to constant metrics.
_MIN_NOISE = 1e-3


def find_flatlines(
    df: DataFrame, timelines: Timelines, metrics: Sequence[str], min_readings: int
) -> DataFrame:
    """Return one row per run of at least `min_readings` identical values of a metric, ignoring nulls."""
    rows = timelines.with_neighbours(
        df, {f"{metric}_previous": metric for metric in metrics}
    )
    run_start_exprs = {
        f"{m}_since": f"if({m} IS NULL OR {m} = {m}_previous, NULL, ts)"
        for m in metrics
    }
    rows = fill_forward(
        with_sql(rows, run_start_exprs), timelines, list(run_start_exprs)
    )
    return (
        stack_metrics(
            rows,
            [*timelines.keys, "ts"],
            metrics,
            first_ts="{metric}_since",
            value="{metric}",
        )
        .filter("value IS NOT NULL")
        .groupBy(*timelines.keys, "metric", "first_ts")
        .agg(
            F.max("ts").alias("last_ts"),
            F.count("*").alias("readings"),
            F.max("value").alias("value"),
        )
        .filter(F.col("readings") >= min_readings)
    )


def find_rising_minimums(
    df: DataFrame,
    keys: Sequence[str],
    metric: str,
    period: timedelta,
    min_periods: int,
    min_rise: float,
) -> DataFrame:
    """Return one row per run of at least `min_periods` consecutive periods in which a metric's minimum keeps rising.

    Each relative increase must exceed `min_rise`, so longer periods detect slower growth. Spikes and garbage collection
    sawtooth patterns don't affect the minimum, and a level shift raises it only once. A period with no values ends the
    run. Duplicates don't affect the result, so readings are pre-aggregated to one row per period before the shuffle.

    Returns the keys, `first_ts` and `last_ts` (the starts of the first and last period), `periods`, `first_floor`,
    `last_floor` and `growth_per_hour`.
    """
    if min_periods < 2:
        raise ValueError(f"A rise takes two periods or more, not {min_periods}.")
    by_period = df.filter(F.col(metric).isNotNull()).groupBy(
        *keys, period_start("ts", period).alias("ts")
    )
    minimums = materialize(
        by_period.agg(F.min(metric).alias("floor")).withColumn(
            "period", period_number("ts", period)
        )
    )
    timelines = Timelines.measure(keys, minimums)
    rows = timelines.with_neighbours(
        minimums, {"previous_floor": "floor", "previous_period": "period"}
    )
    is_rising = f"period = previous_period + 1 AND floor - previous_floor > {min_rise}D * abs(previous_floor)"
    run_start_exprs = {"first_ts": f"if({is_rising}, NULL, ts)"}
    growth_sql = (
        f"(last_floor - first_floor) / (periods - 1) * {timedelta(hours=1) / period}D"
    )
    return (
        fill_forward(with_sql(rows, run_start_exprs), timelines, list(run_start_exprs))
        .groupBy(*keys, "first_ts")
        .agg(
            F.max("ts").alias("last_ts"),
            F.count("*").alias("periods"),
            F.min("floor").alias("first_floor"),
            F.max("floor").alias("last_floor"),
        )
        .filter(F.col("periods") >= min_periods)
        .withColumn("growth_per_hour", F.expr(growth_sql))
    )


def load_per_step(nodes: DataFrame, pods: DataFrame, step: timedelta) -> DataFrame:
    """Return each node's mean usage per step, joined with the sum of its containers' means.

    Steps are anchored just before the node's first reading, so slightly offset pod readings fall into the same steps.
    """
    anchors = materialize(
        nodes.groupBy("node").agg(F.min(to_micros("ts")).alias("anchor"))
    )
    step_start = from_micros(
        F.col("anchor")
        + floor_to(
            to_micros("ts") - F.col("anchor") + duration_to_micros(step) // 8,
            duration_to_micros(step),
        )
    )

    def average_by_step(
        readings: DataFrame, keys: Sequence[str], metrics: Sequence[str]
    ) -> DataFrame:
        by_step = broadcast_or_salted_join(readings, anchors, NODE_KEYS).groupBy(
            *keys, step_start.alias("ts")
        )
        return by_step.agg(*(F.avg(metric).alias(metric) for metric in metrics))

    pod_totals = (
        average_by_step(pods, CONTAINER_KEYS, POD_USAGE)
        .groupBy("node", "ts")
        .agg(*(F.sum(m).alias(m) for m in POD_USAGE))
    )
    return average_by_step(nodes, NODE_KEYS, NODE_METRICS[:2]).join(
        pod_totals, ["node", "ts"]
    )


def find_excess_residuals(
    df: DataFrame, keys: Sequence[str], predictors: Mapping[str, str], deviations: float
) -> DataFrame:
    """Return readings more than `deviations` standard deviations above the prediction of a robust linear fit.

    `predictors` maps each metric to its predictor column. The linear fit absorbs constant overhead and differences in
    units, and tolerates outliers in less than half of the timeline: the initial slope is the median slope between
    consecutive readings, and is then refitted on the inliers. The intercept is the median of `value - slope * cause`,
    and the standard deviation is estimated from the median absolute deviation.
    """
    pairs = with_sql(
        df, {f"{metric}_cause": column for metric, column in predictors.items()}
    )
    pairs = stack_metrics(
        pairs, [*keys, "ts"], list(predictors), value="{metric}", cause="{metric}_cause"
    )
    pairs = materialize(
        pairs.filter(f"abs(value) < {_MAX_MAGNITUDE} AND abs(cause) < {_MAX_MAGNITUDE}")
    )
    timelines = Timelines.measure([*keys, "metric"], pairs)

    def with_residual_z_scores(rows: DataFrame) -> DataFrame:
        rows = with_sql(
            rows.select(*pairs.columns, "slope"), {"rest": "value - slope * cause"}
        )
        rows = with_sql(
            timelines.with_percentiles(rows, {"level": ("rest", 50)}),
            {"distance": "abs(rest - level)"},
        )
        sigma = f"greatest({_MAD_TO_SIGMA} * usual_distance, {_ROUNDING_TOLERANCE} * abs(value))"
        rows = timelines.with_percentiles(rows, {"usual_distance": ("distance", 50)})
        return with_sql(
            rows,
            {
                "expected": "level + slope * cause",
                "excess_z": f"try_divide(rest - level, {sigma})",
            },
        )

    rows = timelines.with_neighbours(
        pairs, {"last_value": "value", "last_cause": "cause"}
    )
    has_changed = (
        f"abs(cause - last_cause) > {_ROUNDING_TOLERANCE} * greatest(1, abs(cause))"
    )
    rows = with_sql(
        rows,
        {
            "ratio": f"if({has_changed}, (value - last_value) / (cause - last_cause), NULL)"
        },
    )
    rows = with_residual_z_scores(
        timelines.with_percentiles(rows, {"slope": ("ratio", 50)}).fillna(
            0.0, ["slope"]
        )
    )

    rows = with_sql(rows, {"x": f"if(abs(excess_z) <= {_AGREEING}, cause, NULL)"})
    rows = timelines.with_totals(
        rows, moment_aggregates(["x"]) | {"covariance": "covar_pop(value, x)"}
    )
    refitted_slope = (
        f"if({is_constant('x__mean', 'x__sigma')}, NULL, covariance / pow(x__sigma, 2))"
    )
    rows = with_residual_z_scores(
        with_sql(rows, {"slope": f"coalesce({refitted_slope}, slope)"})
    )
    outliers = rows.filter(F.col("excess_z") > deviations)
    return outliers.select(
        *timelines.keys, "ts", "value", "cause", "expected", "excess_z"
    )


def overlap_conflicts(
    df: DataFrame, keys: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Count duplicate and conflicting timestamps per timeline and metric, and report the largest spread in values."""
    return (
        stack_metrics(df, [*keys, "ts"], metrics, value="{metric}")
        .filter("value IS NOT NULL")
        .groupBy(*keys, "metric", "ts")
        .agg(F.count("*").alias("reports"), F.expr("max(value) - min(value) AS spread"))
        .groupBy(*keys, "metric")
        .agg(
            F.count("*").alias("known_times"),
            F.expr("count_if(reports > 1) AS shared_times"),
            F.expr("count_if(spread > 0) AS conflicting_times"),
            F.max("spread").alias("max_spread"),
        )
    )


def detect_level_shifts(
    df: DataFrame, timelines: Timelines, frame_rows: int, deviations: float
) -> DataFrame:
    """Detect sustained level shifts in a non-null `value`, and return the mean `level_before` and `level_after` each.

    A point's `strength` is the absolute difference between the means of the `frame_rows` values before it and those
    starting at it, in pooled standard deviations. A spike inflates the standard deviation more than it moves the mean,
    and a linear trend stays below 3.5. For each run of points above `deviations`, only the strongest is reported.
    """

    def build_lag_exprs(partition: str) -> dict[str, str]:
        over = f"OVER ({partition} ORDER BY sample_index)"
        return {
            "level_before": f"lag(value_rolling_mean, {frame_rows}) {over}",
            "noise_before": f"lag(value_rolling_std, {frame_rows}) {over}",
            "since": f"lag(ts, {frame_rows - 1}) {over}",
        }

    if frame_rows < 2:
        raise ValueError("A frame needs two rows to have a deviation.")
    rolling_stats = with_rolling_moments(
        timelines.numbered(df), timelines, ["value"], str(frame_rows)
    )
    frames = timelines.with_trailing(rolling_stats, frame_rows + 1, build_lag_exprs)
    frames = frames.filter(f"sample_index >= {2 * frame_rows - 1}").selectExpr(
        "*", "value_rolling_mean AS level_after"
    )
    level = "greatest(abs(level_before), abs(level_after))"
    noise = (
        f"hypot(noise_before, value_rolling_std) / sqrt(2) + {_MIN_NOISE}D * {level}"
    )
    scored = frames.withColumn(
        "strength",
        F.expr(f"nanvl(try_divide(abs(level_after - level_before), {noise}), 0)"),
    )
    candidates = timelines.numbered(
        scored.filter(F.col("strength") > deviations), "strong_index"
    )
    # Round so that near-equal strengths tie, and the earlier timestamp breaks the tie.
    peak = F.expr(
        "min(struct(-round(strength, 6) AS order, since AS ts, level_before, level_after, strength)) AS peak"
    )
    peaks = candidates.groupBy(
        *timelines.keys, F.expr("sample_index - strong_index")
    ).agg(peak)
    return peaks.select(*timelines.keys, "peak.*").drop("order")
