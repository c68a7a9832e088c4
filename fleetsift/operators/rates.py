"""Resample irregular counters and gauges to regular, epoch-aligned steps.

Input samples must be deduplicated and finite. Each step looks back only a few minutes, so series are split into time
blocks that overlap by the lookback. A task processes one block of a series at a time, regardless of series length.

Block size is also bounded for dense series. Between two window boundaries, only the first and last sample, the sample
count and the counter reset correction matter. Dense series are therefore first compacted to those values, in slices of
bounded size that are distributed across tasks. Compaction doesn't change the results.

Blocks are small in a shuffle because their labels compress well, but large once exploded to one row per step. Passing
`tasks` fixes the partition count, so partitions are not coalesced based on their compressed size.
"""

import math
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetsift.cluster import partition_count_for_rows
from fleetsift.functions.sql_text import with_sql
from fleetsift.functions.times import (
    MICROS_PER_SECOND,
    floor_to,
    from_micros,
    duration_to_micros,
    period_number,
    to_micros,
)
from fleetsift.operators.timelines import Timelines
from fleetsift.schemas import LOOKBACK, SERIES_KEYS, STEP

BLOCK_DURATION = timedelta(hours=1)
# A series is assumed to start or end inside a window if the boundary is this many sample intervals from any sample.
_EXTRAPOLATION_THRESHOLD_FACTOR = 1.1

_BLOCK_WINDOW = f"OVER (PARTITION BY {', '.join(SERIES_KEYS)}, block ORDER BY at)"
_RESET_CORRECTION = "if(value < previous, previous, 0)"


def estimate_slice_width(raw: DataFrame) -> timedelta | None:
    """Estimate `slice_width` for the densest series, or return None if every block fits in one task.

    Reads only `node`, `metric` and `ts`: the timestamp count per node and metric is an upper bound for each series.
    """
    blocks = raw.withColumn("block", period_number("ts", BLOCK_DURATION))
    return Timelines.measure(["node", "metric", "block"], blocks).slice_width


def estimate_task_count(raw: DataFrame) -> int:
    """Estimate `tasks` from the row count alone."""
    return partition_count_for_rows(raw.sparkSession, raw.count())


def _explode_into_blocks(
    samples: DataFrame,
    step: timedelta,
    lookback: timedelta,
    slice_width: timedelta | None,
    tasks: int | None = None,
) -> DataFrame:
    """Replicate each sample to every `block` whose lookback covers it, with its timestamp `at` in microseconds."""
    rows = samples.select(*SERIES_KEYS, to_micros("ts").alias("at"), "value")
    if slice_width:
        rows = _compact_slices(
            rows,
            math.gcd(duration_to_micros(step), duration_to_micros(lookback)),
            duration_to_micros(slice_width),
        )
    ts_micros = F.col("at")
    block_micros = duration_to_micros(BLOCK_DURATION)
    block_starts = F.sequence(
        floor_to(ts_micros, block_micros),
        floor_to(ts_micros + (duration_to_micros(lookback) - 1), block_micros),
        F.lit(block_micros),
    )
    rows = rows.withColumn("block", F.explode(block_starts))
    rows = rows.repartition(tasks, *SERIES_KEYS, "block") if tasks else rows
    return (
        rows
        if slice_width
        else with_sql(rows, {"stands_for": "1", "carried_loss": "double(NULL)"})
    )


def _compact_slices(
    df: DataFrame, boundary_interval: int, slice_width: int
) -> DataFrame:
    """Reduce each slice to its first and last sample.

    The last row holds the count (`stands_for`) and reset correction (`carried_loss`) of all samples after the first.
    """
    slice_end = F.least(
        *(-floor_to(-F.col("at"), width) for width in (boundary_interval, slice_width))
    )
    previous = F.lag("value").over(
        Window.partitionBy(*SERIES_KEYS, "until").orderBy("at")
    )
    slices = (
        df.withColumn("until", slice_end)
        .withColumn("previous", previous)
        .groupBy(*SERIES_KEYS, "until")
    )
    endpoints = slices.agg(
        F.expr(
            "struct(min(at) at, min_by(value, at) value, 1L stands_for, double(NULL) carried_loss) AS first"
        ),
        F.expr(
            f"struct(max(at) at, max_by(value, at) value, count(*) - 1 stands_for, sum({_RESET_CORRECTION}) carried_loss) last"
        ),
    )
    return endpoints.selectExpr(*SERIES_KEYS, "inline(array(first, last))").filter(
        "stands_for > 0"
    )


def _block_steps_sql(start: str, stop: str, step: timedelta) -> str:
    """Build SQL for the array of the block's steps in `[start, stop)`."""
    start = f"greatest({start}, block)"
    stop = f"least({stop}, block + {duration_to_micros(BLOCK_DURATION)})"
    first_step = f"{start} + pmod(-{start}, {duration_to_micros(step)})"
    return f"if({first_step} < {stop}, sequence({first_step}, {stop} - 1, {duration_to_micros(step)}L), array())"


def gauge_values(
    samples: DataFrame,
    step: timedelta = STEP,
    lookback: timedelta = LOOKBACK,
    slice_width: timedelta | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Return each series' latest sample in `(ts - lookback, ts]` at each step `ts`, omitting steps with no sample."""
    blocks = _explode_into_blocks(samples, step, lookback, slice_width, tasks)
    rows = with_sql(
        blocks,
        {
            "until": f"least(lead(at) {_BLOCK_WINDOW}, at + {duration_to_micros(lookback)})"
        },
    )
    steps = with_sql(rows, {"t": f"explode({_block_steps_sql('at', 'until', step)})"})
    return steps.select(
        *SERIES_KEYS,
        from_micros(F.col("t")).alias("ts"),
        from_micros(F.col("at")).alias("sample_ts"),
        "value",
    )


def counter_rates(
    samples: DataFrame,
    step: timedelta = STEP,
    lookback: timedelta = LOOKBACK,
    slice_width: timedelta | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Compute each counter's per-second `rate` at each step `ts` with at least two samples in `(ts - lookback, ts]`.

    Rates are corrected for resets and extrapolated to the window boundaries. With running totals on every sample, only
    a window's first and last sample are needed, so each sample is exploded only to steps where it is one of those two.
    """
    lookback_micros = duration_to_micros(lookback)
    rows = with_sql(
        _explode_into_blocks(samples, step, lookback, slice_width, tasks),
        {
            "position": f"sum(stands_for) {_BLOCK_WINDOW}",
            "opens_from": f"greatest(lag(at) {_BLOCK_WINDOW} + {lookback_micros}, at)",
            "closes_until": f"least(lead(at) {_BLOCK_WINDOW}, at + {lookback_micros})",
            "previous": f"lag(value) {_BLOCK_WINDOW}",
        },
    )
    rows = with_sql(
        rows,
        {"lost": f"sum(coalesce(carried_loss, {_RESET_CORRECTION})) {_BLOCK_WINDOW}"},
    )
    steps_as_first = _block_steps_sql("opens_from", f"at + {lookback_micros}", step)
    steps_as_last = _block_steps_sql("at", "closes_until", step)
    windows = (
        with_sql(rows, {"t": f"explode(concat({steps_as_first}, {steps_as_last}))"})
        .groupBy(*SERIES_KEYS, "block", "t")
        .agg(
            F.expr("max(position) - min(position) AS gaps"),
            F.expr("min_by(value, at) AS first"),
            F.expr(
                "max_by(value, at) - min_by(value, at) + (max_by(lost, at) - min_by(lost, at)) AS rise"
            ),
            F.expr(f"(max(at) - min(at)) / {MICROS_PER_SECOND} AS span"),
            F.expr(f"(min(at) - t + {lookback_micros}) / {MICROS_PER_SECOND} AS head"),
            F.expr(f"(t - max(at)) / {MICROS_PER_SECOND} AS tail"),
        )
        .filter("gaps > 0")
    )
    extrapolation_exprs = {
        side: f"if({side} >= {_EXTRAPOLATION_THRESHOLD_FACTOR}D * (span / gaps), span / gaps / 2, {side})"
        for side in ("head", "tail")
    }
    # Counters can't be negative, so stop extrapolating backward where the value would reach zero.
    clamped_head = "if(rise > 0 AND first >= 0, least(head, span * first / rise), head)"
    rate = F.expr(
        f"rise * (span + {clamped_head} + tail) / span / {lookback.total_seconds()}D"
    )
    return with_sql(windows, extrapolation_exprs).select(
        *SERIES_KEYS, from_micros(F.col("t")).alias("ts"), rate.alias("rate")
    )


def counter_increases(samples: DataFrame) -> DataFrame:
    """Return each series' sample count, reset count, last reset time and total reset-corrected `increase`."""
    segments = samples.select(
        *SERIES_KEYS,
        period_number("ts", BLOCK_DURATION).alias("block"),
        "ts",
        F.col("value").alias("first"),
        F.col("value").alias("last"),
        *map(
            F.expr,
            (
                "1 AS samples",
                "0 AS resets",
                "0D AS lost",
                "CAST(NULL AS timestamp_ntz) AS last_reset_ts",
            ),
        ),
    )
    series_totals = _merge_counter_segments(
        _merge_counter_segments(segments, [*SERIES_KEYS, "block"]), list(SERIES_KEYS)
    )
    return series_totals.selectExpr(
        *SERIES_KEYS,
        "samples",
        "resets",
        "last_reset_ts",
        "last - first + lost AS increase",
    )


def _merge_counter_segments(segments: DataFrame, keys: list[str]) -> DataFrame:
    """Merge the summaries of consecutive counter segments, including resets at the boundaries between them."""
    previous = F.lag("last").over(Window.partitionBy(*keys).orderBy("ts"))
    return (
        segments.withColumn("previous", previous)
        .groupBy(*keys)
        .agg(
            F.min("ts").alias("ts"),
            F.min_by("first", "ts").alias("first"),
            F.max_by("last", "ts").alias("last"),
            F.sum("samples").alias("samples"),
            F.expr("sum(resets) + count_if(first < previous) AS resets"),
            F.expr("sum(lost + if(first < previous, previous, 0)) AS lost"),
            F.expr(
                "max(greatest(last_reset_ts, if(first < previous, ts, NULL))) AS last_reset_ts"
            ),
        )
    )
