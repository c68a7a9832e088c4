"""Summaries of scored timelines for anomaly triage."""

from collections.abc import Mapping, Sequence
from datetime import timedelta
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetsift.cluster import materialize_and_join, materialize
from fleetsift.functions.sql_text import build_agg_exprs, with_sql
from fleetsift.functions.times import (
    duration_to_micros,
    period_number,
    period_start,
    to_micros,
)
from fleetsift.operators.scaling import (
    PERCENTILE,
    TIE_TOLERANCE,
    exceeds,
    moment_aggregates,
    z_scores,
)
from fleetsift.operators.timelines import Timelines
from fleetsift.schemas import CONTAINER_KEYS, CONTAINER_LABELS, POD_USAGE, STEP


def _assign_episodes(
    scored: DataFrame, timelines: Timelines, aggregates: Mapping[str, str]
) -> DataFrame:
    """Return the flagged rows with an `episode` ID and per-episode aggregates.

    Uses gaps and islands: the row index minus the rank among flagged rows is constant within an episode.
    """
    flagged = timelines.numbered(scored.filter("is_anomaly"), "flag_index")
    return timelines.within("episode").with_totals(
        with_sql(flagged, {"episode": "sample_index - flag_index"}), aggregates
    )


def find_episodes(scored: DataFrame, timelines: Timelines) -> DataFrame:
    """Return one row per episode, which is a run of consecutive flagged rows."""
    return (
        _assign_episodes(scored, timelines, {"peak": "max(score)"})
        .groupBy(*timelines.keys, "episode")
        .agg(
            F.min("sample_index").alias("start_index"),
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            F.count("*").alias("row_count"),
            F.expr(
                f"min(ts) FILTER (WHERE peak - score <= {TIE_TOLERANCE}) AS peak_ts"
            ),
            F.max("score").alias("peak_score"),
            F.avg("score").alias("mean_score"),
        )
        .drop("episode")
    )


def sweep_thresholds(
    scored: DataFrame, timelines: Timelines, percentiles: Sequence[int]
) -> DataFrame:
    """Return the threshold per timeline and percentile, with the number of rows and episodes it would flag."""
    scores = scored.select(*timelines.keys, "ts", "score")
    rows = timelines.with_percentiles(
        scores, {f"threshold_{i}": ("score", p) for i, p in enumerate(percentiles)}
    )
    rows = timelines.with_neighbours(rows, {"previous": "score"})
    stack_args = ", ".join(
        f"{percentile}, threshold_{i}" for i, percentile in enumerate(percentiles)
    )
    is_flagged = exceeds("score", "threshold")
    previous_flagged = exceeds("previous", "threshold")
    return (
        rows.selectExpr(
            "*", f"stack({len(percentiles)}, {stack_args}) AS (percentile, threshold)"
        )
        .groupBy(*timelines.keys, "percentile")
        .agg(
            F.count("*").alias("row_count"),
            F.max("threshold").alias("threshold"),
            F.expr(f"count_if({is_flagged}) AS anomaly_count"),
            F.expr(
                f"count_if({is_flagged} AND {previous_flagged} IS NOT TRUE) AS episode_count"
            ),
        )
    )


def compute_detector_agreement(
    scored: DataFrame,
    timelines: Timelines,
    detectors: Sequence[str],
    percentile: float = PERCENTILE,
) -> DataFrame:
    """Per timeline and detector pair, count the rows flagged by each and by both, and correlate their scores."""
    rows = timelines.with_percentiles(
        scored, {f"{name}_threshold": (name, percentile) for name in detectors}
    )
    flags = {name: exceeds(name, f"{name}_threshold") for name in detectors}
    pair_exprs = (
        f"""struct('{a}' AS detector_a, '{b}' AS detector_b,
                   count_if({flags[a]}) AS flagged_a, count_if({flags[b]}) AS flagged_b,
                   count_if({flags[a]} AND {flags[b]}) AS flagged_both,
                   try_divide(covar_pop({a}, {b}), stddev_pop({a}) * stddev_pop({b})) AS correlation)"""
        for a, b in combinations(sorted(detectors), 2)
    )
    pair_stats = rows.groupBy(*timelines.keys).agg(
        F.expr(f"array({', '.join(pair_exprs)}) AS pairs")
    )
    return pair_stats.select(*timelines.keys, F.inline("pairs"))


def count_fleet_anomalies(scored: DataFrame, period: timedelta) -> DataFrame:
    """Count scored and flagged rows and nodes per period, and identify the highest-scoring node."""
    node_stats = scored.groupBy(
        "node", period_start("ts", period).alias("window_start")
    ).agg(
        F.count("*").alias("rows"),
        F.count_if("is_anomaly").alias("flags"),
        F.max("score").alias("score"),
    )
    node_stats = materialize(node_stats)
    peaks = node_stats.groupBy("window_start").agg(F.max("score").alias("peak"))
    return (
        materialize_and_join(node_stats, peaks, ["window_start"])
        .groupBy("window_start")
        .agg(
            F.sum("rows").alias("row_count"),
            F.count("*").alias("node_count"),
            F.sum("flags").alias("anomaly_count"),
            F.expr("count_if(flags > 0) AS flagged_nodes"),
            F.max("score").alias("max_score"),
            F.expr(
                f"min(node) FILTER (WHERE peak - score <= {TIE_TOLERANCE}) AS top_node"
            ),
        )
    )


def top_deviating_features(
    df: DataFrame, keys: Sequence[str], feature_names: Sequence[str], top: int
) -> DataFrame:
    """Return each row's `top` entries of `features` by absolute z-score, with the corresponding values from `raw`."""
    ranked_sql = "sort_array(transform(features, (z, i) -> struct(-round(abs(z), 6) AS nearness, i AS position)))"
    top_features = df.selectExpr(
        "*", f"posexplode(slice({ranked_sql}, 1, {top}).position) AS (place, position)"
    )
    return top_features.select(
        *keys,
        "ts",
        F.expr("place + 1 AS feature_rank"),
        F.lit(list(feature_names))[F.col("position")].alias("feature"),
        F.expr("features[position] AS z"),
        F.expr("raw[position] AS raw_value"),
    )


def container_deviations(flagged: DataFrame, pods: DataFrame) -> DataFrame:
    """Return the pod readings at flagged timestamps, with per-container z-scores and CPU share.

    `flagged` must have one row per node and `ts`; its other columns are passed through.
    """
    pods = materialize(pods.select(*CONTAINER_KEYS, "ts", *POD_USAGE))
    readings = materialize(pods.join(flagged, ["node", "ts"]))
    baselines = pods.groupBy(*CONTAINER_KEYS).agg(
        *build_agg_exprs(moment_aggregates(POD_USAGE))
    )
    cpu_totals = readings.groupBy("node", "ts").agg(
        F.sum("pod_cpu_usage").alias("node_cpu")
    )
    z_exprs = z_scores(POD_USAGE)
    return materialize_and_join(
        materialize_and_join(readings, cpu_totals, ["node", "ts"]),
        baselines,
        CONTAINER_KEYS,
    ).selectExpr(
        *CONTAINER_KEYS,
        *flagged.drop("node").columns,
        *POD_USAGE,
        f"{z_exprs['pod_cpu_usage']} AS cpu_z",
        f"{z_exprs['pod_memory_usage']} AS memory_z",
        "try_divide(pod_cpu_usage, node_cpu) AS cpu_share",
    )


def rank_suspect_containers(
    scored: DataFrame,
    timelines: Timelines,
    pods: DataFrame,
    top: int,
    step: timedelta = STEP,
) -> DataFrame:
    """Return the `top` containers for each node episode, ranked by peak absolute CPU or memory z-score.

    Includes readings less than one step before or after the episode. An episode with no readings produces a single
    row with `readings` set to 0.
    """
    episode_keys = ["node", "start_index"]
    flagged = _assign_episodes(scored, timelines, {"start_index": "min(sample_index)"})
    flagged = materialize(
        flagged.select(*episode_keys, F.col("ts").alias("flagged_ts"))
    )
    flagged_step = period_number("flagged_ts", step)
    candidate_steps = flagged.withColumn(
        "step", F.explode(F.sequence(flagged_step - 1, flagged_step + 1))
    )
    pod_timestamps = (
        pods.select("node", "ts")
        .distinct()
        .withColumn("step", period_number("ts", step))
    )
    matched = pod_timestamps.join(candidate_steps, ["node", "step"]).filter(
        F.abs(to_micros("ts") - to_micros("flagged_ts")) < duration_to_micros(step)
    )
    episodes_by_ts = matched.groupBy("node", "ts").agg(
        F.collect_set("start_index").alias("episodes")
    )

    rank_window = Window.partitionBy(*episode_keys).orderBy(
        F.round("peak_z", 6).desc(), *CONTAINER_LABELS
    )
    ranked = (
        container_deviations(episodes_by_ts, pods)
        .withColumn("start_index", F.explode("episodes"))
        .withColumn("z", F.expr("greatest(abs(cpu_z), abs(memory_z))"))
        .filter("z IS NOT NULL")
        .groupBy(*episode_keys, *CONTAINER_LABELS)
        .agg(
            F.count("*").alias("readings"),
            F.max("z").alias("peak_z"),
            F.max("cpu_share").alias("peak_cpu_share"),
        )
        .withColumn("suspect_rank", F.row_number().over(rank_window))
        .filter(F.col("suspect_rank") <= top)
    )
    return (
        flagged.select(*episode_keys)
        .distinct()
        .join(ranked, episode_keys, "left")
        .fillna(0, ["readings"])
    )
