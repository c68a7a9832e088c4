"""Ensemble scoring with the saved models and the related reports, expressed as DuckDB SQL queries."""

from fleetsift.plans.common_sql import unpivot_metrics, each
from fleetsift.plans.features_sql import FEATURES, NODE_FEATURES, z_score
from fleetsift.plans.history_sql import CONTAINER_KEYS, POD_READINGS
from fleetsift.plans.models_sql import (
    NODE_VECTORS,
    autoencoder_scores,
    forest_scores,
    svm_scores,
)

DETECTORS = ("iforest", "autoencoder", "ocsvm")


def raw_scores(vectors_sql: str) -> str:
    """Build a query for the three detectors' unscaled scores on the vectors returned by `vectors_sql`."""
    return f"""
        WITH vectors AS MATERIALIZED ({vectors_sql})
        SELECT node, ts, sample_index, f.score AS iforest, a.score AS autoencoder, s.score AS ocsvm
        FROM vectors JOIN ({forest_scores("vectors")}) f USING (node, ts)
        JOIN ({autoencoder_scores("vectors")}) a USING (node, ts) JOIN ({svm_scores("vectors")}) s USING (node, ts)"""


_SCALED = "if(max($) OVER w - min($) OVER w < 1e-9, 0, ($ - min($) OVER w) / (max($) OVER w - min($) OVER w)) AS $"

SCORE_TIMELINE = f"""
    SELECT *, quantile_cont(score, 0.95) OVER (PARTITION BY node) AS threshold, score - threshold >= 1e-9 AS is_anomaly
    FROM (SELECT *, (iforest + autoencoder + ocsvm) / 3 AS score
          FROM (SELECT node, ts, sample_index, {each(_SCALED, DETECTORS)}
                FROM ({raw_scores(NODE_VECTORS)}) WINDOW w AS (PARTITION BY node)))"""

EPISODES = f"""
    SELECT node, min(sample_index) AS start_index, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS row_count,
           min(ts) FILTER (peak - score <= 1e-9) AS peak_ts, max(score) AS peak_score, avg(score) AS mean_score
    FROM (SELECT *, max(score) OVER (PARTITION BY node, calm_rows) AS peak
          FROM (SELECT *, count(*) FILTER (NOT is_anomaly) OVER (PARTITION BY node ORDER BY ts) AS calm_rows
                FROM ({SCORE_TIMELINE}))
          WHERE is_anomaly)
    GROUP BY node, calm_rows"""

THRESHOLD_SWEEP = f"""
    SELECT node, percentile, count(*) AS row_count, max(cut) AS threshold,
           count(*) FILTER (score - cut >= 1e-9) AS anomaly_count,
           count(*) FILTER (score - cut >= 1e-9 AND coalesce(previous - cut < 1e-9, true)) AS episode_count
    FROM (SELECT node, score, lag(score) OVER (PARTITION BY node ORDER BY ts) AS previous,
                 unnest([90, 95, 99]) AS percentile,
                 unnest(quantile_cont(score, [0.9, 0.95, 0.99]) OVER (PARTITION BY node)) AS cut
          FROM ({SCORE_TIMELINE}))
    GROUP BY node, percentile"""

DETECTOR_AGREEMENT = f"""
    WITH scored AS MATERIALIZED ({SCORE_TIMELINE}),
    flags AS (SELECT *, value - quantile_cont(value, 0.95) OVER (PARTITION BY node, metric) >= 1e-9 AS flagged
              FROM ({unpivot_metrics("FROM scored", "node, ts", DETECTORS)}))
    SELECT node, a.metric AS detector_a, b.metric AS detector_b, count(*) FILTER (a.flagged) AS flagged_a,
           count(*) FILTER (b.flagged) AS flagged_b, count(*) FILTER (a.flagged AND b.flagged) AS flagged_both,
           if(min(a.value) < max(a.value) AND min(b.value) < max(b.value), corr(a.value, b.value), NULL) AS correlation
    FROM flags a JOIN flags b USING (node, ts) WHERE a.metric < b.metric GROUP BY ALL"""

FLEET_COUNTS = f"""
    SELECT window_start, count(*) AS row_count, count(DISTINCT node) AS node_count,
           count(*) FILTER (is_anomaly) AS anomaly_count, count(DISTINCT node) FILTER (is_anomaly) AS flagged_nodes,
           max(score) AS max_score, min(node) FILTER (peak - score <= 1e-9) AS top_node
    FROM (SELECT *, time_bucket(INTERVAL 5 MINUTE, ts) AS window_start,
                 max(score) OVER (PARTITION BY window_start) AS peak
          FROM ({SCORE_TIMELINE}))
    GROUP BY window_start"""

_CONTAINER_Z_SCORE = (
    f"if($ IS NULL, NULL, {z_score('$', 'avg($) OVER w', 'stddev_pop($) OVER w')})"
)

_ALL_DEVIATIONS = f"""
    SELECT *, {each(_CONTAINER_Z_SCORE, ["pod_cpu_usage"])} AS cpu_z, {each(_CONTAINER_Z_SCORE, ["pod_memory_usage"])} AS memory_z,
           pod_cpu_usage / nullif(sum(pod_cpu_usage) OVER (PARTITION BY node, ts), 0) AS cpu_share
    FROM ({POD_READINGS}) WINDOW w AS (PARTITION BY {CONTAINER_KEYS})"""

CONTAINER_DEVIATIONS = f"""
    SELECT {CONTAINER_KEYS}, ts, score, pod_cpu_usage, pod_memory_usage, cpu_z, memory_z, cpu_share
    FROM ({_ALL_DEVIATIONS}) JOIN ({SCORE_TIMELINE}) USING (node, ts) WHERE is_anomaly"""

EPISODE_SUSPECTS = f"""
    WITH episodes AS MATERIALIZED ({EPISODES}),
    ranked AS (
        SELECT node, start_index, namespace, pod, container, count(*) AS readings, max(z) AS peak_z,
               max(cpu_share) AS peak_cpu_share,
               row_number() OVER (PARTITION BY node, start_index
                                  ORDER BY round(max(z), 6) DESC, namespace, pod, container)::INT AS suspect_rank
        FROM (SELECT *, greatest(abs(cpu_z), abs(memory_z)) AS z FROM ({_ALL_DEVIATIONS})) JOIN episodes USING (node)
        WHERE ts > start_ts - INTERVAL 15 SECOND AND ts < end_ts + INTERVAL 15 SECOND AND z IS NOT NULL
        GROUP BY {CONTAINER_KEYS}, start_index QUALIFY suspect_rank <= 3)
    SELECT * REPLACE (coalesce(readings, 0) AS readings)
    FROM (SELECT node, start_index FROM episodes) LEFT JOIN ranked USING (node, start_index)"""

TOP_DEVIATING_FEATURES = f"""
    SELECT node, ts,
           row_number() OVER (PARTITION BY node, ts ORDER BY round(abs(z), 6) DESC, place)::INT AS feature_rank,
           feature, z, raw_value
    FROM (SELECT node, ts, unnest({list(FEATURES)}) AS feature, unnest(range(len(x))) AS place, unnest(x) AS z,
                 unnest([{each("$", FEATURES)}]) AS raw_value
          FROM ({NODE_VECTORS}) JOIN ({NODE_FEATURES}) USING (node, ts)
          SEMI JOIN (SELECT node, ts FROM ({SCORE_TIMELINE}) WHERE is_anomaly) USING (node, ts))
    QUALIFY feature_rank <= 3"""

INDEX_FILES = f"""
    SELECT node, count(*) FILTER (is_anomaly) AS anomaly_count,
           coalesce(string_agg(sample_index || chr(10), '' ORDER BY sample_index) FILTER (is_anomaly), '') AS file_text
    FROM ({SCORE_TIMELINE}) GROUP BY node"""
