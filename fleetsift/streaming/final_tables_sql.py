"""DuckDB reference queries for the expected contents of the streaming tables once all input has been processed.

Streams not listed here converge to the output of a batch job.
"""

from fleetsift.plans.collector_sql import NODE_SAMPLES
from fleetsift.plans.common_sql import each
from fleetsift.plans.features_sql import (
    FEATURES,
    JOINED_READINGS,
    METRICS,
    NODE_FEATURES,
    features,
    with_ratios,
    z_score,
)
from fleetsift.plans.history_sql import FORWARD_BACKWARD_FILL, NODE_READINGS, POD_SUMS
from fleetsift.plans.models_sql import NODE_VECTORS
from fleetsift.plans.reports_sql import DETECTORS, raw_scores
from fleetsift.plans.samples_sql import deduplicate_samples_sql

GAUGE_WINDOWS = f"""
    SELECT node, metric, time_bucket(INTERVAL 5 MINUTE, ts) AS window_start, count(*) FILTER (NOT is_late) AS on_time,
           count(*) FILTER (is_late) AS late, avg(value) FILTER (NOT is_late) AS mean_value
    FROM (SELECT *, received_at > ts + INTERVAL 300 SECOND AS is_late
          FROM ({deduplicate_samples_sql("isfinite(value) AND NOT ends_with(metric, '_total')")}))
    GROUP BY ALL"""

SERIES_SESSIONS = f"""
    SELECT node, metric, series_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS samples
    FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY node, metric, series_id ORDER BY ts) AS number
          FROM (SELECT *, ts > lag(ts) OVER (PARTITION BY node, metric, series_id ORDER BY ts) + INTERVAL 300 SECOND
                       AS starts
                FROM ({deduplicate_samples_sql("isfinite(value)")})))
    GROUP BY node, metric, series_id, number"""

READINGS_WITH_POD_SUMS = f"""
    SELECT node, ts, n.ts IS NOT NULL AS has_node_row, coalesce(series_count, 0) AS series_count, {each("$", METRICS)}
    FROM ({NODE_READINGS}) n FULL JOIN ({POD_SUMS}) USING (node, ts)"""

CAUSAL_FEATURES = f"""
    SELECT node, ts, metric, value, lag(value) OVER w AS lag1, value - lag1 AS diff, avg(value) OVER w AS rolling_mean,
           list_stddev_samp(list(value) OVER w) AS rolling_std
    FROM (SELECT node, ts, metric, forward_value AS value FROM ({FORWARD_BACKWARD_FILL}))
    WINDOW w AS (PARTITION BY node, metric ORDER BY ts ROWS 19 PRECEDING)"""

RESPONSE_HISTORY = f"""
    SELECT node, metric, ts, run_id, avg(value) AS value, count(*) AS series_count
    FROM ({NODE_SAMPLES}) GROUP BY node, metric, ts, run_id, range_end
    QUALIFY row_number() OVER (PARTITION BY node, metric, ts ORDER BY range_end DESC, run_id DESC) = 1"""

_FORWARD_FILLED_READINGS = f"""
    SELECT node, ts, {each("coalesce(last_value($ IGNORE NULLS) OVER w, 0) AS $", METRICS)}
    FROM ({JOINED_READINGS}) WINDOW w AS (PARTITION BY node ORDER BY ts)"""

_LIVE_VECTORS = f"""
    SELECT node, ts, row_number() OVER (PARTITION BY node ORDER BY ts) - 1 AS sample_index,
           [{each(z_score("$", "$_centre", "$_sigma"), FEATURES)}] AS x
    FROM ({features(with_ratios(_FORWARD_FILLED_READINGS, "0"), "node")})
    JOIN (SELECT node, {each("avg($) AS $_centre, stddev_pop($) AS $_sigma", FEATURES)}
          FROM ({NODE_FEATURES}) GROUP BY node)
    USING (node)"""

_ENSEMBLE_SCORE = f"({each('if($_high - $_low < 1e-9, 0, ($ - $_low) / ($_high - $_low))', DETECTORS, ' + ')}) / 3"

LIVE_SCORES = f"""
    WITH baseline AS MATERIALIZED ({raw_scores(NODE_VECTORS)}),
    ranges AS (SELECT node, {each("min($) AS $_low, max($) AS $_high", DETECTORS)} FROM baseline GROUP BY node),
    cuts AS (SELECT node, quantile_cont({_ENSEMBLE_SCORE}, 0.95) AS threshold
             FROM baseline JOIN ranges USING (node) GROUP BY node)
    SELECT node, ts, {_ENSEMBLE_SCORE} AS score, threshold, score - threshold >= 1e-9 AS is_anomaly
    FROM ({raw_scores(_LIVE_VECTORS)}) JOIN ranges USING (node) JOIN cuts USING (node) WHERE sample_index >= 19"""
