"""Expected results of the history jobs, expressed as DuckDB SQL queries."""

from fleetsift.plans.common_sql import (
    unpivot_metrics,
    each,
    fill_missing_sql,
    resample_sql,
)
from fleetsift.schemas import NODE_METRICS, POD_METRICS, POD_USAGE

CONTAINER_KEYS = "node, namespace, pod, container"
NODE_READINGS = f"SELECT DISTINCT node, ts, {each('if(isfinite($), $, NULL) AS $', NODE_METRICS)} FROM node_metrics"
POD_READINGS = f"""
    SELECT DISTINCT {CONTAINER_KEYS}, ts, {each("if(isfinite($), $, NULL) AS $", POD_METRICS)} FROM pod_metrics"""
NODE_VALUES = unpivot_metrics(NODE_READINGS, "node, ts", NODE_METRICS)

HEAD_AND_TAIL = f"""
    SELECT node, ts, sample_index, row_count, sample_index < 5 AS in_head, sample_index >= row_count - 5 AS in_tail,
           {each("$", NODE_METRICS)}
    FROM (SELECT *, row_number() OVER (PARTITION BY node ORDER BY ts) - 1 AS sample_index,
                 count(*) OVER (PARTITION BY node) AS row_count
          FROM (SELECT DISTINCT * FROM node_metrics))
    WHERE in_head OR in_tail"""

SAMPLING_STEPS = f"""
    SELECT *,
           least(row_count, if(step_seconds IS NULL, 20, greatest(1, floor(300 / step_seconds))))::BIGINT
           AS window_steps
    FROM (SELECT node, count(*) AS row_count, min(gap) AS min_gap_seconds, max(gap) AS max_gap_seconds,
                 if(count(*) >= 3 AND min(gap) = max(gap), min(gap), NULL) AS step_seconds
          FROM (SELECT node, (epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY node ORDER BY ts))) / 1e6 AS gap
                FROM ({NODE_READINGS}))
          GROUP BY node)"""

CLOCK_ALIGNMENT = """
    WITH n AS (SELECT DISTINCT node, ts FROM node_metrics), p AS (SELECT DISTINCT node, ts FROM pod_metrics),
    nearest AS (
        SELECT node, (epoch_us(p.ts) - epoch_us(n.ts)) / 1e6 AS shift FROM p JOIN n USING (node)
        QUALIFY row_number() OVER (PARTITION BY node, p.ts ORDER BY abs(shift), n.ts) = 1),
    usual AS (
        SELECT node, shift AS usual_offset_seconds FROM nearest GROUP BY node, shift
        QUALIFY row_number() OVER (PARTITION BY node ORDER BY count(*) DESC, shift) = 1),
    counts AS (
        SELECT node, count(*) FILTER (n.ts = p.ts) AS shared_times, count(*) FILTER (p.ts IS NULL) AS node_only_times,
               count(*) FILTER (n.ts IS NULL) AS pod_only_times
        FROM n FULL JOIN p USING (node, ts) GROUP BY node)
    SELECT * FROM counts LEFT JOIN usual USING (node)"""

NODE_GRID = f"SELECT node, ts, observed, {each('$', NODE_METRICS)} FROM ({resample_sql(NODE_READINGS, 'node')})"

GRID_GAPS = f"""
    SELECT node, metric, min(ts) AS gap_start, max(ts) AS gap_end, count(*) AS missing_steps,
           CASE WHEN min(ts) = grid_start AND max(ts) = grid_end THEN 'whole' WHEN min(ts) = grid_start THEN 'leading'
                WHEN max(ts) = grid_end THEN 'trailing' ELSE 'inner' END AS placement
    FROM (SELECT *, count(value) OVER (PARTITION BY node, metric ORDER BY ts) AS known,
                 min(ts) OVER (PARTITION BY node) AS grid_start, max(ts) OVER (PARTITION BY node) AS grid_end
          FROM ({unpivot_metrics(NODE_GRID, "node, ts", NODE_METRICS)}))
    WHERE value IS NULL GROUP BY node, metric, known, grid_start, grid_end"""

CONTAINER_GRID = f"""
    SELECT {CONTAINER_KEYS}, ts, observed, {each("$", POD_METRICS)}
    FROM ({fill_missing_sql(resample_sql(POD_READINGS, CONTAINER_KEYS), CONTAINER_KEYS, POD_METRICS)})"""

INTERPOLATED_USAGE = f"""
    SELECT {CONTAINER_KEYS}, ts, {each("$", POD_USAGE)}
    FROM ({fill_missing_sql(POD_READINGS, CONTAINER_KEYS, POD_USAGE, "NULL", extend_back=False)})"""

FORWARD_BACKWARD_FILL = f"""
    SELECT *, last_value(value IGNORE NULLS) OVER (PARTITION BY node, metric ORDER BY ts) AS forward_value,
           last_value(value IGNORE NULLS) OVER (PARTITION BY node, metric ORDER BY ts DESC) AS backward_value
    FROM ({NODE_VALUES})"""

FILLED_NODES = fill_missing_sql(NODE_READINGS, "node", NODE_METRICS)

ROLLING_BY_DURATION = f"""
    SELECT node, ts, metric, len(frame) AS frame_rows, list_avg(frame) AS rolling_mean,
           list_stddev_samp(frame) AS rolling_std
    FROM (SELECT *, list(value) OVER (
                     PARTITION BY node, metric ORDER BY ts
                     ROWS (if(step_seconds IS NULL, 20, greatest(1, floor(300 / step_seconds)))::BIGINT - 1) PRECEDING
                 ) AS frame
          FROM ({NODE_VALUES}) JOIN ({SAMPLING_STEPS}) USING (node))"""

LEVEL_SHIFTS = f"""
    WITH framed AS (
        SELECT *, row_number() OVER (PARTITION BY node, metric ORDER BY ts) AS i,
               avg(value) OVER past AS level_before, avg(value) OVER future AS level_after,
               sqrt((var_samp(value) OVER past + var_samp(value) OVER future) / 2) AS noise
        FROM ({NODE_VALUES}) WHERE value IS NOT NULL
        WINDOW past AS (PARTITION BY node, metric ORDER BY ts ROWS BETWEEN 40 PRECEDING AND 1 PRECEDING),
               future AS (PARTITION BY node, metric ORDER BY ts ROWS BETWEEN CURRENT ROW AND 39 FOLLOWING)
        QUALIFY count(*) OVER past + count(*) OVER future = 80),
    measured AS (
        SELECT *, abs(level_after - level_before)
                  / nullif(noise + 0.001 * greatest(abs(level_before), abs(level_after)), 0) AS strength
        FROM framed)
    SELECT node, metric, ts, level_before, level_after, strength
    FROM (SELECT *, i - row_number() OVER (PARTITION BY node, metric ORDER BY ts) AS run
          FROM measured WHERE strength > 4)
    QUALIFY row_number() OVER (PARTITION BY node, metric, run ORDER BY round(strength, 6) DESC, ts) = 1"""

MEMORY_LEAKS = f"""
    WITH floors AS (
        SELECT {CONTAINER_KEYS}, time_bucket(INTERVAL 2 MINUTE, ts) AS period, min(pod_memory_usage) AS lowest
        FROM pod_metrics WHERE isfinite(pod_memory_usage) GROUP BY ALL),
    compared AS (
        SELECT *, period = lag(period) OVER w + INTERVAL 2 MINUTE
                  AND lowest - lag(lowest) OVER w > 0.01 * abs(lag(lowest) OVER w) AS rises
        FROM floors WINDOW w AS (PARTITION BY {CONTAINER_KEYS} ORDER BY period))
    SELECT {CONTAINER_KEYS}, min(period) AS first_ts, max(period) AS last_ts, count(*) AS periods,
           min(lowest) AS first_floor, max(lowest) AS last_floor,
           (max(lowest) - min(lowest)) / (count(*) - 1) * 30 AS growth_per_hour
    FROM (SELECT *, count_if(rises IS NOT TRUE) OVER (PARTITION BY {CONTAINER_KEYS} ORDER BY period) AS stretch
          FROM compared)
    GROUP BY {CONTAINER_KEYS}, stretch
    HAVING periods >= 6"""

POD_SUMS = f"""
    SELECT node, ts, count(*) AS series_count, count(DISTINCT (namespace, pod)) AS pod_count,
           {each("coalesce(sum($), 0) AS aggregated_$", POD_METRICS)}
    FROM ({POD_READINGS}) GROUP BY node, ts"""

METRIC_PEAKS = f"""
    SELECT node, metric, ts, row_number() OVER (PARTITION BY node, metric ORDER BY ts) - 1 AS sample_index, value,
           (value - min(value) OVER w) / (max(value) OVER w - min(value) OVER w) AS scaled,
           quantile_cont(value, 0.95) OVER w AS threshold
    FROM ({NODE_VALUES}) WINDOW w AS (PARTITION BY node, metric)
    QUALIFY value IS NOT NULL
        AND (rank() OVER (PARTITION BY node, metric ORDER BY value) - 1) * 100 > (count(value) OVER w - 1) * 95"""

FLEET_PERCENTILES = f"""
    WITH sorted AS (
        SELECT metric, count(value) AS n, list(value ORDER BY value) FILTER (value IS NOT NULL) AS v
        FROM ({unpivot_metrics(POD_READINGS, "node", POD_METRICS)}) GROUP BY metric),
    ranks AS (SELECT *, (n - 1) * p // 100 + 1 AS i, (n - 1) * p % 100 / 100 AS share
              FROM sorted, unnest([90, 95, 99]) u(p)),
    cuts AS (SELECT *, v[i] + coalesce(v[i + 1] - v[i], 0) * share AS threshold FROM ranks)
    SELECT metric, p AS percentile, n AS value_count, threshold,
           coalesce(len([x FOR x IN v IF x > threshold]), 0) AS above_count
    FROM cuts"""

EXPORTED_NODES = f"SELECT DISTINCT node, ts, {each('if(isnan($), NULL, $) AS $', NODE_METRICS)} FROM node_metrics"

EXPORTED_PODS = f"""
    SELECT DISTINCT {CONTAINER_KEYS}, ts, {each("if(isnan($), NULL, $) AS $", POD_METRICS)} FROM pod_metrics"""

FLATLINES = f"""
    SELECT node, metric, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS readings, value
    FROM (SELECT *, row_number() OVER (PARTITION BY node, metric ORDER BY ts)
                    - row_number() OVER (PARTITION BY node, metric, value ORDER BY ts) AS stretch
          FROM ({NODE_VALUES}) WHERE value IS NOT NULL)
    GROUP BY node, metric, value, stretch HAVING count(*) >= 20"""

_STEP_START = "anchor + to_minutes(floor((epoch_us(ts) - epoch_us(anchor) + 7500000) / 60000000)::BIGINT) AS ts"
_METRIC_WINDOW = "OVER (PARTITION BY node, metric)"
_RESIDUALS = f"""
    SELECT *, (rest - level) / nullif(greatest(1.4826 * median(abs(rest - level)) {_METRIC_WINDOW}, 1e-6 * abs(value)), 0) AS z
    FROM (SELECT *, value - slope * pod_sum AS rest, median(value - slope * pod_sum) {_METRIC_WINDOW} AS level FROM $)"""

UNACCOUNTED_LOAD = f"""
    WITH anchors AS (SELECT node, min(ts) AS anchor FROM node_metrics GROUP BY node),
    nodes AS (SELECT node, metric, {_STEP_START}, avg(value) AS value
              FROM ({NODE_VALUES}) JOIN anchors USING (node) GROUP BY 1, 2, 3),
    containers AS (SELECT node, metric[5:] AS metric, {_STEP_START}, avg(value) AS mean
                   FROM ({unpivot_metrics(POD_READINGS, f"{CONTAINER_KEYS}, ts", POD_METRICS[:2])}) JOIN anchors USING (node)
                   GROUP BY 1, 2, 3, namespace, pod, container),
    pairs AS (SELECT node, metric, ts, value, sum(mean) AS pod_sum FROM nodes JOIN containers USING (node, metric, ts)
              GROUP BY ALL HAVING abs(value) < 1e140 AND abs(pod_sum) < 1e140),
    rough AS (SELECT node, metric, ts, value, pod_sum,
                     coalesce(median(if(abs(run) > 1e-6 * greatest(1, abs(pod_sum)), rise / run, NULL))
                              {_METRIC_WINDOW}, 0) AS slope
              FROM (SELECT *, value - lag(value) OVER w AS rise, pod_sum - lag(pod_sum) OVER w AS run
                    FROM pairs WINDOW w AS (PARTITION BY node, metric ORDER BY ts))),
    refitted AS (SELECT node, metric, ts, value, pod_sum,
                        if(stddev_pop(x) {_METRIC_WINDOW} > 1e-12 * greatest(1, abs(avg(x) {_METRIC_WINDOW})),
                           regr_slope(value, x) {_METRIC_WINDOW}, slope) AS slope
                 FROM (SELECT *, if(abs(z) <= 3, pod_sum, NULL) AS x FROM ({each(_RESIDUALS, ["rough"])})))
    SELECT node, metric, ts, value, pod_sum, level + slope * pod_sum AS expected, z AS excess_z
    FROM ({each(_RESIDUALS, ["refitted"])}) WHERE z > 3"""
