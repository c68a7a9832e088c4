"""DuckDB reference queries for the raw sample jobs."""

from fleetsift.plans.common_sql import each, fill_missing_sql, resample_sql, label_json
from fleetsift.schemas import NODE_METRICS, POD_METRICS

SAMPLES_WITH_SERIES_ID = (
    f"SELECT *, {label_json('map_entries(labels)')} AS series_id FROM raw_samples"
)


def deduplicate_samples_sql(condition: str) -> str:
    """Build SQL that filters samples by `condition` and keeps the lowest id per series and non-null timestamp."""
    return f"""
        SELECT * FROM ({SAMPLES_WITH_SERIES_ID}) WHERE ts IS NOT NULL AND {condition}
        QUALIFY row_number() OVER (PARTITION BY node, metric, series_id, ts ORDER BY sample_id) = 1"""


def _windowed_samples_sql(condition: str) -> str:
    """Build SQL that pairs each finite sample with every step `t` whose five-minute lookback window contains it."""
    return f"""
        SELECT * FROM (
            SELECT node, metric, series_id, ts, value, epoch_us(ts) AS us,
                   (epoch_us(ts) // 15000000 + unnest(range(-1, 22))) * 15000000 AS t
            FROM ({deduplicate_samples_sql(f"isfinite(value) AND {condition}")}))
        WHERE us <= t AND us > t - 300000000"""


def _label_sql(name: str) -> str:
    return f"coalesce(json_extract_string(series_id, '{name}'), '')"


_HAS_POD_LABELS = f"{_label_sql('pod')} <> '' AND {_label_sql('namespace')} <> ''"
_COMMON_LABELS = (
    "container",
    "cpu",
    "device",
    "interface",
    "mode",
    "namespace",
    "pod",
    "team",
    "zone",
)

UNIQUE_SAMPLES = f"SELECT node, metric, series_id, ts, sample_id, value FROM ({deduplicate_samples_sql('NOT isnan(value)')})"

ARCHIVE_RECONCILIATION = f"""
    WITH received AS (
        SELECT node, metric, count(*) AS input_rows,
               count(*) FILTER (ts IS NULL OR value IS NULL OR isnan(value)) AS invalid_rows
        FROM raw_samples GROUP BY ALL),
    kept AS (
        SELECT node, metric, count(*) AS n, count(DISTINCT ts::DATE) AS n_days, min(ts) AS first_ts, max(ts) AS last_ts
        FROM ({UNIQUE_SAMPLES}) GROUP BY ALL)
    SELECT node, metric, input_rows, invalid_rows, input_rows - invalid_rows - coalesce(n, 0) AS duplicate_rows,
           coalesce(n, 0) AS stored_rows, coalesce(n_days, 0) AS stored_days, first_ts, last_ts
    FROM received LEFT JOIN kept USING (node, metric)"""

TRAILING_HOUR = f"""
    SELECT DISTINCT sample_id, node, metric, series_id, ts, value FROM ({SAMPLES_WITH_SERIES_ID})
    WHERE ts >= (SELECT max(ts) FROM raw_samples) - INTERVAL 3600 SECOND
      AND (metric = 'node_cpu_seconds_total' AND {_label_sql("mode")} <> 'idle'
           OR metric = 'container_cpu_usage_seconds_total' AND {_label_sql("cpu")} = 'total' AND {_HAS_POD_LABELS}
           OR metric = 'container_memory_working_set_bytes' AND {_HAS_POD_LABELS})"""

LABEL_COLUMNS = f"""
    SELECT DISTINCT sample_id, node, metric, ts, value,
           {each('''coalesce(labels['$'], 'N/A') AS "$"''', _COMMON_LABELS)},
           coalesce(len([k FOR k IN map_keys(labels) IF k NOT IN {_COMMON_LABELS}]), 0)::INT AS other_labels
    FROM raw_samples"""

LABEL_INVENTORY = f"""
    WITH series AS (SELECT metric, first(labels) AS labels
                    FROM ({SAMPLES_WITH_SERIES_ID}) GROUP BY node, metric, series_id),
    entries AS (SELECT metric, count(*) OVER (PARTITION BY metric) AS total, unnest(map_entries(labels)) AS e
                FROM series)
    SELECT metric, e.key AS label_name, count(*) AS series_with, count(*) FILTER (e.value = '') AS series_empty,
           max(total) - count(*) AS series_without, count(DISTINCT e.value) AS distinct_values
    FROM entries GROUP BY ALL"""

COUNTER_RATES = f"""
    WITH members AS (
        SELECT *, lag(value) OVER (PARTITION BY node, metric, series_id, t ORDER BY us) AS previous
        FROM ({_windowed_samples_sql("ends_with(metric, '_total')")})),
    spans AS (
        SELECT node, metric, series_id, t, arg_min(value, us) AS f,
               arg_max(value, us) - arg_min(value, us) + sum(if(value < previous, previous, 0)) AS rise,
               (max(us) - min(us)) / 1e6 AS span, (max(us) - min(us)) / 1e6 / (count(*) - 1) AS gap,
               (min(us) - (t - 300000000)) / 1e6 AS a, (t - max(us)) / 1e6 AS b
        FROM members GROUP BY node, metric, series_id, t HAVING count(*) >= 2),
    edges AS (SELECT * REPLACE (if(a >= 1.1 * gap, gap / 2, a) AS a, if(b >= 1.1 * gap, gap / 2, b) AS b) FROM spans)
    SELECT node, metric, series_id, make_timestamp(t) AS ts,
           rise * (span + if(rise > 0 AND f >= 0, least(a, span * f / rise), a) + b) / span / 300 AS rate
    FROM edges"""

COUNTER_RESETS = f"""
    SELECT node, metric, series_id, count(*) AS samples, count(*) FILTER (value < previous) AS resets,
           max(ts) FILTER (value < previous) AS last_reset_ts,
           arg_max(value, ts) - arg_min(value, ts) + sum(if(value < previous, previous, 0)) AS increase
    FROM (SELECT *, lag(value) OVER (PARTITION BY node, metric, series_id ORDER BY ts) AS previous
          FROM ({deduplicate_samples_sql("isfinite(value) AND ends_with(metric, '_total')")}))
    GROUP BY ALL"""

GAUGE_STEPS = f"""
    SELECT node, metric, series_id, make_timestamp(t) AS ts, make_timestamp(max(us)) AS sample_ts,
           arg_max(value, us) AS value
    FROM ({_windowed_samples_sql("NOT ends_with(metric, '_total')")}) GROUP BY node, metric, series_id, t"""

MEMORY_USED = f"""
    WITH gauges AS MATERIALIZED ({GAUGE_STEPS})
    SELECT node, series_id, ts, total.value - free.value AS memory_usage
    FROM gauges total JOIN gauges free USING (node, series_id, ts)
    WHERE total.metric = 'node_memory_MemTotal_bytes' AND free.metric = 'node_memory_MemFree_bytes'"""

STANDARD_METRICS = f"""
    SELECT node, name AS metric, series_id, ts, rate AS value
    FROM (SELECT *, CASE
              WHEN metric = 'node_cpu_seconds_total' AND {_label_sql("mode")} <> 'idle' THEN 'cpu_usage'
              WHEN metric = 'node_network_receive_bytes_total' THEN 'network_receive_bytes'
              WHEN metric = 'node_network_transmit_bytes_total' THEN 'network_transmit_bytes'
              WHEN NOT ({_HAS_POD_LABELS}) THEN NULL
              WHEN metric = 'container_cpu_usage_seconds_total' AND {_label_sql("cpu")} = 'total' THEN 'pod_cpu_usage'
              WHEN metric = 'container_network_receive_bytes_total' THEN 'pod_network_receive_bytes'
              WHEN metric = 'container_network_transmit_bytes_total' THEN 'pod_network_transmit_bytes' END AS name
          FROM ({COUNTER_RATES}))
    WHERE name IS NOT NULL
    UNION ALL SELECT node, 'memory_usage', series_id, ts, memory_usage FROM ({MEMORY_USED})
    UNION ALL SELECT node, 'pod_memory_usage', series_id, ts, value FROM ({GAUGE_STEPS})
              WHERE metric = 'container_memory_working_set_bytes' AND {_HAS_POD_LABELS}"""

_NODE_MEANS = f"""
    SELECT node, ts, {each("avg(value) FILTER (metric = '$') AS $", NODE_METRICS)}
    FROM ({STANDARD_METRICS}) WHERE metric IN {NODE_METRICS} GROUP BY ALL"""

NODE_TABLE = f"SELECT * EXCLUDE (observed) FROM ({fill_missing_sql(resample_sql(_NODE_MEANS, 'node'), 'node', NODE_METRICS, 'NULL')})"

_POD_KEYS = "node, namespace, pod"
_POD_SUMS = f"""
    SELECT node, {_label_sql("namespace")} AS namespace, {_label_sql("pod")} AS pod, ts,
           {each("sum(value) FILTER (metric = '$') AS $", POD_METRICS)}
    FROM ({STANDARD_METRICS}) WHERE metric IN {POD_METRICS} GROUP BY ALL"""

POD_TABLE = f"SELECT * EXCLUDE (observed) FROM ({fill_missing_sql(resample_sql(_POD_SUMS, _POD_KEYS), _POD_KEYS, POD_METRICS)})"
