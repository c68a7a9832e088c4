"""DuckDB reference queries for the tuning job outputs that do not require a fitted model."""

from fleetsift.plans.features_sql import COMBINED_TABLE

INCIDENT_PEAKS = f"""
WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY node ORDER BY ts) - 1 AS place, count(*) OVER (PARTITION BY node) AS n
    FROM ({COMBINED_TABLE})
), hit AS (
    SELECT *, [place >= k * n // 5 AND place < k * n // 5 + ceil(n / 200) FOR k IN [1, 2, 3, 4]] AS hits FROM placed
), planted AS (
    SELECT node, ts, k, incident, hits[k] AS is_hit, CASE k
        WHEN 2 THEN memory_usage * if(hits[2], 1.1, 1)
        WHEN 4 THEN network_transmit_bytes * if(hits[4], 3, 1)
        ELSE cpu_usage * if(hits[1], 2, 1) * if(hits[3], 2, 1) END AS x
    FROM hit, (VALUES (1, 'pod_cpu_spike'), (2, 'pod_memory_jump'), (3, 'hidden_load'), (4, 'traffic_burst'))
        AS incidents (k, incident)
), scaled AS (
    SELECT *, avg(x) OVER timeline AS mean, stddev_pop(x) OVER timeline AS sigma
    FROM planted WINDOW timeline AS (PARTITION BY node, k)
)
SELECT node, incident, min(ts) AS start_ts, max(ts) AS end_ts,
       max(if(sigma <= 1e-12 * greatest(1, abs(mean)), 0, (x - mean) / sigma)) AS peak_z
FROM scaled WHERE is_hit GROUP BY node, incident
"""
