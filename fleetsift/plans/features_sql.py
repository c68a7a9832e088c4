"""Expected results of the feature jobs, expressed as DuckDB SQL queries."""

from collections.abc import Sequence

from fleetsift.plans.common_sql import each, fill_missing_sql
from fleetsift.plans.history_sql import (
    CONTAINER_KEYS,
    NODE_READINGS,
    POD_READINGS,
    POD_SUMS,
)
from fleetsift.schemas import NODE_METRICS, POD_USAGE

METRICS = (*NODE_METRICS, "aggregated_pod_cpu_usage", "aggregated_pod_memory_usage")
_RATIOS = {
    "agg_pod_cpu_to_node_cpu_ratio": "aggregated_pod_cpu_usage / (cpu_usage + 1e-9)",
    "agg_pod_mem_to_node_mem_ratio": "aggregated_pod_memory_usage / (memory_usage + 1e-9)",
    "node_net_rx_tx_ratio": "network_receive_bytes / (network_transmit_bytes + 1e-9)",
}
_FAMILIES = ("$", "$_diff", "$_rolling_mean, $_rolling_std", "$_lag1")
FEATURES = (
    *(name for family in _FAMILIES for name in each(family, METRICS).split(", ")),
    *_RATIOS,
    "hour_of_day",
)


def with_ratios(source: str, fallback: str = "NULL") -> str:
    """Build a query that adds the three ratio columns, replacing non-finite ratios with `fallback`."""
    ratios = ", ".join(
        f"if(isfinite({sql}), {sql}, {fallback}) AS {name}"
        for name, sql in _RATIOS.items()
    )
    return f"SELECT *, {ratios} FROM ({source})"


def features(
    source: str,
    keys: str,
    metrics: Sequence[str] = METRICS,
    ratios: Sequence[str] = tuple(_RATIOS),
) -> str:
    """Build a query that derives features from gap-filled timelines. `source` must already contain the ratios."""
    return f"""
        SELECT {keys}, ts, {each("$", metrics)},
               {each("coalesce($ - $_lag, lead($ - $_lag) OVER w, 0) AS $_diff", metrics)},
               {each("$_mean AS $_rolling_mean, coalesce($_std, lead($_std) OVER w, 0) AS $_rolling_std", metrics)},
               {each("coalesce($_lag, lead($_lag) OVER w, 0) AS $_lag1", metrics)},
               {each("$,", ratios, " ")} hour(ts)::INT AS hour_of_day
        FROM (SELECT *, {each("lag($) OVER f AS $_lag, avg($) OVER f AS $_mean", metrics)},
                     {each("list_stddev_samp(list($) OVER f) AS $_std", metrics)}
              FROM ({source}) WINDOW f AS (PARTITION BY {keys} ORDER BY ts ROWS 19 PRECEDING))
        WINDOW w AS (PARTITION BY {keys} ORDER BY ts)"""


def z_score(value: str, mean: str, stddev: str) -> str:
    """Build a z-score expression that evaluates to 0 when the standard deviation is negligible."""
    return f"if({stddev} <= 1e-12 * greatest(1, abs({mean})), 0, ({value} - {mean}) / {stddev})"


JOINED_READINGS = f"""
    SELECT node, ts, {each("$", METRICS)} FROM ({NODE_READINGS}) FULL JOIN ({POD_SUMS}) USING (node, ts)"""

COMBINED_TABLE = fill_missing_sql(JOINED_READINGS, "node", METRICS)

NODE_FEATURES = features(
    fill_missing_sql(with_ratios(COMBINED_TABLE), "node", list(_RATIOS)), "node"
)

POD_FEATURES = features(
    fill_missing_sql(POD_READINGS, CONTAINER_KEYS, POD_USAGE),
    CONTAINER_KEYS,
    POD_USAGE,
    (),
)

_STEP = "time_bucket(INTERVAL 15 SECOND, ts) AS ts"
_FLEET_TOTALS = f"""
    SELECT 'fleet' AS scope, *
    FROM (SELECT {_STEP}, {each("avg($) AS $", NODE_METRICS)} FROM ({NODE_READINGS}) GROUP BY 1)
    FULL JOIN (SELECT {_STEP}, {each("coalesce(sum($), 0) AS aggregated_$", POD_USAGE)}
               FROM ({POD_READINGS}) GROUP BY 1)
    USING (ts)"""
_FLEET_RATIOS = fill_missing_sql(
    with_ratios(fill_missing_sql(_FLEET_TOTALS, "scope", METRICS)),
    "scope",
    list(_RATIOS),
)

FLEET_FEATURES = f"SELECT * EXCLUDE (scope) FROM ({features(_FLEET_RATIOS, 'scope')})"

STANDARDIZED_FEATURES = f"""
    SELECT node, ts, row_number() OVER (PARTITION BY node ORDER BY ts) - 1 AS sample_index,
           {each(z_score("$", "avg($) OVER w", "stddev_pop($) OVER w") + " AS $", FEATURES)}
    FROM ({NODE_FEATURES}) WINDOW w AS (PARTITION BY node)"""

FEATURE_STATISTICS = f"""
    WITH cells AS MATERIALIZED (
        SELECT node, unnest({list(FEATURES)}) AS feature, unnest(range({len(FEATURES)}))::INT AS feature_index,
               unnest([{each("$", FEATURES)}]) AS value
        FROM ({NODE_FEATURES})),
    nodes AS (SELECT feature, stddev_pop(value) <= 1e-12 * greatest(1, abs(avg(value))) AS is_constant
              FROM cells GROUP BY feature, node)
    SELECT * FROM (SELECT feature, feature_index, count(*) AS row_count, avg(value) AS mean, stddev_pop(value) AS std,
                          min(value) AS min_value, max(value) AS max_value FROM cells GROUP BY ALL)
    JOIN (SELECT feature, count(*) FILTER (is_constant) AS constant_nodes FROM nodes GROUP BY feature)
    USING (feature)"""
