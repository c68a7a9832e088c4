"""DuckDB reference queries for the collector jobs."""

from fleetsift.plans.common_sql import each, fill_missing_sql, resample_sql, label_json
from fleetsift.schemas import NODE_METRICS, POD_METRICS

_RUN_KEYS = "run_id, node"

_RESPONSES = """
    SELECT *, CASE WHEN http_status IS NULL THEN 'no_response' WHEN http_status >= 400 THEN 'http_error'
                   WHEN doc IS NULL THEN 'bad_json' WHEN len(series) = 0 THEN 'no_result'
                   WHEN list_bool_or([json_type(s, '$.values') IS DISTINCT FROM 'ARRAY' FOR s IN series])
                   THEN 'missing_values' END AS failure
    FROM (SELECT *, if(http_status < 400 AND json_type(doc, '$.data.result') = 'ARRAY',
                       json_extract(doc, '$.data.result[*]'), []) AS series
          FROM (SELECT DISTINCT *, if(json_valid(body), body, NULL) AS doc FROM range_responses))"""

_POINTS = f"""
    SELECT * EXCLUDE (point, seconds, number),
           if(isfinite(seconds), make_timestamp(round(seconds * 1e6)::BIGINT), NULL) AS ts,
           if(isnan(number), NULL, number) AS value
    FROM (SELECT *, TRY_CAST(point ->> 0 AS DOUBLE) AS seconds, TRY_CAST(point ->> 1 AS DOUBLE) AS number
          FROM (SELECT * EXCLUDE (points), {label_json("labels")} AS series_id,
                       unnest(range(len(points)))::INT AS point_pos, unnest(points) AS point
                FROM (SELECT * EXCLUDE (s), coalesce(map_entries((s -> 'metric')::MAP(TEXT, TEXT)), []) AS labels,
                             if(json_type(s, '$.values') = 'ARRAY', json_extract(s, '$.values[*]'), []) AS points
                      FROM (SELECT run_id, node, metric, range_end, failure,
                                   unnest(range(len(series)))::INT AS series_pos, unnest(series) AS s
                            FROM ({_RESPONSES})))))"""

_DEDUPLICATED_POINTS = f"""
    SELECT * FROM ({_POINTS}) WHERE failure IS NULL AND ts IS NOT NULL AND value IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_id, metric, series_id, ts ORDER BY series_pos, point_pos) = 1"""

NODE_SAMPLES = f"SELECT * FROM ({_DEDUPLICATED_POINTS}) WHERE isfinite(value) AND metric IN {NODE_METRICS}"

FETCH_OUTCOMES = """
    SELECT DISTINCT run_id, metric, node, floor(epoch(range_start))::BIGINT AS start_epoch,
           floor(epoch(range_end))::BIGINT AS end_epoch,
           CASE WHEN http_status IS NULL THEN 'no_response' WHEN http_status >= 400 THEN 'http_error' ELSE 'fetched' END
           AS outcome,
           if(http_status < 400, coalesce(strlen(body), 0), NULL) AS body_bytes
    FROM range_responses"""

ALL_POINTS = f"SELECT run_id, metric, series_pos, point_pos, series_id, ts, value FROM ({_POINTS})"

CLEAN_SAMPLES = (
    f"SELECT run_id, node, metric, series_id, ts, value FROM ({_DEDUPLICATED_POINTS})"
)

RESPONSE_STATUS = f"""
    SELECT run_id, metric, node, coalesce(failure, if(n_valid > 0, 'ok', 'no_valid_points')) AS status,
           coalesce(n, 0) AS points, coalesce(n - n_valid, 0) AS invalid_points,
           coalesce(n_valid - n_unique, 0) AS duplicate_points
    FROM ({_RESPONSES})
    LEFT JOIN (SELECT run_id, metric, count(*) AS n, count(*) FILTER (ts IS NOT NULL AND value IS NOT NULL) AS n_valid,
                      count(DISTINCT (series_id, ts)) FILTER (ts IS NOT NULL AND value IS NOT NULL) AS n_unique
               FROM ({_POINTS}) WHERE failure IS NULL GROUP BY ALL) USING (run_id, metric)"""

_MEANS = each("avg(value) FILTER (metric = '$') AS $", NODE_METRICS)
_COLLECTED = f"""
    SELECT {_RUN_KEYS}, list(DISTINCT metric) AS metrics FROM ({_DEDUPLICATED_POINTS}) WHERE isfinite(value) GROUP BY ALL"""
_IF_COLLECTED = "if(list_contains(metrics, '$'), $, NULL) AS $"
_NODE_GRID = resample_sql(
    f"SELECT {_RUN_KEYS}, ts, {_MEANS} FROM ({NODE_SAMPLES}) GROUP BY ALL", _RUN_KEYS
)

NODE_TABLE = f"""
    SELECT {_RUN_KEYS}, ts, {each(_IF_COLLECTED, NODE_METRICS)}
    FROM ({fill_missing_sql(_NODE_GRID, _RUN_KEYS, NODE_METRICS)}) JOIN ({_COLLECTED}) USING ({_RUN_KEYS})"""

_SNAPPED_MEANS = f"""
    SELECT {_RUN_KEYS}, snapped AS ts, {_MEANS}, count(*) FILTER (snapped <> sampled) AS moved
    FROM (SELECT {_RUN_KEYS}, metric, value, ts AS sampled,
                 make_timestamp(origin + floor((epoch_us(ts) - origin) / 15e6 + 0.5)::BIGINT * 15000000) AS snapped
          FROM ({NODE_SAMPLES})
          JOIN (SELECT {_RUN_KEYS}, epoch_us(min(range_start)) AS origin FROM range_responses GROUP BY ALL) USING ({_RUN_KEYS}))
    GROUP BY {_RUN_KEYS}, snapped"""

SNAPPED_NODE_TABLE = f"""
    SELECT {_RUN_KEYS}, ts, {each("$", NODE_METRICS)}, coalesce(moved, 0) AS moved_samples
    FROM ({fill_missing_sql(resample_sql(_SNAPPED_MEANS, _RUN_KEYS), _RUN_KEYS, NODE_METRICS, "NULL")})"""


def _merge_step(index: int) -> str:
    """Build CTEs that join `merged_<index>`, the metrics merged so far, with the next metric on their shared labels."""
    metric = POD_METRICS[index]
    merged_metrics = list(POD_METRICS[:index])
    join_key = label_json("[l FOR l IN labels IF list_contains(names, l.key)]")
    return f"""
        shared_{index} AS (
            SELECT {_RUN_KEYS}, list(name) AS names FROM names
            WHERE list_contains(metrics, '{metric}') AND list_has_any(metrics, {merged_metrics}) GROUP BY ALL),
        merged_{index + 1} AS (
            SELECT {_RUN_KEYS}, ts, list_distinct(list_concat(a.labels, b.labels)) AS labels,
                   {each("$", merged_metrics)}, value AS {metric}
            FROM (SELECT *, {join_key} AS shared FROM merged_{index} LEFT JOIN shared_{index} USING ({_RUN_KEYS})) a
            FULL JOIN (SELECT *, {join_key} AS shared FROM samples LEFT JOIN shared_{index} USING ({_RUN_KEYS})
                       WHERE metric = '{metric}') b USING ({_RUN_KEYS}, ts, shared))"""


_ALL_LABELS = "[{'key': n, 'value': coalesce([l.value FOR l IN labels IF l.key = n][1], 'N/A')} FOR n IN names]"

MERGED_POD_METRICS = f"""
    WITH samples AS MATERIALIZED (
        SELECT {_RUN_KEYS}, metric, ts, kept AS labels, arg_min(value, series_id) AS value
        FROM (SELECT *, list_sort([l FOR l IN labels IF l.key NOT IN ('cpu', '__name__') AND l.value <> 'N/A']) AS kept
              FROM ({_DEDUPLICATED_POINTS}) WHERE isfinite(value) AND metric IN {POD_METRICS})
        GROUP BY {_RUN_KEYS}, metric, ts, kept),
    names AS MATERIALIZED (
        SELECT {_RUN_KEYS}, l.key AS name, list(DISTINCT metric) AS metrics
        FROM (SELECT {_RUN_KEYS}, metric, unnest(labels) AS l FROM samples) GROUP BY ALL),
    merged_1 AS (SELECT {_RUN_KEYS}, ts, labels, value AS {POD_METRICS[0]} FROM samples WHERE metric = '{POD_METRICS[0]}'),
    {", ".join(_merge_step(index) for index in (1, 2, 3))}
    SELECT {_RUN_KEYS}, {label_json(_ALL_LABELS)} AS series_id, ts, {each("$", POD_METRICS)}
    FROM merged_4 LEFT JOIN (SELECT {_RUN_KEYS}, list(name) AS names FROM names GROUP BY ALL) USING ({_RUN_KEYS})"""

_SERIES_KEYS = f"{_RUN_KEYS}, series_id"

POD_TABLE = f"""
    SELECT {_SERIES_KEYS}, ts, {each(_IF_COLLECTED, POD_METRICS)}
    FROM ({fill_missing_sql(resample_sql(MERGED_POD_METRICS, _SERIES_KEYS), _SERIES_KEYS, POD_METRICS)}) JOIN ({_COLLECTED}) USING ({_RUN_KEYS})"""

RUN_FILES = f"""
    SELECT {_RUN_KEYS}, kind, n IS NOT NULL AS written, coalesce(n, 0) AS row_count,
           coalesce(metrics, 0)::INT AS metric_count,
           coalesce(labels, 0)::INT AS label_count, first_ts, last_ts
    FROM (SELECT DISTINCT {_RUN_KEYS}, unnest(['node', 'pod']) AS kind FROM range_responses)
    LEFT JOIN (
        SELECT {_RUN_KEYS}, 'node' AS kind, count(*) AS n, {each("sign(count($))", NODE_METRICS, " + ")} AS metrics,
               0 AS labels, min(ts) AS first_ts, max(ts) AS last_ts
        FROM ({NODE_TABLE}) GROUP BY {_RUN_KEYS}
        UNION ALL
        SELECT {_RUN_KEYS}, 'pod', count(*), {each("sign(count($))", POD_METRICS, " + ")}, max(len(json_keys(series_id))),
               min(ts), max(ts)
        FROM ({POD_TABLE}) GROUP BY {_RUN_KEYS}) USING ({_RUN_KEYS}, kind)"""
