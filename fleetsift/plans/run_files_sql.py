"""DuckDB reference queries for the collector file jobs."""

from collections.abc import Sequence

from fleetsift.plans.common_sql import (
    unpivot_metrics,
    each,
    fill_missing_sql,
    label_json,
)
from fleetsift.schemas import NODE_METRICS, POD_METRICS


def _split_csv_line(line: str) -> str:
    return f"""[if(c[1] = '"', replace(c[2:-2], '""', '"'), c)
                FOR c IN regexp_extract_all({line} || ',', '("(?:[^"]|"")*"|[^,]*),', 1)]"""


_FILES = f"""
    SELECT *, if(kind = 'node', 1, list_position(header, 'timestamp')) AS time_at,
           list_intersect(header, if(kind = 'node', {list(NODE_METRICS)}, {list(POD_METRICS)})) AS metrics
    FROM (SELECT *, [if(kind = 'node' AND i = 1, '', name) FOR name, i IN {_split_csv_line("lines[1]")}] AS header
          FROM (SELECT DISTINCT run_id, node, kind, written_at,
                       [rtrim(l, chr(13)) FOR l IN string_split(csv_text, chr(10))
                        IF trim(l, ' ' || chr(13)) <> ''] AS lines
                FROM metric_files))"""

_LINES = rf"""
    SELECT *, if(regexp_full_match(cells[time_at], '\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d+)?'),
                 TRY_CAST(cells[time_at] AS TIMESTAMP), NULL) AS ts
    FROM (SELECT *, {_split_csv_line("line")} AS cells
          FROM (SELECT * EXCLUDE (lines), unnest(range(len(lines))) AS line_number, unnest(lines) AS line
                FROM ({_FILES})))"""

_READABLE_LINES = f"""
    SELECT * FROM ({_LINES})
    QUALIFY NOT bool_or(time_at IS NULL OR len(cells) > len(header) OR (line_number > 0 AND ts IS NULL)
                        OR len(regexp_extract_all(line, '"')) % 2 = 1) OVER (PARTITION BY run_id, kind)"""

_LABELS = f"""[{{'key': name, 'value': cells[i]}} FOR name, i IN header
               IF kind = 'pod' AND name <> 'timestamp' AND name NOT IN {POD_METRICS} AND cells[i] NOT IN ('', 'N/A')]"""


def _rows(kind: str, metrics: Sequence[str]) -> str:
    value_expr = "TRY_CAST(cells[list_position(header, '$')] AS DOUBLE)"
    return f"""
        SELECT run_id, node, written_at, {label_json(_LABELS)} AS series_id, ts,
               {each(f"if(isfinite({value_expr}), {value_expr}, NULL) AS $", metrics)}
        FROM ({_READABLE_LINES}) WHERE kind = '{kind}' AND line_number > 0
        QUALIFY row_number() OVER (PARTITION BY run_id, series_id, ts ORDER BY line_number) = 1"""


def _history_sql(kind: str, series_keys: str, metrics: Sequence[str]) -> str:
    return f"""
        SELECT {series_keys}, ts, run_id, written_at, {each("$", metrics)} FROM ({_rows(kind, metrics)})
        QUALIFY row_number() OVER (PARTITION BY {series_keys}, ts ORDER BY written_at DESC, run_id DESC) = 1"""


NODE_FILE_ROWS = f"SELECT run_id, node, ts, {each('$', NODE_METRICS)} FROM ({_rows('node', NODE_METRICS)})"

POD_FILE_ROWS = f"""
    SELECT run_id, node, series_id,
           {each("coalesce(series_id ->> '$', 'N/A') AS $", ["namespace", "pod", "container"])},
           ts, {each("$", POD_METRICS)}
    FROM ({_rows("pod", POD_METRICS)})"""

NODE_HISTORY = _history_sql("node", "node", NODE_METRICS)

POD_HISTORY = _history_sql("pod", "node, series_id", POD_METRICS)

_FILE_STATUS = f"""
    SELECT run_id, node, kind, metrics, coalesce(n, 0) AS n,
           CASE WHEN n_lines IS NULL THEN 'unreadable' WHEN n_lines = 1 THEN 'no_rows'
                WHEN len(metrics) = 0 THEN 'no_metrics' ELSE 'ok' END AS status
    FROM ({_FILES})
    LEFT JOIN (SELECT run_id, kind, count(*) AS n_lines FROM ({_READABLE_LINES}) GROUP BY ALL) USING (run_id, kind)
    LEFT JOIN (SELECT run_id, 'node' AS kind, count(*) AS n FROM ({NODE_FILE_ROWS}) GROUP BY run_id
               UNION ALL SELECT run_id, 'pod', count(*) FROM ({POD_FILE_ROWS}) GROUP BY run_id) USING (run_id, kind)"""

_RUNS = f"""
    SELECT *, 'ok' IN (node_status, pod_status) AND node_status NOT IN ('missing', 'unreadable')
              AND pod_status NOT IN ('missing', 'unreadable') AS ready
    FROM (SELECT run_id, node,
                 {each("coalesce(max(status) FILTER (kind = '$'), 'missing') AS $_status", ["node", "pod"])},
                 {each("coalesce(max(n) FILTER (kind = '$'), 0) AS $_rows", ["node", "pod"])},
                 flatten(list(metrics) FILTER (status = 'ok')) AS metrics
          FROM ({_FILE_STATUS}) GROUP BY run_id, node)"""

RUN_STATUS = f"SELECT * EXCLUDE (metrics) FROM ({_RUNS})"

_RUN_NODE_ROWS_WITH_POD_SUMS = f"""
    SELECT * FROM ({NODE_FILE_ROWS})
    FULL JOIN (SELECT run_id, node, ts, {each("coalesce(sum($), 0) AS $", POD_METRICS)}
               FROM ({POD_FILE_ROWS}) GROUP BY ALL)
    USING (run_id, node, ts)"""

COMBINED_RUNS = f"""
    SELECT run_id, node, ts, {each("if(list_contains(metrics, '$'), $, NULL) AS $", NODE_METRICS)},
           {each("if(list_contains(metrics, '$'), $, NULL) AS aggregated_$", POD_METRICS)}
    FROM ({fill_missing_sql(_RUN_NODE_ROWS_WITH_POD_SUMS, "run_id, node", (*NODE_METRICS, *POD_METRICS))}) JOIN ({_RUNS}) USING (run_id, node)
    WHERE ready"""

OVERLAP_CONFLICTS = f"""
    SELECT node, metric, count(*) AS known_times, count(*) FILTER (runs > 1) AS shared_times,
           count(*) FILTER (versions > 1) AS conflicting_times, max(spread) AS max_spread
    FROM (SELECT node, metric, count(DISTINCT run_id) AS runs, count(DISTINCT value) AS versions,
                 max(value) - min(value) AS spread
          FROM ({unpivot_metrics(NODE_FILE_ROWS, "run_id, node, ts", NODE_METRICS)})
          WHERE value IS NOT NULL GROUP BY node, metric, ts)
    GROUP BY node, metric"""
