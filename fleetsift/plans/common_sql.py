"""DuckDB SQL fragments shared by the jobs' reference queries."""

from collections.abc import Sequence


def each(template: str, columns: Sequence[str], separator: str = ", ") -> str:
    """Render the template for each column, replacing `$` with the column name, and join the results."""
    return separator.join(template.replace("$", column) for column in columns)


def label_json(entries: str) -> str:
    """Return SQL that serializes a list of key-value structs as compact JSON with sorted keys."""
    pairs = f"[to_json(e.key) || ':' || to_json(e.value) FOR e IN list_sort({entries})]"
    return f"('{{' || coalesce(array_to_string({pairs}, ','), '') || '}}')"


def unpivot_metrics(source: str, keys: str, metrics: Sequence[str]) -> str:
    """Return SQL that unpivots to one row per source row and metric."""
    return " UNION ALL ".join(
        f"SELECT {keys}, '{m}' AS metric, {m} AS value FROM ({source})" for m in metrics
    )


def fill_missing_sql(
    source: str,
    keys: str,
    columns: Sequence[str],
    default: str = "0",
    extend_back: bool = True,
) -> str:
    """Return SQL that fills nulls by linear interpolation over row position.

    Trailing nulls are forward-filled, and leading nulls are backward-filled if `extend_back` is set. Any remaining
    nulls are set to `default`.
    """
    neighbour_exprs = each(
        """last_value($ IGNORE NULLS) OVER past AS $_u,
           last_value(if($ IS NULL, NULL, i) IGNORE NULLS) OVER past AS $_p,
           last_value($ IGNORE NULLS) OVER future AS $_v,
           last_value(if($ IS NULL, NULL, i) IGNORE NULLS) OVER future AS $_q""",
        columns,
    )
    fallbacks = "$_u, $_v" if extend_back else "$_u"
    fill_exprs = each(
        f"coalesce($, $_u + ($_v - $_u) * (i - $_p) / ($_q - $_p), {fallbacks}, {default}) AS $",
        columns,
    )
    return f"""
        SELECT * EXCLUDE (i, {each("$_u, $_p, $_v, $_q", columns)}) REPLACE ({fill_exprs})
        FROM (SELECT *, {neighbour_exprs}
              FROM (SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY ts) AS i FROM ({source}))
              WINDOW past AS (PARTITION BY {keys} ORDER BY ts ROWS UNBOUNDED PRECEDING),
                     future AS (PARTITION BY {keys} ORDER BY ts DESC ROWS UNBOUNDED PRECEDING))"""


def resample_sql(source: str, keys: str) -> str:
    """Return SQL that resamples each timeline to a 15-second grid from its first timestamp, with an `observed` flag."""
    return f"""
        WITH points AS MATERIALIZED (SELECT *, true AS observed FROM ({source})),
        grid AS (SELECT {keys}, unnest(generate_series(min(ts), max(ts), INTERVAL 15 SECOND)) AS ts
                 FROM points GROUP BY {keys})
        SELECT * REPLACE (observed IS NOT NULL AS observed) FROM grid LEFT JOIN points USING ({keys}, ts)"""
