"""Run range queries against a Prometheus-compatible server from the executors and persist the raw responses."""

import json
import math
from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetsift.cluster import materialize
from fleetsift.functions.labels import SeriesSelector
from fleetsift.functions.times import period_number
from fleetsift.operators.metrics import STANDARD_METRICS, Metric
from fleetsift.schemas import ALL_NODES, LOOKBACK, STEP, TABLE_SCHEMAS
from fleetsift.sources.stored_table import StoredTable, time_partition_expr

RANGE_ENDPOINT = "/api/v1/query_range"
TIMEOUT = timedelta(seconds=60)

# Takes a DataFrame of requests and adds the `http_status` and `body` columns.
ResponseSource = Callable[[DataFrame], DataFrame]

_REQUEST_KEYS = ["run_id", "metric"]
_LANDED_SCHEMA = f"{TABLE_SCHEMAS['range_responses']}, query string, start_epoch bigint, end_epoch bigint, outcome string"


def build_query_template(metric: Metric) -> str:
    """Build the PromQL template for a metric, with `%1$s` as the placeholder for the node label matcher."""

    def format_selector(selector: SeriesSelector) -> str:
        matchers = [
            f"{name}={json.dumps(value)}" for name, value in selector.equal.items()
        ]
        matchers += [
            f"{name}!={json.dumps(value)}" for name, value in selector.not_equal.items()
        ]
        return f"{selector.metric}{{%1$s{','.join(matchers)}}}"

    if metric.is_rate:
        return (
            f"rate({format_selector(metric.source)}[{LOOKBACK.total_seconds():.0f}s])"
        )
    return (
        f"{format_selector(metric.source)} - {format_selector(metric.minus)}"
        if metric.minus
        else format_selector(metric.source)
    )


def build_query(metric: str, node: str) -> str:
    """Build the PromQL query for a metric and node. Non-standard metrics are queried by name."""
    node_matcher = (
        "" if node == ALL_NODES else f"node={json.dumps(node, ensure_ascii=False)},"
    )
    templates = (
        build_query_template(standard)
        for standard in STANDARD_METRICS
        if standard.name == metric
    )
    return next(templates, f"{metric}{{%1$s}}").replace("%1$s", node_matcher)


def _build_query_column() -> Column:
    """Build the column equivalent of `build_query`, using each row's `metric` and `node`."""
    node_matcher = F.expr(
        f"if(node = '{ALL_NODES}', '', concat('node=', trim(BOTH '[]' FROM to_json(array(node))), ','))"
    )
    metric_col = F.col("metric")
    standard_queries = (
        F.when(
            metric_col == m.name, F.format_string(build_query_template(m), node_matcher)
        )
        for m in STANDARD_METRICS
    )
    return F.coalesce(
        *standard_queries, F.format_string("%s{%s}", metric_col, node_matcher)
    )


def build_range_requests(
    ranges_df: DataFrame, step: timedelta = STEP, timeout: timedelta = TIMEOUT
) -> DataFrame:
    """Build one request per distinct `run_id` and `metric`, for its `node` from `range_start` to `range_end`."""
    second = timedelta(seconds=1)
    deduped_df = ranges_df.select(
        "run_id", "node", "metric", "range_start", "range_end"
    ).dropDuplicates(_REQUEST_KEYS)
    return deduped_df.withColumns(
        {
            "query": _build_query_column(),
            "start_epoch": period_number("range_start", second),
            "end_epoch": period_number("range_end", second),
            "step_seconds": F.lit(step / second),
            "timeout_seconds": F.lit(timeout / second),
        }
    )


def http_get(url: str, timeout: float) -> tuple[int, str]:
    """Send a GET request and return its status and body, including for HTTP error responses."""
    try:
        response = urlopen(url, timeout=timeout)
    except HTTPError as error:
        response = error
    with response:
        return response.status, response.read().decode(errors="replace")


@dataclass(frozen=True)
class HttpSource:
    """Fetches from a live server with at most `connections` concurrent requests. Transport errors give a null status."""

    url: str
    connections: int = 32
    get: Callable[[str, float], tuple[int, str]] = http_get

    def __call__(self, requests_df: DataFrame) -> DataFrame:
        schema = StructType(
            [*requests_df.schema, *StructType.fromDDL("http_status int, body string")]
        )
        return requests_df.repartition(self.connections, *_REQUEST_KEYS).mapInArrow(
            self._fetch_all, schema
        )

    def _fetch_all(self, batches):
        # Response bodies can be large, so yield each one before fetching the next.
        for batch in batches:
            for row_index, request in enumerate(batch.to_pylist()):
                status, body = self.fetch(request)
                response_batch = batch.slice(row_index, 1).append_column(
                    "http_status", pa.array([status], pa.int32())
                )
                yield response_batch.append_column(
                    "body", pa.array([body], pa.string())
                )

    def fetch(self, request: dict) -> tuple[int | None, str | None]:
        """Fetch the status and body for one row produced by `build_range_requests`."""
        param_columns = {
            "query": "query",
            "start": "start_epoch",
            "end": "end_epoch",
            "step": "step_seconds",
        }
        query_string = urlencode(
            {param: request[column] for param, column in param_columns.items()}
        )
        try:
            return self.get(
                f"{self.url.rstrip('/')}{RANGE_ENDPOINT}?{query_string}",
                request["timeout_seconds"],
            )
        except (OSError, HTTPException):
            return None, None


@dataclass(frozen=True)
class RecordedSource:
    """Replays previously recorded responses from a table."""

    responses: DataFrame

    def __call__(self, requests_df: DataFrame) -> DataFrame:
        responses_df = self.responses.select(
            *_REQUEST_KEYS, "http_status", "body"
        ).dropDuplicates(_REQUEST_KEYS)
        return requests_df.join(responses_df.hint("merge"), _REQUEST_KEYS, "left")


def land_responses(
    requests_df: DataFrame,
    source: ResponseSource,
    table_dir: str,
    wave_size: int = 1_000_000,
) -> DataFrame:
    """Fetch the requests that have no successful response in the landing table yet, and return the full table.

    Requests are sent in waves of about `wave_size`. Each wave is committed before the next starts, so an interruption
    loses at most one. Failed requests are stored with their `outcome` and a null body, and are retried on the next call.
    """
    spark = requests_df.sparkSession
    landing_table = StoredTable(
        spark, table_dir, _LANDED_SCHEMA, time_partition_expr(spark, "range_end")
    )
    fetched_df = landing_table.read(
        landing_table.partitions_of(requests_df) if landing_table.partitions else ()
    ).filter("outcome = 'fetched'")
    pending_df = materialize(requests_df.join(fetched_df, _REQUEST_KEYS, "left_anti"))
    num_waves = math.ceil(pending_df.count() / wave_size)
    status = F.col("http_status")
    outcome = (
        F.when(status < 400, "fetched")
        .when(status >= 400, "http_error")
        .otherwise("no_response")
    )
    for wave in range(num_waves):
        responses_df = source(
            pending_df.filter(
                F.pmod(F.xxhash64(*_REQUEST_KEYS), F.lit(num_waves)) == wave
            )
        )
        responses_df = responses_df.withColumns(
            {"outcome": outcome, "body": F.when(status < 400, F.col("body"))}
        )
        landing_table.upsert(responses_df, _REQUEST_KEYS)
    return landing_table.read()
