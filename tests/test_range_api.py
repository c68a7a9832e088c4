"""Tests for fetching from a metric server, using a stub function with a fake URL and synthetic responses."""

import io
import json
from urllib.error import HTTPError
from urllib.parse import parse_qs, urlsplit
from fleetsift.sources.range_api import (
    HttpSource,
    http_get,
    land_responses,
    build_query,
    build_range_requests,
)
from fleetsift.sources.server_table import MetricServerDataSource
from tests.helpers import at

SERVER = "http://metrics.invalid/"


def make_requests_df(spark, *node_metric_pairs):
    rows = [
        (run_id, node, metric, at(0.9), at(3600.9))
        for run_id, (node, metric) in enumerate(node_metric_pairs)
    ]
    schema = "run_id bigint, node string, metric string, range_start timestamp_ntz, range_end timestamp_ntz"
    return build_range_requests(spark.createDataFrame(rows * 2, schema))


def test_requests_include_query_range_step_and_timeout(spark):
    node_metric_pairs = (
        ('n"1', "pod_cpu_usage"),
        ("(all)", "memory_usage"),
        ("n", "node_load1"),
    )
    responses = HttpSource(SERVER, 2, lambda url, timeout: (int(timeout), url))(
        make_requests_df(spark, *node_metric_pairs)
    )
    responses = responses.orderBy("run_id").collect()
    request_params = [parse_qs(urlsplit(row.body).query) for row in responses]
    assert [params.pop("query") for params in request_params] == [
        [
            'rate(container_cpu_usage_seconds_total{node="n\\"1",cpu="total",pod!="",namespace!=""}[300s])'
        ],
        ["node_memory_MemTotal_bytes{} - node_memory_MemFree_bytes{}"],
        ['node_load1{node="n",}'],
    ]
    assert [row.query for row in responses] == [
        build_query(metric, node) for node, metric in node_metric_pairs
    ]
    assert (
        request_params
        == [{"start": ["1772934600"], "end": ["1772938200"], "step": ["15.0"]}] * 3
    )
    assert (
        responses[0].body.startswith(f"{SERVER}api/v1/query_range?")
        and responses[0].http_status == 60
    )


def test_http_get_returns_error_status_without_raising(monkeypatch):
    def raise_http_error(url, timeout):
        raise HTTPError(url, 503, "Unavailable", {}, io.BytesIO(b"busy"))

    monkeypatch.setattr("fleetsift.sources.range_api.urlopen", raise_http_error)
    assert http_get(SERVER, 60) == (503, "busy")


def test_restart_retries_only_failed_requests(spark, tmp_path):
    def flaky_get(url, timeout):
        if "slow" in url:
            raise TimeoutError
        return (503, "busy") if "busy" in url else (200, "first ✓")

    def run_ingestion(get):
        requests_df = make_requests_df(
            spark, ("n", "good"), ("n", "slow"), ("n", "busy")
        )
        landed_df = land_responses(
            requests_df, HttpSource(SERVER, 2, get), str(tmp_path), wave_size=2
        )
        return [
            (row.outcome, row.body) for row in landed_df.orderBy("run_id").collect()
        ]

    assert run_ingestion(flaky_get) == [
        ("fetched", "first ✓"),
        ("no_response", None),
        ("http_error", None),
    ]
    retry_results = run_ingestion(lambda url, timeout: (200, "second"))
    assert retry_results == [
        ("fetched", body) for body in ("first ✓", "second", "second")
    ]


def make_logging_server(log_path):
    """Create a stub source that logs each request to a file and returns a point at each end of the range."""

    def get(url, timeout):
        with open(log_path, "a") as file:
            print(url, file=file)
        if "broken" in url:
            raise TimeoutError
        params = parse_qs(urlsplit(url).query)
        values = [[params[bound][0], params["start"][0]] for bound in ("start", "end")]
        return 200, json.dumps({"data": {"result": [{"values": values}]}})

    log_path.touch()
    return HttpSource(SERVER, 3, get)


def test_filter_pushdown_prunes_server_requests(spark, tmp_path):
    def read_and_count_requests(condition):
        log_path.write_text("")
        return sorted(source.read(spark, condition).collect()), len(
            log_path.read_text().splitlines()
        )

    log_path = tmp_path / "requests"
    source = MetricServerDataSource(
        make_logging_server(log_path),
        ["web-1", "web-2", "db", "broken", "db"],
        at(0),
        at(9000),
    )
    all_rows, request_count = read_and_count_requests("true")
    assert request_count == len(all_rows) == 3 * 4 * 8 and all_rows[-1].range_end == at(
        9000
    )
    assert {row.node for row in all_rows if row.http_status is None} == {"broken"}
    for condition, expected_count in {
        f"node LIKE 'web%' AND range_end > TIMESTAMP_NTZ '{at(7200)}'": 2 * 8,
        f"node != 'db' AND metric IN ('cpu_usage', 'other') AND range_start <= TIMESTAMP_NTZ '{at(3600)}'": 2
        * 3,
        "node = 'unknown'": 0,
        "true": len(all_rows),
    }.items():
        rows, request_count = read_and_count_requests(condition)
        assert request_count == len(rows) == expected_count and set(rows) <= set(
            all_rows
        )
    union_df = source.read(spark, "node = 'db'").union(
        source.read(spark, "node = 'web-1'")
    )
    assert sorted(union_df.collect()) == [
        row for row in all_rows if row.node in ("db", "web-1")
    ]
