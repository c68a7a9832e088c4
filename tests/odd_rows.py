"""Synthetic edge-case input rows, including intentionally malformed JSON and CSV."""

import json

import numpy as np

from fleetsift.functions.times import EPOCH
from fleetsift.schemas import NODE_METRICS, POD_METRICS
from tests.helpers import INF, NAN, at

EDGE_CASE_NODE = 'Zürich/"1",@%'
EDGE_CASE_TEXTS = [
    "",
    " x ",
    "007",
    "null",
    "N/A",
    'a,"b"',
    "back\\slash",
    "検索🙂",
    "#first",
    "two\nlines",
]


def node_metrics() -> list[tuple]:
    rng = np.random.default_rng(1)
    rows = []
    for i in range(90):
        cpu = None if i < 3 or 30 <= i < 75 else float(rng.random())
        # -1e-9 cancels the epsilon added to the denominator, making the ratio non-finite.
        sent = -1e-9 if i % 17 == 0 else float(rng.integers(100))
        rows.append(
            (
                EDGE_CASE_NODE,
                at(15 * i + (i > 80) * 601),
                cpu,
                (NAN, INF, 5.0 * i, -INF)[i % 4],
                7.0 + i % 5,
                sent,
            )
        )
    rows += [("", at(7.5 * i), 0.1, None, 0.0, float(i)) for i in range(50)]
    rows += [("007", at(0.000001), 1.0, 2.0, None, NAN)]
    rows += [("pair", at(s), s, 1.0, 1.0, None) for s in (0.0, 4000.0)]
    rows += [("slow", at(400 * i), float(i * i), 1.0, 2.0, 3.0) for i in range(4)]
    return rows + rows[::7]


def pod_metrics() -> list[tuple]:
    rows = [
        (
            EDGE_CASE_NODE,
            text,
            text,
            text,
            at(15 * i + pod_index % 2),
            None if i % 6 == 0 else i / 8,
            64.0 * pod_index,
            NAN,
            INF,
        )
        for pod_index, text in enumerate(EDGE_CASE_TEXTS)
        for i in range(pod_index, 12 + 6 * pod_index)
        if i % 11 != 5
    ]
    rows += [
        ("pods-only", "ns", "p", "c", at(s), None, None, None, None) for s in (0, 15)
    ]
    rows += [("pair", "ns", "p", "c", at(2000), 1.0, 2.0, 3.0, 4.0)]
    return rows + rows[::5]


def saved_autoencoders() -> list[tuple]:
    rng = np.random.default_rng(2)

    def make_layers(input_dim):
        shapes = ((input_dim, 6), (6, 3), (3, 6), (6, input_dim))
        return [
            {
                "weights": rng.normal(size=s).tolist(),
                "bias": rng.normal(size=s[1]).tolist(),
            }
            for s in shapes
        ]

    return [
        (901, EDGE_CASE_NODE, at(0), 22, make_layers(22)),
        (902, EDGE_CASE_NODE, at(0), 34, make_layers(34)),
        (903, "007", at(0), 34, make_layers(34)),
        (905, "slow", at(0), 34, make_layers(34)),
        (904, "slow", at(1), None, None),
        (906, "pair", at(0), 22, make_layers(22)),
        (907, "gone", at(0), 34, make_layers(34)),
        (908, "", at(0), 34, make_layers(34)),
    ]


def raw_samples() -> list[tuple]:
    pod_labels = {"pod": EDGE_CASE_TEXTS[5], "namespace": EDGE_CASE_TEXTS[7]}
    series = [
        ("node_cpu_seconds_total", None),
        ("node_cpu_seconds_total", {"mode": "idle"}),
        ("node_cpu_seconds_total", {"mode": "Idle", "cpu": ""}),
        ("node_memory_MemTotal_bytes", {"b": "1", "a": "2"}),
        ("node_memory_MemFree_bytes", {"a": "2", "b": "1"}),
        ("node_memory_MemFree_bytes", {"a": "2"}),
        (
            "container_cpu_usage_seconds_total",
            pod_labels | {"cpu": "total", "team": EDGE_CASE_TEXTS[9]},
        ),
        ("container_memory_working_set_bytes", pod_labels),
        ("container_memory_working_set_bytes", pod_labels | {"pod": ""}),
        ("", {}),
    ]
    # Cover gaps of exactly and just over five minutes, and timestamps on both sides of an hour boundary.
    times = [0, 15, 30.5, 330.5, 590, 600, 615, 915.000001, 930, 4190, 4215]
    values = [5.0, 9.0, 2.0, 2.0, 40.0, -1.0, 3.0, INF, 8.0, 0.0, 50.0]
    rows = []
    for metric, labels in series:
        points = [
            (15, NAN),
            (None, 1.0),
            (30.5, None),
            *zip(times, values),
            (600, 77.0),
            (915.000001, 4.0),
        ]
        for seconds, value in points:
            ts = None if seconds is None else at(seconds)
            rows.append(
                (
                    10**9 + len(rows),
                    EDGE_CASE_NODE,
                    metric,
                    labels,
                    ts,
                    value,
                    at(630.5),
                )
            )
    return rows + rows[::4]


def make_response_body(*series) -> str:
    """Build a JSON response body with one series per `(labels, points)` pair, where points are `(seconds, value)`."""
    base_epoch_seconds = (at(0) - EPOCH).total_seconds()

    def to_epoch_seconds(seconds):
        return (
            base_epoch_seconds + seconds
            if isinstance(seconds, int | float)
            else seconds
        )

    result = [
        {
            "metric": labels,
            "values": [[to_epoch_seconds(s), value] for s, value in points],
        }
        for labels, points in series
    ]
    return json.dumps({"status": "success", "data": {"result": result}})


def range_responses() -> list[tuple]:
    ramp = [(15 * i, str(i % 7)) for i in range(60) if not 20 < i < 50]
    dirty_points = [
        (0, "oops"),
        (0, "1.5"),
        (0, "9"),
        (15, "NaN"),
        (30, "+Inf"),
        (30, "2"),
    ]
    dirty_points += [("soon", "1"), (None, 1), (45, 2.5)]
    pod_a = {"pod": "a", "container": EDGE_CASE_TEXTS[5]}
    pod_b = {"pod": "b", "container": "N/A"}
    valid_body = make_response_body(({}, ramp))
    invalid_schema_bodies = '{"data":{"result":{}}}', '{"data":{"result":[5]}}'
    bodies_by_run = {
        9001: [
            make_response_body(
                ({"x": "1", "y": "é"}, dirty_points),
                ({"y": "é", "x": "1"}, [(15, "3"), (45, "7")]),
                (None, ramp),
            ),
            make_response_body(({}, [(1, "5"), (16, "6")])),
            make_response_body(({}, [(7.5, "5"), (22.499999, "6"), (60, "1e2")])),
            make_response_body(({}, [(0, "-Inf")])),
            make_response_body(
                (pod_a | {"cpu": "0"}, ramp[:3]),
                (pod_a | {"cpu": "total"}, [(0, "8"), (90, "9")]),
                (pod_b, ramp),
            ),
            make_response_body(
                (pod_a | {"__name__": "m"}, ramp[1:]),
                ({"pod": "b"}, dirty_points),
                ({}, [(1, "1")]),
            ),
            make_response_body(
                ({"pod": "a", "timestamp": "eth0"}, ramp[:2]),
                ({"pod": "a", "timestamp": EDGE_CASE_TEXTS[9]}, ramp[:4]),
            ),
            make_response_body(({"pod": "a"}, [])),
        ],
        9002: [
            valid_body + " trailing",
            valid_body[:-1],
            "",
            "[1]",
            "null",
            *invalid_schema_bodies,
            None,
        ],
        9003: [
            valid_body,
            '{"data":{"result":[{"values":"x"},{"values":[[1,"2"]]}]}}',
            "<html>",
            "{'data':1}",
            None,
            valid_body,
        ],
    }
    rows = [
        (run_id, EDGE_CASE_NODE, metric, at(0), at(900.5), 200, body)
        for run_id, bodies in bodies_by_run.items()
        for metric, body in zip((*NODE_METRICS, *POD_METRICS), bodies)
    ]
    rows += [
        (9004, "", metric, at(0), at(900), status, valid_body)
        for metric, status in zip(NODE_METRICS, (399, 400, None))
    ]
    return rows + rows[::3]


def metric_files() -> list[tuple]:
    t = [f"{at(600 + 15 * i)}" for i in range(60)]
    node_csv = f',cpu_usage,other,"memory_usage"\r\n{t[0]},1e1,x,\r\n\r\n{t[1]},1d\r\n{t[0]},9\r\n"{t[3]}","4",,inf\r\n'
    pod_csv = (
        f'pod_memory_usage,team,timestamp,pod,pod_cpu_usage\n1,"a,""b""",{t[0]},007,2\n3,N/A,{t[2]},null\n'
        f'4,,{t[2]},null,5\n,"",{t[3]}\n'
    )
    long_node_csv = ",cpu_usage\n" + "".join(
        f"{ts},{i % 9 if i % 4 else ''}\n" for i, ts in enumerate(t)
    )
    csv_pairs = [
        (node_csv, pod_csv),
        (long_node_csv, "timestamp,pod_cpu_usage\n"),
        (f"time\n{t[5]}\n", pod_csv),
        (node_csv, f"pod,timestamp\na,{t[9]}\n"),
        (node_csv + f"{t[4]},1,2,3,4\n", pod_csv),
        (node_csv + "2026-02-30 00:00:00,1\n", pod_csv + f'1,"open,{t[0]}'),
        (" \n", "pod,pod_cpu_usage\n"),
        (None, pod_csv),
        (node_csv,),
    ]
    rows = [
        (9000 + i, EDGE_CASE_NODE, kind, at(i % 3), text)
        for i, texts in enumerate(csv_pairs)
        for kind, text in zip(("node", "pod"), texts)
    ]
    return rows + rows[::4]


TABLES = {
    table.__name__: table
    for table in (
        node_metrics,
        pod_metrics,
        saved_autoencoders,
        raw_samples,
        range_responses,
        metric_files,
    )
}
