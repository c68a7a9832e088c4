"""Column names, key columns and declared schemas of the input tables."""

from datetime import timedelta

NODE_METRICS = (
    "cpu_usage",
    "memory_usage",
    "network_receive_bytes",
    "network_transmit_bytes",
)
POD_METRICS = tuple(f"pod_{metric}" for metric in NODE_METRICS)
# Pod network metrics are rarely reported, so anomaly detection over the long-term history excludes them.
POD_USAGE = ("pod_cpu_usage", "pod_memory_usage")

POD_LABELS = ("namespace", "pod")
CONTAINER_LABELS = (*POD_LABELS, "container")

# Key columns for each type of timeline.
NODE_KEYS = ("node",)
POD_KEYS = (*NODE_KEYS, *POD_LABELS)
CONTAINER_KEYS = (*NODE_KEYS, *CONTAINER_LABELS)
SERIES_KEYS = ("node", "metric", "series_id")
RUN_KEYS = ("run_id", "node")
# Maps a run to its stored table partition. Nearby ids share a partition, so a batch of recent runs touches only a few.
RUN_PARTITION_EXPR = "pmod(xxhash64(run_id div 100000), 256)"
# Sentinel node name for a run that covers the series of all nodes.
ALL_NODES = "(all)"

# Collector defaults: time grid interval, time range of one run, and lookback window for rates and gauges.
STEP = timedelta(seconds=15)
WINDOW = timedelta(hours=1)
LOOKBACK = timedelta(minutes=5)

LAYERS_TYPE = "array<struct<weights: array<array<double>>, bias: array<double>>>"
SCALER_TYPE = "array<struct<feature: string, mean: double, sigma: double>>"
VERTICES_TYPE = (
    "array<struct<feature: int, cut: double, low: int, high: int, n_rows: int>>"
)


def string_fields_ddl(*names: str) -> str:
    """Return a DDL schema string that declares a string column for each name."""
    return ", ".join(f"{name} string" for name in names)


def double_fields_ddl(*names: str) -> str:
    """Return a DDL schema string that declares a double column for each name."""
    return ", ".join(f"{name} double" for name in names)


TABLE_SCHEMAS = {
    "raw_samples": (
        "sample_id bigint, node string, metric string, labels map<string, string>, ts timestamp_ntz,"
        " value double, received_at timestamp_ntz"
    ),
    "range_responses": (
        "run_id bigint, node string, metric string, range_start timestamp_ntz, range_end timestamp_ntz,"
        " http_status int, body string"
    ),
    "metric_files": "run_id bigint, node string, kind string, written_at timestamp_ntz, csv_text string",
    "node_metrics": f"node string, ts timestamp_ntz, {double_fields_ddl(*NODE_METRICS)}",
    "pod_metrics": f"{string_fields_ddl(*CONTAINER_KEYS)}, ts timestamp_ntz, {double_fields_ddl(*POD_METRICS)}",
    "saved_autoencoders": f"model_id bigint, node string, saved_at timestamp_ntz, input_width int, layers {LAYERS_TYPE}",
    "saved_trees": f"tree_id bigint, vertices {VERTICES_TYPE}",
    "saved_vectors": "vector_id bigint, alpha double, gamma double, rho double, coords array<double>",
}
