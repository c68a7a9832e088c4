"""Define the collector's metrics and evaluate them over raw counters and gauges."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetsift.functions.labels import SeriesSelector
from fleetsift.operators.rates import counter_rates, gauge_values
from fleetsift.operators.samples import (
    finite_samples,
    deduplicate_samples,
    filter_by_selectors,
)
from fleetsift.schemas import LOOKBACK, SERIES_KEYS, STEP


@dataclass(frozen=True)
class Metric:
    """A metric defined as a counter rate, a gauge value or, if `minus` is set, the difference between two gauges."""

    name: str
    source: SeriesSelector
    minus: SeriesSelector | None = None

    @property
    def is_rate(self) -> bool:
        return self.source.metric.endswith("_total")


_EMPTY_POD_LABELS = {"pod": "", "namespace": ""}

# The four node metrics and four pod metrics, with the exporter series they are derived from.
STANDARD_METRICS = (
    Metric(
        "cpu_usage",
        SeriesSelector("node_cpu_seconds_total", not_equal={"mode": "idle"}),
    ),
    Metric(
        "memory_usage",
        SeriesSelector("node_memory_MemTotal_bytes"),
        minus=SeriesSelector("node_memory_MemFree_bytes"),
    ),
    Metric("network_receive_bytes", SeriesSelector("node_network_receive_bytes_total")),
    Metric(
        "network_transmit_bytes", SeriesSelector("node_network_transmit_bytes_total")
    ),
    Metric(
        "pod_cpu_usage",
        SeriesSelector(
            "container_cpu_usage_seconds_total", {"cpu": "total"}, _EMPTY_POD_LABELS
        ),
    ),
    Metric(
        "pod_memory_usage",
        SeriesSelector(
            "container_memory_working_set_bytes", not_equal=_EMPTY_POD_LABELS
        ),
    ),
    Metric(
        "pod_network_receive_bytes",
        SeriesSelector(
            "container_network_receive_bytes_total", not_equal=_EMPTY_POD_LABELS
        ),
    ),
    Metric(
        "pod_network_transmit_bytes",
        SeriesSelector(
            "container_network_transmit_bytes_total", not_equal=_EMPTY_POD_LABELS
        ),
    ),
)


def get_standard_metrics(*names: str) -> list[Metric]:
    """Look up standard metrics by name."""
    by_name = {metric.name: metric for metric in STANDARD_METRICS}
    return [by_name[name] for name in names]


def evaluate_metrics(
    raw: DataFrame,
    metrics: Sequence[Metric] = STANDARD_METRICS,
    step: timedelta = STEP,
    lookback: timedelta = LOOKBACK,
    slice_width: timedelta | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Compute the `value` of each metric's series at every step. All metrics are evaluated at the same timestamps.

    Difference metrics match series with identical labels, and have a value only where both operands do.
    """

    def evaluate_gauges(selectors: dict[str, SeriesSelector]) -> DataFrame:
        return gauge_values(
            _select_samples(raw, selectors), step, lookback, slice_width, tasks
        ).drop("sample_ts")

    results = []
    if counters := {m.name: m.source for m in metrics if m.is_rate}:
        rates = counter_rates(
            _select_samples(raw, counters), step, lookback, slice_width, tasks
        )
        results.append(rates.withColumnRenamed("rate", "value"))
    if gauges := {m.name: m.source for m in metrics if not m.is_rate and not m.minus}:
        results.append(evaluate_gauges(gauges))
    if differences := [m for m in metrics if m.minus]:
        operands = {f"+{m.name}": m.source for m in differences} | {
            f"-{m.name}": m.minus for m in differences
        }
        results.append(_subtract_metrics(evaluate_gauges(operands), tasks))
    return reduce(DataFrame.unionByName, results)


def _subtract_metrics(operands: DataFrame, tasks: int | None) -> DataFrame:
    """Compute metric `name` as `+name` minus `-name`. Unlike a self-join, this scans the input only once."""
    signed = operands.withColumns(
        {"sign": F.expr("left(metric, 1)"), "metric": F.expr("substr(metric, 2)")}
    )
    return (
        (signed.repartition(tasks, *SERIES_KEYS, "ts") if tasks else signed)
        .groupBy(*SERIES_KEYS, "ts")
        .agg(
            F.expr(
                "max(value) FILTER (WHERE sign = '+') - max(value) FILTER (WHERE sign = '-') AS value"
            )
        )
        .filter("value IS NOT NULL")
    )


def _select_samples(raw: DataFrame, selectors: dict[str, SeriesSelector]) -> DataFrame:
    """Return the deduplicated, finite samples matching each selector, relabeled with the output metric name."""
    metric_names = F.array(
        *(F.when(selector.matches(), name) for name, selector in selectors.items())
    )
    matched = filter_by_selectors(finite_samples(raw), selectors.values())
    return deduplicate_samples(
        matched.withColumn("metric", F.explode(metric_names)).filter(
            "metric IS NOT NULL"
        )
    )
