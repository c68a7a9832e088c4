"""A Spark data source for a metric server. Filters on node, metric and time are pushed down to prune requests."""

import operator
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, datasource
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetsift.cluster import materialize
from fleetsift.functions.times import EPOCH, as_utc
from fleetsift.schemas import NODE_METRICS, POD_METRICS, STEP, TABLE_SCHEMAS, WINDOW
from fleetsift.sources.range_api import TIMEOUT, HttpSource, build_query

_FILTER_OPERATORS: dict[type, Callable[[object, object], bool]] = {
    datasource.EqualTo: operator.eq,
    datasource.EqualNullSafe: operator.eq,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.In: lambda value, allowed_values: value in allowed_values,
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
}


@dataclass(frozen=True)
class MetricServerDataSource:
    """Exposes a server's responses for `nodes` from `start` to `end`, with one row per window, node and metric."""

    source: HttpSource
    nodes: Sequence[str]
    start: datetime
    end: datetime
    metrics: Sequence[str] = (*NODE_METRICS, *POD_METRICS)
    window: timedelta = WINDOW
    step: timedelta = STEP

    def read(self, spark: SparkSession, condition: Column | str = "true") -> DataFrame:
        """Fetch the responses matching `condition` as `range_responses` rows. Filtering doesn't change any `run_id`.

        The result is materialized, so reusing it sends no further requests. This is also required for correctness:
        Spark caches the filters last pushed into a loaded source and would apply them to other queries. As a side
        effect, this enables filter pushdown for Python data sources in the session.
        """
        table = self
        format_name = f"fleetsift_server_{uuid.uuid4().hex}"

        class RangeResponseDataSource(datasource.DataSource):
            @classmethod
            def name(cls) -> str:
                return format_name

            def reader(self, schema: StructType) -> datasource.DataSourceReader:
                return _MetricServerReader(table, to_arrow_schema(schema))

        spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
        spark.dataSource.register(RangeResponseDataSource)
        return materialize(
            spark.read.format(format_name)
            .schema(TABLE_SCHEMAS["range_responses"])
            .load()
            .where(condition)
        )


class _MetricServerReader(datasource.DataSourceReader):
    """Sends a request per window, node and metric. Stores the axes separately to avoid building their Cartesian product."""

    def __init__(self, table: MetricServerDataSource, schema: pa.Schema):
        self._source = table.source
        self._step = table.step
        self._schema = schema
        start = as_utc(table.start)
        end = as_utc(table.end)
        nodes = list(dict.fromkeys(table.nodes))
        window_starts = [
            start + index * table.window
            for index in range(-((start - end) // table.window))
        ]
        windows = [
            {
                "first_run": index * len(nodes),
                "range_start": window_start,
                "range_end": min(window_start + table.window, end),
            }
            for index, window_start in enumerate(window_starts)
        ]
        indexed_nodes = [
            {"place": index, "node": node} for index, node in enumerate(nodes)
        ]
        self._axes = (
            windows,
            indexed_nodes,
            [{"metric": metric} for metric in dict.fromkeys(table.metrics)],
        )

    def pushFilters(
        self, filters: list[datasource.Filter]
    ) -> Iterable[datasource.Filter]:
        """Prune the axes using supported filters. Return all filters so Spark reapplies them with SQL null semantics."""
        for pushed in filters:
            predicate, expected = (
                (pushed.child, False)
                if isinstance(pushed, datasource.Not)
                else (pushed, True)
            )
            if compare := _FILTER_OPERATORS.get(type(predicate)):
                (column,) = predicate.attribute
                for axis in self._axes:
                    axis[:] = [
                        entry
                        for entry in axis
                        if column not in entry
                        or compare(entry[column], predicate.value) == expected
                    ]
        return filters

    def partitions(self) -> list[datasource.InputPartition]:
        """Plan one partition per connection. Requests are assigned round-robin, so all work on about the same window."""
        num_windows, num_nodes, num_metrics = map(len, self._axes)
        request_indices = range(num_windows * num_nodes * num_metrics)
        num_partitions = max(1, min(len(request_indices), self._source.connections))
        return [
            datasource.InputPartition(request_indices[offset::num_partitions])
            for offset in range(num_partitions)
        ]

    def read(self, partition: datasource.InputPartition) -> Iterator[pa.RecordBatch]:
        second = timedelta(seconds=1)
        for flat_index in partition.value:
            row = {}
            for axis in reversed(self._axes):
                flat_index, entry_index = divmod(flat_index, len(axis))
                row |= axis[entry_index]
            status, body = self._source.fetch(
                {
                    "query": build_query(row["metric"], row["node"]),
                    "start_epoch": (row["range_start"] - EPOCH) // second,
                    "end_epoch": (row["range_end"] - EPOCH) // second,
                    "step_seconds": self._step / second,
                    "timeout_seconds": TIMEOUT / second,
                }
            )
            response = row | {
                "run_id": row["first_run"] + row["place"],
                "http_status": status,
                "body": body,
            }
            yield pa.RecordBatch.from_pylist([response], self._schema)
