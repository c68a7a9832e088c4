"""Incrementally recompute the parts of a stored time series that new readings can affect.

Gap filling depends on the nearest non-null value and a window frame spans a fixed number of rows. Neither is bounded in
time, so no fixed margin is safe. Two small summary tables, one per node and period and one per node, give the actual
dependency range without scanning the history. Only the period summaries near new readings are read.
"""

from collections.abc import Callable, Sequence
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetsift.cluster import broadcast_or_salted_join, materialize
from fleetsift.functions.sql_text import build_agg_exprs, with_sql
from fleetsift.operators.features import RATIO_OFFSET
from fleetsift.operators.timelines import Timelines
from fleetsift.schemas import NODE_KEYS
from fleetsift.sources.stored_table import StoredTable
from fleetsift.streaming.reach import DependencyRange

# Only these values can make a ratio non-finite, and interpolating that ratio may then span any time range.
_IS_EXTREME_VALUE = f"abs($) > 1e290 OR ($ < 0 AND $ > -2 * {RATIO_OFFSET})"
# Initial search margin in periods on each side of new readings, and its growth factor when it is too small.
_FIRST_MARGIN, _WIDENING = 4, 8
_POINT_TYPE = "struct<ts: timestamp_ntz, value: double>"


class IncrementalUpdater:
    """Keeps `target` equal to `compute` over all of `history`, assuming non-null values there are never removed."""

    def __init__(
        self,
        history: StoredTable,
        dependency_range: DependencyRange,
        target: StoredTable,
        compute: Callable[[DataFrame, Timelines], DataFrame],
        keys: Sequence[str] = ("node", "ts"),
    ):
        self.history = history
        self.reach = dependency_range
        self.target = target
        self.compute = compute
        self.keys = keys
        point_fields = (
            f"{metric}_first {_POINT_TYPE}, {metric}_last {_POINT_TYPE}"
            for metric in dependency_range.metrics
        )
        node_schema = f"node string, first_ts timestamp_ntz, last_ts timestamp_ntz, is_wild boolean, {', '.join(point_fields)}"
        period_schema = f"{node_schema}, period bigint, rows bigint"
        self.summaries = StoredTable(
            history.spark, f"{history.folder}_periods", period_schema, "period"
        )
        self.nodes = StoredTable(history.spark, f"{history.folder}_nodes", node_schema)

    def revise(self, new_readings: DataFrame, periods: set[int]) -> set[int]:
        """Update the target for readings just stored in `periods`, writing only the rows that changed.

        Returns the target partitions that were checked. Replaying the batch returns the same set.
        """
        if not periods:
            return set()
        self._summarize(periods)
        if periods == self.history.partitions and not self.target.partitions:
            readings = self.history.read().select("node", "ts", *self.reach.metrics)
            return self.target.overwrite(
                self.compute(readings, Timelines.measure(NODE_KEYS, readings))
            )

        scope = self._scope(new_readings, periods)
        stored = self._read(
            {period for (period,) in scope.select("period").distinct().collect()}
        )
        metric_exprs = (
            f"coalesce({m}, if(ts = first_ts, {m}_carried, NULL)) AS {m}"
            for m in self.reach.metrics
        )
        readings = broadcast_or_salted_join(
            stored, scope, ["node", "period"]
        ).selectExpr("node", "ts", *metric_exprs)
        timelines = Timelines.measure(NODE_KEYS, stored)
        revised_periods = materialize(
            scope.filter("is_revised")
            .groupBy("node")
            .agg(F.collect_set("period").alias("revised"))
        )
        result = timelines.with_facts(
            self.compute(readings, timelines), revised_periods
        )
        return self.target.upsert(
            result.filter(F.array_contains("revised", self.history.partition)),
            self.keys,
        )

    def _read(self, periods: set[int]) -> DataFrame:
        return self.history.read(periods).withColumn("period", self.history.partition)

    def _summarize(self, periods: set[int]) -> None:
        """Recompute the summaries for `periods` and merge them into the per-node summaries."""
        is_extreme = " OR ".join(
            _IS_EXTREME_VALUE.replace("$", metric) for metric in self.reach.metrics
        )
        period_aggs = {
            "first_ts": "min(ts)",
            "last_ts": "max(ts)",
            "is_wild": f"count_if({is_extreme}) > 0",
        }
        node_aggs = {
            "first_ts": "min(first_ts)",
            "last_ts": "max(last_ts)",
            "is_wild": "max(is_wild)",
        }
        for m in self.reach.metrics:
            # The sum over pods at a timestamp can still grow, so break timestamp ties in favor of the updated point.
            for name, agg_func, tiebreaker in (
                (f"{m}_first", "min", "NOT is_fresh"),
                (f"{m}_last", "max", "is_fresh"),
            ):
                valid_ts = f"if({m} IS NULL, NULL, ts)"
                point = f"struct({agg_func}({valid_ts}) AS ts, {agg_func}_by({m}, {valid_ts}) AS value)"
                period_aggs[name] = f"if(count({m}) = 0, NULL, {point})"
                node_aggs[name] = (
                    f"{agg_func}_by({name}, ({name}.ts, {tiebreaker})) FILTER (WHERE {name} IS NOT NULL)"
                )
        updates = (
            self._read(periods)
            .groupBy("node", "period")
            .agg(*build_agg_exprs(period_aggs | {"rows": "count(*)"}))
        )
        self.summaries.replace(updates, periods)

        existing = self.nodes.read()
        updates = self.summaries.read(periods).select(*self.nodes.schema.names)
        combined = with_sql(existing, {"is_fresh": "false"}).union(
            with_sql(updates, {"is_fresh": "true"})
        )
        self.nodes.overwrite(combined.groupBy("node").agg(*build_agg_exprs(node_aggs)))

    def _scope(self, new_readings: DataFrame, periods: set[int]) -> DataFrame:
        """Return the periods flagged for reading, widening the search only for nodes whose range is truncated."""
        by_period = new_readings.groupBy("node", self.history.partition.alias("period"))
        new_ranges = by_period.agg(
            F.min("ts").alias("first_new"), F.max("ts").alias("last_new")
        )
        node_summaries = self.nodes.read().select("node", F.struct("*").alias("whole"))
        pending_nodes = new_ranges.select("node")
        margin = _FIRST_MARGIN
        resolved = []
        while True:
            candidates = self._around(periods, margin).join(
                node_summaries.join(pending_nodes, "node", "left_semi"), "node"
            )
            flagged = materialize(
                self.reach.mark(
                    candidates.join(new_ranges, ["node", "period"], "left")
                ).filter("is_read")
            )
            pending_nodes = flagged.filter("is_cut_off").select("node")
            if pending_nodes.isEmpty():
                return (
                    materialize(reduce(DataFrame.union, resolved, flagged))
                    if resolved
                    else flagged
                )
            resolved.append(flagged.join(pending_nodes, "node", "left_anti"))
            margin *= _WIDENING

    def _around(self, periods: set[int], margin: int) -> DataFrame:
        """Read the summaries within `margin` stored periods of `periods`, with one `view` ID per contiguous range."""
        stored_periods = np.array(sorted(self.summaries.partitions))
        in_range = np.zeros(len(stored_periods), bool)
        for index in np.searchsorted(stored_periods, sorted(periods)):
            in_range[max(0, index - margin) : index + margin + 1] = True
        gap_starts = stored_periods[1:][in_range[:-1] & ~in_range[1:]].tolist()
        view_id = F.size(
            F.filter(
                F.lit(gap_starts).cast("array<bigint>"),
                lambda gap_start: gap_start < F.col("period"),
            )
        )
        return self.summaries.read(stored_periods[in_range].tolist()).withColumn(
            "view", view_id
        )
