"""Skew-aware window operations on timelines of any length.

A timeline is the set of rows with the same key values, with one row per `ts`. A window partitioned by the keys is
the cheapest way to process it, but puts the entire timeline in one task. `Timelines` therefore measures the data
first. If any timeline is too long, windows are also partitioned by time slice, and one summary row per slice
propagates row offsets and values across slice boundaries. Both strategies give the same results, so the choice is
transparent to operators built on this class.

Expressions are passed as SQL strings.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetsift.cluster import (
    materialize_and_join,
    broadcast_or_salted_join,
    materialize,
    max_group_rows,
    partition_count_for_rows,
)
from fleetsift.functions.points import known_point_sql
from fleetsift.functions.sql_text import build_agg_exprs, with_sql
from fleetsift.functions.times import duration_to_micros, period_number, to_micros
from fleetsift.operators.percentiles import exact_percentiles

_SLICE = "_slice"
_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def _over(partition_by: Sequence[str], order_by: str, frame: str = "") -> str:
    return f"OVER (PARTITION BY {', '.join(partition_by)} ORDER BY {order_by} {frame})"


def _position(partition_by: Sequence[str]) -> str:
    return f"row_number() {_over(partition_by, 'ts')} - 1L"


def _boundary_point(column: str, agg_func: str) -> str:
    """Return a SQL aggregate for a column's first (`min`) or last (`max`) non-null point."""
    position = f"if({column} IS NULL, NULL, sample_index)"
    return known_point_sql(
        f"{agg_func}_by({column}, {position})", f"{agg_func}({position})"
    )


def _nearest_value_exprs(
    before: Mapping[str, str],
    after: Mapping[str, str],
    partition_by: Sequence[str],
    order_by: str,
) -> dict:
    """Build window expressions for the previous and next non-null values, sharing a single sort.

    Uses `lead` because an UNBOUNDED FOLLOWING frame would take quadratic time.
    """
    preceding = {
        name: f"last({sql}, true) {_over(partition_by, order_by, _PRECEDING_FRAME)}"
        for name, sql in before.items()
    }
    following = {
        name: f"lead({sql}) IGNORE NULLS {_over(partition_by, order_by)}"
        for name, sql in after.items()
    }
    return preceding | following


@dataclass(frozen=True)
class Timelines:
    """The key columns and partitioning strategy of a table's timelines.

    `slice_width` is None if every timeline fits in a single task. `rows` is the estimated row count, and is 0 only if
    the table is empty.
    """

    keys: tuple[str, ...]
    slice_width: timedelta | None
    rows: int

    @classmethod
    def measure(
        cls, keys: Sequence[str], *tables: DataFrame, step: timedelta | None = None
    ) -> "Timelines":
        """Choose a slice width that keeps each slice's distinct timestamp count within the group size limit.

        Only the keys and `ts` are read, so pass the untransformed input tables. If `step` is given, the estimate also
        accounts for a regular time grid over each timeline.
        """
        max_rows = max_group_rows(tables[0].sparkSession)
        timestamps = reduce(
            DataFrame.unionByName, (table.select(*keys, "ts") for table in tables)
        )
        timestamps = timestamps.withColumn("at", to_micros("ts"))
        span_sql = "max(at) - min(at)"
        size_sql = "approx_count_distinct(at, 0.1)"
        if step:
            size_sql = (
                f"greatest({size_sql}, ({span_sql}) div {duration_to_micros(step)} + 1)"
            )

        # Each iteration targets half the limit for the densest group, and the next one verifies the result.
        width = None
        while True:
            group_keys = [*keys, period_number("ts", width)] if width else keys
            sizes = timestamps.groupBy(*group_keys).agg(
                F.expr(f"{size_sql} AS size"), F.expr(f"{span_sql} AS span")
            )
            row_count, next_width = sizes.selectExpr(
                "coalesce(sum(size), 0)",
                f"min(span / size * {max_rows} / 2) FILTER (WHERE size > {max_rows})",
            ).first()
            if next_width is None:
                return cls(tuple(keys), width, row_count)
            width = timedelta(microseconds=max(1, int(next_width)))

    @classmethod
    def of_grids(
        cls, keys: Sequence[str], df: DataFrame, step: timedelta
    ) -> "Timelines":
        """Choose the partitioning for timelines that will be resampled at `step` from their first to last timestamp."""
        max_rows = max_group_rows(df.sparkSession)
        grid_size = F.expr(
            f"(max(at) - min(at)) div {duration_to_micros(step)} + 1 AS size"
        )
        sizes = (
            df.select(*keys, to_micros("ts").alias("at")).groupBy(*keys).agg(grid_size)
        )
        row_count, largest_size = sizes.selectExpr(
            "coalesce(sum(size), 0)", "coalesce(max(size), 0)"
        ).first()
        return cls(
            tuple(keys), step * max_rows if largest_size > max_rows else None, row_count
        )

    @property
    def is_sliced(self) -> bool:
        return self.slice_width is not None

    def within(self, *keys: str, fan_out: int = 1) -> "Timelines":
        """Return a copy with additional key columns, for a table with about `fan_out` rows per original row."""
        return replace(self, keys=(*self.keys, *keys), rows=self.rows * fan_out)

    def partitions(self, df: DataFrame) -> int:
        """Return the partition count for compute-heavy work, whose cost per row is far higher than its size suggests."""
        return partition_count_for_rows(df.sparkSession, self.rows)

    def spread(self, df: DataFrame) -> DataFrame:
        """Repartition by key once for all downstream windows and models, into partitions that Spark won't coalesce.

        Tasks are long-running, so the count is a multiple of the core count to avoid idle cores in the last wave.
        """
        if self.is_sliced:
            return df
        cores = df.sparkSession.sparkContext.defaultParallelism
        return df.repartition(
            math.ceil(self.partitions(df) / cores) * cores, *self.keys
        )

    def numbered(self, df: DataFrame, name: str = "sample_index") -> DataFrame:
        """Add each row's 0-based index within its timeline."""
        if not self.is_sliced:
            return with_sql(df, {name: _position(self.keys)})
        sliced_df, slice_keys = self._sliced(df)
        sliced_df = sliced_df.join(self._summarize(sliced_df, {}), slice_keys)
        return with_sql(sliced_df, {name: f"_earlier + {_position(slice_keys)}"}).drop(
            _SLICE, "_earlier"
        )

    def with_gap_ends(
        self, df: DataFrame, before: Mapping[str, str], after: Mapping[str, str]
    ) -> DataFrame:
        """Add a row index and, where a column is null, its previous or next non-null point (see `known_point_sql`).

        Sliced timelines need only one sort for both: indexes are computed within each slice and offset afterwards.
        """
        partition_by = [*self.keys, _SLICE] if self.is_sliced else self.keys
        point_exprs = (
            {name: known_point_sql(c, "sample_index") for name, c in side.items()}
            for side in (before, after)
        )
        nearest_exprs = _nearest_value_exprs(*point_exprs, partition_by, "ts")
        if not self.is_sliced:
            return with_sql(
                df if "sample_index" in df.columns else self.numbered(df), nearest_exprs
            )

        sliced_df = with_sql(
            self._with_slice(df), {"sample_index": _position(partition_by)}
        )
        gap_exprs = {
            name: f"if({column} IS NULL, {nearest_exprs[name]}, NULL)"
            for name, column in (before | after).items()
        }
        sliced_df = materialize(with_sql(sliced_df, gap_exprs))

        boundary_aggs = {
            name: _boundary_point(column, "max") for name, column in before.items()
        }
        boundary_aggs |= {
            name: _boundary_point(column, "min") for name, column in after.items()
        }
        offset_exprs = {
            name: known_point_sql(f"{name}.value", f"{name}.at + _earlier")
            for name in boundary_aggs
        }
        cross_slice_exprs = _nearest_value_exprs(
            *({f"{name}_outside": name for name in side} for side in (before, after)),
            self.keys,
            _SLICE,
        )
        boundaries = with_sql(
            with_sql(self._summarize(sliced_df, boundary_aggs), offset_exprs),
            cross_slice_exprs,
        ).drop(*boundary_aggs)

        endpoint_exprs = {
            name: f"coalesce({sql}, {name}_outside)"
            for name, sql in offset_exprs.items()
        }
        sliced_df = with_sql(
            materialize_and_join(sliced_df, boundaries, partition_by),
            {**endpoint_exprs, "sample_index": "sample_index + _earlier"},
        )
        return sliced_df.drop(_SLICE, "_earlier", *cross_slice_exprs)

    def with_neighbours(
        self,
        df: DataFrame,
        before: Mapping[str, str] | None = None,
        after: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Add the previous (`before`) or next (`after`) non-null value of each expression, at any distance."""
        before, after = before or {}, after or {}
        if not self.is_sliced:
            return with_sql(df, _nearest_value_exprs(before, after, self.keys, "ts"))
        sliced_df, slice_keys = self._sliced(df)
        # Aggregate each slice's last and first non-null values. A row with no neighbour in its own slice falls back to
        # the nearest of these.
        boundary_aggs = {
            name: f"max_by({sql}, ts) FILTER (WHERE ({sql}) IS NOT NULL)"
            for name, sql in before.items()
        }
        boundary_aggs |= {
            name: f"min_by({sql}, ts) FILTER (WHERE ({sql}) IS NOT NULL)"
            for name, sql in after.items()
        }
        boundaries = sliced_df.groupBy(*slice_keys).agg(*build_agg_exprs(boundary_aggs))
        cross_slice_df = with_sql(
            boundaries,
            _nearest_value_exprs(
                {n: n for n in before}, {n: n for n in after}, self.keys, _SLICE
            ),
        )
        in_slice_exprs = _nearest_value_exprs(before, after, slice_keys, "ts")
        nearest_exprs = {
            name: f"coalesce({sql}, {name})" for name, sql in in_slice_exprs.items()
        }
        return with_sql(sliced_df.join(cross_slice_df, slice_keys), nearest_exprs).drop(
            _SLICE
        )

    def with_trailing(
        self,
        df: DataFrame,
        frame_rows: int | str,
        *expr_builders: Callable[[str], Mapping[str, str]],
    ) -> DataFrame:
        """Add window expressions over a trailing frame of `frame_rows` rows, including the current row.

        `df` must have a `sample_index`. Each builder receives the PARTITION BY clause to use, and may reference columns
        added by earlier builders. Sliced timelines are split into blocks at least one frame long, and each block gets
        copies of the preceding rows that its frames overlap.
        """
        partition_clause = f"PARTITION BY {', '.join(self.keys)}"
        if not self.is_sliced:
            return reduce(
                with_sql, (builder(partition_clause) for builder in expr_builders), df
            )
        block_size = (
            f"greatest({max(2, max_group_rows(df.sparkSession) // 4)}, {frame_rows})"
        )
        current_block = f"sample_index div {block_size}"
        last_block = f"(sample_index + {frame_rows} - 1) div {block_size}"
        blocks = with_sql(
            df, {"_block": f"explode(sequence({current_block}, {last_block}))"}
        )
        windowed = reduce(
            with_sql,
            (builder(f"{partition_clause}, _block") for builder in expr_builders),
            blocks,
        )
        return windowed.filter(f"_block = {current_block}").drop("_block")

    def with_totals(self, df: DataFrame, aggregates: Mapping[str, str]) -> DataFrame:
        """Add aggregates over the whole timeline to each of its rows."""
        if not self.is_sliced:
            over_clause = f"OVER (PARTITION BY {', '.join(self.keys)})"
            return with_sql(
                df, {name: f"{sql} {over_clause}" for name, sql in aggregates.items()}
            )
        materialized = materialize(df)
        return materialize_and_join(
            materialized,
            materialized.groupBy(*self.keys).agg(*build_agg_exprs(aggregates)),
            self.keys,
        )

    def with_facts(self, df: DataFrame, lookup_df: DataFrame) -> DataFrame:
        """Join a materialized lookup table with one row per timeline to the output of `spread`.

        The partitioning set by `spread` is preserved regardless of the lookup table's size.
        """
        if self.is_sliced:
            return broadcast_or_salted_join(df, lookup_df, self.keys)
        return df.join(lookup_df.hint("shuffle_hash"), list(self.keys))

    def with_percentiles(
        self,
        df: DataFrame,
        specs: Mapping[str, tuple[str, float]],
        is_stored: bool = False,
    ) -> DataFrame:
        """Add exact percentiles over the whole timeline. `specs` maps each output name to a (column, percentile) pair.

        Sliced timelines are scanned several times, so they are materialized first. Set `is_stored` to skip this if
        `with_totals` has just materialized them.
        """
        if not self.is_sliced:
            aggregates = {
                name: f"percentile({column}, {percentile / 100}D)"
                for name, (column, percentile) in specs.items()
            }
            return self.with_totals(df, aggregates)
        materialized = df if is_stored else materialize(df)
        columns, percentiles = (sorted(set(part)) for part in zip(*specs.values()))
        unpivoted = materialized.unpivot(list(self.keys), columns, "_column", "_value")
        thresholds = exact_percentiles(
            unpivoted, [*self.keys, "_column"], "_value", percentiles
        )
        pivot_aggs = {
            name: f"max(threshold) FILTER (WHERE _column = '{column}' AND percentile = {percentile})"
            for name, (column, percentile) in specs.items()
        }
        return materialize_and_join(
            materialized,
            thresholds.groupBy(*self.keys).agg(*build_agg_exprs(pivot_aggs)),
            self.keys,
            "left",
        )

    def _sliced(self, df: DataFrame) -> tuple[DataFrame, list[str]]:
        """Return `df` with a slice column, and the slice keys. It is materialized because the summaries also read it."""
        return materialize(self._with_slice(df)), [*self.keys, _SLICE]

    def _with_slice(self, df: DataFrame) -> DataFrame:
        return df.withColumn(_SLICE, period_number("ts", self.slice_width))

    def _summarize(
        self, sliced_df: DataFrame, aggregates: Mapping[str, str]
    ) -> DataFrame:
        """Compute each slice's aggregates and its offset `_earlier`, the row count of the timeline's preceding slices."""
        summaries = sliced_df.groupBy(*self.keys, _SLICE).agg(
            *build_agg_exprs({"_rows": "count(*)", **aggregates})
        )
        offset_sql = (
            f"coalesce(sum(_rows) {_over(self.keys, _SLICE, _PRECEDING_FRAME)}, 0)"
        )
        return with_sql(summaries, {"_earlier": offset_sql}).drop("_rows")
