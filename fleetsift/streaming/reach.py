"""Determine which periods of a stored history are affected by new readings, using one summary per node and period.

A summary holds the period's row count (`rows`), its `first_ts` and `last_ts`, and each metric's first and last non-null
point. Each period with new readings is independently expanded into four successively wider sets of periods:

1. `is_changed`: filled metrics change in the period itself and in gaps whose fill depends on a new reading.
2. `is_revised`: results must be recomputed for up to one window frame after those changes.
3. `is_framed`: recomputing them requires the filled metrics of the preceding window frame.
4. `is_read`: interpolating those metrics requires the readings at both ends of their gaps.

An open-ended gap, such as one left by a metric that stopped reporting, is filled with a constant. That value is carried
into the period, so the gap is neither read nor recomputed unless its single endpoint changes.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from fleetsift.functions.sql_text import with_sql
from fleetsift.operators.features import FRAME_ROWS

_PARTITION_BY_VIEW = "PARTITION BY node, view"


def _lag_sql(sql: str) -> str:
    return f"lag({sql}) IGNORE NULLS OVER ({_PARTITION_BY_VIEW} ORDER BY period)"


def _lead_sql(sql: str) -> str:
    return f"lead({sql}) IGNORE NULLS OVER ({_PARTITION_BY_VIEW} ORDER BY period)"


def _is_near_flagged(flag: str, rows_after: int | str, rows_before: int | str) -> str:
    """Build a SQL predicate for periods that are flagged or within the given number of rows of a flagged period."""
    follows_flagged = (
        f"start - {_lag_sql(f'if({flag}, start + rows, NULL)')} < {rows_after}"
    )
    precedes_flagged = (
        f"{_lead_sql(f'if({flag}, start, NULL)')} - (start + rows) < {rows_before}"
    )
    return f"coalesce({flag} OR {follows_flagged} OR {precedes_flagged}, false)"


@dataclass(frozen=True)
class DependencyRange:
    """Describes how results depend on readings through a window frame over forward-filled or interpolated metrics."""

    metrics: Sequence[str]
    interpolates: bool

    def mark(self, summaries_df: DataFrame) -> DataFrame:
        """Compute the `is_revised` and `is_read` flags and the carried fill values for each `node` and `period`.

        Each summary must include `view` (its contiguous range of periods), `whole` (the node-level summary) and, if the
        period has new readings, the `first_new` and `last_new` timestamps. A metric that is null at `first_ts` should
        be filled with `<metric>_carried`. A boundary period gets `is_cut_off` if the flags may extend beyond the view.
        """
        context_exprs = {
            "start": f"sum(rows) OVER ({_PARTITION_BY_VIEW} ORDER BY period) - rows",
            "earlier_news": _lag_sql("last_new"),
            "later_news": _lead_sql("first_new"),
            "is_outermost": f"""{_lag_sql("period")} IS NULL AND first_ts > whole.first_ts
                OR {_lead_sql("period")} IS NULL AND last_ts < whole.last_ts""",
        }
        for metric in self.metrics:
            for side, offset_fn, point in (
                ("before", _lag_sql, f"{metric}_last"),
                ("after", _lead_sql, f"{metric}_first"),
            ):
                is_new = f"coalesce({point}.ts BETWEEN first_new AND last_new, false) AS is_new"
                point_struct = (
                    f"struct({point}.ts AS ts, {point}.value AS value, {is_new})"
                )
                context_exprs[f"{metric}_{side}"] = offset_fn(
                    f"if({point} IS NULL, NULL, {point_struct})"
                )
            context_exprs[f"{metric}_gap_in"] = (
                f"{metric}_first.ts IS DISTINCT FROM first_ts"
            )
            context_exprs[f"{metric}_gap_out"] = (
                f"{metric}_last.ts IS DISTINCT FROM last_ts"
            )

        steps = (
            context_exprs,
            {"is_changed": self._is_changed()},
            # With interpolation, the first row of a timeline also depends on the second.
            {
                "is_revised": _is_near_flagged(
                    "is_changed",
                    FRAME_ROWS - 1,
                    f"int({self.interpolates} AND start + rows = 1)",
                )
            },
            {
                "is_framed": _is_near_flagged(
                    "is_revised", int(self.interpolates), FRAME_ROWS - 1
                )
            },
            {"is_read": self._is_read()},
        )
        for step in steps:
            summaries_df = with_sql(summaries_df, step)
        carried_exprs = (
            f"{self._carried(metric)} AS {metric}_carried" for metric in self.metrics
        )
        flag_exprs = "is_revised", "is_read", "is_read AND is_outermost AS is_cut_off"
        return summaries_df.selectExpr(
            "node", "period", "first_ts", *flag_exprs, *carried_exprs
        )

    def _is_changed(self) -> str:
        conditions = [
            "first_new IS NOT NULL",
            *(f"{metric}_gap_in AND {metric}_before.is_new" for metric in self.metrics),
        ]
        if self.interpolates:
            # Interpolation is based on row position, so any new row in a gap changes all of its interpolated values.
            for metric in self.metrics:
                conditions += [
                    f"{metric}_gap_out AND {metric}_after.is_new",
                    f"{_starts_in_interior_gap(metric)} AND earlier_news >= coalesce({metric}_before.ts, whole.first_ts)",
                    f"{_ends_in_interior_gap(metric)} AND later_news <= coalesce({metric}_after.ts, whole.last_ts)",
                ]
            conditions.append("whole.is_wild")
        return f"coalesce({' OR '.join(conditions)}, false)"

    def _is_read(self) -> str:
        lower_bound, upper_bound = "first_ts", "last_ts"
        for metric in self.metrics:
            needs_gap_start = (
                _starts_in_interior_gap(metric)
                if self.interpolates
                else f"{_starts_in_interior_gap(metric)} AND {metric}_before IS NULL"
            )
            lower_bound = f"least({lower_bound}, if({needs_gap_start}, coalesce({metric}_before.ts, whole.first_ts), NULL))"
            if self.interpolates:
                upper_bound = f"greatest({upper_bound}, if({_ends_in_interior_gap(metric)}, coalesce({metric}_after.ts, whole.last_ts), NULL))"
        lower_bound = _lead_sql(f"if(is_framed, {lower_bound}, NULL)")
        upper_bound = _lag_sql(f"if(is_framed, {upper_bound}, NULL)")
        return f"coalesce(is_framed OR last_ts >= {lower_bound} OR first_ts <= {upper_bound}, false)"

    def _carried(self, metric: str) -> str:
        trailing_fill = (
            f"if(whole.{metric}_last.ts < first_ts, whole.{metric}_last.value, NULL)"
        )
        leading_fill = (
            f"if(whole.{metric}_first.ts > first_ts, whole.{metric}_first.value, NULL)"
        )
        return f"coalesce({trailing_fill}, {leading_fill if self.interpolates else f'{metric}_before.value'})"


def _starts_in_interior_gap(metric: str) -> str:
    """Build a SQL predicate for periods that start in a gap bounded by non-null values on both sides."""
    return f"{metric}_gap_in AND first_ts BETWEEN whole.{metric}_first.ts AND whole.{metric}_last.ts"


def _ends_in_interior_gap(metric: str) -> str:
    return f"{metric}_gap_out AND last_ts BETWEEN whole.{metric}_first.ts AND whole.{metric}_last.ts"
