"""Derive the detector's features from gap-free timelines, and standardize them into vectors."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame

from fleetsift.cluster import materialize_and_join
from fleetsift.functions.numbers import finite_or_null
from fleetsift.functions.sql_text import with_sql
from fleetsift.functions.times import duration_to_micros
from fleetsift.operators.fill import fill_missing
from fleetsift.operators.grid import sampling_steps
from fleetsift.operators.moments import with_rolling_moments
from fleetsift.operators.rollup import HISTORY_METRICS, RUN_METRICS
from fleetsift.operators.scaling import moment_aggregates, standardize, z_scores
from fleetsift.operators.timelines import Timelines
from fleetsift.schemas import POD_USAGE

# Default rolling window size: five minutes of rows at the collector's sampling interval.
FRAME_ROWS = 20

# Each ratio's numerator and denominator, and the epsilon added to the denominator to avoid division by zero.
RATIOS = {
    "agg_pod_cpu_to_node_cpu_ratio": ("aggregated_pod_cpu_usage", "cpu_usage"),
    "agg_pod_mem_to_node_mem_ratio": ("aggregated_pod_memory_usage", "memory_usage"),
    "node_net_rx_tx_ratio": ("network_receive_bytes", "network_transmit_bytes"),
}
RATIO_OFFSET = 1e-9


@dataclass(frozen=True)
class FeatureSet:
    """Features derived from base metrics: difference, rolling mean and standard deviation, lag, ratios, hour of day."""

    metrics: tuple[str, ...]
    frame_rows: int = FRAME_ROWS
    lag_rows: int = 1
    rolling: bool = True

    @property
    def ratios(self) -> dict[str, tuple[str, str]]:
        """The ratios whose numerator and denominator are both in `metrics`."""
        return {
            name: inputs
            for name, inputs in RATIOS.items()
            if set(inputs) <= set(self.metrics)
        }

    @property
    def names(self) -> list[str]:
        """All feature column names, in the order the models expect."""
        statistics = ("rolling_mean", "rolling_std") if self.rolling else ()
        return [
            *self.metrics,
            *(f"{metric}_diff" for metric in self.metrics),
            *(
                f"{metric}_{statistic}"
                for metric in self.metrics
                for statistic in statistics
            ),
            *(f"{metric}_lag{self.lag_rows}" for metric in self.metrics),
            *self.ratios,
            "hour_of_day",
        ]

    def derive(
        self, filled: DataFrame, timelines: Timelines, interpolate_ratios: bool = True
    ) -> DataFrame:
        """Return the keys, `ts`, `sample_index` and feature columns for row-numbered, gap-free timelines.

        Non-finite ratios are interpolated. Disable `interpolate_ratios` to set them to 0 instead and avoid look-ahead.
        A metric that is null throughout a timeline produces null features for that timeline.
        """
        rows = self._with_ratios(filled, timelines, interpolate_ratios)
        rows = timelines.with_trailing(
            rows, max(self.frame_rows, self.lag_rows + 1), self._windows
        )
        # Backfill the first row's lag, difference and standard deviation from the second row, or use 0 if there is none.
        exprs = {"hour_of_day": "hour(ts)"}
        for m in self.metrics:
            fallback = f"if({m} IS NULL, NULL, 0D)"
            exprs[f"{m}_lag1"] = (
                f"coalesce({m}_lag1, if({m}_next IS NULL, {fallback}, {m}))"
            )
            exprs[f"{m}_diff"] = f"coalesce({m} - {m}_lag1, {m}_next - {m}, {fallback})"
            exprs[f"{m}_rolling_std"] = (
                f"coalesce({m}_rolling_std, abs({m}_next - {m}) / sqrt(2), {fallback})"
                if self.frame_rows > 1
                else fallback
            )
        feature_exprs = (f"{exprs.get(name, name)} AS {name}" for name in self.names)
        return rows.selectExpr(*timelines.keys, "ts", "sample_index", *feature_exprs)

    def vectors(
        self, filled: DataFrame, timelines: Timelines, with_scaler: bool = False
    ) -> DataFrame:
        """Derive the features, standardize them within each timeline and assemble them into vectors.

        `with_scaler` adds a `scaler` to each timeline's first row, with each feature's name, mean and standard deviation.
        """
        if not with_scaler:
            return self.assemble(
                standardize(self.derive(filled, timelines), timelines, self.names)
            )
        features = timelines.with_totals(
            self.derive(filled, timelines), moment_aggregates(self.names)
        )
        entries = ", ".join(
            f"struct('{n}' AS feature, {n}__mean AS mean, {n}__sigma AS sigma)"
            for n in self.names
        )
        scaler_sql = f"if(sample_index = 0, filter(array({entries}), entry -> entry.mean IS NOT NULL), NULL) AS scaler"
        vector_sql = f"array({', '.join(z_scores(self.names).values())}) AS features"
        return features.selectExpr(
            *timelines.keys, "ts", "sample_index", scaler_sql, vector_sql
        )

    def assemble(self, features: DataFrame) -> DataFrame:
        """Replace the feature columns with a single `features` array. Null features are kept; the models skip them."""
        passthrough_columns = (
            column for column in features.columns if column not in self.names
        )
        return features.selectExpr(
            *passthrough_columns, f"array({', '.join(self.names)}) AS features"
        )

    def _windows(self, partition: str) -> dict[str, str]:
        lead_exprs = {
            f"{m}_next": f"lead({m}) OVER ({partition} ORDER BY ts)"
            for m in self.metrics
        }
        return (
            trailing_windows(partition, self.metrics, self.frame_rows)
            | lead_exprs
            | self._longer_lags(partition)
        )

    def _longer_lags(self, partition: str) -> dict[str, str]:
        """Build SQL for lags above 1. Leading rows use the first value, or 0 if the timeline is too short for the lag."""
        lag = self.lag_rows
        window_spec = f"{partition} ORDER BY ts"
        centered_window = (
            f"OVER ({window_spec} ROWS BETWEEN {lag} PRECEDING AND {lag} FOLLOWING)"
        )
        template = f"coalesce(lag($, {lag}) OVER ({window_spec}), if(count(*) {centered_window} > {lag}, first($) {centered_window}, $ * 0))"
        return {
            f"{metric}_lag{lag}": template.replace("$", metric)
            for metric in self.metrics
            if lag > 1
        }

    def _with_ratios(
        self, df: DataFrame, timelines: Timelines, interpolate: bool
    ) -> DataFrame:
        if not self.ratios:
            return df
        ratio_exprs = {
            name: f"try_divide({a}, {b} + {RATIO_OFFSET})"
            for name, (a, b) in self.ratios.items()
        }
        df = df.withColumns(
            {name: finite_or_null(sql) for name, sql in ratio_exprs.items()}
        )
        if interpolate and timelines.is_sliced:
            # Check for gaps first: filling long timelines costs an extra shuffle, and ratios rarely need it.
            gap_conditions = (
                f"({name} IS NULL AND {a} + {b} IS NOT NULL)"
                for name, (a, b) in self.ratios.items()
            )
            interpolate = df.filter(" OR ".join(gap_conditions)).count() > 0
        df = (
            fill_missing(df, timelines, list(ratio_exprs))
            if interpolate
            else df.fillna(0.0, list(ratio_exprs))
        )
        return with_sql(
            df,
            {
                name: f"if({a} + {b} IS NULL, NULL, {name})"
                for name, (a, b) in self.ratios.items()
            },
        )


NODE_FEATURES = FeatureSet(HISTORY_METRICS)
POD_FEATURES = FeatureSet(POD_USAGE)
RUN_FEATURES = FeatureSet(RUN_METRICS)


def trailing_windows(
    partition: str, metrics: Sequence[str], frame_rows: int = FRAME_ROWS
) -> dict[str, str]:
    """Build SQL for each metric's previous value, rolling mean and rolling sample standard deviation."""
    window_spec = f"{partition} ORDER BY ts"
    lag_exprs = {
        f"{metric}_lag1": f"lag({metric}) OVER ({window_spec})" for metric in metrics
    }
    return lag_exprs | _rolling_stats_sql(
        metrics, f"{window_spec} ROWS {frame_rows - 1} PRECEDING"
    )


def _rolling_stats_sql(metrics: Sequence[str], window: str) -> dict[str, str]:
    mean_exprs = {
        f"{metric}_rolling_mean": f"avg({metric}) OVER ({window})" for metric in metrics
    }
    stddev_exprs = {
        f"{metric}_rolling_std": f"stddev_samp({metric}) OVER ({window})"
        for metric in metrics
    }
    return mean_exprs | stddev_exprs


def frame_lengths(
    df: DataFrame, timelines: Timelines, duration: timedelta
) -> DataFrame:
    """Add `frame_length` to `sampling_steps`: the row count spanning `duration`, or the default if `step` is null."""
    length_sql = f"least(row_count, if(step IS NULL, {FRAME_ROWS}, greatest(1, {duration_to_micros(duration)} div step)))"
    return with_sql(sampling_steps(df, timelines), {"frame_length": length_sql})


def with_rolling_stats_by_duration(
    df: DataFrame, timelines: Timelines, metrics: Sequence[str], duration: timedelta
) -> DataFrame:
    """Add rolling statistics and `frame_rows`, sizing the window frame by each timeline's sampling interval."""
    lengths = frame_lengths(df, timelines, duration).select(
        *timelines.keys, "frame_length"
    )
    rows = materialize_and_join(
        timelines.numbered(timelines.spread(df)), lengths, timelines.keys
    )
    rolling_stats = with_rolling_moments(rows, timelines, metrics, "frame_length")
    return with_sql(
        rolling_stats, {"frame_rows": "least(sample_index + 1, frame_length)"}
    )
