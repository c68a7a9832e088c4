"""Inject synthetic incidents at known positions in real timelines and measure detector recall."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetsift.cluster import materialize_and_join, materialize
from fleetsift.detectors.base import SEED
from fleetsift.detectors.ensemble import DETECTORS, Tuning
from fleetsift.detectors.per_timeline import fit_and_score
from fleetsift.operators.features import FeatureSet
from fleetsift.operators.scaling import PERCENTILE, blend, min_max_aggregates
from fleetsift.operators.timelines import Timelines

# An incident spans one row per this many timeline rows, with a minimum of one row.
_ROWS_PER_INCIDENT_ROW = 200
# Maps each detector's name in the report to its scaled score column.
_SCORE_COLUMN_BY_DETECTOR = {name: name for name in DETECTORS} | {"ensemble": "score"}


@dataclass(frozen=True)
class Incident:
    """A short interval in which some metrics are multiplied by a factor. The first metric is the primary one."""

    name: str
    metrics: tuple[str, ...]
    factor: float

    @classmethod
    def parse(cls, text: str) -> "Incident":
        """Parse an incident from `name:metric+metric:factor`."""
        name, metrics, factor = text.split(":")
        return cls(name, tuple(metrics.split("+")), float(factor))


STANDARD_INCIDENTS = (
    Incident("pod_cpu_spike", ("cpu_usage", "aggregated_pod_cpu_usage"), 2),
    Incident("pod_memory_jump", ("memory_usage", "aggregated_pod_memory_usage"), 1.1),
    Incident("hidden_load", ("cpu_usage",), 2),
    Incident("traffic_burst", ("network_transmit_bytes",), 3),
)


def inject_incidents(
    filled_df: DataFrame, timelines: Timelines, incidents: Sequence[Incident]
) -> DataFrame:
    """Inject evenly spaced incidents into indexed, gap-filled timelines. Factors multiply where incidents overlap."""
    injected_columns = {}
    for incident, is_affected in zip(incidents, _build_incident_masks(incidents)):
        for metric in incident.metrics:
            injected_columns[metric] = injected_columns.get(
                metric, F.col(metric)
            ) * F.when(is_affected, incident.factor).otherwise(1)
    return (
        timelines.with_totals(filled_df, {"row_count": "count(*)"})
        .withColumns(injected_columns)
        .drop("row_count")
    )


def measure_recall(
    features: FeatureSet,
    filled_df: DataFrame,
    timelines: Timelines,
    incidents: Sequence[Incident] = STANDARD_INCIDENTS,
    seed: int = SEED,
    percentile: float = PERCENTILE,
    tuning: Tuning = Tuning(),
) -> DataFrame:
    """Inject the incidents, fit the ensemble from scratch, and return one row per timeline, `incident` and `detector`.

    The models see only the feature vectors and are neither loaded nor saved. Over an incident's rows, `peak_z` is the
    maximum z-score of its first metric and `peak_score` is the detector's maximum scaled score. `caught` is true if
    `peak_score` exceeds the detector's percentile `threshold` for the timeline. `recall` is the fraction of timelines
    on which the detector caught the incident. Timelines where it had no effect (e.g. the metric is 0) still count.
    """
    _validate_incidents(incidents, features)
    vectors_df = tuning.vectors(
        features, inject_incidents(filled_df, timelines, incidents), timelines
    )
    primary_z_scores = F.array(
        *(
            F.col("features")[features.metrics.index(incident.metrics[0])]
            for incident in incidents
        )
    )
    scores_df = fit_and_score(
        vectors_df.withColumn("watched", primary_z_scores),
        timelines,
        tuning.detectors(seed),
    ).scores
    blended_df = blend(
        timelines.with_totals(
            scores_df, min_max_aggregates(DETECTORS) | {"row_count": "count(*)"}
        ),
        DETECTORS,
    )
    threshold_specs = {
        f"{detector}_threshold": (column, percentile)
        for detector, column in _SCORE_COLUMN_BY_DETECTOR.items()
    }
    with_thresholds_df = timelines.with_percentiles(
        blended_df, threshold_specs, is_stored=True
    )

    incident_structs = (
        F.when(
            is_affected,
            F.struct(
                F.lit(incident.name).alias("incident"), F.col("watched")[i].alias("z")
            ),
        )
        for i, (incident, is_affected) in enumerate(
            zip(incidents, _build_incident_masks(incidents))
        )
    )
    detector_structs = (
        f"struct('{detector}' AS detector, {column} AS value, {detector}_threshold AS bar)"
        for detector, column in _SCORE_COLUMN_BY_DETECTOR.items()
    )
    exploded_df = with_thresholds_df.select(
        "*", F.inline(F.array_compact(F.array(*incident_structs)))
    )
    exploded_df = exploded_df.selectExpr(
        "*", f"inline(array({', '.join(detector_structs)}))"
    )
    report_df = exploded_df.groupBy(*timelines.keys, "incident", "detector").agg(
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        F.max("z").alias("peak_z"),
        F.max("value").alias("peak_score"),
        F.max("bar").alias("threshold"),
        (F.max("value") > F.max("bar")).alias("caught"),
    )
    report_df = materialize(report_df)
    recall_df = report_df.groupBy("incident", "detector").agg(
        F.avg(F.col("caught").cast("double")).alias("recall")
    )
    return materialize_and_join(report_df, recall_df, ["incident", "detector"]).select(
        *report_df.columns, "recall"
    )


def _build_incident_masks(incidents: Sequence[Incident]) -> list[Column]:
    """Return a boolean mask of affected rows per incident. Each row must carry its timeline's `row_count`."""
    start_exprs = (
        f"{i} * row_count div {len(incidents) + 1}"
        for i in range(1, len(incidents) + 1)
    )
    max_offset_expr = f"(row_count - 1) div {_ROWS_PER_INCIDENT_ROW}"
    return [
        F.expr(f"sample_index - {start} BETWEEN 0 AND {max_offset_expr}")
        for start in start_exprs
    ]


def _validate_incidents(incidents: Sequence[Incident], features: FeatureSet) -> None:
    if not incidents or len({incident.name for incident in incidents}) < len(incidents):
        raise ValueError(
            "There must be at least one incident, and each needs a name of its own."
        )
    for incident in incidents:
        if not incident.metrics or not set(incident.metrics) <= set(features.metrics):
            raise ValueError(
                f"The incident {incident.name} must name some of the metrics {features.metrics}."
            )
