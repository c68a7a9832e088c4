"""Score incoming readings against a fixed baseline of models, scalers and thresholds."""

from pyspark.sql import DataFrame, SparkSession

from fleetsift import folders
from fleetsift.cluster import resolve_job_dir
from fleetsift.detectors.ensemble import DETECTORS, SavedModels
from fleetsift.functions.sql_text import with_sql
from fleetsift.operators.features import FRAME_ROWS, NODE_FEATURES
from fleetsift.operators.fill import fill_forward
from fleetsift.operators.rollup import HISTORY_METRICS
from fleetsift.operators.scaling import (
    PERCENTILE,
    blend,
    blend_and_flag,
    exceeds,
    min_max_aggregates,
    moment_aggregates,
    z_score,
    z_scores,
)
from fleetsift.operators.timelines import Timelines
from fleetsift.plans.inputs import node_timelines, saved_models
from fleetsift.schemas import NODE_KEYS
from fleetsift.sources.stored_table import StoredTable, stream_partition_expr, publish
from fleetsift.streaming.reach import DependencyRange
from fleetsift.streaming.readings import ReadingHistory, stream_readings
from fleetsift.streaming.revisions import IncrementalUpdater
from fleetsift.streaming.runner import run_stream

_SCORE_SCHEMA = (
    "node string, ts timestamp_ntz, score double, threshold double, is_anomaly boolean"
)


def save_baseline(
    filled: DataFrame,
    timelines: Timelines,
    models: SavedModels,
    folder: str,
    percentile: float,
) -> None:
    """Save the models and a `calibration` table of each node's scaler, score ranges and threshold, fit on `filled`."""
    models = SavedModels(
        *(
            publish(table, f"{folder}/{name}")
            for name, table in models._asdict().items()
        )
    )
    feature_names = NODE_FEATURES.names
    range_aggs = min_max_aggregates(DETECTORS)
    features = timelines.with_totals(
        NODE_FEATURES.derive(filled, timelines), moment_aggregates(feature_names)
    )
    # The scaler holds all means, then all standard deviations. Only one row per node carries it through scoring.
    scaler_expr = f"if(sample_index = 0, array({', '.join(moment_aggregates(feature_names))}), NULL) AS scaler"
    vector_expr = f"array({', '.join(z_scores(feature_names).values())}) AS features"
    scored = models.score(
        features.selectExpr("node", "ts", "sample_index", scaler_expr, vector_expr),
        timelines,
    ).drop("features")
    flagged = blend_and_flag(scored, timelines, DETECTORS, percentile)
    publish(
        flagged.filter("sample_index = 0").select(
            "node", "scaler", *range_aggs, "threshold"
        ),
        f"{folder}/calibration",
    )
    folders.publish_text(filled.sparkSession, folder, "complete", "")


class LiveScores:
    """Maintains `scores` for every row with a full trailing window, and the anomalous rows in `alerts`.

    Gaps are forward-filled, so scoring doesn't wait for later readings. A late row updates subsequent scores and may
    retract an alert. The `frozen` directory must first be populated by `save_baseline`.
    """

    def __init__(self, spark: SparkSession, folder: str):
        def read_baseline_table(name: str) -> DataFrame:
            return StoredTable(spark, f"{folder}/frozen/{name}").read()

        self.models = SavedModels(*map(read_baseline_table, SavedModels._fields))
        self.calibration = read_baseline_table("calibration")
        self.history = ReadingHistory(spark, folder)
        self.scores = StoredTable(
            spark, f"{folder}/scores", _SCORE_SCHEMA, stream_partition_expr(spark)
        )
        self.alerts = StoredTable(
            spark, f"{folder}/alerts", _SCORE_SCHEMA, self.scores.partition_by
        )
        dependency_range = DependencyRange(HISTORY_METRICS, interpolates=False)
        self._reviser = IncrementalUpdater(
            self.history.joined, dependency_range, self.scores, self._score
        )

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        affected_partitions = self._reviser.revise(batch, self.history(batch, batch_id))
        self.alerts.synchronize(
            self.scores.read(affected_partitions).filter("is_anomaly"),
            affected_partitions,
        )

    def _score(self, readings: DataFrame, timelines: Timelines) -> DataFrame:
        filled = fill_forward(
            timelines.numbered(timelines.spread(readings)), timelines, HISTORY_METRICS
        )
        features = NODE_FEATURES.derive(
            filled.fillna(0.0, list(HISTORY_METRICS)),
            timelines,
            interpolate_ratios=False,
        )
        assembled = NODE_FEATURES.assemble(
            features.filter(f"sample_index >= {FRAME_ROWS - 1}")
        )
        vector_expr = f"transform(features, (x, i) -> {z_score('x', 'scaler[i]', 'scaler[size(features) + i]')})"
        scaled = with_sql(
            timelines.with_facts(assembled, self.calibration), {"features": vector_expr}
        ).drop("scaler")
        blended = blend(self.models.score(scaled, timelines), DETECTORS)
        return with_sql(blended, {"is_anomaly": exceeds("score", "threshold")})


def stream_score_anomalies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    baseline_dir: str | None = None,
    percentile: float = PERCENTILE,
) -> DataFrame:
    """Score incoming readings and raise alerts.

    The first run saves a baseline from the models and history in `baseline_dir`, which defaults to `data_dir`.
    """
    output_dir = resolve_job_dir(spark, output_dir)
    baseline_dir = baseline_dir or data_dir
    snapshot_dir = f"{output_dir}/live_scores/frozen"
    if not folders.exists(spark, f"{snapshot_dir}/complete"):
        save_baseline(
            *node_timelines(spark, baseline_dir),
            saved_models(spark, baseline_dir),
            snapshot_dir,
            percentile,
        )
    return run_stream(
        stream_readings(spark, data_dir), LiveScores, output_dir, "live_scores"
    ).scores.read()
