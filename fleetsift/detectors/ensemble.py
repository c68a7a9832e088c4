"""Run the three detectors as an ensemble and flag the rows with the highest mean anomaly score."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetsift.cluster import materialize
from fleetsift.detectors.autoencoder import Autoencoder
from fleetsift.detectors.base import SEED
from fleetsift.detectors.forest import IsolationForest, score_with_forest
from fleetsift.detectors.model_store import ModelSpec
from fleetsift.detectors.per_timeline import fit_and_score, score_with_saved_models
from fleetsift.detectors.svm import OneClassSvm, score_with_support
from fleetsift.operators.features import FRAME_ROWS, FeatureSet
from fleetsift.operators.reshape import numeric_columns
from fleetsift.operators.rollup import RUN_METRICS, clean_readings, complete_timelines
from fleetsift.operators.scaling import PERCENTILE, blend_and_flag
from fleetsift.operators.timelines import Timelines
from fleetsift.schemas import double_fields_ddl

DETECTORS = (IsolationForest.name, Autoencoder.name, OneClassSvm.name)
SCORE_COLUMNS = ("sample_index", *DETECTORS, "score", "threshold", "is_anomaly")
SCORE_SCHEMA = f"sample_index bigint, {double_fields_ddl(*DETECTORS, 'score', 'threshold')}, is_anomaly boolean"


class ModelSpecs(NamedTuple):
    """The model spec for each detector."""

    forest: ModelSpec
    autoencoder: ModelSpec
    svm: ModelSpec


class DetectionResult(NamedTuple):
    """Scored and flagged rows, plus the newly trained networks if saved networks were provided."""

    scores: DataFrame
    networks: DataFrame | None


@dataclass(frozen=True)
class Tuning:
    """Rolling window size and lag in rows, number of trees, autoencoder epochs and the SVM's `nu`."""

    frame_rows: int = FRAME_ROWS
    lag_rows: int = 1
    trees: int = IsolationForest.trees
    epochs: int = Autoencoder.epochs
    nu: float = OneClassSvm.nu
    # The autoencoder trains on shards of this size, either sequentially or in parallel with rounds of averaging.
    shard_rows: int = Autoencoder.shard_rows
    averaging_rounds: int = Autoencoder.averaging_rounds
    # Relative error allowed in the kernel sums of a per-timeline SVM. They are exact by default.
    kernel_error: float = OneClassSvm.kernel_error

    def __post_init__(self):
        if min(self.frame_rows, self.lag_rows, self.trees, self.shard_rows) < 1:
            raise ValueError(
                f"Frames, lags and shards need a row, and a forest a tree: {self}."
            )
        if min(self.epochs, self.averaging_rounds) < 0:
            raise ValueError(f"Epochs and rounds can't be negative: {self}.")

    def applied_to(self, features: FeatureSet) -> FeatureSet:
        """Return a copy of the feature set with this window size and lag."""
        return replace(features, frame_rows=self.frame_rows, lag_rows=self.lag_rows)

    def detectors(self, seed: int) -> tuple[IsolationForest, Autoencoder, OneClassSvm]:
        """Build the three detectors with these hyperparameters."""
        training_params = {
            "epochs": self.epochs,
            "shard_rows": self.shard_rows,
            "averaging_rounds": self.averaging_rounds,
        }
        svm = OneClassSvm(seed=seed, nu=self.nu, kernel_error=self.kernel_error)
        return (
            IsolationForest(seed=seed, trees=self.trees),
            Autoencoder(seed=seed, **training_params),
            svm,
        )

    def recipes(self, features: FeatureSet, seed: int) -> ModelSpecs:
        """Return the specs under which the three models are saved."""
        return ModelSpecs(
            *(
                ModelSpec(self.applied_to(features), detector)
                for detector in self.detectors(seed)
            )
        )

    def vectors(
        self,
        features: FeatureSet,
        filled_df: DataFrame,
        timelines: Timelines,
        with_scaler: bool = False,
    ) -> DataFrame:
        """Build standardized feature vectors from gap-filled timelines, using this window size and lag."""
        return self.applied_to(features).vectors(filled_df, timelines, with_scaler)


def detect(
    vectors_df: DataFrame,
    timelines: Timelines,
    seed: int = SEED,
    percentile: float = PERCENTILE,
    networks_df: DataFrame | None = None,
    tuning: Tuning = Tuning(),
) -> DetectionResult:
    """Fit the detectors per timeline and flag rows whose mean scaled score exceeds the timeline's percentile.

    Saved networks in `networks_df`, if given, are reused where compatible, and newly trained ones are returned too.
    """
    _, autoencoder, _ = detectors = tuning.detectors(seed)
    scores_df, trained_models = fit_and_score(
        vectors_df,
        timelines,
        detectors,
        {} if networks_df is None else {autoencoder: networks_df},
    )
    flagged_df = blend_and_flag(scores_df, timelines, DETECTORS, percentile)
    return DetectionResult(
        flagged_df.select(*timelines.keys, "ts", *SCORE_COLUMNS),
        trained_models.get(autoencoder),
    )


def find_anomalies(
    df: DataFrame,
    keys: Sequence[str] = (),
    metrics: Sequence[str] | None = None,
    seed: int = SEED,
    percentile: float = PERCENTILE,
    tuning: Tuning = Tuning(),
) -> DataFrame:
    """Run the full pipeline on a wide table with a timezone-naive `ts`: fill gaps, build features, fit, blend and flag.

    Without `keys`, the table is treated as one timeline. `metrics` defaults to all numeric non-key columns.
    """
    metrics = metrics or numeric_columns(df, keys)
    if not metrics:
        raise ValueError("The table has no numeric columns to look for anomalies in.")
    # Input column names are arbitrary, so alias them. Standard metrics keep their names to get their ratio features.
    key_aliases = {key: f"key_{i}" for i, key in enumerate(keys)}
    metric_aliases = {
        metric: metric if metric in RUN_METRICS else f"metric_{i}"
        for i, metric in enumerate(metrics)
    }
    columns = (
        F.col(f"`{name}`").alias(alias)
        for name, alias in (key_aliases | metric_aliases).items()
    )
    aliased_df = df.select(*columns, "ts", F.lit("table").alias("scope")).filter(
        "ts IS NOT NULL"
    )

    features = FeatureSet(tuple(metric_aliases.values()))
    timeline_keys = [*key_aliases.values()] or ["scope"]
    readings_df = materialize(
        clean_readings(aliased_df, timeline_keys, features.metrics)
    )
    if not readings_df.filter(
        " OR ".join(f"{key} IS NULL" for key in timeline_keys)
    ).isEmpty():
        raise ValueError(f"The key columns {list(keys)} must not be null.")
    timelines = Timelines.measure(timeline_keys, readings_df)
    vectors_df = tuning.vectors(
        features,
        complete_timelines(readings_df, timelines, features.metrics),
        timelines,
    )
    scores_df, _ = detect(vectors_df, timelines, seed, percentile, tuning=tuning)
    return scores_df.drop("scope").toDF(*keys, "ts", *SCORE_COLUMNS)


class SavedModels(NamedTuple):
    """The fleet-wide forest, the per-timeline networks and the fleet-wide support vectors."""

    trees: DataFrame
    networks: DataFrame
    support: DataFrame

    def score(self, vectors_df: DataFrame, timelines: Timelines) -> DataFrame:
        """Add the three unscaled scores. Nothing is trained, so timelines without a saved network are dropped."""
        scored_df = score_with_saved_models(
            vectors_df, timelines, Autoencoder(), self.networks
        )
        scored_df = score_with_support(
            score_with_forest(scored_df, self.trees), self.support
        )
        return scored_df.select(*vectors_df.columns, *DETECTORS)
