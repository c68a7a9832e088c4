"""Persist one model per key and model spec so that later runs can reuse it instead of refitting."""

import hashlib
import json
import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from datetime import UTC, datetime

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetsift.cluster import materialize
from fleetsift.detectors.autoencoder import Autoencoder
from fleetsift.detectors.base import Detector
from fleetsift.functions.times import time_literal
from fleetsift.operators.features import FeatureSet
from fleetsift.operators.reshape import keep_max_per_key
from fleetsift.schemas import SCALER_TYPE
from fleetsift.sources.stored_table import UNPARTITIONED, StoredTable, no_rows

_log = logging.getLogger(__name__)
_STORAGE_ERRORS = (PySparkException, Py4JJavaError, OSError, ValueError)
_METADATA_SCHEMA = f"model_rows bigint, feature_names array<string>, scaler {SCALER_TYPE}, settings string, fitted_in string"


@dataclass(frozen=True)
class ModelSpec:
    """Everything that defines a model except its training data: the feature set and the configured detector."""

    features: FeatureSet
    detector: Detector

    @property
    def settings(self) -> str:
        """The feature set and detector fields that affect training, as JSON."""
        fields = asdict(self.features) | asdict(self.detector)
        training_params = {
            name: value
            for name, value in fields.items()
            if name not in self.detector.scoring_parameters
        }
        return json.dumps(training_params, sort_keys=True)

    @property
    def is_standard(self) -> bool:
        """Whether all settings are defaults. Such models, like imported ones, are distinguished only by input width."""
        return (
            self.settings
            == ModelSpec(
                FeatureSet(self.features.metrics), type(self.detector)()
            ).settings
        )

    @property
    def name(self) -> str:
        """The detector name, suffixed with a fingerprint of the settings unless they are the defaults."""
        fingerprint = hashlib.sha256(self.settings.encode()).hexdigest()[:16]
        return (
            self.detector.name
            if self.is_standard
            else f"{self.detector.name}-{fingerprint}"
        )


def get_latest_saves(saved_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest saved network per key, with no fallback to an older version if it is unusable."""
    return keep_max_per_key(saved_df, keys, "struct(saved_at, model_id)")


def get_compatible_networks(
    saved_df: DataFrame, keys: Sequence[str], input_width: int
) -> DataFrame:
    """Return each key's latest saved network if it passes the integrity check and matches `input_width`."""
    return (
        get_latest_saves(saved_df, keys)
        .filter(Autoencoder.intact_if)
        .filter(F.col("input_width") == input_width)
    )


class ModelStore:
    """Stores the current model per key for one model spec, in the folder `<prefix>_<spec name>`.

    Different settings use a different folder, so they never read or overwrite these models. Each model is saved with
    its settings, feature names and scaler. `fitted_in` records the `run` name, which defaults to the application ID.

    The store is only a cache, so storage errors are logged and never fail a job. Given `wanted_keys_df`, it reads only
    the partitions that contain those keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        prefix: str,
        key_schema: str,
        spec: ModelSpec,
        partition_by: str = UNPARTITIONED,
        wanted_keys_df: DataFrame | None = None,
        run: str | None = None,
    ):
        self.spark = spark
        self.recipe = spec
        self.run = run or spark.sparkContext.applicationId
        self.folder = f"{prefix}_{spec.name}"
        self.keys = StructType.fromDDL(key_schema).names
        model_schema = spec.detector.saved_schema
        self._schema = f"{key_schema}, model_id bigint, saved_at timestamp_ntz, {model_schema}, {_METADATA_SCHEMA}"
        self._partition_by = partition_by
        self._wanted = wanted_keys_df
        self._unreadable: set[int] = set()

    def saves(self, initial: DataFrame | None = None) -> DataFrame:
        """Return the rows of each key's current saved model, without checking their integrity.

        With default settings, an empty or unreadable store is seeded from the saved networks in `initial`.
        """
        fallback_df = no_rows(self.spark, self._schema)
        initial = initial if self.recipe.is_standard else None
        with self._tolerating("read"):
            if (table := self._open()).partitions:
                # Read eagerly so that corrupt files fail here rather than later in the job.
                self._unreadable = (
                    table.partitions
                    if self._wanted is None
                    else table.partitions_of(self._wanted)
                )
                saved_df, self._unreadable = (
                    materialize(self._complete(table.read(self._unreadable))),
                    set(),
                )
                return saved_df
        if initial is not None:
            fallback_df = self._complete(get_latest_saves(initial, self.keys))
            with self._tolerating("start"):
                (table := self._open()).overwrite(fallback_df)
                self._unreadable = set()
                return table.read()
        return fallback_df

    def models(self, saved_df: DataFrame | None = None) -> DataFrame:
        """Return the saved models that have no missing or corrupt rows, in the schema used for scoring."""
        detector = self.recipe.detector
        valid_df = (self.saves() if saved_df is None else saved_df).filter(
            detector.intact_if
        )
        incomplete_df = (
            valid_df.groupBy(*self.keys, "model_rows")
            .count()
            .filter("count < model_rows")
        )
        complete_df = valid_df.join(
            incomplete_df.select(*self.keys), self.keys, "left_anti"
        )
        return complete_df.select(
            *self.keys, *StructType.fromDDL(detector.saved_schema).names, "fitted_in"
        )

    def save(self, models_df: DataFrame) -> None:
        """Upsert models by key. Their rows must include `model_rows`. Unreadable partitions are discarded."""
        feature_names = F.lit(self.recipe.features.names)
        metadata_columns = {
            "saved_at": time_literal(datetime.now(UTC)),
            "feature_names": (
                F.col("scaler.feature")
                if "scaler" in models_df.columns
                else feature_names
            ),
            "settings": F.lit(self.recipe.settings),
            "fitted_in": F.lit(self.run),
        }
        with_metadata_df = models_df.withColumns(metadata_columns)
        updates_df = with_metadata_df.withColumn(
            "model_id", F.shiftrightunsigned(F.xxhash64(*self.keys, "saved_at"), 1)
        )
        with self._tolerating("update"):
            table = self._open()
            table.widen(self._schema)
            if self._unreadable:
                table.replace(no_rows(self.spark, self._schema), self._unreadable)
                self._unreadable = set()
            table.replace_groups(self._complete(updates_df), self.keys)

    def _complete(self, saved_df: DataFrame) -> DataFrame:
        """Align saved or imported models with the store's schema, filling missing columns with null."""
        return no_rows(self.spark, self._schema).unionByName(
            saved_df, allowMissingColumns=True
        )

    def _open(self) -> StoredTable:
        return StoredTable(self.spark, self.folder, self._schema, self._partition_by)

    @contextmanager
    def _tolerating(self, action: str) -> Iterator[None]:
        try:
            yield
        except _STORAGE_ERRORS as error:
            _log.warning(
                "Can't %s the model store in %s: %s", action, self.folder, error
            )
