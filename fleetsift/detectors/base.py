"""Base class for the three anomaly detectors."""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetsift.detectors.arrays import extend_schema, to_feature_matrix
from fleetsift.detectors.sharding import apply_per_shard
from fleetsift.schemas import double_fields_ddl

SEED = 42


@dataclass(frozen=True, kw_only=True)
class Detector(ABC):
    """An anomaly detector. `fit` and `score` run locally within a task; the other methods distribute that work."""

    name: ClassVar[str]
    model_schema: ClassVar[str]
    # SQL predicate that validates a row of `saved_schema`.
    intact_if: ClassVar[str]
    details: ClassVar[tuple[str, ...]] = ()
    # Leading fraction of each time series used for training; the rest is held out.
    training_share: ClassVar[float] = 1.0
    # Parameters that only affect scoring, not the fitted model.
    scoring_parameters: ClassVar[tuple[str, ...]] = ()

    seed: int = SEED

    @property
    def columns(self) -> tuple[str, ...]:
        """The columns added by scoring. The last one is the score, named after the detector."""
        return (*self.details, self.name)

    @property
    def saved_schema(self) -> str:
        """The DDL schema of a saved model, including its training metadata."""
        return f"input_width int, {self.model_schema}, training_rows bigint"

    def for_saving(self, model: pa.Table) -> pa.Table:
        """Convert a fitted model to its most compact form for storage. `score` accepts either form."""
        return model

    def training_rows(self, num_rows: int) -> int:
        """Return the number of rows in a time series' training split."""
        return int(num_rows * self.training_share)

    @abstractmethod
    def fit(self, x: np.ndarray) -> pa.Table:
        """Fit a model to the time-ordered feature vectors of one series and return it as a table."""

    @abstractmethod
    def score(self, model: pa.Table, x: np.ndarray) -> Sequence[np.ndarray]:
        """Score feature vectors, returning one array per entry in `columns`."""

    @abstractmethod
    def fit_and_score_sharded(
        self, df: DataFrame, keys: Sequence[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Fit one model per key to the output of `assign_random_shards`.

        Returns the input rows with `columns` added, and the models.
        """

    def fit_each(self, series: Sequence[np.ndarray]) -> Iterable[pa.Table]:
        """Fit an independent model to each time series, equivalent to calling `fit` on each."""
        return map(self.fit, series)

    def score_each(self, series: Sequence[np.ndarray]) -> list[Sequence[np.ndarray]]:
        """Fit and score each time series, discarding the models."""
        return list(map(self.score, self.fit_each(series), series))

    def append_scores(self, group: pa.Table, model: pa.Table) -> pa.Table:
        """Append `columns` to a group's rows. Returns an empty table if the group has no model."""
        if len(group) and len(model):
            scores = self.score(model, to_feature_matrix(group["features"]))
        else:
            group = group.slice(0, 0)
            scores = [np.empty(0)] * len(self.columns)
        for name, values in zip(self.columns, scores):
            group = group.append_column(name, pa.array(values))
        return group

    def score_sharded(
        self, df: DataFrame, keys: Sequence[str], models_df: DataFrame
    ) -> DataFrame:
        """Score each `shard` of `df` with the model for its key. Rows whose key has no model are dropped."""
        schema = extend_schema(df, df.columns, double_fields_ddl(*self.columns))
        return apply_per_shard(
            df,
            models_df,
            keys,
            lambda shard, model: self.append_scores(shard, model),
            schema,
        )
