"""Dense autoencoder: a network trained on normal rows detects anomalies by their high reconstruction error."""

import math
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import batched, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetsift.cluster import materialize
from fleetsift.detectors.arrays import (
    extend_schema,
    to_feature_matrix,
    to_training_matrix,
    prepend_key_columns,
)
from fleetsift.detectors.base import Detector
from fleetsift.detectors.network import (
    TrainingRun,
    split_layers,
    train_stacked_networks,
)
from fleetsift.detectors.relay import train_in_rounds
from fleetsift.detectors.sharding import apply_per_shard, store_shards, sum_over_model
from fleetsift.schemas import LAYERS_TYPE

# Multiples of the golden ratio are evenly distributed modulo 1 and don't align with any periodicity in a time series.
_GOLDEN_RATIO = (1 + math.sqrt(5)) / 2
# Total values per batch across a stack of networks trained together, sized to fit in the CPU cache.
_STACK_VALUES = 24_000
_LAYERS_TYPE = pa.list_(
    pa.struct(
        {"weights": pa.list_(pa.list_(pa.float64())), "bias": pa.list_(pa.float64())}
    )
)
_LAYER_SHAPE_CHECK_SQL = "size(layer.weights) = width AND forall(layer.weights, row -> size(row) = size(layer.bias))"


def training_rows(row_count_col: str) -> Column:
    """Return the number of rows in a time series' training split."""
    return F.floor(F.col(row_count_col) * Autoencoder.training_share)


def is_holdout(row_count_col: str) -> Column:
    """Return whether a row is in the holdout split of its time series."""
    return F.col("sample_index") >= training_rows(row_count_col)


@dataclass(frozen=True, kw_only=True)
class Autoencoder(Detector):
    """Three hidden ReLU layers and a linear output, trained with Adam. The score is the mean squared error.

    Training rows are split into shards of at most about `shard_rows` rows, each an even sample of the time series. By
    default, training is one sequential Adam run regardless of series length: every epoch iterates over the shards in
    order and reshuffles each one.

    Sequential training doesn't scale out. Set `averaging_rounds` to parallelize it with federated averaging (McMahan et
    al., AISTATS 2017): the epochs are split into that many rounds, and each round trains all shards in parallel from a
    shared state and then averages the resulting states.
    """

    name = "autoencoder"
    model_schema = f"layers {LAYERS_TYPE}"
    # Consecutive layers must have compatible shapes, and the output width must equal the input width.
    intact_if = f"""size(layers) > 0 AND input_width =
        aggregate(layers, input_width, (width, layer) -> if({_LAYER_SHAPE_CHECK_SQL}, size(layer.bias), NULL))"""
    training_share = 0.8

    epochs: int = 100
    batch_rows: int = 64
    learning_rate: float = 0.001
    shard_rows: int = 100_000
    averaging_rounds: int = 0

    def fit(self, x: np.ndarray) -> pa.Table:
        x, width = to_training_matrix(x[: self.training_rows(len(x))]), x.shape[1]
        num_shards = max(1, math.ceil(len(x) / self.shard_rows))
        shard_ids = np.floor(np.arange(len(x)) * _GOLDEN_RATIO % 1 * num_shards)
        shards, state = [
            x[shard_ids == shard_id] for shard_id in range(num_shards)
        ], None
        if not self.averaging_rounds:
            state = self._advance(width, state, product(range(self.epochs), shards))
        for round_idx in range(self.averaging_rounds):
            state = np.mean(
                [self._train_round(state, shard, round_idx) for shard in shards], axis=0
            )
        return self._as_model(width, state)

    def fit_each(self, series: Sequence[np.ndarray]) -> list[pa.Table]:
        """Fit one model per time series, training single-shard series of equal width and similar length together."""
        by_width, models = defaultdict(list), {}
        for idx, x in sorted(enumerate(series), key=lambda item: -len(item[1])):
            if (
                num_train_rows := self.training_rows(len(x))
            ) <= self.shard_rows and not self.averaging_rounds:
                by_width[x.shape[1]].append(
                    (idx, to_training_matrix(x[:num_train_rows]))
                )
            else:
                models[idx] = self.fit(x)
        for width, group in by_width.items():
            for stack in batched(
                group, math.ceil(_STACK_VALUES / (width * self.batch_rows))
            ):
                indices, matrices = zip(*stack)
                trained = train_stacked_networks(
                    matrices,
                    self.epochs,
                    self.seed,
                    self.batch_rows,
                    self.learning_rate,
                )
                models |= {
                    idx: _layers_to_table(split_layers(params, width))
                    for idx, params in zip(indices, trained)
                }
        return [models[idx] for idx in range(len(series))]

    def score(self, model: pa.Table, x: np.ndarray) -> Sequence[np.ndarray]:
        return [reconstruction_errors(model, x)]

    def fit_and_score_sharded(
        self, df: DataFrame, keys: Sequence[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Train the same networks as `fit` and score the rows, with no task holding more than one shard."""
        num_shards = F.greatest(
            F.lit(1), F.ceil(training_rows("population") / self.shard_rows)
        )
        shard_id = F.floor(F.col("sample_index") * _GOLDEN_RATIO % 1 * num_shards)
        sharded_df = df.withColumns(
            {"is_holdout": is_holdout("population"), "shard": shard_id}
        )
        if self.averaging_rounds:
            models_df = self.fit_by_averaging(sharded_df, keys, "sample_index")
        else:
            models_df = self._as_models(
                train_in_rounds(sharded_df, keys, self.epochs, self._advance), keys
            )
        return self.score_sharded(df, keys, models_df), models_df

    def fit_by_averaging(
        self, df: DataFrame, keys: Sequence[str], order_col: str
    ) -> DataFrame:
        """Fit one network per key on the non-holdout rows of each `shard`. Shards exchange only training states."""
        df = store_shards(
            df.select(
                *keys,
                "shard",
                F.col(order_col).alias("place"),
                "is_holdout",
                "features",
            ),
            keys,
        )
        states_df = df.limit(0).selectExpr(*keys, "array(0D) AS state")
        for round_idx in range(self.averaging_rounds):
            states_df = materialize(
                self._train_and_average(df, states_df, keys, round_idx)
            )
        return self._as_models(states_df, keys)

    def _train_and_average(
        self, df: DataFrame, states_df: DataFrame, keys: Sequence[str], round_idx: int
    ) -> DataFrame:
        def train(shard: pa.Table, previous: pa.Table) -> pa.Table:
            if not len(shard):
                return pa.table({})
            shard = shard.sort_by("place")
            x = to_training_matrix(
                to_feature_matrix(shard["features"])[~shard["is_holdout"].to_numpy()]
            )
            state = self._train_round(
                to_feature_matrix(previous["state"])[0] if len(previous) else None,
                x,
                round_idx,
            )
            return prepend_key_columns(
                pa.table({"input_width": np.int32([x.shape[1]]), "state": [state]}),
                keys,
                shard,
            )

        return (
            apply_per_shard(
                df,
                states_df,
                keys,
                train,
                extend_schema(df, keys, "input_width int, state array<double>"),
            )
            .selectExpr(*keys, "input_width", "posexplode(state) AS (position, value)")
            .groupBy(*keys, "input_width", "position")
            .agg(F.avg("value").alias("value"))
            .groupBy(*keys, "input_width")
            .agg(
                F.expr(
                    "sort_array(collect_list(struct(position, value))).value AS state"
                )
            )
        )

    def _take_up(self, width: int, state: np.ndarray | None) -> TrainingRun:
        return TrainingRun(width, self.seed, self.batch_rows, self.learning_rate, state)

    def _advance(
        self,
        width: int,
        state: np.ndarray | None,
        schedule: Iterable[tuple[int, np.ndarray]],
    ) -> np.ndarray:
        trainer = self._take_up(width, state)
        for epoch, shard in schedule:
            trainer.learn(shard, epoch)
        return trainer.state

    def _train_round(
        self, state: np.ndarray | None, shard: np.ndarray, round_idx: int
    ) -> np.ndarray:
        """Train on a single shard for one round's epochs and return the updated state."""
        trainer = self._take_up(shard.shape[1], state)
        for epoch in range(round_idx, self.epochs, self.averaging_rounds):
            trainer.learn(shard, epoch)
        trainer.finish_epoch()
        return trainer.state

    def _as_model(self, width: int, state: np.ndarray | None) -> pa.Table:
        trainer = self._take_up(width, state)
        trainer.finish_epoch()
        return _layers_to_table(trainer.layers)

    def _as_models(self, states_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        def build_model(group: pa.Table) -> pa.Table:
            state = (
                to_feature_matrix(group["state"])[0]
                if group["state"][0].is_valid
                else None
            )
            return prepend_key_columns(
                self._as_model(group["input_width"][0].as_py(), state), keys, group
            )

        return states_df.groupBy(*keys).applyInArrow(
            build_model, extend_schema(states_df, keys, self.model_schema)
        )


def _layers_to_table(layers: Sequence[tuple[np.ndarray, np.ndarray]]) -> pa.Table:
    entries = [
        {"weights": weights.tolist(), "bias": bias.tolist()} for weights, bias in layers
    ]
    return pa.table({"layers": pa.array([entries], _LAYERS_TYPE)})


def score_with_network(vectors_df: DataFrame, model_df: DataFrame) -> DataFrame:
    """Add the `autoencoder` score column, using a single network for all rows."""
    return sum_over_model(
        vectors_df, model_df.select("layers"), reconstruction_errors, Autoencoder.name
    )


def reconstruction_errors(model: pa.Table, x: np.ndarray) -> np.ndarray:
    """Return the mean squared error between each vector and its reconstruction."""
    layers = model["layers"][0].values
    activations = x
    for layer_idx, layer in enumerate(layers):
        activations = (
            activations @ to_feature_matrix(layer["weights"].values)
            + layer["bias"].values.to_numpy()
        )
        if layer_idx < len(layers) - 1:
            activations = np.maximum(activations, 0)
    return np.mean((activations - x) ** 2, axis=1)
