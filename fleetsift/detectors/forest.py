"""Isolation forest (Liu, Ting and Zhou, ICDM 2008): anomalies take fewer random splits to isolate."""

import io
import math
import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetsift.cluster import materialize_and_join, materialize
from fleetsift.detectors.arrays import (
    extend_schema,
    to_feature_matrix,
    round_features,
    prepend_key_columns,
)
from fleetsift.detectors.base import Detector
from fleetsift.detectors.sharding import sum_over_model
from fleetsift.schemas import VERTICES_TYPE

SAMPLE_ROWS = 256

_EULER_GAMMA = 0.5772156649
# Rows that traverse all trees as one batch, sized to keep their state in the CPU cache.
_TRAVERSAL_BATCH_ROWS = 128
# `round_features` changes values by less than this, so it can't move one across a more distant split threshold.
_ROUNDING_TOLERANCE = 1e-6


@dataclass(frozen=True, kw_only=True)
class IsolationForest(Detector):
    """Isolation forest that fits each tree on rows sampled without replacement. Scores range from -0.5 to 0.5."""

    name = "iforest"
    model_schema = f"tree_id bigint, vertices {VERTICES_TYPE}"
    # A packed forest must match its checksum. Otherwise each split needs a valid feature and two later child nodes.
    intact_if = """if(packed IS NOT NULL, crc32(packed) = checksum,
        size(vertices) > 0 AND size(vertices) = size(filter(vertices, (v, place) -> v.n_rows >= 0 AND (
        v.feature IS NULL OR v.feature < input_width AND v.low > place AND v.high > place
        AND greatest(v.low, v.high) < size(vertices)))))"""

    trees: int = 200
    sample_rows: int = SAMPLE_ROWS

    @property
    def saved_schema(self) -> str:
        """The storage schema. A row holds either the `vertices` of one tree or the whole forest in `packed`."""
        return f"{super().saved_schema}, packed binary, checksum bigint"

    def for_saving(self, model: pa.Table) -> pa.Table:
        """Serialize the forest to one binary value. Writing individual nodes in Spark is slower than fitting them."""
        packed = pack_trees(model)
        null_columns = {field.name: pa.nulls(1, field.type) for field in model.schema}
        return pa.table(
            null_columns | {"packed": [packed], "checksum": [zlib.crc32(packed)]}
        )

    def fit(self, x: np.ndarray) -> pa.Table:
        return self._fit_drawn(x[self._drawn(len(x))], len(x))

    def score(self, model: pa.Table, x: np.ndarray) -> Sequence[np.ndarray]:
        if "packed" in model.column_names and model["packed"][0].is_valid:
            model = unpack_trees(model["packed"][0].as_py())
        return [
            _compute_anomaly_scores(
                path_sums(model, x),
                len(model),
                model["vertices"][0][0]["n_rows"].as_py(),
            )
        ]

    def score_each(self, timelines: Sequence[np.ndarray]) -> list[Sequence[np.ndarray]]:
        """Fit and score each timeline. If every tree saw all rows, their leaves can be reused to skip traversal."""
        scores = []
        for x in timelines:
            sampled_indices, samples = _draw_subsamples(
                self.seed, self.trees, self.sample_rows, len(x)
            )
            forest = _ForestBuilder(
                round_features(x[sampled_indices]), samples, self.seed
            )
            routes = forest.routes()
            if (
                len(x) <= self.sample_rows
                and routes.depth
                and forest.margin > _ROUNDING_TOLERANCE
            ):
                sums = np.concatenate(
                    [
                        routes.path.take(forest.leaves[:, batch_slice]).sum(axis=0)
                        for batch_slice in _traversal_batches(len(x))
                    ]
                )
            else:
                sums = routes.path_sums(x)
            scores.append([_compute_anomaly_scores(sums, *samples.shape)])
        return scores

    def fit_and_score_sharded(
        self, df: DataFrame, keys: Sequence[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Fit the same forests as `fit` and score with them. Only the sampled rows are grouped for fitting."""

        def sample_indices(timeline: pa.Table) -> pa.Table:
            return prepend_key_columns(
                pa.table(
                    {"sample_index": self._drawn(timeline["population"][0].as_py())}
                ),
                keys,
                timeline,
            )

        def fit_forest(sample: pa.Table) -> pa.Table:
            x = to_feature_matrix(sample.sort_by("sample_index")["features"])
            return prepend_key_columns(
                self._fit_drawn(x, sample["population"][0].as_py()), keys, sample
            )

        timeline_groups = (
            df.filter("sample_index = 0").select(*keys, "population").groupBy(*keys)
        )
        indices_df = timeline_groups.applyInArrow(
            sample_indices, extend_schema(df, keys, "sample_index bigint")
        )
        sampled_df = materialize_and_join(df, indices_df, indices_df.columns).select(
            *indices_df.columns, "population", "features"
        )
        forests_df = materialize(
            sampled_df.groupBy(*keys).applyInArrow(
                fit_forest, extend_schema(df, keys, self.model_schema)
            )
        )
        return self.score_sharded(df, keys, forests_df), forests_df

    def fit_pooled(self, df: DataFrame, population: int) -> DataFrame:
        """Fit one forest on all rows from `assign_random_shards`.

        The rows are unordered, so random rows are assigned to the sampled indices.
        """

        def fit_forest(sample: pa.Table) -> pa.Table:
            return self._fit_drawn(
                to_feature_matrix(sample.sort_by("draw")["features"]), population
            )

        sample_size = len(self._drawn(population))
        # The filter only makes the sort cheaper. It keeps about twice the required rows, plus 100.
        sampled_df = (
            df.filter(f"draw * population < {2 * sample_size + 100}")
            .orderBy("draw")
            .limit(sample_size)
        )
        return (
            sampled_df.select("draw", "features")
            .groupBy()
            .applyInArrow(fit_forest, self.model_schema)
        )

    def _drawn(self, population: int) -> np.ndarray:
        """Return the row indices sampled by at least one tree, in ascending order."""
        return _draw_subsamples(self.seed, self.trees, self.sample_rows, population)[0]

    def _fit_drawn(self, x: np.ndarray, population: int) -> pa.Table:
        _, samples = _draw_subsamples(
            self.seed, self.trees, self.sample_rows, population
        )
        return _ForestBuilder(round_features(x), samples, self.seed).as_trees()


def score_with_forest(
    vectors_df: DataFrame, trees: DataFrame, sample_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """Add `mean_path` and the `iforest` score from one forest whose trees were each fitted on `sample_rows` rows."""
    paths_df = sum_over_model(
        vectors_df, trees.select("tree_id", "vertices"), path_sums, "mean_path"
    )
    paths_df = paths_df.withColumn("mean_path", F.col("mean_path") / trees.count())
    score_expr = (
        f"pow(2, -mean_path / {expected_path_length(sample_rows)}D) - 0.5"
        if sample_rows > 1
        else "0D"
    )
    return paths_df.withColumn(IsolationForest.name, F.expr(score_expr))


def pack_trees(trees: pa.Table) -> bytes:
    """Serialize trees losslessly to a NumPy archive. Nodes must be in level order, which implies the child indices."""
    node_lists = trees["vertices"].combine_chunks()
    archive = io.BytesIO()
    feature, threshold, _, _, n_rows = node_lists.flatten().flatten()
    int_arrays = {
        "sizes": node_lists.value_lengths().to_numpy(),
        "feature_from_one": feature.fill_null(-1).to_numpy() + 1,
        "n_rows": n_rows.to_numpy(),
    }
    downcast_arrays = {
        name: values.astype(np.min_scalar_type(values.max()))
        for name, values in int_arrays.items()
    }
    np.savez(archive, cut=threshold.drop_null().to_numpy(), **downcast_arrays)
    return archive.getvalue()


def unpack_trees(packed: bytes) -> pa.Table:
    """Deserialize the output of `pack_trees` into a table of `tree_id` and `vertices`."""
    with np.load(io.BytesIO(packed)) as archive:
        feature = archive["feature_from_one"].astype(np.int64) - 1
        threshold = np.zeros(len(feature))
        threshold[feature >= 0] = archive["cut"]
        return _build_tree_table(
            archive["sizes"].astype(np.int64), feature, threshold, archive["n_rows"]
        )


def expected_path_length(n_rows: int | np.ndarray) -> np.ndarray:
    """Return the expected number of additional splits needed to isolate one of `n_rows` rows."""
    k = np.maximum(n_rows, 2.0)
    return np.where(
        k > 2, 2 * (np.log(k - 1) + _EULER_GAMMA) - 2 * (k - 1) / k, np.equal(n_rows, 2)
    )


def path_sums(trees: pa.Table, x: np.ndarray) -> np.ndarray:
    """Return each vector's path length, summed over the trees."""
    node_lists = trees["vertices"].combine_chunks()
    tree_sizes = node_lists.value_lengths().to_numpy()
    roots = np.cumsum(tree_sizes) - tree_sizes
    feature, threshold, left, right, n_rows = (
        field.fill_null(-1).to_numpy() for field in node_lists.flatten().flatten()
    )
    is_leaf = feature < 0
    children = np.column_stack([left, right]) + np.repeat(roots, tree_sizes)[:, None]

    # Renumber the nodes in level order across all trees so that siblings are adjacent.
    levels = [roots]
    while len(level := children[levels[-1][~is_leaf[levels[-1]]]].ravel()):
        levels.append(level)
    order = np.concatenate(levels)
    return _Routes.of(
        list(map(len, levels)), feature[order], threshold[order], n_rows[order]
    ).path_sums(x)


def _compute_anomaly_scores(
    sums: np.ndarray, trees: int, sample_size: int
) -> np.ndarray:
    return (
        2 ** (-sums / trees / expected_path_length(sample_size)) - 0.5
        if sample_size != 1
        else np.zeros(len(sums))
    )


def _traversal_batches(n_rows: int) -> list[slice]:
    return [
        slice(start, start + _TRAVERSAL_BATCH_ROWS)
        for start in range(0, n_rows, _TRAVERSAL_BATCH_ROWS)
    ]


@lru_cache(maxsize=32)
def _draw_subsamples(
    seed: int, trees: int, sample_rows: int, population: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct sampled row indices, and each tree's sample as indices into that array.

    Timelines of equal length share the cached result.
    """
    if population <= sample_rows:
        return np.arange(population), np.tile(np.arange(population), (trees, 1))
    rng = np.random.default_rng([seed, 1])
    samples = np.stack(
        [rng.choice(population, sample_rows, replace=False) for _ in range(trees)]
    )
    if (
        population <= samples.size
        and np.bincount(samples.ravel(), minlength=population).all()
    ):
        return np.arange(population), samples
    return np.unique(samples, return_inverse=True)


class _Routes(NamedTuple):
    """A forest's nodes in level order. A row moves to node `low`, or to `low + 1` if its value exceeds `cut`.

    Leaves point to themselves, so every traversal can take the same number of steps.
    """

    trees: int
    depth: int
    feature: np.ndarray
    cut: np.ndarray
    low: np.ndarray
    path: np.ndarray

    @classmethod
    def of(
        cls,
        level_sizes: Sequence[int],
        feature: np.ndarray,
        threshold: np.ndarray,
        counts: np.ndarray,
    ) -> "_Routes":
        """Build the routes from level-order node arrays and the size of each level. Leaves have feature -1."""
        is_split, n_trees = feature >= 0, level_sizes[0]
        left = np.where(
            is_split, n_trees + 2 * (np.cumsum(is_split) - 1), np.arange(len(is_split))
        )
        path_lengths = expected_path_length(np.arange(counts.max() + 1))[
            counts
        ] + np.repeat(np.arange(len(level_sizes)), level_sizes)
        feature = np.maximum(feature, 0).astype(np.intp)
        threshold = np.where(is_split, threshold, np.inf)
        return cls(
            n_trees,
            np.count_nonzero(level_sizes) - 1,
            feature,
            threshold,
            left,
            path_lengths,
        )

    def path_sums(self, x: np.ndarray) -> np.ndarray:
        sums = np.empty(len(x))
        for batch_slice in _traversal_batches(len(x)):
            batch = x[batch_slice]
            node_ids = np.arange(self.trees)[:, None]
            row_offsets = np.arange(len(batch)) * batch.shape[1]
            for _ in range(self.depth):
                node_ids = self.low.take(node_ids) + (
                    batch.take(row_offsets + self.feature.take(node_ids))
                    > self.cut.take(node_ids)
                )
            sums[batch_slice] = self.path.take(node_ids).sum(axis=0)
        return sums


class _ForestBuilder:
    """Builds one tree per row of `samples`, growing all trees level by level. Nodes are numbered as in `_Routes`.

    `leaves` holds each sample's leaf node. `margin` is the minimum distance from any sample to a threshold on its path.
    """

    def __init__(self, x: np.ndarray, samples: np.ndarray, seed: int):
        n_trees, sample_size = samples.shape
        self._x = x
        self._by_feature = x.T.ravel()
        self._rng = np.random.default_rng(seed)
        self._varying = np.flatnonzero((x != x[0]).any(axis=0))
        self._rows = samples.ravel()
        node_ids = np.repeat(np.arange(n_trees), sample_size)
        self._column_start, left = np.empty((2, 2 * samples.size), np.intp)
        self._least, self._most, thresholds = np.empty((3, 2 * samples.size))

        level = slice(0, n_trees)
        counts = np.full(n_trees, sample_size)
        self._levels, self.margin = [], np.inf
        for _ in range(math.ceil(math.log2(sample_size))):
            feature, thresholds[level], values = self._choose_cuts(
                node_ids, level, counts > 1
            )
            self._levels.append((feature, thresholds[level], counts))
            split_nodes = np.flatnonzero(feature >= 0)
            next_level = slice(level.stop, level.stop + 2 * len(split_nodes))
            left[level] = np.arange(level.start, level.stop)
            left[level][split_nodes] = np.arange(next_level.start, next_level.stop, 2)
            values -= thresholds.take(node_ids)
            node_ids = left.take(node_ids)
            node_ids += values > 0
            self.margin = np.abs(values, out=values).min(initial=self.margin)
            level = next_level
            counts = np.bincount(node_ids, minlength=next_level.stop)[next_level]
        self._levels.append((np.full(len(counts), -1), np.zeros(len(counts)), counts))
        self.leaves = node_ids.reshape(samples.shape)

    def routes(self) -> _Routes:
        return _Routes.of(
            [len(counts) for *_, counts in self._levels],
            *map(np.concatenate, zip(*self._levels)),
        )

    def as_trees(self) -> pa.Table:
        tree_ids_by_level = [np.arange(len(self.leaves))]
        for feature, *_ in self._levels[:-1]:
            tree_ids_by_level.append(np.repeat(tree_ids_by_level[-1][feature >= 0], 2))
        tree_ids = np.concatenate(tree_ids_by_level)
        order = np.argsort(tree_ids, kind="stable")
        return _build_tree_table(
            np.bincount(tree_ids),
            *(np.concatenate(field)[order] for field in zip(*self._levels)),
        )

    def _choose_cuts(
        self, node_ids: np.ndarray, level: slice, is_splittable: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Choose a random non-constant feature and a uniform threshold within its range for each splittable node.

        The feature is -1 if all are constant in the node. Also returns each sample's value of the chosen feature.
        Most nodes accept their first candidate. Those that fail repeatedly fall back to scanning all features.
        """
        feature = np.full(len(is_splittable), -1)
        threshold = np.full(len(is_splittable), np.inf)
        mins = self._least[level]
        maxs = self._most[level]
        column_start = self._column_start[level]
        mins[:] = maxs[:] = column_start[:] = 0
        pending = np.flatnonzero(is_splittable)
        row_indices = self._rows
        if not len(pending) or not len(self._varying):
            return feature, threshold, np.zeros(len(row_indices))
        for attempt in range(4):
            if attempt < 3 or len(self._varying) == 1:
                candidates = self._varying.take(
                    self._rng.integers(len(self._varying), size=len(pending))
                )
            else:
                candidates = self._first_varying(
                    row_indices,
                    np.searchsorted(pending, node_ids - level.start),
                    len(pending),
                )
            column_start[pending], mins[pending], maxs[pending] = (
                candidates * len(self._x),
                np.inf,
                -np.inf,
            )
            flat_indices = self._column_start.take(node_ids)
            flat_indices += row_indices
            candidate_values = self._by_feature.take(flat_indices)
            np.minimum.at(self._least, node_ids, candidate_values)
            np.maximum.at(self._most, node_ids, candidate_values)
            if attempt:
                values[value_indices] = candidate_values
            else:
                values = candidate_values

            has_split = mins[pending] < maxs[pending]
            resolved = pending[has_split]
            pending = pending[~has_split]
            feature[resolved], threshold[resolved] = candidates[
                has_split
            ], self._rng.uniform(mins[resolved], maxs[resolved])
            if not len(pending):
                break
            is_pending = np.zeros(level.stop, bool)
            is_pending[level][pending] = True
            retry_indices = np.flatnonzero(is_pending.take(node_ids))
            row_indices = row_indices[retry_indices]
            node_ids = node_ids[retry_indices]
            value_indices = value_indices[retry_indices] if attempt else retry_indices
        return feature, threshold, values

    def _first_varying(
        self, row_indices: np.ndarray, group_ids: np.ndarray, n_groups: int
    ) -> np.ndarray:
        """Return each group's first non-constant feature in a random order, or an arbitrary one if all are constant."""
        order = self._rng.permuted(np.tile(self._varying, (n_groups, 1)), axis=1)
        flat_indices = (
            group_ids[:, None] * order.shape[1] + np.arange(order.shape[1])
        ).ravel()
        values = self._x[row_indices[:, None], order[group_ids]].ravel()
        mins = np.full(order.size, np.inf)
        maxs = np.full(order.size, -np.inf)
        np.minimum.at(mins, flat_indices, values)
        np.maximum.at(maxs, flat_indices, values)
        return order[
            np.arange(n_groups), (mins < maxs).reshape(order.shape).argmax(axis=1)
        ]


def _build_tree_table(
    tree_sizes: np.ndarray,
    feature: np.ndarray,
    threshold: np.ndarray,
    counts: np.ndarray,
) -> pa.Table:
    """Build a table of trees from each tree's node count and level-order nodes. Leaves have feature -1."""
    offsets = np.concatenate([[0], np.cumsum(tree_sizes)])
    # In level order, the children of a tree's k-th split are its nodes 2k + 1 and 2k + 2.
    is_leaf = feature < 0
    preceding_splits = np.cumsum(~is_leaf) - ~is_leaf
    left = (
        2 * (preceding_splits - np.repeat(preceding_splits[offsets[:-1]], tree_sizes))
        + 1
    )
    feature, left, right = (
        pa.array(values.astype(np.int32), mask=is_leaf)
        for values in (feature, left, left + 1)
    )
    nodes = pa.StructArray.from_arrays(
        [
            feature,
            pa.array(threshold, mask=is_leaf),
            left,
            right,
            pa.array(counts.astype(np.int32)),
        ],
        ["feature", "cut", "low", "high", "n_rows"],
    )
    return pa.table(
        {
            "tree_id": np.arange(len(tree_sizes)),
            "vertices": pa.ListArray.from_arrays(offsets, nodes),
        }
    )
