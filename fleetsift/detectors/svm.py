"""One-class SVM with an RBF kernel (Schölkopf et al., Neural Computation 2001).

Every row has a weight `alpha` between 0 and 1, and the weights sum to `nu` times the row count. They are chosen to
minimize the weighted kernel sum over all pairs. Rows with a low `kernel_sum` are anomalous.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetsift.cluster import materialize_and_join, materialize
from fleetsift.detectors.arrays import to_list_array, to_feature_matrix, round_features
from fleetsift.detectors.ball_tree import approximate_kernel_sums, kernel_floors
from fleetsift.detectors.base import Detector
from fleetsift.detectors.sharding import SHARD_ROWS, group_by_shard, sum_over_model
from fleetsift.detectors.svm_passes import (
    SQUARED_NORM,
    sharded_kernel_sums,
    solve_sharded,
)
from fleetsift.detectors.svm_solver import (
    solve_weights,
    compute_boundary_range,
    rbf_kernel,
    kernel_sums,
)

# Ridge regularization keeps the projection solvable when landmarks nearly coincide.
_RIDGE = 1e-6
# Relative tolerance for rounding error that could push a lower bound above its kernel sum.
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True, kw_only=True)
class OneClassSvm(Detector):
    """Score rows as the offset `rho` minus their kernel sum. `gamma` is 1 / the number of non-constant features."""

    name = "ocsvm"
    model_schema = "alpha double, gamma double, rho double, coords array<double>"
    intact_if = "size(coords) = input_width AND NOT isnan(alpha + gamma + rho) AND alpha + gamma + rho IS NOT NULL"
    details = ("gamma", "rho", "kernel_sum")
    scoring_parameters = ("kernel_error",)

    nu: float = 0.01
    # For approximate fitting: rows per independently solved shard, and support vectors in the resulting model.
    shard_rows: int = SHARD_ROWS
    landmarks: int = 1024
    # Relative error allowed in `kernel_sum`, which lets scoring skip the least significant vectors. 0 is exact.
    kernel_error: float = 0.0

    def __post_init__(self):
        if not 0 < self.nu < 1:
            raise ValueError(f"nu must lie between 0 and 1, not {self.nu}.")
        if not 0 <= self.kernel_error < 1:
            raise ValueError(
                f"kernel_error must be at least 0 and below 1, not {self.kernel_error}."
            )

    def fit(self, x: np.ndarray, gamma: float | None = None) -> pa.Table:
        gamma = gamma or 1 / max(1, x.any(axis=0).sum())
        alpha, sums = solve_weights(x, gamma, self.nu)
        return _as_model(
            x[alpha > 0],
            alpha[alpha > 0],
            gamma,
            np.mean(compute_boundary_range(alpha, sums)),
        )

    def score(self, model: pa.Table, x: np.ndarray) -> Sequence[np.ndarray]:
        gamma, rho = (
            np.full(len(x), model[name][0].as_py()) for name in ("gamma", "rho")
        )
        sums = approximate_kernel_sums(model, x, self.kernel_error)
        return gamma, rho, sums, rho - sums

    def fit_and_score_sharded(
        self, rows: DataFrame, keys: Sequence[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Find the same optimum as `fit` by iterating over rows near the boundary, then checking all rows."""
        solution = rows.join(
            solve_sharded(rows, keys, self.nu, self.kernel_error),
            [*keys, "sample_index"],
        )
        support = solution.filter("alpha > 0").selectExpr(
            *keys, "alpha", "gamma", "rho", "array_compact(features) coords"
        )
        return self._with_score(solution, rows.columns), support

    def score_sharded(
        self, rows: DataFrame, keys: Sequence[str], models: DataFrame
    ) -> DataFrame:
        """Score shards against the model in chunks, since unlike the other models it grows with its timeline."""
        model_params = models.groupBy(*keys).agg(
            F.max("gamma").alias("gamma"), F.max("rho").alias("rho")
        )
        with_sums = rows.join(
            sharded_kernel_sums(rows, keys, models, self.kernel_error),
            [*keys, "sample_index"],
        )
        return self._with_score(
            materialize_and_join(with_sums, model_params, keys), rows.columns
        )

    def fit_approximately(self, rows: DataFrame) -> DataFrame:
        """Fit one model of bounded size to all rows from `assign_random_shards`, in time linear in the row count.

        Shards are random samples, so each is solved independently and their combined weights approximate the global
        solution. The combined model is projected onto a subset of its support vectors (Williams and Seeger, NIPS 2000).
        Given those, the optimal `rho` is the `nu`-quantile of the rows' kernel sums, which is averaged over the shards.
        """
        rows = rows.select("shard", "draw", "features")
        gamma = _variance_scaled_gamma(rows)

        def fit_shard(shard: pa.Table) -> pa.Table:
            return self.fit(
                round_features(to_feature_matrix(shard.sort_by("draw")["features"])),
                gamma,
            )

        support = materialize(
            group_by_shard(rows, []).applyInArrow(fit_shard, self.model_schema)
        )
        model = rows.sparkSession.createDataFrame(
            _project_onto_landmarks(support, gamma, self.landmarks), self.model_schema
        )
        offsets = (
            score_with_support(rows, model)
            .groupBy("shard")
            .agg(F.percentile("kernel_sum", self.nu).alias("rho"))
        )
        return model.withColumn("rho", F.lit(offsets.agg(F.avg("rho")).first()[0]))

    def _with_score(self, rows: DataFrame, columns: Sequence[str]) -> DataFrame:
        return rows.selectExpr(
            *columns, *self.details, f"rho - kernel_sum AS {self.name}"
        )


def score_with_support(vectors: DataFrame, support: DataFrame) -> DataFrame:
    """Add `gamma`, `rho`, `kernel_sum` and the `ocsvm` score, using one set of support vectors for all rows."""
    gamma, rho = support.agg(F.max("gamma"), F.max("rho")).first()
    with_sums = sum_over_model(
        vectors, support.select("alpha", "gamma", "coords"), kernel_sums, "kernel_sum"
    )
    return with_sums.withColumns(
        {
            "gamma": F.lit(gamma),
            "rho": F.lit(rho),
            OneClassSvm.name: rho - F.col("kernel_sum"),
        }
    )


def filter_outside_boundary(vectors: DataFrame, support: DataFrame) -> DataFrame:
    """Return exactly the rows of `score_with_support` with a positive score, skipping the kernel sum for most others.

    Rows whose kernel sum has a lower bound above `rho` are pruned before scoring. No shuffle is needed.
    """
    rho = support.agg(F.max("rho")).first()[0]
    lower_bounds = sum_over_model(
        vectors,
        support.select("alpha", "gamma", "coords"),
        kernel_floors,
        "kernel_floor",
    )
    candidates = _filter_without_pushdown(
        lower_bounds, F.col("kernel_floor") <= rho + abs(rho) * _ROUNDING_TOLERANCE
    ).drop("kernel_floor")
    return _filter_without_pushdown(
        score_with_support(candidates, support), F.col(OneClassSvm.name) > 0
    )


def _filter_without_pushdown(rows: DataFrame, condition: Column) -> DataFrame:
    """Filter rows without predicate pushdown, which would evaluate the condition's Python UDF columns twice."""
    return rows.withColumn(
        "_kept", F.explode(F.when(condition, F.array(F.lit(True))))
    ).drop("_kept")


def _variance_scaled_gamma(rows: DataFrame) -> float:
    """Return 1 / (feature count * variance of all feature values), or 1 if the variance is zero."""
    sum_expr = "aggregate(features, 0D, (total, x) -> total + x)"
    scaled_variance = rows.selectExpr(
        f"avg({SQUARED_NORM}) - pow(avg({sum_expr}), 2) / max(size(features))"
    ).first()[0]
    return 1 / scaled_variance if scaled_variance > 0 else 1.0


def _project_onto_landmarks(
    support: DataFrame, gamma: float, num_landmarks: int
) -> pa.Table:
    """Project the model onto a random subset of its support vectors, preserving the kernel sums at those landmarks."""
    landmarks = (
        support.select("coords")
        .distinct()
        .orderBy(F.xxhash64("coords"))
        .limit(num_landmarks)
    )
    centres = to_feature_matrix(landmarks.toArrow()["coords"])

    def sum_at_centres(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {
                    "centre": np.arange(len(centres)),
                    "total": kernel_sums(batch, centres),
                }
            )

    totals = (
        support.mapInArrow(sum_at_centres, "centre bigint, total double")
        .groupBy("centre")
        .sum("total")
    )
    targets = totals.toArrow().sort_by("centre").column(1).to_numpy()
    weights = np.linalg.solve(
        rbf_kernel(centres, centres, gamma) + _RIDGE * np.eye(len(centres)), targets
    )
    return _as_model(centres, weights, gamma, rho=0.0)


def _as_model(
    centres: np.ndarray, weights: np.ndarray, gamma: float, rho: float
) -> pa.Table:
    ones = np.ones(len(centres))
    return pa.table(
        {
            "alpha": weights,
            "gamma": gamma * ones,
            "rho": rho * ones,
            "coords": to_list_array(centres),
        }
    )
