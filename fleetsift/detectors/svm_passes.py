"""Distributed one-class SVM solver for timelines too long for one task, using a shrinking active set.

Most rows lie far inside the decision boundary and keep zero weight, so optimization passes skip them (Joachims, 1999):

1. Shards are random samples, so each is solved independently. Their combined weights approximate the global solution,
   and the rows near each shard's boundary form the initial active set.
2. Each pass optimizes one working set per key and updates the kernel sums of the active rows. Rows that are well on
   the correct side of the boundary are removed from the active set.
3. Once the active set converges, a full check updates the kernel sums of all rows, which also gives the scores. If
   any row is on the wrong side of the boundary, the rows near the boundary are reactivated.

When approximate scores are allowed, the check uses a ball tree and computes exact sums only for rows that could be
near the boundary within the allowed error. This does not reduce the accuracy of the weights or `rho`.

Shrinking therefore affects the cost but not the optimum. No task holds more than one shard and one working set.
"""

import logging
import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetsift.cluster import (
    materialize_and_join,
    discarding_intermediates,
    broadcast_or_salted_join,
    materialize,
    max_group_rows,
)
from fleetsift.detectors.arrays import (
    extend_schema,
    to_feature_matrix,
    prepend_key_columns,
)
from fleetsift.detectors.ball_tree import approximate_kernel_sums
from fleetsift.detectors.sharding import apply_per_shard, shard_size, store_shards
from fleetsift.detectors.svm_solver import (
    TOLERANCE,
    solve_weights,
    refine_weights,
    kernel_sums,
    require_progress,
)
from fleetsift.functions.sql_text import with_sql
from fleetsift.schemas import double_fields_ddl

SQUARED_NORM = "aggregate(array_compact(features), 0D, (total, x) -> total + x * x)"

_log = logging.getLogger(__name__)
# Candidates a shard contributes besides its support vectors: rows per unit of weight, capped at a fraction of its rows.
_CANDIDATES_PER_WEIGHT, _MOST_CANDIDATES = 4, 0.15
# `high` and `low` bound the kernel sum at the decision boundary.
_MARGIN = "greatest((high - low) / 2, 0.02 * high)"
_IS_NEAR_BOUNDARY = f"(alpha > 0 OR kernel_sum <= high + {_MARGIN}) AND (alpha < 1 OR kernel_sum >= low - {_MARGIN})"


def solve_sharded(
    rows: DataFrame, keys: Sequence[str], nu: float, error: float = 0
) -> DataFrame:
    """Solve the SVM for each key, given rows from `assign_random_shards`.

    Returns the keys, `sample_index`, and the solution's `alpha`, `gamma`, `rho` and `kernel_sum`.
    """
    vectors = rows.select(*keys, "shard", "draw", "sample_index", "features")
    row_key = [*keys, "sample_index"]
    with discarding_intermediates(rows.sparkSession):
        gammas = materialize(
            vectors.groupBy(*keys).agg(
                F.expr(f"1 / greatest(1, bround(avg({SQUARED_NORM}))) gamma")
            )
        )
        active = _initial_active_set(vectors, gammas, keys, nu)
        state, converged_dfs = (
            vectors.selectExpr(*row_key, "0D AS alpha", "0D AS kernel_sum"),
            [],
        )
        while True:
            updated = _descend(active, keys)
            if error:
                state = _update_sums_approx(
                    error, vectors, state, updated, gammas, keys
                )
            else:
                state = _update_sums_exact(vectors, state, updated, keys)
            bounds, num_unconverged = _check_convergence(state, keys, "check")
            with_bounds = broadcast_or_salted_join(
                state, materialize(bounds.join(gammas, list(keys))), keys
            )
            converged_dfs.append(with_bounds.filter("is_solved"))
            if not num_unconverged:
                columns = (
                    *row_key,
                    "alpha",
                    "gamma",
                    "(high + low) / 2 AS rho",
                    "kernel_sum",
                )
                return materialize(
                    reduce(DataFrame.union, converged_dfs).selectExpr(*columns),
                    outlive_block=True,
                )
            vectors = broadcast_or_salted_join(
                vectors, bounds.filter("NOT is_solved"), keys, "left_semi"
            )
            near_boundary = with_bounds.filter(f"NOT is_solved AND {_IS_NEAR_BOUNDARY}")
            near_boundary = near_boundary.selectExpr(
                *row_key, "gamma", "alpha", "alpha AS checked_alpha", "kernel_sum"
            )
            active = materialize(materialize_and_join(vectors, near_boundary, row_key))


def sharded_kernel_sums(
    rows: DataFrame, keys: Sequence[str], support: DataFrame, error: float = 0
) -> DataFrame:
    """Return the keys, `sample_index` and `kernel_sum` of sharded rows, for any number of support vectors per key.

    Support vectors are sent to the shards in chunks of bounded size; shards smaller than a chunk are merged to share
    one copy. `error` is the maximum relative error of each sum.
    """

    def compute_shard_sums(shard: pa.Table, chunk: pa.Table) -> pa.Table:
        has_pairs = len(shard) and len(chunk)
        sums = (
            approximate_kernel_sums(chunk, to_feature_matrix(shard["features"]), error)
            if has_pairs
            else np.zeros(len(shard))
        )
        return shard.select(row_key).append_column("kernel_sum", pa.array(sums))

    rows = rows.select(*keys, "shard", "sample_index", "features")
    row_key = [*keys, "sample_index"]
    totals = None
    support = materialize(
        support.groupBy(*keys, "gamma", "coords").agg(F.sum("alpha").alias("alpha"))
    )
    max_support_rows = (
        support.groupBy(*keys).count().agg(F.max("count")).first()[0] or 1
    )
    num_chunks = math.ceil(max_support_rows / max_group_rows(rows.sparkSession))
    if (merge_factor := max_support_rows // num_chunks // shard_size(rows)) > 1:
        rows = store_shards(
            with_sql(rows, {"shard": f"shard div {merge_factor}"}), keys
        )
    for chunk_id in range(num_chunks):
        support_chunk = support.filter(
            F.pmod(F.xxhash64("coords"), F.lit(num_chunks)) == chunk_id
        )
        sums = apply_per_shard(
            rows,
            support_chunk,
            keys,
            compute_shard_sums,
            extend_schema(rows, row_key, "kernel_sum double"),
        )
        totals = (
            materialize(
                totals.union(sums)
                .groupBy(*row_key)
                .sum("kernel_sum")
                .toDF(*sums.columns)
            )
            if chunk_id
            else sums
        )
    return totals


def _update_sums_exact(
    vectors: DataFrame, state: DataFrame, updated: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Incrementally update each row's `alpha` and `kernel_sum` with the weight changes since the last check."""
    row_key = [*keys, "sample_index"]
    alpha_deltas = updated.selectExpr(
        *keys, "gamma", "features AS coords", "alpha - checked_alpha AS alpha"
    )
    sum_deltas = sharded_kernel_sums(vectors, keys, alpha_deltas).withColumnRenamed(
        "kernel_sum", "gain"
    )
    joined = sum_deltas.join(state, row_key).join(
        updated.selectExpr(*row_key, "alpha AS moved"), row_key, "left"
    )
    return materialize(
        joined.selectExpr(
            *row_key, "nvl(moved, alpha) alpha", "kernel_sum + gain AS kernel_sum"
        )
    )


def _update_sums_approx(
    error: float,
    vectors: DataFrame,
    state: DataFrame,
    updated: DataFrame,
    gammas: DataFrame,
    keys: Sequence[str],
) -> DataFrame:
    """Update each row's `alpha` and approximate its `kernel_sum`. Rows that may become active get exact sums."""
    row_key = [*keys, "sample_index"]
    joined = state.filter("alpha > 0").join(
        updated.selectExpr(*row_key, "alpha AS moved"), row_key, "full"
    )
    weights = materialize(
        joined.selectExpr(*row_key, "nvl(moved, alpha) AS alpha").filter("alpha > 0")
    )
    support = broadcast_or_salted_join(
        broadcast_or_salted_join(vectors, weights, row_key), gammas, keys
    )
    support = materialize(
        support.selectExpr(*keys, "gamma", "features AS coords", "alpha")
    )
    approx_sums = broadcast_or_salted_join(
        sharded_kernel_sums(vectors, keys, support, error), weights, row_key, "left"
    )
    approx_sums = materialize(approx_sums.fillna(0.0, ["alpha"]))

    widened_bounds = with_sql(
        _aggregate_boundaries(approx_sums, keys),
        {"high": f"high / {1 - error}D", "low": f"low / {1 + error}D"},
    )
    candidates = materialize_and_join(approx_sums, widened_bounds, keys).filter(
        f"alpha > 0 OR kernel_sum / {1 + error}D <= high + {_MARGIN}"
    )
    near_boundary = materialize(
        materialize_and_join(vectors, candidates.select(*row_key), row_key, "left_semi")
    )
    near_boundary = materialize_and_join(
        near_boundary,
        near_boundary.groupBy(*keys).agg(
            F.expr(f"ceil(count(*) / {shard_size(near_boundary)}) AS shards")
        ),
        keys,
    )
    exact_sums = sharded_kernel_sums(
        with_sql(near_boundary, {"shard": "floor(draw * shards)"}), keys, support
    )
    refined = materialize_and_join(
        approx_sums,
        exact_sums.withColumnRenamed("kernel_sum", "exact"),
        row_key,
        "left",
    )
    return materialize(
        refined.selectExpr(*row_key, "alpha", "nvl(exact, kernel_sum) AS kernel_sum")
    )


def _initial_active_set(
    vectors: DataFrame, gammas: DataFrame, keys: Sequence[str], nu: float
) -> DataFrame:
    """Return the rows near each shard's boundary, with their per-shard weights and exact global kernel sums."""
    extra_fraction = min(_CANDIDATES_PER_WEIGHT * nu, _MOST_CANDIDATES)

    def solve_shard(shard: pa.Table, params: pa.Table) -> pa.Table:
        if not len(shard):
            return pa.table({})
        shard = shard.sort_by("sample_index")
        gamma = params["gamma"][0].as_py()
        alpha, sums = solve_weights(to_feature_matrix(shard["features"]), gamma, nu)
        candidate_indices = np.lexsort((sums, alpha == 0))[
            : np.count_nonzero(alpha) + 1 + int(extra_fraction * len(shard))
        ]
        weighted = shard.append_column(
            "gamma", pa.repeat(gamma, len(shard))
        ).append_column("alpha", pa.array(alpha))
        return weighted.take(candidate_indices)

    schema = extend_schema(
        vectors, vectors.columns, double_fields_ddl("gamma", "alpha")
    )
    candidates = materialize(
        apply_per_shard(vectors, gammas, keys, solve_shard, schema)
    )
    # Few rows remain per shard, so merge shards to share one copy of the support vectors.
    merged = with_sql(
        candidates, {"shard": f"shard div {max(1, int(1 / (nu + extra_fraction) / 2))}"}
    )
    sums = sharded_kernel_sums(
        merged,
        keys,
        candidates.filter("alpha > 0").withColumnRenamed("features", "coords"),
    )
    return materialize(
        candidates.withColumn("checked_alpha", F.lit(0.0)).join(
            sums, [*keys, "sample_index"]
        )
    )


def _descend(active: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Optimize the active set to convergence and return the rows whose `alpha` differs from `checked_alpha`."""
    shard_count_expr = f"ceil(active_rows / {shard_size(active)})"
    updated_dfs = []
    while True:
        bounds, num_unconverged = _check_convergence(active, keys, "pass")
        flagged = with_sql(
            broadcast_or_salted_join(active, bounds, keys),
            {"stays": f"NOT is_solved AND {_IS_NEAR_BOUNDARY}"},
        )
        updated_dfs.append(
            flagged.filter("NOT stays AND alpha != checked_alpha").select(
                *active.columns
            )
        )
        if not num_unconverged:
            return materialize(reduce(DataFrame.unionByName, updated_dfs))
        remaining = with_sql(
            flagged.filter("stays"),
            {"shard": f"floor(draw * {shard_count_expr})", "shards": shard_count_expr},
        )
        updates = _moves(remaining, keys)
        remaining = remaining.select(*active.columns)
        active = materialize(
            apply_per_shard(
                remaining, updates, keys, _apply_weight_updates, remaining.schema
            )
        )


def _aggregate_boundaries(state: DataFrame, keys: Sequence[str]) -> DataFrame:
    return state.groupBy(*keys).agg(
        F.expr("count(*) AS active_rows"),
        F.expr("max(kernel_sum) FILTER (WHERE alpha > 0) AS high"),
        F.expr("min(kernel_sum) FILTER (WHERE alpha < 1) AS low"),
    )


def _check_convergence(
    state: DataFrame, keys: Sequence[str], step: str
) -> tuple[DataFrame, int]:
    """Return `high`, `low` and `is_solved` for each key, and the number of keys that have not converged."""
    converged_expr = f"low IS NULL OR high - low <= {TOLERANCE} * high"
    bounds = materialize(
        with_sql(_aggregate_boundaries(state, keys), {"is_solved": converged_expr})
    )
    row_count, num_unconverged = bounds.selectExpr(
        "sum(active_rows)", "count_if(NOT is_solved)"
    ).first()
    _log.info(
        "SVM %s over %d rows; timelines short of their optimum: %d",
        step,
        row_count,
        num_unconverged,
    )
    return bounds, num_unconverged


def _moves(active: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Optimize each key's working set and return the changed rows, with `new_alpha` and the weight delta as `alpha`.

    Shards are random samples, so each has the same quota of rows whose weight can increase and rows whose weight can
    decrease.
    """
    half_set_size = max(1, max_group_rows(active.sparkSession) // 2)

    def select_top_rows(rows: DataFrame, order: Column) -> DataFrame:
        rank_in_shard, rank_in_key = (
            F.row_number().over(
                Window.partitionBy(*partition_columns).orderBy(order, "sample_index")
            )
            for partition_columns in ([*keys, "shard"], keys)
        )
        candidates = rows.withColumn("place", rank_in_shard).filter(
            f"place <= ceil({half_set_size} / shards)"
        )
        return candidates.withColumn("place", rank_in_key).filter(
            f"place <= {half_set_size}"
        )

    def optimize(rows: pa.Table) -> pa.Table:
        rows = rows.take(
            np.unique(rows["sample_index"].to_numpy(), return_index=True)[1]
        )
        alpha, sums, gamma = (
            rows[name].to_numpy() for name in ("alpha", "kernel_sum", "gamma")
        )
        new_alpha, _ = refine_weights(
            to_feature_matrix(rows["features"]),
            alpha,
            sums,
            gamma[0],
            tolerance=TOLERANCE / 2,
        )
        require_progress((new_alpha != alpha).any())
        updates = {
            "row": rows["sample_index"],
            "coords": rows["features"],
            "gamma": gamma,
            "alpha": new_alpha - alpha,
        }
        return prepend_key_columns(
            pa.table(updates | {"new_alpha": new_alpha}).filter(new_alpha != alpha),
            keys,
            rows,
        )

    increase_candidates = select_top_rows(
        active.filter("alpha < 1"), F.asc("kernel_sum")
    )
    decrease_candidates = select_top_rows(
        active.filter("alpha > 0"), F.desc("kernel_sum")
    )
    schema = extend_schema(
        active,
        keys,
        f"row bigint, coords array<double>, {double_fields_ddl('gamma', 'alpha', 'new_alpha')}",
    )
    return (
        increase_candidates.union(decrease_candidates)
        .groupBy(*keys)
        .applyInArrow(optimize, schema)
    )


def _apply_weight_updates(shard: pa.Table, moves: pa.Table) -> pa.Table:
    """Apply the new weights to a shard's matching rows, and add the effect of all updates to its kernel sums."""
    if not len(shard):
        return pa.table({})
    sums = shard["kernel_sum"].to_numpy() + kernel_sums(
        moves, to_feature_matrix(shard["features"])
    )
    alpha = pc.coalesce(
        moves["new_alpha"].take(pc.index_in(shard["sample_index"], moves["row"])),
        shard["alpha"],
    )
    passthrough = shard.drop_columns(["alpha", "kernel_sum"])
    return passthrough.append_column("alpha", alpha).append_column(
        "kernel_sum", pa.array(sums)
    )
