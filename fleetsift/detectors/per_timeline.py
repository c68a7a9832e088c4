"""Fit and score separate models for each timeline.

A short timeline is fitted and scored in the single task that holds its vectors, so its models are never shuffled. A
timeline too long for one task is split into shards, and each detector fits it across the cluster. Both paths use the
same training rule, so the size limit affects where the work runs but not the result.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import partial, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetsift.cluster import (
    materialize_and_join,
    broadcast_or_salted_join,
    materialize,
    max_group_rows,
)
from fleetsift.detectors.arrays import extend_schema, to_feature_matrix
from fleetsift.detectors.base import Detector
from fleetsift.detectors.sharding import (
    group_for_cogroup,
    assign_random_shards,
    assign_contiguous_shards,
    store_shards,
)
from fleetsift.operators.timelines import Timelines
from fleetsift.schemas import double_fields_ddl

# Maps each detector whose new models should be returned to its saved models, or to None if there are none to reuse.
ModelsByDetector = Mapping[Detector, DataFrame | None]

_INPUT_WIDTH = "size(array_compact(features)) AS input_width"
# A task buffers complete timelines until it reaches either limit, then fits them as one batch.
_BUNDLE_TIMELINES, _BUNDLE_ROWS = 512, 50_000


class FitResult(NamedTuple):
    """Scored rows and the newly fitted models of the requested detectors."""

    scores: DataFrame
    models: dict[Detector, DataFrame]


def fit_and_score(
    vectors: DataFrame,
    timelines: Timelines,
    detectors: Sequence[Detector],
    saved_models: ModelsByDetector | None = None,
) -> FitResult:
    """Fit the detectors to each timeline and replace `features` with their scores.

    Also returns the new models of the detectors in `saved_models`, with their row count in `model_rows` and the
    vectors' `scaler` if present. A timeline reuses its saved model instead of refitting if `input_width` matches,
    unless the model was fitted on a single-row timeline that has since grown.
    """
    saved_models, (short_df, long_df) = saved_models or {}, _split_by_timeline_length(
        vectors, timelines
    )
    short_result = _fit_within_tasks(short_df, timelines.keys, detectors, saved_models)
    if long_df is None:
        return short_result
    keys = list(timelines.keys)
    models = short_result.models
    scores = long_df
    for detector in detectors:
        scored, new_models = _fit_across_tasks(
            long_df.drop("scaler"), keys, detector, saved_models.get(detector)
        )
        scores = scores.join(
            scored.select(*keys, "ts", *detector.columns), [*keys, "ts"]
        )
        if detector in saved_models and new_models is not None:
            training_rows = (
                f"floor(population * {detector.training_share}D) AS training_rows"
            )
            metadata = long_df.filter("sample_index = 0").selectExpr(
                *keys, _INPUT_WIDTH, training_rows, *_get_scaler_columns(long_df)
            )
            model_sizes = new_models.groupBy(*keys).agg(
                F.count("*").alias("model_rows")
            )
            with_metadata = materialize_and_join(
                new_models, metadata.join(model_sizes, keys), keys
            )
            models[detector] = models[detector].unionByName(
                with_metadata, allowMissingColumns=True
            )
    return FitResult(
        short_result.scores.unionByName(scores.select(*short_result.scores.columns)),
        models,
    )


def score_with_saved_models(
    vectors: DataFrame, timelines: Timelines, detector: Detector, models: DataFrame
) -> DataFrame:
    """Score each timeline with its saved model. Timelines without a model are dropped."""
    keys = timelines.keys
    schema = extend_schema(
        vectors, vectors.columns, double_fields_ddl(*detector.columns)
    )
    if timelines.is_sliced:
        return detector.score_sharded(
            assign_contiguous_shards(vectors), keys, models
        ).select(*schema.names)
    cogrouped = vectors.groupBy(*keys).cogroup(group_for_cogroup(models, keys))
    return cogrouped.applyInArrow(
        lambda rows, model: detector.append_scores(rows, model), schema
    )


def _split_by_timeline_length(
    vectors: DataFrame, timelines: Timelines
) -> tuple[DataFrame, DataFrame | None]:
    """Return the vectors of short timelines, and the shards of long ones materialized for reuse (None if absent)."""
    if not timelines.is_sliced:
        return vectors, None
    keys = timelines.keys
    lengths = vectors.groupBy(*keys).agg(F.count("*").alias("population"))
    long_keys = materialize(
        lengths.filter(F.col("population") > max_group_rows(vectors.sparkSession))
    )
    short_df = broadcast_or_salted_join(vectors, long_keys, keys, "left_anti").select(
        *vectors.columns
    )
    short_df = short_df.repartition(timelines.partitions(vectors), *keys)
    if long_keys.isEmpty():
        return short_df, None
    return short_df, store_shards(
        assign_random_shards(
            broadcast_or_salted_join(vectors, long_keys, keys), ["ts"]
        ),
        keys,
    )


def _fit_within_tasks(
    vectors: DataFrame,
    keys: Sequence[str],
    detectors: Sequence[Detector],
    saved_models: ModelsByDetector,
) -> FitResult:
    kinds = {detector: f"model_{index}" for index, detector in enumerate(saved_models)}
    detector_kinds = [(detector, kinds.get(detector)) for detector in detectors]

    def score_timelines(
        tables: Sequence[pa.Table], saved: pa.Table | None = None
    ) -> list[pa.Table]:
        """Score a batch of timelines, or a single timeline with its saved models, fitting models as needed."""
        tables = [rows.sort_by("ts") for rows in tables]
        matrices = [to_feature_matrix(rows["features"]) for rows in tables]
        results = [
            {name: rows[name] for name in passthrough_columns} for rows in tables
        ]
        for detector, kind in detector_kinds:
            if not kind:
                for result, scores in zip(results, detector.score_each(matrices)):
                    result.update(zip(detector.columns, scores))
                continue
            saved_model = saved.filter(pc.equal(saved["kind"], kind)) if saved else None
            models = (
                [saved_model]
                if saved_model and _is_model_reusable(saved_model, detector, *matrices)
                else detector.fit_each(matrices)
            )
            for result, model, x in zip(results, models, matrices):
                result.update(zip(detector.columns, detector.score(model, x)))
                new_model = (
                    model.slice(0, 0)
                    if model is saved_model
                    else _add_model_metadata(detector.for_saving(model), detector, x)
                )
                result[kind] = _pack_model_into_first_row(
                    new_model.select(model_columns[kind]), len(x)
                )
        return [pa.table(result).select(schema.names) for result in results]

    def score_cogroup(rows: pa.Table, saved: pa.Table) -> pa.Table:
        return score_timelines([rows], saved)[0] if len(rows) else pa.table({})

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tables in _batch_timelines(batches):
            for scored in score_timelines(tables):
                yield from scored.to_batches()

    passthrough_columns = [column for column in vectors.columns if column != "features"]
    added_fields = [double_fields_ddl(*detector.columns) for detector in detectors]
    added_fields += [
        f"{kind} array<struct<{detector.saved_schema}>>"
        for detector, kind in kinds.items()
    ]
    schema = extend_schema(vectors, passthrough_columns, ", ".join(added_fields))
    model_columns = {
        kind: schema[kind].dataType.elementType.names for kind in kinds.values()
    }
    tagged_models = [
        saved.withColumn("kind", F.lit(kinds[d]))
        for d, saved in saved_models.items()
        if saved is not None
    ]
    if not all(saved.isEmpty() for saved in tagged_models):
        tagged_models = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), tagged_models
        )
        result = (
            vectors.groupBy(*keys)
            .cogroup(group_for_cogroup(tagged_models, keys))
            .applyInArrow(score_cogroup, schema)
        )
    else:
        flagged = vectors.withColumn(
            "_is_first",
            F.row_number().over(Window.partitionBy(*keys).orderBy("ts")) == 1,
        )
        result = flagged.sortWithinPartitions(*keys, "ts").mapInArrow(
            score_partition, schema
        )
    result = materialize(result) if saved_models else result
    models = {
        detector: _explode_model_rows(result, keys, kind)
        for detector, kind in kinds.items()
    }
    return FitResult(result.drop(*kinds.values(), "scaler"), models)


def _batch_timelines(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.Table]]:
    """Yield a task's timelines in bounded batches. Each must be contiguous, with `_is_first` marking its first row."""
    buffer, row_count = [], 0
    for batch in batches:
        starts = np.flatnonzero(
            batch["_is_first"].to_numpy(zero_copy_only=False)
        ).tolist()
        if continuation_rows := starts[0] if starts else len(batch):
            buffer[-1].append(batch[:continuation_rows])
            row_count += continuation_rows
        for start, stop in pairwise([*starts, len(batch)]):
            if len(buffer) >= _BUNDLE_TIMELINES or row_count >= _BUNDLE_ROWS:
                yield list(map(pa.Table.from_batches, buffer))
                buffer, row_count = [], 0
            buffer.append([batch[start:stop]])
            row_count += stop - start
    if buffer:
        yield list(map(pa.Table.from_batches, buffer))


def _explode_model_rows(scored: DataFrame, keys: Sequence[str], kind: str) -> DataFrame:
    """Explode a model column into rows. Count them first, or Spark would copy the whole model into every row."""
    with_counts = scored.withColumn("model_rows", F.size(kind).cast("long"))
    return with_counts.select(
        *keys, "model_rows", F.inline(kind), *_get_scaler_columns(scored)
    )


def _is_model_reusable(model: pa.Table, detector: Detector, x: np.ndarray) -> bool:
    needs_refit = len(x) > 1 and model["training_rows"][
        0
    ].as_py() == detector.training_rows(1)
    return model["input_width"][0].as_py() == x.shape[1] and not needs_refit


def _add_model_metadata(model: pa.Table, detector: Detector, x: np.ndarray) -> pa.Table:
    model = model.append_column(
        "input_width", pa.array(np.full(len(model), x.shape[1], np.int32))
    )
    return model.append_column(
        "training_rows", pa.array(np.full(len(model), detector.training_rows(len(x))))
    )


def _get_scaler_columns(vectors: DataFrame) -> list[str]:
    return ["scaler"] if "scaler" in vectors.columns else []


def _pack_model_into_first_row(model: pa.Table, rows: int) -> pa.Array:
    """Build an array column with the model's rows in the first entry and empty arrays in the rest."""
    offsets = np.full(rows + 1, len(model), np.int32)
    offsets[0] = 0
    entries = pa.StructArray.from_arrays(
        [column.combine_chunks() for column in model.columns], model.column_names
    )
    return pa.ListArray.from_arrays(offsets, entries)


def _fit_across_tasks(
    rows: DataFrame, keys: Sequence[str], detector: Detector, saved: DataFrame | None
) -> tuple[DataFrame, DataFrame | None]:
    if saved is None:
        return detector.fit_and_score_sharded(rows, keys)
    widths = rows.filter("sample_index = 0").selectExpr(*keys, _INPUT_WIDTH)
    candidate_models = saved.filter(
        f"training_rows IS DISTINCT FROM {detector.training_rows(1)}"
    )
    if (
        reusable := materialize(candidate_models.join(widths, [*keys, "input_width"]))
    ).isEmpty():
        return detector.fit_and_score_sharded(rows, keys)
    matched, unmatched = (
        broadcast_or_salted_join(rows, reusable.select(*keys), keys, how)
        for how in ("left_semi", "left_anti")
    )
    scored = detector.score_sharded(matched, keys, reusable)
    models = None
    if not unmatched.isEmpty():
        new_scores, models = detector.fit_and_score_sharded(unmatched, keys)
        scored = scored.unionByName(new_scores)
    return scored, models
