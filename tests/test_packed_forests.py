"""Tests for lossless serialization of each timeline's forest into a single value."""

import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fleetsift.detectors.forest import IsolationForest, pack_trees, unpack_trees
from fleetsift.detectors.model_store import ModelStore, ModelSpec
from fleetsift.detectors.per_timeline import fit_and_score
from fleetsift.detectors.svm import OneClassSvm
from fleetsift.operators.features import NODE_FEATURES
from fleetsift.operators.timelines import Timelines
from fleetsift.sources.stored_table import StoredTable, publish
from tests.helpers import at, to_sorted_pandas

FOREST = IsolationForest(trees=5)
X = np.random.default_rng(0).random((40, 3))


@pytest.mark.parametrize("shape", [(1, 3), (2, 1), (700, 34), (300, 400)])
def test_pack_unpack_round_trip(shape):
    trees = FOREST.fit(np.random.default_rng(0).random(shape))
    assert unpack_trees(pack_trees(trees)).equals(trees)


def test_store_loads_and_validates_both_packed_and_per_tree_formats(spark, tmp_path):
    store = ModelStore(
        spark, f"{tmp_path}/node", "node string", ModelSpec(NODE_FEATURES, FOREST)
    )
    trees_df = spark.createDataFrame(FOREST.fit(X), FOREST.model_schema)
    publish(
        trees_df.selectExpr(
            "'a' node", "3 input_width", "*", "40L training_rows", "5L model_rows"
        ),
        store.folder,
    )
    rows = [(node, at(i), x) for node in "ab" for i, x in enumerate(X.tolist())]
    vectors_df = spark.createDataFrame(
        rows, "node string, ts timestamp_ntz, features array<double>"
    )

    def run_scoring():
        return fit_and_score(
            vectors_df,
            Timelines(("node",), None, 80),
            [FOREST],
            {FOREST: store.models()},
        )

    first = run_scoring()
    store.save(first.models[FOREST])
    second = run_scoring()
    saved_df = StoredTable(spark, store.folder).read()
    assert dict(saved_df.groupBy("node").count().collect()) == {"a": 5, "b": 1}
    assert second.models[FOREST].isEmpty()
    pd.testing.assert_frame_equal(
        to_sorted_pandas(second.scores),
        to_sorted_pandas(first.scores),
        check_exact=True,
    )
    corrupted_df = saved_df.where("tree_id IS DISTINCT FROM 2").withColumn(
        "packed", F.substring("packed", 1, 99)
    )
    assert store.models(corrupted_df).isEmpty()


def test_model_is_not_duplicated_across_exploded_rows(spark):
    rows = [("a", at(i), x) for i, x in enumerate(X.tolist())]
    svm = OneClassSvm(nu=0.5)
    vectors_df = spark.createDataFrame(
        rows, "node string, ts timestamp_ntz, features array<double>"
    )
    support_vectors_df = fit_and_score(
        vectors_df, Timelines(("node",), None, 40), [svm], {svm: None}
    ).models[svm]
    plan = support_vectors_df._jdf.queryExecution().executedPlan().toString()
    (passthrough_columns,) = re.findall(r"Generate inline\(.*?\), \[(.*?)]", plan)
    assert "model_0" not in passthrough_columns
    row_counts = [row.model_rows for row in support_vectors_df.collect()]
    assert len(row_counts) >= 20 and set(row_counts) == {len(row_counts)}
