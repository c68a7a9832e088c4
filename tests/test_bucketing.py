"""Tests that bucketed tables preserve their rows and avoid shuffles in aggregations and joins."""

import pytest

from fleetsift.bucketing import BucketLayout
from fleetsift.detectors.sharding import apply_per_shard, store_shards
from tests.helpers import shuffled_columns


@pytest.mark.parametrize("rows", [0, 100])
def test_round_trip_preserves_rows_and_leaves_no_catalog_tables(spark, tmp_path, rows):
    df = spark.range(rows).selectExpr("nullif(id % 7, 0) AS key", "array(id) AS `a.b`")
    layout = BucketLayout(3, ["key"])
    path = f"{tmp_path}/it's a folder"
    layout.write(df, path)
    bucketed_df = layout.read(spark, path, df.schema.toDDL())
    assert sorted(bucketed_df.collect(), key=str) == sorted(df.collect(), key=str)
    assert dict(bucketed_df.groupBy("key").count().collect()) == dict(
        df.groupBy("key").count().collect()
    )
    assert shuffled_columns(bucketed_df.groupBy("key").count()) == set()
    assert spark.sql("SHOW TABLES LIKE 'fleetsift*'").isEmpty()


def test_applying_models_to_stored_shards_does_not_shuffle_vectors(spark):
    vectors_df = spark.range(50).selectExpr(
        "string(id % 2) AS node", "id % 5 AS shard", "array(1D * id) AS features"
    )
    models_df = spark.range(2).selectExpr("string(id) AS node", "1D * id AS weight")

    def apply_models(shards):
        return apply_per_shard(
            shards,
            models_df,
            ["node"],
            lambda shard, model: shard[: 50 * len(model)],
            shards.schema,
        )

    bucketed_result = apply_models(store_shards(vectors_df, ["node"]))
    assert "features" in shuffled_columns(apply_models(vectors_df)) - shuffled_columns(
        bucketed_result
    )
    assert bucketed_result.count() == 50
