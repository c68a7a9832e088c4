"""Compute the connected components of a document graph with iterative joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetsift.cluster import discarding_intermediates, materialize


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Given edges between `doc_id` and `other`, map each document to the smallest id in its connected component.

    The root (smallest id) of a component has no output row. A document's parent is its smallest neighbour with a lower
    id. Each iteration redirects parent edges to the grandparent, and every other edge to the parents of its endpoints.
    This preserves the components, never adds an edge, and halves path lengths. Parents are materialized before the
    join so that adaptive query execution can split the skewed partitions of high-degree nodes across tasks.
    """
    edges = _orient_edges(edges.withColumn("moved", F.lit(True)))
    with discarding_intermediates(edges.sparkSession):
        while not edges.filter("moved").isEmpty():
            parents = materialize(
                edges.groupBy("doc_id").agg(F.min("other").alias("parent"))
            )
            joined = edges.join(parents, "doc_id").join(
                parents.toDF("other", "others_parent"), "other", "left"
            )
            is_parent_edge = F.col("other") == F.col("parent")
            redirected = joined.select(
                F.when(is_parent_edge, F.col("doc_id"))
                .otherwise(F.col("parent"))
                .alias("doc_id"),
                F.coalesce("others_parent", "other").alias("other"),
                (~is_parent_edge | F.col("others_parent").isNotNull()).alias("moved"),
            )
            edges = materialize(
                _orient_edges(redirected)
                .groupBy("doc_id", "other")
                .agg(F.max("moved").alias("moved"))
            )
        return materialize(edges.drop("moved"), outlive_block=True)


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and direct each edge from the larger id to the smaller."""
    endpoints = F.greatest("doc_id", "other").alias("doc_id"), F.least(
        "doc_id", "other"
    ).alias("other")
    return edges.filter("doc_id != other").select(*endpoints, "moved")
