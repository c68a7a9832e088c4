"""Group near-duplicate documents by min-max hashing.

Documents whose signatures match in a band share an LSH bucket. The pairs in a bucket are never enumerated, since one
bucket may hold a third of the corpus. Instead:

1. Exact duplicates are collapsed to one document.
2. Each document is compared with the first in its bucket. The bucket is resolved if the rest end up connected.
3. Documents in unresolved buckets are regrouped by their rarest shingles, at least one of which is shared by any two
   similar sets (prefix filtering; Xiao et al., WWW 2008). This filters out boilerplate, which is frequent.
4. Documents that share such groups, such as pages from one template, are clustered and packed into blocks. Each pair of
   blocks that share a group is compared in a task, which receives each text once, finds all edges between the blocks,
   and returns only a spanning forest. Nothing is capped, so a cluster of many blocks that stays disconnected shuffles
   each text once per block.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetsift.cluster import (
    materialize_and_join,
    discarding_intermediates,
    materialize,
    small_arrow_batches,
)
from fleetsift.llm.arrays import lengths_to_offsets, columns, encode
from fleetsift.llm.components import find_connected_components
from fleetsift.llm.corpus import join_by_id, select_unique_texts
from fleetsift.llm.overlaps import cluster_similar_sets
from fleetsift.llm.shingles import Shingles, band_keys
from fleetsift.llm.texts import chunks

_BAND_ROWS = 6
_CHUNK_BYTES = 1 << 20
# Target shingle count per block, and the minimum count assumed per document when sizing blocks.
_BLOCK_SHINGLES, _LEAST_SHINGLES = 600_000, 100
# Rounds of label propagation over shared groups used to assign each document a `family`.
_FAMILY_HOPS = 2


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    miss_probability: float = 1e-6,
) -> DataFrame:
    """Find connected components of documents whose word shingle sets have a Jaccard similarity of at least `threshold`.

    ASCII case and whitespace are normalized. Every match is verified on the full sets, so there are no false positives.
    The number of bands is chosen so that a pair exactly at the threshold is missed with at most `miss_probability`.

    A text shorter than a shingle counts as one shingle. Texts that are null or have no words never match. Rows without
    an id are dropped, and the rest are deduplicated by id.

    Returns one row per document with `doc_id`, `n_shingles`, `component_id` (the smallest id in its component) and
    `kept` (true for the document with that id).
    """
    if shingle_words < 1 or not 0 < threshold <= 1 or not 0 < miss_probability < 1:
        raise ValueError(
            "A shingle needs a word, and the threshold and the miss probability must lie between 0 and 1."
        )
    texts = select_unique_texts(docs)
    similarity = _ShingleSimilarity(shingle_words, Fraction(str(threshold)))
    bands = (
        math.ceil(math.log(miss_probability, 1 - threshold**_BAND_ROWS))
        if threshold < 1
        else 1
    )

    with discarding_intermediates(docs.sparkSession), small_arrow_batches(
        docs.sparkSession
    ):
        sketches = materialize(similarity.sketch(texts, bands))
        non_empty = sketches.filter("size > 0")
        canonical = materialize(
            non_empty.groupBy("digest").agg(
                F.min("doc_id").alias("other"), F.count("*").alias("n")
            )
        )
        duplicates = (
            non_empty.join(canonical.filter("n > 1"), "digest")
            .filter("doc_id > other")
            .select("doc_id", "other")
        )
        duplicates = materialize(duplicates)
        unique = non_empty.join(duplicates, "doc_id", "left_anti")
        roots = _link_buckets(
            unique.select("doc_id", "size", F.explode("bands").alias("group")),
            texts,
            similarity,
        )
        # A canonical document has the smallest id among its exact duplicates, so they can inherit its root.
        with_canonical = sketches.join(duplicates, "doc_id", "left").withColumn(
            "other", F.coalesce("other", "doc_id")
        )
        with_roots = with_canonical.join(roots.toDF("other", "root"), "other", "left")
        component = F.coalesce("root", "other")
        output_columns = F.col("size").alias("n_shingles"), component.alias(
            "component_id"
        )
        result = with_roots.select(
            "doc_id", *output_columns, (F.col("doc_id") == component).alias("kept")
        )
        return materialize(result, outlive_block=True)


@dataclass(frozen=True)
class _ShingleSimilarity:
    """Sketching, candidate filtering and Jaccard verification on shingle sets."""

    width: int
    threshold: Fraction

    def sketch(self, texts: DataFrame, bands: int) -> DataFrame:
        """Compute each document's shingle set `size`, normalized text `digest` and LSH band keys (`bands`)."""

        def sketch_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in chunks(batches, _CHUNK_BYTES):
                shingles = Shingles(batch["text"], self.width)
                keys = band_keys(
                    shingles.signatures(bands * _BAND_ROWS // 2), _BAND_ROWS
                )
                normalized = (
                    b" ".join(text.lower().split())
                    for text in batch["text"].cast(pa.binary()).to_pylist()
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "size": shingles.union_sizes(np.arange(len(batch))),
                        "digest": [
                            hashlib.sha256(words).digest()[:16] for words in normalized
                        ],
                        "bands": pa.ListArray.from_arrays(
                            np.arange(len(batch) + 1) * bands, keys.ravel()
                        ),
                    }
                )

        return texts.mapInArrow(
            sketch_texts, "doc_id long, size long, digest binary, bands array<long>"
        )

    def reach(self, overlap: str) -> Column:
        """Return the maximum size of a set that can match one of `size` while sharing at most `overlap` shingles."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return F.expr(
            f"cast({overlap} as decimal(20)) * {numerator + denominator} div {numerator} - size"
        )

    def confirm(self, pairs: DataFrame, texts: DataFrame) -> DataFrame:
        """Return the candidate pairs (`doc_id`, `other`) whose exact Jaccard similarity meets the threshold."""
        numerator, denominator = self.threshold.as_integer_ratio()

        def compare_texts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in chunks(batches, _CHUNK_BYTES, ["text", "other_text"]):
                shingles = Shingles(
                    pa.concat_arrays([batch["text"], batch["other_text"]]), self.width
                )
                unions = shingles.union_sizes(np.tile(np.arange(len(batch)), 2)).astype(
                    object
                )
                overlaps = batch["sizes"].to_numpy() - unions
                yield batch.select(["doc_id", "other"]).filter(
                    overlaps * denominator >= unions * numerator
                )

        text_pairs = (
            pairs.distinct()
            .join(texts, "doc_id")
            .join(texts.toDF("other", "other_text"), "other")
        )
        return materialize(
            text_pairs.mapInArrow(compare_texts, "doc_id long, other long")
        )

    def confirm_in_blocks(self, block_pairs: DataFrame, texts: DataFrame) -> DataFrame:
        """Return edges (`doc_id`, `other`) connecting all documents whose full sets match across each block pair."""

        def compare_blocks(rows: pa.Table) -> pa.Table:
            rows = rows.sort_by("is_guest")
            (doc_ids, is_right), indices = columns(rows, "doc_id", "is_guest"), range(
                len(rows)
            )
            set_ids, shingles = Shingles(
                rows["text"].combine_chunks(), self.width
            ).sets(np.arange(len(rows)))
            num_left = np.count_nonzero(~is_right)
            sides = indices[:num_left], indices[num_left:] or indices
            root_ids = doc_ids[
                cluster_similar_sets(
                    set_ids,
                    encode(shingles)[0],
                    np.bincount(set_ids),
                    *sides,
                    self.threshold,
                )
            ]
            return pa.table({"doc_id": doc_ids, "other": root_ids}).filter(
                doc_ids != root_ids
            )

        grouped = join_by_id(texts, block_pairs, "inner").groupBy("host", "guest")
        return materialize(
            grouped.applyInArrow(compare_blocks, "doc_id long, other long")
        )

    def rare_shingle_groups(self, texts: DataFrame, sizes: DataFrame) -> DataFrame:
        """Apply prefix filtering: emit a `group` per shingle that may be the rarest a document shares with a match."""

        def hash_shingles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in chunks(batches, _CHUNK_BYTES):
                shingles = Shingles(batch["text"], self.width)
                hashes = pa.ListArray.from_arrays(
                    lengths_to_offsets(shingles.counts),
                    shingles.hashes().view(np.int64),
                )
                yield batch.select(["doc_id", "size"]).append_column("hashes", hashes)

        hashed = texts.join(sizes, "doc_id").mapInArrow(
            hash_shingles, "doc_id long, size long, hashes array<long>"
        )
        members = materialize(hashed).select(
            "doc_id", "size", F.explode(F.array_distinct("hashes")).alias("group")
        )
        shared = materialize(members.groupBy("group").count().filter("count > 1"))
        frequency_window = Window.partitionBy("doc_id").orderBy(
            F.desc("count"), "group"
        )
        ranked = members.join(shared, "group").withColumn(
            "no_rarer", F.row_number().over(frequency_window)
        )
        numerator, denominator = self.threshold.as_integer_ratio()
        prefixes = ranked.filter(
            f"cast(no_rarer as decimal(20)) * {denominator} >= cast(size as decimal(20)) * {numerator}"
        )
        return materialize(
            prefixes.select(
                "group", "doc_id", "size", self.reach("no_rarer").alias("reach")
            )
        )


def _link_buckets(
    members: DataFrame, texts: DataFrame, similarity: _ShingleSimilarity
) -> DataFrame:
    """Map each document to the smallest id in its component, given its `size` and one row per bucket (`group`)."""
    first_doc_aggs = F.min("doc_id").alias("other"), F.min_by("size", "doc_id").alias(
        "other_size"
    )
    buckets = materialize(
        members.groupBy("group")
        .agg(*first_doc_aggs, F.count("*").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    members = materialize(
        members.join(buckets, "group").withColumn("reach", similarity.reach("size"))
    )
    texts = materialize(
        join_by_id(texts, members.select("doc_id").distinct(), "left_semi")
    )

    candidates = members.filter("doc_id > other")
    min_size = F.least("size", "other_size")
    max_size = F.greatest("size", "other_size")
    pairs = candidates.filter(min_size + 1 > max_size * float(similarity.threshold))
    roots = find_connected_components(
        similarity.confirm(
            pairs.select("doc_id", "other", (min_size + max_size).alias("sizes")), texts
        )
    )

    unresolved = _find_unresolved_members(candidates, roots)
    if unresolved.isEmpty():
        return roots
    groups = similarity.rare_shingle_groups(
        texts, unresolved.select("doc_id", "size").distinct()
    )
    if (unresolved := _find_unresolved_members(groups, roots)).isEmpty():
        return roots
    edges = similarity.confirm_in_blocks(_build_block_pairs(unresolved), texts)
    return roots if edges.isEmpty() else find_connected_components(roots.union(edges))


def _build_block_pairs(members: DataFrame) -> DataFrame:
    """Return the documents of each block pair (`host`, `guest`) that shares a group, with `is_guest` marking the side.

    A component larger than half a block gets dedicated blocks, which need not be compared with each other.
    """
    labeled = members.withColumn("family", F.col("doc_id"))
    for _ in range(_FAMILY_HOPS):
        propagated = materialize_and_join(
            members,
            labeled.groupBy("group").agg(F.min("family").alias("family")),
            ["group"],
        )
        docs = materialize(
            propagated.groupBy("doc_id", "size", "component").agg(
                F.min("family").alias("family")
            )
        )
        labeled = members.join(docs.select("doc_id", "family"), "doc_id")

    size_in_blocks = F.sum(F.greatest("size", F.lit(_LEAST_SHINGLES))) / _BLOCK_SHINGLES
    large_components = (
        docs.groupBy("component")
        .agg((size_in_blocks > 0.5).alias("is_large"))
        .filter("is_large")
    )
    keyed_docs = materialize_and_join(
        docs, large_components, ["component"], "left"
    ).selectExpr(
        "doc_id",
        "size",
        "is_large IS NOT NULL AS is_connected",
        "if(is_large, component, family) AS owner",
    )
    block_counts = keyed_docs.groupBy("is_connected", "owner").agg(
        F.ceil(size_in_blocks).alias("blocks")
    )
    block_expr = (
        "struct(is_connected, owner, pmod(xxhash64(doc_id), blocks) AS part) AS block"
    )
    doc_blocks = materialize(
        materialize_and_join(
            keyed_docs, block_counts, ["is_connected", "owner"]
        ).selectExpr("doc_id", block_expr)
    )

    group_blocks = materialize(
        members.join(doc_blocks, "doc_id").select("group", "block").distinct()
    )
    pairs = group_blocks.toDF("group", "host").join(
        group_blocks.toDF("group", "guest"), "group"
    )
    is_same_component = (
        "host.is_connected AND guest.is_connected AND host.owner = guest.owner"
    )
    pairs = (
        pairs.filter(f"host <= guest AND NOT ({is_same_component})")
        .select("host", "guest")
        .distinct()
    )
    pair_docs = materialize_and_join(
        doc_blocks,
        pairs.selectExpr("*", "explode(array_distinct(array(host, guest))) AS block"),
        ["block"],
    )
    return pair_docs.selectExpr("doc_id", "host", "guest", "block != host AS is_guest")


def _find_unresolved_members(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the members, with their `component`, that may still match another component within their group."""
    labeled = members.select("group", "doc_id", "size", "reach").join(
        roots, "doc_id", "left"
    )
    labeled = materialize(
        labeled.withColumn("component", F.coalesce("other", "doc_id")).drop("other")
    )
    group_stats = labeled.groupBy("group").agg(
        (F.min("component") < F.max("component")).alias("is_divided"),
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
    )
    candidates = labeled.join(materialize(group_stats.filter("is_divided")), "group")
    return materialize(candidates.filter("reach >= least_size and size <= most_reach"))
