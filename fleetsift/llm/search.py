"""Rank documents against a table of queries with BM25, using a sharded inverted index.

Each task indexes the documents it reads, so no text is shuffled. A search joins the query terms to the index. Only
matching blocks are shuffled, still compressed, to the task that searches their shard, and Spark merges the top-k heaps.
"""

import json
import uuid
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetsift import folders
from fleetsift.cluster import (
    materialize_and_join,
    discarding_intermediates,
    materialize,
)
from fleetsift.llm.arrays import lengths_to_offsets, encode, iter_key_groups
from fleetsift.llm.corpus import select_unique_texts
from fleetsift.llm.max_score import TopKHeap
from fleetsift.llm.postings import (
    BLOCK_SCHEMA,
    Bm25,
    Shard,
    count_terms,
    index_shard,
    split_terms,
)
from fleetsift.llm.texts import chunks


@dataclass(frozen=True)
class LexicalIndex:
    """A reusable inverted index: a materialized `BLOCK_SCHEMA` table and the number of `documents` that have terms."""

    blocks: DataFrame
    documents: int
    scoring: Bm25

    def save(self, folder: str) -> None:
        """Write the index to `folder`. The metadata is written last, so an interrupted save can be retried."""
        metadata = {
            "blocks": f"blocks/{uuid.uuid4().hex}",
            "documents": self.documents,
            **asdict(self.scoring),
        }
        self.blocks.write.parquet(f"{folder}/{metadata['blocks']}")
        folders.publish_text(
            self.blocks.sparkSession, folder, "index.json", json.dumps(metadata)
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LexicalIndex":
        """Load a saved index from `folder`."""
        metadata = json.loads(folders.read_text(spark, f"{folder}/index.json"))
        blocks = spark.read.schema(BLOCK_SCHEMA).parquet(
            f"{folder}/{metadata.pop('blocks')}"
        )
        return cls(blocks, metadata.pop("documents"), Bm25(**metadata))


def build_index(
    docs: DataFrame,
    scoring: Bm25 = Bm25(),
    shard_bytes: int = 16 << 20,
    block_size: int = 64,
) -> LexicalIndex:
    """Index every term of every document, in shards of about `shard_bytes` of text and blocks of `block_size` postings.

    Neither size affects search results. Texts that are null or have no terms don't count towards the corpus size and
    never match. Rows with a null id are dropped, and the rest are deduplicated by id.
    """

    def compute_batch_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            lengths = np.diff(split_terms(batch["text"]).bounds)
            yield pa.record_batch(
                {"documents": [np.count_nonzero(lengths)], "terms": [lengths.sum()]}
            )

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, shard_bytes):
            yield from index_shard(batch, scoring, corpus_stats, block_size)

    texts = select_unique_texts(docs)
    totals = (
        texts.select("text")
        .mapInArrow(compute_batch_stats, "documents long, terms long")
        .groupBy()
        .sum()
        .first()
    )
    corpus_stats = tuple(total or 0 for total in totals)
    return LexicalIndex(
        materialize(texts.mapInArrow(index_partition, BLOCK_SCHEMA)),
        corpus_stats[0],
        scoring,
    )


def search(
    index: LexicalIndex, queries: DataFrame, top: int = 10, batch_terms: int = 1 << 18
) -> DataFrame:
    """Return the `top` documents with a positive score for each query, given as an `item_id` and a `text`.

    Terms are weighted by their frequency in the query. Ties are broken by ascending `doc_id`. A query returns no rows
    if it is null or matches nothing, or if the index is empty. Rows with a null `item_id` are dropped, and the rest
    are deduplicated by `item_id`, keeping the maximum text. There is no limit on the number of queries: each task
    processes them in batches of about `batch_terms` terms.

    Returns `item_id`, `rank` (1-based), `doc_id` and `score`.
    """
    if top < 1:
        raise ValueError("A search must ask for at least one document.")
    item_id_ddl = f"item_id {queries.select('item_id').dtypes[0][1]}"
    text = F.max(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias("text")
    texts = queries.filter("item_id is not null").groupBy("item_id").agg(text)
    with discarding_intermediates(queries.sparkSession):
        query_terms = materialize(
            texts.mapInArrow(
                _extract_query_terms, f"{item_id_ddl}, term binary, repeats long"
            )
        )
        blocks = materialize(
            materialize_and_join(
                index.blocks,
                query_terms.select("term").distinct(),
                ["term"],
                "left_semi",
            )
        )
        doc_freqs = blocks.groupBy("term").agg(F.sum("size").alias("holders"))
        weight = (
            F.col("repeats") * index.scoring.weight(F.col("holders"), index.documents)
        ).alias("weight")
        batch_id = F.pmod(
            F.xxhash64("item_id"), F.lit(1 + query_terms.count() // batch_terms)
        ).alias("batch")
        term_queries = F.collect_list(F.struct("item_id", weight)).alias("users")
        query_blocks = materialize_and_join(
            blocks,
            materialize_and_join(query_terms, doc_freqs, ["term"])
            .groupBy(batch_id, "term")
            .agg(term_queries),
            ["term"],
        )
        query_blocks = query_blocks.withColumn(
            "users", F.when(F.col("block") == 0, F.col("users"))
        )
        shards = query_blocks.repartition("batch", "shard").sortWithinPartitions(
            "batch", "shard", "term", "block"
        )
        hits = shards.mapInArrow(
            partial(_search_shards, index.scoring, top),
            f"{item_id_ddl}, doc_id long, score long",
        )
        rank = (
            F.row_number()
            .over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
            .alias("rank")
        )
        ranked = hits.select("item_id", rank, "doc_id", "score").filter(
            F.col("rank") <= top
        )
        return materialize(ranked, outlive_block=True)


def _extract_query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each query's distinct terms, plus an empty sentinel term that fetches each shard's document list."""
    for batch in chunks(batches):
        vocabulary, term_ids, rows, term_freqs = count_terms(split_terms(batch["text"]))
        item_ids = batch["item_id"]
        yield pa.record_batch(
            {
                "item_id": item_ids.take(rows),
                "term": vocabulary.take(term_ids),
                "repeats": term_freqs,
            }
        )
        yield pa.record_batch(
            {
                "item_id": item_ids,
                "term": [b""] * len(batch),
                "repeats": [0] * len(batch),
            }
        )


def _search_shards(
    scoring: Bm25, top: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Search a partition's shards, reusing each query's heap so later shards start with a higher pruning threshold."""
    for _, shards in groupby(
        iter_key_groups(batches, "batch", "shard"), lambda rows: rows["batch"][0]
    ):
        heaps = defaultdict(partial(TopKHeap, top))
        for rows in shards:
            shard = Shard(rows, scoring)
            term_queries = rows["users"][1:].drop_null().combine_chunks()
            item_ids, weights = term_queries.flatten().flatten()
            term_indices, (item_codes, item_ids) = (
                term_queries.value_parent_indices().to_numpy(),
                encode(item_ids),
            )
            order = np.argsort(item_codes)
            weights = weights.to_numpy()
            for item_id, positions in zip(
                item_ids.to_pylist(),
                np.split(order, lengths_to_offsets(np.bincount(item_codes))[1:]),
            ):
                heaps[item_id].search(
                    shard, term_indices[positions], weights[positions]
                )
        if heaps:
            doc_ids, scores = (
                np.concatenate(arrays)
                for arrays in zip(*((h.doc_ids, h.scores) for h in heaps.values()))
            )
            hit_item_ids = pa.array(
                [item_id for item_id, heap in heaps.items() for _ in heap.scores],
                item_ids.type,
            )
            yield pa.record_batch(
                {"item_id": hit_item_ids, "doc_id": doc_ids, "score": scores}
            )
