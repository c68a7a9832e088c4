"""Test ranked search against a brute-force BM25 reference that scores every document."""

import math
import re
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from fleetsift.cluster import MAX_BROADCAST_BYTES_CONF
from fleetsift.llm.max_score import TopKHeap
from fleetsift.llm.postings import Bm25, Shard, index_shard
from fleetsift.llm.search import LexicalIndex, build_index, search
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_overlapping_texts,
    generate_text,
    table,
    make_dirty_docs,
)


def count_terms(text: str | None) -> Counter:
    return Counter(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


class ReferenceRanker:
    def __init__(self, texts: dict):
        self.counts = {
            doc_id: terms
            for doc_id, text in texts.items()
            if (terms := count_terms(text))
        }
        self.corpus = len(self.counts), sum(
            terms.total() for terms in self.counts.values()
        )
        self.holders = Counter(term for terms in self.counts.values() for term in terms)

    def weight(self, term: bytes) -> int:
        return math.floor(
            1000 * math.log((2 * len(self.counts) + 2) / (2 * self.holders[term] + 1))
        )

    def best(self, query: str | None, top_k: int) -> list[tuple[int, int]]:
        weights = {
            term: n * self.weight(term) for term, n in count_terms(query).items()
        }
        scores = {}
        for doc_id, terms in self.counts.items():
            norm = 25 + 75 * terms.total() * self.corpus[0] // self.corpus[1]
            scores[doc_id] = sum(
                w * (10**9 * terms[t] // (1000 * terms[t] + 12 * norm))
                for t, w in weights.items()
            )
        return sorted(
            ((d, score) for d, score in scores.items() if score),
            key=lambda hit: (-hit[1], hit[0]),
        )[:top_k]


@pytest.mark.parametrize("is_tight", [False, True], ids=["roomy", "tight"])
def test_rankings_match_reference(spark, configure, is_tight):
    rng = Random(12)
    texts = generate_overlapping_texts(12, 400)
    texts |= dict.fromkeys(range(1000, 1200), generate_text(rng, 30)) | {
        2000: "w7 long " * 100_000
    }
    query_texts = [
        *EDGE_CASE_TEXTS,
        texts[1000],
        "absent",
        "W1 w1,w1",
        "long",
        *(generate_text(rng, 2**n) for n in range(9)),
    ]
    query_texts = {f"item {i}": text for i, text in enumerate(query_texts)}
    rows = [*query_texts.items(), *query_texts.items(), ("item 3", None), (None, "one")]
    queries = spark.createDataFrame(rows, "item_id string, text string").withColumn(
        "score", F.lit("x")
    )
    configure(MAX_BROADCAST_BYTES_CONF, 0 if is_tight else 1 << 24)
    index_options = {"shard_bytes": 9000, "block_size": 3} if is_tight else {}
    result = search(
        build_index(make_dirty_docs(table(spark, texts)), **index_options),
        queries,
        7,
        100 if is_tight else 10_000,
    )
    reference = ReferenceRanker(texts)
    expected = [
        (item, rank, *hit)
        for item, text in query_texts.items()
        for rank, hit in enumerate(reference.best(text, 7), 1)
    ]
    assert sorted(result.collect()) == sorted(expected)


def test_saved_index_preserves_bm25_parameters(spark, tmp_path):
    build_index(table(spark, {1: "a a b", 2: "b"}), Bm25(k1_tenths=0)).save(
        str(tmp_path)
    )
    result = search(
        LexicalIndex.load(spark, str(tmp_path)),
        spark.sql("select 7 as item_id, 'A' as text"),
    )
    assert result.collect() == [(7, 1, 1, math.floor(1000 * math.log(2)) * 10**6)]


def test_search_skips_decompressing_most_blocks(monkeypatch):
    def spy_decompress(shard, blocks):
        decompressed_blocks.update(blocks.tolist())
        return decompress(shard, blocks)

    rng = Random(1)
    decompressed_blocks = set()
    decompress = Shard.decompress
    texts = {
        doc_id: generate_text(rng, rng.randrange(20, 200), 3000)
        for doc_id in range(6000)
    }
    reference = ReferenceRanker(texts)
    query = "w1 w2 w3 w4 w700 w900"
    batch = pa.record_batch({"doc_id": list(texts), "text": list(texts.values())})
    rows = pa.Table.from_batches(index_shard(batch, Bm25(), reference.corpus, 32))
    terms = sorted(count_terms(query))
    rows = rows.filter(pc.is_in(rows["term"], pa.array([b"", *terms]))).sort_by("term")
    monkeypatch.setattr(Shard, "decompress", spy_decompress)
    heap = TopKHeap(3)
    heap.search(
        Shard(rows, Bm25()),
        np.arange(len(terms)),
        np.array([*map(reference.weight, terms)]),
    )
    assert [*zip(heap.doc_ids, heap.scores)] == reference.best(query, 3)
    assert len(decompressed_blocks) < len(rows) / 4


@pytest.mark.parametrize(
    ("texts", "asked"),
    [({}, [(1, "a")]), ({1: None, 2: "?"}, [(1, "a")]), ({1: "a"}, [])],
)
def test_returns_no_rows_without_terms_or_queries(spark, texts, asked):
    queries = spark.createDataFrame(asked, "item_id long, text string")
    assert search(build_index(table(spark, texts)), queries).collect() == []
