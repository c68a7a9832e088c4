"""Test that Python worker memory stays bounded regardless of task input size. All texts are synthetic."""

import os
import pickle
import uuid
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from fleetsift.llm import decontamination, near_dedup, stages, token_store
from fleetsift.llm.texts import chunks
from fleetsift.llm.tokenizing import Encoder
from tests.llm.corpora import table
from tests.llm.test_token_store import tokenizer_file

BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_encoder_bounds_cache_size_and_encodes_long_words_correctly():
    tokenizer_json = Path(tokenizer_file()).read_text(encoding="utf-8")
    encoder = Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    # Control characters force one token per byte, so caching all these words and their IDs would take 50 MB.
    texts = [f"the {i}" + "\x01a" * 50_000 + " end" for i in range(100)]
    for text in texts:
        encoder.encode(pa.array([text]))
    encoder_bytes = len(pickle.dumps(encoder))
    assert encoder_bytes < 40 << 20

    mixed_texts = [texts[-1], "the unseen end", texts[1], "", texts[0]]
    ids, offsets = encoder.encode(pa.array(mixed_texts))
    expected = [
        tokenizer.encode(text, add_special_tokens=False).ids for text in mixed_texts
    ]
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected


def test_worker_reuses_tokenizer_across_shards(spark, tmp_path, monkeypatch):
    def make_tracked_encoder(tokenizer_json):
        encoder = Encoder(tokenizer_json)
        instance_id = vars(encoder._tokenizer).setdefault("mark", uuid.uuid4().hex)
        with open(f"{tmp_path}/{os.getpid()}.marks", "a") as file:
            print(instance_id, file=file)
        return encoder

    monkeypatch.setattr(token_store, "Encoder", make_tracked_encoder)
    docs = table(spark, dict.fromkeys(range(40), "some words"))
    token_store.write_token_store(
        docs, f"{tmp_path}/store", tokenizer_file(), shard_bytes=10
    )
    instance_ids_by_worker = [
        file.read_text().split() for file in tmp_path.glob("*.marks")
    ]
    assert max(map(len, instance_ids_by_worker)) > 1
    assert {len(set(instance_ids)) for instance_ids in instance_ids_by_worker} == {1}


@pytest.mark.parametrize(
    ("module", "stage"),
    [
        (near_dedup, stages.drop_near_duplicates),
        (decontamination, stages.drop_contaminated),
        (token_store, stages.write_tokens),
    ],
)
def test_arrow_batch_size_is_bounded(spark, small_data, monkeypatch, module, stage):
    def chunk_with_size_check(batches, *args):
        for batch in batches:
            if batch.nbytes > 3 << 20:
                raise MemoryError(f"A batch of {batch.nbytes} bytes arrived.")
            yield from chunks([batch], *args)

    monkeypatch.setattr(module, "chunks", chunk_with_size_check)
    text_expr = "repeat(concat(sha2(string(id), 256), ' '), 120) AS text"
    docs = spark.range(1500, numPartitions=1).selectExpr("id AS doc_id", text_expr)
    original_limit = spark.conf.get(BATCH_BYTES_CONF)
    assert sorted(
        row.doc_id for row in stage(spark, docs, small_data).select("doc_id").collect()
    ) == list(range(1500))
    assert spark.conf.get(BATCH_BYTES_CONF) == original_limit
