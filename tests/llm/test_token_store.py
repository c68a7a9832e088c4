"""Round-trip tests for the token store, using full-text tokenization as the reference."""

import os
from pathlib import Path

import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fleetsift.llm.corpus import read_documents
from fleetsift.llm.token_store import read_token_store, write_token_store
from fleetsift.llm.tokenizing import Encoder
from tests.llm.corpora import (
    collect_by_id,
    generate_overlapping_texts,
    table,
    make_dirty_docs,
)

FRAGMENTS = [
    *" \n\t\r\v\x1c\x85    　aB7.é字😀",
    "  ",
    " the",
    "'s",
    "'ll",
    "<|endoftext|>",
]


def tokenizer_file(name="byte_bpe_50k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = Path(tokenizer_file(request.param)).read_text(encoding="utf-8")
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(deadline=None, max_examples=400)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), max_size=4)
)
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    ids, offsets = encoders[0].encode(pa.array(texts, pa.string()))
    expected = [
        encoders[1].encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected


def test_rows_with_non_null_ids_round_trip_in_order(spark, tmp_path):
    docs = make_dirty_docs(
        table(spark, generate_overlapping_texts(8) | {1000: "long text " * 100_000})
    )
    store_dir = f"{tmp_path}/a store"
    write_token_store(docs, store_dir, tokenizer_file(), shard_bytes=1 << 19)
    tokenizer = Tokenizer.from_file(tokenizer_file())
    expected = []
    start = 0
    for doc_id, text in sorted(
        (row.doc_id, row.text or "")
        for row in docs.filter("doc_id is not null").collect()
    ):
        expected.append(
            {"doc_id": doc_id, "start": start, "ids": [*tokenizer.encode(text).ids, 0]}
        )
        start += len(expected[-1]["ids"])
    assert (
        read_token_store(spark, store_dir).toArrow().sort_by("start").to_pylist()
        == expected
    )
    assert len(list(Path(store_dir, "shards").iterdir())) > 2


def test_dictionary_compression_shrinks_short_documents_and_allows_random_access(
    spark, small_data, tmp_path
):
    write_token_store(
        read_documents(spark, small_data), str(tmp_path), tokenizer_file()
    )
    stored = collect_by_id(read_token_store(spark, str(tmp_path)), "ids")
    short_doc_index = spark.read.parquet(f"{tmp_path}/index/*").filter("n_tokens < 300")
    lengths = collect_by_id(short_doc_index, "length")
    assert collect_by_id(
        read_token_store(spark, str(tmp_path), short_doc_index), "ids"
    ) == {doc_id: stored[doc_id] for doc_id in lengths}
    baseline_frames = (
        zstandard.compress(
            pa.array(stored[doc_id][0], pa.uint16()).to_numpy().tobytes()
        )
        for doc_id in lengths
    )
    assert sum(length for (length,) in lengths.values()) < 0.9 * sum(
        map(len, baseline_frames)
    )


def test_write_can_be_retried_after_failure_between_index_and_commit(
    spark, tmp_path, stop_before_commit
):
    with stop_before_commit(str(tmp_path)):
        write_token_store(
            table(spark, {1: "first attempt"}), str(tmp_path), tokenizer_file()
        )
    assert spark.read.parquet(f"{tmp_path}/index/*").count() == 1
    write_token_store(table(spark, {2: None}), str(tmp_path), tokenizer_file())
    assert collect_by_id(read_token_store(spark, str(tmp_path)), "start", "ids") == {
        2: (0, [0])
    }


def test_rejects_existing_store_and_shard_with_mismatched_dictionary(spark, tmp_path):
    docs = table(spark, {1: "some words"})
    write_token_store(docs, str(tmp_path), tokenizer_file(), end_id=70_000)
    assert read_token_store(spark, str(tmp_path)).first().ids[-1] == 70_000
    with pytest.raises(FileExistsError):
        write_token_store(docs, str(tmp_path), tokenizer_file())

    # Deliberately corrupt the dictionary hash in the shard header.
    (shard,) = (tmp_path / "shards").iterdir()
    shard.write_bytes(shard.read_bytes()[:8] + bytes(32) + shard.read_bytes()[40:])
    with pytest.raises(Exception, match="not written with this store's dictionary"):
        read_token_store(spark, str(tmp_path)).collect()
