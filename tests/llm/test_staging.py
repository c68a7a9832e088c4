"""Tests for resuming an interrupted pipeline."""

import os

import corpus_pipeline
from fleetsift.cluster import MAX_BROADCAST_BYTES_CONF
from fleetsift.llm.staging import apply_stages, id_buckets
from fleetsift.llm.token_store import read_token_store, write_token_store
from tests.helpers import shuffled_columns
from tests.llm.corpora import collect_by_id, table, make_dirty_docs
from tests.llm.test_queries import write_corpus


def test_completed_stages_are_reused_until_input_changes(
    spark, small_data, tmp_path, stop_before_commit
):
    calls = []

    def make_drop_stage(text):
        def stage(spark, docs, data_dir):
            calls.append(text)
            return docs.filter(docs.text != text)

        return f"drop_{text}", stage

    def run_pipeline():
        result = apply_stages(
            spark,
            [make_drop_stage("a"), make_drop_stage("b")],
            str(tmp_path),
            f"{tmp_path}/work",
        )
        return sorted(row.text for row in result.collect())

    write_corpus(tmp_path, small_data, ["a", "b", "c"])
    with stop_before_commit("drop_b"):
        run_pipeline()
    assert run_pipeline() == run_pipeline() == ["c"] and calls == ["a", "b", "b"]

    write_corpus(tmp_path, small_data, ["a", "b", "c", "new"])
    assert run_pipeline() == ["c", "new"] and calls[3:] == ["a", "b"]


def test_downstream_stages_do_not_shuffle_text(spark, configure, small_data, tmp_path):
    configure(MAX_BROADCAST_BYTES_CONF, 0)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    text = " ".join(f"w{i}" for i in range(12))
    corpus_dir = write_corpus(tmp_path, small_data, [text, text, None])
    docs = apply_stages(
        spark,
        [("first", lambda spark, docs, data_dir: make_dirty_docs(docs))],
        corpus_dir,
    )

    output_ids = {}
    for name, stage in corpus_pipeline.STAGES[1:-1]:
        result = stage(spark, docs, corpus_dir).repartition(
            id_buckets(docs).count, "doc_id"
        )
        assert "text" not in shuffled_columns(result) and "doc_id" in shuffled_columns(
            result
        )
        output_ids[name] = sorted(row.doc_id for row in result.collect())
    assert output_ids["near_dedup"] == [0, 2] and output_ids["decontamination"] == [
        0,
        1,
        2,
    ]
    assert sum(doc_id < 2 for doc_id in output_ids["source_mix"]) == 3


def test_token_store_ignores_orphaned_shards_from_interrupted_write(spark, tmp_path):
    (tmp_path / "shards").mkdir()
    # Simulate a truncated shard.
    (tmp_path / "shards" / "00000000-stopped.bin").write_bytes(b"FSTO")
    write_token_store(
        table(spark, {7: ""}),
        str(tmp_path),
        f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json",
    )
    assert collect_by_id(read_token_store(spark, str(tmp_path)), "start", "ids") == {
        7: (0, [0])
    }
