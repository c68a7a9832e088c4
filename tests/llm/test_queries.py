"""End-to-end tests for the corpus jobs and the pipeline."""

import os
import zlib
from collections import Counter
from hashlib import sha256

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from fleetsift.cluster import materialize
from fleetsift.llm import queries, queries_sql
from fleetsift.llm.corpus import read_benchmark, read_documents
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    collect_by_id,
    generate_overlapping_texts,
    positions_to_spans,
    table,
    make_dirty_docs,
)
from tests.llm.test_quality import reference_quality_counts
from tests.llm.test_repeats import find_repeated_positions, remove_positions

SQL_BY_QUERY = {
    queries.substring_dedup: queries_sql.KEPT_WORDS,
    queries.benchmark_decontamination: queries_sql.BENCHMARK_HITS,
    queries.near_dedup: queries_sql.SIMILAR_GROUPS,
    queries.ranked_search: queries_sql.BEST_MATCHES,
    queries.phrase_collocations: queries_sql.STRONGEST_PHRASES,
}
FIRST_COLUMNS = {queries.ranked_search: "item_id", queries.phrase_collocations: "lang"}
OTHER_JOBS = (
    queries.personal_data,
    queries.line_dedup,
    queries.token_ids,
    queries.source_mix,
    queries.suffix_array_dedup,
    queries.language_model_scores,
    queries.quality_rules,
    corpus_pipeline.run,
)


def write_corpus(output_dir, sample_dir, texts):
    schema = pq.read_schema(f"{sample_dir}/documents.parquet")
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)]
    pq.write_table(pa.Table.from_pylist(rows, schema), output_dir / "documents.parquet")
    pq.write_table(
        pq.read_table(f"{sample_dir}/benchmark.parquet"),
        output_dir / "benchmark.parquet",
    )
    return str(output_dir)


@pytest.mark.parametrize("job", SQL_BY_QUERY)
def test_jobs_match_reference_sql(spark, medium_data, job):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{medium_data}/{name}.parquet").create_view(name)
        assert_same_rows(
            job(spark, medium_data), pa.table(connection.sql(SQL_BY_QUERY[job]))
        )


@pytest.mark.parametrize("job", [*SQL_BY_QUERY, *OTHER_JOBS])
def test_empty_corpus_returns_no_rows(spark, small_data, tmp_path, job):
    result = job(spark, write_corpus(tmp_path, small_data, []))
    assert (
        result.columns[0] == FIRST_COLUMNS.get(job, "doc_id") and result.collect() == []
    )


def test_pii_and_token_id_checksums(spark, small_data, tmp_path):
    # The IP address, email address and phone number are synthetic.
    texts = ["é 192.0.2.1, a@example.org, call (202) 555-0143", None]
    data_dir = write_corpus(tmp_path, small_data, texts)
    actual = collect_by_id(
        queries.personal_data(spark, data_dir),
        "n_email",
        "n_ip",
        "n_phone",
        "base_sha256",
        "spans",
    )
    assert actual == {
        0: (
            1,
            1,
            0,
            sha256(b"email:13:26,ip:2:11").hexdigest(),
            "email:13:26,ip:2:11,phone:33:47",
        ),
        1: (0, 0, 0, sha256(b"").hexdigest(), ""),
    }
    ids = [
        *Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
        .encode(texts[0])
        .ids,
        0,
    ]
    assert collect_by_id(
        queries.token_ids(spark, data_dir), "start", "n_tokens", "ids_crc32"
    ) == {
        0: (0, len(ids), zlib.crc32(np.array(ids, "<u4"))),
        1: (len(ids), 1, zlib.crc32(bytes(4))),
    }


def test_byte_dedup_line_dedup_source_mix_and_quality_metrics(
    spark, small_data, tmp_path
):
    shared = "\n".join(
        f"this is line {label} of those that two texts share" for label in "abc"
    )
    texts = [
        f"first\n{shared}",
        f"{shared}\nsécond {shared}",
        None,
        " ".join(f"w{i}" for i in range(12)),
    ]
    data_dir = write_corpus(tmp_path, small_data, texts)
    encoded = [(text or "").encode() for text in texts]
    assert collect_by_id(
        queries.suffix_array_dedup(spark, data_dir),
        "n_bytes",
        "n_removed",
        "n_spans",
        "kept_sha256",
    ) == {
        i: (
            len(encoded[i]),
            len(removed),
            len(positions_to_spans(removed)),
            sha256(remove_positions(encoded[i], removed)).hexdigest(),
        )
        for i, removed in find_repeated_positions(dict(enumerate(encoded)), 50).items()
    }
    line_stats = collect_by_id(
        queries.line_dedup(spark, data_dir),
        "n_lines",
        "n_removed",
        "n_spans",
        "kept_sha256",
    )
    assert line_stats[0] == (4, 0, 0, sha256(encoded[0]).hexdigest())
    assert line_stats[1] == (6, 3, 1, sha256(f"sécond {shared}".encode()).hexdigest())

    mix_rows = sorted(queries.source_mix(spark, data_dir).collect())
    sizes = [len(text.split()) for text in encoded]
    assert [row[1:4] for row in mix_rows] == [
        (size, sum(sizes), 1.5 * sum(sizes)) for size in sizes
    ]
    assert all(row.taken in (row.size, 2 * row.size) for row in mix_rows)
    assert abs(sum(row.taken for row in mix_rows) - 1.5 * sum(sizes)) < max(sizes)
    quality_rows = sorted(queries.quality_rules(spark, data_dir).collect())
    assert [row[1:8] for row in quality_rows] == [
        (*(counts := reference_quality_counts(text or "")), not counts[-1])
        for text in texts
    ]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, small_data, name, stage):
    contaminated = f"{' '.join(f'w{i}' for i in range(100_000))} {read_benchmark(spark, small_data).first().text}"
    texts = generate_overlapping_texts(1, 20) | {
        1000: contaminated,
        1001: contaminated,
        1002: None,
        1003: None,
        1004: "",
    }
    docs = make_dirty_docs(table(spark, texts))
    result = stage(spark, docs, small_data)
    id_counts = Counter(row.doc_id for row in result.select("doc_id").collect())
    assert id_counts.keys() <= texts.keys() and (
        name == "token_ids" or result.dtypes == docs.dtypes
    )
    copies = [id_counts[doc_id] for doc_id in range(1000, 1005)]
    if name == "source_mix":
        assert set(copies) <= {1, 2}
    elif name == "quality_rules":
        assert copies[0] == copies[1] <= 1 and copies[2:] == [0, 0, 0]
    else:
        expected = {
            "near_dedup": [1, 0, 1, 1, 1],
            "decontamination": [0, 0, 1, 1, 1],
            "token_ids": [3, 3, 2, 2, 3],
        }
        assert copies == expected[name]


def test_language_model_beats_unigram_baseline_on_held_out_documents(
    spark, medium_data
):
    totals = (
        queries.language_model_scores(spark, medium_data)
        .filter("held_out")
        .groupBy()
        .sum("score", "base_score")
    )
    score, base_score = totals.first()
    assert base_score < score < 0


def test_chained_stages_select_expected_rows_and_preserve_schema(
    spark, small_data, tmp_path
):
    labeled = read_documents(spark, small_data).join(
        spark.read.parquet(f"{small_data}/labels.parquet"), "doc_id"
    )
    first, second = (
        row.text
        for row in labeled.filter("quality = 1 and n_chars > 2000")
        .orderBy("doc_id")
        .take(2)
    )
    contaminated = f"{second[:900]} {read_benchmark(spark, small_data).first().text}"
    injected = table(
        spark,
        {
            -1: first,
            1000: None,
            1001: "spam " * 50_000,
            1002: f"{first} more",
            1003: contaminated,
        },
    )
    docs = make_dirty_docs(
        read_documents(spark, small_data).unionByName(
            injected, allowMissingColumns=True
        )
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    read_benchmark(spark, small_data).write.parquet(f"{tmp_path}/benchmark.parquet")

    output_ids = {}
    for name, stage in corpus_pipeline.STAGES:
        result = materialize(stage(spark, docs, small_data))
        assert name == "token_ids" or result.dtypes == docs.dtypes
        docs, output_ids[name] = result, sorted(
            row.doc_id for row in result.select("doc_id").collect()
        )
    assert (
        output_ids["quality_rules"][-2:] == [1002, 1003]
        and output_ids["quality_rules"][-3] < 1000
    )
    assert (
        output_ids["near_dedup"][0] == -1
        and output_ids["near_dedup"][-1] == 1003
        and 1002 not in output_ids["near_dedup"]
    )
    assert (
        1003 not in output_ids["decontamination"]
        and len(output_ids["decontamination"]) > 120
    )
    assert set(output_ids["source_mix"]) <= set(output_ids["decontamination"])
    assert len(output_ids["source_mix"]) > 1.3 * len(output_ids["decontamination"])
    assert output_ids["token_ids"] == output_ids["source_mix"]
    assert_same_rows(corpus_pipeline.run(spark, str(tmp_path)), docs.toArrow())
