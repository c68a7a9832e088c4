"""Each operator with its production parameters, applied to `<data_dir>/documents.parquet`.

These jobs report on every document. Where an operator returns texts or ids, they return digests, which are small to
keep and easy to compare between runs.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetsift.cluster import resolve_job_dir
from fleetsift.llm.collocations import mine_collocations
from fleetsift.llm.corpus import read_benchmark, read_documents
from fleetsift.llm.decontamination import remove_benchmark_passages
from fleetsift.llm.language_model import score_documents
from fleetsift.llm.line_dedup import remove_repeated_lines
from fleetsift.llm.mixing import mix_sources, assign_round_robin_weights
from fleetsift.llm.near_dedup import group_near_duplicates
from fleetsift.llm.pii import fit_pii_model, redact_personal_data
from fleetsift.llm.pii_candidates import PII_KINDS
from fleetsift.llm.pii_examples import generate_corpus_examples
from fleetsift.llm.postings import Bm25
from fleetsift.llm.quality import evaluate_quality
from fleetsift.llm.search import build_index, search
from fleetsift.llm.substring_dedup import remove_repeated_words
from fleetsift.llm.suffix_dedup import remove_repeated_bytes
from fleetsift.llm.token_store import read_token_store, write_token_store


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-grams seen in earlier documents, returning word counts and a digest of each remaining text."""
    deduplicated = remove_repeated_words(read_documents(spark, data_dir), window=13)
    normalized_text = F.trim(F.regexp_replace("text", r"\s{2,}+|[\x09-\x0D]", " "))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that match a benchmark 10-gram or a whole shorter item, and summarize those items."""
    matches = remove_benchmark_passages(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir), min_length=10
    )
    item_ids = F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ",")
    return matches.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using three-word shingles and a similarity threshold of 0.85."""
    return group_near_duplicates(
        read_documents(spark, data_dir), shingle_words=3, threshold=0.85
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts by kind and a digest of `is_certain` spans, and all spans as `kind:start:end`."""

    def filter_spans_by_kind(spans: Column, kind: str) -> Column:
        return F.filter(spans, lambda span: span["kind"] == kind)

    def format_spans(spans: Column) -> Column:
        by_kind = F.concat(*(filter_spans_by_kind(spans, kind) for kind in PII_KINDS))
        return F.array_join(
            F.transform(
                by_kind, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    docs = read_documents(spark, data_dir)
    redacted = redact_personal_data(docs, fit_pii_model(generate_corpus_examples(docs)))
    certain_spans = F.filter("spans", lambda span: span["is_certain"])
    return redacted.select(
        "doc_id",
        *(
            F.size(filter_spans_by_kind(certain_spans, kind))
            .cast("long")
            .alias(f"n_{kind}")
            for kind in PII_KINDS
        ),
        F.sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate three-line windows, returning line counts and a digest of each remaining text."""
    deduplicated = remove_repeated_lines(read_documents(spark, data_dir), window=3)
    summary_columns = F.size("spans").cast("long").alias("n_spans"), F.sha2(
        "text", 256
    ).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_lines", "n_removed", *summary_columns)


def token_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus as a token store and summarize each document from the written files."""
    return write_and_summarize_token_store(read_documents(spark, data_dir), output_dir)


def write_and_summarize_token_store(
    docs: DataFrame, output_dir: str | None = None, tokenizer_file: str | None = None
) -> DataFrame:
    """Write a token store and read back each row's `doc_id`, `start`, `n_tokens` and the CRC-32 of its 32-bit ids.

    The tokenizer defaults to the 50,000-token byte-level BPE in `TOKENIZER_DIR`.
    """
    store_dir = resolve_job_dir(docs.sparkSession, output_dir)
    write_token_store(
        docs,
        store_dir,
        tokenizer_file
        or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"),
    )
    stored = read_token_store(docs.sparkSession, store_dir, packed=True)
    return stored.selectExpr(
        "doc_id",
        "start",
        "octet_length(ids) div 4 AS n_tokens",
        "crc32(ids) AS ids_crc32",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the standard mix."""
    mixed = standard_mix(read_documents(spark, data_dir))
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return mixed.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def standard_mix(docs: DataFrame) -> DataFrame:
    """Mix sources to 150% of the corpus size with round-robin weights 3, 1, 2 and at most two copies per document."""
    return mix_sources(
        docs, assign_round_robin_weights(docs, (3, 1, 2)), volume=1.5, max_repeats=2
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove matches of 50+ bytes with earlier documents, returning byte counts and a digest of each remainder."""
    deduplicated = remove_repeated_bytes(read_documents(spark, data_dir), min_length=50)
    summary_columns = F.size("spans").cast("long").alias("n_spans"), F.sha2(
        "content", 256
    ).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_bytes", "n_removed", *summary_columns)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability, with one seventh of the documents held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scores = score_documents(read_documents(spark, data_dir), learn_from=~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's counts, its distances from its language's reference, and whether it passes."""
    return evaluate_quality(read_documents(spark, data_dir))


def ranked_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 documents for each benchmark item, ranked by BM25 with k1 = 0.8 and b = 0.75."""
    index = build_index(
        read_documents(spark, data_dir), Bm25(k1_tenths=8, b_percent=75)
    )
    return search(index, read_benchmark(spark, data_dir), top=10)


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top 2,000 collocations, with counts of the phrase (a), parts (l, r) and all words (n)."""
    collocations = mine_collocations(
        read_documents(spark, data_dir),
        longest=4,
        min_count=30,
        contained_percent=80,
        top=2000,
    )
    counts = "count AS a", "left_count AS l", "right_count AS r", "n_words AS n"
    return collocations.selectExpr("lang", "rank", "phrase", *counts, "score")
