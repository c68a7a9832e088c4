"""Pipeline stages. Each runs an operator on the previous stage's output and applies the result to the documents.

Every stage processes texts of any length without truncation and returns an empty DataFrame for empty input. All stages
except `write_tokens` preserve the input columns, regardless of their names, and accept nulls in any of them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetsift.llm.corpus import (
    unique_column_name,
    join_by_id,
    deduplicate_by_id,
    read_benchmark,
)
from fleetsift.llm.decontamination import find_benchmark_passages
from fleetsift.llm.near_dedup import group_near_duplicates
from fleetsift.llm.quality import evaluate_quality
from fleetsift.llm.queries import standard_mix, write_and_summarize_token_store


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that pass the quality rules, with all their columns.

    Rows with a null or empty text or a null id are dropped. Rows are deduplicated by id.
    """
    return _drop_rejected(docs, evaluate_quality(docs).filter("not kept"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group (similarity 0.8 on five-word shingles).

    Texts without words never match and are kept. Rows with a null id are dropped, and the rest are deduplicated by id.
    """
    return _drop_rejected(
        docs,
        group_near_duplicates(docs, shingle_words=5, threshold=0.8).filter("not kept"),
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage.

    The entire document is dropped because the answer often appears near the question. Texts without words never match
    and are kept. Rows with a null id are dropped, and the rest are deduplicated by id.
    """
    return _drop_rejected(
        docs, find_benchmark_passages(docs, read_benchmark(spark, data_dir))
    )


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample documents using the standard mix, emitting zero, one or two copies of each with the original id.

    A null source is treated as a separate source. Texts without words are sampled normally but do not count towards a
    source's size. Rows with a null id are dropped, and the rest are deduplicated by id before sampling.
    """
    copies_col = unique_column_name(docs, "copies")
    copy_counts = (
        standard_mix(docs)
        .filter("copies > 0")
        .select("doc_id", F.col("copies").alias(copies_col))
    )
    sampled_docs = join_by_id(deduplicate_by_id(docs), copy_counts, "inner")
    return _select_doc_columns(
        docs,
        sampled_docs.withColumn(
            copies_col, F.explode(F.sequence(F.lit(1), copies_col))
        ),
    )


def write_tokens(
    spark: SparkSession, docs: DataFrame, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every row with a non-null id to a token store, including duplicates, and return a summary of the store.

    A null or empty text is stored as just the end-of-text token id.
    """
    return write_and_summarize_token_store(docs, output_dir)


def _drop_rejected(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    return _select_doc_columns(
        docs,
        join_by_id(deduplicate_by_id(docs), rejected.select("doc_id"), "left_anti"),
    )


def _select_doc_columns(docs: DataFrame, df: DataFrame) -> DataFrame:
    return df.select(*(f"`{name.replace('`', '``')}`" for name in docs.columns))
