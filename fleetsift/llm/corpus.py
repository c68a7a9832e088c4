"""DataFrame helpers for reading the corpus, deduplicating it by id, and joining per-document results to it."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetsift.bucketing import BucketLayout
from fleetsift.cluster import fits_broadcast, materialize, default_partition_count

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_HASH_RANGE = 1 << 40


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: `doc_id`, `text`, `lang`, `source` and any additional columns."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items that must be excluded from the training data: `item_id`, `text`."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def read_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all conversation turns: `conv_id`, `turn`, `role`, `text`."""
    return spark.read.parquet(f"{data_dir}/conversations.parquet")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it doesn't collide with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep the row with the greatest text per non-null `doc_id`, breaking ties by the greatest row cast to a string.

    The ids are checked first, so a corpus without duplicate ids is not shuffled.
    """
    docs = docs.filter(F.col("doc_id").isNotNull())
    if docs.select("doc_id").groupBy("doc_id").count().filter("count > 1").isEmpty():
        return docs
    rank_col = unique_column_name(docs, "rank")
    window = Window.partitionBy("doc_id").orderBy(F.desc("text"), F.desc(rank_col))
    with_tiebreaker = docs.withColumn(rank_col, F.struct("*").cast("string"))
    return (
        with_tiebreaker.withColumn(rank_col, F.row_number().over(window))
        .filter(F.col(rank_col) == 1)
        .drop(rank_col)
    )


def select_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select `doc_id`, `text` (empty if null) and any extra columns from the rows with a non-null id."""
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    return docs.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"), text, *extra_cols
    )


def select_unique_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Deduplicate by `doc_id`, then apply `select_texts`."""
    return select_texts(deduplicate_by_id(docs), *extra_cols)


def text_bytes(texts: DataFrame) -> int:
    """Return the total size of the `text` column in UTF-8 bytes."""
    return texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def sample_by_id(texts: DataFrame, fraction: float) -> DataFrame:
    """Sample a fraction of the documents by id hash, so the sample is deterministic across runs and retries."""
    return texts.filter(
        F.pmod(F.xxhash64("doc_id"), F.lit(_HASH_RANGE)) < fraction * _HASH_RANGE
    )


def join_by_id(docs: DataFrame, attributes: DataFrame, how: str) -> DataFrame:
    """Materialize `attributes` and join on `doc_id`, broadcasting them if small enough to avoid shuffling the texts."""
    attributes = materialize(attributes)
    return docs.join(
        F.broadcast(attributes) if fits_broadcast(attributes) else attributes,
        "doc_id",
        how,
    )


class BucketedTexts:
    """The output of `select_unique_texts`, bucketed by input split so that the texts are never shuffled.

    Each task writes its own split to a bucket. Per-document attributes look up their split using only the `doc_id` and
    `split` columns, and are repartitioned to match. The plan is the same at any scale and never relies on a broadcast.
    """

    def __init__(self, docs: DataFrame) -> None:
        self._layout = BucketLayout(
            default_partition_count(docs.sparkSession), ["split"], in_place=True
        )
        self._stored = self._layout.materialize(
            select_unique_texts(docs).withColumn("split", F.spark_partition_id())
        )
        self.texts = self._stored.drop("split")

    def with_fact(self, attributes: DataFrame, col_name: str) -> DataFrame:
        """Return `doc_id`, `text` and `col_name` (null if unmatched). `attributes` must be unique by `doc_id`."""
        with_split = attributes.select("doc_id", col_name).join(
            self._stored.drop("text").hint("merge"), "doc_id"
        )
        sides = self._stored, with_split.repartition(self._layout.count, "split")
        texts, attributes = (
            side.withColumnRenamed("split", "bucket") for side in sides
        )
        # A join would shuffle both sides by all join keys. A co-partitioned union keeps the partitioning for the window.
        combined = texts.unionByName(attributes, allowMissingColumns=True)
        value = F.first(col_name, ignorenulls=True).over(
            Window.partitionBy("bucket", "doc_id")
        )
        return combined.select("doc_id", "text", value.alias(col_name)).filter(
            "text is not null"
        )
