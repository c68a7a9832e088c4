"""Score documents with a hierarchical Pitman-Yor language model that is trained on the corpus itself."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from fleetsift.cluster import discarding_intermediates, materialize
from fleetsift.llm import mail
from fleetsift.llm.arrays import columns, encode, mix_hash64
from fleetsift.llm.bigrams import BIGRAM_SCHEMA, Dealer, count_bigrams
from fleetsift.llm.corpus import select_unique_texts
from fleetsift.llm.parcels import PAYLOAD_SCHEMA, BucketExchange, deserialize_records
from fleetsift.llm.pitman_yor import (
    TABLE_COUNT_SCHEMA,
    GibbsSampler,
    ParentRestaurant,
    PitmanYor,
)
from fleetsift.llm.texts import chunks

_TOKEN_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "is_training": pa.bool_(),
        "context": pa.int64(),
        "word": pa.int64(),
    }
)
_SCORE_SUMS_SCHEMA = pa.schema(
    dict.fromkeys(("doc_id", "n_tokens", "n_known", "base_score", "score"), pa.int64())
)
# Log probabilities are summed as integer multiples of this unit, so the total doesn't depend on row order.
_FIXED_POINT_UNIT = 2.0**-32


def score_documents(
    docs: DataFrame,
    learn_from: Column,
    model: PitmanYor = PitmanYor(),
    bucket_tokens: int = 1 << 20,
) -> DataFrame:
    """Train a bigram model on the documents for which `learn_from` is true, and score all documents with it.

    Text is split on ASCII whitespace, ASCII-lowercased, and terminated with an end token. The model is not pruned: it
    is partitioned into buckets of about `bucket_tokens` tokens, and each token is shuffled to its bucket for scoring.
    Probabilities are averaged over the retained Gibbs samples. Results depend on the data and model, not on bucketing.

    Null or empty text yields only the end token. Without any training text, every token is out of vocabulary and has
    probability 1. Rows with a null id are dropped, and the rest are deduplicated by id.

    Returns one row per document: `doc_id`, `n_tokens`, `n_known` (seen in training), `train_tokens` (corpus-wide), the
    log10 probability under add-one unigrams as `base_score` and under the model as `score`, and `perplexity`.
    """
    spark = docs.sparkSession
    texts = select_unique_texts(
        docs, F.coalesce(learn_from, F.lit(False)).alias("is_training")
    )
    partitioner = Dealer.survey(texts, bucket_tokens)
    with discarding_intermediates(spark):
        bigram_counts = count_bigrams(texts, partitioner)
        sampler = GibbsSampler(bigram_counts, partitioner, model)
        samples = sampler.run()
        # Broadcast the common words, whose number is bounded. Shuffle rare words only to the buckets that need them.
        common_words = deserialize_records(
            samples.common_words.toArrow()["parcel"], model.word_schema
        )
        common_stats = np.zeros(
            (len(partitioner.common_hashes.value) + 1, common_words.num_columns - 1)
        )
        common_stats[common_words["word"].to_numpy()] = _build_word_stats(common_words)
        partitions = _Parts.of(bigram_counts, partitioner.buckets)
        model_dfs = {
            "bigrams": mail.filter_by_kind(bigram_counts, "bigrams"),
            "words": samples.rare_words,
        }
        model_dfs |= {f"tables{i}": tables for i, tables in enumerate(samples.tables)}
        labelled = reduce(
            DataFrame.union,
            (df.withColumn("kind", F.lit(kind)) for kind, df in model_dfs.items()),
        )
        model_payloads = materialize(
            partitions.copy_to_each(labelled), outlive_block=True
        )
    add_one_total = sampler.tokens + sampler.distinct_tokens + 1
    scorer = _TokenScorer(
        model,
        samples.parents,
        spark.sparkContext.broadcast(common_stats),
        add_one_total,
    )
    token_exchange = BucketExchange(_TOKEN_SCHEMA, partitions.count)
    score_exchange = partitioner.to_buckets(_SCORE_SUMS_SCHEMA)

    def partition_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            lengths, codes, vocabulary = partitioner.tokens(batch["text"])
            doc_ids, is_training = (
                np.repeat(column, lengths)
                for column in columns(batch, "doc_id", "is_training")
            )
            contexts = np.roll(words := vocabulary[codes], 1)
            partition_ids = partitions.choose(
                partitioner.bucket_of(contexts, words), doc_ids
            )
            yield token_exchange.pack(
                [doc_ids, is_training, contexts, words], partition_ids
            )

    def score_bucket(payloads: mail.BucketPayloads) -> Iterator[pa.RecordBatch]:
        partial_sums = scorer.score(payloads)
        yield score_exchange.pack(
            partial_sums, score_exchange.bucket_of(partial_sums["doc_id"].to_numpy())
        )

    def merge_partial_sums(payloads: pa.Table) -> pa.Table:
        by_document = deserialize_records(
            payloads["parcel"], _SCORE_SUMS_SCHEMA
        ).group_by("doc_id", use_threads=False)
        return by_document.aggregate(
            [(name, "sum") for name in _SCORE_SUMS_SCHEMA.names[1:]]
        ).rename_columns(_SCORE_SUMS_SCHEMA.names)

    partial_sums = token_exchange.in_waves(
        texts.mapInArrow(partition_tokens, PAYLOAD_SCHEMA),
        lambda tokens, **model_inputs: mail.apply_per_bucket(
            score_bucket, PAYLOAD_SCHEMA, tokens=tokens, **model_inputs
        ),
        **{kind: mail.filter_by_kind(model_payloads, kind) for kind in model_dfs},
    )
    totals = (
        score_exchange.deliver(partial_sums)
        .groupBy("bucket")
        .applyInArrow(merge_partial_sums, from_arrow_schema(_SCORE_SUMS_SCHEMA))
    )
    return totals.withColumns(
        {name: F.col(name) * _FIXED_POINT_UNIT for name in ("base_score", "score")}
    ).select(
        "doc_id",
        "n_tokens",
        "n_known",
        F.lit(sampler.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        F.pow(10, -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )


@dataclass(frozen=True)
class _Parts:
    """Splits skewed buckets into partitions by salting on document id. Extra partition ids follow the bucket ids."""

    # For each skewed bucket, the id of its first extra partition (`first`) and the number of extra ones (`further`).
    overfull: Broadcast
    count: int

    @classmethod
    def of(cls, bigram_counts: DataFrame, num_buckets: int) -> "_Parts":
        sizes = bigram_counts.where("kind = 'bigrams'").selectExpr(
            "bucket", "bigint(get(figures, 0)) - 1 AS further"
        )
        skewed = sizes.where("further > 0").toArrow().to_pandas().set_index("bucket")
        skewed["first"] = num_buckets + skewed["further"].cumsum() - skewed["further"]
        return cls(
            bigram_counts.sparkSession.sparkContext.broadcast(skewed),
            num_buckets + int(skewed["further"].sum()),
        )

    def choose(self, buckets: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
        """Return the partition id of each token."""
        skewed = self.overfull.value
        partition_ids = buckets.copy()
        row = skewed.index.get_indexer(buckets)
        num_extra, first_extra = (
            skewed[["further", "first"]].to_numpy()[row[row >= 0]].T
        )
        salt = mix_hash64(doc_ids[row >= 0]).view(np.int64) % (num_extra + 1)
        partition_ids[row >= 0] = np.where(
            salt < num_extra, first_extra + salt, buckets[row >= 0]
        )
        return partition_ids

    def copy_to_each(self, payloads: DataFrame) -> DataFrame:
        """Replicate each bucket's payloads to all of its partitions."""
        skewed = payloads.sparkSession.createDataFrame(
            pa.table(self.overfull.value.reset_index())
        )
        extra_id = F.explode(F.sequence("first", F.col("first") + F.col("further") - 1))
        return payloads.union(
            payloads.join(skewed, "bucket")
            .withColumn("bucket", extra_id)
            .select(*payloads.columns)
        )


@dataclass(frozen=True)
class _TokenScorer:
    """Scores the tokens of a bucket."""

    model: PitmanYor
    parents: list[ParentRestaurant]
    common_words: Broadcast
    add_one_total: int

    def score(self, payloads: mail.BucketPayloads) -> pa.Table:
        """Return per-document partial sums of the token counts and scores in this bucket."""
        doc_ids, is_training, contexts, words = columns(
            payloads.open("tokens", _TOKEN_SCHEMA), *_TOKEN_SCHEMA.names
        )
        stored_bigrams = payloads.open("bigrams", BIGRAM_SCHEMA)
        rare_words = payloads.open("words", self.model.word_schema)
        common_stats = self.common_words.value
        rare_index = pd.Index(rare_words["word"].to_numpy())
        # Row layout: common words, one row of zeros for out-of-vocabulary words, then rare words.
        word_stats = np.vstack(
            (
                common_stats,
                np.zeros(common_stats.shape[1]),
                _build_word_stats(rare_words),
            )
        )

        def lookup_rows(words: np.ndarray) -> np.ndarray:
            rows = words.copy()
            rare_positions = np.flatnonzero(words < 0)
            rows[rare_positions] = (
                len(common_stats) + 1 + rare_index.get_indexer(words[rare_positions])
            )
            return rows

        def build_keys(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
            return lookup_rows(contexts) * len(word_stats) + lookup_rows(words)

        bigram_idx, keys = encode(
            np.concatenate(
                (
                    build_keys(*columns(stored_bigrams, "context", "word")),
                    build_keys(contexts, words),
                )
            )
        )
        bigram_idx, (context, word) = bigram_idx[len(stored_bigrams) :], np.divmod(
            keys.to_numpy(), len(word_stats)
        )
        counts = np.bincount(bigram_idx[is_training], minlength=len(keys)).astype(float)
        counts[: len(stored_bigrams)] = stored_bigrams["count"].to_numpy()
        mean_tables = counts.copy()
        table_counts = [
            payloads.open(f"tables{i}", TABLE_COUNT_SCHEMA)["tables"].to_numpy()
            for i in range(self.model.samples)
        ]
        mean_tables[: len(stored_bigrams)] = np.mean(table_counts, axis=0)

        scores = _to_fixed_point_log(
            self._mean_probability(word_stats, context, word, counts, mean_tables)
        )
        base_scores = _to_fixed_point_log((word_stats[:, 0] + 1) / self.add_one_total)
        is_known = word_stats[:, 0] > 0
        word = word[bigram_idx]
        doc_idx, unique_doc_ids = encode(doc_ids)
        sums = np.zeros((4, len(unique_doc_ids)), np.int64)
        for total, values in zip(
            sums,
            (1, is_known[word].astype(np.int64), base_scores[word], scores[bigram_idx]),
        ):
            np.add.at(total, doc_idx, values)
        return pa.table([unique_doc_ids, *sums], schema=_SCORE_SUMS_SCHEMA)

    def _mean_probability(
        self,
        word_stats: np.ndarray,
        context: np.ndarray,
        word: np.ndarray,
        counts: np.ndarray,
        mean_tables: np.ndarray,
    ) -> np.ndarray:
        """Return the mean P(word | context), summing the Chinese restaurant process's existing- and new-table terms."""
        model = self.model
        weight = counts - model.discount * mean_tables
        for parent, sample_stats in zip(
            self.parents, np.split(word_stats[:, 1:].T, model.samples)
        ):
            tables, parent_counts, parent_tables = sample_stats
            discounted_counts = parent_counts - model.parent_discount * parent_tables
            parent_prob = (discounted_counts + parent.base) / (
                model.parent_strength + parent.customers
            )
            weight += (model.strength + model.discount * tables)[context] * (
                parent_prob / model.samples
            )[word]
        return weight / (model.strength + word_stats[:, 0])[context]


def _build_word_stats(words: pa.Table) -> np.ndarray:
    """Build a matrix with one row per word, holding its count and per-sample seating statistics."""
    return np.column_stack(columns(words, *words.column_names[1:]))


def _to_fixed_point_log(probabilities: np.ndarray) -> np.ndarray:
    return np.rint(np.log10(probabilities) / _FIXED_POINT_UNIT).astype(np.int64)
