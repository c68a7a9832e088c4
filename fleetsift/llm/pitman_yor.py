"""A hierarchical Pitman-Yor bigram model (Teh, ACL 2006) and a distributed Gibbs sampler for it.

In Chinese restaurant process terms, each context word has a restaurant whose customers are the tokens that follow it.
Each of its tables is a customer in the parent restaurant shared by all contexts. The parent's base distribution is
uniform over the vocabulary plus one unknown word.

Dishes (word types) are coupled only through per-word totals. They are conditionally independent given two auxiliary
gamma variables per word: its restaurant's new-table rate (`readiness`) and its `weight` in the parent. A sweep therefore
has two data-parallel steps: buckets resample their bigrams' table counts, then word shards resample the parent's table
counts and the auxiliary variables. Each random draw is keyed by the seed, the sweep and its word or bigram, so it
doesn't depend on the number of buckets.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetsift.cluster import materialize
from fleetsift.llm import mail
from fleetsift.llm.arrays import columns, encode
from fleetsift.llm.bigrams import BIGRAM_SCHEMA, MENTION_SCHEMA, Dealer
from fleetsift.llm.draws import Draws
from fleetsift.llm.seating import sample_table_counts

# The table count for each bigram in a bucket.
TABLE_COUNT_SCHEMA = pa.schema({"tables": pa.int64()})

# Per-word table counts: tables serving the word across context restaurants, and tables in the word's own restaurant.
_TOTALS_SCHEMA = pa.schema(
    {"word": pa.int64(), "served": pa.int64(), "tables": pa.int64()}
)
# The same totals over singleton bigrams, which are constant across sweeps, plus the word's count.
_REPEATED_WORD_SCHEMA = _TOTALS_SCHEMA.append(pa.field("count", pa.int64()))
_LISTING_SCHEMA = pa.schema({"place": pa.int32(), "sender": pa.int32()})
_VARIABLES_SCHEMA = pa.schema(
    {"word": pa.int64(), "readiness": pa.float32(), "weight": pa.float32()}
)
_WORD_SEATING_SCHEMA = pa.schema(
    {"tables": pa.int64(), "served": pa.int64(), "parent_tables": pa.int64()}
)
_TINY = np.finfo(np.float32).tiny
# Random stream ids, one for each quantity sampled in a sweep.
_SEATING, _PARENT_READINESS, _PARENT_SEATING, _READINESS, _WEIGHT, _REMAINING_WEIGHT = (
    range(6)
)


@dataclass(frozen=True)
class PitmanYor:
    """Hyperparameters of the context and parent restaurants, and the number of burn-in and sampling sweeps."""

    discount: float = 0.85
    strength: float = 10.0
    parent_discount: float = 0.7
    parent_strength: float = 10.0
    burn_in: int = 3
    samples: int = 3
    seed: int = 42

    def __post_init__(self) -> None:
        if not (0 < self.discount < 1 and 0 < self.parent_discount < 1):
            raise ValueError("Discounts must lie between 0 and 1.")
        if (
            min(self.strength, self.parent_strength, self.samples) <= 0
            or self.burn_in < 0
        ):
            raise ValueError(
                "Strengths and the number of samples must be positive, and the burn-in not negative."
            )

    def draws(self, sweep: int, stream_id: int, *words: np.ndarray) -> Draws:
        """Return the random streams for a sweep and stream id: one per word or bigram, or just one if none are given."""
        return Draws.seeded(self.seed).fork(sweep, stream_id, *words)

    @property
    def word_schema(self) -> pa.Schema:
        """Schema of the per-word statistics used for prediction: the word's count and its table counts in each sample."""
        sample_fields = (
            field.with_name(f"{field.name}{n}")
            for n in range(self.samples)
            for field in _WORD_SEATING_SCHEMA
        )
        return pa.schema([("word", pa.int64()), ("count", pa.int64()), *sample_fields])


@dataclass(frozen=True)
class ParentRestaurant:
    """Totals for the parent restaurant. `base` is the new-table mass added to each word's own weight."""

    customers: float
    tables: float
    base: float
    weight: float


@dataclass(frozen=True)
class SeatingSamples:
    """Seating samples retained after burn-in, as `PAYLOAD_SCHEMA` rows keyed by the buckets that need them.

    `tables` (bigram table counts) and `parents` have one entry per sample. Word statistics use the model's
    `word_schema`; `common_words` are not specific to any bucket.
    """

    tables: list[DataFrame]
    parents: list[ParentRestaurant]
    rare_words: DataFrame
    common_words: DataFrame


class GibbsSampler:
    """Samples seatings for the output of `count_bigrams`. Singleton words have table counts of 1 and aren't sampled."""

    def __init__(
        self, counts_df: DataFrame, partitioner: Dealer, model: PitmanYor
    ) -> None:
        self._dealer, self._model = partitioner, model
        self._bigrams = mail.filter_by_kind(counts_df, "bigrams")
        self._mentions = partitioner.to_shards(MENTION_SCHEMA).deliver(
            mail.filter_by_kind(counts_df, "mentions")
        )
        vocabulary_df = materialize(
            mail.apply_per_bucket(_collect_vocabulary, mentions=self._mentions)
        )
        self._words = mail.filter_by_kind(vocabulary_df, "words")
        self._listings = mail.filter_by_kind(vocabulary_df, "listings")
        self.tokens, self.distinct_tokens, self._seen_once = map(
            int, mail.sum_message_stats(vocabulary_df, "words", 3)
        )

    def run(self) -> SeatingSamples:
        """Initialize with one table per customer, run the Gibbs sweeps and return the samples after burn-in."""
        shards_df, parent = self._reseat_parent(
            self._words.limit(0), self.distinct_tokens, sweep=0
        )
        samples = []
        for sweep in range(1, self._model.burn_in + self._model.samples + 1):
            buckets_df = self._reseat_contexts(
                mail.filter_by_kind(shards_df, "variables"), parent, sweep
            )
            shards_df, parent = self._reseat_parent(
                mail.filter_by_kind(buckets_df, "totals"), parent.tables, sweep
            )
            samples.append(
                (
                    mail.filter_by_kind(buckets_df, "tables"),
                    parent,
                    mail.filter_by_kind(shards_df, "seating"),
                )
            )
        table_count_dfs, parents, seating_dfs = map(
            list, zip(*samples[self._model.burn_in :])
        )
        word_stats_df = self._describe_words(seating_dfs)
        rare_words_df = self._dealer.to_buckets(self._model.word_schema).deliver(
            mail.filter_by_kind(word_stats_df, "rare")
        )
        return SeatingSamples(
            table_count_dfs,
            parents,
            rare_words_df,
            mail.filter_by_kind(word_stats_df, "common"),
        )

    def _base_weight(self, parent_tables: float) -> float:
        return (
            self._model.parent_strength + self._model.parent_discount * parent_tables
        ) / (self.distinct_tokens + 1)

    def _reseat_contexts(
        self, variables_df: DataFrame, parent: ParentRestaurant, sweep: int
    ) -> DataFrame:
        """Resample bigram table counts. Each bucket keeps its `tables` and sends per-word `totals` to the shards."""
        model = self._model
        route = self._dealer.to_shards(_TOTALS_SCHEMA)

        def resample_bucket(inbox: mail.BucketPayloads) -> Iterator[pa.RecordBatch]:
            contexts, words, counts = columns(
                inbox.open("bigrams", BIGRAM_SCHEMA), *BIGRAM_SCHEMA.names
            )
            known_words, table_rates, weights = columns(
                inbox.open("variables", _VARIABLES_SCHEMA), *_VARIABLES_SCHEMA.names
            )
            is_repeated = counts > 1
            table_counts = counts.copy()
            word_lookup = pd.Index(known_words)
            context_indices = word_lookup.get_indexer(contexts[is_repeated])
            word_indices = word_lookup.get_indexer(words[is_repeated])
            new_table_weights = (
                table_rates[context_indices].astype(float)
                * weights[word_indices]
                / parent.weight
            )
            rng = model.draws(
                sweep, _SEATING, contexts[is_repeated], words[is_repeated]
            )
            table_counts[is_repeated] = sampled_counts = sample_table_counts(
                counts[is_repeated], new_table_weights, model.discount, rng
            )
            yield mail.to_local_message(
                "tables",
                inbox.bucket,
                pa.record_batch([table_counts], schema=TABLE_COUNT_SCHEMA),
            )
            totals = [
                known_words,
                *(
                    np.bincount(indices, sampled_counts, len(known_words))
                    for indices in (word_indices, context_indices)
                ),
            ]
            yield mail.to_messages(
                "totals", route.pack(totals, route.bucket_of(known_words))
            )

        variables_df = self._dealer.to_buckets(_VARIABLES_SCHEMA).deliver(variables_df)
        return materialize(
            mail.apply_per_bucket(
                resample_bucket, bigrams=self._bigrams, variables=variables_df
            )
        )

    def _reseat_parent(
        self, totals_df: DataFrame, parent_tables: float, sweep: int
    ) -> tuple[DataFrame, ParentRestaurant]:
        """Resample the parent restaurant. Each shard keeps its `seating` and sends new `variables` to the buckets."""
        model = self._model
        base_weight = self._base_weight(parent_tables)
        route = self._dealer.to_buckets(_VARIABLES_SCHEMA)
        gamma_shape = model.parent_strength / model.parent_discount + parent_tables
        new_table_weight = (
            model.parent_discount
            * model.draws(sweep, _PARENT_READINESS).gamma(gamma_shape)
            / (self.distinct_tokens + 1)
        )

        def resample_shard(inbox: mail.BucketPayloads) -> Iterator[pa.RecordBatch]:
            words, parent_customers, table_counts, counts = columns(
                inbox.open("words", _REPEATED_WORD_SCHEMA), *_REPEATED_WORD_SCHEMA.names
            )
            if sweep:
                received_words, *partial_totals = columns(
                    inbox.open("totals", _TOTALS_SCHEMA), *_TOTALS_SCHEMA.names
                )
                word_indices = pd.Index(words).get_indexer(received_words)
                parent_customers, table_counts = np.add(
                    (parent_customers, table_counts),
                    [
                        _sum_by_group(word_indices, values, len(words))
                        for values in partial_totals
                    ],
                )
            else:
                parent_customers = table_counts = counts
            rngs = {
                stream_id: model.draws(sweep, stream_id, words)
                for stream_id in (_PARENT_SEATING, _READINESS, _WEIGHT)
            }
            parent_table_counts = sample_table_counts(
                parent_customers,
                np.full(len(words), new_table_weight),
                model.parent_discount,
                rngs[_PARENT_SEATING],
            )
            table_rates = model.discount * rngs[_READINESS].gamma(
                model.strength / model.discount + table_counts
            )
            weights = rngs[_WEIGHT].gamma(
                parent_customers
                - model.parent_discount * parent_table_counts
                + base_weight
            )

            seating = pa.record_batch(
                [table_counts, parent_customers, parent_table_counts],
                schema=_WORD_SEATING_SCHEMA,
            )
            yield mail.to_local_message(
                "seating",
                inbox.bucket,
                seating,
                [parent_customers.sum(), parent_table_counts.sum(), weights.sum()],
            )
            word_indices, senders = columns(
                inbox.open("listings", _LISTING_SCHEMA), *_LISTING_SCHEMA.names
            )
            variables = (
                values.astype(np.float32).clip(_TINY)[word_indices]
                for values in (table_rates, weights)
            )
            yield mail.to_messages(
                "variables", route.pack([words[word_indices], *variables], senders)
            )

        totals_df = self._dealer.to_shards(_TOTALS_SCHEMA).deliver(totals_df)
        shards_df = materialize(
            mail.apply_per_bucket(
                resample_shard,
                words=self._words,
                listings=self._listings,
                totals=totals_df,
            )
        )
        total_customers, total_tables, total_weight = mail.sum_message_stats(
            shards_df, "seating", 3
        )
        remaining_shape = (
            self._seen_once * (1 - model.parent_discount + base_weight) + base_weight
        )
        total_weight += (
            model.draws(sweep, _REMAINING_WEIGHT).gamma(remaining_shape).item()
        )
        total_tables += self._seen_once
        return shards_df, ParentRestaurant(
            total_customers + self._seen_once,
            total_tables,
            self._base_weight(total_tables),
            total_weight,
        )

    def _describe_words(self, seating_dfs: list[DataFrame]) -> DataFrame:
        """Build per-word statistics. Each shard keeps `common` words and sends `rare` ones to the buckets that use them."""
        route = self._dealer.to_buckets(self._model.word_schema)
        kinds = [f"seating{n}" for n in range(len(seating_dfs))]

        def build_word_stats(inbox: mail.BucketPayloads) -> Iterator[pa.RecordBatch]:
            mentioned_words, senders, counts = columns(
                inbox.open("mentions", MENTION_SCHEMA), "word", "sender", "count"
            )
            codes, words = encode(mentioned_words)
            words, counts = words.to_numpy(), _sum_by_group(codes, counts, len(words))
            word_stats = [words, counts]
            repeated_indices = _sorted_repeated_indices(words, counts)
            for kind in kinds:
                for sampled_counts in columns(
                    inbox.open(kind, _WORD_SEATING_SCHEMA), *_WORD_SEATING_SCHEMA.names
                ):
                    word_stats.append(counts.copy())
                    word_stats[-1][repeated_indices] = sampled_counts
            word_stats = pa.record_batch(word_stats, schema=route.schema)
            yield mail.to_local_message(
                "common", inbox.bucket, word_stats.filter(words >= 0)
            )
            is_known_rare = (mentioned_words < 0) & (counts[codes] > 0)
            yield mail.to_messages(
                "rare",
                route.pack(
                    word_stats.take(codes[is_known_rare]).columns,
                    senders[is_known_rare],
                ),
            )

        return materialize(
            mail.apply_per_bucket(
                build_word_stats,
                mentions=self._mentions,
                **dict(zip(kinds, seating_dfs)),
            )
        )


def _collect_vocabulary(inbox: mail.BucketPayloads) -> Iterator[pa.RecordBatch]:
    """Yield a shard's repeated `words`, and `listings` mapping each word to the buckets whose seating depends on it."""
    mentioned_words, senders, *partial_totals, in_repeated_bigram = columns(
        inbox.open("mentions", MENTION_SCHEMA), *MENTION_SCHEMA.names
    )
    codes, words = encode(mentioned_words)
    words, (counts, parent_customers, table_counts) = words.to_numpy(), (
        _sum_by_group(codes, values, len(words)) for values in partial_totals
    )
    repeated_indices = _sorted_repeated_indices(words, counts)
    index_by_code = np.zeros(len(words), np.int32)
    index_by_code[repeated_indices] = np.arange(len(repeated_indices))
    word_stats = pa.record_batch(
        [words, parent_customers, table_counts, counts], schema=_REPEATED_WORD_SCHEMA
    ).take(repeated_indices)
    yield mail.to_local_message(
        "words",
        inbox.bucket,
        word_stats,
        [counts.sum(), np.sum(counts > 0), np.sum(counts == 1)],
    )
    word_buckets = pa.record_batch(
        [index_by_code[codes[in_repeated_bigram]], senders[in_repeated_bigram]],
        schema=_LISTING_SCHEMA,
    )
    yield mail.to_local_message("listings", inbox.bucket, word_buckets)


def _sorted_repeated_indices(words: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the indices of words seen at least twice, sorted by word so the ordering is independent of input order."""
    repeated_indices = np.flatnonzero(counts > 1)
    return repeated_indices[np.argsort(words[repeated_indices])]


def _sum_by_group(
    group_ids: np.ndarray, values: np.ndarray, num_groups: int
) -> np.ndarray:
    return np.bincount(group_ids, values, num_groups).astype(np.int64)
