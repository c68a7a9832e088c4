"""Tests for Pitman-Yor sampling and scoring against a sequential Gibbs sampler and direct token counts."""

import math
from collections import Counter, defaultdict
from itertools import pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetsift.llm import bigrams, parcels
from fleetsift.llm.draws import Draws
from fleetsift.llm.language_model import score_documents
from fleetsift.llm.pitman_yor import PitmanYor
from fleetsift.llm.seating import sample_table_counts
from fleetsift.llm.stirling import log_stirling, log_stirling_at
from tests.llm.corpora import (
    collect_by_id,
    generate_overlapping_texts,
    generate_text,
    table,
    make_dirty_docs,
)

FAST_MODEL = PitmanYor(burn_in=0, samples=2)


def tokenize(text):
    return [*(text or "").encode().lower().split(), None]


def sources(count):
    return Draws.seeded(9).fork(np.arange(count))


class ReferenceRestaurant:
    """Chinese restaurant process that tracks every table size and adds or removes one customer at a time."""

    def __init__(self, discount, strength, parent, rng, vocab_size=None):
        self.discount = discount
        self.strength = strength
        self.parent = parent
        self.random = rng
        self.dishes = vocab_size
        self.sizes = defaultdict(list)
        self.customers = 0
        self.tables = 0

    def weights(self, word):
        base_prob = self.parent.chance(word) if self.parent else 1 / self.dishes
        new_table_weight = (self.strength + self.discount * self.tables) * base_prob
        return [*(size - self.discount for size in self.sizes[word]), new_table_weight]

    def chance(self, word):
        return sum(self.weights(word)) / (self.strength + self.customers)

    def move(self, word, delta):
        """Add a customer if `delta` is 1, or remove one if it is -1."""
        sizes = [*self.sizes[word], 0]
        sizes[
            self.random.choices(
                range(len(sizes)), self.weights(word) if delta > 0 else sizes
            )[0]
        ] += delta
        table_delta = np.count_nonzero(sizes) - len(self.sizes[word])
        self.sizes[word] = [size for size in sizes if size]
        self.customers, self.tables = self.customers + delta, self.tables + table_delta
        if table_delta and self.parent:
            self.parent.move(word, delta)


def reference_scores(texts, train_ids, model, sweeps=40):
    doc_bigrams = {
        doc_id: [*pairwise([None, *tokenize(text)])] for doc_id, text in texts.items()
    }
    train_bigrams = [pair for doc_id in train_ids for pair in doc_bigrams[doc_id]]
    rng = Random(0)
    probs = Counter()
    vocab_size = len({word for _, word in train_bigrams}) + 1
    parent = ReferenceRestaurant(
        model.parent_discount, model.parent_strength, None, rng, vocab_size
    )
    contexts = defaultdict(
        lambda: ReferenceRestaurant(model.discount, model.strength, parent, rng)
    )
    for sweep in range(2 * sweeps):
        for context, word in train_bigrams:
            for delta in (-1, 1) if sweep else (1,):
                contexts[context].move(word, delta)
        if sweep >= sweeps:
            probs.update(
                {
                    (c, w): contexts[c].chance(w) / sweeps
                    for pairs in doc_bigrams.values()
                    for c, w in pairs
                }
            )
    return {
        doc_id: sum(math.log10(probs[pair]) for pair in pairs)
        for doc_id, pairs in doc_bigrams.items()
    }


def test_scores_match_sequential_sampler_regardless_of_bucket_size(spark):
    rng = Random(2)
    model = PitmanYor(burn_in=3, samples=4)
    texts = {
        doc_id: generate_text(rng, 150, 60) + " stock phrase" * 15
        for doc_id in range(30)
    }
    score_dfs = (
        score_documents(table(spark, texts), F.col("doc_id") < 24, model, size)
        for size in (1 << 20, 700)
    )
    single_bucket, multi_bucket = (
        {doc_id: score for doc_id, (score,) in collect_by_id(df, "score").items()}
        for df in score_dfs
    )
    assert single_bucket == multi_bucket
    expected = reference_scores(texts, range(24), model)
    assert single_bucket == pytest.approx(expected, rel=0.01)
    assert sum(single_bucket.values()) == pytest.approx(
        sum(expected.values()), rel=0.003
    )


@pytest.mark.parametrize("shape", [0.3, 1, 40])
def test_gamma_samples_have_expected_mean_and_variance(shape):
    samples = sources(200_000).gamma(shape)
    assert [samples.mean(), samples.var()] == pytest.approx([shape, shape], rel=0.03)


def test_block_sampling_matches_sequential_gibbs_sampling():
    rng, table_sizes, histogram = Random(9), [6], Counter()
    for _ in range(40_000):
        table_sizes[rng.choices(range(len(table_sizes)), table_sizes)[0]] -= 1
        table_sizes = [size for size in table_sizes if size] + [0]
        table_sizes[
            rng.choices(
                range(len(table_sizes)),
                [size - 0.6 if size else 1.5 for size in table_sizes],
            )[0]
        ] += 1
        histogram[np.count_nonzero(table_sizes)] += 1
    samples = sample_table_counts(
        np.full(40_000, 6), np.full(40_000, 1.5), 0.6, sources(40_000)
    )
    assert np.bincount(samples)[1:] == pytest.approx(
        [histogram[count] for count in range(1, 7)], abs=800
    )


@pytest.mark.parametrize("discount", [0.02, 0.3, 0.7, 0.85, 0.99])
@pytest.mark.parametrize("customers", [257, 1500])
def test_integrated_stirling_numbers_match_recurrence(customers, discount):
    expected = log_stirling(customers, discount)[customers, 1:]
    actual = log_stirling_at(
        np.full(customers - 1, customers), np.arange(1, customers), discount
    )
    np.testing.assert_allclose(
        actual, [expected[:-1], np.diff(expected)], rtol=0, atol=1e-8
    )


@pytest.mark.parametrize("customers", [10**5, 10**9])
def test_stirling_numbers_for_large_counts_match_closed_form_at_discount_one_half(
    customers,
):
    table_counts = np.unique(np.geomspace(1, customers - 1, 300).astype(np.int64))
    _, log_ratios = log_stirling_at(
        np.full(len(table_counts), customers), table_counts, 0.5
    )
    expected_ratios = (
        4
        * (customers - table_counts)
        / table_counts
        / (2 * customers - table_counts - 1)
    )
    np.testing.assert_allclose(log_ratios, np.log(expected_ratios), atol=1e-5)


@pytest.mark.parametrize("pull", [1e-6, 0.5, 30, 130, 400, 20_000, 1e9])
def test_table_counts_for_many_customers_follow_exact_distribution(pull):
    log_weights = log_stirling(400, 0.85)[400, 1:] + np.arange(1, 401) * math.log(pull)
    exact_pmf = np.exp(log_weights - np.logaddexp.reduce(log_weights))
    samples = sample_table_counts(
        np.full(8000, 400), np.full(8000, pull), 0.85, sources(8000)
    )
    # Kolmogorov-Smirnov test: the distance between the CDFs exceeds this bound by chance 0.1% of the time.
    assert np.abs(
        (np.bincount(samples, minlength=401)[1:] / 8000 - exact_pmf).cumsum()
    ).max() < 1.95 / math.sqrt(8000)


@pytest.mark.parametrize("bucket_tokens", [1 << 20, 300])
def test_counts_and_base_scores(spark, monkeypatch, bucket_tokens):
    monkeypatch.setattr(bigrams, "_COMMON_WORDS", 30)
    monkeypatch.setattr(parcels, "_FAN_OUT", 7)
    texts = generate_overlapping_texts(9) | {1000: "hot pair " * 5000}
    counts = Counter(
        token
        for doc_id, text in texts.items()
        if doc_id % 2 == 0
        for token in tokenize(text)
    )
    scores_df = score_documents(
        make_dirty_docs(table(spark, texts)),
        F.col("doc_id") % 2 == 0,
        FAST_MODEL,
        bucket_tokens,
    )
    actual = collect_by_id(
        scores_df, "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
    assert actual.keys() == texts.keys()
    for doc_id, (*stats, score) in actual.items():
        tokens = tokenize(texts[doc_id])
        base_score = sum(
            math.log10((counts[token] + 1) / (counts.total() + len(counts) + 1))
            for token in tokens
        )
        assert stats == [
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
            pytest.approx(base_score),
        ]
        assert -math.inf < score < 0


@pytest.mark.parametrize("bucket_tokens", [1 << 20, 8])
def test_probabilities_sum_to_one(spark, monkeypatch, bucket_tokens):
    monkeypatch.setattr(bigrams, "_COMMON_WORDS", 2)
    train_texts = ["a b a b a b c", "a a a b", "b c d", "", *["a b"] * 30]
    vocabulary = ["a", "b", "c", "d", "unseen"]
    eval_texts = [
        "",
        *vocabulary,
        *(f"{first} {second}" for first in vocabulary for second in vocabulary),
    ]
    docs_df = table(spark, enumerate(eval_texts + train_texts))
    scores = collect_by_id(
        score_documents(
            docs_df, F.col("doc_id") >= len(eval_texts), FAST_MODEL, bucket_tokens
        ),
        "score",
    )
    probs = {text: 10 ** scores[doc_id][0] for doc_id, text in enumerate(eval_texts)}
    # In a bigram model, appending a given word scales a text's probability by a factor that depends only on the previous word.
    factors = np.array(
        [
            [probs[f"{first} {second}"] / probs[first] for second in vocabulary]
            for first in vocabulary
        ]
    )
    continuations = np.linalg.solve(
        np.eye(len(vocabulary)) - factors, np.ones(len(vocabulary))
    )
    assert probs[""] + np.array(
        [probs[word] for word in vocabulary]
    ) @ continuations == pytest.approx(1)
    assert probs["a b"] > 10 * probs["b a"]


def test_all_tokens_are_unknown_without_training_data(spark):
    scores_df = score_documents(
        table(spark, {1: "a b"}),
        F.lit(None).cast("boolean"),
        PitmanYor(burn_in=0, samples=1),
    )
    assert collect_by_id(scores_df, "n_tokens", "n_known", "base_score", "score") == {
        1: (3, 0, 0.0, 0.0)
    }
