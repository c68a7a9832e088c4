"""Test the FM-index and collocation ranking against brute-force n-gram counts."""

import re
from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetsift.llm import collocations, parcels, phrase_counts, shorthand
from fleetsift.llm.collocations import mine_collocations
from fleetsift.llm.fm_index import LEFT, RIGHT, BidirectionalIndex
from tests.llm.corpora import (
    generate_overlapping_texts,
    generate_text,
    table,
    make_dirty_docs,
)


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 1, 2, 70_000])),
    st.lists(st.sampled_from([LEFT, RIGHT]), max_size=5),
)
def test_index_counts_all_ngrams_for_any_extension_order(words, directions):
    index = BidirectionalIndex(np.array([*words, 0]), len(directions) + 1)
    phrases = next(index.phrases())
    for length, direction in enumerate([*directions, None], 1):
        ngrams = (
            tuple(words[start : start + length])
            for start in range(len(words) - length + 1)
        )
        actual = sorted(zip(map(tuple, phrases.words.tolist()), phrases.counts))
        assert actual == sorted(
            Counter(ngram for ngram in ngrams if 0 not in ngram).items()
        )
        phrases = direction is not None and index.extend(phrases, direction)


def reference_collocations(texts: list[str | None], min_count: int) -> list[tuple]:
    clauses = [
        clause.split()
        for text in texts
        for clause in re.split(rb"[.,;:!?\n-\r]", (text or "").encode().lower())
    ]
    counts = Counter(
        tuple(words[i : i + n])
        for words in clauses
        for n in (1, 2, 3, 4)
        for i in range(len(words) - n + 1)
    )
    candidates = {
        phrase: count
        for phrase, count in counts.items()
        if len(phrase) > 1 and count >= min_count
    }
    results = []
    subphrases = (
        (p[i:j], count)
        for p, count in candidates.items()
        for i in range(len(p))
        for j in range(i + 2, len(p) + bool(i))
    )
    subsumed = {
        subphrase
        for subphrase, count in subphrases
        if 100 * count >= 80 * counts[subphrase]
    }
    for phrase in candidates.keys() - subsumed:
        splits = (
            (k, counts[phrase[:k]], counts[phrase[k:]]) for k in range(1, len(phrase))
        )
        score, _, left, right = min(
            (2_000_000 * counts[phrase] // sum(split_counts), k, *split_counts)
            for k, *split_counts in splits
        )
        extension_counts = (
            max((count for p, count in candidates.items() if p[s] == phrase), default=0)
            for s in (np.s_[1:], np.s_[:-1])
        )
        results.append(
            (
                b" ".join(phrase).decode(),
                counts[phrase],
                left,
                right,
                sum(map(len, clauses)),
                score,
                *extension_counts,
            )
        )
    return sorted(results, key=lambda row: (-row[5], -row[1], row[0].encode()))


@pytest.mark.parametrize(
    ("shard_bytes", "top"),
    [(1 << 22, 5000), (4500, 12)],
    ids=["one_shard", "many_shards"],
)
def test_rankings_match_reference(spark, monkeypatch, shard_bytes, top):
    monkeypatch.setattr(shorthand, "_COMMON_WORDS", 20)
    monkeypatch.setattr(parcels, "_FAN_OUT", 9)
    monkeypatch.setattr(phrase_counts, "_HELD_PHRASES", -1)
    monkeypatch.setattr(collocations, "_MERGED_GROUPS", 3)
    rng = Random(13)
    texts = generate_overlapping_texts(13, 120) | {
        1000 + n: generate_text(rng, 150, 12) for n in range(40)
    }
    texts |= {
        2000: "Hot pair " * 30_000,
        2001: "é z. z é! ￿ z; 😀 z: " * 9,
        2002: "a\tb?c\vd" * 5,
    }
    langs = [rng.choice(["xx", "xx", "und", None, ""]) for _ in texts]
    actual = mine_collocations(
        make_dirty_docs(table(spark, texts, lang=langs)),
        4,
        3,
        top=top,
        shard_bytes=shard_bytes,
    )
    expected = []
    for lang in ("", "und", "xx"):
        lang_texts = [
            text
            for text, doc_lang in zip(texts.values(), langs)
            if lang == ("und" if doc_lang is None else doc_lang)
        ]
        expected += [
            (lang, rank, *row)
            for rank, row in enumerate(reference_collocations(lang_texts, 3)[:top], 1)
        ]
    assert sorted(actual.collect()) == expected


def test_scores_are_exact_beyond_64_bits(spark, monkeypatch):
    counts = [
        ("xx", 0, "", 2**62),
        ("xx", 1, "a", 2**61),
        ("xx", 1, "b", 2**61),
        ("xx", 2, "a b", 2**61 - 1),
    ]
    counts = spark.createDataFrame(
        counts, "lang string, length int, phrase string, count long"
    )
    monkeypatch.setattr(collocations, "count_phrases", lambda *args, **kwargs: counts)
    assert mine_collocations(table(spark, {})).first().score == 999_999


@pytest.mark.parametrize("texts", [{}, {1: None, 2: " .,"}, {1: "rare words"}])
def test_returns_no_rows_without_frequent_phrases(spark, texts):
    assert mine_collocations(table(spark, texts)).collect() == []
