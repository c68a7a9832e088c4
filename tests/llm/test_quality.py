"""Tests for quality metrics against a pure-Python reference, and for filter decisions against labels."""

import math
import re
import unicodedata
from collections import Counter
from itertools import product
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetsift.llm.corpus import read_documents
from fleetsift.llm.quality import fit_references, evaluate_quality
from fleetsift.llm.stages import drop_low_quality
from fleetsift.llm.text_statistics import (
    character_histogram,
    jensen_shannon_distance,
    word_histogram,
)
from tests.llm.corpora import (
    collect_by_id,
    generate_overlapping_texts,
    generate_text,
    table,
    make_dirty_docs,
)

# Vocabulary for the synthetic keyword spam in these tests.
KEYWORDS = ["".join(letters) for letters in product("zq", "aeiou", "xjvk")]


def reference_quality_counts(text):
    words = re.findall(r"\S+", text, re.ASCII)
    lines = [line for line in text.split("\n") if re.search(r"\S", line, re.ASCII)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + k
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(5)
        }
    )
    n_symbols, failed = sum(map(text.count, "#*$%&|<>")), len(
        words
    ) < 10 or 5 * n_repeat_words > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_quality_counts_match_reference(spark):
    texts = generate_overlapping_texts(10) | {
        1000: "a <b>\n\n \na <b>\n \na <b>\r\n#5 & 6%",
        1001: generate_text(Random(0), 100_000),
    }
    quality_df = evaluate_quality(
        make_dirty_docs(
            table(spark, texts, lang=["xx", "yy", None, ""] * 15 + ["rare", "xx"])
        )
    )
    actual = collect_by_id(
        quality_df,
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    )
    expected = {
        doc_id: reference_quality_counts(text or "") for doc_id, text in texts.items()
    }
    assert {doc_id: row[:-1] for doc_id, row in actual.items()} == expected
    assert all(
        is_kept is not None and not (failed and is_kept)
        for *_, failed, is_kept in actual.values()
    )


def test_histograms_and_jensen_shannon_distance(spark):
    result_df = spark.range(1).select(
        character_histogram(F.lit("aé B\t#!,7😀")),
        word_histogram(F.lit(["of", "the", "cat", "the"]), F.lit(["the", "a", "of"])),
        jensen_shannon_distance(F.lit([3, 0]), F.lit([0.0, 1.0])),
        jensen_shannon_distance(F.lit([2, 0]), F.lit([0.1, 0.1])),
        jensen_shannon_distance(F.lit([0, 0]), F.lit([0.5, 0.5])),
    )
    expected = (
        [2, 2, 1, 1, 1, 1, 1, 1],
        [1, 2, 0, 1],
        1.0,
        pytest.approx(math.sqrt(1.5 - 0.75 * math.log2(3))),
        None,
    )
    assert tuple(result_df.first()) == expected


def test_filter_matches_labels_when_a_third_of_the_corpus_is_duplicate_spam(
    spark, medium_data
):
    docs_df = read_documents(spark, medium_data).select("doc_id", "text", "lang")
    # Synthetic spam for this test.
    spam = " ".join(f"buy CHEAP{i}!!" for i in range(60))
    spam_df = spark.range(-500, 0).select("id", F.lit(spam), F.lit("en"))
    decisions = collect_by_id(
        evaluate_quality(docs_df.union(spam_df)).filter("not base_failed"), "kept"
    )
    labels = collect_by_id(
        spark.read.parquet(f"{medium_data}/labels.parquet"), "quality"
    )
    confusion_matrix = Counter(
        (labels[doc_id][0], is_kept)
        for doc_id, (is_kept,) in decisions.items()
        if doc_id in labels
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]
    assert decisions[-1] == (False,)


def test_rejects_wrong_language_but_keeps_missing_or_rare_language(spark, small_data):
    docs_df = read_documents(spark, small_data).select("doc_id", "text", "lang")
    clean_df = docs_df.join(
        spark.read.parquet(f"{small_data}/labels.parquet").filter("quality = 1"),
        "doc_id",
    )
    german_text = (
        clean_df.filter("lang = 'de'").orderBy(F.length("text").desc()).first().text
    )
    injected_df = table(
        spark,
        {-1: german_text, -2: german_text, -3: german_text},
        lang=["en", None, "rare"],
    ).select(*docs_df.columns)
    decisions = collect_by_id(
        evaluate_quality(docs_df.union(injected_df)).filter("doc_id < 0"), "kept"
    )
    assert decisions == {-1: (False,), -2: (True,), -3: (True,)}


@pytest.mark.parametrize("flood", ["copies", "repetitive", "one long page"])
def test_keyword_spam_does_not_skew_common_words(spark, medium_data, flood):
    docs_df = read_documents(spark, medium_data).select("doc_id", "text", "lang")
    clean_df = docs_df.join(
        spark.read.parquet(f"{medium_data}/labels.parquet").filter("quality = 1"),
        "doc_id",
    )
    german_text = (
        clean_df.filter("lang = 'de'").orderBy(F.length("text").desc()).first().text
    )
    # 500 pages make up a third of the rows.
    spam_pages = {
        "copies": [" ".join(Random(0).choices(KEYWORDS, k=800))] * 500,
        "repetitive": [" ".join([*KEYWORDS * 20, str(i)]) for i in range(1000)],
        "one long page": [" ".join(Random(0).choices(KEYWORDS, k=200_000))],
    }[flood]
    injected_df = table(
        spark,
        {-1 - n: text for n, text in enumerate([german_text, *spam_pages])},
        lang=["en"] * (len(spam_pages) + 1),
    )
    decisions = collect_by_id(
        evaluate_quality(docs_df.union(injected_df.select(*docs_df.columns))),
        "kept",
        "base_failed",
    )
    assert decisions[-1] == (False, False)
    assert decisions[-2] == (False, flood == "repetitive")


def test_drops_bulk_near_duplicate_spam_and_keeps_clean_documents(spark, medium_data):
    docs_df = read_documents(spark, medium_data).select("doc_id", "text", "lang")
    clean_df = docs_df.join(
        spark.read.parquet(f"{medium_data}/labels.parquet").filter("quality = 1"),
        "doc_id",
    )
    spam_page = " ".join(Random(0).choices(KEYWORDS, k=800))
    clean_ids = collect_by_id(clean_df.filter("lang = 'en'")).keys()
    spam_df = table(
        spark, {-1 - n: f"{spam_page} {n}" for n in range(500)}, lang=["en"] * 500
    ).select(*docs_df.columns)
    retained_ids = collect_by_id(
        drop_low_quality(spark, docs_df.union(spam_df), medium_data)
    ).keys()
    assert min(retained_ids) >= 0 and len(clean_ids & retained_ids) >= 0.95 * len(
        clean_ids
    )


def character_class(character):
    category = unicodedata.category(character)
    is_lower = category in ("Ll", "Lo", "Lm") or category[0] == "M"
    is_space = character in " \t\n\v\f\r"
    punctuation_flags = character in "#*$%&|<>", character in "!?", category[0] == "P"
    return [
        is_lower,
        is_space,
        category[0] == "L",
        *punctuation_flags,
        category[0] == "N",
        True,
    ].index(True)


def exceeds_divergence_limit(counts, reference_freqs, limit):
    p = counts / counts.sum()
    q = np.array(reference_freqs) / sum(reference_freqs)
    divergence = (
        sum(a * math.log2(2 * a / (a + b)) for a, b in [*zip(p, q), *zip(q, p)] if a)
        / 2
    )
    return divergence > limit**2 + 0.54 * len(counts) / counts.sum()


def test_reference_distributions_and_filter_decisions_match_pure_python(
    spark, small_data, medium_data
):
    def compute_histograms(text, common_words):
        word_counts = Counter(re.findall(r"\S+", text, re.ASCII))
        common_counts = [word_counts[word] for word in common_words]
        return np.bincount([*map(character_class, text)], minlength=8), np.array(
            [word_counts.total() - sum(common_counts), *common_counts]
        )

    # Select texts that share no 5-gram with an earlier text, so each forms its own near-duplicate group.
    reference_texts, seen_ngrams = [], set()
    for row in read_documents(spark, small_data).filter("lang = 'en'").collect():
        ngrams = set(zip(*(row.text.split()[start:] for start in range(5))))
        reference_texts += (
            [row.text]
            if seen_ngrams.isdisjoint(ngrams)
            and not reference_quality_counts(row.text)[-1]
            else []
        )
        seen_ngrams |= ngrams
    doc_freqs = Counter(
        w
        for text in reference_texts
        for w in set(text.split())
        if len(w) <= 5 and w.isalpha() and w.islower()
    )
    common_words = sorted(doc_freqs, key=lambda word: (-doc_freqs[word], word))[:20]
    histograms_by_type = zip(
        *(compute_histograms(text, common_words) for text in reference_texts)
    )
    median_freqs = [
        np.median([counts / counts.sum() for counts in histograms], axis=0)
        for histograms in histograms_by_type
    ]
    references_df = fit_references(
        table(
            spark,
            enumerate(reference_texts * 2),
            lang=["en"] * 2 * len(reference_texts),
        )
    )
    english_ref = references_df.filter("lang = 'en'").first()
    assert english_ref.common == common_words
    assert [*english_ref.usual_characters, *english_ref.usual_words] == pytest.approx(
        np.concatenate(median_freqs), abs=1e-4
    )

    docs_df = read_documents(spark, medium_data).withColumn("lang", F.lit("en"))
    expected = {}
    for row in docs_df.collect():
        (char_hist, word_hist), (n_words, *_, failed) = compute_histograms(
            row.text, common_words
        ), reference_quality_counts(row.text)
        if not failed and exceeds_divergence_limit(
            char_hist, english_ref.usual_characters, 0.15
        ):
            failed = n_words >= 30 or exceeds_divergence_limit(
                np.delete(char_hist, 6),
                np.delete(english_ref.usual_characters, 6),
                0.15,
            )
        expected[row.doc_id] = (
            not (
                failed
                or exceeds_divergence_limit(word_hist, english_ref.usual_words, 0.25)
            ),
        )
    assert (
        collect_by_id(evaluate_quality(docs_df, references=references_df), "kept")
        == expected
    )


def test_rejects_short_junk_but_keeps_short_text_with_phone_numbers(spark, small_data):
    docs_df = read_documents(spark, small_data).select("doc_id", "text", "lang")
    # The texts, their corrupted variants and the phone numbers are synthetic.
    words = "The shop at the end of the road is open, and it has a phone.".split()
    texts = {
        -1: " ".join(words),
        -2: " ".join([*words, "(202) 555-0143 or (202) 555-0178"]),
        -3: " ".join(f"{word}%%%" for word in words),
        -4: " ".join(
            f"{word}{'#$&*'[pos % 4] * 3}" for pos, word in enumerate((words * 2)[:27])
        ),
        -5: " ".join(str(7919 * i) for i in range(20)),
    }
    injected_df = table(spark, texts, lang=["en"] * len(texts)).select(*docs_df.columns)
    decisions = collect_by_id(
        evaluate_quality(docs_df.union(injected_df)).filter(
            "doc_id < 0 and not base_failed"
        ),
        "kept",
    )
    assert decisions == {
        -1: (True,),
        -2: (True,),
        -3: (False,),
        -4: (False,),
        -5: (False,),
    }
