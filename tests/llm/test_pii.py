"""Tests for PII detection and redaction. All addresses and numbers in these tests are synthetic."""

import re
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from fleetsift.llm.boosting import BoostedTrees, threshold_for_precision
from fleetsift.llm.corpus import read_documents
from fleetsift.llm.pii import fit_pii_model, redact_personal_data
from fleetsift.llm.pii_examples import (
    generate_synthetic_examples,
    generate_corpus_examples,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, table, make_dirty_docs


def extract_digits(match):
    return [int(char) for char in match if char.isdigit()]


def is_card(match):
    luhn_checksum = sum(
        sum(divmod(digit * (1 + pos % 2), 10))
        for pos, digit in enumerate(extract_digits(match)[::-1])
    )
    return 16 <= len(extract_digits(match)) <= 19 and luhn_checksum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 8 <= len(extract_digits(match)) <= 15,
    ),
}


@pytest.fixture(scope="module")
def model(spark, medium_data):
    return fit_pii_model(generate_corpus_examples(read_documents(spark, medium_data)))


def test_rule_based_spans_match_reference_rules(spark, model):
    rng = Random(11)
    fragments = [
        *"..--  @+_()a1é😀\n",
        "255",
        "256",
        "0007",
        "a@b.c",
        "1.2.3.4",
        "4111 1111-11111111",
        "+1 555 0100",
    ]
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *("".join(rng.choices(fragments, k=40)) for _ in range(300)),
            ]
        )
    )
    actual = collect_by_id(
        redact_personal_data(make_dirty_docs(table(spark, texts)), model), "spans"
    )
    assert actual.keys() == texts.keys()
    for doc_id, (spans,) in actual.items():
        assert [
            (span["start"], span["end"], span["kind"])
            for span in spans
            if span["is_certain"]
        ] == sorted(
            (*match.span(), kind)
            for kind, (pattern, is_valid) in REFERENCE_RULES.items()
            for match in re.finditer(pattern, texts[doc_id] or "")
            if is_valid(match[0])
        )


def test_redaction_depends_on_format_and_context(spark, model):
    cases = {
        "😀 mail jo@example.org or jo [at] example [dot] org.": "😀 mail [EMAIL] or [EMAIL].",
        "Please call (202) 555-0143 today": "Please call [PHONE] today",
        "Call 2025550143 now": "Call [PHONE] now",
        "Your order 2025550143 has left": None,
        "Seen at 2001:db8::8a:7334 and 192.0.2.7": "Seen at [IP] and [IP]",
        "then +1 (202) 555-0143 4111111111111111 more": "then [PHONE] [CARD] more",
        "Amex 3782 822463 10005 expired": "Amex [CARD] expired",
        "My card 4111 1111 1111 1112 expired": "My card [CARD] expired",
        "Then 4111 1111 1111 1112 came up": None,
        "Then 7203984751620394 came up": None,
        "On 2024-03-15 at 12:30:45, 1 250 000 people saw version 3.11.": None,
        "": None,
    }
    actual = collect_by_id(
        redact_personal_data(table(spark, enumerate(cases)), model), "text"
    )
    assert [actual[doc_id][0] for doc_id in range(len(cases))] == [
        redacted or text for text, redacted in cases.items()
    ]


def test_precision_and_recall_on_held_out_sentences(spark, model):
    labelled_df = generate_synthetic_examples(spark, 1500, seed=1)
    true_spans, predicted_spans = (
        {
            (doc_id, span["start"], span["end"])
            for doc_id, (spans,) in collect_by_id(df, "spans").items()
            for span in spans
        }
        for df in (
            labelled_df,
            redact_personal_data(labelled_df, model).selectExpr("doc_id", "spans"),
        )
    )
    model_spans = (
        redact_personal_data(labelled_df, model)
        .selectExpr("doc_id", "inline(spans)")
        .filter("not is_certain")
    )
    model_spans = {(row.doc_id, row.start, row.end) for row in model_spans.collect()}
    assert len(true_spans & predicted_spans) > 0.95 * len(true_spans)
    assert len(model_spans & true_spans) > 0.95 * len(model_spans) > 200


def test_precision_and_recall_on_held_out_formats(model):
    assert all(
        precision > 0.9 and recall > 0.7
        for precision, recall in model.held_out.values()
    ), model.held_out


def test_examples_use_only_pii_free_corpus_text_as_context(spark):
    def get_example_words(texts):
        examples_df = generate_corpus_examples(
            make_dirty_docs(table(spark, enumerate(texts))), count=200
        )
        return {
            word
            for (text,) in collect_by_id(examples_df, "text").values()
            for word in text.split()
        }

    words = get_example_words(
        [*EDGE_CASE_TEXTS, "lorem ipsum " * 50, "unmarked jo@example.org " * 50]
    )
    assert {"lorem", "ipsum", "echo"} <= words and "unmarked" not in words
    assert get_example_words([]) == get_example_words([None, ""]) != words


def test_luhn_invalid_numbers_are_not_flagged_as_cards_without_context_cue(
    spark, medium_data, model
):
    docs_df = read_documents(spark, medium_data)
    texts = collect_by_id(docs_df, "text")
    flagged_as_card = []
    for doc_id, (spans,) in collect_by_id(
        redact_personal_data(docs_df, model), "spans"
    ).items():
        card_spans = {
            (span["start"], span["end"]) for span in spans if span["kind"] == "card"
        }
        for match in re.finditer(REFERENCE_RULES["card"][0], texts[doc_id][0]):
            if len(extract_digits(match[0])) == 16 and not is_card(match[0]):
                flagged_as_card.append(match.span() in card_spans)
    assert len(flagged_as_card) > 5 and not any(flagged_as_card)


def test_handles_long_character_runs_and_many_spans(spark, model):
    texts = {1: "a" * 200_000 + " @ ", 2: "1 " * 20_000, 3: "7" * 200_000}
    texts |= {4: "é 10.0.0.1 and " * 5000, 5: "a@b" + ".c" * 20_000}
    actual = collect_by_id(redact_personal_data(table(spark, texts), model), "text")
    assert actual == {
        doc_id: (text,)
        for doc_id, text in (texts | {4: "é [IP] and " * 5000, 5: "[EMAIL]"}).items()
    }


def test_boosted_trees_are_calibrated_and_match_sql_predictions(spark):
    rng = np.random.default_rng(0)
    features = rng.integers(0, 4, (6000, 3)).astype(float)
    true_probs = np.where((features[:, 0] > 1) & (features[:, 1] < 3), 0.9, 0.2)
    labels = (rng.random(6000) < true_probs).astype(int)
    trees = BoostedTrees.fit(features[:4000], labels[:4000], 8, 2, 0.3).calibrated(
        features[4000:], labels[4000:]
    )
    assert np.abs(trees.probabilities(features) - true_probs).mean() < 0.03
    sql_predictions = (
        spark.createDataFrame(pa.table({"f": list(features[:50])}))
        .selectExpr(trees.sql("f"))
        .collect()
    )
    assert [row[0] for row in sql_predictions] == pytest.approx(
        trees.probabilities(features[:50])
    )


def test_cross_fitting_with_grouped_folds_prevents_leakage():
    rng = np.random.default_rng(1)
    features = rng.integers(0, 2, (300, 12)).astype(float)
    labels = rng.integers(0, 2, 300)
    group_ids = np.repeat(np.arange(300), 5)

    def compute_confidence(folds):
        trees, _ = BoostedTrees.cross_fit(
            features[group_ids], labels[group_ids], folds, 40, 5, 0.5
        )
        return np.abs(trees.probabilities(features) - 0.5).mean()

    assert (
        compute_confidence(group_ids % 5)
        < 0.2
        < 0.4
        < compute_confidence(np.arange(len(group_ids)) % 5)
    )


def test_threshold_minimizes_errors_when_target_precision_is_unreachable():
    probs = np.array([0.555, 0.555, 0.8, 0.8, 0.9])
    labels = np.array([0, 0, 1, 1, 0])
    assert threshold_for_precision(probs, labels, 0.4) == 0.5
    assert threshold_for_precision(probs, labels, 0.98) == pytest.approx(0.56)
    assert threshold_for_precision(probs[:0], labels[:0], 0.98) == 0.5
