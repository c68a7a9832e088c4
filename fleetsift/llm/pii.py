"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers.

High-recall regexes generate overlapping candidate spans, boosted trees score each by its format and context, and a
calibrated threshold per PII kind selects the spans to redact. The trees are compiled to a SQL expression, so the corpus
never leaves the JVM.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetsift.cluster import materialize
from fleetsift.llm import pii_candidates as candidates
from fleetsift.llm.boosting import BoostedTrees, threshold_for_precision
from fleetsift.llm.corpus import join_by_id, select_unique_texts
from fleetsift.llm.expressions import let
from fleetsift.llm.pii_candidates import PII_KINDS

_SPANS_TYPE = "array<struct<start: long, end: long, kind: string, is_certain: boolean, probability: double>>"
_NUM_FOLDS = 5


class PrecisionRecall(NamedTuple):
    """Precision and recall, measured over candidate spans."""

    precision: float
    recall: float


@dataclass(frozen=True)
class PiiModel:
    """A candidate classifier, with a probability threshold and metrics on held-out families for each PII kind."""

    classifier: BoostedTrees
    thresholds: dict[str, float]
    held_out: dict[str, PrecisionRecall]


def fit_pii_model(
    labelled_df: DataFrame,
    precision: float = 0.98,
    max_candidates: int = 20_000,
    num_trees: int = 60,
    depth: int = 4,
) -> PiiModel:
    """Train a PII model on texts annotated with `spans`, each with `kind`, `start` and `end`.

    Uses at most `max_candidates` candidates. Five-fold cross-validation calibrates the probabilities and finds the
    threshold at which each kind reaches the target `precision`, falling back to the threshold with the fewest errors.
    Folds are grouped by `family`, such as a format or a site, so thresholds are tuned on families unseen in training.
    If that column is missing, each text is its own family.
    """
    family = F.col("family") if "family" in labelled_df.columns else F.lit(None)
    family = F.coalesce(family.cast("string"), F.col("doc_id").cast("string"))
    texts_df = materialize(
        select_unique_texts(
            labelled_df,
            "spans",
            F.pmod(F.xxhash64(family), F.lit(_NUM_FOLDS)).alias("fold"),
        )
    )
    true_spans_df = (
        texts_df.select("doc_id", F.inline("spans"))
        .select("doc_id", "kind", "start", "end")
        .distinct()
    )
    candidates_df = (
        candidates.generate_candidates(texts_df)
        .filter(~candidates.is_strict())
        .join(texts_df.select("doc_id", "fold"), "doc_id")
    )
    training_df = candidates_df.join(
        true_spans_df.withColumn("label", F.lit(1)), true_spans_df.columns, "left"
    )
    sample_df = training_df.orderBy(F.xxhash64("doc_id", "generator", "start")).limit(
        max_candidates
    )
    rows = sample_df.select(
        candidates.features(), F.coalesce("label", F.lit(0)), "kind", "fold"
    ).collect()
    if not rows:
        raise ValueError("The labelled texts hold no candidates to learn from.")

    features, labels, kinds, folds = map(np.array, zip(*rows))
    classifier, probabilities = BoostedTrees.cross_fit(
        features, labels, folds, num_trees, depth, rate=0.3
    )
    thresholds, metrics = {}, {}
    for kind in PII_KINDS:
        kind_probabilities, kind_labels = (
            probabilities[kinds == kind],
            labels[kinds == kind],
        )
        thresholds[kind] = threshold_for_precision(
            kind_probabilities, kind_labels, precision
        )
        selected_labels = kind_labels[kind_probabilities >= thresholds[kind]]
        metrics[kind] = PrecisionRecall(
            *(
                float(selected_labels.sum() / max(total, 1))
                for total in (len(selected_labels), kind_labels.sum())
            )
        )
    return PiiModel(classifier, thresholds, metrics)


def redact_personal_data(docs_df: DataFrame, model: PiiModel) -> DataFrame:
    """Detect PII in each text and replace it with `[EMAIL]`, `[IP]`, `[CARD]` or `[PHONE]`.

    Some spans are certain and bypass the classifier: plain email addresses, IPv4 addresses, 16 to 19 digits that pass
    the Luhn check, and 8 to 15 digits after a plus sign. The model adds obfuscated addresses, IPv6, national phone
    numbers, and shorter or mistyped card numbers. A model-detected span contained in another span is dropped.

    Null text is treated as empty and has no spans. Rows with a null id are dropped, and the rest are deduplicated by id.

    Returns one row per document with `doc_id`, the redacted `text` and its sorted `spans`. Each span has `start` and
    exclusive `end` (code point offsets into the input), `kind`, `is_certain` and `probability`.
    """
    texts_df = select_unique_texts(docs_df)
    is_strict = candidates.is_strict()
    features_df = candidates.generate_candidates(texts_df).withColumn(
        "features", F.when(~is_strict, candidates.features())
    )
    prediction = F.expr(model.classifier.sql("features"))
    probability = F.when(
        is_strict, candidates.is_well_formed().cast("double")
    ).otherwise(prediction)
    threshold = F.create_map(
        *(F.lit(part) for entry in model.thresholds.items() for part in entry)
    )[F.col("kind")]
    span_cols = (
        "start",
        "end",
        "kind",
        is_strict.alias("is_certain"),
        probability.alias("probability"),
    )
    selected_df = materialize(features_df.select("doc_id", *span_cols)).filter(
        F.col("probability") >= threshold
    )

    span_order = (
        "start",
        F.desc("end"),
        F.desc("is_certain"),
        F.desc("probability"),
        "kind",
    )
    preceding_window = (
        Window.partitionBy("doc_id")
        .orderBy(*span_order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_prev_end_df = selected_df.withColumn(
        "reach", F.coalesce(F.max("end").over(preceding_window), F.lit(0))
    )
    filtered_df = with_prev_end_df.filter(
        F.col("is_certain") | (F.col("end") > F.col("reach"))
    )
    segment = F.when(
        F.col("start") >= F.col("reach"), F.struct("reach", "start", "kind")
    )
    doc_spans_df = filtered_df.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct(*selected_df.columns[1:]))).alias("spans"),
        F.sort_array(F.collect_list(segment)).alias("stretches"),
        F.max("end").alias("last_end"),
    )
    redacted_text = F.when(F.col("spans").isNull(), F.col("text")).otherwise(
        let(F.split("text", ""), _build_redacted_text)
    )
    spans = F.coalesce("spans", F.array().cast(_SPANS_TYPE))
    return join_by_id(texts_df, doc_spans_df, "left").select(
        "doc_id", redacted_text.alias("text"), spans.alias("spans")
    )


def _build_redacted_text(characters: Column) -> Column:
    """Concatenate each unredacted segment with the next span's placeholder, then append the remaining text."""

    def slice_text(start: Column, end: Column) -> Column:
        return F.array_join(
            F.slice(characters, (start + 1).cast("int"), (end - start).cast("int")), ""
        )

    def append_placeholder(segment: Column) -> Column:
        return F.concat(
            slice_text(segment["reach"], segment["start"]),
            F.format_string("[%S]", segment["kind"]),
        )

    suffix = slice_text(F.col("last_end"), F.size(characters))
    return F.concat(
        F.array_join(F.transform("stretches", append_placeholder), ""), suffix
    )
