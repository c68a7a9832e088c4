"""Flag documents whose character or common-word distributions deviate from their language's reference."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetsift.cluster import (
    materialize_and_join,
    discarding_intermediates,
    broadcast_or_salted_join,
    materialize,
)
from fleetsift.llm import text_statistics as statistics
from fleetsift.llm.corpus import select_unique_texts
from fleetsift.llm.expressions import total

_NO_LANGUAGE = ""
_CLASS_INDEX = {name: index for index, name in enumerate(statistics.CHARACTER_CLASSES)}
_SHARE_DIGITS = 4
# Sampling n items into k bins gives an expected divergence of about k / (8 n ln 2) bits. Allow three times that.
_NOISE_BITS = 0.54


@dataclass(frozen=True)
class QualityRules:
    """Document quality thresholds. Distances are Jensen-Shannon distances between 0 and 1."""

    min_words: int = 10
    repeat_window: int = 5
    max_repeated_percent: int = 20
    max_character_distance: float = 0.15
    max_word_distance: float = 0.25
    # Stop words are short and, unlike longer words, don't depend on the topic.
    common_words: int = 20
    longest_common_word: int = 5
    # One phone number can dominate a shorter text, so it must also fail the character check with digits excluded.
    min_words_to_compare: int = 30
    # Minimum number of MinHash families needed to fit a reference for a language.
    min_reference_texts: int = 10


def fit_references(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Fit reference distributions, returning `common` words, `usual_characters` and `usual_words` per `lang`.

    Fit them on trusted texts and pass them to `evaluate_quality`, so that spam in another corpus cannot skew them.
    """
    with discarding_intermediates(docs.sparkSession):
        return materialize(
            _build_profiles_and_references(docs, rules, None)[1], outlive_block=True
        )


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    references: DataFrame | None = None,
) -> DataFrame:
    """Evaluate each document on length, repetition, and distance from the reference distributions for its `lang`.

    Two histograms are compared: character classes, and the language's most common short words. Unless `references`
    is given, those words and the median share per bin are fitted on all texts that are neither too short nor too
    repetitive. Texts with the same MinHash form a family that contributes one sample, so exact duplicates, near
    duplicates and long texts get no extra weight. Distance thresholds are relaxed for short texts, which are noisy.
    Below `min_words_to_compare`, the character check fails only if it fails both with and without digits.

    If a document's language is null or too rare to have a reference, its characters are compared with the global
    reference and the word check is skipped. A null text has no words and fails. Rows with a null id are dropped, and
    the rest are deduplicated by id.

    Returns one row per document with `doc_id`, `n_words`, `word_chars`, `n_symbols`, `n_dup_lines`, `n_repeat_words`,
    `base_failed` (too short or too repetitive), `kept`, `character_distance` and `word_distance`.
    """
    profiles, references = _build_profiles_and_references(docs, rules, references)
    global_reference = (
        references.filter(F.col("lang") == _NO_LANGUAGE)
        .select("usual_characters")
        .first()
    )
    char_reference = F.coalesce(
        "usual_characters",
        F.lit(global_reference and global_reference[0]).cast("array<double>"),
    )
    with_distances = materialize_and_join(
        profiles, references.filter(F.col("lang") != _NO_LANGUAGE), ["lang"], "left"
    ).withColumns(
        {
            "character_distance": statistics.jensen_shannon_distance(
                F.col("characters"), char_reference
            ),
            "word_distance": statistics.jensen_shannon_distance(
                F.col("words"), F.col("usual_words")
            ),
        }
    )

    characters = F.col("characters")
    is_long = F.col("n_words") >= rules.min_words_to_compare
    non_digits = _without_digits(characters)
    non_digit_distance = statistics.jensen_shannon_distance(
        non_digits, _without_digits(char_reference)
    )
    is_non_digit_outlier = _exceeds_limit(
        non_digit_distance, rules.max_character_distance, non_digits
    )
    is_char_outlier = _exceeds_limit(
        F.col("character_distance"), rules.max_character_distance, characters
    )
    is_word_outlier = _exceeds_limit(
        F.col("word_distance"), rules.max_word_distance, F.col("words")
    )
    is_rejected = (
        F.col("base_failed")
        | is_word_outlier
        | (is_char_outlier & (is_long | is_non_digit_outlier))
    )
    return with_distances.select(
        "doc_id",
        "n_words",
        (total(characters) - characters[_CLASS_INDEX["space"]]).alias("word_chars"),
        characters[_CLASS_INDEX["symbol"]].cast("long").alias("n_symbols"),
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~is_rejected).alias("kept"),
        "character_distance",
        "word_distance",
    )


def _build_profiles_and_references(
    docs: DataFrame, rules: QualityRules, references: DataFrame | None
) -> tuple[DataFrame, DataFrame]:
    """Return per-text profiles (counts and both histograms) and the references, fitted on `docs` if not given."""
    texts = select_unique_texts(
        docs,
        F.coalesce(F.col("lang").cast("string"), F.lit(_NO_LANGUAGE)).alias("lang"),
    )
    with discarding_intermediates(docs.sparkSession):
        base_profiles = materialize(_compute_profiles(texts, rules))
        common_words = (
            _common_words(base_profiles, rules)
            if references is None
            else references.select("lang", "common")
        )
        common_words = materialize(common_words, outlive_block=True)
        profiles = materialize(
            _with_word_histograms(base_profiles, common_words), outlive_block=True
        )
    if references is None:
        medians = _median_histograms(
            _sample_one_per_family(profiles, F.col("characters"), F.col("words")), rules
        )
        references = materialize(medians.join(common_words, "lang", "left"))
    return profiles, references


def _sample_one_per_family(profiles: DataFrame, *columns: Column) -> DataFrame:
    """Sample `lang` and `columns` from one valid text per family. Large families are reduced before the shuffle."""
    by_family = profiles.filter("not base_failed").groupBy("lang", "family")
    return by_family.agg(
        F.min_by(F.struct(*columns), "text_hash").alias("vote")
    ).select("lang", "vote.*")


def _common_words(profiles: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the short lowercase words that occur in the most MinHash families of each language, as `common`."""
    vocabulary = F.array_join(F.array_distinct(F.split("short_words", " ")), " ").alias(
        "vocabulary"
    )
    texts = _sample_one_per_family(
        profiles.filter(F.col("lang") != _NO_LANGUAGE), vocabulary
    )
    counts = (
        texts.select("lang", F.explode(F.split("vocabulary", " ")).alias("word"))
        .groupBy("lang", "word")
        .count()
    )
    # A single condition on the count prevents predicate pushdown, so the regex runs once per distinct word.
    is_candidate = F.when(
        F.col("count") > 1,
        F.col("word").rlike(rf"\A{statistics.CHARACTER_CLASSES['lower']}++\z"),
    )
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    )
    top_words = (
        counts.filter(is_candidate)
        .withColumn("rank", rank)
        .filter(F.col("rank") <= rules.common_words)
    )
    return top_words.groupBy("lang").agg(
        F.sort_array(F.collect_list(F.struct("rank", "word")))["word"].alias("common")
    )


def _compute_profiles(texts: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute the counts, character histogram and short words of each text in a single pass."""
    text = F.col("text")
    words = F.col("word_list")
    hashes = F.col("hashes")
    short_words = F.filter(
        words, lambda word: F.length(word) <= rules.longest_common_word
    )
    tokenized = texts.withColumn("word_list", statistics.words_of(text))
    profiles = tokenized.withColumn(
        "hashes", statistics.window_hashes(words, rules.repeat_window)
    ).select(
        "doc_id",
        "lang",
        F.xxhash64(text).alias("text_hash"),
        statistics.minhash_family_id(words, hashes, rules.repeat_window).alias(
            "family"
        ),
        F.size(words).cast("long").alias("n_words"),
        statistics.count_duplicate_lines(text).cast("long").alias("n_dup_lines"),
        statistics.count_repeated_words(words, hashes, rules.repeat_window).alias(
            "n_repeat_words"
        ),
        statistics.character_histogram(text).alias("characters"),
        F.array_join(short_words, " ").alias("short_words"),
    )
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeated_percent * F.col(
        "n_words"
    )
    return profiles.withColumn(
        "base_failed", (F.col("n_words") < rules.min_words) | is_repetitive
    )


def _with_word_histograms(profiles: DataFrame, common_words: DataFrame) -> DataFrame:
    """Replace `short_words` with `words`, each text's histogram over the common words of its language."""
    histogram = statistics.word_histogram(
        F.split("short_words", " "), F.col("common"), F.col("n_words").cast("int")
    )
    with_common = broadcast_or_salted_join(profiles, common_words, ["lang"], "left")
    return with_common.withColumn(
        "words", F.when(F.col("common").isNotNull(), histogram)
    ).drop("short_words", "common")


def _median_histograms(profiles: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute `usual_characters` and `usual_words` per language, plus global `usual_characters` under an empty `lang`.

    Shares are rounded, so the exact median only needs a bounded table of counts, which is merged across tasks.
    """

    def build_histogram_struct(name: str, lang: Column) -> Column:
        return F.struct(
            lang.alias("lang"),
            F.lit(f"usual_{name}").alias("kind"),
            F.col(name).alias("counts"),
        )

    doc_lang = F.nullif("lang", F.lit(_NO_LANGUAGE))
    histograms = (
        build_histogram_struct("characters", doc_lang),
        build_histogram_struct("words", doc_lang),
        build_histogram_struct("characters", F.lit(_NO_LANGUAGE)),
    )
    exploded = profiles.select(F.inline(F.array(*histograms))).filter(
        "lang is not null"
    )
    bins = exploded.withColumn("whole", total(F.col("counts"))).select(
        "*", F.posexplode("counts").alias("bin", "n")
    )
    median = F.percentile(
        F.round(F.try_divide("n", "whole"), _SHARE_DIGITS), 0.5
    ).alias("share")
    medians = bins.groupBy("lang", "kind", "bin").agg(
        median, F.count("*").alias("texts")
    )
    by_language = medians.filter(F.col("texts") >= rules.min_reference_texts).groupBy(
        "lang"
    )

    def build_reference(kind: str) -> Column:
        shares = F.sort_array(
            F.collect_list(F.when(F.col("kind") == kind, F.struct("bin", "share")))
        )["share"]
        return F.when(F.size(shares) > 0, shares).alias(kind)

    return by_language.agg(
        build_reference("usual_characters"), build_reference("usual_words")
    )


def _without_digits(characters: Column) -> Column:
    return F.filter(characters, lambda _, index: index != _CLASS_INDEX["digit"])


def _exceeds_limit(distance: Column, limit: float, histogram: Column) -> Column:
    """Check whether a distance exceeds the limit after allowing for sampling noise in short texts."""
    noise = F.try_divide(_NOISE_BITS * F.size(histogram), total(histogram))
    return F.coalesce(distance**2 > limit**2 + noise, F.lit(False))
