"""Column expressions for character, word and repetition statistics of a text. None of them requires a shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetsift.llm.corpus import WORD_PATTERN
from fleetsift.llm.expressions import let, total

# Each character is assigned to the first matching class. Unmatched characters go to a final catch-all class.
CHARACTER_CLASSES = {
    "lower": r"[a-z\p{Ll}\p{Lo}\p{Lm}\p{M}]",
    "space": r"[\x20\x09-\x0D]",
    "upper": r"\p{L}",
    "symbol": r"[#*$%&|<>]",
    "emphasis": r"[!?]",
    "punctuation": r"\p{P}",
    "digit": r"\p{N}",
}


def words_of(text: Column) -> Column:
    """Split text into words on ASCII whitespace. A single-character delimiter is several times faster than a regex."""
    for whitespace in "\t\n\v\f\r":
        text = F.replace(text, F.lit(whitespace), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def count_occurrences(text: Column, substring: Column) -> Column:
    """Count the non-overlapping occurrences of `substring` in `text`."""
    return (
        (F.octet_length(text) - F.octet_length(F.replace(text, substring)))
        / F.octet_length(substring)
    ).cast("int")


def character_histogram(text: Column) -> Column:
    """Count code points per character class. Each class is removed as it is counted, so later passes scan less text."""

    def count_classes(text: Column, patterns: Sequence[str]) -> Column:
        def concat_counts(remaining: Column) -> Column:
            return F.concat(
                F.array(F.length(text) - F.length(remaining)),
                count_classes(remaining, patterns[1:]),
            )

        if not patterns:
            return F.array(F.length(text))
        return let(F.regexp_replace(text, f"{patterns[0]}+", ""), concat_counts)

    def add_fast_path_counts(remaining: Column) -> Column:
        fast_counts = let(
            count_occurrences(text, F.lit(" ")),
            lambda n: F.array(F.length(text) - F.length(remaining) - n, n),
        )
        return F.zip_with(
            count_classes(remaining, [*CHARACTER_CLASSES.values()]),
            fast_counts,
            lambda a, b: a + F.coalesce(b, F.lit(0)),
        )

    # Fast path: runs of a-z and spaces make up most of a text, so strip them first in a single pass.
    return let(F.regexp_replace(text, "[ a-z]+", ""), add_fast_path_counts)


def word_histogram(
    words: Column, vocabulary: Column, n_words: Column | None = None
) -> Column:
    """Return the out-of-vocabulary word count, followed by the count of each word in `vocabulary`.

    If `n_words` (the word count of the full text) is given, `words` may omit out-of-vocabulary words.
    """
    total_words = F.size(words) if n_words is None else n_words

    def count_vocabulary_words(padded: Column) -> Column:
        return F.transform(
            vocabulary,
            lambda word: count_occurrences(
                padded, F.concat(F.lit(" "), word, F.lit(" "))
            ),
        )

    counts = let(
        F.concat(F.lit(" "), F.array_join(words, "  "), F.lit(" ")),
        count_vocabulary_words,
    )
    return let(
        counts,
        lambda counts: F.concat(F.array(total_words - total(counts, "int")), counts),
    )


def count_duplicate_lines(text: Column) -> Column:
    """Count the lines that duplicate an earlier line, ignoring lines without words."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines)))


def count_repeated_words(words: Column, hashes: Column, ngram_size: int) -> Column:
    """Count the words covered by n-grams of `ngram_size` words that occur more than once in the text.

    `hashes`, from `window_hashes`, cheaply rules out most n-grams. The remaining candidates are compared exactly.
    """

    def find_candidate_starts(hashes: Column) -> Column:
        packed = F.transform(
            hashes,
            lambda value, start: F.shiftleft(value.cast("long"), 32).bitwiseOR(start),
        )
        duplicates = _filter_duplicate_keys(
            packed, lambda entry: F.shiftright(entry, 32)
        )
        starts = F.transform(
            duplicates, lambda entry: entry.bitwiseAND(2**32 - 1).cast("int")
        )
        return F.when(
            F.size(F.array_distinct(hashes)) < F.size(hashes), starts
        ).otherwise(F.array())

    def build_ngram(start: Column) -> Column:
        ngram = F.concat_ws(" ", *(words[start + k] for k in range(ngram_size)))
        return F.struct(ngram.alias("words"), start.alias("start"))

    def count_covered_words(starts: Column) -> Column:
        return total(
            F.transform(
                starts,
                lambda start, i: F.least(
                    F.get(starts, i + 1) - start, F.lit(ngram_size)
                ),
            )
        )

    candidates = F.transform(let(hashes, find_candidate_starts), build_ngram)
    return let(
        F.sort_array(
            _filter_duplicate_keys(candidates, lambda entry: entry["words"])["start"]
        ),
        count_covered_words,
    )


def minhash_family_id(words: Column, hashes: Column, ngram_size: int) -> Column:
    """Return an id for the minimum-hash n-gram. The probability that two texts share it is their Jaccard similarity."""
    min_position = F.greatest(
        F.array_position(hashes, F.array_min(hashes)), F.lit(1)
    ).cast("int")
    return F.xxhash64(F.slice(words, min_position, ngram_size))


def window_hashes(words: Column, ngram_size: int) -> Column:
    """Compute a 32-bit hash of each word n-gram by combining the hashes of two shorter n-grams that cover it."""
    if ngram_size == 1:
        return F.transform(words, lambda word: F.hash(word))
    step = ngram_size // 2

    def combine_hashes(hashes: Column) -> Column:
        slices = (
            F.slice(hashes, start, F.greatest(F.size(hashes) - step, F.lit(0)))
            for start in (1, 1 + step)
        )
        return F.zip_with(
            *slices, lambda left, right: F.shiftleft(left, ngram_size).bitwiseXOR(right)
        )

    return let(window_hashes(words, ngram_size - step), combine_hashes)


def _filter_duplicate_keys(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Keep the entries whose key occurs more than once. Equal keys must be adjacent once the entries are sorted."""

    def keep_duplicates(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return key(entry).isin(
                key(F.get(sorted_entries, i - 1)), key(F.get(sorted_entries, i + 1))
            )

        return F.filter(sorted_entries, is_duplicate)

    return let(F.sort_array(entries), keep_duplicates)


def jensen_shannon_distance(left: Column, right: Column) -> Column:
    """Return the distance between two histograms, from 0 (same distribution) to 1 (disjoint); null if either is empty."""

    def normalize(histogram: Column) -> Column:
        return let(
            total(histogram, "double"),
            lambda total_count: F.transform(
                histogram, lambda n: F.try_divide(n, total_count)
            ),
        )

    def kl_term(p: Column, q: Column) -> Column:
        return F.when(p == 0, 0.0).otherwise(p * F.log2(2 * p / (p + q)))

    terms = F.zip_with(
        normalize(left),
        normalize(right),
        lambda p, q: (kl_term(p, q) + kl_term(q, p)) / 2,
    )
    return F.sqrt(F.abs(total(terms, "double")))
