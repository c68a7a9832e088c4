"""Find the phrases of each language whose parts stand together far more often than apart."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetsift.cluster import discarding_intermediates, materialize
from fleetsift.llm.phrase_counts import SHARD_BYTES, count_phrases

# A score is the Dice coefficient in millionths.
_FULL_SCORE = 1_000_000
# Each round of picking the best phrases merges the winners of so many groups.
_MERGED_GROUPS = 256


def mine_collocations(
    docs: DataFrame,
    longest: int = 4,
    min_count: int = 30,
    contained_percent: int = 80,
    top: int = 2000,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Rank the phrases of two to `longest` words that a language has `min_count` times or more; its `top` ones stay.

    A-Z count as lower case. Words are separated by spaces and tabs, and no phrase crosses `.,;:!?` or a line break.
    Overlapping occurrences all count. A phrase is as strong as its weakest cut: the score of a cut is the Dice
    coefficient of the two parts, and the earlier of two equal cuts is reported. A phrase is left out if one longer
    phrase accounts for `contained_percent` of its occurrences. Equal scores go by count, and then by UTF-8 bytes.

    A null `lang` is the language `und`, and a null text has no words. Rows without an id are left out, and rows that
    share one are one document. A language without such phrases gets no rows.

    Returns `lang`, `rank` from 1, `phrase`, its `count`, the `left_count` and `right_count` of the parts at its weakest
    cut, `n_words` of the language, `score`, and the counts of its commonest `left_extension` and `right_extension` by
    one word; those are 0 if they stay below `min_count` or would exceed `longest`.
    """
    if longest < 2 or min(min_count, top) < 1:
        raise ValueError(
            "A collocation has at least two words, and the counts asked for must be positive."
        )
    with discarding_intermediates(docs.sparkSession):
        counts = count_phrases(docs, longest, min_count, shard_bytes)
        candidates = (
            counts.filter("length >= 2")
            .join(_max_extension_counts(counts), ["lang", "phrase"], "left")
            .fillna(0)
        )
        commonest = "CAST(greatest(left_extension, right_extension) AS decimal(20))"
        free = candidates.filter(
            f"{commonest} * 100 < greatest(CAST(count AS decimal(20)) * {contained_percent}, 1)"
        )
        best = _top_k_per_language(
            _with_min_split_score(free, counts), top, counts.count()
        )
        sizes = counts.filter("length = 0").select(
            "lang", F.col("count").alias("n_words")
        )
        figures = (
            "count",
            "left_count",
            "right_count",
            "n_words",
            "score",
            "left_extension",
            "right_extension",
        )
        return materialize(
            best.join(sizes, "lang").select("lang", "rank", "phrase", *figures),
            outlive_block=True,
        )


def _max_extension_counts(counts: DataFrame) -> DataFrame:
    """Per phrase, the count of its commonest extension by one word on each side. No longer one can be commoner."""
    shortened = counts.filter("length >= 3").selectExpr(
        "lang",
        """stack(2, substring_index(phrase, ' ', 1 - length), count, 0L, substring_index(phrase, ' ', length - 1), 0L,
        count) AS (phrase, left_extension, right_extension)""",
    )
    sides = (F.max(side).alias(side) for side in ("left_extension", "right_extension"))
    return shortened.groupBy("lang", "phrase").agg(*sides)


def _with_min_split_score(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Add `score`, `left_count` and `right_count`. Adaptive execution can split the joins on a common word."""
    cuts = phrases.selectExpr("*", "explode(sequence(1, length - 1)) AS cut")
    for side, words in (("left", "cut"), ("right", "cut - length")):
        parts = counts.selectExpr("lang", "phrase AS part", f"count AS {side}_count")
        cuts = cuts.withColumn(
            "part", F.expr(f"substring_index(phrase, ' ', {words})")
        ).join(parts, ["lang", "part"])
    score = f"CAST(count AS decimal(20)) * {2 * _FULL_SCORE} div (left_count + right_count) AS score"
    weakest = F.expr(f"min(struct({score}, cut, left_count, right_count)) AS weakest")
    return (
        cuts.groupBy(*phrases.columns)
        .agg(weakest)
        .select(*phrases.columns, "weakest.*")
    )


def _top_k_per_language(phrases: DataFrame, top: int, at_most: int) -> DataFrame:
    """The `top` of `at_most` so many phrases per language, with their `rank`. They are picked in ever fewer groups."""

    def best(rows: DataFrame, *group: Column) -> DataFrame:
        order = Window.partitionBy("lang", *group).orderBy(
            F.desc("score"), F.desc("count"), "phrase"
        )
        return rows.withColumn("rank", F.row_number().over(order).cast("long")).filter(
            F.col("rank") <= top
        )

    groups = at_most // (8 * top)
    while groups > 1:
        phrases = best(phrases, F.pmod(F.xxhash64("phrase"), F.lit(groups)))
        groups = groups // _MERGED_GROUPS
    return best(phrases)
