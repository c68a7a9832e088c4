"""Deduplicate sequences of lines across the corpus using sliding windows, keeping the first occurrence."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetsift.llm.corpus import BucketedTexts
from fleetsift.llm.expressions import index_range, let, windows

_WHITESPACE = " \t\v\f\r"


def remove_repeated_lines(docs: DataFrame, window: int = 3) -> DataFrame:
    """Remove every sequence of `window` consecutive lines that also occurs earlier, in this or another document.

    Documents are ordered by id. Lines are split on line feeds and trimmed for comparison. Blank lines don't count
    towards a window, and are dropped only inside a removed span. A text with fewer than `window` lines is unchanged,
    and a null or empty one has no lines. Rows with a null id are dropped, and the rest are deduplicated by id.

    Only the first occurrence of each window is computed; all others are duplicates. Map-side aggregation therefore
    reduces a hot window to one row per task before the shuffle, and windows are never used as a join key.

    Returns one row per document: `doc_id`, the remaining `text`, the removed line `spans`, `n_lines` and `n_removed`.
    """
    if window < 1:
        raise ValueError("A window must hold at least one line.")
    corpus = BucketedTexts(docs)
    lines = F.when(F.col("text") != "", F.split("text", "\n")).otherwise(
        F.array().cast("array<string>")
    )

    non_blank = F.array_remove(F.transform(lines, _trim_line), "")
    line_windows = F.posexplode(
        let(non_blank, lambda non_blank: windows(non_blank, window, "\n"))
    ).alias("place", "lines")
    fingerprint = F.substring(F.unhex(F.sha2("lines", 256)), 1, 16)
    by_window = corpus.texts.select("doc_id", line_windows).groupBy(fingerprint)
    first_occurrences = by_window.agg(F.min(F.struct("doc_id", "place")).alias("at"))
    first_by_doc = (
        first_occurrences.select("at.*")
        .groupBy("doc_id")
        .agg(F.collect_list("place").alias("first_places"))
    )

    first_positions = F.coalesce("first_places", F.array().cast("array<int>"))
    annotated = corpus.with_fact(first_by_doc, "first_places").select(
        "doc_id", lines.alias("lines"), first_positions.alias("firsts")
    )
    annotated = annotated.select(
        "doc_id",
        "lines",
        _duplicate_line_spans(F.col("lines"), F.col("firsts"), window).alias("spans"),
    )
    removed_indices = F.flatten(
        F.transform("spans", lambda span: F.sequence(span["start"], span["end"] - 1))
    )
    retained_lines = F.transform(
        F.array_except(index_range(F.size("lines")), removed_indices),
        lambda i: F.col("lines")[i],
    )
    return annotated.select(
        "doc_id",
        F.array_join(retained_lines, "\n").alias("text"),
        "spans",
        F.size("lines").cast("long").alias("n_lines"),
        F.size(removed_indices).cast("long").alias("n_removed"),
    )


def _trim_line(line: Column) -> Column:
    return F.btrim(line, F.lit(_WHITESPACE))


def _duplicate_line_spans(
    lines: Column, first_positions: Column, window: int
) -> Column:
    """Return the merged line spans covered by all windows except those at `first_positions`."""

    def merge_windows(line_indices: Column, duplicates: Column) -> Column:
        first_windows = F.filter(
            duplicates,
            lambda pos, i: F.coalesce(
                pos - F.get(duplicates, i - 1) > window, F.lit(True)
            ),
        )
        last_windows = F.filter(
            duplicates,
            lambda pos, i: F.coalesce(
                F.get(duplicates, i + 1) - pos > window, F.lit(True)
            ),
        )
        return F.zip_with(
            first_windows,
            last_windows,
            lambda first, last: F.struct(
                line_indices[first].alias("start"),
                (line_indices[last + window - 1] + 1).alias("end"),
            ),
        )

    def build_spans(line_indices: Column) -> Column:
        duplicates = F.array_except(
            index_range(F.size(line_indices) - (window - 1)), first_positions
        )
        return let(
            duplicates, lambda duplicates: merge_windows(line_indices, duplicates)
        )

    return let(
        F.filter(index_range(F.size(lines)), lambda i: _trim_line(lines[i]) != ""),
        build_spans,
    )
