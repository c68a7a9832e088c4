"""A bidirectional FM-index over word ids (Ferragina and Manzini, 2000; Lam et al., 2009), to list a shard's phrases.

A phrase is represented by two suffix array intervals: one for the text and one for the reversed text. The
Burrows-Wheeler transform (BWT) stores the word preceding each suffix, so the first interval gives all left extensions
with their counts, and the second all right extensions. Extending either way yields both intervals of the new phrases.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from fleetsift.llm.arrays import lengths_to_offsets, is_run_start, expand_segments

# Sentinel id that delimits text segments and never appears in a phrase.
SEPARATOR = 0
LEFT, RIGHT = 0, 1


class Phrases(NamedTuple):
    """Distinct phrases of equal length: one row of `words` each, their `counts`, and interval `starts` per direction."""

    words: np.ndarray
    counts: np.ndarray
    starts: tuple[np.ndarray, np.ndarray]


class BidirectionalIndex:
    """FM-index of a separator-terminated text. Suffixes are sorted only deep enough for phrases of `longest` words."""

    def __init__(self, text: np.ndarray, longest: int) -> None:
        self._longest = longest
        self._frequencies = np.bincount(text)
        self._first_words = np.repeat(
            np.arange(len(self._frequencies)), self._frequencies
        )
        # Sort the BWT rows by word in each direction. This answers all rank queries via the LF mapping: the k-th row
        # with a given word maps to the k-th suffix that starts with it.
        bwts = (
            sequence[_sort_suffixes(sequence, longest - 1) - 1]
            for sequence in (text, text[::-1])
        )
        packed_keys = (
            bwt.astype(np.int64) << 32 | np.arange(len(text)) for bwt in bwts
        )
        self._ranked_rows = [np.sort(keys).astype(np.int32) for keys in packed_keys]

    def phrases(self) -> Iterator[Phrases]:
        """Yield all phrases of each length from 1 to `longest`, extending alternately to the right and left."""
        root_count = np.array([len(self._first_words)])
        start = np.zeros(1, np.int64)
        phrases = Phrases(np.empty((1, 0), np.int32), root_count, (start, start))
        for length in range(self._longest):
            yield (phrases := self.extend(phrases, RIGHT if length % 2 else LEFT))

    def extend(self, phrases: Phrases, side: int) -> Phrases:
        """Return all one-word extensions on `side`, with counts. The phrases must have fewer than `longest` words."""
        phrase_ids, offsets = expand_segments(phrases.counts)
        phrase_by_row = np.full(len(self._first_words), -1)
        phrase_by_row[phrases.starts[side][phrase_ids] + offsets] = phrase_ids
        keys = phrase_by_row[self._ranked_rows[side]] << 32 | self._first_words
        boundaries = np.append(np.flatnonzero(is_run_start(keys)), len(keys))
        matches = np.flatnonzero(keys[boundaries[:-1]] >= 0)
        matches = matches[np.argsort(keys[boundaries[matches]])]
        starts = boundaries[matches]
        counts = np.diff(boundaries)[matches]
        parent_ids = keys[starts] >> 32
        new_words = self._first_words[starts].astype(np.int32)
        # In the opposite direction, the extensions partition the parent phrase's interval in word order.
        opposite_starts = (
            phrases.starts[1 - side] - lengths_to_offsets(phrases.counts)[:-1]
        )[parent_ids] + lengths_to_offsets(counts)[:-1]

        is_word = new_words != SEPARATOR
        step = 1 if side == LEFT else -1
        words = np.column_stack(
            (new_words[is_word], phrases.words[parent_ids[is_word]])[::step]
        )
        return Phrases(
            words, counts[is_word], (starts[is_word], opposite_starts[is_word])[::step]
        )


def _sort_suffixes(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of the text's rotations, sorted by their first `depth` words."""
    keys = np.zeros(len(text), np.int64)
    radix = int(text.max()) + 1
    key_bound = 1
    for offset in range(depth):
        if key_bound * radix > np.iinfo(np.int64).max:
            keys = np.unique(keys, return_inverse=True)[1]
            key_bound = len(text)
        keys = keys * radix + np.roll(text, -offset)
        key_bound = key_bound * radix
    return np.argsort(keys)
