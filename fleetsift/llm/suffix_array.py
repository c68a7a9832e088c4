"""Build a suffix array over a bucket's text fragments and compute their longest previous factors."""

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from fleetsift.llm.arrays import (
    lengths_to_offsets,
    encode,
    is_run_start,
    expand_segments,
)
from fleetsift.llm.spans import Spans
from fleetsift.llm.texts import Bytes


class SuffixArray:
    """Sorted suffixes of short texts. Stores `row`, `start` and `length` for those of at least `min_length` bytes."""

    def __init__(self, texts: Bytes, min_length: int) -> None:
        sizes = np.diff(texts.bounds)
        row, start = expand_segments(sizes - min_length + 1)
        length = sizes[row] - start
        width = sizes.max() + 1
        # Zero-pad each text and increment its bytes so that end-of-text sorts first. UTF-8 never uses byte 255.
        padded = np.zeros((len(sizes), 2 * width), np.uint8)
        padded[np.arange(2 * width) < sizes[:, None]] = texts.data + 1
        sort_keys = sliding_window_view(padded.ravel(), width).view(f"S{width}")[
            row * 2 * width + start, 0
        ]
        order = np.argsort(sort_keys)
        self.row = row[order]
        self.start = start[order]
        self.length = length[order]
        self._spelled = sort_keys[order]

    def intervals(self, prefix_length: int) -> np.ndarray:
        """Return an ascending interval id per suffix, shared by suffixes with the same first `prefix_length` bytes."""
        return np.cumsum(is_run_start(self._spelled.astype(f"S{prefix_length}")))

    def common_prefix(self, ranks: np.ndarray, other_ranks: np.ndarray) -> np.ndarray:
        """Return the longest common prefix (LCP) length in bytes for each pair of suffixes."""
        lcp = np.minimum(self.length[ranks], self.length[other_ranks])
        distinct_pairs = np.flatnonzero(ranks != other_ranks)
        is_mismatch = np.not_equal(
            *(
                self._spelled[side[distinct_pairs], None].view(np.uint8)
                for side in (ranks, other_ranks)
            )
        )
        is_mismatch[np.arange(len(distinct_pairs)), lcp[distinct_pairs]] = True
        lcp[distinct_pairs] = is_mismatch.argmax(axis=1)
        return lcp


def long_factors(
    pieces: pa.ChunkedArray, doc_ids: np.ndarray, min_length: int
) -> Spans:
    """Return the longest previous factor at each fragment position, omitting those shorter than `min_length` bytes.

    Among all suffixes of earlier documents, the one that shares the longest prefix with a given suffix is the nearest
    before or after it in the suffix array (Crochemore and Ilie, 2008).
    """
    # Deduplicate fragments before sorting. Suffixes of identical fragments end up adjacent, with the same rank.
    codes, texts = encode(pieces.combine_chunks())
    suffixes = SuffixArray(Bytes(texts), min_length)
    copy_counts = np.bincount(codes)
    rank, copy_index = expand_segments(copy_counts[suffixes.row])
    fragment_ids = np.argsort(codes, kind="stable")[
        lengths_to_offsets(copy_counts)[suffixes.row][rank] + copy_index
    ]
    suffix_counts = np.bincount(suffixes.row)[codes]
    suffix_array = (
        lengths_to_offsets(suffix_counts)[fragment_ids] + suffixes.start[rank]
    )

    doc_rank = np.unique(doc_ids, return_inverse=True)[1][fragment_ids]
    interval_offset = suffixes.intervals(min_length)[rank] << 32
    factors = np.zeros(len(suffix_array), np.int64)
    for direction in (1, -1):
        # Matches across intervals are too short. Offset those suffixes to rank as later documents and stop early.
        nearest = previous_smaller(
            (doc_rank - direction * interval_offset)[::direction]
        )
        found = np.flatnonzero(nearest >= 0)
        ranks = rank[::direction]
        positions = suffix_array[::direction][found]
        factors[positions] = np.maximum(
            factors[positions],
            suffixes.common_prefix(ranks[found], ranks[nearest[found]]),
        )
    owner, start = (column[factors > 0] for column in expand_segments(suffix_counts))
    return Spans(owner, start, start + factors[factors > 0])


def previous_smaller(values: np.ndarray) -> np.ndarray:
    """Return the index of the nearest preceding smaller value for each element, or -1 if there is none.

    Each search skips back over aligned blocks of increasing size until one contains a smaller value, then descends into
    that block, so it takes O(log n) steps in the worst case.
    """
    nearest = np.full(len(values), -1)
    # Invariant: at each level, a pending search has ruled out all blocks from `boundary` onwards.
    pending = boundary = np.flatnonzero(values > np.minimum.accumulate(values))
    minima, levels = values, []
    while len(pending):
        found = minima[boundary - 1] < values[pending]
        block = boundary[found] - 1
        threshold = values[pending[found]]
        for child_minima in reversed(levels):
            block = 2 * block + (child_minima[2 * block + 1] < threshold)
        nearest[pending[found]] = block
        levels.append(minima)
        pending = pending[~found]
        boundary = boundary[~found] // 2
        minima = np.minimum(minima[:-1:2], minima[1::2])
    return nearest
