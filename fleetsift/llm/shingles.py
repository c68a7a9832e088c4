"""Word shingling for a batch of texts: exact set sizes and overlaps, and min-max hash signatures."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fleetsift.llm.arrays import (
    lengths_to_offsets,
    distinct,
    encode,
    mix_hash64,
    sliding_hash,
    expand_segments,
)
from fleetsift.llm.texts import Words, hash_strings


class Shingles:
    """ASCII-lowercased shingles of `width` words. A shorter text with at least one word yields a single shingle."""

    def __init__(self, texts: pa.Array, width: int) -> None:
        words = Words(pc.ascii_lower(texts))
        codes, self._vocabulary = encode(words.array())
        lengths = np.diff(words.bounds)
        # Code 0 is reserved for padding short texts to one full shingle.
        padding = np.where(lengths > 0, np.maximum(width - lengths, 0), 0)
        self._codes = np.insert(codes + 1, np.repeat(words.bounds[1:], padding), 0)
        self.counts = np.maximum(lengths + padding - width + 1, 0)
        self._rows, positions = expand_segments(self.counts)
        self._starts = lengths_to_offsets(lengths + padding)[self._rows] + positions
        self._width = width

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each shingle, in text order. `counts` holds the number of shingles per text."""
        word_hashes = np.insert(hash_strings(self._vocabulary), 0, 0)[self._codes]
        return sliding_hash(word_hashes, self._width)[self._starts]

    def union_sizes(self, group_ids: np.ndarray) -> np.ndarray:
        """Return the exact number of distinct shingles per group, given each text's zero-based group id."""
        return np.bincount(self.sets(group_ids)[0], minlength=group_ids.max() + 1)

    def sets(self, group_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return distinct (group id, shingle id) pairs as two arrays, by group. Ids are collision-free per batch."""
        radix = len(self._vocabulary) + 1
        group_count = int(group_ids.max()) + 1
        max_safe_limit = np.iinfo(np.int64).max // max(radix, group_count)
        # Pack each shingle's word codes as base-`radix` digits, re-encoding whenever another digit would overflow.
        shingle_ids = np.zeros(len(self._starts), np.int64)
        id_limit = 1
        for offset in range(self._width):
            shingle_ids = shingle_ids * radix + self._codes[self._starts + offset]
            id_limit = id_limit * radix
            if id_limit > max_safe_limit:
                shingle_ids, id_limit = encode(shingle_ids)[0].astype(np.int64), len(
                    shingle_ids
                )
        return np.divmod(
            distinct(group_ids[self._rows] * id_limit + shingle_ids), id_limit
        )

    def signatures(self, num_permutations: int) -> np.ndarray:
        """Return each text's minimum hash per permutation, followed by the maximums. Texts without words get zeros.

        The probability that two sets agree on a signature value is their Jaccard similarity (Ji et al., ICDM 2013).
        """
        hashes = self.hashes().astype(np.uint32)
        nonempty_rows = np.flatnonzero(self.counts)
        offsets = lengths_to_offsets(self.counts)[nonempty_rows]
        permuted = np.empty_like(hashes)
        signatures = np.zeros((2, num_permutations, len(self.counts)), np.uint32)
        # Multiplying by an odd number permutes the 32-bit integers.
        for index, multiplier in enumerate(
            mix_hash64(np.arange(1, num_permutations + 1)).astype(np.uint32) | 1
        ):
            np.multiply(hashes, multiplier, out=permuted)
            signatures[0, index, nonempty_rows] = np.minimum.reduceat(permuted, offsets)
            signatures[1, index, nonempty_rows] = np.maximum.reduceat(permuted, offsets)
        return signatures.reshape(2 * num_permutations, -1).T


def band_keys(signatures: np.ndarray, rows_per_band: int) -> np.ndarray:
    """Return each signature's LSH keys, hashing each band of `rows_per_band` consecutive values with its index."""
    bands = signatures.reshape(len(signatures), -1, rows_per_band)
    keys = np.arange(bands.shape[1], dtype=np.uint64) << 32
    for row in range(rows_per_band):
        keys = mix_hash64(keys + bands[:, :, row])
    return keys.view(np.int64)
