"""NumPy helpers for ragged arrays, where each row is a contiguous segment of one flat array."""

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST = 0xBF58476D1CE4E5B9
_SECOND = 0x94D049BB133111EB


def columns(table: pa.Table | pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Return the named columns as NumPy arrays."""
    return [table[name].to_numpy(zero_copy_only=False) for name in names]


def encode(values: pa.Array | np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode values, returning their zero-based indices and the dictionary."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.indices.to_numpy(), encoded.dictionary


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def expand_segments(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's segment index and its position within that segment."""
    segment_ids = np.repeat(np.arange(len(lengths)), lengths)
    return (
        segment_ids,
        np.arange(len(segment_ids)) - lengths_to_offsets(lengths)[segment_ids],
    )


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask that marks the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def iter_key_groups(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[pa.Table]:
    """Yield one table per run of consecutive rows with equal keys, even if the run spans batches."""

    def split_by_key(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        is_start = np.logical_or.reduce(
            [is_run_start(values) for values in columns(batch, *keys)]
        )
        return (
            batch[start:end]
            for start, end in pairwise([*np.flatnonzero(is_start), len(batch)])
        )

    parts = (part for batch in batches for part in split_by_key(batch))
    return (
        pa.Table.from_batches(run)
        for _, run in groupby(parts, lambda part: [part[key][0] for key in keys])
    )


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    values = np.sort(values)
    return values[is_run_start(values)]


def union(*sorted_arrays: np.ndarray) -> np.ndarray:
    """Return the distinct values of presorted arrays. A stable sort only has to merge them."""
    values = np.sort(np.concatenate(sorted_arrays), kind="stable")
    return values[is_run_start(values)]


def group_minimum(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the minimum value of each element's group. Group IDs are zero-based."""
    minimums = np.full(group_ids.max(initial=0) + 1, np.iinfo(np.int64).max)
    np.minimum.at(minimums, group_ids, values)
    return minimums[group_ids]


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection that distributes 64-bit integers uniformly."""
    values = values.astype(np.uint64)
    for shift, multiplier in ((30, _FIRST), (27, _SECOND)):
        values ^= values >> shift
        values *= multiplier
    values ^= values >> 31
    return values


def _doubling_steps(window_size: int) -> Iterator[tuple[int, int]]:
    """Yield the current length and the increment for each step that grows a window from 1 to `window_size`."""
    length = 1
    while length < window_size:
        step = min(length, window_size - length)
        yield length, step
        length += step


def sliding_hash(values: np.ndarray, window_size: int) -> np.ndarray:
    """Compute a 64-bit hash of each sliding window of `window_size` values."""
    values = values.astype(np.uint64, copy=False)
    for length, step in _doubling_steps(window_size):
        values = values[:-step] * pow(_GOLDEN, length, 1 << 64) + values[step:]
    return mix_hash64(values)


def sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    """Compute the minimum of each sliding window of `window_size` values."""
    for _, step in _doubling_steps(window_size):
        values = np.minimum(values[:-step], values[step:])
    return values
