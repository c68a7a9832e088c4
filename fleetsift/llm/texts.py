"""A batch of texts within a task, seen as a sequence of units: bytes or words."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from fleetsift.llm.arrays import lengths_to_offsets, encode, is_run_start

WHITE_SPACE = b" \t\n\v\f\r"
CHUNK_BYTES = 4 << 20


def chunks(
    batches: Iterable[pa.RecordBatch],
    size: int = CHUNK_BYTES,
    text_columns: Sequence[str] = ("text",),
) -> Iterator[pa.RecordBatch]:
    """Slices of about `size` bytes of whole texts. Work on a slice takes a multiple of its size in memory."""
    for batch in batches:
        lengths = sum(pc.binary_length(batch[name]).to_numpy() for name in text_columns)
        cuts = np.flatnonzero(is_run_start(lengths_to_offsets(lengths)[:-1] // size))
        for first, end in pairwise([*cuts, len(batch)]):
            yield batch.slice(first, end - first)


def binary_array(data: np.ndarray | bytes, bounds: np.ndarray) -> pa.Array:
    """The bytes between consecutive bounds, as an Arrow array that shares their memory."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


class Bytes:
    """The bytes of the texts end to end in `data`; text i reaches from `bounds[i]` to `bounds[i + 1]`."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray) -> None:
        texts = texts.cast(pa.large_binary())
        texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        self.data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        self.bounds = offsets - offsets[0]

    def values(self) -> np.ndarray:
        """A number for every unit, which is the same for equal units in any batch."""
        return self.data

    def byte_ranges(
        self, first: np.ndarray, end: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Where in `data` the units from `first` up to `end` lie."""
        return first, end

    def is_any_of(self, wanted: bytes) -> np.ndarray:
        """Whether each byte is one of those given."""
        return np.frombuffer(
            self.data.tobytes().translate(bytes(byte in wanted for byte in range(256))),
            bool,
        )


class Words:
    """The words of the texts, as `starts` and `ends` in `data`; text i has words `bounds[i]` up to `bounds[i + 1]`."""

    def __init__(
        self, texts: pa.Array | pa.ChunkedArray, separators: bytes = WHITE_SPACE
    ) -> None:
        raw = Bytes(texts)
        self.data = raw.data
        self._separators = separators
        in_word = ~raw.is_any_of(separators)
        # Whether a word runs on across the gap before each byte.
        runs_on = np.zeros(len(self.data) + 1, bool)
        runs_on[1:-1] = in_word[:-1] & in_word[1:]
        runs_on[raw.bounds] = False
        self.starts = np.flatnonzero(in_word & ~runs_on[:-1])
        self.ends = np.flatnonzero(in_word & ~runs_on[1:]) + 1
        self.bounds = np.searchsorted(self.starts, raw.bounds)

    def array(self) -> pa.Array:
        """The words themselves."""
        return binary_array(
            self.data.tobytes().translate(None, self._separators),
            lengths_to_offsets(self.ends - self.starts),
        )

    def values(self) -> np.ndarray:
        """A number for every unit, which is the same for equal units in any batch."""
        codes, vocabulary = encode(self.array())
        return hash_strings(vocabulary)[codes]

    def byte_ranges(
        self, first: np.ndarray, end: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Where in `data` the units from `first` up to `end` lie."""
        return self.starts[first], self.ends[end - 1]


Units = Bytes | Words


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of every string."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, strings.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(strings),
    )


def extract_ranges(units: Units, first: np.ndarray, end: np.ndarray) -> pa.Array:
    """The text of each range of units. Ranges may overlap."""
    starts, ends = units.byte_ranges(first, end)
    views = pa.LargeListViewArray.from_arrays(
        starts, ends - starts, pa.array(units.data)
    )
    return binary_array(views.flatten().to_numpy(), lengths_to_offsets(ends - starts))
