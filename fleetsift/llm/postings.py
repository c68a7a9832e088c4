"""Block-max inverted index for one document shard: compressed posting blocks, each with its maximum impact score."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetsift.llm.arrays import (
    lengths_to_offsets,
    columns,
    encode,
    is_run_start,
    expand_segments,
)
from fleetsift.llm.texts import Bytes, Words, binary_array

# A block holds `size` postings for a term, covering shard-local document indices `first` to `last`; `best` is their
# maximum impact. The row with the empty term instead stores the shard's document ids and length norms.
BLOCK_SCHEMA = "shard long, term binary, block int, first int, last int, size int, best int, data binary"

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_CONTINUATION_BIT = 128


@dataclass(frozen=True)
class Bm25:
    """Fixed-point BM25, so scores and their bounds are exact regardless of summation order.

    Each term contributes its weight times its impact. `k1` is given in tenths and `b` in percent.
    """

    k1_tenths: int = 12
    b_percent: int = 75

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1 can't be negative, and b must lie between 0 and 100 percent."
            )

    def weight(self, doc_freq: Column, num_docs: int) -> Column:
        """Return a term's inverse document frequency in thousandths."""
        return F.floor(1000 * F.ln((2 * num_docs + 2) / (2 * doc_freq + 1)))

    def norms(
        self, doc_lengths: np.ndarray, num_docs: int, total_terms: int
    ) -> np.ndarray:
        """Return each document's length normalization factor in percent, where 100 corresponds to the mean length."""
        scaled_lengths = (
            self.b_percent * doc_lengths.astype(object) * num_docs // total_terms
        )
        return (100 - self.b_percent + scaled_lengths).astype(np.int64)

    def impacts(self, term_freqs: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Return the saturated term frequencies, in millionths of a term's full weight."""
        return (
            1_000_000_000 * term_freqs // (1000 * term_freqs + self.k1_tenths * norms)
        )


def split_terms(texts: pa.Array) -> Words:
    """Tokenize texts into runs of ASCII letters, digits and non-ASCII characters, lowercasing only A-Z."""
    return Words(pc.ascii_lower(texts), _SEPARATORS)


def count_terms(terms: Words) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the vocabulary and each posting's term id, document index and term frequency, sorted by term and document."""
    term_ids, vocabulary = encode(terms.array())
    keys = term_ids.astype(np.int64) << 32
    keys |= np.repeat(np.arange(len(terms.bounds) - 1), np.diff(terms.bounds))
    keys.sort()
    run_starts = np.flatnonzero(is_run_start(keys))
    return (
        vocabulary.cast(pa.binary()),
        *np.divmod(keys[run_starts], 1 << 32),
        np.diff(run_starts, append=len(keys)),
    )


def index_shard(
    batch: pa.RecordBatch, scorer: Bm25, corpus_stats: tuple[int, int], block_size: int
) -> list[pa.RecordBatch]:
    """Index a batch of documents as `BLOCK_SCHEMA` rows, using the minimum document id as the shard id.

    `corpus_stats` holds the total number of documents and terms in the corpus.
    """
    terms, doc_ids = split_terms(batch["text"]), batch["doc_id"].to_numpy()
    if not len(terms.starts):
        return []
    norms = scorer.norms(np.diff(terms.bounds), *corpus_stats)
    vocabulary, term_ids, doc_indices, term_freqs = count_terms(terms)
    del terms
    doc_freqs = np.bincount(term_ids)
    term_ids, block_numbers = expand_segments(-(-doc_freqs // block_size))
    bounds = np.append(
        starts := lengths_to_offsets(doc_freqs)[term_ids] + block_numbers * block_size,
        len(doc_indices),
    )
    deltas = np.diff(doc_indices, prepend=0)
    deltas[starts] = 0
    data, widths = _encode_varints(
        np.column_stack((deltas, term_freqs)).astype(np.uint32).ravel()
    )
    data = binary_array(
        data, lengths_to_offsets(np.add.reduceat(widths, 2 * starts, dtype=np.int64))
    ).cast(pa.binary())
    max_impacts = np.maximum.reduceat(
        scorer.impacts(term_freqs, norms[doc_indices]), starts
    )

    def build_batch(
        terms: pa.Array, data: pa.Array, *metadata: np.ndarray
    ) -> pa.RecordBatch:
        metadata_cols = dict(
            zip(
                ("block", "first", "last", "size", "best"),
                (values.astype(np.int32) for values in metadata),
            )
        )
        return pa.record_batch(
            {
                "shard": np.full(len(terms), doc_ids.min()),
                "term": terms,
                **metadata_cols,
                "data": data,
            }
        )

    header_batch = build_batch(
        pa.array([b""]),
        pa.array([np.stack((doc_ids, norms)).tobytes()]),
        *np.zeros((5, 1)),
    )
    first_docs = doc_indices[starts]
    last_docs = doc_indices[bounds[1:] - 1]
    return [
        header_batch,
        build_batch(
            vocabulary.take(term_ids),
            data,
            block_numbers,
            first_docs,
            last_docs,
            np.diff(bounds),
            max_impacts,
        ),
    ]


class Shard:
    """A subset of a shard's posting lists, numbered from 0, read from `BLOCK_SCHEMA` rows sorted by term and block."""

    def __init__(self, rows: pa.Table, scorer: Bm25) -> None:
        self.doc_ids, self._norms = np.frombuffer(
            rows["data"][0].as_py(), np.int64
        ).reshape(2, -1)
        block_numbers, self._first, last_docs, self._sizes, max_impacts = columns(
            rows[1:], "block", "first", "last", "size", "best"
        )
        self._data = Bytes(rows["data"][1:])
        self._scoring = scorer
        self.list_maxima = np.maximum.reduceat(
            max_impacts, np.flatnonzero(block_numbers == 0)
        )
        # Pack list id and document index into one sort key. A trailing empty sentinel block represents a lookup miss.
        list_prefixes = np.cumsum(block_numbers == 0) - 1 << 32
        self._no_block = len(max_impacts)
        self._begins = np.append(list_prefixes | self._first, np.iinfo(np.int64).max)
        self._ends = list_prefixes | last_docs
        self.block_maxima = np.append(max_impacts, 0)

    def blocks_between(
        self, list_ids: np.ndarray, low: int, high: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the blocks of the given posting lists that overlap the document index range [low, high).

        Returns the position in `list_ids` of each block's posting list, and the block indices.
        """
        starts = np.searchsorted(self._ends, list_ids << 32 | low)
        ends = np.searchsorted(self._begins, list_ids << 32 | high)
        list_positions, offsets = expand_segments(ends - starts)
        return list_positions, starts[list_positions] + offsets

    def blocks_at(self, list_id: int, doc_indices: np.ndarray) -> np.ndarray:
        """Return the block of a posting list that could contain each document, or the sentinel block if none could."""
        keys = list_id << 32 | doc_indices
        blocks = np.searchsorted(self._ends, keys)
        return np.where(self._begins[blocks] <= keys, blocks, self._no_block)

    def impacts_at(self, blocks: np.ndarray, doc_indices: np.ndarray) -> np.ndarray:
        """Return each document's impact, or 0 if it is not in the posting list.

        `doc_indices` must be in ascending order, and `blocks` must be their result from `blocks_at`.
        """
        _, posting_docs, impacts = self.decompress(
            blocks[is_run_start(blocks) & (blocks != self._no_block)]
        )
        impact_by_doc = np.zeros(len(self.doc_ids), np.int64)
        impact_by_doc[posting_docs] = impacts
        return impact_by_doc[doc_indices]

    def decompress(
        self, blocks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Decode blocks and return, for each posting, its block's position in `blocks`, its document index and its impact."""
        starts = self._data.bounds[blocks]
        sizes = self._sizes[blocks]
        block_positions, offsets = expand_segments(
            self._data.bounds[blocks + 1] - starts
        )
        deltas, term_freqs = (
            _decode_varints(self._data.data[starts[block_positions] + offsets])
            .reshape(-1, 2)
            .T
        )
        block_positions = np.repeat(np.arange(len(blocks)), sizes)
        prefix_sums = deltas.cumsum()
        doc_indices = (
            prefix_sums
            + (self._first[blocks] - prefix_sums[lengths_to_offsets(sizes)[:-1]])[
                block_positions
            ]
        )
        return (
            block_positions,
            doc_indices,
            self._scoring.impacts(term_freqs, self._norms[doc_indices]),
        )


def _encode_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode 32-bit integers as varints, with seven data bits per byte and the high bit as a continuation flag.

    Returns the encoded bytes and the byte width of each value.
    """
    widths = np.ones(len(values), np.uint8)
    while (needs_more_bytes := values >> 7 * int(widths.max()) > 0).any():
        widths += needs_more_bytes
    byte_positions = np.arange(widths.max(), dtype=np.uint8)
    encoded = (values[:, None] >> 7 * byte_positions).astype(
        np.uint8
    ) % _CONTINUATION_BIT
    encoded[byte_positions + 1 < widths[:, None]] += _CONTINUATION_BIT
    return encoded[byte_positions < widths[:, None]], widths


def _decode_varints(data: np.ndarray) -> np.ndarray:
    last_byte_indices = np.flatnonzero(data < _CONTINUATION_BIT)
    values = data[last_byte_indices].astype(np.int64)
    widths = np.diff(last_byte_indices, prepend=-1)
    for offset in range(1, widths.max(initial=1)):
        pending = np.flatnonzero(widths > offset)
        values[pending] = (
            values[pending] << 7
            | data[last_byte_indices[pending] - offset] - _CONTINUATION_BIT
        )
    return values
