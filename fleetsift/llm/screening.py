"""A Bloom filter (Bloom, 1970) that prefilters texts against a very large set of word n-grams in a single pass."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetsift.llm.arrays import mix_hash64, sliding_hash, expand_segments
from fleetsift.llm.parcels import bucket_count
from fleetsift.llm.texts import Words, chunks

_NUM_PROBES = 8
# Size of the bitmaps produced by Spark's `bitmap_construct_agg`.
_PAGE_BYTES = 4096


@dataclass(frozen=True)
class Screen:
    """An n-gram Bloom filter. It has no false negatives, and its false positive rate grows as it fills."""

    bitmap: Broadcast
    widths: list[int]
    words_of: Callable[[pa.Array], Words]

    @classmethod
    def build(
        cls,
        items: DataFrame,
        tokenize: Callable[[pa.Array], Words],
        get_width: Callable[[int], int],
        size_bytes: int,
    ) -> "Screen":
        """Build a filter of about `size_bytes` from each `text`'s n-grams, where n is `get_width(word_count)`."""
        pages = np.zeros((bucket_count(size_bytes, _PAGE_BYTES), _PAGE_BYTES), np.uint8)
        num_bits = 8 * pages.size
        page_bits = 8 * _PAGE_BYTES

        def emit_bit_positions(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in chunks(batches):
                for width, _, hashes in _iter_ngram_hashes(
                    tokenize(batch["text"]), get_width
                ):
                    for probe in range(_NUM_PROBES):
                        page, bit = np.divmod(
                            _bit_index(hashes, probe, num_bits), page_bits
                        )
                        yield pa.record_batch(
                            {
                                "page": page,
                                "bit": bit,
                                "width": np.full(len(bit), width),
                            }
                        )

        by_page = items.mapInArrow(
            emit_bit_positions, "page long, bit long, width long"
        ).groupBy("page")
        page_bitmaps = by_page.agg(
            F.bitmap_construct_agg("bit").alias("bitmap"),
            F.collect_set("width").alias("widths"),
        )
        page_bitmaps = page_bitmaps.toArrow()
        for page, bitmap in zip(
            page_bitmaps["page"].to_pylist(), page_bitmaps["bitmap"]
        ):
            pages[page] = np.frombuffer(bitmap.as_buffer(), np.uint8)
        widths = pc.unique(pc.list_flatten(page_bitmaps["widths"])).to_pylist()
        return cls(
            items.sparkSession.sparkContext.broadcast(pages.ravel()), widths, tokenize
        )

    def sightings(self, texts: DataFrame) -> DataFrame:
        """Return the `doc_id` and hash (`run`) of each n-gram in `text` that passes the filter."""

        def find_candidates(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in chunks(batches):
                yield from self._passing(batch)

        return texts.mapInArrow(find_candidates, "doc_id long, run long")

    def _passing(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        words = self.words_of(batch["text"])
        bitmap = self.bitmap.value
        word_hashes = words.values()
        for width in self.widths:
            hashes = sliding_hash(word_hashes, width)
            starts = np.arange(len(hashes))
            # Most n-grams fail the first probe and skip the remaining ones.
            for probe in range(_NUM_PROBES):
                byte, bit = np.divmod(
                    _bit_index(hashes[starts], probe, 8 * len(bitmap)), 8
                )
                starts = starts[(bitmap[byte] >> bit) % 2 == 1]
            doc_ids = batch["doc_id"].take(
                np.searchsorted(words.bounds, starts, "right") - 1
            )
            yield pa.record_batch(
                {"doc_id": doc_ids, "run": hashes[starts].view(np.int64)}
            )


def list_ngram_hashes(
    items: DataFrame,
    tokenize: Callable[[pa.Array], Words],
    get_width: Callable[[int], int],
) -> DataFrame:
    """Return the hash (`run`) and item `shard` of each n-gram that a `Screen` built from `items` would contain."""

    def emit_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            for _, rows, hashes in _iter_ngram_hashes(
                tokenize(batch["text"]), get_width
            ):
                yield pa.record_batch(
                    {"run": hashes.view(np.int64), "shard": batch["shard"].take(rows)}
                )

    return items.mapInArrow(emit_hashes, "run long, shard long")


def _iter_ngram_hashes(
    words: Words, get_width: Callable[[int], int]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each distinct width with the row indices and n-gram hashes of the texts that use it."""
    lengths = np.diff(words.bounds)
    widths = np.array([get_width(length) for length in lengths.tolist()])
    rows, positions = expand_segments(np.where(widths > 0, lengths - widths + 1, 0))
    starts = words.bounds[rows] + positions
    word_hashes = words.values()
    for width in np.unique(widths[rows]).tolist():
        has_width = widths[rows] == width
        yield width, rows[has_width], sliding_hash(word_hashes, width)[
            starts[has_width]
        ]


def _bit_index(hashes: np.ndarray, probe: int, num_bits: int) -> np.ndarray:
    return (mix_hash64(hashes + probe) % num_bits).astype(np.int64)
