"""Lossless dictionary encoding of words as variable-length codes, used to reduce shuffle size.

A code is zero or more bytes below 128 followed by one byte with the high bit set, so codes are self-delimiting. The
most frequent words get codes of one to three bytes. Any other word is stored as a literal terminated by byte 255. In a
literal, bytes above 127 are escaped by clearing the high bit and prefixing a space, which never occurs in a word.
"""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetsift.llm.arrays import lengths_to_offsets, encode, mix_hash64
from fleetsift.llm.corpus import sample_by_id
from fleetsift.llm.texts import Bytes, Words, binary_array, chunks

_TOP_BIT = 128
_SPELLED_OUT = 255
_SPACE = ord(" ")
_COMMON_WORDS = 1 << 17
_MAX_COMMON_WORD_LENGTH = 48
_SAMPLE_BYTES = 24 << 20


class EncodedWords(Words):
    """Dictionary-encoded texts, split into one code per word."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray) -> None:
        raw = Bytes(texts)
        self._edges = np.concatenate(([0], np.flatnonzero(raw.data >= _TOP_BIT) + 1))
        self.data, self.starts, self.ends = raw.data, self._edges[:-1], self._edges[1:]
        self.bounds = np.searchsorted(self._edges, raw.bounds)

    def array(self) -> pa.Array:
        return binary_array(self.data, self._edges)

    def values(self) -> np.ndarray:
        byte_positions = np.arange(len(self.data)) - np.repeat(
            self.starts, self.ends - self.starts
        )
        return np.add.reduceat(mix_hash64(byte_positions << 8 | self.data), self.starts)


@dataclass(frozen=True)
class Shorthand:
    """Word codec for one corpus, backed by a broadcast table (at most 8 MB) of each frequent `word` and its `code`."""

    common: Broadcast

    @classmethod
    def survey(
        cls, texts: DataFrame, size: int, split: Callable[[pa.Array], Words] = Words
    ) -> "Shorthand":
        """Build the dictionary from the most frequent words in a corpus of `size` bytes.

        A sample is sufficient because word frequencies only affect code lengths.
        """

        def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in chunks(batches):
                word_ids, words = encode(split(batch["text"]).array())
                yield pa.record_batch(
                    {"word": words.cast(pa.binary()), "count": np.bincount(word_ids)}
                )

        sample = sample_by_id(texts, _SAMPLE_BYTES / max(size, 1)).select("text")
        counts = sample.mapInArrow(count_words, "word binary, count long").filter(
            F.length("word") <= _MAX_COMMON_WORD_LENGTH
        )
        ranked_words = (
            counts.groupBy("word")
            .agg(F.sum("count").alias("count"))
            .orderBy(F.desc("count"), "word")
        )
        words = (
            ranked_words.limit(_COMMON_WORDS)
            .toArrow()["word"]
            .cast(pa.large_binary())
            .combine_chunks()
        )
        dictionary = pa.record_batch({"word": words, "code": _codes(len(words))})
        return cls(texts.sparkSession.sparkContext.broadcast(dictionary))

    def codes_of(self, words: pa.Array) -> pa.Array:
        """Encode each word, falling back to a literal if it is not in the dictionary."""
        dictionary = self.common.value
        return pc.coalesce(
            dictionary["code"].take(pc.index_in(words, dictionary["word"])),
            _encode_literals(words),
        )

    def words_of(self, codes: pa.Array) -> pa.Array:
        """Decode each code to its original word."""
        dictionary, (indices, distinct_codes) = self.common.value, encode(codes)
        known_words = (
            dictionary["word"]
            .take(pc.index_in(distinct_codes, dictionary["code"]))
            .to_pylist()
        )
        words = [
            word or _decode_literal(code)
            for word, code in zip(known_words, distinct_codes.to_pylist())
        ]
        return pa.array(words, pa.large_binary()).take(indices)

    def rewrite(self, texts: pa.Array) -> EncodedWords:
        """Split texts on ASCII whitespace and encode the resulting words."""
        words = Words(texts)
        word_ids, vocabulary = encode(words.array())
        codes = Bytes(self.codes_of(vocabulary).take(word_ids))
        return EncodedWords(binary_array(codes.data, codes.bounds[words.bounds]))


def _codes(count: int) -> pa.Array:
    """Generate `count` distinct codes, shortest first."""
    leading, last = np.divmod(np.arange(count), _SPELLED_OUT - _TOP_BIT)
    digits = np.column_stack((*np.divmod(leading, _TOP_BIT), last + _TOP_BIT)).astype(
        np.uint8
    )
    is_significant = digits.cumsum(axis=1) > 0
    return binary_array(
        digits[is_significant], lengths_to_offsets(is_significant.sum(axis=1))
    )


def _encode_literals(words: pa.Array) -> pa.Array:
    raw = Bytes(words)
    escape_positions = np.flatnonzero(raw.data >= _TOP_BIT)
    markers = np.repeat([_SPELLED_OUT, _SPACE], [len(words), len(escape_positions)])
    data = np.insert(
        raw.data & (_TOP_BIT - 1),
        np.concatenate((raw.bounds[1:], escape_positions)),
        markers,
    )
    return binary_array(
        data,
        raw.bounds
        + np.arange(len(raw.bounds))
        + np.searchsorted(escape_positions, raw.bounds),
    )


def _decode_literal(code: bytes) -> bytes:
    return re.sub(
        rb"(?s) (.)", lambda match: bytes([match[1][0] + _TOP_BIT]), code[:-1]
    )
