"""Encode texts as token ids using the Hugging Face `tokenizers` library."""

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from fleetsift.llm.arrays import lengths_to_offsets, encode, union
from fleetsift.llm.texts import WHITE_SPACE, Bytes, binary_array

_CACHE_SCHEMA = pa.schema({"word": pa.binary(), "ids": pa.list_(pa.uint32())})
_MAX_CACHE_BYTES = 32 << 20
_WORDS_PER_CALL = 256
_TEXTS_PER_CALL = 16


class Encoder:
    """Encodes batches of texts with a tokenizer or its JSON definition, without adding special tokens.

    Byte-level BPE never merges a word with the whitespace after it, so for those tokenizers each distinct word is
    encoded once and cached, up to the cache size limit. This produces the same ids several times faster.
    """

    def __init__(self, tokenizer: Tokenizer | str) -> None:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = (
            Tokenizer.from_str(tokenizer) if isinstance(tokenizer, str) else tokenizer
        )
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = _token_bytes(self._tokenizer)
        self._remembered = _CACHE_SCHEMA.empty_table()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if self._token_bytes is None:
            return self._encode_whole(texts)
        raw = Bytes(texts)
        word_offsets = union(_find_word_ends(raw), raw.bounds)
        codes, words = encode(binary_array(raw.data, word_offsets))
        ids = self._recall(words.cast(pa.binary())).take(codes)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(word_offsets, raw.bounds)],
        )

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Look up the token ids of distinct words, encoding only the cache misses."""
        match_indices = pc.index_in(self._remembered["word"], words)
        cached_ids = self._remembered["ids"].filter(match_indices.is_valid())
        indices = np.full(len(words), -1)
        indices[match_indices.drop_null().to_numpy()] = np.arange(len(cached_ids))
        uncached_words = words.filter(indices < 0)
        indices[indices < 0] = len(cached_ids) + np.arange(len(uncached_words))
        new_entries = pa.table(
            [uncached_words, self._encode_words(uncached_words)], schema=_CACHE_SCHEMA
        )
        if (
            len(uncached_words)
            and self._remembered.nbytes + new_entries.nbytes <= _MAX_CACHE_BYTES
        ):
            # Concatenating tables is zero-copy, unlike concatenating arrays.
            self._remembered = pa.concat_tables([self._remembered, new_entries])
        return pa.concat_arrays(cached_ids.chunks + new_entries["ids"].chunks).take(
            indices
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode concatenated words to amortize call overhead, then split the ids per word using token byte lengths."""
        raw = Bytes(words)
        required_splits = raw.bounds[~np.isin(raw.bounds, _find_word_ends(raw))]
        split_offsets = union(required_splits, raw.bounds[::_WORDS_PER_CALL])
        ids, _ = self._encode_whole(binary_array(raw.data, split_offsets))
        return pa.ListArray.from_arrays(
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), raw.bounds), ids
        )

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = [np.empty(0, np.uint32)], []
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            batch = (
                texts.slice(start, _TEXTS_PER_CALL).cast(pa.large_string()).to_pylist()
            )
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                ids.append(np.array(encoding.ids, np.uint32))
                lengths.append(len(encoding))
        return np.concatenate(ids), lengths_to_offsets(lengths)


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return each token's byte length, indexed by id, or None if the tokenizer isn't a plain byte-level BPE."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    vocabulary = tokenizer.get_vocab()
    added_tokens = tokenizer.get_added_tokens_decoder()
    is_plain_bpe = (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and all(byte in vocabulary for byte in pre_tokenizer.alphabet())
        and not any(token.rstrip or token.lstrip for token in added_tokens.values())
        and all(
            token.content.split() == [token.content] for token in added_tokens.values()
        )
    )
    if not is_plain_bpe:
        return None
    lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    lengths[list(vocabulary.values())] = [len(token) for token in vocabulary]
    lengths[list(added_tokens)] = [
        len(token.content.encode()) for token in added_tokens.values()
    ]
    return lengths


def _find_word_ends(raw: Bytes) -> np.ndarray:
    """Return the byte offsets of ASCII whitespace that is guaranteed to follow a non-whitespace character."""
    offsets = (
        np.flatnonzero(raw.is_any_of(WHITE_SPACE)[3:] & (raw.data[2:-1] > 0x20)) + 3
    )
    # In UTF-8, all non-ASCII whitespace is either two bytes starting with C2 or three bytes starting with E1 to E3.
    lead_byte = raw.data[offsets - 3]
    return offsets[
        (raw.data[offsets - 2] != 0xC2) & ((lead_byte < 0xE1) | (lead_byte > 0xE3))
    ]
