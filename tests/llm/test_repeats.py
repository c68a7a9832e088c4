"""Test word, byte and line deduplication against reference implementations that store every window."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetsift.llm import parcels, pieces, shorthand
from fleetsift.llm.line_dedup import remove_repeated_lines
from fleetsift.llm.parcels import deserialize_records
from fleetsift.llm.substring_dedup import remove_repeated_words
from fleetsift.llm.suffix_array import long_factors, previous_smaller
from fleetsift.llm.suffix_dedup import remove_repeated_bytes
from fleetsift.llm.texts import Bytes, Words
from tests.helpers import shuffled_columns
from tests.llm.corpora import (
    collect_by_id,
    generate_overlapping_texts,
    generate_text,
    positions_to_spans,
    table,
    make_dirty_docs,
)


def find_repeated_positions(sequences: dict, window: int) -> dict[int, set[int]]:
    seen, repeated = set(), {}
    for doc_id, tokens in sorted(sequences.items()):
        ngrams = [
            tuple(tokens[start : start + window])
            for start in range(len(tokens) - window + 1)
        ]
        repeated[doc_id] = {
            start + k
            for start, ngram in enumerate(ngrams)
            if ngram in seen
            for k in range(window)
        }
        seen.update(ngrams)
    return repeated


def remove_positions(data: bytes, positions: set[int]) -> bytes:
    return bytes(byte for pos, byte in enumerate(data) if pos not in positions)


@pytest.fixture(params=["plain", "crowded"])
def bucket_bytes(request, monkeypatch):
    """Use either a single bucket, or many buckets with a multi-stage shuffle and every skew mitigation triggered."""
    if request.param == "plain":
        return 1 << 20
    monkeypatch.setattr(pieces, "_SURVEYED_SHARE", 1.0)
    monkeypatch.setattr(pieces, "_CROWDED_PIECES", 6)
    monkeypatch.setattr(pieces, "_HELD_PIECES", 5)
    monkeypatch.setattr(parcels, "_FAN_OUT", 5)
    monkeypatch.setattr(shorthand, "_COMMON_WORDS", 30)
    return 500


@pytest.mark.parametrize("window", [2, 13])
def test_removes_repeated_words(spark, bucket_bytes, window):
    texts = generate_overlapping_texts(window)
    words = {doc_id: (text or "").encode().split() for doc_id, text in texts.items()}
    result = remove_repeated_words(
        make_dirty_docs(table(spark, texts)), window, bucket_bytes
    )
    actual = collect_by_id(result, "text", "spans", "n_words", "n_removed")
    assert actual.keys() == texts.keys()
    for doc_id, removed in find_repeated_positions(words, window).items():
        text, *stats = actual[doc_id]
        assert text.encode().split() == [
            word for pos, word in enumerate(words[doc_id]) if pos not in removed
        ]
        assert stats == [positions_to_spans(removed), len(words[doc_id]), len(removed)]


@pytest.mark.parametrize("min_length", [7, 50])
def test_removes_repeated_bytes(spark, bucket_bytes, min_length):
    texts = generate_overlapping_texts(min_length)
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    result = remove_repeated_bytes(
        make_dirty_docs(table(spark, texts)), min_length, bucket_bytes
    )
    assert collect_by_id(result, "content", "spans", "n_bytes", "n_removed") == {
        doc_id: (
            remove_positions(encoded[doc_id], removed),
            positions_to_spans(removed),
            len(encoded[doc_id]),
            len(removed),
        )
        for doc_id, removed in find_repeated_positions(encoded, min_length).items()
    }


def test_match_can_end_inside_multibyte_character(spark):
    result = remove_repeated_bytes(table(spark, {1: "abcé", 2: "abcè!"}), min_length=4)
    assert collect_by_id(result, "content", "text")[2] == (b"\xa8!", "�!")


def test_removes_repeated_lines(spark):
    rng = Random(5)
    texts = {
        n: "\n".join(
            rng.choices(["a", "b", "c", " a\r", "", "\t"], k=rng.randrange(14))
        )
        for n in range(40)
    }
    texts[40], seen, expected = None, set(), {}
    for doc_id, text in texts.items():
        lines = text.split("\n") if text else []
        nonblank, repeated = [i for i, line in enumerate(lines) if line.strip()], set()
        for pos in range(len(nonblank) - 2):
            window = tuple(lines[i].strip() for i in nonblank[pos : pos + 3])
            repeated |= {pos, pos + 1, pos + 2} if window in seen else set()
            seen.add(window)
        removed = {
            n
            for span in positions_to_spans(repeated)
            for n in range(nonblank[span["start"]], nonblank[span["end"] - 1] + 1)
        }
        deduplicated = "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
        expected[doc_id] = (
            deduplicated,
            positions_to_spans(removed),
            len(lines),
            len(removed),
        )
    result = remove_repeated_lines(make_dirty_docs(table(spark, texts)))
    assert collect_by_id(result, "text", "spans", "n_lines", "n_removed") == expected


@pytest.mark.parametrize(
    "remove", [remove_repeated_words, remove_repeated_bytes, remove_repeated_lines]
)
def test_deduplicates_very_long_text(spark, remove):
    text = "\n".join(f"line number {i}" for i in range(40_000))
    assert collect_by_id(remove(table(spark, {1: text, 2: text})), "text") == {
        1: (text,),
        2: ("",),
    }


@pytest.mark.parametrize(
    "remove", [remove_repeated_words, remove_repeated_bytes, remove_repeated_lines]
)
def test_span_join_does_not_shuffle_text_when_broadcast_is_disabled(
    spark, configure, remove
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    text = "\n".join(f"line number {i}" for i in range(9))
    result = remove(table(spark, dict.fromkeys(range(30), text)).repartition(5))
    assert "doc_id" in shuffled_columns(result) and "text" not in shuffled_columns(
        result
    )
    assert collect_by_id(result, "text") == {0: (text,)} | dict.fromkeys(
        range(1, 30), ("",)
    )


def test_dictionary_encoding_is_compact_and_round_trips(spark, monkeypatch):
    monkeypatch.setattr(shorthand, "_COMMON_WORDS", 17_000)
    texts = [text or "" for text in generate_overlapping_texts(3).values()] + [
        " ".join(f"wörd{n}" for n in range(20_000))
    ]
    codec = shorthand.Shorthand.survey(table(spark, enumerate(texts)), size=1)
    original = Words(pa.array(texts))
    encoded = codec.rewrite(pa.array(texts))
    assert (
        codec.words_of(encoded.array()).equals(original.array())
        and encoded.bounds.tolist() == original.bounds.tolist()
    )
    assert len(encoded.data) < len(original.data) / 2


def test_frequent_phrase_does_not_skew_buckets(spark, monkeypatch):
    monkeypatch.setattr(pieces, "_SURVEYED_SHARE", 0.5)
    rng = Random(1)
    phrase = generate_text(rng, 12, 10**9)
    texts = pa.array(
        [
            generate_text(rng, 5, 10**9) + phrase + generate_text(rng, 5, 10**9)
            for _ in range(5000)
        ]
    )
    hot_minimisers = pieces.find_hot_minimisers(
        table(spark, enumerate(texts.to_pylist())), Words, 13, 4
    )
    words = Words(texts)
    routed = pieces.FragmentRouter(Words, 13, hot_minimisers, 50).parcels(
        np.arange(5000), words, *pieces.find_runs(words, 13, 4)
    )
    bucket_sizes = [
        len(
            deserialize_records(
                routed["parcel"][row : row + 1], pieces._FRAGMENT_SCHEMA
            )
        )
        for row in range(len(routed))
    ]
    assert max(bucket_sizes) < 1.5 * np.mean(bucket_sizes)


@settings(deadline=None)
@given(
    st.lists(st.text("ab", max_size=40), max_size=5),
    st.integers(1, 9),
    st.integers(0, 8),
)
def test_runs_cover_each_window_once_and_equal_windows_share_a_minimiser(
    texts, width, extra
):
    window = width + extra
    minimiser_by_window = {}
    seen = []
    runs, minimisers = pieces.find_runs(
        Bytes(pa.array(texts, pa.string())), window, width
    )
    for row, start, end, minimiser in zip(*runs, minimisers):
        for pos in range(start, end - window + 1):
            seen.append((row, pos))
            assert (
                minimiser_by_window.setdefault(
                    texts[row][pos : pos + window], minimiser
                )
                == minimiser
            )
    assert seen == [
        (row, pos)
        for row, text in enumerate(texts)
        for pos in range(len(text) - window + 1)
    ]


@settings(deadline=None)
@given(st.lists(st.integers(0, 6), max_size=70))
def test_previous_smaller(values):
    expected = [
        max((j for j in range(i) if values[j] < value), default=-1)
        for i, value in enumerate(values)
    ]
    assert previous_smaller(np.array(values)).tolist() == expected


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 3), st.text("a\0", min_size=2, max_size=12)),
        min_size=1,
        max_size=6,
    )
)
def test_factors_are_longest_matches_in_earlier_documents(rows):
    expected = set()
    for row, (doc_id, text) in enumerate(rows):
        earlier_text = "|".join(
            other_text for other_id, other_text in rows if other_id < doc_id
        )
        for start in range(len(text)):
            ends = [
                end
                for end in range(start + 2, len(text) + 1)
                if text[start:end] in earlier_text
            ]
            expected |= {(row, start, end) for end in ends[-1:]}
    doc_ids, texts = zip(*rows)
    assert (
        set(zip(*long_factors(pa.chunked_array([texts]), np.array(doc_ids), 2)))
        == expected
    )
