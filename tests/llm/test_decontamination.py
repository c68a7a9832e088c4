"""Tests for benchmark decontamination against a brute-force n-gram search."""

import re
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark import TaskContext

from fleetsift.llm import decontamination
from fleetsift.llm.decontamination import ItemMatcher, remove_benchmark_passages
from fleetsift.llm.screening import Screen
from fleetsift.llm.suffix_automaton import SuffixAutomaton
from fleetsift.llm.texts import Words
from tests.llm.corpora import (
    collect_by_id,
    generate_overlapping_texts,
    generate_text,
    positions_to_spans,
    table,
    make_dirty_docs,
)


def words_of(text):
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def find_match_ends(tokens, item, ngram_size):
    ngrams = {
        tuple(item[start : start + ngram_size])
        for start in range(len(item) - ngram_size + 1)
    } - {()}
    return [
        end
        for end in range(ngram_size, len(tokens) + 1)
        if tuple(tokens[end - ngram_size : end]) in ngrams
    ]


def make_benchmark_df(spark, items):
    return table(spark, items).withColumnRenamed("doc_id", "item_id")


@given(
    st.lists(st.tuples(st.lists(st.integers(0, 2)), st.integers(1, 5))),
    st.lists(st.integers(0, 3)),
)
def test_suffix_automaton_finds_all_matching_ngrams(items, tokens):
    sequences = [item for item, _ in items]
    ngram_sizes = [min(size, len(item)) for item, size in items]
    automaton = SuffixAutomaton(sequences, ngram_sizes)
    actual = {
        (end, n)
        for end, ngram in automaton.quotations(tokens)
        for n in automaton.sequences_with[ngram]
    }
    assert actual == {
        (end, n)
        for n, item in enumerate(sequences)
        for end in find_match_ends(tokens, item, ngram_sizes[n])
    }


@pytest.mark.parametrize("shard_bytes", [1 << 20, 500])
def test_matches_are_independent_of_shard_count(spark, shard_bytes):
    texts = generate_overlapping_texts(2)
    rng = Random(2)
    excerpts = [
        text[40:160].upper().replace(" ", "; ")
        for text in rng.sample(list(filter(None, texts.values())), 12)
    ]
    items = [
        *enumerate(excerpts),
        *[(20, "Two-words")] * 2,
        (21, None),
        (22, "?!"),
        (None, "one"),
        (3, "w7 w1"),
    ]
    result_df = remove_benchmark_passages(
        make_dirty_docs(table(spark, texts)),
        make_benchmark_df(spark, items),
        shard_bytes=shard_bytes,
    )
    actual = collect_by_id(result_df, "text", "spans", "n_words", "n_hit", "item_ids")
    assert actual.keys() == texts.keys()
    for doc_id, (text, *match_stats) in actual.items():
        words, matched_positions, item_ids = words_of(texts[doc_id]), set(), set()
        for item_id, item in items:
            ngram_size = min(10, len(words_of(item)))
            for end in find_match_ends(words, words_of(item), ngram_size):
                matched_positions.update(range(end - ngram_size, end))
                item_ids.add(item_id)
        assert match_stats == [
            positions_to_spans(matched_positions),
            len(words),
            len(matched_positions),
            sorted(item_ids - {None}),
        ]
        assert words_of(text) == [
            word for pos, word in enumerate(words) if pos not in matched_positions
        ]


def test_automata_are_built_on_executors_and_job_count_does_not_scale_with_shards(
    spark, monkeypatch
):
    original_init = ItemMatcher.__init__

    def init_on_executor_only(*args):
        if TaskContext.get() is None:
            raise RuntimeError("An automaton was built outside the tasks.")
        original_init(*args)

    monkeypatch.setattr(ItemMatcher, "__init__", init_on_executor_only)
    items = {
        item_id: " ".join(f"w{item_id}x{pos}" for pos in range(12))
        for item_id in range(40)
    }
    docs_df = table(spark, {n: f"before {item} after" for n, item in items.items()})
    sc = spark.sparkContext
    job_counts = []
    for shard_bytes in (2000, 200):
        last_job_id = max(sc.statusTracker().getJobIdsForGroup(), default=-1)
        result_df = remove_benchmark_passages(
            docs_df, make_benchmark_df(spark, items), shard_bytes=shard_bytes
        )
        assert collect_by_id(result_df, "n_hit", "item_ids") == {
            item_id: (12, [item_id]) for item_id in items
        }
        job_counts.append(max(sc.statusTracker().getJobIdsForGroup()) - last_job_id)
    assert job_counts[1] <= job_counts[0] + 2


def test_documents_are_routed_only_to_matching_shards(spark, monkeypatch):
    def count_and_scan(routed_df, *args):
        routed_counts.append(routed_df.count())
        return original_scan(routed_df, *args)

    routed_counts = []
    original_scan = decontamination._scan_by_shard
    monkeypatch.setattr(decontamination, "_scan_by_shard", count_and_scan)
    monkeypatch.setattr(decontamination, "_PART_BYTES", 3000)
    items = {
        item_id: " ".join(f"w{item_id}x{pos}" for pos in range(12))
        for item_id in range(400)
    }
    item_ids_by_doc = {n: [0, n] for n in range(1, 150)} | {
        n: [] for n in range(150, 300)
    }
    docs_df = table(
        spark,
        {
            n: " and ".join(["start", *map(items.get, item_ids)])
            for n, item_ids in item_ids_by_doc.items()
        },
    )
    shard_bytes = sum(map(len, items.values())) // 100
    actual = collect_by_id(
        remove_benchmark_passages(
            docs_df, make_benchmark_df(spark, items), shard_bytes=shard_bytes
        ),
        "item_ids",
    )
    assert (
        actual == {n: (item_ids,) for n, item_ids in item_ids_by_doc.items()}
        and routed_counts[0] <= 2 * 149
    )


def test_removes_short_matches_that_meet_min_coverage(spark):
    docs_df = table(
        spark, {1: "So: a, B c. Then", 2: "a b then", 3: "filler " * 100_000 + "b c d"}
    )
    result_df = remove_benchmark_passages(
        docs_df, make_benchmark_df(spark, {7: "a b c d e"}), min_coverage=0.6
    )
    assert collect_by_id(result_df, "n_hit", "item_ids") == {
        1: (3, [7]),
        2: (0, []),
        3: (3, [7]),
    }
    assert collect_by_id(result_df, "text")[1] == ("So: . Then",)


@pytest.mark.parametrize(
    "size, most_passing", [(100_000, 110), (1, 1100)], ids=["roomy", "overfull"]
)
def test_screen_has_no_false_negatives_and_few_false_positives_unless_saturated(
    spark, size, most_passing
):
    rng = Random(5)
    items = [generate_text(rng, rng.randint(6, 60)).split() for _ in range(500)]
    contaminated_texts = [
        f"{generate_text(rng, i % 3)} {' '.join(item[-10:])}"
        for i, item in enumerate(items[:100])
    ]
    docs_df = table(
        spark,
        enumerate(
            [*contaminated_texts, *(generate_text(rng, i % 300) for i in range(1000))]
        ),
    )
    screen = Screen.build(
        table(spark, enumerate(["", *map(" ".join, items)])),
        Words,
        lambda n: min(n, 10),
        size,
    )
    candidate_ids = collect_by_id(
        screen.sightings(docs_df).select("doc_id").distinct()
    ).keys()
    assert set(range(100)) <= candidate_ids and len(candidate_ids) <= most_passing


def test_empty_benchmark_leaves_documents_unchanged(spark):
    result_df = remove_benchmark_passages(
        table(spark, {1: "a b"}), make_benchmark_df(spark, {})
    )
    assert collect_by_id(result_df, "text", "n_hit") == {1: ("a b", 0)}
