"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

from fractions import Fraction
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from fleetsift.llm import near_dedup
from fleetsift.llm.components import find_connected_components
from fleetsift.llm.near_dedup import group_near_duplicates
from fleetsift.llm.overlaps import cluster_similar_sets
from fleetsift.llm.shingles import Shingles
from tests.llm.corpora import (
    collect_by_id,
    generate_overlapping_texts,
    table,
    make_dirty_docs,
)


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def expected_groups(texts, shingle_size, threshold_pct):
    shingles = {}
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        shingles[doc_id] = {
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size + 1, 1))
        } - {()}
    pairs = combinations([doc_id for doc_id in shingles if shingles[doc_id]], 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 100 * len(shingles[a] & shingles[b])
        >= threshold_pct * len(shingles[a] | shingles[b])
    ]
    roots = reference_connected_components(shingles, edges)
    return {
        doc_id: (len(shingles[doc_id]), root, root == doc_id)
        for doc_id, root in roots.items()
    }


def actual_groups(docs_df, shingle_size, threshold_pct):
    return collect_by_id(
        group_near_duplicates(docs_df, shingle_size, threshold_pct / 100),
        "n_shingles",
        "component_id",
        "kept",
    )


def numbered_words(start, end):
    return " ".join(f"w{i}" for i in range(start, end))


def test_handles_dirty_rows_and_long_texts(spark):
    texts = generate_overlapping_texts(3) | {
        1000: numbered_words(0, 60_000),
        1001: numbered_words(500, 61_000),
    }
    assert actual_groups(
        make_dirty_docs(table(spark, texts)), 5, 80
    ) == expected_groups(texts, 5, 80)


def test_finds_all_duplicates_near_similarity_threshold(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "_BLOCK_SHINGLES", 1000)
    rng = Random(4)
    variants = [numbered_words(0, 100).split()]
    for i in range(120):
        words = list(rng.choice(variants[: 1 + i // 3]))
        for pos in rng.sample(range(100), rng.choice([2, 3, 3])):
            words[pos] = f"x{i}"
        variants.append(words)
    texts = dict(zip(rng.sample(range(1000), 120), map(" ".join, variants[1:])))
    # A Jaccard similarity of 17/20 is exactly at the threshold, and 17/21 is below it.
    texts |= {
        2000: numbered_words(200, 219),
        2001: numbered_words(200, 222),
        2002: numbered_words(196, 219),
    }
    expected = expected_groups(texts, 3, 85)
    assert 20 < sum(is_kept for *_, is_kept in expected.values()) < 115
    assert actual_groups(table(spark, texts), 3, 85) == expected


def test_large_duplicate_group_avoids_quadratic_comparisons(spark, monkeypatch):
    pair_counts = []
    original_confirm = near_dedup._ShingleSimilarity.confirm

    def count_and_confirm(similarity, pairs_df, texts_df):
        pair_counts.append(pairs_df.distinct().count())
        return original_confirm(similarity, pairs_df, texts_df)

    monkeypatch.setattr(near_dedup._ShingleSimilarity, "confirm", count_and_confirm)
    texts = {n: f"{numbered_words(0, 80)} tail{n % 1000}" for n in range(2000)}
    assert {
        root for _, root, _ in actual_groups(table(spark, texts), 5, 80).values()
    } == {0}
    assert sum(pair_counts) < 5 * len(texts)


def test_templated_pages_are_shuffled_once_instead_of_per_pair(spark, monkeypatch):
    def spy_on(method_name, texts_per_row):
        def count_and_confirm(similarity, candidates_df, texts_df):
            shuffled_counts[method_name] = (
                texts_per_row * candidates_df.distinct().count()
            )
            return original_confirm(similarity, candidates_df, texts_df)

        original_confirm = getattr(near_dedup._ShingleSimilarity, method_name)
        monkeypatch.setattr(
            near_dedup._ShingleSimilarity, method_name, count_and_confirm
        )

    rng, shuffled_counts = Random(5), {}
    spy_on("confirm", 2)
    spy_on("confirm_in_blocks", 1)
    slots = range(9, 120, 10)
    pages = (
        [f"w{n}{rng.choice('abcd') if n in slots else ''}" for n in range(130)]
        for _ in range(700)
    )
    texts = dict(enumerate(map(" ".join, pages)))
    expected = expected_groups(texts, 3, 85)
    assert (
        actual_groups(table(spark, texts), 3, 85) == expected
        and sum(is_kept for *_, is_kept in expected.values()) < 650
    )
    assert shuffled_counts["confirm_in_blocks"] <= len(texts) and shuffled_counts[
        "confirm"
    ] < 60 * len(texts)


@pytest.mark.parametrize(
    ("left", "right"), [(range(300), range(300)), (range(140), range(140, 300))]
)
def test_blocks_with_common_and_rare_shingles_are_compared_exactly(left, right):
    rng = Random(8)
    rare_pools = [range(6 + n % 100 * 4, 10 + n % 100 * 4) for n in range(300)]
    sets = [{*rng.sample(range(6), 3), *rng.sample(pool, 3)} for pool in rare_pools]
    edges = [
        (a, b)
        for a in left
        for b in right
        if 2 * len(sets[a] & sets[b]) >= len(sets[a] | sets[b])
    ]
    set_ids, shingles = np.array(
        [
            (set_id, shingle)
            for set_id, shingle_set in enumerate(sets)
            for shingle in shingle_set
        ]
    ).T
    roots = cluster_similar_sets(
        set_ids, shingles, np.bincount(set_ids), left, right, Fraction(1, 2)
    )
    assert (
        dict(enumerate(roots)) == reference_connected_components(range(300), edges)
        and 100 < len(set(roots)) < 250
    )


def test_min_and_max_hashes_both_estimate_jaccard_similarity():
    first, second = Shingles(
        pa.array([numbered_words(0, 300), numbered_words(100, 400)]), 1
    ).signatures(2000)
    assert np.mean((first == second).reshape(2, -1), axis=1) == pytest.approx(
        [0.5, 0.5], abs=0.04
    )


def test_connected_components_of_shuffled_chain_and_random_graph(spark):
    rng = Random(6)
    edges = [
        *pairwise(rng.sample(range(60), 60)),
        *(rng.choices(range(100, 200), k=2) for _ in range(70)),
    ]
    edges_df = spark.createDataFrame(
        pa.table(list(map(list, zip(*edges))), ["doc_id", "other"])
    )
    roots = reference_connected_components(range(200), edges)
    assert collect_by_id(find_connected_components(edges_df), "other") == {
        node: (root,) for node, root in roots.items() if node != root
    }
