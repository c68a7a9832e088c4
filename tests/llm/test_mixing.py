"""Tests for per-source target sizes and balanced sampling."""

from random import Random

import numpy as np
import pytest

from fleetsift.llm.mixing import (
    run_flight_phase,
    run_landing_phase,
    mix_sources,
    assign_round_robin_weights,
)
from tests.llm.corpora import collect_by_id, table, make_dirty_docs


def reference_targets(sizes, weights, volume, max_repeats):
    capped = set()
    while True:
        remaining = volume * sum(sizes.values()) - sum(
            max_repeats * sizes[source] for source in capped
        )
        uncapped_weight = sum(weights[source] for source in sizes.keys() - capped)
        targets = {
            s: (
                max_repeats * sizes[s]
                if s in capped
                else remaining * weights[s] / uncapped_weight
            )
            for s in sizes
        }
        if not (
            over_cap := {
                source
                for source in sizes
                if targets[source] > max_repeats * sizes[source]
            }
        ):
            return targets
        capped |= over_cap


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng = np.random.default_rng(0)
    sizes = np.array([90, 40, 40, 40, 7, 3, 0, 0])
    probs = np.array([0.3, 0.5, 0.9, 0.2, 0.5, 1, 0.4, 0])
    samples = np.array([run_flight_phase(probs, sizes, rng) for _ in range(2000)])
    assert samples @ sizes == pytest.approx(probs @ sizes)
    assert samples.sum(axis=1) == pytest.approx(probs.sum())
    assert (samples % 1 > 0).sum(axis=1).max() <= 2
    assert samples.mean(axis=0) == pytest.approx(probs, abs=0.04)


def test_landing_phase_is_unbiased_with_error_below_largest_document_size():
    rng = np.random.default_rng(0)
    sizes = np.array([5, 100, 30])
    probs = np.array([1, 0.4, 0.6])
    samples = np.array([run_landing_phase(probs, sizes, rng) for _ in range(3000)])
    assert set(samples.ravel()) == {0, 1} and samples.mean(axis=0) == pytest.approx(
        probs, abs=0.03
    )
    assert np.abs((samples - probs) @ sizes).max() < 100


def test_flight_phase_resolves_large_documents_to_limit_landing_error():
    rng = np.random.default_rng(1)
    sizes = np.sort(rng.lognormal(5, 1.3, 900).astype(int))[::-1]
    probs = np.full(900, 0.4)
    errors = [
        (run_landing_phase(run_flight_phase(probs, sizes, rng), sizes, rng) - probs)
        @ sizes
        for _ in range(20)
    ]
    assert np.abs(errors).mean() < sizes[0] / 20


def test_single_document_sources_are_sampled_at_target_rate(spark):
    docs_df = table(
        spark,
        dict.fromkeys(range(600), "w " * 20),
        source=[f"site-{i}" for i in range(600)],
    )
    weights_df = assign_round_robin_weights(docs_df, (1,))
    sampled_ids = [
        collect_by_id(
            mix_sources(docs_df, weights_df, volume=0.4, seed=seed).filter("copies = 1")
        ).keys()
        for seed in (1, 2)
    ]
    assert [len(ids) for ids in sampled_ids] == pytest.approx(
        [240, 240], abs=40
    ) and sampled_ids[0] != sampled_ids[1]


def test_sources_meet_targets_regardless_of_partitioning(spark):
    rng = Random(7)
    sources = rng.choices(
        ["hot", "Zed", "é", "", None, "a"], [60, 1, 10, 10, 10, 20], k=900
    ) + ["void", "void"]
    texts = ["w " * int(300 ** rng.random()) for _ in range(899)] + [
        "w " * 20_000,
        None,
        "",
    ]
    docs_df = table(spark, enumerate(texts), source=sources)
    mixed_df = mix_sources(
        make_dirty_docs(docs_df),
        assign_round_robin_weights(make_dirty_docs(docs_df), (3, 1, 2)),
        volume=1.5,
        block_rows=20,
    )

    rows = mixed_df.toArrow().to_pylist()
    sorted_sources = ["", "Zed", "a", "hot", "void", "é", None]
    rows_by_source = {
        source: [row for row in rows if row["source"] == source]
        for source in sorted_sources
    }
    sizes = {
        source: sum(
            len((texts[row["doc_id"]] or "").split()) for row in rows_by_source[source]
        )
        for source in rows_by_source
    }
    targets = reference_targets(sizes, dict(zip(rows_by_source, (3, 1, 2) * 3)), 1.5, 2)
    assert len(rows) == len(texts) and {row["copies"] for row in rows} <= {0, 1, 2}
    for source, rows in rows_by_source.items():
        assert all(row["source_size"] == sizes[source] for row in rows)
        assert all(row["target"] == pytest.approx(targets[source]) for row in rows)
        sampled_size = sum(row["size"] * row["copies"] for row in rows)
        assert (
            abs(sampled_size - targets[source])
            <= max(row["size"] for row in rows) / 2 + 1e-6
        )
        assert (
            abs(
                sum(row["copies"] for row in rows)
                - len(rows) * targets[source] / max(sizes[source], 1)
            )
            < 2
        )

    repartitioned_mix_df = mix_sources(
        docs_df.repartition(5),
        assign_round_robin_weights(docs_df, (3, 1, 2)),
        volume=1.5,
        block_rows=20,
    )
    assert collect_by_id(repartitioned_mix_df, "copies") == collect_by_id(
        mixed_df, "copies"
    )


def test_excludes_unweighted_sources_and_caps_repeats(spark):
    docs_df = table(spark, {1: "a b", 2: "c d e f g h"}, source=["wanted", "other"])
    mixed_df = mix_sources(docs_df, spark.sql("select 'wanted' source, 1 weight"))
    assert collect_by_id(mixed_df, "target", "copies") == {1: (4.0, 2), 2: (0.0, 0)}


def test_many_sources_are_weighted_and_capped_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = Random(3)
    sizes = {f"site-{i:04}": int(200 ** rng.random()) for i in range(400)} | {None: 5}
    docs_df = table(
        spark, enumerate("w " * size for size in sizes.values()), source=list(sizes)
    ).repartition(3)
    weights_df = assign_round_robin_weights(docs_df, (3, 1, 2))
    expected_weights = dict(zip(sizes, (3, 1, 2) * len(sizes)))
    assert dict(weights_df.collect()) == expected_weights
    targets = dict(
        mix_sources(docs_df, weights_df, volume=1.5)
        .select("source", "target")
        .collect()
    )
    assert targets == pytest.approx(reference_targets(sizes, expected_weights, 1.5, 2))
