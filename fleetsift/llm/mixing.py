"""Mix sources to target weights by balanced sampling with the cube method (Deville and Tillé, 2004)."""

from collections.abc import Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetsift.cluster import (
    materialize_and_join,
    broadcast_or_salted_join,
    materialize,
)
from fleetsift.llm.arrays import lengths_to_offsets, columns
from fleetsift.llm.corpus import select_unique_texts
from fleetsift.llm.text_statistics import words_of

# The balancing constraints: document count and word count.
_NUM_CONSTRAINTS = 2
# Per block, the number of largest documents rounded one at a time, and of mixed-size ones reserved to balance them.
_LARGEST, _COUNTERWEIGHTS = 32, 200
_ROUNDING_TOLERANCE = 1e-9
_DECIMAL_TYPE = "decimal(38, 18)"


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return `source` and `weight`, assigning weights round-robin to sources in code point order, nulls last.

    There can be as many sources as websites, so they are range-partitioned and only partition stats are collected.
    """
    sources = (
        select_unique_texts(docs, "source")
        .select("source")
        .distinct()
        .orderBy(F.asc_nulls_last("source"))
    )
    id_columns = {
        "range": F.spark_partition_id(),
        "row": F.monotonically_increasing_id(),
    }
    sources = materialize(sources.withColumns(id_columns))
    ranges = sources.groupBy("range").agg(
        F.min("row").alias("first_row"), F.count("*").alias("rows")
    )
    ranges = ranges.toArrow().sort_by("range")
    ranges = ranges.append_column(
        "earlier",
        pa.array(lengths_to_offsets(ranges["rows"].to_numpy())[:-1], pa.int64()),
    )
    source_index = F.col("earlier") + F.col("row") - F.col("first_row")
    weight = F.lit([float(weight) for weight in weights])[
        source_index % len(weights)
    ].alias("weight")
    return materialize_and_join(
        sources, docs.sparkSession.createDataFrame(ranges), ["range"]
    ).select("source", weight)


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    volume: float = 1.0,
    max_repeats: float = 2.0,
    seed: int = 42,
    block_rows: int = 2000,
) -> DataFrame:
    """Compute the number of copies of each document so that every source contributes its target share of words.

    The word budget, `volume` times the corpus word count, is split by `weights` (`source`, `weight`). Each source is
    capped at `max_repeats` times its own word count, and the excess is redistributed. A source's sampling rate is its
    target divided by its size. Each document gets the integer part of that rate, plus one copy with probability equal
    to the fractional part. Sampling preserves these probabilities exactly and is balanced: a source deviates from its
    target by less than the word count of one (usually small) document, and from its expected document count by less
    than two. The result depends only on the rows, `seed` and `block_rows`, the approximate maximum number of rows that
    a task balances at once.

    A null source is treated like any other, and a source without a positive weight gets no copies. Null text counts as
    zero words. Rows without an id are dropped, and the rest are deduplicated by id.

    Returns per document `doc_id`, `source`, `size` in words, its source's `source_size` and `target`, and `copies`.
    """
    if block_rows < 4 * _NUM_CONSTRAINTS:
        raise ValueError(f"A block must hold at least {4 * _NUM_CONSTRAINTS} rows.")
    # Wrap the source in an array to make the join key null-safe.
    stratum = F.array(F.col("source").cast("string")).alias("stratum")
    size = F.size(words_of(F.col("text"))).cast("long").alias("size")
    sizes = materialize(
        select_unique_texts(docs, stratum).select("doc_id", "stratum", size)
    )
    sources = sizes.groupBy("stratum").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("source_rows")
    )
    weighted = sources.join(
        weights.groupBy(stratum).agg(F.max("weight").alias("weight")), "stratum", "left"
    )
    targets = materialize(_with_targets(weighted, volume, max_repeats))

    rate = F.least(
        F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)),
        F.lit(float(max_repeats)),
    )
    pending = broadcast_or_salted_join(sizes, targets, ["stratum"]).withColumn(
        "copies", rate
    )
    max_source_rows = targets.agg(F.max("source_rows")).first()[0] or 0
    # Each block leaves at most two documents unrounded. Regroup those into fewer blocks until each source has only one.
    results, block_span = [], block_rows
    while True:
        block = F.pmod(
            F.xxhash64("doc_id", F.lit(seed)), F.ceil(F.col("source_rows") / block_span)
        )
        blocks = pending.withColumn("block", block)
        balance = partial(
            _balance_block, (seed, block_span), block_span >= max_source_rows
        )
        balanced = materialize(
            blocks.groupBy("stratum", "block").applyInArrow(
                lambda rows: balance(rows), blocks.schema
            )
        )
        results.append(balanced.filter("copies = floor(copies)"))
        if block_span >= max_source_rows:
            break
        pending = balanced.filter("copies > floor(copies)")
        block_span = block_span * (block_rows // _NUM_CONSTRAINTS)
    source = F.col("stratum")[0].alias("source")
    copies = F.col("copies").cast("int")
    return reduce(DataFrame.union, results).select(
        "doc_id", source, "size", "source_size", "target", copies
    )


def _with_targets(sources: DataFrame, volume: float, max_repeats: float) -> DataFrame:
    """Add each source's `target` word count to a DataFrame with one row per source.

    All uncapped sources contribute the same number of words per unit of weight. Each iteration caps the sources that
    reach their limit at this ratio, then raises the ratio to redistribute the excess. This is Newton's method, so it
    converges in a few iterations for any number of sources. Decimal sums keep the result independent of row order.
    """
    sources = materialize(sources)
    weight = F.greatest(F.col("weight").cast(_DECIMAL_TYPE), F.lit(0))
    cap = F.when(weight > 0, F.col("source_size") * float(max_repeats)).otherwise(0.0)
    words_per_weight = 0.0
    while True:
        is_capped = cap <= weight * words_per_weight
        capped_words = F.sum(
            F.when(is_capped & (weight > 0), F.col("source_size")).otherwise(0)
        )
        remaining_words = volume * F.sum("source_size") - max_repeats * capped_words
        uncapped_weight = F.sum(F.when(~is_capped, weight)).cast("double")
        next_words_per_weight = (
            sources.agg(F.try_divide(remaining_words, uncapped_weight)).first()[0]
            or 0.0
        )
        if next_words_per_weight <= words_per_weight:
            return sources.withColumn(
                "target", F.least(cap, weight * words_per_weight)
            ).drop("weight")
        words_per_weight = next_words_per_weight


def _balance_block(seed: tuple[int, ...], must_land: bool, rows: pa.Table) -> pa.Table:
    """Round the fractional `copies` in a block of documents from one source."""
    rows = rows.sort_by([("size", "descending"), ("doc_id", "ascending")])
    doc_ids, sizes, copies = columns(rows, "doc_id", "size", "copies")
    probs, base_copies = np.modf(copies)
    rng = np.random.default_rng(np.array([*seed, doc_ids[0]], np.int64).view(np.uint64))
    probs = run_flight_phase(probs, sizes, rng)
    copies = base_copies + (
        run_landing_phase(probs, sizes, rng) if must_land else probs
    )
    return rows.set_column(
        rows.schema.get_field_index("copies"), rows.field("copies"), pa.array(copies)
    )


def run_flight_phase(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Round all but at most two inclusion probabilities to 0 or 1, preserving their expectations and both constraints.

    Documents must be sorted by descending size. Any triple can move along the null space of the two constraints (their
    cross product) until one probability reaches 0 or 1, and disjoint triples are vectorized. This is fast but leaves
    the largest documents for last. Those are therefore reserved and then balanced one at a time against many others,
    which leaves small documents for the landing phase.
    """
    probs, is_reserved = probs.copy(), np.arange(len(probs)) < _LARGEST
    is_reserved[:: max(1, len(probs) // _COUNTERWEIGHTS)] = True
    while len(pending := np.flatnonzero(probs % 1 * ~is_reserved)) > _NUM_CONSTRAINTS:
        triples = pending[: len(pending) // 3 * 3].reshape(-1, 3)
        directions = np.cross(sizes[triples], np.ones(3))
        # With three equal sizes the constraints coincide, so any transfer between two documents preserves both.
        directions[~directions.any(axis=1)] = (1, -1, 0)
        probs[triples] = _take_random_step(probs[triples], directions, rng)
    while len(pending := np.flatnonzero(probs % 1)) > _NUM_CONSTRAINTS:
        direction = _null_space_direction(probs[pending], sizes[pending])
        probs[pending] = _take_random_step(probs[pending], direction, rng)
    return probs


def run_landing_phase(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Round the remaining probabilities without bias, relaxing the document count and then the word count."""
    probs = probs.copy()
    while len(pending := np.flatnonzero(probs % 1)[:2]):
        can_balance_words = len(pending) == 2 and sizes[pending].any()
        direction = (
            sizes[pending[::-1]] * (1, -1)
            if can_balance_words
            else np.ones(len(pending))
        )
        probs[pending] = _take_random_step(probs[pending], direction, rng)
    return probs


def _null_space_direction(probs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the null-space direction that moves the first document with minimal variance-weighted change to others."""
    variances = (probs * (1 - probs))[1:]
    direction = np.zeros(len(probs))
    if sizes[1] == sizes[-1]:
        direction[-2:] = (1, -1)
        return direction
    offsets = sizes - sizes[1 + variances.argmax()]
    offsets = offsets - np.average(offsets[1:], weights=variances)
    return np.append(
        1,
        -variances
        * (
            1 / variances.sum()
            + offsets[0] * offsets[1:] / (variances @ offsets[1:] ** 2)
        ),
    )


def _take_random_step(
    probs: np.ndarray, direction: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Independently step each row forward or backward until a probability reaches 0 or 1, preserving expectations."""
    with np.errstate(divide="ignore"):
        forward = (np.where(direction > 0, 1 - probs, probs) / np.abs(direction)).min(
            axis=-1, keepdims=True
        )
        backward = (np.where(direction > 0, probs, 1 - probs) / np.abs(direction)).min(
            axis=-1, keepdims=True
        )
    step = np.where(
        rng.random(forward.shape) * (forward + backward) < backward, forward, -backward
    )
    updated = probs + step * direction
    return np.where(
        np.abs(updated - updated.round()) < _ROUNDING_TOLERANCE,
        updated.round(),
        updated,
    )
