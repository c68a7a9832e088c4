"""Small test corpora. All texts are synthetic."""

from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "kept",
    "size",
    "count",
    "rank",
    "spans",
    "edges",
    "words",
    "copies",
    "target",
    "other",
    "a.b",
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "ONE",
    "two Words",
    "two\twords\n",
    "Ünï çödé   字 😀 \x00 \x1c \x85 ünï " * 9,
    "ünï çödé   字 😀 \x00 \x1c \x85 ünï " * 9,
    "echo " * 400,
    "echo " * 20,
    "x" * 3000,
    "x" * 70,
)


def generate_text(rng: Random, num_words: int, vocab_size: int = 500) -> str:
    """Generate text with a skewed word distribution and mixed separators."""
    words = (f"w{int(vocab_size ** rng.random())}" for _ in range(num_words))
    return "".join(word + rng.choice([" "] * 12 + ["\n", ", ", "  "]) for word in words)


def generate_overlapping_texts(seed: int, num_docs: int = 60) -> dict[int, str | None]:
    """Generate texts with shared passages, including the edge cases, keyed by non-contiguous document IDs."""
    rng, texts = Random(seed), list(EDGE_CASE_TEXTS)
    boilerplate = generate_text(rng, 25)
    while len(texts) < num_docs:
        source_text = rng.choice(texts) or ""
        start = rng.randrange(len(source_text) + 1)
        new_text = generate_text(rng, rng.randrange(60))
        parts = [
            new_text,
            source_text[start : start + rng.randrange(300)],
            boilerplate,
            source_text,
        ]
        texts.append("".join(rng.sample(parts, rng.randint(1, 3))))
    return dict(
        zip([*rng.sample(range(-500, 500), num_docs - 2), 2**63 - 1, -(2**63)], texts)
    )


def table(spark, rows, **extra_columns) -> DataFrame:
    """Build a corpus DataFrame from (doc_id, text) pairs or a dict, with optional extra string columns."""
    rows = list(rows.items() if isinstance(rows, dict) else rows)
    string_columns = {
        "text": [text for _, text in rows],
        "lang": [None] * len(rows),
        "source": [None] * len(rows),
    } | extra_columns
    arrays = {
        name: pa.array(values, pa.string()) for name, values in string_columns.items()
    }
    return spark.createDataFrame(
        pa.table(
            {"doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64())} | arrays
        )
    )


def make_dirty_docs(docs: DataFrame) -> DataFrame:
    """Add exact duplicates, duplicate IDs with null text, rows with null IDs, and conflicting column names."""
    null_text_docs = docs.filter("text is not null").withColumn(
        "text", F.lit(None).cast("string")
    )
    null_id_docs = docs.withColumn("doc_id", F.lit(None).cast("long"))
    return (
        null_text_docs.union(docs)
        .union(docs)
        .union(null_id_docs)
        .withColumns({name: F.lit("x") for name in CONFLICTING_COLUMNS})
    )


def collect_by_id(df: DataFrame, *columns: str) -> dict:
    """Collect the given columns into a dict keyed by `doc_id`, which must be unique."""
    rows = df.toArrow().to_pylist()
    assert len({row["doc_id"] for row in rows}) == len(rows)
    return {row["doc_id"]: tuple(row[name] for name in columns) for row in rows}


def positions_to_spans(positions: set[int]) -> list[dict]:
    """Merge consecutive positions into half-open spans."""
    starts, inclusive_ends = (
        sorted(p for p in positions if p + step not in positions) for step in (-1, 1)
    )
    return [
        {"start": start, "end": end + 1} for start, end in zip(starts, inclusive_ends)
    ]
