"""Generate labelled sentences for training the PII classifier when no annotated data is available.

All values are synthetic. In a format string, `#` is any digit, `N` a digit from 2 to 9, `B` a number up to 255, `H` a
hexadecimal digit, `W` a word, `T` a top-level domain, `Y` a year, and `D` a day or month. A trailing `L` is a valid
Luhn check digit, and a trailing `F` an invalid one.
"""

import json
from collections.abc import Sequence
from random import Random
from string import ascii_lowercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetsift.llm.corpus import sample_by_id, select_texts
from fleetsift.llm.pii_candidates import TRIGGER_PATTERN

LABELLED_TEXT_SCHEMA = "doc_id long, text string, spans array<struct<kind: string, start: long, end: long>>, family string"

_PASSAGE_CHARS, _MOST_FILLER_WORDS = 120, 6

# Each case is a PII kind (None for hard negatives), its value formats and its sentence templates. `~` expands to filler
# words. Each feature appears in several formats, so it can still be learned when some formats are held out.
_PLAIN_TEMPLATES = ("~ {} ~", "~, {}. ~", "~ ({}) ~", "~.\n{}\n~", "{} ~", "~ {}")
_PHONE_TEMPLATES = (
    "~ call {} ~",
    "phone: {}\n~",
    "~ tel. {}, ~",
    "~ mobile number is {}.",
    "telefon {} ~",
    "~ appelez le {}",
)
_CARD_TEMPLATES = (
    "~ card {} ~",
    "visa: {}\n~",
    "~ credit card number {}, ~",
    "kreditkarte {} ~",
    "~ tarjeta {}.",
)
_REFERENCE_NUMBER_TEMPLATES = (
    "~ order {} ~",
    "invoice no. {}\n~",
    "~ tracking number {}.",
    "serial: {} ~",
    "~ id {}, ~",
    "rechnung {}",
)
_INVALID_LUHN_FORMATS = (
    "###############F",
    "#### #### #### ###F",
    "####-####-####-###F",
    "##############F",
)
_CASES = (
    (
        "email",
        ("W@W.T", "W.W##@W.W.T", "Wé@Wü.T", "W @ W.T"),
        (*_PLAIN_TEMPLATES, "email: {}\n~", "~ write to {} ~"),
    ),
    (
        "email",
        ("W [at] W [dot] T", "W.W(at)W.T", "W at W dot T", "W{at}W{dot}T"),
        (*_PLAIN_TEMPLATES, "~ contact {} ~"),
    ),
    (
        "ip",
        ("B.B.B.B", "B[.]B[.]B[.]B", "B.B.B[.]B"),
        (*_PLAIN_TEMPLATES, "~ login from {} ~", "ip: {}\n~"),
    ),
    (
        "ip",
        ("10.B.B.B", "192.168.B.B", "172.N#.B.B", "B[.]B.B.B"),
        (*_PLAIN_TEMPLATES, "~ client {} ~"),
    ),
    (
        "ip",
        ("2HHH:HHH:HHHH:HH:HHHH:HHHH:HHH:HHHH", "2HHH:HHH::HH:HHHH", "2HHH:HHH::H"),
        (*_PLAIN_TEMPLATES, "~ host {} ~"),
    ),
    (
        "card",
        (
            "4##############L",
            "5### #### #### ###L",
            "4###-####-####-###L",
            "37## ###### ####L",
        ),
        _PLAIN_TEMPLATES + _CARD_TEMPLATES,
    ),
    ("card", ("34############L", "3###########L"), _PLAIN_TEMPLATES + _CARD_TEMPLATES),
    # A number that fails the Luhn check is labelled as a mistyped card only if the context mentions a card.
    ("card", _INVALID_LUHN_FORMATS, _CARD_TEMPLATES),
    (None, _INVALID_LUHN_FORMATS, _PLAIN_TEMPLATES),
    (
        "phone",
        ("(N##) N##-####", "N##-N##-####", "N##.N##.####", "+1 (###) N##-####"),
        _PLAIN_TEMPLATES + _PHONE_TEMPLATES,
    ),
    (
        "phone",
        (
            "0# ## ## ## ##",
            "0N# #### ####",
            "0N## #######",
            "+N# N## ### ###",
            "00N# N# ######",
        ),
        _PLAIN_TEMPLATES + _PHONE_TEMPLATES,
    ),
    (
        "phone",
        ("N#########", "0N########", "N##-####", "N## ### ###", "0N#/#######"),
        _PHONE_TEMPLATES,
    ),
    (
        None,
        ("W@W", "W@#.#.##", "W @ ##.##", "W @W", "W at W dot WW", "W@W.WW"),
        _PLAIN_TEMPLATES,
    ),
    (
        None,
        ("#.#.#.#", "#.##.#.B", "##.#.B.##"),
        ("~ version {} ~", "release {}\n~", "~ v{} ~", "~ section {}, ~"),
    ),
    (None, ("N##.9##.B.B", "D:D:D", "#:D:D", "B.B.B.B.B.B"), _PLAIN_TEMPLATES),
    (
        None,
        (
            "B.B.B.9##",
            "B.3##.B.B",
            "B.B.7##.B",
            "4##.B.B.B",
            "B.B.B.B.B",
            "1.3.6.1.#.#.B",
            "#.B.B.B.B.#",
        ),
        _PLAIN_TEMPLATES,
    ),
    (
        None,
        (
            "N##.N##.####",
            "0N## #######",
            "###-###-####",
            "0N#-####-####",
            "N## N## ####",
            "N##-####",
        ),
        _REFERENCE_NUMBER_TEMPLATES,
    ),
    (
        None,
        (
            "Y-D-D",
            "D.D.Y",
            "D/D/Y",
            "Y-Y",
            "Y-D-D D:D",
            "Y Y Y Y",
            "Y-Y-Y-Y",
            "Y Y Y",
            "YDD",
        ),
        _PLAIN_TEMPLATES,
    ),
    (
        None,
        (
            "#.##",
            "N##.##",
            "N#-N##",
            "N.######",
            "N# ### ###",
            "N.###.###",
            "## ## ##",
            "N#.####",
        ),
        _PLAIN_TEMPLATES,
    ),
    (
        None,
        (
            "N######",
            "N########",
            "1#########",
            "1############",
            "978##########",
            "978-#-###-#####-#",
        ),
        _PLAIN_TEMPLATES,
    ),
    (
        None,
        (
            "################",
            "#### #### #### ####",
            "N#################",
            "N#########",
            "N##-N##-####",
        ),
        _REFERENCE_NUMBER_TEMPLATES,
    ),
    (
        None,
        ("N## ### ###", "N#########", "N##.###.###", "N###############"),
        ("~ {} bytes ~", "~ ${} ~", "~ {} EUR ~"),
    ),
    (
        None,
        ("#######", "##########", "#############", "################"),
        ("~ HHa{}fHH ~", "~ W={}eH ~", "~ #.{} ~"),
    ),
    (
        None,
        ("########", "###########", "##############", "################"),
        ("~ HHHc{} ~", "~ {}bHHH ~", "W/{}/W"),
    ),
)


def generate_corpus_examples(
    docs_df: DataFrame, count: int = 6000, max_passages: int = 2000, seed: int = 42
) -> DataFrame:
    """Run `generate_synthetic_examples` with corpus text as filler, so training sees its punctuation and incidental cues.

    Samples one short passage from each of at most `max_passages` documents. Passages that might contain PII are
    excluded, since it would be unlabelled. Falls back to random words if no passages remain.
    """
    # Sample first, because a limit alone would still fetch that many passages from every partition.
    texts_df = sample_by_id(
        select_texts(docs_df), max_passages / max(docs_df.count(), 1)
    )
    doc_hash = F.xxhash64("doc_id", F.lit(seed))
    start = (
        F.pmod(doc_hash, F.greatest(F.length("text") - _PASSAGE_CHARS, F.lit(1))).cast(
            "int"
        )
        + 1
    )
    passages_df = texts_df.select(
        doc_hash.alias("draw"),
        F.substring("text", start, _PASSAGE_CHARS).alias("passage"),
    )
    usable_df = passages_df.filter(
        F.col("passage").contains(" ") & ~F.col("passage").rlike(TRIGGER_PATTERN)
    )
    sampled_rows = (
        usable_df.distinct().orderBy("draw", "passage").limit(max_passages).collect()
    )
    # Drop the first and last word of each passage, which may be truncated.
    passages = [words for row in sampled_rows if (words := row.passage.split()[1:-1])]
    return generate_synthetic_examples(docs_df.sparkSession, count, seed, passages)


def generate_synthetic_examples(
    spark: SparkSession,
    count: int = 6000,
    seed: int = 42,
    passages: Sequence[Sequence[str]] = (),
) -> DataFrame:
    """Generate sentences as `LABELLED_TEXT_SCHEMA` rows, each containing one PII value or one hard negative.

    A sentence's `family` is the format of its value. Filler words are slices of `passages`, or random if none are given.
    """
    rng, rows = Random(seed), []
    for doc_id in range(count):
        kind, formats, templates = rng.choice(_CASES)
        prefix, suffix = (
            _fill_template(part, rng, passages)
            for part in rng.choice(templates).split("{}")
        )
        value = _fill_template(family := rng.choice(formats), rng)
        spans = (
            [{"kind": kind, "start": len(prefix), "end": len(prefix + value)}]
            if kind
            else []
        )
        rows.append(
            {
                "doc_id": doc_id,
                "text": prefix + value + suffix,
                "spans": spans,
                "family": family,
            }
        )
    # Pass the rows as a single JSON literal so the executors don't need a Python worker.
    parsed_rows = F.from_json(
        F.lit(json.dumps(rows)), f"array<struct<{LABELLED_TEXT_SCHEMA}>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(parsed_rows))


def _fill_template(
    template: str, rng: Random, passages: Sequence[Sequence[str]] = ()
) -> str:
    def generate_word() -> str:
        return "".join(rng.choices(ascii_lowercase, k=rng.randint(3, 8)))

    def generate_filler() -> str:
        num_words = rng.randint(1, _MOST_FILLER_WORDS)
        if not passages:
            return " ".join(generate_word() for _ in range(num_words))
        words = rng.choice(passages)
        start = rng.randrange(len(words))
        return " ".join(words[start : start + num_words])

    generators = {
        "#": lambda: rng.randrange(10),
        "N": lambda: rng.randrange(2, 10),
        "B": lambda: rng.randrange(256),
        "H": lambda: f"{rng.randrange(16):x}",
        "Y": lambda: rng.randrange(1950, 2040),
        "D": lambda: f"{rng.randrange(1, 29):02d}",
        "T": lambda: rng.choice(("com", "org", "net", "de", "fr", "es")),
        "W": generate_word,
        "~": generate_filler,
    }
    text = "".join(
        str(generators[char]()) if char in generators else char for char in template
    )
    if template.endswith(("L", "F")):
        check_digit_offset = rng.randrange(1, 10) if template.endswith("F") else 0
        return text[:-1] + str((_luhn_check_digit(text) + check_digit_offset) % 10)
    return text


def _luhn_check_digit(text: str) -> int:
    digits = [int(char) for char in reversed(text) if char.isdigit()]
    return (
        -sum(
            sum(divmod(digit * (2 - index % 2), 10))
            for index, digit in enumerate(digits)
        )
        % 10
    )
