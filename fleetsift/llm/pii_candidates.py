"""Candidate span generation and feature extraction for PII detection.

Patterns use possessive quantifiers and lookbehinds to avoid rescanning a run of characters, so they match in linear
time and don't overflow the stack on texts of any length.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetsift.llm.expressions import let, total

PII_KINDS = ("email", "ip", "card", "phone")


class CandidateGenerator(NamedTuple):
    """A regex whose leftmost matches are candidates. Well-formed matches of a strict generator always count as PII."""

    kind: str
    pattern: str
    is_strict: bool = False


_NAME = r"[\p{L}\p{N}._%+-]"
_HOST = r"[\p{L}\p{N}-]{1,63}+"
_AT = r"(?: ?@ ?| ?[\[({](?i:at)[\])}] ?)"
_DOT = r"(?:\.| ?[\[({](?i:dot)[\])}] ?)"
_COUNTRY_CODE_PATTERN = r"(?:(?:\+|00)[0-9]{1,3}[ .-]?)?"
_AREA_CODE_PATTERN = r"(?:\([0-9]{1,5}\) ?)?"

CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        True,
    ),
    CandidateGenerator("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", True),
    CandidateGenerator("card", r"[0-9](?:[ -]?[0-9])++", True),
    CandidateGenerator("phone", r"\+[0-9][ ().0-9-]+[0-9]", True),
    CandidateGenerator(
        "email", rf"(?<!{_NAME}){_NAME}{{1,64}}+{_AT}{_HOST}(?:{_DOT}{_HOST}){{0,8}}+"
    ),
    CandidateGenerator(
        "email",
        rf"(?<!{_NAME}){_NAME}{{1,64}}+ (?i:at) {_HOST}(?: (?i:dot) {_HOST}){{1,4}}+",
    ),
    CandidateGenerator(
        "ip", r"(?<![0-9])[0-9]{1,3}(?:(?:\.|\[\.\])[0-9]{1,3}){3}(?![0-9])"
    ),
    CandidateGenerator(
        "ip", r"(?<![\w:])\p{XDigit}{1,4}(?:::?\p{XDigit}{1,4}){2,7}(?![\w:])"
    ),
    CandidateGenerator("card", r"(?<![0-9])[0-9]{13,19}(?![0-9])"),
    CandidateGenerator(
        "card",
        r"(?<![0-9])[0-9]{4}([ .-])(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{4,5})(?![0-9])",
    ),
    CandidateGenerator(
        "phone",
        rf"(?<![0-9]){_COUNTRY_CODE_PATTERN}(?:\([0-9]{{3}}\) ?|[0-9]{{3}}[ .-])[0-9]{{3}}[ .-][0-9]{{4}}(?![0-9])",
    ),
    CandidateGenerator(
        "phone",
        rf"(?<![0-9]){_COUNTRY_CODE_PATTERN}{_AREA_CODE_PATTERN}[0-9]{{1,5}}(?:[ ./-][0-9]{{2,8}}){{1,4}}(?![0-9])",
    ),
    CandidateGenerator("phone", r"(?<![0-9])[0-9]{7,12}(?![0-9])"),
)

# Prefilter: every generator match contains this pattern, and most texts don't.
TRIGGER_PATTERN = r"[0-9@]|[\[({](?i:at)[\])}]| (?i:dot) |:\p{XDigit}"
_CONTEXT_CHARS = 32

# Context keywords that indicate each PII kind, or a non-PII number, in English, German, French and Spanish.
_CUE_PATTERNS = {
    "email": "e-?mail|mail|contact|write|kontakt|schreiben|courriel|écrivez|correo|escriba",
    "ip": "ip|ipv4|ipv6|host|client|server|login|address|adresse|serveur|servidor|dirección",
    "card": "card|visa|mastercard|amex|credit|debit|karte|kreditkarte|carte|tarjeta",
    "phone": "phone|tel|call|mobile|cell|fax|telefon|handy|tél|téléphone|appelez|teléfono|móvil|llame",
}
_NON_PII_CUE_PATTERN = (
    "version|release|build|section|chapter|order|invoice|tracking|serial|isbn|ean|sku|id|ref|ticket|timestamp|total"
    "|pages|bestellung|rechnung|commande|facture|pedido|factura|versión"
)
_UNIT_PATTERN = r"[$€£%]|(?:usd|eur|euros?|dollars?|bytes|km|kg|ms|people|units)\b"


def generate_candidates(texts_df: DataFrame) -> DataFrame:
    """Return all generator matches as `doc_id`, `generator`, `kind`, `start`, `end`, `match`, `before` and `after`.

    Offsets are in code points. They are computed as cumulative sums of match and gap lengths, because searching the
    text for each match would take quadratic time.
    """

    def find_matches(generator_id: int, generator: CandidateGenerator) -> Column:
        def extract_with_context(gaps: Column) -> Column:
            def build_match_struct(match: Column, index: Column) -> Column:
                return F.struct(
                    F.lit(generator_id).alias("generator"),
                    index.alias("place"),
                    match.alias("match"),
                    F.length(gaps[index]).alias("gap"),
                    F.right(gaps[index], F.lit(_CONTEXT_CHARS)).alias("before"),
                    F.left(gaps[index + 1], F.lit(_CONTEXT_CHARS)).alias("after"),
                )

            matches = F.when(
                F.size(gaps) > 1,
                F.regexp_extract_all("text", F.lit(generator.pattern), 0),
            )
            return F.transform(matches.otherwise(F.array()), build_match_struct)

        return let(F.split("text", generator.pattern), extract_with_context)

    all_matches = F.concat(
        *(
            find_matches(generator_id, generator)
            for generator_id, generator in enumerate(CANDIDATE_GENERATORS)
        )
    )
    matches_df = texts_df.filter(F.col("text").rlike(TRIGGER_PATTERN)).select(
        "doc_id", F.inline(all_matches)
    )
    cumulative_window = (
        Window.partitionBy("doc_id", "generator")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_end_df = matches_df.withColumn(
        "end", F.sum(F.col("gap") + F.length("match")).over(cumulative_window)
    )
    kind = F.lit([generator.kind for generator in CANDIDATE_GENERATORS])[
        F.col("generator")
    ]
    return with_end_df.withColumns(
        {"start": F.col("end") - F.length("match"), "kind": kind}
    ).drop("place", "gap")


def is_strict() -> Column:
    """Return whether a candidate comes from a strict generator."""
    return F.col("generator").isin(
        [
            generator_id
            for generator_id, generator in enumerate(CANDIDATE_GENERATORS)
            if generator.is_strict
        ]
    )


def is_well_formed() -> Column:
    """Return whether a strict match passes validation for its PII kind."""
    num_digits = F.length(_extract_digits())
    return (
        F.when(F.col("kind") == "ip", _has_valid_octets())
        .when(
            F.col("kind") == "card",
            F.when(num_digits.between(16, 19), _passes_luhn()).otherwise(False),
        )
        .when(F.col("kind") == "phone", num_digits.between(8, 15))
        .otherwise(True)
    )


def features() -> Column:
    """Build a numeric feature array from a candidate's format and surrounding context."""
    match = F.col("match")
    before = F.lower("before")
    after = F.lower("after")

    def is_preceded_by(cue_pattern: str) -> Column:
        return before.rlike(rf"(?<!\p{{L}})(?:{cue_pattern})(?!\p{{L}})")

    format_features = (
        *(F.col("kind") == kind for kind in PII_KINDS),
        F.length(_extract_digits()),
        *(
            F.regexp_count(match, F.lit(pattern))
            for pattern in ("[0-9]+", r"\.", "-", " ", ":", "/")
        ),
        F.left(_extract_digits(), F.lit(1)).try_cast("int"),
        _passes_luhn(),
        _has_valid_octets(),
        match.rlike(r"^\+"),
        match.rlike(r"[\[({]"),
        match.rlike("::|[a-fA-F]"),
        match.rlike(r"(?<![0-9])(?:19|20)[0-9]{2}(?![0-9])"),
        match.rlike(r"^[0-9]{1,3}(?:[ .][0-9]{3})+$"),
        match.rlike(r"[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}$"),
        match.rlike(r"(?i)(?:\.|dot[\])}]? ?)(?:com|org|net|edu|gov|info|[a-z]{2})$"),
    )
    context_features = (
        F.coalesce(
            *(
                F.when(F.col("kind") == kind, is_preceded_by(cue_pattern))
                for kind, cue_pattern in _CUE_PATTERNS.items()
            )
        ),
        is_preceded_by(_NON_PII_CUE_PATTERN),
        before.rlike(r"""(?:[\p{L}\p{N}_=/#$€£]|[\p{L}\p{N}][.,-]|= ?["'])\z"""),
        after.rlike(r"^(?:[\p{L}\p{N}_/]|[.,:-]\p{N})"),
        after.rlike(rf"^ ?(?:{_UNIT_PATTERN})"),
    )
    return F.array(
        *(
            F.coalesce(feature.cast("double"), F.lit(-1.0))
            for feature in (*format_features, *context_features)
        )
    )


def _extract_digits() -> Column:
    return F.regexp_replace("match", "[^0-9]", "")


def _has_valid_octets() -> Column:
    return F.forall(
        F.regexp_extract_all("match", F.lit("[0-9]+"), 0),
        lambda octet: octet.cast("double") <= 255,
    )


def _passes_luhn() -> Column:
    def apply_luhn_weight(digit: Column, index: Column) -> Column:
        value = digit.cast("int") * (1 + index % 2)
        return F.when(value > 9, value - 9).otherwise(value)

    return (
        total(
            F.transform(
                F.reverse(F.regexp_extract_all("match", F.lit("[0-9]"), 0)),
                apply_luhn_weight,
            )
        )
        % 10
        == 0
    )
